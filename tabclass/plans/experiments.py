"""Train-and-evaluate jobs.

Each experiment cleans the labelled transactions, fits the label dictionary
before splitting, splits by a hash of the key (independent of partitioning),
fits a model on the training rows, scores the test rows and reports
confusion counts and a test error. Cleaned rows are projected to the key,
the 29 features and the label before the one de-duplicating shuffle, and
written once per experiment to the shared workspace. Scored test rows are
written as a table in the shared folder, and the metrics are computed from
that table.
"""

from __future__ import annotations

import time

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabclass.columns import FEATURES, KEY, LABEL
from tabclass.functions.metrics import confusion_aggs, full_metrics, hard_auc_of, log_loss_term
from tabclass.models.dense_net import SHARDS, DenseNet, dense_net_fit, history_table, net_probability
from tabclass.models.forest import forest_estimator
from tabclass.models.logreg import linear_probability, logreg_estimator, pipeline_fit, positive_probability
from tabclass.operators.cleaning import clean_transactions, dedupe_txns, features_finite
from tabclass.operators.features import (
    feature_array,
    label_decode,
    label_counts,
    label_dictionary,
    label_encode,
    training_matrix,
)
from tabclass.operators.sampling import is_train
from tabclass.runtime import run_dir, write_table

def experiment_rows(card_txns: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """The model columns of the clean table (key, 29 features, label) and those in
    ``extra``, projected before the de-duplicating shuffle."""
    return clean_transactions(card_txns.select(KEY, *extra, *FEATURES, LABEL))


def materialize(df: DataFrame, name: str = "rows") -> DataFrame:
    """Write ``df`` once to a fresh folder of the shared workspace and read it
    back. Every later pass (dictionary, counts, each model's fit and scoring)
    reads these files: a lost executor costs a re-read, not a recomputed
    de-duplicating shuffle, and nothing is pinned in executor memory."""
    return write_table(df, f"{run_dir(df.sparkSession, name)}/table")


def finish(result: DataFrame, path: str) -> DataFrame:
    return write_table(result, path)


def split_counts(rows: DataFrame, key: str, train_share: float, seed: int) -> DataFrame:
    train = is_train(F.col(key), train_share, seed)
    return rows.agg(
        F.count_if(train).cast("long").alias("n_train"),
        F.count_if(~train).cast("long").alias("n_test"),
    )


def with_unit_key(df: DataFrame) -> DataFrame:
    return df.withColumn("_one", F.lit(1))


def hard_auc_report(
    model: str, counts: DataFrame, scored: DataFrame, extra: dict[str, Column] | None = None
) -> DataFrame:
    """One result row: model, metric 'hard_auc', n_train, n_test, tp, fp, fn,
    tn and test_error = 1 - hard AUC (null when a class is absent)."""
    y = F.col("y")
    pred = F.col("prediction") == 1.0
    conf = scored.agg(*confusion_aggs(y, pred))
    row = with_unit_key(counts).join(with_unit_key(conf), "_one")
    cols = [
        F.lit(model).alias("model"),
        F.lit("hard_auc").alias("metric"),
    ]
    for name, c in (extra or {}).items():
        cols.append(c.alias(name))
    cols += [
        "n_train",
        "n_test",
        "tp",
        "fp",
        "fn",
        "tn",
        (F.lit(1.0) - hard_auc_of(F.col("tp"), F.col("fp"), F.col("fn"), F.col("tn"))).alias("test_error"),
    ]
    return row.select(*cols)


def _fit_and_score_pipeline(rows, labels, estimator, key, train_share, seed):
    train_mask = is_train(F.col(key), train_share, seed)
    train, test = rows.where(train_mask), rows.where(~train_mask)
    model = pipeline_fit(train, labels, estimator)
    return model, model.transform(test)


def logistic_experiment(
    spark: SparkSession,
    rows: DataFrame,
    model_name: str = "logreg",
    key: str = KEY,
    train_share: float = 0.7,
    seed: int = 42,
    max_iter: int = 10,
    out_dir: str | None = None,
    extra: dict[str, Column] | None = None,
) -> DataFrame:
    """The logistic-regression experiment over cleaned ``rows``
    (key, 29 features, Class with values 0 and 1).

    Spark ML refuses to fit on infinite values, so the fit uses the training
    rows whose features are finite; every test row is then scored with the
    fitted coefficients as a column expression (an infinite feature gives a
    probability of 0 or 1, an undefined one predicts genuine)."""
    rows = materialize(rows)
    labels = label_dictionary(label_counts(rows))
    train_mask = is_train(F.col(key), train_share, seed)
    if "1.0" in labels and len(labels) > 1:
        fit_rows = rows.where(train_mask & features_finite())
        fitted = pipeline_fit(fit_rows, labels, logreg_estimator(max_iter))
        lr_model = fitted.stages[-2]
        coefs = list(lr_model.coefficients)
        intercept = float(lr_model.intercept)
        if labels.index("1.0") != 1:
            coefs, intercept = [-c for c in coefs], -intercept
        p = linear_probability(intercept, coefs)
    else:
        # A single class: every row belongs to it, so the fraud probability
        # is 1 when that class is fraud and 0 otherwise.
        p = F.lit(1.0 if labels == ["1.0"] else 0.0)
    test_scores = rows.where(~train_mask).select(
        F.col(key), F.col(LABEL).alias("y"), p.alias("probability")
    ).withColumn(
        "prediction", F.when((F.col("probability") > 0.5) & ~F.isnan("probability"), 1.0).otherwise(0.0)
    )
    out_dir = out_dir or run_dir(spark, model_name)
    test_scores = write_table(test_scores, f"{out_dir}/test_scores")
    result = hard_auc_report(model_name, split_counts(rows, key, train_share, seed), test_scores, extra)
    return finish(result, f"{out_dir}/result")


def logreg_experiment(spark: SparkSession, card_txns: DataFrame, train_share: float = 0.7, seed: int = 42,
                      max_iter: int = 10) -> DataFrame:
    """Clean, fit the dictionary, split 70/30, fit ten iterations of logistic
    regression and report one minus the hard-prediction AUC."""
    return logistic_experiment(spark, experiment_rows(card_txns), "logreg", KEY, train_share, seed, max_iter)


def forest_experiment(spark: SparkSession, card_txns: DataFrame, train_share: float = 0.7, seed: int = 42,
                      num_trees: int = 10, max_depth: int = 5) -> DataFrame:
    """The same flow with a forest of ten Gini trees of depth five."""
    rows = materialize(experiment_rows(card_txns))
    labels = label_dictionary(label_counts(rows))
    est = forest_estimator(num_trees, max_depth, seed)
    _, scored = _fit_and_score_pipeline(rows, labels, est, KEY, train_share, seed)
    p = positive_probability(labels)
    test_scores = scored.select(
        KEY, F.col(LABEL).alias("y"), p.alias("probability"),
        F.when(p > 0.5, 1.0).otherwise(0.0).alias("prediction"),
    )
    out_dir = run_dir(spark, "forest")
    test_scores = write_table(test_scores, f"{out_dir}/test_scores")
    result = hard_auc_report("forest", split_counts(rows, KEY, train_share, seed), test_scores)
    return finish(result, f"{out_dir}/result")


def forest_experiment_all_labels(spark: SparkSession, card_txns: DataFrame, train_share: float = 0.7,
                                 seed: int = 42, num_trees: int = 10, max_depth: int = 5) -> DataFrame:
    """The forest job without a label filter: every distinct numeric label is
    a class, and any index above 0 counts as positive, as a binary
    evaluator over label indices counts it."""
    projected = card_txns.select(KEY, *FEATURES, LABEL)
    kept = projected.where(features_finite() & F.col(LABEL).isNotNull() & ~F.isnan(LABEL))
    rows = materialize(dedupe_txns(kept))
    labels = label_dictionary(label_counts(rows))
    est = forest_estimator(num_trees, max_depth, seed)
    _, scored = _fit_and_score_pipeline(rows, labels, est, KEY, train_share, seed)
    test_scores = scored.select(
        KEY,
        (F.col("indexedLabel") > 0).cast("double").alias("y"),
        (F.col("prediction") > 0).cast("double").alias("prediction"),
    )
    out_dir = run_dir(spark, "forest_all_labels")
    test_scores = write_table(test_scores, f"{out_dir}/test_scores")
    result = hard_auc_report(
        "forest_all_labels",
        split_counts(rows, KEY, train_share, seed),
        test_scores,
        {"n_classes": F.lit(len(labels)).cast("int")},
    )
    return finish(result, f"{out_dir}/result")


def train_dense_net(train_rows: DataFrame, hidden=(128, 64), lr=0.001, epochs=10, batch_size=32, seed=42,
                    key: str = KEY, shards: int = SHARDS, fraud_weight: float = 1.0) -> DenseNet:
    return dense_net_fit(
        training_matrix(train_rows, key=key), hidden=hidden, lr=lr, epochs=epochs,
        batch_size=batch_size, seed=seed, key=key, shards=shards, fraud_weight=fraud_weight,
    )


def dense_net_experiment(spark: SparkSession, card_txns: DataFrame, train_share: float = 0.8, seed: int = 42,
                         hidden=(128, 64), lr: float = 0.001, epochs: int = 10, batch_size: int = 32,
                         shards: int = SHARDS) -> DataFrame:
    """Clean, split 80/20, train the network across the cluster, and report
    test loss and one minus accuracy. The per-epoch history and the scored
    test rows are written beside the result."""
    rows = materialize(experiment_rows(card_txns))
    train_mask = is_train(F.col(KEY), train_share, seed)
    net = train_dense_net(rows.where(train_mask), hidden, lr, epochs, batch_size, seed, shards=shards)
    out_dir = run_dir(spark, "dense_net")
    write_table(history_table(spark, net), f"{out_dir}/history")
    test = rows.where(~train_mask)
    p = net_probability(spark, net.sizes, net.params, feature_array())
    test_scores = test.select(KEY, F.col(LABEL).alias("y"), p.alias("probability")).withColumn(
        "prediction", F.when(F.col("probability") > 0.5, 1.0).otherwise(0.0)
    )
    test_scores = write_table(test_scores, f"{out_dir}/test_scores")
    counts = split_counts(rows, KEY, train_share, seed)
    y = F.col("y")
    conf = test_scores.agg(
        *confusion_aggs(y, F.col("prediction") == 1.0),
        F.avg(log_loss_term(y, F.col("probability"))).alias("log_loss"),
    )
    row = with_unit_key(counts).join(with_unit_key(conf), "_one")
    result = row.select(
        F.lit("dense_net").alias("model"),
        F.lit("accuracy").alias("metric"),
        "n_train", "n_test", "tp", "fp", "fn", "tn", "log_loss",
        (F.lit(1.0) - F.try_divide((F.col("tp") + F.col("tn")).cast("double"), F.col("n_test"))).alias(
            "test_error"
        ),
    )
    return finish(result, f"{out_dir}/result")


def _score_test_rows(spark, model: str, rows: DataFrame, labels: list[str], train_share: float, seed: int,
                     settings: dict) -> DataFrame:
    """``fit_and_score`` with the rows split by key and seed."""
    train_mask = is_train(F.col(KEY), train_share, seed)
    return fit_and_score(spark, model, rows.where(train_mask), rows.where(~train_mask), labels, seed, settings)


def fit_and_score(spark: SparkSession, model: str, train: DataFrame, test: DataFrame, labels: list[str], seed: int,
                  settings: dict | None = None) -> DataFrame:
    """(txn_id, y, probability) of the test rows under one model fitted on
    the training rows. With ``fraud_weight`` among the settings, each fraud counts
    that many times in the fit."""
    settings = settings or {}
    fraud_weight = settings.get("fraud_weight", 1.0)
    if model == "dense_net":
        net = train_dense_net(
            train, settings.get("hidden", (128, 64)), settings.get("lr", 0.001), settings.get("epochs", 10),
            settings.get("batch_size", 32), seed, shards=settings.get("shards", SHARDS), fraud_weight=fraud_weight,
        )
        p = net_probability(spark, net.sizes, net.params, feature_array())
        return test.select(KEY, F.col(LABEL).alias("y"), p.alias("probability"))
    if model == "logreg":
        est = logreg_estimator(settings.get("max_iter", 10), penalty=settings.get("penalty", 0.0))
    elif model == "forest":
        est = forest_estimator(settings.get("num_trees", 10), settings.get("max_depth", 5), seed)
    else:
        raise ValueError(f"unknown model {model!r}")
    if fraud_weight != 1.0:
        train = train.withColumn("weight", F.when(F.col(LABEL) == 1.0, fraud_weight).otherwise(1.0))
        est = est.setWeightCol("weight")
    fitted = pipeline_fit(train, labels, est)
    # Without the label column the encoding stage passes rows on, so labels that training lacked are no error.
    scored = fitted.transform(test.withColumnRenamed(LABEL, "y"))
    return scored.select(KEY, "y", positive_probability(labels).alias("probability"))


def compare_models(spark: SparkSession, card_txns: DataFrame, models=("logreg", "forest", "dense_net"),
                   train_share: float = 0.8, seed: int = 42) -> DataFrame:
    """Every model on one shared split, compared on the same test rows: counts,
    hard AUC, ranking AUC, accuracy, log loss, seconds of fit and score, and
    rank by ranking AUC."""
    rows = materialize(experiment_rows(card_txns))
    labels = label_dictionary(label_counts(rows))
    out_dir = run_dir(spark, "compare_models")
    scored_tables, seconds = [], []
    for model in models:
        start = time.perf_counter()
        scores = _score_test_rows(spark, model, rows, labels, train_share, seed, {})
        scores = write_table(scores.withColumn("model", F.lit(model)), f"{out_dir}/scores/{model}")
        seconds.append((model, time.perf_counter() - start))
        scored_tables.append(scores)
    everything = scored_tables[0]
    for t in scored_tables[1:]:
        everything = everything.unionByName(t)
    metrics = full_metrics(everything, ["model"], "y", "probability")
    timing = spark.createDataFrame(seconds, "model string, seconds double")
    ranked = metrics.join(timing, "model", "left").withColumn(
        "auc_rank", F.rank().over(Window.orderBy(F.col("ranking_auc").desc_nulls_last())).cast("int")
    )
    result = ranked.select(
        "model", F.col("n").alias("n_test"), "tp", "fp", "fn", "tn", "hard_auc", "ranking_auc", "accuracy",
        "log_loss", "seconds", "auc_rank",
    )
    return finish(result, f"{out_dir}/result")


def experiment_test_scores(spark: SparkSession, card_txns: DataFrame, model: str = "logreg") -> DataFrame:
    """The scored held-out rows of an experiment: Class, indexedLabel,
    probability of Class 1, prediction and predictedLabel."""
    share = 0.8 if model == "dense_net" else 0.7
    rows = materialize(experiment_rows(card_txns))
    labels = label_dictionary(label_counts(rows))
    scores = _score_test_rows(spark, model, rows, labels, share, 42, {})
    scores = scores.withColumnRenamed("y", LABEL)
    scores = label_encode(scores, labels)
    scores = scores.withColumn("prediction", F.when(F.col("probability") > 0.5, 1.0).otherwise(0.0))
    scores = label_decode(scores, labels)
    out = scores.select(KEY, LABEL, "indexedLabel", "probability", "prediction", "predictedLabel")
    return finish(out, f"{run_dir(spark, 'experiment_test_scores')}/{model}")
