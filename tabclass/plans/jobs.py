"""Jobs over a data folder: each takes (spark, base_dir) and returns a table.

``base_dir`` holds the stored tables (``card_txns``, ``txn_lines``,
``label_feedback``, ``score_log``, ``model_weights``, ``forest_nodes``,
``run_specs``). Tables a job must keep are written under the shared folder
named by ``spark.checkpoint.dir``, and the written copy is returned.
"""

from __future__ import annotations

import uuid

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StringIndexer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabclass.columns import CSV_COLUMNS, FEATURES, KEY, LABEL
from tabclass.functions.metrics import full_metrics
from tabclass.models import explain, release, saved
from tabclass.models.dense_net import SHARDS, dense_net_fit, history_table, net_weight_rows
from tabclass.models.forest import forest_estimator, forest_node_table
from tabclass.models.logreg import (
    coefficient_rows,
    fit_logreg,
    fit_logreg_converged,
    linear_probability,
    weight_rows,
)
from tabclass.operators import cleaning, features, history, reports, sampling, scores
from tabclass.operators.features import feature_vector_assembler
from tabclass.plans import experiments, monitoring
from tabclass.runtime import commit_part, committed_parts, input_key, job_dir, run_dir, write_table
from tabclass.sources import landing
from tabclass.sources.tables import read_card_txns, read_table

FIRST_CHARGE_SECONDS = 28 * 86_400.0


# ---------------------------------------------------------------- cleaning


def txn_dedupe(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each txn_id once, all columns as delivered; written as a table."""
    out = cleaning.dedupe_txns(read_card_txns(spark, base_dir))
    return write_table(out, f"{run_dir(spark, 'txn_dedupe')}/card_txns")


def clean_transactions(spark: SparkSession, base_dir: str) -> DataFrame:
    """The training-ready table, written once; the removal counts by reason
    are written beside it."""
    txns = read_card_txns(spark, base_dir)
    out_dir = run_dir(spark, "clean_transactions")
    write_table(cleaning.clean_reject_summary(txns), f"{out_dir}/reject_summary")
    return write_table(cleaning.clean_transactions(txns), f"{out_dir}/clean")


def clean_reject_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Feed rows per reason they miss the clean table (repeat, missing or infinite feature, missing
    or bad label, kept)."""
    return cleaning.clean_reject_summary(read_card_txns(spark, base_dir))


def drop_missing(spark: SparkSession, base_dir: str) -> DataFrame:
    """Feed rows with no null or NaN among the 29 features and the label; infinities and repeats
    stay."""
    return cleaning.drop_missing(read_card_txns(spark, base_dir))


def filter_binary_label(spark: SparkSession, base_dir: str) -> DataFrame:
    """Feed rows whose label is exactly 0 or 1; repeats stay."""
    return cleaning.filter_binary_label(read_card_txns(spark, base_dir))


def cast_label(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fraud-report labels as numbers: trimmed text read as a decimal or scientific number, else
    null."""
    return reports.cast_report_labels(read_table(spark, base_dir, "label_feedback"))


def training_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per clean transaction with its 29-feature array and its label."""
    clean = cleaning.clean_transactions(read_card_txns(spark, base_dir).select(KEY, *FEATURES, LABEL))
    return features.training_matrix(clean)


def assemble_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Feature arrays of every transaction whose 29 features are present
    (infinities allowed, label ignored)."""
    txns = read_card_txns(spark, base_dir).select(KEY, *FEATURES)
    present = cleaning.dedupe_txns(txns.where(cleaning.features_present()))
    return present.select(KEY, features.feature_array().alias("features"))


def _dictionary_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each transaction once, with no null or NaN among features and label."""
    txns = read_card_txns(spark, base_dir).select(KEY, *FEATURES, LABEL)
    return cleaning.dedupe_txns(cleaning.drop_missing(txns))


def label_index_fit(spark: SparkSession, base_dir: str) -> DataFrame:
    """The label dictionary: every label value ranked by descending row count, ties by text."""
    return features.label_index_fit(_dictionary_rows(spark, base_dir))


def label_encode(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each transaction's label replaced by its index in the fitted dictionary."""
    rows = _dictionary_rows(spark, base_dir)
    return features.label_encode_by_table(rows.select(KEY, LABEL), features.label_index_fit(rows))


def label_decode(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score-log predictions decoded through the dictionary of clean rows."""
    clean = cleaning.clean_transactions(read_card_txns(spark, base_dir).select(KEY, *FEATURES, LABEL))
    labels = features.label_dictionary(features.label_counts(clean))
    log = read_table(spark, base_dir, "score_log").where(F.col("score").isNotNull())
    pred = log.select(
        "score_id", "model_id", F.when(F.col("score") > 0.5, 1.0).otherwise(0.0).alias("prediction")
    )
    return features.label_decode(pred, labels)


def train_test_split(spark: SparkSession, base_dir: str, train_share: float = 0.7, seed: int = 42) -> DataFrame:
    """The subset, train or test, of each clean transaction, from its key and the seed alone."""
    clean = cleaning.clean_transactions(read_card_txns(spark, base_dir).select(KEY, *FEATURES, LABEL))
    return sampling.with_subset(clean.select(KEY), KEY, train_share, seed)


def label_feedback_merge(spark: SparkSession, base_dir: str) -> DataFrame:
    """Merge the reports into the current-label table keyed by txn_id.

    The table is rebuilt from the valid reports (each counted once) and the
    feed, so a rerun with the same reports writes the same table."""
    txns = read_card_txns(spark, base_dir)
    merged = reports.label_feedback_merge(txns, read_table(spark, base_dir, "label_feedback"))
    path = f"{job_dir(spark, 'current_labels', input_key(base_dir))}/table"
    return write_table(merged, path)


# -------------------------------------------------------------- score log


def _pairs(spark: SparkSession, base_dir: str, extra=None) -> DataFrame:
    """Current score of each (transaction, scorer) with the feed's 0/1 label."""
    return scores.scored_pairs(
        read_table(spark, base_dir, "score_log"), read_card_txns(spark, base_dir), extra
    )


def score_log_latest(spark: SparkSession, base_dir: str) -> DataFrame:
    """The current (latest non-null) score of each transaction under each scorer."""
    return scores.score_log_latest(read_table(spark, base_dir, "score_log"))


def hard_auc(spark, base_dir):
    """Confusion counts and ROC area of the 0/1 predictions (score > 0.5) per scorer."""
    return monitoring.hard_auc(_pairs(spark, base_dir))


def ranking_auc(spark, base_dir):
    """Exact ROC area of the scores per scorer, ties counting half."""
    return monitoring.ranking_auc_by_model(_pairs(spark, base_dir))


def ranking_auc_binned(spark, base_dir):
    """ROC area per scorer from about a thousand quantile thresholds, in one aggregation."""
    return monitoring.ranking_auc_binned_by_model(_pairs(spark, base_dir))


def binary_accuracy(spark, base_dir):
    """Share of pairs whose thresholded score matches the label, per scorer."""
    return monitoring.accuracy_by_model(_pairs(spark, base_dir))


def binary_cross_entropy(spark, base_dir):
    """Mean log loss of the scores per scorer."""
    return monitoring.log_loss_by_model(_pairs(spark, base_dir))


def holdout_error(spark, base_dir):
    """One minus hard AUC and one minus accuracy per scorer."""
    return monitoring.holdout_error(_pairs(spark, base_dir))


def confusion_counts(spark, base_dir):
    """Confusion counts, precision and recall per scorer at thresholds 0.1 to 0.9."""
    return monitoring.confusion_counts(_pairs(spark, base_dir))


def roc_curve(spark, base_dir):
    """True and false positive rates per scorer at every distinct score."""
    return monitoring.roc_by_model(_pairs(spark, base_dir))


def model_metrics_from_log(spark, base_dir):
    """Every metric per scorer side by side, ranked by ranking AUC."""
    return monitoring.model_metrics_from_log(_pairs(spark, base_dir))


def daily_model_metrics(spark, base_dir):
    """Per scorer and UTC day of the charge: counts, ranking AUC, hard AUC and log loss."""
    return monitoring.daily_model_metrics(_pairs(spark, base_dir, ["event_ts"]))


def merchant_capture_rates(spark, base_dir):
    """Per scorer and merchant: frauds caught and genuine charges flagged."""
    return monitoring.merchant_capture_rates(_pairs(spark, base_dir, ["merchant_id"]))


def calibrate_scorers(spark, base_dir):
    """Per scorer, the fraud probability that each range of its scores stands for."""
    return monitoring.calibrate_scorers(_pairs(spark, base_dir))


def compare_scorers_paired(spark, base_dir):
    """Difference of each two scorers' ranking AUC on shared transactions, with its error."""
    return monitoring.compare_scorers_paired(_pairs(spark, base_dir))


def card_history_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """What was known of each transaction's card and merchant when the card was charged."""
    return history.card_history_features(read_card_txns(spark, base_dir), read_table(spark, base_dir, "label_feedback"))


# -------------------------------------------------------------- experiments


def logreg_experiment(spark, base_dir):
    """Logistic regression, ten iterations, 70/30 split: one minus the hard-prediction AUC."""
    return experiments.logreg_experiment(spark, read_card_txns(spark, base_dir))


def forest_experiment(spark, base_dir):
    """Ten-tree forest of depth five, 70/30 split: one minus the hard-prediction AUC."""
    return experiments.forest_experiment(spark, read_card_txns(spark, base_dir))


def forest_experiment_all_labels(spark, base_dir):
    """The forest over every numeric label as a class, any index above 0 positive."""
    return experiments.forest_experiment_all_labels(spark, read_card_txns(spark, base_dir))


def dense_net_experiment(spark, base_dir, shards: int = SHARDS):
    """The 29-128-64-1 network trained across the cluster, 80/20 split: test loss and error."""
    return experiments.dense_net_experiment(spark, read_card_txns(spark, base_dir), shards=shards)


def compare_models(spark, base_dir):
    """The three models on one shared 80/20 split, with the same held-out metrics and run time."""
    return experiments.compare_models(spark, read_card_txns(spark, base_dir))


def experiment_test_scores(spark, base_dir, model: str = "logreg"):
    """The scored held-out rows of one experiment (model: logreg, forest or dense_net)."""
    return experiments.experiment_test_scores(spark, read_card_txns(spark, base_dir), model)


def relabelled_logreg_experiment(spark, base_dir, train_share: float = 0.7, seed: int = 42):
    """The logistic experiment on labels corrected by later fraud reports."""
    # One de-duplicating shuffle of the feed; reports are reduced to one
    # winner per transaction before they meet it.
    feats = cleaning.dedupe_txns(
        read_card_txns(spark, base_dir).select(KEY, *FEATURES, LABEL).where(cleaning.features_finite())
    )
    winners = reports.report_winners(reports.valid_reports(read_table(spark, base_dir, "label_feedback")))
    current = F.when(F.col("w").isNotNull(), F.col("w.label")).otherwise(F.col(LABEL))
    rows = (
        feats.join(winners.select(KEY, "w"), KEY, "left")
        .withColumn("label", current)
        .where(F.col("label").isin(0.0, 1.0))
        .withColumn("_relabelled", ~F.col("label").eqNullSafe(F.col(LABEL)))
    )
    rows = experiments.materialize(rows)
    n_relabelled = rows.agg(F.count_if("_relabelled").cast("long").alias("n")).first()["n"]
    model_rows = rows.select(KEY, *FEATURES, F.col("label").alias(LABEL))
    result = experiments.logistic_experiment(
        spark, model_rows, "logreg_relabelled", KEY, train_share, seed, 10,
        extra={"n_relabelled": F.lit(n_relabelled).cast("long")},
    )
    return result.select(
        "model", "metric", "n_train", "n_test", "n_relabelled", "tp", "fp", "fn", "tn", "test_error"
    )


def history_logreg_experiment(spark, base_dir, train_share: float = 0.7, seed: int = 42, max_iter: int = 10):
    """The logistic experiment without and with the card's and merchant's past, on the
    same rows: how much the past helps. A card's first charge counts as one after
    ``FIRST_CHARGE_SECONDS``. The scored test rows are written beside the result."""
    seen = card_history_features(spark, base_dir).fillna(FIRST_CHARGE_SECONDS, ["seconds_since_last"])
    rows = experiments.materialize(_clean_rows(spark, base_dir).join(seen, KEY), "history_experiment")
    train = sampling.is_train(F.col(KEY), train_share, seed)
    sets = {"base": FEATURES, "history": FEATURES + history.HISTORY}
    scores = []
    for name, columns in sets.items():
        model = fit_logreg(rows.where(train), max_iter, features=columns)
        p = linear_probability(model.intercept, list(model.coefficients), columns)
        scores.append(F.struct(F.lit(name).alias("feature_set"), p.alias("score")))
    scored = rows.where(~train).select(KEY, F.col(LABEL).alias("y"), F.inline(F.array(*scores)))
    scored = write_table(scored, f"{run_dir(spark, 'history_experiment')}/test_scores")
    n_train = F.lit(rows.where(train).count()).cast("long").alias("n_train")
    columns = ["tp", "fp", "fn", "tn", "hard_auc", "ranking_auc", "log_loss"]
    return full_metrics(scored, ["feature_set"]).select("feature_set", n_train, F.col("n").alias("n_test"), *columns)


def _clean_rows(spark, base_dir):
    """The clean table projected to the key, the 29 features and the label."""
    return cleaning.clean_transactions(read_card_txns(spark, base_dir).select(KEY, *FEATURES, LABEL))


def logreg_fit(spark, base_dir, max_iter: int = 10):
    """Coefficients of the ten-iteration logistic regression on all clean rows."""
    model = fit_logreg(_clean_rows(spark, base_dir), max_iter)
    return coefficient_rows(spark, model.intercept, list(model.coefficients))


def logreg_fit_converged(spark, base_dir):
    """Maximum-likelihood logistic coefficients on all clean rows."""
    intercept, weights = fit_logreg_converged(_clean_rows(spark, base_dir))
    return coefficient_rows(spark, intercept, weights)


def save_model_rows(spark: SparkSession, rows: DataFrame, models_dir: str) -> DataFrame:
    """Write model rows into a weights table partitioned by model_id; a save
    replaces an earlier save of the same model as a whole."""
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("model_id").parquet(
        models_dir
    )
    model_ids = [r["model_id"] for r in rows.select("model_id").distinct().collect()]
    # A declared schema keeps names such as 0012 text.
    table = spark.read.schema("layer int, unit int, input int, weight double, model_id string").parquet(models_dir)
    return table.where(F.col("model_id").isin(model_ids)).select(
        "model_id", "layer", "unit", "input", "weight"
    )


def logreg_train_save(spark, base_dir, model_id: str = "lr-trained"):
    """Fit the logistic model on all clean rows and save it in the weights layout."""
    model = fit_logreg(_clean_rows(spark, base_dir), 10)
    rows = weight_rows(spark, model_id, model.intercept, list(model.coefficients))
    models_dir = f"{job_dir(spark, 'saved_models', input_key(base_dir))}/model_weights"
    return save_model_rows(spark, rows, models_dir)


def score_pending_transactions(spark, base_dir):
    """Fit on all clean labelled rows; score the rows whose label is still
    unknown. The fitted model is applied as a column expression."""
    txns = read_card_txns(spark, base_dir)
    model = fit_logreg(_clean_rows(spark, base_dir), 10)
    pending = cleaning.dedupe_txns(
        txns.select(KEY, "event_ts", "merchant_id", *FEATURES, LABEL).where(
            F.col(LABEL).isNull() & cleaning.features_finite()
        )
    )
    p = linear_probability(model.intercept, list(model.coefficients))
    out = saved.scored(pending, p, [KEY, "event_ts", "merchant_id"])
    return write_table(out, f"{run_dir(spark, 'score_pending')}/scored")


def forest_fit(spark, base_dir, num_trees: int = 10, max_depth: int = 5, seed: int = 42):
    """Fit the ten-tree forest on all clean rows and return it in the node layout."""
    clean = _clean_rows(spark, base_dir)
    assembled = feature_vector_assembler().transform(clean.select(*FEATURES, F.col(LABEL).alias("label")))
    est = forest_estimator(num_trees, max_depth, seed, label_col="label")
    model = est.fit(assembled)
    path = f"{run_dir(spark, 'forest_fit')}/model"
    nodes = forest_node_table(spark, model, path, "forest-trained", positive_slot=1)
    return write_table(nodes, f"{path}-nodes")


def _fit_net_on_clean(spark, base_dir, shards, epochs=10):
    """Train the network on all clean rows."""
    return dense_net_fit(features.training_matrix(_clean_rows(spark, base_dir)), epochs=epochs, shards=shards)


def dense_net_fit_job(spark, base_dir, model_id: str = "dense-net-trained", shards: int = SHARDS):
    """Train on all clean rows; save the weights; return the epoch history."""
    net = _fit_net_on_clean(spark, base_dir, shards)
    models_dir = f"{job_dir(spark, 'saved_models', input_key(base_dir))}/model_weights"
    save_model_rows(spark, net_weight_rows(spark, model_id, net), models_dir)
    return history_table(spark, net)


def dense_net_weights(spark, base_dir, model_id: str = "dense-net-trained", shards: int = SHARDS):
    """Train the network on all clean rows and return its saved weights."""
    net = _fit_net_on_clean(spark, base_dir, shards)
    models_dir = f"{job_dir(spark, 'saved_models', input_key(base_dir))}/model_weights"
    return save_model_rows(spark, net_weight_rows(spark, model_id, net), models_dir)


# ------------------------------------------------------------ saved models


def _scorable(spark, base_dir, extra=None):
    """Each transaction once with finite features, label not looked at."""
    cols = [KEY, *(extra or []), *FEATURES]
    return cleaning.scorable_transactions(read_card_txns(spark, base_dir), cols)


def logreg_score_saved(spark, base_dir, model_id: str = "lr-2026-02"):
    """Fraud probability and prediction of every scorable transaction under a saved linear model."""
    p = saved.logreg_probability_saved(read_table(spark, base_dir, "model_weights"), model_id)
    out = saved.scored(_scorable(spark, base_dir), p)
    return write_table(out, f"{run_dir(spark, 'logreg_score_saved')}/scored")


def dense_net_score_saved(spark, base_dir, model_id: str = "nn-2026-02"):
    """Fraud probability and prediction of every scorable transaction under the saved network."""
    p = saved.net_probability_saved(read_table(spark, base_dir, "model_weights"), model_id)
    out = saved.scored(_scorable(spark, base_dir), p)
    return write_table(out, f"{run_dir(spark, 'dense_net_score_saved')}/scored")


def forest_score_saved(spark, base_dir, model_id: str = "rf-2026-02"):
    """Fraud probability and prediction of every scorable transaction under the saved forest."""
    p = saved.forest_probability_saved(read_table(spark, base_dir, "forest_nodes"), model_id)
    out = saved.scored(_scorable(spark, base_dir), p)
    return write_table(out, f"{run_dir(spark, 'forest_score_saved')}/scored")


def score_all_saved_models(spark, base_dir):
    """The three saved models on every clean row, one scan: the three
    probabilities are computed side by side, then unpivoted by model."""
    weights = read_table(spark, base_dir, "model_weights")
    nodes = read_table(spark, base_dir, "forest_nodes")
    probs = {
        "lr-2026-02": saved.logreg_probability_saved(weights, "lr-2026-02"),
        "nn-2026-02": saved.net_probability_saved(weights, "nn-2026-02"),
        "rf-2026-02": saved.forest_probability_saved(nodes, "rf-2026-02"),
    }
    clean = _clean_rows(spark, base_dir)
    wide = clean.select(KEY, F.col(LABEL).alias("y"), *[p.alias(f"p_{i}") for i, p in enumerate(probs.values())])
    long = wide.select(
        KEY, "y",
        F.explode(
            F.array(*[
                F.struct(F.lit(m).alias("model_id"), F.col(f"p_{i}").alias("score"))
                for i, m in enumerate(probs)
            ])
        ).alias("m"),
    ).select(KEY, "y", "m.model_id", "m.score")
    # Written once: the metrics read the scores several times.
    m = full_metrics(write_table(long, f"{run_dir(spark, 'score_all_saved_models')}/scores"), ["model_id"])
    return m.select("model_id", "n", "tp", "fp", "fn", "tn", "hard_auc", "ranking_auc", "accuracy", "log_loss")


def alert_reasons(spark, base_dir, model_id: str = "lr-2026-02"):
    """Why a saved linear model flags a transaction: the three features that raise its score most."""
    rows = write_table(_scorable(spark, base_dir), f"{run_dir(spark, 'alert_reasons')}/rows")
    return explain.alert_reasons(rows, *saved.linear_weights_saved(read_table(spark, base_dir, "model_weights"), model_id))


def saved_model_importance(spark, base_dir):
    """How much worse each saved model ranks the archive's fraud once a feature is mixed up."""
    models = {kind: read_table(spark, base_dir, name) for kind, name in release.TABLES.items()}
    return explain.feature_importance(models, experiments.experiment_rows(read_card_txns(spark, base_dir, "card_txns_archive")))


def saved_model_validate(spark, base_dir):
    """Whether each saved model is complete and well formed, with the first problem found."""
    return saved.saved_model_validate(
        read_table(spark, base_dir, "model_weights"), read_table(spark, base_dir, "forest_nodes")
    )


def release_saved_models(spark, base_dir):
    """Release the delivered model versions over the saved ones and compare both on
    clean transactions. The saved tables are the first version of a fresh store."""
    store = f"{run_dir(spark, 'release_saved_models')}/models"
    release.publish({kind: read_table(spark, base_dir, name) for kind, name in release.TABLES.items()}, store)
    delivered = {kind: read_table(spark, base_dir, f"{name}_new") for kind, name in release.TABLES.items()}
    return release.release_models(store, delivered, _clean_rows(spark, base_dir))


# ----------------------------------------------------------------- landing


def _lines(spark, base_dir):
    """The delivered CSV lines."""
    return read_table(spark, base_dir, "txn_lines")


def landing_positional_scan(spark, base_dir):
    """Every non-blank delivered line bound by position to the 30-double schema."""
    return landing.positional_scan(_lines(spark, base_dir))


def _classified(spark, base_dir) -> DataFrame:
    """The classified lines, written once per run so that parsed rows,
    quarantine and layout all come from one parse."""
    return write_table(landing.classify_lines(_lines(spark, base_dir)), f"{run_dir(spark, 'landing')}/classified")


def append_new_rows(spark: SparkSession, df: DataFrame, path: str, key: str) -> DataFrame:
    """Append the rows of ``df`` whose ``key`` is not yet in the table at
    ``path``, as one part that counts only once it is whole; rerunning after a
    stop therefore neither adds a row twice nor loses one."""
    if committed_parts(spark, path, "run"):
        df = df.join(spark.read.schema(df.schema).parquet(path).select(key), key, "left_anti").select(*df.columns)
    commit_part(df, path, "run", uuid.uuid4().hex)
    return spark.read.schema(df.schema).parquet(path).select(*df.columns)


def landing_parse(spark, base_dir):
    """Typed rows of the lines that parse, appended to a table once per line."""
    parsed, _ = landing.split_classified(_classified(spark, base_dir))
    path = f"{job_dir(spark, 'landing', input_key(base_dir))}/parsed"
    return append_new_rows(spark, parsed, path, "line_id")


def landing_quarantine(spark, base_dir):
    """Lines that yield no row, with the reason, appended to their own table."""
    _, quarantined = landing.split_classified(_classified(spark, base_dir))
    path = f"{job_dir(spark, 'landing', input_key(base_dir))}/quarantine"
    return append_new_rows(spark, quarantined, path, "line_id")


def landing_batch_layout(spark, base_dir):
    """Per delivered file: header, expected field count and line outcomes."""
    return landing.landing_batch_layout(_lines(spark, base_dir))


def landing_clean(spark, base_dir):
    """Parsed rows with finite features and label 0 or 1, written as a table."""
    parsed, quarantined = landing.split_classified(_classified(spark, base_dir))
    out_dir = run_dir(spark, "landing_clean")
    write_table(quarantined, f"{out_dir}/quarantine")
    return write_table(landing.landing_clean(parsed), f"{out_dir}/clean")


def landing_logreg_experiment(spark, base_dir, train_share: float = 0.7, seed: int = 42):
    """Logistic experiment on the lines read by header name; unparsable lines
    are quarantined on the way."""
    parsed, quarantined = landing.split_classified(_classified(spark, base_dir))
    out_dir = run_dir(spark, "landing_logreg")
    write_table(quarantined, f"{out_dir}/quarantine")
    rows = landing.landing_clean(parsed).select("line_id", *FEATURES, LABEL)
    return experiments.logistic_experiment(
        spark, rows, "logreg_landing", "line_id", train_share, seed, 10, out_dir=out_dir
    )


def _positional_training_rows(spark, base_dir) -> DataFrame:
    """The headerless positional read with the plain cleaning:
    rows with a null or NaN value dropped, labels 0 and 1 kept."""
    scan = _written_scan(spark, base_dir)
    return cleaning.filter_binary_label(cleaning.drop_missing(scan, CSV_COLUMNS))


def _written_scan(spark, base_dir) -> DataFrame:
    """The positional scan, written once, so the cleaning, the split counts
    and the fit all read the same parsed rows without parsing again."""
    scan = landing.positional_scan(_lines(spark, base_dir))
    return write_table(scan, f"{run_dir(spark, 'positional_scan')}/scan")


def csv_logreg_experiment(spark, base_dir, train_share: float = 0.7, seed: int = 42):
    """The logistic experiment on the positional read of every delivered line."""
    rows = _positional_training_rows(spark, base_dir).select("line_id", *FEATURES, LABEL)
    return experiments.logistic_experiment(spark, rows, "logreg_csv", "line_id", train_share, seed, 10)


def forest_experiment_unseeded_positional(spark, base_dir):
    """The forest job in its original form: positional read (so header files
    shift by one column), no label filter, unseeded random split and forest,
    label indexed by frequency, and the AUC of the hard predictions in which
    every index above 0 counts as positive."""
    scan = _written_scan(spark, base_dir)
    # Infinite values pass the null drop but make every Spark ML fit fail;
    # they are dropped here so the job runs to the end.
    rows = experiments.materialize(cleaning.drop_missing(scan, CSV_COLUMNS).where(cleaning.features_finite()))
    indexer = StringIndexer(inputCol=LABEL, outputCol="indexedLabel", stringOrderType="frequencyDesc").fit(rows)
    assembled = feature_vector_assembler().transform(indexer.transform(rows))
    train, test = assembled.randomSplit([0.7, 0.3])
    model = RandomForestClassifier(labelCol="indexedLabel", featuresCol="features", numTrees=10).fit(train)
    scored = model.transform(test)
    auc = BinaryClassificationEvaluator(
        labelCol="indexedLabel", rawPredictionCol="prediction", metricName="areaUnderROC"
    ).evaluate(scored)
    counts = scored.agg(F.count(F.lit(1)).cast("long").alias("n_test")).first()["n_test"]
    n_train = train.count()
    return spark.createDataFrame(
        [("forest_unseeded_positional", "hard_auc", len(indexer.labels), n_train, counts, 1.0 - auc)],
        "model string, metric string, n_classes int, n_train bigint, n_test bigint, test_error double",
    )


# -------------------------------------------------------------------- runs


def run_spec_experiments(spark, base_dir):
    """Run every requested training run once; resumable after a stop."""
    from tabclass.plans.runs import run_spec_experiments as run_all

    results_dir = f"{job_dir(spark, 'run_specs', input_key(base_dir))}/results"
    return run_all(spark, read_table(spark, base_dir, "run_specs"), read_card_txns(spark, base_dir), results_dir)
