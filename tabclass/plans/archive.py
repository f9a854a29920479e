"""Jobs over last month's archived transactions: whether models trained on them
hold up on the current feed, and whether the feed still looks like them.
"""

from __future__ import annotations

from functools import partial

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabclass.columns import FEATURES, KEY, LABEL
from tabclass.functions.distance import fit_spread, mahalanobis
from tabclass.functions.metrics import counts_above, full_metrics, roc_curve
from tabclass.functions.numbers import is_finite
from tabclass.models.forest import forest_estimator
from tabclass.models.logreg import logreg_estimator, pipeline_fit, positive_probability
from tabclass.operators.cleaning import dedupe_txns, scorable_transactions
from tabclass.operators.features import label_counts, label_dictionary
from tabclass.operators.sampling import split_bucket
from tabclass.plans.experiments import experiment_rows, fit_and_score, materialize
from tabclass.runtime import run_dir, side_by_side, write_table
from tabclass.sources.tables import read_card_txns

ARCHIVE = "card_txns_archive"
MODELS = ("logreg", "forest", "dense_net")
SLOWEST_FIRST = MODELS[::-1]  # the order in which fits that run side by side end soonest
KS_LIMIT = 1.358  # times sqrt(1/n + 1/m): the two-sample distance that chance exceeds in 5 % of cases


def union(tables: list[DataFrame]) -> DataFrame:
    out = tables[0]
    for table in tables[1:]:
        out = out.unionByName(table)
    return out


def archive_and_feed(spark: SparkSession, base_dir: str, extra: tuple[str, ...] = ()) -> tuple[DataFrame, DataFrame]:
    """The clean rows of the archive, without transactions that the feed holds too, and
    those of the feed; each written once."""
    feed = read_card_txns(spark, base_dir)
    archived = experiment_rows(read_card_txns(spark, base_dir, ARCHIVE), extra).join(feed.select(KEY), KEY, "left_anti")
    return materialize(archived), materialize(experiment_rows(feed, extra))


def archive_backtest(spark: SparkSession, base_dir: str, seed: int = 42) -> DataFrame:
    """Each model trained on the archive and tested on the current feed.
    Transactions that the feed holds too never train. The scored test rows are
    written by model."""
    train, test = archive_and_feed(spark, base_dir)
    labels, folder = label_dictionary(label_counts(train)), run_dir(spark, "archive_backtest")
    scored = []
    for model in MODELS:
        scores = fit_and_score(spark, model, train, test, labels, seed).withColumn("model", F.lit(model))
        scored.append(write_table(scores, f"{folder}/scores/{model}"))
    best_first = Window.orderBy(F.col("ranking_auc").desc_nulls_last())
    result = full_metrics(union(scored), ["model"], "y", "probability").select(
        "model", F.lit(train.count()).cast("long").alias("n_train"), F.col("n").alias("n_test"), "tp", "fp", "fn", "tn",
        "hard_auc", "ranking_auc", "accuracy", "log_loss", F.rank().over(best_first).cast("int").alias("auc_rank"),
    )
    return write_table(result, f"{folder}/result")


def cross_validate_models(spark: SparkSession, base_dir: str, folds: int = 5, seed: int = 42) -> DataFrame:
    """Mean and spread of each model's error and ranking area over ``folds``
    folds of the archive. A row's fold follows from its key and the seed. One
    row per model and fold is written beside the result."""
    rows = materialize(experiment_rows(read_card_txns(spark, base_dir, ARCHIVE)))
    labels, folder = label_dictionary(label_counts(rows)), run_dir(spark, "cross_validate")
    fold = split_bucket(F.col(KEY), seed) % folds

    def score(model: str, i: int) -> DataFrame:
        scores = fit_and_score(spark, model, rows.where(fold != i), rows.where(fold == i), labels, seed)
        return write_table(scores.withColumns({"model": F.lit(model), "fold": F.lit(i)}), f"{folder}/scores/{model}-{i}")

    scored = side_by_side(spark, [partial(score, model, i) for model in SLOWEST_FIRST for i in range(folds)])
    by_fold = full_metrics(union(scored), ["model", "fold"], "y", "probability")
    by_fold = write_table(by_fold.withColumn("error", 1 - F.col("hard_auc")), f"{folder}/folds")
    return by_fold.groupBy("model").agg(
        F.sum("n").alias("n_tested"), F.count("error").cast("int").alias("n_folds"),
        F.avg("error").alias("error_mean"), F.stddev_samp("error").alias("error_sd"),
        F.avg("ranking_auc").alias("auc_mean"), F.stddev_samp("ranking_auc").alias("auc_sd"),
    )


def fit_reload_decode(spark: SparkSession, base_dir: str, seed: int = 42) -> DataFrame:
    """Fit encoding, features, classifier and decoding as one unit on the
    archive, save it, and score the feed with the reloaded unit. Labels of the
    feed are not looked at."""
    rows = materialize(experiment_rows(read_card_txns(spark, base_dir, ARCHIVE)))
    asked = materialize(scorable_transactions(read_card_txns(spark, base_dir), [KEY, *FEATURES]))
    labels, folder = label_dictionary(label_counts(rows)), run_dir(spark, "fit_reload_decode")
    scored = []
    for name, estimator in (("logreg", logreg_estimator()), ("forest", forest_estimator(seed=seed))):
        pipeline_fit(rows, labels, estimator).save(f"{folder}/{name}")
        found = PipelineModel.load(f"{folder}/{name}").transform(asked)
        scored.append(found.select(
            F.lit(name).alias("model"), KEY, positive_probability(labels).alias("probability"), "prediction", "predictedLabel"
        ))
    return write_table(union(scored), f"{folder}/scored")


def _usable_counts(rows: DataFrame, side: str) -> DataFrame:
    """For each feature, how many values are finite and the share that is not."""
    n = F.count(F.lit(1))
    usable = {f: F.count_if(is_finite(F.col(f))) for f in FEATURES}
    features = [
        F.struct(F.lit(f).alias("feature"), u.alias(f"n_{side}"), F.try_divide((n - u).cast("double"), n).alias(f"unusable_{side}"))
        for f, u in usable.items()
    ]
    return rows.agg(F.array(*features).alias("features")).select(F.inline("features"))


def feature_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which features are distributed otherwise in the feed than in the archive,
    by the exact two-sample Kolmogorov-Smirnov distance.

    With the table as the label and the value as the score, a feature's ROC curve
    holds both tables' shares at or above every value, so the distance is the
    largest gap between its two rates."""
    sides = {"archive": ARCHIVE, "feed": "card_txns"}
    rows = {s: materialize(dedupe_txns(read_card_txns(spark, base_dir, t).select(KEY, *FEATURES))) for s, t in sides.items()}
    values = union([
        table.select(F.lit(float(side == "archive")).alias("y"), F.inline(F.array(*(
            F.struct(F.lit(i).alias("place"), F.col(f).alias("value")) for i, f in enumerate(FEATURES, 1)
        )))).where(is_finite(F.col("value")))
        for side, table in rows.items()
    ])
    gaps = roc_curve(values, ["place"], "y", "value", store=False).groupBy("place").agg(F.max(F.abs(F.col("tpr") - F.col("fpr"))).alias("ks"))
    gaps = gaps.select(F.element_at(F.lit(FEATURES), F.col("place")).alias("feature"), "ks")
    counts = _usable_counts(rows["archive"], "archive").join(_usable_counts(rows["feed"], "feed"), "feature")
    limit = KS_LIMIT * F.sqrt(F.try_divide(F.lit(1.0), "n_archive") + F.try_divide(F.lit(1.0), "n_feed"))
    return counts.join(gaps, "feature", "left").select(
        "feature", "n_archive", "n_feed", "unusable_archive", "unusable_feed", "ks", (F.col("ks") > limit).alias("drifted")
    )


def unusual_transactions(spark: SparkSession, base_dir: str, decimals: int = 9) -> DataFrame:
    """How far each transaction lies from those of the archive, and the share of the archive that
    lies at least as far. Labels are not looked at. Both are null if the archive's features do not
    vary independently. Distances are compared to ``decimals`` places."""
    archive, feed = (
        materialize(scorable_transactions(read_card_txns(spark, base_dir, table), [KEY, *FEATURES])) for table in (ARCHIVE, "card_txns")
    )
    spread = fit_spread(archive, FEATURES)
    if spread is None:
        missing = F.lit(None).cast("double")
        return feed.select(KEY, missing.alias("distance"), missing.alias("tail_share"))
    sides = [
        rows.select(KEY, F.lit(in_archive).alias("y"), mahalanobis(spread).alias("distance")).withColumn("s", F.round("distance", decimals))
        for rows, in_archive in ((archive, 1.0), (feed, 0.0))
    ]
    placed = materialize(union(sides))
    shares = counts_above(placed, None, "y", "s").select("s", (F.col("pos_from") / F.col("n_pos")).alias("tail_share"))
    return placed.where("y = 0").join(shares, "s").select(KEY, "distance", "tail_share")
