"""Quality of the production scorers, from their logged scores.

Every report starts from the scored pairs: the current score of each
(transaction, scorer) joined to the feed's 0/1 label. The log is shuffled
once on ``txn_id``; every report after that is an aggregate with a map-side
partial step, so the marketplace merchant or the dominant scorer is reduced
before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabclass.functions.isotonic import isotonic_blocks
from tabclass.functions.metrics import (
    binary_accuracy,
    binary_cross_entropy,
    binary_summary,
    confusion_at_thresholds,
    full_metrics,
    paired_difference,
    ranking_auc,
    ranking_auc_binned,
    roc_curve,
)
from tabclass.functions.numbers import utc_date
from tabclass.operators.scores import scored_pairs


def hard_auc(pairs: DataFrame) -> DataFrame:
    s = binary_summary(pairs, ["model_id"])
    return s.select("model_id", "tp", "fp", "fn", "tn", "hard_auc")


def ranking_auc_by_model(pairs: DataFrame) -> DataFrame:
    return ranking_auc(pairs, ["model_id"])


def ranking_auc_binned_by_model(pairs: DataFrame, bins: int = 1000) -> DataFrame:
    return ranking_auc_binned(pairs, ["model_id"], bins=bins)


def accuracy_by_model(pairs: DataFrame, threshold: float = 0.5) -> DataFrame:
    return binary_accuracy(pairs, ["model_id"], threshold=threshold)


def log_loss_by_model(pairs: DataFrame) -> DataFrame:
    return binary_cross_entropy(pairs, ["model_id"])


def holdout_error(pairs: DataFrame) -> DataFrame:
    """Both meanings of 'Test Error' per scorer: 1 - hard AUC, 1 - accuracy."""
    s = binary_summary(pairs, ["model_id"])
    rows = F.array(
        F.struct(F.lit("hard_auc").alias("metric"), (F.lit(1.0) - F.col("hard_auc")).alias("test_error")),
        F.struct(F.lit("accuracy").alias("metric"), (F.lit(1.0) - F.col("accuracy")).alias("test_error")),
    )
    return s.select("model_id", F.explode(rows).alias("r")).select("model_id", "r.metric", "r.test_error")


def confusion_counts(pairs: DataFrame) -> DataFrame:
    return confusion_at_thresholds(pairs, ["model_id"])


def roc_by_model(pairs: DataFrame) -> DataFrame:
    return roc_curve(pairs, ["model_id"])


def model_metrics_from_log(pairs: DataFrame) -> DataFrame:
    """Every metric side by side, ranked by ranking AUC (ties share the
    smaller rank). The rank window runs over one row per scorer."""
    m = full_metrics(pairs, ["model_id"])
    rank = F.rank().over(Window.orderBy(F.col("ranking_auc").desc_nulls_last())).cast("int")
    return m.select(
        "model_id", "n", "tp", "fp", "fn", "tn", "hard_auc", "ranking_auc", "accuracy", "log_loss",
        rank.alias("auc_rank"),
    )


def daily_model_metrics(pairs: DataFrame) -> DataFrame:
    """Per scorer and UTC day of the charge: n, frauds, ranking AUC, hard AUC
    and log loss."""
    daily = pairs.withColumn("day", utc_date(F.col("event_ts")))
    m = full_metrics(daily, ["model_id", "day"])
    return m.select(
        "model_id", "day", "n", (F.col("tp") + F.col("fn")).cast("long").alias("n_fraud"), "ranking_auc",
        "hard_auc", "log_loss",
    )


def merchant_capture_rates(pairs: DataFrame) -> DataFrame:
    """Per scorer and merchant: frauds caught and genuine charges flagged."""
    y = F.col("y") == 1.0
    flagged = F.col("score") > 0.5
    agg = pairs.groupBy("model_id", "merchant_id").agg(
        F.count(F.lit(1)).cast("long").alias("n"),
        F.count_if(y).cast("long").alias("n_fraud"),
        F.count_if(y & flagged).cast("long").alias("caught"),
        F.count_if(~y & flagged).cast("long").alias("false_alarms"),
    )
    return agg.withColumn("capture_rate", F.try_divide(F.col("caught").cast("double"), F.col("n_fraud")))


def calibrate_scorers(pairs: DataFrame) -> DataFrame:
    """Per scorer, ranges of scores with the share of fraud among them, rising
    from range to range: the best such map by squared error."""
    blocks = isotonic_blocks(pairs, ["model_id"])
    return blocks.select("model_id", "score_from", "score_to", "n", F.col("n_pos").alias("n_fraud"), "probability")


def compare_scorers_paired(pairs: DataFrame) -> DataFrame:
    """For each two scorers, whether one ranks fraud better than the other on the
    transactions that both scored."""
    return paired_difference(pairs, "txn_id", "model_id")
