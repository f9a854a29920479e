"""Later fraud reports and the current label of each transaction.

A report's label is typed by people ('1', ' 1 ', '1.0', 'fraud', ...). It is
read as a number after trimming; words give null. A valid report has label 0
or 1 and names a known transaction. The winner for a transaction is the valid
report with the latest ``reported_ts``, ties to the larger ``feedback_id``.
Picking it is a maximum over (reported_ts, feedback_id), which is
associative, commutative and idempotent, so reports can be merged in any order, in several runs, and a
rerun changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabclass.columns import KEY, LABEL
from tabclass.functions.latest import latest
from tabclass.functions.numbers import parse_number
from tabclass.operators.cleaning import dedupe_txns


def cast_report_labels(feedback: DataFrame) -> DataFrame:
    """(feedback_id, txn_id, reported_ts, label): label_text trimmed of white
    space and read as a decimal or scientific number, else null."""
    text = F.regexp_replace("label_text", r"(?U)^\s+|\s+$", "")
    return feedback.select(
        "feedback_id",
        KEY,
        "reported_ts",
        parse_number(text, allow_special=False).alias("label"),
    )


def valid_reports(feedback: DataFrame) -> DataFrame:
    """Reports with label 0 or 1, each delivered report once. Whether the
    transaction is known is settled when winners meet the feed."""
    labelled = cast_report_labels(feedback).where(F.col("label").isin(0.0, 1.0))
    return labelled.dropDuplicates(["feedback_id"])


def report_winners(reports: DataFrame) -> DataFrame:
    """Per transaction: the winning report and the number of valid reports."""
    agg = reports.groupBy(KEY).agg(
        *latest("reported_ts", "feedback_id", ["label"]),
        F.count(F.lit(1)).alias("n_reports"),
    )
    return agg.select(KEY, F.struct("reported_ts", "feedback_id", "label").alias("w"), "n_reports")


def current_labels(txns: DataFrame, winners: DataFrame) -> DataFrame:
    """One row per transaction of ``txns`` (txn_id, Class): the winner's label
    if any, else the feed's Class as delivered."""
    joined = txns.join(winners, KEY, "left")
    has = F.col("w").isNotNull()
    return joined.select(
        F.col(KEY),
        F.when(has, F.col("w.label")).otherwise(F.col(LABEL)).alias("label"),
        F.when(has, F.lit("feedback")).otherwise(F.lit("feed")).alias("label_source"),
        F.col("w.feedback_id").alias("feedback_id"),
        F.col("w.reported_ts").alias("label_ts"),
        F.coalesce(F.col("n_reports"), F.lit(0)).cast("long").alias("n_reports"),
    )


def label_feedback_merge(card_txns: DataFrame, feedback: DataFrame) -> DataFrame:
    """The current-label table: one row per distinct transaction.

    Reports are reduced to one winner per transaction (partial aggregation
    first, so a transaction with very many reports is collapsed map-side)
    before they meet the feed; winners for unknown transactions find no feed
    row and drop out of the left join from the feed."""
    txns = dedupe_txns(card_txns.select(KEY, LABEL))
    return current_labels(txns, report_winners(valid_reports(feedback)))
