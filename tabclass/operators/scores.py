"""Resolution of the production score log.

A scorer may score a transaction again later; the current score of a
(transaction, scorer) pair is its latest non-null score, ties going to the
larger ``score_id``. The per-pair aggregate runs a map-side partial step
before its shuffle, so a transaction scored very many times is collapsed
where its rows are; the join with the feed's labels then moves one row per
(transaction, scorer), at most one per scorer for any transaction.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabclass.columns import KEY, LABEL
from tabclass.functions.latest import latest
from tabclass.operators.cleaning import dedupe_txns


def score_log_latest(score_log: DataFrame) -> DataFrame:
    """One row per (txn_id, model_id) with a non-null score: the latest one."""
    logged = score_log.where(F.col("score").isNotNull())
    best = logged.groupBy(KEY, "model_id").agg(*latest("scored_ts", "score_id", ["score"]))
    return best.select("score_id", KEY, "model_id", "scored_ts", "score")


def labelled_txns(card_txns: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Each transaction once with Class exactly 0 or 1 (features not looked at)."""
    cols = [KEY, LABEL] + list(extra or [])
    return dedupe_txns(card_txns.select(*cols).where(F.col(LABEL).isin(0.0, 1.0)))


def scored_pairs(score_log: DataFrame, card_txns: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Current scores joined to the feed's 0/1 label: (txn_id, model_id,
    score_id, scored_ts, score, y, *extra). Both sides are reduced before the
    join: the feed to one row per transaction, the log to one row per pair."""
    latest = score_log_latest(score_log)
    labels = labelled_txns(card_txns, extra).withColumnRenamed(LABEL, "y")
    return latest.join(labels, KEY, "inner")
