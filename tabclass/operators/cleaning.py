"""Cleaning of the transaction feed.

The feed can deliver a transaction twice (identical rows), and features and
labels can be null, NaN, infinite or out of range. Row-wise tests are applied
before the de-duplication so that the one shuffle on ``txn_id`` carries only
rows that survive; this is exact because the copies of a transaction are
identical.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabclass.columns import FEATURES, KEY, LABEL
from tabclass.functions.numbers import all_of, is_finite, is_present


def dedupe_txns(df: DataFrame, key: str = KEY) -> DataFrame:
    """One row per ``key``. Copies are identical, so any copy is the row.

    ``dropDuplicates`` is a hash aggregate with a map-side partial step, so a
    transaction repeated many times is reduced before the shuffle.
    """
    return df.dropDuplicates([key])


def drop_missing(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Drop rows with a null or NaN in any of ``cols`` (default: the 29
    features and the label). Infinities are present values and stay."""
    cols = cols if cols is not None else FEATURES + [LABEL]
    return df.where(all_of([is_present(F.col(c)) for c in cols]))


def cast_label(df: DataFrame, label: str = LABEL) -> DataFrame:
    """Replace the label by its value as a double; text that is not a number
    becomes null (``try_cast``, so ANSI mode does not raise)."""
    return df.withColumn(label, F.col(label).try_cast("double"))


def filter_binary_label(df: DataFrame, label: str = LABEL) -> DataFrame:
    """Keep rows whose label is exactly 0 or 1."""
    return df.where(F.col(label).isin(0.0, 1.0))


def features_finite(cols: list[str] | None = None):
    cols = cols if cols is not None else FEATURES
    return all_of([is_finite(F.col(c)) for c in cols])


def features_present(cols: list[str] | None = None):
    cols = cols if cols is not None else FEATURES
    return all_of([is_present(F.col(c)) for c in cols])


def clean_transactions(card_txns: DataFrame) -> DataFrame:
    """The training-ready table: each transaction once, all 29 features finite,
    label exactly 0 or 1. Zero and negative amounts stay."""
    kept = card_txns.where(features_finite() & F.col(LABEL).isin(0.0, 1.0))
    return dedupe_txns(kept)


def scorable_transactions(card_txns: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Each transaction once, with finite features; the label is not looked at."""
    selected = card_txns.select(cols) if cols is not None else card_txns
    return dedupe_txns(selected.where(features_finite()))


# Cleaning outcomes in the order they are tested; a row gets the first that
# applies. Codes keep the per-transaction aggregate on fixed-width buffers.
REASONS = ["missing_feature", "infinite_feature", "missing_label", "bad_label", "kept"]


def reject_code() -> F.Column:
    """Index in REASONS of the first cleaning test a row fails."""
    return (
        F.when(~features_present(), 0)
        .when(~features_finite(), 1)
        .when(~is_present(F.col(LABEL)), 2)
        .when(~F.col(LABEL).isin(0.0, 1.0), 3)
        .otherwise(4)
    )


def clean_reject_summary(card_txns: DataFrame) -> DataFrame:
    """Rows per reason they did not reach the clean table.

    Each transaction is reduced to one row with its copy count; every copy
    after the first is a 'repeat'. The first aggregate has a map-side partial
    step, and the second runs over at most six reasons.
    """
    per_txn = card_txns.groupBy(KEY).agg(
        F.count(F.lit(1)).alias("copies"),
        F.min(reject_code()).alias("code"),
    ).withColumn("reason", F.element_at(F.array(*[F.lit(r) for r in REASONS]), F.col("code") + 1))
    counted = per_txn.select(
        F.explode(
            F.array(
                F.struct(F.col("reason").alias("reason"), F.lit(1).cast("long").alias("n")),
                F.struct(F.lit("repeat").alias("reason"), (F.col("copies") - 1).alias("n")),
            )
        ).alias("r")
    ).select("r.*")
    return (
        counted.where(F.col("n") > 0)
        .groupBy("reason")
        .agg(F.sum("n").cast("long").alias("n_rows"))
    )
