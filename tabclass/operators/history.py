"""What was known about a card and a merchant when a card was charged.

One test card or marketplace merchant can hold a large share of all transactions, so
none of this walks a card's or merchant's transactions. Charges are first added up for
each instant; a sum over the last 24 hours is then a running sum in which every charge is
taken back once it is older. Amounts are added as decimals, so what is taken back leaves
nothing behind.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabclass.columns import KEY
from tabclass.functions.numbers import is_finite
from tabclass.functions.ordered import DAY_MICROS, sums_before
from tabclass.operators.cleaning import dedupe_txns
from tabclass.operators.reports import cast_report_labels
from tabclass.runtime import run_dir, write_table

HISTORY = ["card_n_24h", "card_amount_24h", "seconds_since_last", "merchant_frauds_known"]


def card_history(txns: DataFrame) -> DataFrame:
    """(card_id, at, card_n_24h, card_amount_24h, last): for each instant at which a card
    (of ``txns``: card_id, at, amount) was charged, its charges before."""
    charges = txns.groupBy("card_id", "at").agg(F.count(F.lit(1)).alias("n"), F.coalesce(F.sum("amount"), F.lit(0)).alias("amount"))
    counted = F.struct("at", "n", "amount", F.col("at").alias("last"), F.lit(True).alias("asked"))
    # A charge exactly 24 hours old still counts: it is taken back strictly after that instant.
    expired = F.struct(
        (F.col("at") + DAY_MICROS).alias("at"), (-F.col("n")).alias("n"), (-F.col("amount")).alias("amount"), F.lit(None).cast("long").alias("last"), F.lit(False).alias("asked")
    )
    events = charges.select("card_id", F.inline(F.array(counted, expired)))
    before = sums_before(events, "card_id", "at", ["n", "amount"], ["last"]).where("asked")
    return before.select("card_id", "at", F.col("n").alias("card_n_24h"), F.col("amount").cast("double").alias("card_amount_24h"), "last")


def merchant_history(txns: DataFrame, feedback: DataFrame) -> DataFrame:
    """(merchant_id, at, merchant_frauds_known): for each instant at which a merchant
    charged a card, its transactions reported as fraud before."""
    reported = cast_report_labels(feedback).where("label = 1").groupBy(KEY).agg(F.min(F.unix_micros("reported_ts")).alias("at"))
    frauds = txns.select(KEY, "merchant_id").join(reported, KEY).groupBy("merchant_id", "at").agg(F.count(F.lit(1)).alias("n"))
    asked = txns.select("merchant_id", "at").distinct()
    events = frauds.withColumn("asked", F.lit(False)).unionByName(asked.select("*", F.lit(0).cast("long").alias("n"), F.lit(True).alias("asked")))
    before = sums_before(events, "merchant_id", "at", ["n"]).where("asked")
    return before.select("merchant_id", "at", F.col("n").alias("merchant_frauds_known"))


def card_history_features(card_txns: DataFrame, feedback: DataFrame) -> DataFrame:
    """One row per transaction: txn_id and the columns of ``HISTORY``.

    ``card_n_24h`` and ``card_amount_24h`` cover the card's strictly earlier charges of the
    last 24 hours; ``seconds_since_last`` is null for its first charge;
    ``merchant_frauds_known`` counts the merchant's transactions that some report made
    before this charge calls fraud. Charges at the same instant do not see each other, and
    later charges and reports change nothing."""
    amount = F.when(is_finite(F.col("Amount")), F.col("Amount").try_cast("decimal(28,8)"))
    txns = dedupe_txns(card_txns.select(KEY, "card_id", "merchant_id", F.unix_micros("event_ts").alias("at"), amount.alias("amount")))
    txns = write_table(txns, f"{run_dir(card_txns.sparkSession, 'history')}/txns")
    rows = txns.join(card_history(txns), ["card_id", "at"]).join(merchant_history(txns, feedback), ["merchant_id", "at"])
    since = ((F.col("at") - F.col("last")) / 1_000_000).alias("seconds_since_last")
    return rows.select(KEY, "card_n_24h", "card_amount_24h", since, "merchant_frauds_known")
