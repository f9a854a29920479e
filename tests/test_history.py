"""Card and merchant history against a loop over all earlier rows."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from tabclass.columns import FEEDBACK_SCHEMA
from tabclass.functions.ordered import with_rank
from tabclass.operators.history import card_history_features

TXNS = "txn_id long, card_id long, merchant_id long, event_ts timestamp, Amount double, ingest_ts timestamp"
START = dt.datetime(2026, 3, 1)
DAY = dt.timedelta(days=1)


def plain_history(txns, reports):
    txns = {t[0]: t for t in txns}.values()
    for txn, card, merchant, at, *_ in txns:
        before = [t for t in txns if t[1] == card and t[3] < at]
        recent = [t for t in before if t[3] >= at - DAY]
        amounts = [t[4] for t in recent if t[4] is not None and abs(t[4]) < float("inf")]
        known = {r[1] for r in reports if r[3] in ("1", " 1.0 ") and r[2] < at}
        since = min(((at - t[3]).total_seconds() for t in before), default=None)
        yield txn, len(recent), pytest.approx(sum(amounts)), since, sum(t[0] in known for t in txns if t[2] == merchant)


def test_history_equals_a_loop_over_earlier_rows(spark):
    rng = random.Random(4)
    # Times on a grid of six hours, so many charges are at the same instant or exactly 24 hours apart.
    amounts = [1.1, 2.25, -3.0, 0.0, None, float("nan"), float("inf"), 1e7]
    txns = [(i, rng.choice([1, 1, 1, 2, 3]), rng.choice([7, 7, 8]), START + rng.randrange(40) * DAY / 4, rng.choice(amounts), START) for i in range(150)]
    txns += [txns[5], (900, 4, 8, START + DAY / 3 + dt.timedelta(microseconds=1), 5.0, START), (901, 4, 8, START + DAY * 4 / 3, 5.0, START), (902, 4, 8, START + DAY * 4 / 3 + dt.timedelta(microseconds=2), 5.0, START)]
    # Made-up fraud reports for the test.
    reports = [(i, rng.randrange(160), START + rng.randrange(40) * DAY / 4, rng.choice(["1", " 1.0 ", "0", "fraud", None]), "analyst", None) for i in range(80)]
    found = card_history_features(spark.createDataFrame(txns, TXNS), spark.createDataFrame(reports + reports[:3], FEEDBACK_SCHEMA))
    assert sorted(tuple(r) for r in found.collect()) == sorted(plain_history(txns, reports), key=lambda r: r[0])


def test_no_transactions_have_no_history(spark):
    assert card_history_features(spark.createDataFrame([], TXNS), spark.createDataFrame([], FEEDBACK_SCHEMA)).count() == 0


def test_ranks_run_over_all_ranges_without_gaps(spark):
    rows = spark.range(5_000).selectExpr("id", "id % 7 AS n")
    ranked = with_rank(rows, [F.col("n").desc(), F.col("id").asc()]).collect()
    assert [(r.n, r.id) for r in sorted(ranked, key=lambda r: r["rank"])] == sorted(((i % 7, i) for i in range(5_000)), key=lambda x: (-x[0], x[1]))
    assert sorted(r["rank"] for r in ranked) == list(range(5_000))
    assert with_rank(rows.limit(0), [F.col("id").asc()]).count() == 0
