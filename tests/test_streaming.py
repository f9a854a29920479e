"""Streaming jobs on small arrival folders built here: redeliveries across
micro-batches and a restart from the checkpoint add nothing twice."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from tabclass.columns import FEATURES, TXN_SCHEMA
from tabclass.streaming import jobs as streams


def txn(i, label, ingest_minute, feats=None):
    event = dt.datetime(2026, 3, 2, 10, 0) + dt.timedelta(minutes=i)
    ingest = dt.datetime(2026, 3, 2, 10, 0) + dt.timedelta(minutes=ingest_minute)
    values = feats if feats is not None else [0.1 * (i % 7)] * len(FEATURES)
    return (i, 1, 1, event, ingest, float(i), *values, label)


def test_clean_ingest_drops_redeliveries_across_batches_and_restarts(spark):
    base = tempfile.mkdtemp(prefix="stream-test-")
    src, sink, ck = (os.path.join(base, p) for p in ("in", "clean", "ck"))
    first = [txn(1, 0.0, 1), txn(2, 1.0, 2), txn(3, None, 3), txn(4, 0.0, 4, [float("inf")] * len(FEATURES))]
    second = [txn(2, 1.0, 2), txn(5, 0.0, 6)]  # transaction 2 is delivered again
    third = [txn(1, 0.0, 1), txn(6, 1.0, 8)]  # and transaction 1, after a restart
    spark.createDataFrame(first, TXN_SCHEMA).coalesce(1).write.parquet(os.path.join(src, "c0000"))
    spark.createDataFrame(second, TXN_SCHEMA).coalesce(1).write.parquet(os.path.join(src, "c0001"))
    out = streams.clean_ingest(spark, os.path.join(src, "c*"), sink, ck)
    assert sorted(r.txn_id for r in out.collect()) == [1, 2, 5]
    spark.createDataFrame(third, TXN_SCHEMA).coalesce(1).write.parquet(os.path.join(src, "c0002"))
    out = streams.clean_ingest(spark, os.path.join(src, "c*"), sink, ck)  # a restart
    assert sorted(r.txn_id for r in out.collect()) == [1, 2, 5, 6]


def test_label_merge_keeps_the_newest_report_whatever_the_arrival_order(spark):
    from tabclass.columns import FEEDBACK_SCHEMA

    base = tempfile.mkdtemp(prefix="stream-merge-")
    src, table, ck = (os.path.join(base, p) for p in ("in", "labels", "ck"))
    feed = spark.createDataFrame([txn(1, 0.0, 1), txn(2, 0.0, 2), txn(3, None, 3)], TXN_SCHEMA)
    t = dt.datetime(2026, 3, 5, 12, 0)
    # Made-up fraud reports for the test.
    newer = [(10, 1, t + dt.timedelta(days=2), " 1 ", "chargeback", None), (11, 3, t, "fraud", "analyst", None)]
    older = [(12, 1, t, "0", "analyst", None), (10, 1, t + dt.timedelta(days=2), " 1 ", "chargeback", None),
             (13, 9, t, "1", "analyst", None)]
    spark.createDataFrame(newer, FEEDBACK_SCHEMA).coalesce(1).write.parquet(os.path.join(src, "c0000"))
    streams.label_merge(spark, os.path.join(src, "c*"), feed, table, ck)
    spark.createDataFrame(older, FEEDBACK_SCHEMA).coalesce(1).write.parquet(os.path.join(src, "c0001"))
    rows = {r.txn_id: r for r in streams.label_merge(spark, os.path.join(src, "c*"), feed, table, ck).collect()}
    assert set(rows) == {1, 2, 3}  # the report on unknown transaction 9 is ignored
    assert rows[1].label == 1.0 and rows[1].feedback_id == 10 and rows[1].n_reports == 2
    assert rows[2].label_source == "feed" and rows[2].n_reports == 0
    assert rows[3].label is None and rows[3].label_source == "feed"  # 'fraud' is not a number


def test_very_late_rows_are_kept_and_counted_whatever_the_micro_batches(spark):
    rows = [txn(i, float(i % 2), i + 1) for i in range(6)]
    late = txn(9, 1.0, 10 * 24 * 60)  # charged ten days before it arrived
    for files_per_batch in (1, 3, 8):
        base = tempfile.mkdtemp(prefix="stream-late-")
        src = os.path.join(base, "in")
        for i, row in enumerate([*rows, txn(8, 0.0, 11 * 24 * 60), late]):
            spark.createDataFrame([row], TXN_SCHEMA).coalesce(1).write.parquet(os.path.join(src, f"c{i:04d}"))
        hours = streams.hourly_monitor(spark, f"{src}/c*", f"{base}/hours", f"{base}/ck", files_per_batch).collect()
        assert [(r.n_txn, r.n_fraud, r.n_late) for r in hours] == [(6, 3, 2)]
        clean = streams.clean_ingest(spark, f"{src}/c*", f"{base}/clean", f"{base}/ck2", files_per_batch)
        assert clean.count() == 8


def test_an_hour_is_written_once_when_no_counted_row_can_follow(spark):
    base = tempfile.mkdtemp(prefix="stream-hours-")
    # Minutes after 10:00 at which transactions arrive; all are charged within the first hour but two.
    arrivals = [[1, 5], [60, 179], [180], [185, 200], [340]]

    def written():
        return [(r.window_start.hour, r.n_txn) for r in spark.read.schema(streams.HOURS).parquet(f"{base}/table/hours").orderBy("window_start").collect()]

    seen, key = [], 0
    for i, minutes in enumerate(arrivals):
        rows = []
        for minute in minutes:
            key += 1
            row = list(txn(key, float(key % 2), minute))
            if minute in (185, 340):
                row[3] = dt.datetime(2026, 3, 2, 13, 1)
            rows.append(tuple(row))
        spark.createDataFrame(rows, TXN_SCHEMA).coalesce(1).write.parquet(f"{base}/in/c{i:04d}")
        hours = streams.hourly_monitor(spark, f"{base}/in/c*", f"{base}/table", f"{base}/ck", ended=i == 4)
        seen.append(written())
    assert seen == [[], [], [(10, 4)], [(10, 4)], [(10, 4), (13, 2)]]
    assert sorted((r.window_start.hour, r.n_txn, r.n_fraud, r.n_late) for r in hours.collect()) == [(10, 4, 2, 2), (13, 2, 0, 0)]


def test_rescored_pairs_move_between_days_in_each_micro_batch(spark):
    from tabclass.columns import SCORE_LOG_SCHEMA

    feed = spark.createDataFrame([txn(i, float(i == 1), 1) for i in (1, 2)], TXN_SCHEMA)
    day = [dt.datetime(2026, 3, d, 12) for d in range(1, 5)]
    batches = [
        [(1, 1, "m", day[0], 0.9), (2, 2, "m", day[0], 0.1)], [(3, 1, "m", day[1], 0.2)], [(4, 1, "m", day[0], 0.7), (5, 2, "m", day[2], None)],
        [(6, 2, "m", day[2], 0.8), (7, 2, "m", day[3], 0.3), (8, 9, "m", day[3], 0.3)],
    ]
    want = [{(1, 2, 1, 0, 0, 1)}, {(1, 1, 0, 0, 0, 1), (2, 1, 0, 0, 1, 0)}, {(1, 1, 0, 0, 0, 1), (2, 1, 0, 0, 1, 0)}, {(2, 1, 0, 0, 1, 0), (4, 1, 0, 0, 0, 1)}]
    for together in (False, True):
        base = tempfile.mkdtemp(prefix="stream-days-")
        for i, rows in enumerate(batches):
            spark.createDataFrame(rows, SCORE_LOG_SCHEMA).coalesce(1).write.parquet(f"{base}/in/c{i:04d}")
            if not together or i == 3:
                days = streams.daily_confusion(spark, f"{base}/in/c*", feed, f"{base}/days", f"{base}/ck").collect()
                assert {(r.day.day, r.n, r.tp, r.fp, r.fn, r.tn) for r in days} == want[i]


def test_a_delivery_spread_over_micro_batches_parses_like_a_whole_one(spark):
    from tabclass.columns import CSV_COLUMNS, LINES_SCHEMA
    from tabclass.sources import landing

    header = ",".join(["Time", *reversed(CSV_COLUMNS)])
    lines = [(1, "a.csv", 1, header)] + [(k, "a.csv", k, ",".join(str(k + j) for j in range(31))) for k in (2, 3, 4)]
    lines += [(5, "b.csv", 2, "1," * 29 + "0"), (6, "b.csv", 1, "2," * 29 + "1"), (7, "c.csv", 2, "3," * 29 + "1")]
    base = tempfile.mkdtemp(prefix="stream-lines-")
    for i, k in enumerate([2, 0, 3, 1, 4, 5, 6]):  # two lines come before the header
        spark.createDataFrame([lines[k]], LINES_SCHEMA).coalesce(1).write.parquet(f"{base}/in/c{i:04d}")
    got = streams.landing_parse_stream(spark, f"{base}/in/c*", f"{base}/parsed", f"{base}/bad", f"{base}/ck", 1)
    want = landing.split_classified(landing.classify_lines(spark.createDataFrame(lines, LINES_SCHEMA)))
    assert [sorted(g.collect()) for g in got] == [sorted(w.collect()) for w in want]
