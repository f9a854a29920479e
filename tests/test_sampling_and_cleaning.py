"""Split properties and cleaning rules on small frames built here."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from tabclass.columns import FEATURES, TXN_SCHEMA
from tabclass.operators import cleaning, features, reports, sampling


def test_split_is_disjoint_complete_and_partition_independent(spark):
    df = spark.range(20_000).withColumnRenamed("id", "txn_id")
    a = sampling.with_subset(df.repartition(3), "txn_id", 0.7, 42)
    b = sampling.with_subset(df.repartition(11).orderBy(F.rand(1)), "txn_id", 0.7, 42)
    ja = {r.txn_id: r.subset for r in a.collect()}
    jb = {r.txn_id: r.subset for r in b.collect()}
    assert ja == jb and len(ja) == 20_000
    share = sum(1 for s in ja.values() if s == "train") / len(ja)
    assert abs(share - 0.7) <= 0.01
    train, test = sampling.train_test_split(df, "txn_id", 0.8, 7)
    assert train.count() + test.count() == 20_000
    assert train.join(test, "txn_id").count() == 0


def _txn(i, feats, label):
    row = [i, 1, 1, None, None, 0.0] + feats + [label]
    return tuple(row)


def test_cleaning_rules_and_reject_reasons(spark):
    ok = [0.5] * len(FEATURES)
    nan_f = [float("nan")] + ok[1:]
    inf_f = ok[:-1] + [float("inf")]
    null_f = [None] + ok[1:]
    rows = [
        _txn(1, ok, 0.0),
        _txn(1, ok, 0.0),  # a redelivered copy
        _txn(2, ok, 1.0),
        _txn(3, nan_f, 0.0),
        _txn(4, inf_f, 1.0),
        _txn(5, null_f, 0.0),
        _txn(6, ok, None),
        _txn(7, ok, float("nan")),
        _txn(8, ok, 2.0),
        _txn(9, ok, -1.0),
        _txn(10, [-3.0] + ok[1:], 0.0),  # negative values are fine
    ]
    df = spark.createDataFrame(rows, TXN_SCHEMA)
    clean = {r.txn_id for r in cleaning.clean_transactions(df).collect()}
    assert clean == {1, 2, 10}
    kept_by_drop = [r.txn_id for r in cleaning.drop_missing(df).collect()]
    assert sorted(kept_by_drop) == [1, 1, 2, 4, 8, 9, 10]  # infinities pass
    summary = {r.reason: r.n_rows for r in cleaning.clean_reject_summary(df).collect()}
    assert summary == {
        "kept": 3,
        "repeat": 1,
        "missing_feature": 2,
        "infinite_feature": 1,
        "missing_label": 2,
        "bad_label": 2,
    }
    assert sum(summary.values()) == len(rows)


def test_label_dictionary_orders_by_count_then_text(spark):
    df = spark.createDataFrame([(float(v),) for v in [2, 10, 1, 1, 1e7]], "Class double")
    d = features.label_index_fit(df)
    assert features.label_dictionary(d) == ["1.0", "1.0E7", "10.0", "2.0"]
    enc = features.label_encode(df, features.label_dictionary(d))
    dec = features.label_decode(enc.withColumn("prediction", F.col("indexedLabel")), features.label_dictionary(d))
    assert all(r.predictedLabel == str(float(r.Class)).replace("10000000.0", "1.0E7") for r in dec.collect())


def test_report_labels_trim_and_words(spark):
    # Report texts below are made up for the test.
    rows = [(1, 10, None, t, "analyst", None) for t in [" 1 ", "1.0", "fraud", "", None, "2", "0", "1e0"]]
    df = spark.createDataFrame(rows, "feedback_id long, txn_id long, reported_ts timestamp, label_text string, source string, note string")
    got = [r.label for r in reports.cast_report_labels(df).collect()]
    assert got == [1.0, 1.0, None, None, None, 2.0, 0.0, 1.0]


def test_feature_array_is_exact(spark):
    vals = [float(i) / 7 for i in range(len(FEATURES))]
    df = spark.createDataFrame([tuple([1] + vals)], ["txn_id", *FEATURES])
    arr = features.assemble_features(df).first().features
    assert all(math.isclose(a, b, rel_tol=0, abs_tol=0) for a, b in zip(arr, vals))
