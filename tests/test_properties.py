"""Property tests over generated score tables."""

from __future__ import annotations

import itertools

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tabclass.functions import metrics
from tabclass.operators import features

ROWS = st.lists(
    st.tuples(st.sampled_from([0.0, 0.1, 0.25, 0.5, 0.75, 0.9, 1.0]), st.sampled_from([0.0, 1.0])),
    min_size=1,
    max_size=60,
)
SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def brute_auc(rows):
    pos = [s for s, y in rows if y == 1]
    neg = [s for s, y in rows if y == 0]
    if not pos or not neg:
        return None
    won = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p, n in itertools.product(pos, neg))
    return won / (len(pos) * len(neg))


@SETTINGS
@given(rows=ROWS)
def test_exact_auc_and_hard_auc(spark, rows):
    df = spark.createDataFrame(rows, "score double, y double").repartition(3)
    got = metrics.ranking_auc(df).first()
    want = brute_auc(rows)
    if want is None:
        assert got is None or got.ranking_auc is None
    else:
        assert abs(got.ranking_auc - want) < 1e-12
    # the ROC area of 0/1 predictions is the balanced accuracy
    hard = [(1.0 if s > 0.5 else 0.0, y) for s, y in rows]
    summary = metrics.binary_summary(df).first()
    want_hard = brute_auc(hard)
    if want_hard is None:
        assert summary.hard_auc is None
    else:
        assert abs(summary.hard_auc - want_hard) < 1e-12


@SETTINGS
@given(labels=st.lists(st.sampled_from([0.0, 1.0, 2.0, -1.0, 10.0]), min_size=1, max_size=40))
def test_decode_inverts_encode(spark, labels):
    df = spark.createDataFrame([(v,) for v in labels], "Class double")
    dictionary = features.label_dictionary(features.label_counts(df))
    enc = features.label_encode(df, dictionary)
    dec = features.label_decode(enc, dictionary, index_col="indexedLabel").collect()
    assert all(r.predictedLabel == str(r.Class) for r in dec)
    assert sorted({r.indexedLabel for r in enc.collect()}) == [float(i) for i in range(len(dictionary))]
