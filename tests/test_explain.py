"""Reasons of alerts and importance of features, against direct computation."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tabclass.columns import FEATURES, KEY, LABEL
from tabclass.models import explain
from tabclass.models.logreg import weight_rows
from tabclass.operators.cleaning import clean_transactions
from tabclass.sources.tables import read_card_txns, read_table
from tests.conftest import data_dir


def area(y, scores):
    """Share of (fraud, genuine) pairs in which the fraud scores higher, ties counting half."""
    fraud, genuine = scores[y == 1][:, None], scores[y == 0][None, :]
    return float(((fraud > genuine) + 0.5 * (fraud == genuine)).mean())


@pytest.fixture(scope="module")
def clean(spark):
    return clean_transactions(read_card_txns(spark, data_dir("sf0.001"), "card_txns_archive").select(KEY, *FEATURES, LABEL))


@pytest.fixture(scope="module")
def models(spark):
    weights = [0.0] * len(FEATURES)
    weights[3], weights[13], weights[28] = 0.7, -0.9, 0.001
    layers = weight_rows(spark, "linear", -4.0, weights)
    broken = layers.where("input <> 5").withColumn("model_id", F.lit("broken"))
    return {"layers": layers.unionByName(broken), "forest": read_table(spark, data_dir("sf0.001"), "forest_nodes")}, np.array(weights)


@pytest.mark.parametrize("odd_keys", [False, True])
def test_importance_equals_direct_mixing(models, clean, odd_keys):
    tables, weights = models
    if odd_keys:  # a row comes twice, and once more without a key
        first = clean.orderBy(KEY).limit(1)
        clean = clean.unionByName(first).unionByName(first.withColumn(KEY, F.lit(None).cast("long")))
    got = {(r.model_id, r.feature): r for r in explain.feature_importance(tables, clean).collect()}
    assert {m for m, _ in got} == {"linear", "rf-2026-02"} and len(got) == 2 * len(FEATURES)
    rows = clean.toPandas().sort_values(KEY, na_position="first")
    x, y = rows[FEATURES].to_numpy(float), rows[LABEL].to_numpy()

    def auc_of(values):
        return area(y, np.round(1 / (1 + np.exp(4.0 - values @ weights)), 9))

    for i, f in enumerate(FEATURES):
        mixed = x.copy()
        mixed[:, i] = np.roll(x[:, i], -1)
        r = got["linear", f]
        assert (r.auc, r.auc_mixed) == pytest.approx((auc_of(x), auc_of(mixed)), abs=1e-6)
        assert weights[i] or r.importance == 0
    assert len({r.auc for (m, _), r in got.items() if m == "rf-2026-02"}) == 1


def test_versions_of_many_rows_are_made_in_many_tasks(spark):
    rows = spark.range(3_000).select(F.col("id").alias(KEY), F.lit(0.0).alias(LABEL), *(F.rand(i).alias(f) for i, f in enumerate(FEATURES)))
    by_task = explain.with_mixed_features(rows, 100).groupBy(F.spark_partition_id()).count().collect()
    assert sum(r["count"] for r in by_task) == 30 * 3_000
    assert max(r["count"] for r in by_task) < 2 * 30 * 100


def test_importance_is_null_without_fraud_or_rows(models, clean):
    for rows in (clean.where("Class = 0"), clean.limit(0)):
        got = explain.feature_importance(models[0], rows).collect()
        assert len(got) == 2 * len(FEATURES) and all(r.auc is None and r.auc_mixed is None and r.importance is None for r in got)


def test_equal_reasons_come_in_feature_order(spark):
    values = [[1.0] * 29, [-1.0] * 29, [0.0] * 29]
    rows = spark.createDataFrame([(i, *v) for i, v in enumerate(values)], ["txn_id", *FEATURES])
    weights = [0.0, 2.0, 2.0, 1.0, 2.0] + [0.0] * 24
    got = [(r.txn_id, r.reason_rank, r.feature, r.contribution) for r in explain.alert_reasons(rows, 0.5, weights).orderBy("txn_id", "reason_rank").collect()]
    # The average row (2) is flagged as well, but no feature raises its score.
    assert got == [(0, 1, "V2", 2.0), (0, 2, "V3", 2.0), (0, 3, "V5", 2.0)]
