"""Model fits against closed forms, on 0/1 features derived from the feed.

One binary feature: logistic regression's intercept is the log odds of the
feature-0 group and its coefficient the log odds ratio. A depth-1 forest
without bagging over all features splits on the feature with the largest
Gini gain, and its leaves hold the two groups' fraud shares.
"""

from __future__ import annotations

import math

import pytest

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import functions as F

from tabclass.columns import FEATURES, KEY, LABEL
from tabclass.models.forest import forest_estimator, forest_node_table
from tabclass.models.logreg import logreg_estimator
from tabclass.operators import cleaning
from tabclass.runtime import run_dir
from tabclass.sources.tables import read_card_txns


def binary_features(spark, base):
    clean = cleaning.clean_transactions(read_card_txns(spark, base).select(KEY, *FEATURES, LABEL))
    return clean.select(
        KEY,
        *[(F.col(f"V{i}") < -1).cast("double").alias(f"x{i}") for i in (4, 10, 14)],
        F.col(LABEL).alias("y"),
    ).cache()


def test_one_feature_logistic_regression_reaches_log_odds(spark, sf001):
    df = binary_features(spark, sf001)
    counts = {(r.x14, r.y): r.n for r in df.groupBy("x14", "y").agg(F.count(F.lit(1)).alias("n")).collect()}
    odds0 = counts[(0.0, 1.0)] / counts[(0.0, 0.0)]
    odds1 = counts[(1.0, 1.0)] / counts[(1.0, 0.0)]
    assembled = VectorAssembler(inputCols=["x14"], outputCol="features").transform(df)
    model = logreg_estimator(100, label_col="y").fit(assembled)
    assert model.intercept == pytest.approx(math.log(odds0), abs=1e-4)
    assert model.coefficients[0] == pytest.approx(math.log(odds1 / odds0), abs=1e-4)


def gini(pos, n):
    if n == 0:
        return 0.0
    q = pos / n
    return 1 - q * q - (1 - q) * (1 - q)


def test_depth_one_forest_splits_on_best_gini_gain(spark, sf001):
    df = binary_features(spark, sf001)
    balanced = df.where((F.col("y") == 1.0) | (F.pmod(F.xxhash64(KEY), F.lit(20)) == 0)).cache()
    rows = balanced.collect()
    n, pos = len(rows), sum(r.y for r in rows)
    best, best_gain, shares = None, -1.0, None
    for i, name in enumerate(["x4", "x10", "x14"]):
        left = [r for r in rows if r[name] == 0.0]
        right = [r for r in rows if r[name] == 1.0]
        lp, rp = sum(r.y for r in left), sum(r.y for r in right)
        gain = gini(pos, n) - len(left) / n * gini(lp, len(left)) - len(right) / n * gini(rp, len(right))
        if gain > best_gain:
            best, best_gain = i, gain
            shares = (lp / len(left) if left else 0.0, rp / len(right) if right else 0.0)
    assembled = VectorAssembler(inputCols=["x4", "x10", "x14"], outputCol="features").transform(balanced)
    est = forest_estimator(1, 1, 42, label_col="y").setBootstrap(False).setFeatureSubsetStrategy("all")
    model = est.fit(assembled)
    nodes = forest_node_table(spark, model, f"{run_dir(spark, 'closed_form_forest')}/model", "t").collect()
    root = next(r for r in nodes if r.node == 0)
    assert root.feature == best and root.threshold is not None
    leaves = {r.node: r.fraud_share for r in nodes if r.feature is None}
    assert leaves[root.left_child] == pytest.approx(shares[0], abs=1e-9)
    assert leaves[root.right_child] == pytest.approx(shares[1], abs=1e-9)


def test_jobs_on_the_archive_reach_their_closed_forms(spark, sf001):
    from tabclass.plans import fit_checks

    for row in fit_checks.logreg_single_feature_log_odds(spark, sf001).collect():
        assert row.coefficient == pytest.approx(row.log_odds, rel=1e-6)
    rows = cleaning.clean_transactions(read_card_txns(spark, sf001, "card_txns_archive")).select(*FEATURES, LABEL).toPandas()
    flags, fraud = rows[FEATURES] > 0, rows[LABEL]

    def impurity(share):
        return 2 * share * (1 - share)

    gains = [impurity(fraud.mean()) - sum(side.mean() * impurity(fraud[side].mean()) for side in (flags[f], ~flags[f]) if side.any()) for f in FEATURES]
    best = FEATURES[max(range(len(FEATURES)), key=lambda i: gains[i])]
    found = fit_checks.forest_depth1_closed_form(spark, sf001).orderBy("tree").collect()
    assert [r.tree for r in found] == list(range(10)) and {r.feature for r in found} == {best}
    assert found[0].gain == pytest.approx(max(gains), rel=1e-9)
    assert (found[0].share_0, found[0].share_1) == pytest.approx((fraud[~flags[best]].mean(), fraud[flags[best]].mean()))
