"""Calibration and paired comparison of scorers against their definitions."""

from __future__ import annotations

import math
import random
from statistics import mean, variance

import pytest

from tabclass.functions.isotonic import isotonic_blocks
from tabclass.functions.metrics import paired_difference


def best_map(rows):
    """Isotonic regression by its max-min formula: at each score the largest, over starts
    below it, of the smallest mean up to an end above it."""
    levels = sorted({s for s, _ in rows})
    n = [sum(s == x for s, _ in rows) for x in levels]
    pos = [sum(y for s, y in rows if s == x) for x in levels]
    means = {(a, b): sum(pos[a : b + 1]) / sum(n[a : b + 1]) for a in range(len(levels)) for b in range(a, len(levels))}
    return {x: max(min(means[a, b] for b in range(i, len(levels))) for a in range(i + 1)) for i, x in enumerate(levels)}


def test_calibration_equals_the_max_min_formula(spark):
    rng = random.Random(8)
    rows = [("busy", round(rng.random(), 2), 0.0) for _ in range(600)] + [("even", 0.5, 1.0), ("even", 0.5, 0.0), ("up", 0.1, 0.0), ("up", 0.2, 1.0), ("down", 0.1, 1.0), ("down", 0.2, 0.0)]
    rows = [(m, s, float(rng.random() < s * s) if m == "busy" else y) for m, s, y in rows]
    blocks = isotonic_blocks(spark.createDataFrame(rows, "model_id string, score double, y double").repartition(5), ["model_id"]).collect()
    for model in ("busy", "even", "up", "down"):
        own = [(s, y) for m, s, y in rows if m == model]
        mine = sorted((b for b in blocks if b.model_id == model), key=lambda b: b.score_from)
        assert all(x.probability < y.probability and x.score_to < y.score_from for x, y in zip(mine, mine[1:]))
        assert sum(b.n for b in mine) == len(own) and sum(b.n_pos for b in mine) == sum(y for _, y in own)
        for score, value in best_map(own).items():
            assert [b.probability for b in mine if b.score_from <= score <= b.score_to] == [pytest.approx(value)]


def test_calibration_pools_across_ranges_of_one_scorer(spark):
    # All scores are in the wrong order, so every range must end up in one block.
    rows = spark.range(20_000).selectExpr("'m' AS model_id", "id / 20000D AS score", "double(id < 10000) AS y")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        assert [(b.n, b.n_pos) for b in isotonic_blocks(rows, ["model_id"]).collect()] == [(20_000, 10_000)]
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def placements(rows, side):
    def half(x, y):
        return (x > y) + (x == y) / 2

    pos, neg = [[r[side] for r in rows if r[2] == y] for y in (1.0, 0.0)]
    return [mean(half(p, n) for n in neg) for p in pos], [mean(half(p, n) for p in pos) for n in neg]


def test_paired_difference_equals_its_definition(spark):
    rng = random.Random(2)
    rows = [(round(rng.random(), 1), round(rng.random(), 1), float(rng.random() < 0.3)) for _ in range(80)]
    scores = [(i, name, y, s) for i, (a, b, y) in enumerate(rows) for name, s in (("a", a), ("b", b))]
    scores += [(1000, "a", 1.0, 0.4), (1001, "lonely", 0.0, 0.4), (0, "c", rows[0][2], 0.2), (1, "b2", rows[1][2], None)]
    found = {(r.model_a, r.model_b): r for r in paired_difference(spark.createDataFrame(scores, "txn_id long, model_id string, y double, score double"), "txn_id", "model_id").collect()}
    assert set(found) == {("a", "b"), ("a", "c"), ("b", "c")}
    (pos_a, neg_a), (pos_b, neg_b) = placements(rows, 0), placements(rows, 1)
    error = math.sqrt(variance(x - y for x, y in zip(pos_a, pos_b)) / len(pos_a) + variance(x - y for x, y in zip(neg_a, neg_b)) / len(neg_a))
    diff = mean(pos_a) - mean(pos_b)
    assert tuple(found["a", "b"])[2:] == pytest.approx((len(pos_a), len(neg_a), mean(pos_a), mean(pos_b), diff, error, diff / error))
    assert tuple(found["a", "c"])[4:] == (None,) * 5
