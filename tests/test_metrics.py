"""Metrics against hand-worked values and brute force."""

from __future__ import annotations

import bisect
import itertools
import math
import random

import pytest

from tabclass.functions import metrics


def frame(spark, rows, groups=False):
    if groups:
        return spark.createDataFrame(rows, "g string, score double, y double")
    return spark.createDataFrame([(s, y) for s, y in rows], "score double, y double")


def brute_auc(pairs):
    pos = [s for s, y in pairs if y == 1]
    neg = [s for s, y in pairs if y == 0]
    if not pos or not neg:
        return None
    won = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p, n in itertools.product(pos, neg))
    return won / (len(pos) * len(neg))


def test_hard_auc_and_accuracy_hand_case(spark):
    # TP 3, FN 2, FP 1, TN 14
    rows = [(0.9, 1.0)] * 3 + [(0.1, 1.0)] * 2 + [(0.9, 0.0)] + [(0.1, 0.0)] * 14
    out = metrics.binary_summary(frame(spark, rows)).first()
    assert (out.tp, out.fn, out.fp, out.tn) == (3, 2, 1, 14)
    assert out.hard_auc == pytest.approx(0.766667, abs=1e-6)
    assert out.accuracy == pytest.approx(0.85)


def test_constant_prediction_gives_half(spark):
    rows = [(0.2, 1.0), (0.2, 0.0), (0.2, 0.0)]
    assert metrics.binary_summary(frame(spark, rows)).first().hard_auc == pytest.approx(0.5)
    assert metrics.ranking_auc(frame(spark, rows)).first().ranking_auc == pytest.approx(0.5)


def test_ranking_auc_hand_case(spark):
    rows = [(0.9, 1.0), (0.8, 0.0), (0.8, 1.0), (0.3, 0.0), (0.2, 1.0), (0.1, 0.0)]
    assert metrics.ranking_auc(frame(spark, rows)).first().ranking_auc == pytest.approx(0.722222, abs=1e-6)


def test_one_class_is_null(spark):
    rows = [(0.9, 1.0), (0.4, 1.0)]
    assert metrics.ranking_auc(frame(spark, rows)).first().ranking_auc is None
    assert metrics.binary_summary(frame(spark, rows)).first().hard_auc is None


def test_ranking_auc_matches_brute_force_with_ties_and_a_hot_group(spark):
    rnd = random.Random(7)
    rows = []
    # one group holds most rows, scores are coarse so ties are common
    for g, n in (("hot", 1500), ("a", 120), ("b", 40), ("one_class", 30)):
        for _ in range(n):
            y = 1.0 if (g != "one_class" and rnd.random() < 0.1) else 0.0
            s = round(min(1.0, max(0.0, rnd.gauss(0.6 if y else 0.4, 0.2))), 2)
            rows.append((g, s, y))
    df = frame(spark, rows, groups=True).repartition(5)
    got = {r.g: r.ranking_auc for r in metrics.ranking_auc(df, ["g"]).collect()}
    for g in ("hot", "a", "b", "one_class"):
        want = brute_auc([(s, y) for gg, s, y in rows if gg == g])
        if want is None:
            assert got[g] is None
        else:
            assert got[g] == pytest.approx(want, abs=1e-12)


def test_roc_curve_area_equals_ranking_auc(spark):
    rnd = random.Random(3)
    rows = [("m", round(rnd.random(), 2), 1.0 if rnd.random() < 0.2 else 0.0) for _ in range(800)]
    df = frame(spark, rows, groups=True)
    curve = sorted((r.fpr, r.tpr, r.threshold) for r in metrics.roc_curve(df, ["g"]).collect())
    pts = [(0.0, 0.0)] + [(f, t) for f, t, _ in curve]
    area = sum((x2 - x1) * (y1 + y2) / 2 for (x1, y1), (x2, y2) in zip(pts, pts[1:]))
    assert area == pytest.approx(brute_auc([(s, y) for _, s, y in rows]), abs=1e-9)
    lowest = min(curve, key=lambda c: c[2])
    assert lowest[0] == pytest.approx(1.0) and lowest[1] == pytest.approx(1.0)


def test_binned_auc_within_one_hundredth(spark):
    rnd = random.Random(11)
    rows = [("m", rnd.random() ** (0.5 if i % 17 == 0 else 2.0), 1.0 if i % 17 == 0 else 0.0) for i in range(5000)]
    df = frame(spark, rows, groups=True)
    got = metrics.ranking_auc_binned(df, ["g"]).first().ranking_auc_approx
    assert abs(got - brute_auc([(s, y) for _, s, y in rows])) <= 0.01


def test_confusion_counts_are_monotone(spark):
    rnd = random.Random(5)
    rows = [("m", rnd.random(), 1.0 if rnd.random() < 0.3 else 0.0) for _ in range(500)]
    out = sorted(metrics.confusion_at_thresholds(frame(spark, rows, groups=True), ["g"]).collect(), key=lambda r: r.threshold)
    totals = {r.tp + r.fp + r.fn + r.tn for r in out}
    assert totals == {500}
    assert all(a.tp >= b.tp and a.fp >= b.fp for a, b in zip(out, out[1:]))


def test_log_loss_clips(spark):
    rows = [(0.0, 1.0), (1.0, 0.0)]
    ll = metrics.binary_cross_entropy(frame(spark, rows)).first().log_loss
    assert ll == pytest.approx(-__import__("math").log(1e-7), rel=1e-6)


@pytest.mark.parametrize("store", [True, False])
@pytest.mark.parametrize("keys", [["g"], None])
def test_counts_above_equal_direct_counts(spark, monkeypatch, keys, store):
    def refuse(*_):
        raise AssertionError("scores were written")

    if not store:
        monkeypatch.setattr(metrics, "write_table", refuse)
    rng = random.Random(3)
    odd = [None, math.nan, math.inf, -math.inf, 0.0, -0.0]
    rows = [(g, float(rng.random() < 0.3), rng.choice([rng.random(), 0.5, rng.choice(odd)])) for g in "aaab" for _ in range(2_000)]
    rows += [("c", 1.0, 0.25), ("c", 1.0, 0.25), ("c", 2.0, 0.75), ("d", 0.0, None)]
    if keys:
        rows += [(None, 1.0, 0.5)]  # rows without a key have no group
    got = metrics.counts_above(spark.createDataFrame(rows, "g string, y double, score double"), keys, store=store).collect()
    want = {}
    for group in ("a", "b", "c", "d") if keys else [None]:
        known = [(y, s) for g, y, s in rows if s is not None and not math.isnan(s) and (g == group or not keys)]
        pos, neg = (sorted(s for y, s in known if y == label) for label in (1.0, 0.0))
        for s in {s for _, s in known}:
            at_least = [len(side) - bisect.bisect_left(side, s) for side in (pos, neg)]
            want[group, s] = (pos.count(s), neg.count(s), *at_least, len(pos), len(neg))
    assert len(got) == len(want)
    assert {(r.g if keys else None, r.s): (r.pos, r.neg, r.pos_from, r.neg_from, r.n_pos, r.n_neg) for r in got} == want
