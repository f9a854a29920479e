"""Held-out quality and the row-count laws of the training jobs, on sf0.1
(over 10,000 clean rows)."""

from __future__ import annotations

import math
import os

import pytest
from pyspark.sql import functions as F

from tabclass.columns import FEATURES, KEY, LABEL
from tabclass.functions import metrics
from tabclass.models.logreg import linear_probability
from tabclass.operators import cleaning
from tabclass.plans import jobs
from tabclass.sources import landing
from tabclass.sources.tables import read_card_txns, read_table


@pytest.fixture(scope="module")
def sf01():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="module")
def n_clean(spark, sf01):
    return cleaning.clean_transactions(read_card_txns(spark, sf01)).count()


def check_counts(r, n_rows):
    assert r.n_train + r.n_test == n_rows
    assert r.tp + r.fp + r.fn + r.tn == r.n_test


def test_logreg_and_forest_experiments(spark, sf01, n_clean):
    lr = jobs.logreg_experiment(spark, sf01).first()
    check_counts(lr, n_clean)
    assert abs(lr.n_train / n_clean - 0.7) <= 0.01
    assert lr.test_error <= 0.35
    rf = jobs.forest_experiment(spark, sf01).first()
    check_counts(rf, n_clean)
    assert rf.test_error <= 0.45


def test_dense_net_experiment(spark, sf01, n_clean):
    r = jobs.dense_net_experiment(spark, sf01).first()
    check_counts(r, n_clean)
    assert abs(r.n_train / n_clean - 0.8) <= 0.01
    share = (r.tp + r.fn) / r.n_test
    assert r.test_error <= share + 0.01
    base = -(share * math.log(share) + (1 - share) * math.log(1 - share))
    assert r.log_loss < base


def test_relabelled_and_landing_experiments(spark, sf01):
    r = jobs.relabelled_logreg_experiment(spark, sf01).first()
    assert r.tp + r.fp + r.fn + r.tn == r.n_test and r.test_error <= 0.4 and r.n_relabelled >= 0
    parsed = landing.landing_parse(read_table(spark, sf01, "txn_lines"))
    n_landing = landing.landing_clean(parsed).count()
    r = jobs.landing_logreg_experiment(spark, sf01).first()
    check_counts(r, n_landing)
    assert r.test_error <= 0.4


def test_csv_experiment_and_all_labels_laws(spark, sf01):
    scan = landing.positional_scan(read_table(spark, sf01, "txn_lines"))
    kept = cleaning.filter_binary_label(cleaning.drop_missing(scan, FEATURES + [LABEL])).count()
    r = jobs.csv_logreg_experiment(spark, sf01).first()
    check_counts(r, kept)
    r = jobs.forest_experiment_all_labels(spark, sf01).first()
    rows = cleaning.dedupe_txns(
        read_card_txns(spark, sf01).where(cleaning.features_finite() & F.col(LABEL).isNotNull() & ~F.isnan(LABEL))
    )
    assert r.n_train + r.n_test == rows.count()
    assert r.n_classes == rows.select(LABEL).distinct().count()


def test_pending_scores_and_fit_quality(spark, sf01):
    pending = jobs.score_pending_transactions(spark, sf01).collect()
    want = cleaning.dedupe_txns(
        read_card_txns(spark, sf01).where(F.col(LABEL).isNull() & cleaning.features_finite())
    ).count()
    assert len(pending) == want
    assert all(0.0 <= r.probability <= 1.0 and r.prediction == (1.0 if r.probability > 0.5 else 0.0) for r in pending)
    coef = {r.term: r.coefficient for r in jobs.logreg_fit(spark, sf01).collect()}
    assert len(coef) == 30
    clean = cleaning.clean_transactions(read_card_txns(spark, sf01).select(KEY, *FEATURES, LABEL))
    p = linear_probability(coef["intercept"], [coef[f] for f in FEATURES])
    scored = clean.select(F.col(LABEL).alias("y"), p.alias("score"))
    ll = metrics.binary_cross_entropy(scored).first().log_loss
    share = clean.agg(F.avg(LABEL)).first()[0]
    assert ll < -(share * math.log(share) + (1 - share) * math.log(1 - share))
    assert metrics.ranking_auc(scored).first().ranking_auc >= 0.85


def test_saved_models_compare_on_the_same_rows(spark, sf01):
    rows = jobs.score_all_saved_models(spark, sf01).collect()
    assert {r.model_id for r in rows} == {"lr-2026-02", "nn-2026-02", "rf-2026-02"}
    assert len({r.n for r in rows}) == 1
