"""Fits that do not need one another run at the same time."""

from __future__ import annotations

import tempfile
import threading

import pytest
from pyspark.sql import functions as F

from tabclass.columns import KEY, LABEL
from tabclass.plans import archive, runs, training_choices
from tabclass.runtime import side_by_side
from tabclass.sources.tables import read_card_txns, read_table
from tests.conftest import data_dir


def first_two_meet(function):
    """``function``, whose first two calls wait for each other and fail if they cannot meet."""
    meeting, calls = threading.Barrier(2, timeout=60), iter(range(1_000))

    def call(*args, **kwargs):
        if next(calls) < 2:
            meeting.wait()
        return function(*args, **kwargs)

    return call


def constant_scores(spark, model, train, test, *_):
    return test.select(KEY, F.col(LABEL).alias("y"), F.lit(0.5).alias("probability"))


def test_results_keep_their_order_and_a_failure_stops_the_rest(spark):
    assert side_by_side(spark, [lambda i=i: spark.range(i).count() for i in range(6)]) == list(range(6))
    begun = []

    def fail():
        raise RuntimeError("stopped")

    with pytest.raises(RuntimeError, match="stopped"):
        side_by_side(spark, [fail, *[lambda i=i: begun.append(spark.range(i).count()) for i in range(50)]], at_once=1)
    assert len(begun) < 50


def test_weeks_are_fitted_side_by_side(spark, monkeypatch):
    monkeypatch.setattr(training_choices, "fit_and_score", first_two_meet(constant_scores))
    assert not training_choices.weekly_retraining_backtest(spark, data_dir("sf0.001")).isEmpty()


def test_requested_runs_are_fitted_side_by_side(spark, monkeypatch):
    base = data_dir("sf0.001")
    monkeypatch.setattr(runs, "run_one", first_two_meet(runs.run_one))
    specs = read_table(spark, base, "run_specs").where("model = 'logreg'")
    found = runs.run_spec_experiments(spark, specs, read_card_txns(spark, base), tempfile.mkdtemp(prefix="runs-") + "/results")
    assert sorted(r.run_id for r in found.collect()) == sorted(r.run_id for r in specs.collect())


def test_folds_are_fitted_side_by_side(spark, monkeypatch):
    base = data_dir("sf0.001")
    monkeypatch.setattr(archive, "fit_and_score", first_two_meet(constant_scores))
    rows = archive.cross_validate_models(spark, base).collect()
    n = archive.experiment_rows(read_card_txns(spark, base, archive.ARCHIVE)).count()
    assert {(r.model, r.n_tested, r.auc_mean) for r in rows} == {(m, n, 0.5) for m in archive.MODELS}
