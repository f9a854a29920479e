"""Experiments on settings, retraining and class balance."""

from __future__ import annotations

import datetime as dt
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from tabclass.columns import LABEL
from tabclass.models.dense_net import batch_gradient_fn, glorot_init
from tabclass.operators.sampling import is_drawn
from tabclass.plans import training_choices as choices
from tabclass.plans.archive import archive_and_feed
from tabclass.plans.experiments import fit_and_score
from tabclass.sources.tables import read_card_txns
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def base():
    return data_dir("sf0.001")


@pytest.fixture(scope="module")
def without_fraud(spark, base):
    """The same tables, but no archived transaction is a fraud."""
    folder = tempfile.mkdtemp(prefix="genuine-")
    read_card_txns(spark, base, "card_txns_archive").where("Class = 0").write.parquet(f"{folder}/card_txns_archive.parquet")
    read_card_txns(spark, base).write.parquet(f"{folder}/card_txns.parquet")
    return folder


def test_draw_takes_the_wanted_share(spark):
    keys = spark.range(100_000)
    for chance in (0.0, 0.002, 0.3, 1.0):
        n = keys.where(is_drawn(F.col("id"), chance, 42)).count()
        assert abs(n - chance * 100_000) <= 4 * np.sqrt(chance * (1 - chance) * 100_000)


def test_weighted_frauds_count_as_often_as_repeated_ones(spark, base):
    archive, feed = archive_and_feed(spark, base)
    repeated = archive.withColumn("_copy", F.explode(F.when(F.col(LABEL) == 1.0, F.sequence(F.lit(1), F.lit(5))).otherwise(F.array(F.lit(1)))))
    a = fit_and_score(spark, "logreg", archive, feed, ["0.0", "1.0"], 42, {"fraud_weight": 5.0, "max_iter": 100})
    b = fit_and_score(spark, "logreg", repeated.drop("_copy"), feed, ["0.0", "1.0"], 42, {"max_iter": 100})
    gap = a.join(b.select("txn_id", F.col("probability").alias("other")), "txn_id").agg(F.max(F.abs(F.col("probability") - F.col("other")))).first()[0]
    assert gap < 1e-2

    rng = np.random.default_rng(1)
    x, y, theta = rng.normal(size=(6, 3)), np.array([0, 1, 0, 0, 1, 0.0]), glorot_init([3, 4, 1], 2)
    copies = np.where(y == 1, 5, 1)
    weighted = batch_gradient_fn([3, 4, 1], 5.0)(theta, x, y)[2] * len(y)
    plain = batch_gradient_fn([3, 4, 1])(theta, np.repeat(x, copies, axis=0), np.repeat(y, copies))[2] * copies.sum()
    assert np.allclose(weighted, plain)


def test_class_balance(spark, base, without_fraud):
    rows = {(r.model, r.treatment): r for r in choices.class_balance_experiment(spark, base).collect()}
    assert len(rows) == 9 and len({(r.n_test, r.tp + r.fn) for r in rows.values()}) == 1
    for (_, treatment), r in rows.items():
        assert r.n_test == r.tp + r.fp + r.fn + r.tn and 0 < r.log_loss < 1
        assert (r.fraud_weight == 1) == (treatment == "plain")
        assert (r.n_train < rows["logreg", "plain"].n_train) == (treatment == "undersampled")
    # Taking the weight back restores probabilities: without this the loss would be near 0.3.
    assert rows["logreg", "weighted"].log_loss < 0.15
    assert choices.class_balance_experiment(spark, without_fraud).isEmpty()


def test_weekly_retraining(spark, base, without_fraud):
    rows = choices.weekly_retraining_backtest(spark, base).collect()
    weeks = sorted({r.week_start for r in rows})
    assert len(rows) == 6 * len(weeks) and weeks[0] == dt.datetime(2026, 3, 1)
    feed = archive_and_feed(spark, base, ("event_ts", "ingest_ts"))
    n_archive, charges = feed[0].count(), feed[1].select("event_ts", "ingest_ts").collect()
    for r in rows:
        known = sum(c.event_ts < r.week_start and c.ingest_ts < r.week_start for c in charges)
        assert r.n_train == n_archive + (known if r.policy == "weekly" else 0)
        assert r.n_test == sum(r.week_start <= c.event_ts < r.week_start + dt.timedelta(7) for c in charges)
    first = choices.weekly_retraining_backtest(spark, without_fraud).where("policy = 'once'").collect()
    assert len(first) == 3 * len(weeks) and all(r.test_error is None and r.ranking_auc is None for r in first)


def test_tuning_chooses_by_validation_alone(spark, base, without_fraud):
    rows = choices.tune_models(spark, base).collect()
    for model, grid in choices.GRID.items():
        tried = [r for r in rows if r.model == model]
        assert [r.setting for r in tried] == list(grid)
        best = max(r.valid_auc for r in tried)
        assert [r.setting for r in tried if r.chosen] == [next(r.setting for r in tried if r.valid_auc == best)]
        assert all((r.test_auc is not None) == r.chosen for r in tried)
    assert len({(r.n_fit, r.n_valid) for r in rows}) == 1
    unknown = choices.tune_models(spark, without_fraud).collect()
    assert all(r.valid_auc is None and r.test_auc is None for r in unknown)
    assert [r.setting for r in unknown if r.chosen] == [next(iter(grid)) for grid in choices.GRID.values()]
