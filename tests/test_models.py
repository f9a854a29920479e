"""Model fits: round trips through the saved layouts, convergence, and the
laws of the experiment results."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from tabclass.columns import FEATURES, KEY, LABEL
from tabclass.models import saved
from tabclass.models.dense_net import dense_net_fit, net_from_weight_rows, net_probability, net_weight_rows
from tabclass.models.forest import forest_estimator, forest_node_table, forest_probability
from tabclass.models.logreg import fit_logreg, fit_logreg_converged, weight_rows
from tabclass.operators import cleaning, features
from tabclass.operators.features import feature_vector_assembler
from tabclass.plans import experiments, jobs
from tabclass.runtime import run_dir
from tabclass.sources.tables import read_card_txns


@pytest.fixture(scope="module")
def clean(spark, sf001):
    rows = cleaning.clean_transactions(read_card_txns(spark, sf001).select(KEY, *FEATURES, LABEL)).cache()
    yield rows
    rows.unpersist()


def test_saved_logistic_weights_reproduce_the_model(spark, clean):
    model = fit_logreg(clean, 10)
    table = weight_rows(spark, "t", model.intercept, list(model.coefficients))
    assert table.count() == 30
    p_saved = saved.logreg_probability_saved(table, "t")
    assembled = feature_vector_assembler().transform(clean.select(KEY, *FEATURES))
    spark_p = model.transform(assembled).select(KEY, vector_to_array("probability")[1].alias("p"))
    ours = clean.select(KEY, p_saved.alias("q"))
    worst = spark_p.join(ours, KEY).agg(F.max(F.abs(F.col("p") - F.col("q")))).first()[0]
    assert worst < 1e-9


def test_converged_fit_has_zero_gradient(spark, clean):
    intercept, weights = fit_logreg_converged(clean)
    z = F.lit(intercept)
    for c, w in zip(FEATURES, weights):
        z = z + F.lit(w) * F.col(c)
    p = 1 / (1 + F.exp(-z))
    resid = F.col(LABEL) - p
    grads = clean.agg(F.avg(resid).alias("b"), *[F.avg(resid * F.col(c)).alias(c) for c in FEATURES]).first()
    assert max(abs(v) for v in grads.asDict().values()) < 1e-6


def test_forest_export_scores_like_the_fitted_forest(spark, clean):
    assembled = feature_vector_assembler().transform(clean.select(KEY, *FEATURES, F.col(LABEL).alias("label")))
    model = forest_estimator(10, 5, 42, label_col="label").fit(assembled)
    nodes = forest_node_table(spark, model, f"{run_dir(spark, 'test_forest')}/model", "t")
    rows = nodes.collect()
    assert {r.tree for r in rows} == set(range(10))
    assert all(r.fraud_share is None or 0.0 <= r.fraud_share <= 1.0 for r in rows)
    spark_p = model.transform(assembled).select(KEY, vector_to_array("probability")[1].alias("p"))
    ours = clean.select(KEY, forest_probability(nodes, "t").alias("q"))
    worst = spark_p.join(ours, KEY).agg(F.max(F.abs(F.col("p") - F.col("q")))).first()[0]
    assert worst < 1e-9
    assert saved.validate_forests(nodes).first().ok


def test_dense_net_learns_and_round_trips(spark, clean):
    matrix = features.training_matrix(clean)
    net = dense_net_fit(matrix, epochs=3, seed=1)
    assert [h["epoch"] for h in net.history] == [1, 2, 3]
    assert net.history[-1]["loss"] < net.history[0]["loss"]
    assert all(h["n_rows"] == clean.count() for h in net.history)
    table = net_weight_rows(spark, "t", net)
    assert table.count() == 29 * 128 + 128 + 128 * 64 + 64 + 64 + 1
    sizes, params = net_from_weight_rows(table, "t")
    assert sizes == net.sizes and np.allclose(params, net.params)
    p = clean.select(net_probability(spark, sizes, params, features.feature_array()).alias("p"))
    assert all(0.0 <= r.p <= 1.0 for r in p.collect())
    assert saved.validate_layer_models(table).first().ok


def test_logreg_experiment_laws(spark, sf001):
    r = jobs.logreg_experiment(spark, sf001).first()
    n_clean = cleaning.clean_transactions(read_card_txns(spark, sf001)).count()
    assert r.n_train + r.n_test == n_clean
    assert r.tp + r.fp + r.fn + r.tn == r.n_test
    assert abs(r.n_train / n_clean - 0.7) < 0.03
    assert 0.0 <= r.test_error <= 1.0


def test_compare_models_shares_one_split(spark, sf001):
    rows = jobs.compare_models(spark, sf001).collect()
    assert {r.model for r in rows} == {"logreg", "forest", "dense_net"}
    assert len({r.n_test for r in rows}) == 1
    assert all(r.ranking_auc >= 0.8 for r in rows)
    assert sorted(r.auc_rank for r in rows)[0] == 1


def test_run_specs_resume_without_rerunning(spark, sf001):
    first = {r.run_id: r for r in jobs.run_spec_experiments(spark, sf001).collect()}
    assert len(first) == 8
    again = {r.run_id: r for r in jobs.run_spec_experiments(spark, sf001).collect()}
    assert first == again
    assert all(not math.isnan(r.accuracy) for r in first.values())


def test_experiment_test_scores_decode(spark, sf001):
    rows = experiments.experiment_test_scores(spark, read_card_txns(spark, sf001), "logreg").collect()
    assert all(r.predictedLabel == ("1.0" if r.prediction == 1.0 else "0.0") for r in rows)
    assert all(r.indexedLabel == r.Class for r in rows)
