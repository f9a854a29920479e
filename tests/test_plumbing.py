"""Distributed plumbing against local equivalents, and plan properties."""

from __future__ import annotations

import gc
import weakref
from types import SimpleNamespace

import numpy as np
import pandas as pd
import pytest

from tabclass.models.dense_net import ADAM_BETA1, ADAM_BETA2, ADAM_EPS, _epoch_fn, batch_gradient_fn, dense_net_fit, glorot_init
from tabclass.operators.features import label_indexer
from tabclass.plans import experiments
from tabclass.sources.tables import read_card_txns


def local_adam(x, y, keys, sizes, lr, epochs, batch, seed):
    """Plain sequential Adam over one shard, in the same row order."""
    grad_fn = batch_gradient_fn(sizes)
    theta = glorot_init(sizes, seed)
    m, v, t = np.zeros_like(theta), np.zeros_like(theta), 0
    order_by_key = np.argsort(keys, kind="mergesort")
    x, y = x[order_by_key], y[order_by_key]
    for epoch in range(1, epochs + 1):
        perm = np.random.default_rng([seed, epoch, 0]).permutation(len(y))
        for start in range(0, len(y), batch):
            idx = perm[start : start + batch]
            _, _, g = grad_fn(theta, x[idx], y[idx])
            t += 1
            m = ADAM_BETA1 * m + (1 - ADAM_BETA1) * g
            v = ADAM_BETA2 * v + (1 - ADAM_BETA2) * g * g
            theta = theta - lr * np.sqrt(1 - ADAM_BETA2**t) / (1 - ADAM_BETA1**t) * m / (np.sqrt(v) + ADAM_EPS)
    return theta


def test_one_shard_equals_local_adam(spark):
    rng = np.random.default_rng(4)
    n = 150
    x = rng.normal(size=(n, 3))
    y = (x[:, 0] + rng.normal(0, 0.5, n) > 0.3).astype(float)
    keys = rng.permutation(10_000)[:n]
    df = spark.createDataFrame(
        [(int(k), [float(a) for a in row], float(lbl)) for k, row, lbl in zip(keys, x, y)],
        "txn_id long, features array<double>, label double",
    ).repartition(3)
    net = dense_net_fit(df, hidden=(4,), lr=0.01, epochs=2, batch_size=16, seed=7, shards=1)
    want = local_adam(x, y, keys, [3, 4, 1], 0.01, 2, 16, 7)
    assert np.allclose(net.params, want, rtol=1e-9, atol=1e-12)


def test_a_worker_lets_rows_go_as_it_trains():
    sizes, rng, sent, alive = [3, 4, 1], np.random.default_rng(1), [], []

    def batches():
        for i in range(8):
            frame = pd.DataFrame({"key": range(50), "features": list(rng.normal(size=(50, 3))), "label": rng.integers(0, 2, 50) * 1.0, "shard": 0})
            sent.append(weakref.ref(frame))
            yield frame
            del frame
            gc.collect()
            alive.append(sum(ref() is not None for ref in sent))

    theta = glorot_init(sizes, 1)
    state = SimpleNamespace(value=np.concatenate([theta, np.zeros(2 * len(theta) + 1)]))
    (out,) = _epoch_fn(sizes, 0.01, 16, 1, 1, state)(batches())
    assert out["n"][0] == 400 and out["steps"][0] == 25
    assert max(alive) <= 1


def test_label_stage_refuses_unseen_labels(spark):
    df = spark.createDataFrame([(0.0,), (5.0,)], "Class double")
    with pytest.raises(Exception):
        label_indexer(["0.0", "1.0"]).transform(df).collect()


def test_preparation_pushes_the_label_filter_and_stays_in_the_jvm(spark, sf001):
    spark.catalog.clearCache()  # a cached copy of the same rows would hide the scan
    before = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    try:
        rows = experiments.experiment_rows(read_card_txns(spark, sf001))
        plan = rows._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.maxMetadataStringLength", before)
    assert "PushedFilters: [" in plan and "In(Class, [0.0,1.0])" in plan
    assert "EvalPython" not in plan and "PythonUDF" not in plan
    schema = plan.split("ReadSchema: ")[1].split(">")[0]
    assert schema.startswith("struct<txn_id:bigint,V1:double") and "card_id" not in schema
