"""Distances from the archive, against the definition."""

from __future__ import annotations

import tempfile

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tabclass.columns import FEATURES
from tabclass.functions.distance import fit_spread, mahalanobis
from tabclass.plans.archive import unusual_transactions
from tabclass.sources.tables import read_card_txns
from tests.conftest import data_dir


def usable(base, name):
    rows = pd.read_parquet(f"{base}/{name}.parquet").drop_duplicates("txn_id")
    return rows[np.isfinite(rows[FEATURES].to_numpy(float)).all(axis=1)]


def test_distances_and_shares_equal_the_definition(spark):
    base = data_dir("sf0.001")
    old, new = usable(base, "card_txns_archive"), usable(base, "card_txns")
    x = old[FEATURES].to_numpy(float)
    inverse = np.linalg.inv(np.cov(x, rowvar=False))

    def distance(rows):
        away = rows - x.mean(axis=0)
        return np.round(np.sqrt(np.einsum("ij,jk,ik->i", away, inverse, away)), 9)

    of_old, of_new = np.sort(distance(x)), distance(new[FEATURES].to_numpy(float))
    shares = 1 - np.searchsorted(of_old, of_new - 5e-9) / len(of_old)
    want = dict(zip(new["txn_id"], zip(of_new, shares)))
    got = {r.txn_id: (r.distance, r.tail_share) for r in unusual_transactions(spark, base).collect()}
    assert set(got) == set(want)
    assert all(got[k] == pytest.approx(want[k], abs=1e-7) for k in want)


def test_units_do_not_matter(spark):
    rows = read_card_txns(spark, data_dir("sf0.001")).where("V1 is not null and V2 is not null and not isnan(V1) and not isnan(V2)")
    rows = rows.where("abs(V1) < 1e9 and abs(V2) < 1e9").select("txn_id", "V1", "V2")
    other = rows.select("txn_id", (F.col("V1") * -1e-9).alias("V1"), (F.col("V2") * 1e6 + 1e7).alias("V2"))
    found = [{r.txn_id: r.d for r in t.select("txn_id", mahalanobis(fit_spread(t, ["V1", "V2"])).alias("d")).collect()} for t in (rows, other)]
    assert len(found[0]) > 100 and all(found[1][k] == pytest.approx(d, abs=1e-6) for k, d in found[0].items())


def test_no_spread_without_independent_variation(spark):
    rows = spark.range(50).select(F.rand(1).alias("a"), F.rand(2).alias("b"))
    rows = rows.withColumns({"sum": F.col("a") + F.col("b"), "fixed": F.lit(0.1)})
    assert fit_spread(rows, ["a", "b"]) is not None
    for columns in (["a", "b", "sum"], ["a", "fixed"]):
        assert fit_spread(rows, columns) is None
    assert fit_spread(rows.limit(2), ["a", "b"]) is None and fit_spread(rows.limit(0), ["a", "b"]) is None


def test_unknown_distances_are_null(spark):
    base, folder = data_dir("sf0.001"), tempfile.mkdtemp(prefix="few-")
    read_card_txns(spark, base, "card_txns_archive").limit(20).write.parquet(f"{folder}/card_txns_archive.parquet")
    read_card_txns(spark, base).write.parquet(f"{folder}/card_txns.parquet")
    rows = unusual_transactions(spark, folder)
    assert rows.count() == len(usable(base, "card_txns")) and rows.where("distance is not null or tail_share is not null").isEmpty()
