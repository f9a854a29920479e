"""Validation of saved models, on the clean tables and on the copy whose
forest was damaged (nulls in node rows)."""

from __future__ import annotations

from tabclass.plans import jobs


def test_clean_models_validate(spark, sf001):
    rows = {r.model_id: r for r in jobs.saved_model_validate(spark, sf001).collect()}
    assert set(rows) == {"lr-2026-02", "nn-2026-02", "rf-2026-02"}
    assert all(r.ok and r.problems is None for r in rows.values())
    assert rows["nn-2026-02"].n_params == rows["nn-2026-02"].expected_params == 12161
    assert rows["lr-2026-02"].expected_params == 30
    assert rows["rf-2026-02"].kind == "forest"


def test_damaged_forest_is_flagged(spark, odd):
    rows = {r.model_id: r for r in jobs.saved_model_validate(spark, odd).collect()}
    forest = rows["rf-2026-02"]
    assert not forest.ok and forest.problems
    assert rows["lr-2026-02"].ok and rows["nn-2026-02"].ok
