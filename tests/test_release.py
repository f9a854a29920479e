"""Releases of saved models: whole versions or none."""

from __future__ import annotations

import tempfile

import pytest

from tabclass.columns import FEATURES, KEY, LABEL
from tabclass.models import release
from tabclass.operators.cleaning import clean_transactions
from tabclass.sources.tables import read_card_txns, read_table


def tables(spark, base, suffix=""):
    return {kind: read_table(spark, base, f"{name}{suffix}") for kind, name in release.TABLES.items()}


def contents(spark, store):
    return {kind: sorted(map(str, rows.collect())) for kind, rows in release.newest_version(spark, store).items()}


@pytest.fixture(scope="module")
def clean(spark, sf001):
    return clean_transactions(read_card_txns(spark, sf001).select(KEY, *FEATURES, LABEL))


def test_release_replaces_whole_models_and_a_second_one_changes_nothing(spark, sf001, clean):
    store = tempfile.mkdtemp(prefix="release-") + "/models"
    old, new = tables(spark, sf001), tables(spark, sf001, "_new")
    release.publish(old, store)
    rows = {(r.model_id, r.kind): r for r in release.release_models(store, new, clean).collect()}
    assert {k: r.action for k, r in rows.items()} == {
        ("lr-2026-02", "layers"): "replaced", ("nn-2026-02", "layers"): "replaced", ("nn-2026-03", "layers"): "refused", ("rf-2026-02", "forest"): "replaced",
    }
    after = contents(spark, store)
    assert after["forest"] == sorted(map(str, new["forest"].collect()))
    assert after["layers"] == sorted(map(str, new["layers"].where("model_id <> 'nn-2026-03'").collect()))
    assert all(0.7 < r.auc_before < 1 and 0.7 < r.auc_after < 1 for r in rows.values() if r.action == "replaced")
    again = {(r.model_id, r.kind): r for r in release.release_models(store, new, clean).collect()}
    assert contents(spark, store) == after and len(release.committed_parts(spark, store, "version")) == 2
    assert all(r.auc_before == r.auc_after == rows[k].auc_after for k, r in again.items())


def test_a_stopped_release_leaves_the_old_version(spark, sf001, clean, monkeypatch):
    store = tempfile.mkdtemp(prefix="release-") + "/models"
    release.publish(tables(spark, sf001), store)
    before = contents(spark, store)

    def stops(*_):
        raise RuntimeError("stopped")

    monkeypatch.setattr(release, "rename_folder", stops)
    with pytest.raises(RuntimeError):
        release.release_models(store, tables(spark, sf001, "_new"), clean)
    assert contents(spark, store) == before
    monkeypatch.undo()
    assert release.release_models(store, tables(spark, sf001, "_new"), clean).where("action = 'replaced'").count() == 3


def test_models_that_are_not_delivered_stay(spark, sf001, clean):
    store = tempfile.mkdtemp(prefix="release-") + "/models"
    new = tables(spark, sf001, "_new")
    release.publish({kind: rows.where("model_id = 'rf-2026-02'") for kind, rows in tables(spark, sf001).items()}, store)
    rows = {r.model_id: r for r in release.release_models(store, {**new, "forest": new["forest"].limit(0)}, clean.where("Class = 0")).collect()}
    assert {m: r.action for m, r in rows.items()} == {"rf-2026-02": "kept", "lr-2026-02": "added", "nn-2026-02": "added", "nn-2026-03": "refused"}
    assert rows["rf-2026-02"].rows_before == rows["rf-2026-02"].rows_after > 0 and rows["lr-2026-02"].rows_before == 0
    assert all(r.auc_before is None and r.auc_after is None for r in rows.values())
