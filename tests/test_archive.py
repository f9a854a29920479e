"""Jobs over the archived transactions."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tabclass.columns import FEATURES
from tabclass.plans import archive
from tests.conftest import data_dir


def usable(base_dir: str, name: str) -> tuple[int, dict[str, np.ndarray]]:
    import pandas as pd

    rows = pd.read_parquet(f"{base_dir}/{name}.parquet", columns=["txn_id", *FEATURES]).drop_duplicates("txn_id")
    return len(rows), {f: np.sort(rows[f].to_numpy(float)[np.isfinite(rows[f].to_numpy(float))]) for f in FEATURES}


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_feature_drift_equals_direct_distances(spark, name):
    got = {r.feature: r for r in archive.feature_drift(spark, data_dir(name)).collect()}
    assert set(got) == set(FEATURES)
    (n_old, old), (n_new, new) = usable(data_dir(name), "card_txns_archive"), usable(data_dir(name), "card_txns")
    for f in FEATURES:
        at = np.concatenate([old[f], new[f]])
        shares = [np.searchsorted(side[f], at, "right") / len(side[f]) for side in (old, new)]
        ks = np.abs(shares[0] - shares[1]).max()
        assert (got[f].n_archive, got[f].n_feed) == (len(old[f]), len(new[f]))
        assert got[f].unusable_archive == pytest.approx(1 - len(old[f]) / n_old)
        assert got[f].unusable_feed == pytest.approx(1 - len(new[f]) / n_new)
        assert got[f].ks == pytest.approx(ks, abs=1e-12)
        assert got[f].drifted == (ks > 1.358 * np.sqrt(1 / len(old[f]) + 1 / len(new[f])))


def test_reloaded_pipeline_decodes_its_predictions(spark):
    rows = archive.fit_reload_decode(spark, data_dir("sf0.001"))
    assert rows.groupBy("model", "txn_id").count().where("count > 1").isEmpty()
    assert {r.model for r in rows.select("model").distinct().collect()} == {"logreg", "forest"}
    text = F.when(F.col("probability") > 0.5, "1.0").otherwise("0.0")
    assert rows.where(~F.col("predictedLabel").eqNullSafe(text)).isEmpty()


def test_backtest_scores_the_same_rows_with_every_model(spark):
    rows = archive.archive_backtest(spark, data_dir("sf0.001")).collect()
    assert sorted(r.model for r in rows) == ["dense_net", "forest", "logreg"]
    assert len({(r.n_train, r.n_test) for r in rows}) == 1
    assert all(r.ranking_auc > 0.75 for r in rows)
