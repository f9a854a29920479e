"""Every deterministic job against its reference SQL, on sf0.01 and on the
small table copy with nulls, repeats and repeated keys."""

from __future__ import annotations

import os

import pytest

from tabclass.plans import jobs
from tabclass.plans.reference_sql import ALL
from tests.compare import assert_same, duck

NAMES = sorted(ALL)

# The small copy carries a deliberately broken forest; scoring refuses it.
REFUSED = {("odd", "forest_score_saved")}


@pytest.mark.parametrize("name", NAMES)
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, name, folder):
    base = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    if (folder, name) in REFUSED:
        with pytest.raises(ValueError):
            getattr(jobs, name)(spark, base)
        return
    result = getattr(jobs, name)(spark, base)
    assert_same(result, duck(base), ALL[name])
