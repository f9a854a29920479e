"""Bounded, repeatable samples of labelled rows for fitting small models."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_RANGE = 1 << 30


def bounded_sample(rows: DataFrame, key: str, bound: int) -> DataFrame:
    """At most ``bound`` rows, chosen by a hash of ``key`` so that reruns and
    other partitionings choose the same ones. All rows, if there are fewer.

    A first cut by hash leaves little more than ``bound`` rows, so the exact
    cut after it sorts a small number of rows whatever the table's size.
    """
    total = rows.count()
    if total <= bound:
        return rows
    place = F.pmod(F.xxhash64(key), F.lit(_RANGE))
    share = 1.1 * bound / total + 100 / total
    return rows.where(place < int(min(1.0, share) * _RANGE)).orderBy(place, key).limit(bound)
