"""Aggregates that pick the latest row of a group.

``max(struct(ts, id, value))`` states "latest by time, ties to the larger id"
directly, but a struct buffer forces Spark onto a sort-based aggregate. Here
the ordering key is packed into one decimal(38,0), ``ts_micros * 2^64 +
(id + 2^63)``, which keeps the same order, and ``max_by`` over it keeps
fixed-width buffers, so the aggregate stays hash-based with a map-side
partial step.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _big(n: int) -> Column:
    return F.lit(str(n)).cast("decimal(38,0)")


def order_key(ts: Column, id_: Column) -> Column:
    """Order-preserving decimal key of (timestamp, bigint id)."""
    micros = F.unix_micros(ts).cast("decimal(38,0)")
    return micros * _big(2**64) + (id_.cast("decimal(38,0)") + _big(2**63))


def latest(ts: str, id_: str, values: list[str]) -> list[Column]:
    """Aggregate columns: for each of ``values`` (and ``ts`` and ``id_``), its
    value on the row with the latest ``ts``, ties to the larger ``id_``."""
    key = order_key(F.col(ts), F.col(id_))
    return [F.max_by(F.col(c), key).alias(c) for c in [ts, id_, *values]]
