"""Joining a large, possibly skewed table with a small one.

When one key of the large side holds a large share of its rows (one scorer,
one merchant, one delivered file), a shuffle join on that key sends the
share to one task. The small side is therefore materialised once and
measured (it is written once, so the size and the join are those of the same
rows): under a bound on its stored bytes it is broadcast, so the large side is not
shuffled at all; above it, both sides are salted so every key is spread over
``buckets`` tasks, the small side being repeated ``buckets`` times.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabclass.runtime import run_dir, stored_bytes, write_table

BROADCAST_MAX_BYTES = 16 << 20
SALT_BUCKETS = 64


def join_small(
    big: DataFrame,
    small: DataFrame,
    keys: list[str],
    how: str = "inner",
    max_bytes: int = BROADCAST_MAX_BYTES,
    buckets: int = SALT_BUCKETS,
) -> DataFrame:
    path = f"{run_dir(small.sparkSession, 'join_small')}/table"
    small = write_table(small, path)
    if stored_bytes(small.sparkSession, path) <= max_bytes:
        return big.join(F.broadcast(small), keys, how)
    salt = F.pmod(F.xxhash64(*[F.col(c) for c in big.columns]), F.lit(buckets)).cast("int")
    spread = small.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(buckets - 1))))
    return big.withColumn("_salt", salt).join(spread, [*keys, "_salt"], how).drop("_salt")
