"""Calibration of scores: the best non-decreasing map from score to observed share.

Isotonic regression pools neighbouring scores whose shares are in the wrong order until
none are left. The result does not depend on the order of pooling, so ranges of scores are
pooled side by side first, and the few blocks that remain are pooled across the ranges.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabclass.functions.metrics import score_levels

BLOCK = ["score_from", "score_to", "n", "n_pos"]


def pool(blocks: Iterable[tuple]) -> Iterator[tuple]:
    """Pool (key, score_from, score_to, n, n_pos), sorted by key and score, until each
    key's shares n_pos / n strictly rise."""
    done: list[tuple] = []
    for key, low, high, n, pos in blocks:
        if done and done[-1][0] != key:
            yield from done
            done = []
        # Whole numbers are compared, so equal shares are told exactly.
        while done and done[-1][4] * n >= pos * done[-1][3]:
            _, low, _, more, more_pos = done.pop()
            n, pos = n + more, pos + more_pos
        done.append((key, low, high, n, pos))
    yield from done


def isotonic_blocks(df: DataFrame, keys: list[str], label: str = "y", score: str = "score") -> DataFrame:
    """(keys, score_from, score_to, n, n_pos, probability): for each group, the blocks of
    scores that share one value of its best non-decreasing function.

    Blocks have different shares with whole numbers below, so even n rows that all have
    scores of their own leave far fewer than n blocks; those of a group meet in one task."""
    levels = score_levels(df, keys, label, score)
    blocks = levels.select(*keys, F.col("s").alias("score_from"), F.col("s").alias("score_to"), (F.col("pos") + F.col("neg")).alias("n"), F.col("pos").alias("n_pos"))
    schema = T.StructType([blocks.schema[c] for c in [*keys, *BLOCK]])
    types = pa.schema([(f.name, t) for f, t in zip(schema, [*(_arrow(f.dataType) for f in schema[: len(keys)]), pa.float64(), pa.float64(), pa.int64(), pa.int64()])])

    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            columns = [batch.column(c).to_pylist() for c in [*keys, *BLOCK]]
            yield from zip(zip(*columns[: len(keys)]), *columns[len(keys) :])

    def pooled(batches: Iterable[pa.RecordBatch]) -> pa.Table:
        found = [(*key, *block) for key, *block in pool(rows(batches))]
        return pa.Table.from_arrays([pa.array(c, t) for c, t in zip(zip(*found), types.types)], schema=types) if found else types.empty_table()

    order = [*keys, "score_from"]
    ranges = blocks.repartitionByRange(*order).sortWithinPartitions(*order)
    first = ranges.mapInArrow(lambda batches: iter(pooled(batches).to_batches()), schema)
    whole = first.groupBy(*keys).applyInArrow(lambda table: pooled(table.sort_by("score_from").to_batches()), schema)
    return whole.withColumn("probability", F.col("n_pos").cast("double") / F.col("n"))


def _arrow(kind: T.DataType) -> pa.DataType:
    from pyspark.sql.pandas.types import to_arrow_type

    return to_arrow_type(kind)
