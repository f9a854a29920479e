"""Reproducible train/test splits.

``DataFrame.randomSplit`` depends on partitioning and row order, so the same
seed can give different subsets on a different cluster. Here a row's subset is
a function of its key and the seed alone: the first 32 bits of
``md5('split<seed>:<key>')`` give a bucket in 0..9999, and a row trains when
its bucket is below ``train_share * 10000``. The test needs no shuffle and no
sort; it is a projection evaluated where the row already is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BUCKETS = 10_000


def split_bucket(key: Column, seed: int) -> Column:
    """Bucket 0..9999 of ``key`` under ``seed``."""
    digest = F.md5(F.concat(F.lit(f"split{int(seed)}:"), key.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") % BUCKETS


def is_drawn(key: Column, chance: float | Column, seed: int) -> Column:
    """Whether ``key`` is in a sample that takes each key with ``chance``. The draw has 32
    bits, so that it also fits small chances, and is independent of the split."""
    digest = F.md5(F.concat(F.lit(f"draw{int(seed)}:"), key.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") < F.lit(chance) * 2.0**32


def is_train(key: Column, train_share: float, seed: int) -> Column:
    return split_bucket(key, seed) < F.lit(int(round(train_share * BUCKETS)))


def with_subset(df: DataFrame, key: str, train_share: float = 0.7, seed: int = 42) -> DataFrame:
    """Add ``subset``: 'train' or 'test'."""
    return df.withColumn(
        "subset",
        F.when(is_train(F.col(key), train_share, seed), "train").otherwise("test"),
    )


def train_test_split(
    df: DataFrame, key: str, train_share: float = 0.7, seed: int = 42
) -> tuple[DataFrame, DataFrame]:
    """Two disjoint subsets that together hold every row of ``df``."""
    cond = is_train(F.col(key), train_share, seed)
    return df.where(cond), df.where(~cond)
