"""Ranks and running sums over tables of any size.

A window without a partition key runs in one task, and so does one key that holds most
rows. Here the order is cut into contiguous stretches (ranges of the sort columns, or
days). Each stretch is worked out on its own and then shifted by the totals of the
stretches before it, of which there are few.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabclass.runtime import run_dir, write_table

DAY_MICROS = 86_400_000_000


def with_rank(rows: DataFrame, order: list[Column], name: str = "rank") -> DataFrame:
    """Add each row's place in the order of the whole table, from 0. ``order`` must
    leave no ties."""
    ranges = rows.repartitionByRange(*order).withColumn("_range", F.spark_partition_id())
    ranges = write_table(ranges, f"{run_dir(rows.sparkSession, 'ranks')}/ranges")
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = ranges.groupBy("_range").agg(F.count(F.lit(1)).alias("_n")).select("_range", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    place = F.row_number().over(Window.partitionBy("_range").orderBy(*order)) - 1
    placed = ranges.withColumn(name, place).join(F.broadcast(starts), "_range")
    return placed.select(*rows.columns, (F.col(name) + F.col("_start")).alias(name))


def sums_before(events: DataFrame, key: str, at: str, sums: list[str], latest: list[str] | None = None) -> DataFrame:
    """``events`` with, in place of ``sums`` and ``latest``, their sums and maxima over
    all events of the same ``key`` that lie strictly earlier. ``at`` is in microseconds.

    A key's events are summed within each day and then over the days before. Give one
    event for each instant of a key, so that a day is bounded by the clock and not by how
    busy the key is."""
    latest = latest or []
    others = [c for c in events.columns if c not in (key, at, *sums, *latest)]
    events = events.withColumn("_day", F.floor(F.col(at) / DAY_MICROS))
    days = events.groupBy(key, "_day").agg(*(F.sum(c).alias(c) for c in sums), *(F.max(c).alias(c) for c in latest))
    earlier_days = Window.partitionBy(key).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    same_day = Window.partitionBy(key, "_day").orderBy(at).rangeBetween(Window.unboundedPreceding, -1)
    starts = days.select(
        key, "_day", *(F.sum(c).over(earlier_days).alias(f"_{c}") for c in sums), *(F.max(c).over(earlier_days).alias(f"_{c}") for c in latest)
    )
    running = events.select(
        key, at, "_day", *others, *(F.sum(c).over(same_day).alias(c) for c in sums), *(F.max(c).over(same_day).alias(c) for c in latest)
    )
    zero = F.lit(0)
    return running.join(starts, [key, "_day"]).select(
        key, at, *others, *((F.coalesce(c, zero) + F.coalesce(f"_{c}", zero)).alias(c) for c in sums), *(F.coalesce(c, f"_{c}").alias(c) for c in latest)
    )
