"""Reading the stored tables of a data folder.

Every table is one Parquet dataset named ``<folder>/<name>.parquet``. The
transaction feed is read with its declared schema (29 double features and a
double label) rather than whatever the files happen to carry, so a file with
a drifted type fails at the scan instead of deep inside a model fit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tabclass.columns import TXN_SCHEMA


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base_dir, name))


def read_card_txns(spark: SparkSession, base_dir: str, name: str = "card_txns") -> DataFrame:
    """The transaction feed, or a table laid out like it, against its declared schema."""
    return spark.read.schema(TXN_SCHEMA).parquet(table_path(base_dir, name))
