"""CSV files of transactions on a file system.

``csv_scan`` reads comma-separated text against a declared schema with
Spark's CSV source: no inference pass, one task per file split. A headerless
file binds by position; quoted numbers parse, and empty, missing or
unparsable fields become null. With ``header=True`` every column is read as
text, bound by its header name and cast with ``try_cast``, so the order of
the columns in the file does not matter and a missing name fails loudly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabclass.columns import CSV_SCHEMA


def csv_scan(spark: SparkSession, path: str, schema: T.StructType = CSV_SCHEMA, header: bool = False) -> DataFrame:
    if not header:
        return spark.read.schema(schema).option("header", "false").csv(path)
    raw = (
        spark.read.option("header", "true")
        .option("inferSchema", "false")
        .option("ignoreLeadingWhiteSpace", "true")
        .option("ignoreTrailingWhiteSpace", "true")
        .csv(path)
    )
    by_lower = {c.strip().strip('"').lstrip("﻿").lower(): c for c in raw.columns}
    missing = [f.name for f in schema.fields if f.name.lower() not in by_lower]
    if missing:
        raise ValueError(f"CSV header lacks columns: {missing}")
    return raw.select(
        *[F.col(f"`{by_lower[f.name.lower()]}`").try_cast(f.dataType).alias(f.name) for f in schema.fields]
    )
