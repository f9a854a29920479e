"""Reading CSV files against the declared 30-double schema."""

from __future__ import annotations

import math
import os
import tempfile

from pyspark.sql import types as T

from tabclass.columns import CSV_COLUMNS, FEATURES, LABEL
from tabclass.operators import cleaning
from tabclass.sources.csv_files import csv_scan
from tabclass.sources.tables import read_card_txns


def test_headerless_round_trip(spark, sf001):
    rows = cleaning.clean_transactions(read_card_txns(spark, sf001)).select(*CSV_COLUMNS)
    folder = tempfile.mkdtemp(prefix="csv-scan-")
    rows.write.mode("overwrite").csv(os.path.join(folder, "out"))
    back = csv_scan(spark, os.path.join(folder, "out"))
    assert back.schema.names == CSV_COLUMNS
    assert sorted(back.collect()) == sorted(rows.collect())


def test_edge_lines(spark):
    schema = T.StructType([T.StructField(c, T.DoubleType()) for c in ["a", "amt", "y"]])
    lines = ['"t","a","amt","y"', '0,1.5,149.62,"0"', "3,4.5", "4,x,1,0", "5,NaN,1,0", "6,Inf,1,0", '8,1,"1"']
    folder = tempfile.mkdtemp(prefix="csv-edge-")
    with open(os.path.join(folder, "part.csv"), "w") as fh:
        fh.write("\n".join(lines) + "\n")
    got = csv_scan(spark, folder, schema).collect()
    assert len(got) == 7
    assert (got[0].a, got[0].amt, got[0].y) == (None, None, None)  # a header read as data
    assert (got[1].a, got[1].amt, got[1].y) == (0.0, 1.5, 149.62)  # surplus field dropped
    assert got[2].y is None
    assert got[3].amt is None and got[3].y == 1.0
    assert math.isnan(got[4].amt) and math.isinf(got[5].amt)
    kept = cleaning.drop_missing(csv_scan(spark, folder, schema), ["a", "amt", "y"]).collect()
    assert sorted(r.a for r in kept) == [0.0, 6.0, 8.0]  # infinity passes the null/NaN drop


def test_header_binds_by_name(spark):
    folder = tempfile.mkdtemp(prefix="csv-header-")
    names = ["Time"] + list(reversed(CSV_COLUMNS))
    values = {c: float(i) for i, c in enumerate(CSV_COLUMNS)}
    with open(os.path.join(folder, "part.csv"), "w") as fh:
        fh.write(",".join(f' "{n}" ' for n in names) + "\n")
        fh.write(",".join(["99"] + [str(values[c]) for c in reversed(CSV_COLUMNS)]) + "\n")
    row = csv_scan(spark, folder, header=True).first()
    assert [row[c] for c in FEATURES + [LABEL]] == [values[c] for c in CSV_COLUMNS]
