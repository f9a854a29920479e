"""Order-insensitive comparison of a Spark result with DuckDB rows.

Rows are matched after sorting on their exact columns (text, integers,
dates) and then on doubles rounded to 9 places; doubles are then compared with
a tolerance, because the two engines may add in a different order."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

TABLES = ["card_txns", "txn_lines", "label_feedback", "score_log", "model_weights", "forest_nodes", "run_specs"]


def duck(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base_dir}/{t}.parquet')")
    return con


def norm(v):
    if v is None:
        return None
    if hasattr(v, "as_tuple"):  # Decimal
        return float(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if hasattr(v, "tolist"):
        return norm(v.tolist())
    return v


def _key(row):
    def k(v):
        if isinstance(v, float):
            if math.isnan(v):
                return (1, "nan")
            return (1, round(v, 9))
        if isinstance(v, tuple):
            return (2, tuple(k(x) for x in v))
        return (0, repr(v))

    exact = tuple(repr(v) for v in row if not isinstance(v, (float, tuple)))
    return (exact, tuple(k(v) for v in row))


def close(a, b, tol: float) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is None and b is None
        a, b = float(a), float(b)
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        if math.isinf(a) or math.isinf(b):
            return a == b
        return abs(a - b) <= tol * max(1.0, abs(a), abs(b))
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(close(x, y, tol) for x, y in zip(a, b))
    return a == b


def rows_of_spark(df, columns):
    return sorted((tuple(norm(r[c]) for c in columns) for r in df.collect()), key=_key)


def rows_of_duck(con, sql, columns):
    rel = con.sql(sql)
    names = rel.columns
    idx = [names.index(c) for c in columns]
    return sorted((tuple(norm(r[i]) for i in idx) for r in rel.fetchall()), key=_key)


def assert_same(spark_df, con, sql, tol: float = 1e-6):
    columns = spark_df.columns
    got = rows_of_spark(spark_df, columns)
    want = rows_of_duck(con, sql, columns)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    diffs = [(g, w) for g, w in zip(got, want) if not close(g, w, tol)]
    assert not diffs, f"{len(diffs)} rows differ, first: {diffs[0]}"
