"""Delivered CSV files, one row per text line, turned into typed rows.

A delivered file (``batch_id``) either has a header line naming its 31
columns (Time, V1..V28, Amount, Class, in any order and letter case, possibly
quoted, padded or preceded by a byte-order mark) or has none, in which case
its lines hold V1..V28, Amount, Class by position.

Two readers are provided:

* ``positional_scan`` reads every non-blank line by position against the
  declared 30-double schema, as a plain headerless CSV read does: a header
  line becomes an all-null row and, in a header file, Time lands in V1 and
  Amount in Class.
* ``classify_lines`` binds header files by name and headerless files by
  position, and gives every line a status: parsed, header, or the reason it
  was quarantined ('blank', 'comment', 'field_count', 'unparsable').

Parsing is plain Spark SQL (split, regexp and casts), evaluated where the
lines are. Each line meets its file's header mapping (one row per file)
through a broadcast of the mappings, or a salted join when there are very
many files, so one huge file never lands in a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabclass.columns import CSV_COLUMNS, FEATURES, HEADER_COLUMNS, LABEL
from tabclass.functions.joins import join_small
from tabclass.functions.numbers import all_of, is_finite, is_number_token, parse_number

N_HEADER_FIELDS = len(HEADER_COLUMNS)  # 31
N_PLAIN_FIELDS = len(CSV_COLUMNS)  # 30
BOM = "﻿"


def _field_tokens(fields: Column, count: int, strip: str) -> list[Column]:
    """The first ``count`` fields, each stripped of the characters in
    ``strip`` at both ends and then of one pair of enclosing quotes."""
    pattern = f'^[{strip}]*(?:"(.*)"|(.*?))[{strip}]*$'
    return [
        F.regexp_replace(F.try_element_at(fields, F.lit(i + 1)), pattern, "$1$2")
        for i in range(count)
    ]


def is_blank(line: Column) -> Column:
    return F.regexp_replace(line, r"[ \r]", "") == ""


def positional_scan(lines: DataFrame) -> DataFrame:
    """(line_id, V1..V28, Amount, Class): every non-blank line bound by
    position, surplus fields ignored, missing or non-numeric fields null.

    The tokens are cut in one projection and parsed in the next, so each
    step compiles to compact generated code."""
    fields = F.split(F.col("line"), ",", -1)
    toks = lines.where(~is_blank(F.col("line"))).select(
        "line_id", F.array(*_field_tokens(fields, N_PLAIN_FIELDS, r" \r")).alias("_tok")
    )
    return parsed_rows(
        toks,
        [F.col("line_id")]
        + [
            F.when(F.col("_tok")[i] != "", parse_number(F.col("_tok")[i])).alias(name)
            for i, name in enumerate(CSV_COLUMNS)
        ],
    )


def parsed_rows(df: DataFrame, cols: list[Column]) -> DataFrame:
    """``df.select(cols)`` emitted as one generated row per input row.

    A filter on a generated column cannot be pushed below the generator, so
    later filters on the parsed values (null, NaN, finite, label) run on the
    parsed rows instead of being rewritten into copies of the thirty parse
    expressions each, which would multiply the generated code.
    """
    return df.select(F.inline(F.array(F.struct(*cols))))


def file_layouts(lines: DataFrame) -> DataFrame:
    """One row per file from its line 1: has_header, and for header files the
    1-based field position of each of Time, V1..V28, Amount, Class."""
    first = lines.where(F.col("line_no") == 1).select("batch_id", "line")
    text = F.regexp_replace(F.col("line"), f"^{BOM}", "")
    names = F.transform(
        F.split(text, ",", -1), lambda n: F.lower(F.regexp_replace(n, r'^[ "]+|[ "]+$', ""))
    )
    wanted = sorted(c.lower() for c in HEADER_COLUMNS)
    is_header = (F.size(names) == N_HEADER_FIELDS) & (
        F.array_sort(names) == F.array(*[F.lit(c) for c in wanted])
    )
    positions = F.array(*[F.array_position(names, c.lower()).cast("int") for c in HEADER_COLUMNS])
    return first.select(
        "batch_id",
        is_header.alias("has_header"),
        F.when(is_header, positions).alias("positions"),
    ).dropDuplicates(["batch_id"])


def classify_lines(lines: DataFrame) -> DataFrame:
    """Every line with its file's layout, its status and, for parsed lines,
    Time and the 30 values. Status is 'parsed', 'header' or a quarantine
    reason, the first that applies of blank, comment, field_count and
    unparsable."""
    layouts = file_layouts(lines)
    joined = join_small(lines, layouts, ["batch_id"], "left").withColumn(
        "has_header", F.coalesce(F.col("has_header"), F.lit(False))
    )
    expected = F.when(F.col("has_header"), F.lit(N_HEADER_FIELDS)).otherwise(F.lit(N_PLAIN_FIELDS))
    text = F.regexp_replace(F.col("line"), r"\r$", "")
    fields = F.split(text, ",", -1)
    staged = joined.select(
        "*",
        expected.alias("expected_fields"),
        F.size(fields).alias("_n"),
        F.array(*_field_tokens(fields, N_HEADER_FIELDS, " ")).alias("_tok"),
    )
    # Tokens in canonical order (Time, V1..V28, Amount, Class): by header
    # position in a header file, by position (no Time) otherwise.
    ordered = F.when(
        F.col("has_header"), F.transform(F.col("positions"), lambda p: F.element_at(F.col("_tok"), p))
    ).otherwise(F.concat(F.array(F.lit(None).cast("string")), F.slice(F.col("_tok"), 1, N_PLAIN_FIELDS)))
    checked = staged.select(
        "*",
        F.forall(
            F.slice(F.col("_tok"), 1, F.col("expected_fields")),
            lambda t: t.isNull() | (t == "") | is_number_token(t),
        ).alias("_ok"),
        ordered.alias("_ord"),
    )
    status = (
        F.when(F.col("has_header") & (F.col("line_no") == 1), "header")
        .when(is_blank(F.col("line")), "blank")
        .when(F.ltrim(F.col("line")).startswith("#"), "comment")
        .when(F.col("_n") != F.col("expected_fields"), "field_count")
        .when(~F.col("_ok"), "unparsable")
        .otherwise("parsed")
    )
    classified = checked.withColumn("status", status)

    def value(k: int) -> Column:
        tok = F.element_at(F.col("_ord"), k + 1)
        return F.when((F.col("status") == "parsed") & (tok != ""), parse_number(tok)).cast("double")

    keep = ["line_id", "batch_id", "line_no", "line", "has_header", "expected_fields", "status"]
    return parsed_rows(
        classified,
        [F.col(c) for c in keep] + [value(k).alias(name) for k, name in enumerate(HEADER_COLUMNS)],
    )


PARSED_COLUMNS = ["line_id", "batch_id", "line_no", "Time", *CSV_COLUMNS]


def landing_parse(lines: DataFrame) -> DataFrame:
    """Typed rows of the lines that parse."""
    return classify_lines(lines).where(F.col("status") == "parsed").select(*PARSED_COLUMNS)


def landing_quarantine(lines: DataFrame) -> DataFrame:
    """Lines that yield no row and are not a header, with the reason."""
    return (
        classify_lines(lines)
        .where(~F.col("status").isin("parsed", "header"))
        .select("line_id", "batch_id", "line_no", "line", F.col("status").alias("reason"))
    )


def split_classified(classified: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(parsed rows, quarantined lines) of an already classified table."""
    parsed = classified.where(F.col("status") == "parsed").select(*PARSED_COLUMNS)
    quarantined = classified.where(~F.col("status").isin("parsed", "header")).select(
        "line_id", "batch_id", "line_no", "line", F.col("status").alias("reason")
    )
    return parsed, quarantined


def landing_batch_layout(lines: DataFrame) -> DataFrame:
    """Per file: header, expected field count, and line outcomes."""
    c = classify_lines(lines)
    bad_label = (F.col("status") == "parsed") & ~F.coalesce(F.col(LABEL).isin(0.0, 1.0), F.lit(False))
    return c.groupBy("batch_id").agg(
        F.max("has_header").alias("has_header"),
        F.max("expected_fields").cast("int").alias("expected_fields"),
        F.count(F.lit(1)).cast("long").alias("n_lines"),
        F.count_if(F.col("status") == "parsed").cast("long").alias("n_rows"),
        F.count_if(~F.col("status").isin("parsed", "header")).cast("long").alias("n_quarantined"),
        F.count_if(bad_label).cast("long").alias("n_bad_label"),
    )


def landing_clean(parsed: DataFrame) -> DataFrame:
    """Parsed rows with all 29 features finite and Class exactly 0 or 1. Each
    line stays its own row: lines carry no transaction key."""
    keep = all_of([is_finite(F.col(c)) for c in FEATURES]) & F.col(LABEL).isin(0.0, 1.0)
    return parsed.where(keep).select("line_id", "batch_id", "Time", *CSV_COLUMNS)
