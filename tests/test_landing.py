"""The CSV landing parser on hand-written deliveries with odd lines."""

from __future__ import annotations

from tabclass.columns import CSV_COLUMNS, HEADER_COLUMNS
from tabclass.sources import landing

VALUES = [f"{i / 10:.1f}" for i in range(1, 29)] + ["12.5", "0"]


def lines_frame(spark, files):
    rows = []
    lid = 0
    for batch, lines in files.items():
        for no, text in enumerate(lines, start=1):
            lid += 1
            rows.append((lid, batch, no, text))
    return spark.createDataFrame(rows, "line_id long, batch_id string, line_no int, line string")


def test_header_file_binds_by_name_in_any_order(spark):
    names = list(reversed(HEADER_COLUMNS))
    header = "﻿" + ",".join(f' "{n.upper()}" ' for n in names)
    by_name = dict(zip(CSV_COLUMNS, VALUES))
    by_name["Time"] = "77"
    line = ",".join(by_name[n] for n in names)
    df = lines_frame(spark, {"h.csv": [header, line, line + "\r"]})
    parsed = landing.landing_parse(df).orderBy("line_id").collect()
    assert len(parsed) == 2
    r = parsed[0]
    assert r.Time == 77.0 and r.V1 == 0.1 and r.Amount == 12.5 and r.Class == 0.0
    assert landing.landing_quarantine(df).count() == 0
    layout = landing.landing_batch_layout(df).first()
    assert layout.has_header and layout.expected_fields == 31
    assert layout.n_lines == layout.n_rows + layout.n_quarantined + 1


def test_headerless_file_and_quarantine_reasons(spark):
    good = ",".join(VALUES)
    quoted = ",".join(f'"{v}"' for v in VALUES)
    padded = ",".join(f"  {v} " for v in VALUES)
    special = ",".join(["NaN", "-inf", "Infinity"] + VALUES[3:])
    decimal_comma = good.replace("12.5", "12,5")
    junk = ",".join(["n/a"] + VALUES[1:])
    empty_field = ",".join([""] + VALUES[1:])
    files = {
        "p.csv": [good, quoted, padded, special, "", "  \r", "# comment", decimal_comma, junk, empty_field, good],
    }
    df = lines_frame(spark, files)
    c = {r.line_id: r.status for r in landing.classify_lines(df).collect()}
    assert [c[i] for i in range(1, 12)] == [
        "parsed", "parsed", "parsed", "parsed", "blank", "blank", "comment",
        "field_count", "unparsable", "parsed", "parsed",
    ]
    rows = {r.line_id: r for r in landing.landing_parse(df).collect()}
    assert rows[2].V1 == 0.1 and rows[3].V28 == 2.8
    assert rows[4].V2 == float("-inf") and rows[4].V3 == float("inf") and rows[4].V1 != rows[4].V1
    assert rows[10].V1 is None
    assert rows[1].Time is None


def test_positional_scan_shifts_header_files(spark):
    header = ",".join(HEADER_COLUMNS)
    line = ",".join(["5"] + VALUES)
    df = lines_frame(spark, {"h.csv": [header, line, " "]})
    scan = {r.line_id: r for r in landing.positional_scan(df).collect()}
    assert set(scan) == {1, 2}
    assert all(scan[1][c] is None for c in CSV_COLUMNS)
    assert scan[2].V1 == 5.0 and scan[2].Class == 12.5  # Time lands in V1, Amount in Class
