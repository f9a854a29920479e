"""Column names and schemas of the card-payment tables.

The model inputs are the 28 anonymised features and the amount, always in this
order; the label is ``Class`` (1 fraud, 0 genuine).
"""

from __future__ import annotations

from pyspark.sql import types as T

# Feature order of every model: V1 ... V28, then Amount.
FEATURES: list[str] = [f"V{i}" for i in range(1, 29)] + ["Amount"]
LABEL = "Class"
KEY = "txn_id"

# The 30 doubles of a delivered CSV line, bound by position.
CSV_COLUMNS: list[str] = FEATURES + [LABEL]
# The 31 names a header file carries, in their canonical order.
HEADER_COLUMNS: list[str] = ["Time"] + CSV_COLUMNS

TXN_COLUMNS: list[str] = [
    "txn_id",
    "card_id",
    "merchant_id",
    "event_ts",
    "ingest_ts",
    "Time",
    *FEATURES,
    LABEL,
]

TXN_SCHEMA = T.StructType(
    [
        T.StructField("txn_id", T.LongType()),
        T.StructField("card_id", T.LongType()),
        T.StructField("merchant_id", T.LongType()),
        T.StructField("event_ts", T.TimestampType()),
        T.StructField("ingest_ts", T.TimestampType()),
        T.StructField("Time", T.DoubleType()),
        *[T.StructField(c, T.DoubleType()) for c in FEATURES],
        T.StructField(LABEL, T.DoubleType()),
    ]
)

# The declared schema of a headerless delivery: 30 doubles, read by position.
CSV_SCHEMA = T.StructType([T.StructField(c, T.DoubleType()) for c in CSV_COLUMNS])


SCORE_LOG_SCHEMA = T.StructType(
    [
        T.StructField("score_id", T.LongType()),
        T.StructField("txn_id", T.LongType()),
        T.StructField("model_id", T.StringType()),
        T.StructField("scored_ts", T.TimestampType()),
        T.StructField("score", T.DoubleType()),
    ]
)

FEEDBACK_SCHEMA = T.StructType(
    [
        T.StructField("feedback_id", T.LongType()),
        T.StructField("txn_id", T.LongType()),
        T.StructField("reported_ts", T.TimestampType()),
        T.StructField("label_text", T.StringType()),
        T.StructField("source", T.StringType()),
        T.StructField("note", T.StringType()),
    ]
)

LINES_SCHEMA = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("batch_id", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("line", T.StringType()),
    ]
)
