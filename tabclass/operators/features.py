"""Feature arrays and the label dictionary.

The label dictionary ranks label values by descending row count, ties broken
by the label's text form ascending, so index 0 is the most frequent label
whatever its value. Its text form is Spark's cast of the double to a string
('0.0', '1.0', '-1.0', '1.0E7').
"""

from __future__ import annotations

from pyspark.ml.feature import StringIndexerModel, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabclass.columns import FEATURES, KEY, LABEL
from tabclass.functions.joins import join_small
from tabclass.functions.ordered import with_rank

MAX_CLASSES = 10_000


def feature_array(cols: list[str] | None = None) -> Column:
    """The features as one ``array<double>``, in order and unscaled."""
    return F.array(*[F.col(c).cast("double") for c in (cols or FEATURES)])


def assemble_features(df: DataFrame, cols: list[str] | None = None, out: str = "features") -> DataFrame:
    """Add the feature array column ``out``."""
    return df.withColumn(out, feature_array(cols))


def feature_vector_assembler(cols: list[str] | None = None, out: str = "features") -> VectorAssembler:
    """The Spark ML stage that packs the features into a vector for fitting.
    Non-finite input makes fitting fail, so rows are cleaned first."""
    return VectorAssembler(inputCols=list(cols or FEATURES), outputCol=out, handleInvalid="error")


def training_matrix(clean: DataFrame, key: str = KEY, label: str = LABEL) -> DataFrame:
    """One row per transaction holding its feature array and label together,
    so features and labels can never be paired by position."""
    return clean.select(
        F.col(key),
        feature_array().alias("features"),
        F.col(label).cast("double").alias("label"),
    )


def label_text(c: Column) -> Column:
    return c.cast("double").cast("string")


def label_counts(df: DataFrame, label: str = LABEL) -> DataFrame:
    """(label, n_rows) for each distinct label."""
    return df.groupBy(label_text(F.col(label)).alias("label")).agg(F.count(F.lit(1)).alias("n_rows"))


def label_index_fit(df: DataFrame, label: str = LABEL) -> DataFrame:
    """The dictionary as a table: (label, n_rows, label_index).

    Labels are counted and then ranked across ranges of their counts, so however
    many there are, no task sees them all."""
    ranked = with_rank(label_counts(df, label), [F.col("n_rows").desc(), F.col("label").asc()], "label_index")
    return ranked.withColumn("label_index", F.col("label_index").cast("int"))


def label_dictionary(counts: DataFrame) -> list[str]:
    """The labels of ``label_counts`` in index order. This is a model parameter, one
    entry per class, and is the only thing that reaches the driver. More than
    ``MAX_CLASSES`` labels are no classes to fit and raise an error."""
    rows = counts.orderBy(F.col("n_rows").desc(), "label").select("label").limit(MAX_CLASSES + 1).collect()
    if len(rows) > MAX_CLASSES:
        raise ValueError(f"more than {MAX_CLASSES} distinct labels; filter the label column before fitting")
    return [r["label"] for r in rows]


def label_encode(df: DataFrame, labels: list[str], label: str = LABEL, out: str = "indexedLabel") -> DataFrame:
    """Add ``out``: the dictionary index of the label's text form."""
    pos = F.array_position(F.array(*[F.lit(s) for s in labels]), label_text(F.col(label)))
    return df.withColumn(out, F.when(pos > 0, (pos - 1).cast("double")))


def label_encode_by_table(df: DataFrame, dictionary: DataFrame, label: str = LABEL, out: str = "indexedLabel") -> DataFrame:
    """``label_encode`` with the dictionary as a table, however many labels it has."""
    index = dictionary.select(F.col("label").alias("_text"), F.col("label_index").cast("double").alias(out))
    return join_small(df.withColumn("_text", label_text(F.col(label))), index, ["_text"], "left").drop("_text")


def label_decode(
    df: DataFrame, labels: list[str], index_col: str = "prediction", out: str = "predictedLabel"
) -> DataFrame:
    """Add ``out``: the dictionary's text at index ``index_col``."""
    arr = F.array(*[F.lit(s) for s in labels])
    idx = F.col(index_col).cast("int")
    return df.withColumn(out, F.when((idx >= 0) & (idx < len(labels)), F.element_at(arr, idx + 1)))


def label_indexer(labels: list[str], label: str = LABEL, out: str = "indexedLabel") -> StringIndexerModel:
    """The Spark ML stage equal to ``label_encode``; unseen labels raise."""
    return StringIndexerModel.from_labels(labels, inputCol=label, outputCol=out, handleInvalid="error")
