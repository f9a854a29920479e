"""Quality rules for documents: fixed rules on words and repeats, then a
calibrated linear model of hashed words and character sequences.

The model is a logistic regression on the shares of hashed words and hashed
four-byte sequences in a text, fitted on labelled documents. A second, one-
variable regression on documents that the first did not see turns its score
into a probability, which is held against a fixed threshold. Scoring runs over
Arrow batches with array operations; the corpus is read once and not shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from tabclass.llm import textbytes as tb
from tabclass.llm.samples import bounded_sample
from tabclass.runtime import run_dir, write_table

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
WINDOW = 5
MIN_PROBABILITY = 0.5
SYMBOLS = b"#*$%&|<>"

BUCKET_BITS = 13
GRAM_BYTES = 4
SHARE_SCALE = 100.0  # shares of a text are small numbers; the penalty expects values near 1
SAMPLE_ROWS = 6_000
FIT_PARTS = 8  # the sample is small however many parts the corpus has

MEASURES = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "base_failed boolean, p_good double, kept boolean"
)


@dataclass(frozen=True)
class QualityModel:
    """Weights by bucket (words first, then byte sequences), intercept, and the
    slope and intercept that calibrate the score."""

    weights: np.ndarray
    intercept: float
    slope: float
    shift: float


def hashed_buckets(data: np.ndarray, offsets: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """Buckets of the words and of the byte sequences, each with offsets by text."""
    starts, ends, by_text = tb.words(data, offsets)
    word = (tb.span_hashes(tb.ASCII_LOWER[data], starts, ends) >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)
    grams = np.zeros(max(len(data) - GRAM_BYTES + 1, 0), np.uint32)
    for k in range(GRAM_BYTES):
        grams |= data[k : k + len(grams)].astype(np.uint32) << np.uint32(8 * k)
    bucket = ((grams * np.uint32(0x9E3779B1)) >> np.uint32(32 - BUCKET_BITS)).astype(np.int64)
    # Sequences that would run into the next text are left out.
    count = np.maximum(np.diff(offsets) - GRAM_BYTES + 1, 0)
    inside = np.zeros(len(bucket) + 1, np.int64)
    full = count > 0
    np.add.at(inside, offsets[:-1][full], 1)
    np.add.at(inside, (offsets[:-1] + count)[full], -1)
    bucket = bucket[np.cumsum(inside[:-1]) > 0]
    return [(word, by_text), (bucket + (1 << BUCKET_BITS), np.concatenate([[0], np.cumsum(count)]))]


def _training_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(label, fold, features), with features in the fields that store a sparse vector."""
    for batch in tb.pieces(batches):
        data, offsets = tb.flat(batch.column("text"))
        blocks = hashed_buckets(data, offsets)
        at, shares = [], []
        n = batch.num_rows
        for i in range(n):
            a, s = [], []
            for bucket, by_text in blocks:
                own = bucket[by_text[i] : by_text[i + 1]]
                which, count = np.unique(own, return_counts=True)
                a.append(which)
                s.append(count * SHARE_SCALE / max(len(own), 1))
            at.append(np.concatenate(a).astype(np.int32))
            shares.append(np.concatenate(s))
        vector = [pa.array(np.zeros(n, np.int8)), pa.array(np.full(n, 2 << BUCKET_BITS, np.int32)), pa.array(at, pa.list_(pa.int32())), pa.array(shares, pa.list_(pa.float64()))]
        features = pa.StructArray.from_arrays(vector, ["type", "size", "indices", "values"])
        yield pa.RecordBatch.from_arrays([batch.column("label"), batch.column("fold"), features], ["label", "fold", "features"])


def fit_quality(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> QualityModel | None:
    """Fit on at most ``sample_rows`` labelled documents (``labels``: doc_id,
    quality 0 or 1). Every fourth calibrates. None if the labelled documents
    are not of both kinds."""
    chosen = bounded_sample(labels.select("doc_id", "quality").where("doc_id IS NOT NULL AND quality IN (0, 1)"), "doc_id", sample_rows)
    chosen = chosen.select(
        F.col("doc_id"), F.col("quality").cast("double").alias("label"), F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(4)).alias("fold")
    )
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("label", "fold", "text")
    stored = f"{run_dir(docs.sparkSession, 'quality')}/rows"
    fields = VectorUDT.sqlType().simpleString()
    write_table(texts.mapInArrow(_training_rows, f"label double, fold long, features {fields}").repartition(FIT_PARTS), stored)
    # The stored fields are read back as the vectors that they stand for.
    schema = StructType([StructField("label", DoubleType()), StructField("fold", LongType()), StructField("features", VectorUDT())])
    rows = docs.sparkSession.read.schema(schema).parquet(stored).persist()
    try:
        kinds = {(r.fold == 0, r.label) for r in rows.groupBy("fold", "label").count().collect()}
        if len(kinds) < 4:
            return None
        model = LogisticRegression(maxIter=60, regParam=1e-3, standardization=False).fit(rows.where("fold <> 0"))
        margin = array_to_vector(F.slice(vector_to_array("rawPrediction"), 2, 1))
        held = model.transform(rows.where("fold = 0")).select("label", margin.alias("features"))
        curve = LogisticRegression(maxIter=60, regParam=1e-3).fit(held)
        return QualityModel(model.coefficients.toArray(), model.intercept, float(curve.coefficients[0]), curve.intercept)
    finally:
        rows.unpersist()


def measure(data: np.ndarray, offsets: np.ndarray, model: QualityModel | None) -> list[np.ndarray]:
    """The columns of ``MEASURES`` for the texts of one piece."""
    n = len(offsets) - 1
    starts, ends, by_text = tb.words(data, offsets)
    n_words = np.diff(by_text)
    chars = np.concatenate([[0], np.cumsum(tb.char_starts(data) & ~tb.IS_SPACE[data])])
    word_chars = chars[offsets[1:]] - chars[offsets[:-1]]
    n_symbols = tb.sums_by(np.isin(data, list(SYMBOLS)), offsets)

    line_starts, line_ends, lines_by = tb.lines(data, offsets)
    with_word = np.searchsorted(starts, line_ends) > np.searchsorted(starts, line_starts)
    line_text = np.repeat(np.arange(n), np.diff(lines_by))
    _, later = tb.repeats_within(tb.span_hashes(data, line_starts, line_ends)[with_word], line_text[with_word])
    n_dup_lines = np.bincount(line_text[with_word][later], minlength=n)

    windows, windows_by = tb.window_hashes(tb.span_hashes(data, starts, ends), by_text, WINDOW)
    text_of = np.repeat(np.arange(n), np.diff(windows_by))
    count, _ = tb.repeats_within(windows, text_of)
    first = (np.arange(len(windows)) + (by_text[:-1] - windows_by[:-1])[text_of])[count > 1]
    covered = np.zeros(len(starts) + 1, np.int64)
    covered[first] += 1
    covered[first + WINDOW] -= 1
    n_repeat = tb.sums_by(np.cumsum(covered[:-1]) > 0, by_text)

    failed = (n_words < MIN_WORDS) | (100 * n_repeat > MAX_REPEAT_PERCENT * n_words)
    p_good = np.ones(n)
    if model is not None:
        score = np.full(n, model.intercept)
        for bucket, by in hashed_buckets(data, offsets):
            score += SHARE_SCALE * tb.sums_by(model.weights[bucket], by) / np.maximum(np.diff(by), 1)
        p_good = 1 / (1 + np.exp(-np.clip(model.slope * score + model.shift, -500, 500)))
    return [n_words, word_chars, n_symbols, n_dup_lines, n_repeat, failed, p_good, ~failed & (p_good >= MIN_PROBABILITY)]


def judge_quality(docs: DataFrame, model: QualityModel | None) -> DataFrame:
    """One row per document: doc_id, the measures, ``p_good`` and ``kept``.

    Words are runs without ASCII white space. ``base_failed``: under 10 words,
    or over 20 % of the words lie in five-word windows that occur twice or more
    in the text. Null and empty texts have no words and fail. Without a model
    (no labels of both kinds) the rules alone decide. Repeated rows are judged
    one by one and other columns are ignored."""
    names = [c.split()[0] for c in MEASURES.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in tb.pieces(batches):
            columns = measure(*tb.flat(batch.column("text")), model)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *map(pa.array, columns)], ["doc_id", *names])

    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id long, {MEASURES}")


def keep_good(docs: DataFrame, model: QualityModel | None) -> DataFrame:
    """The rows of ``docs`` that pass, with all their columns."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in tb.pieces(batches):
            yield batch.filter(pa.array(measure(*tb.flat(batch.column("text")), model)[-1]))

    return docs.mapInArrow(run, docs.schema)
