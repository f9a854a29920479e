"""Document quality from the quality of its lines, by a linear-chain conditional
random field.

Each line is good or bad. How likely it is good depends on its own look, on that of
the lines before and after it, and on whether these are good. What a line looks like
is the shares of pairs of character classes (small letter, capital, digit, space,
and so on) and of words that repeat the word before. The share of a document's text
that lies in good lines, by the exact probabilities of the chain, is its quality.

Only documents have labels. Lines first take their document's label; a model without
neighbours' labels then finds the lines of bad documents that look good, and the
chain is fitted on these corrected labels. The fit maximises the pseudo-likelihood:
each line's label given its neighbours' labels, which is a logistic regression over
lines.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabclass.llm import textbytes as tb
from tabclass.llm.samples import bounded_sample
from tabclass.runtime import run_dir, write_table

SAMPLE_ROWS = 4_000
FIT_PARTS = 8

CLASSES = 8  # line end and other controls, space, digit, capital, small letter, sentence mark, other sign, beyond ASCII
_CLASS = np.zeros(256, np.int64)
for _number, _bytes in enumerate([b" \t", range(48, 58), range(65, 91), range(97, 123), b".,;:?!'\"()-", b"#$%&*+/<=>@[\\]^_`{|}~", range(128, 256)], 1):
    _CLASS[list(_bytes)] = _number
REPEATS = CLASSES * CLASSES
LENGTH = REPEATS + 1
WIDTH = LENGTH + 1


@dataclass(frozen=True)
class LineModel:
    """``own``, ``before`` and ``after``: weights of a line's look for itself, the
    next line and the line before; ``bond``: weight of a neighbour's label; ``slope``
    and ``shift`` turn the share of good text into a probability."""

    own: np.ndarray
    before: np.ndarray
    after: np.ndarray
    intercept: float
    bond: float = 0.0
    slope: float = 1.0
    shift: float = 0.0


def looks(data: np.ndarray, offsets: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(the look of each line times ``weights``, line sizes in bytes, offsets of the
    lines by text). Long texts are walked in spans, and the look itself is never
    stored for all lines at once."""
    starts, ends, by_text = tb.lines(data, offsets)
    size = ends - starts
    out = np.log1p(size)[:, None] / 10 * weights[LENGTH]
    for at in range(0, len(data), tb.CHUNK_BYTES):
        own = data[at : at + tb.CHUNK_BYTES]
        texts = np.clip(offsets[np.searchsorted(offsets, at, "right") - 1 : np.searchsorted(offsets, at + len(own)) + 1] - at, 0, len(own))
        first, last = np.searchsorted(starts, at, "right") - 1, np.searchsorted(starts, at + len(own))
        edges = np.append(np.maximum(starts[first:last] - at, 0), len(own))

        kind = _CLASS[own]
        following = np.append(kind[1:], 0)
        following[texts[1:] - 1] = 0
        pair = kind * CLASSES + following
        word_starts, word_ends, _ = tb.words(own, texts)
        word, line = tb.span_hashes(own, word_starts, word_ends), np.searchsorted(edges, word_starts, "right")
        same = np.flatnonzero((word[1:] == word[:-1]) & (line[1:] == line[:-1])) + 1
        repeated = np.zeros(len(own) + 1, np.int64)
        repeated[word_starts[same]] += 1
        repeated[word_ends[same]] -= 1
        repeated = np.cumsum(repeated[:-1])
        for k in range(weights.shape[1]):
            value = np.where(own == 10, 0.0, weights[:REPEATS, k][pair] + weights[REPEATS, k] * repeated)
            out[first:last, k] += tb.sums_by(value, edges) / np.maximum(size[first:last], 1)
    return out, size, by_text


def _neighbours(by_text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(lines with a line before them in their text, these lines before)."""
    has_before = np.ones(by_text[-1], bool)
    has_before[by_text[:-1]] = False
    return np.flatnonzero(has_before), np.flatnonzero(has_before) - 1


def _products(steps: np.ndarray, place: np.ndarray) -> np.ndarray:
    """For each line, the product of the matrices from its text's first line to it,
    in a scale of its own. Each pass doubles the number of matrices taken in."""
    out, reach = steps, 1
    while reach <= place.max(initial=0):
        far = np.flatnonzero(place >= reach)
        longer = out[far - reach] @ out[far]
        out = out.copy()
        out[far] = longer / longer.max((1, 2), keepdims=True)
        reach *= 2
    return out


def good_lines(fields: np.ndarray, by_text: np.ndarray, bond: float) -> np.ndarray:
    """The probability that each line is good, by the forward-backward rule, when
    ``fields`` are the log odds of the lines without their neighbours' labels."""
    if not len(fields):
        return fields
    half = np.clip(fields, -60, 60) / 2
    line = np.exp(np.stack([-half, half], 1) - np.abs(half)[:, None])
    step = np.exp(np.array([[bond, -bond], [-bond, bond]]) / 2 - abs(bond) / 2)
    count = np.diff(by_text)
    place = np.arange(len(fields)) - np.repeat(by_text[:-1], count)
    left = np.repeat(count, count) - 1 - place
    joined = np.where((place > 0)[:, None, None], step, 1.0) * line[:, None, :]
    forward = _products(joined, place)[:, 0, :]
    # Backwards, the lines run the other way and each matrix is turned over.
    backward = np.ones((len(fields), 2))
    turned = _products(joined.transpose(0, 2, 1)[::-1], left[::-1])[::-1]
    more = np.flatnonzero(left > 0)
    backward[more] = turned[more + 1].sum(1) if len(more) else 0
    both = forward * backward
    return both[:, 1] / both.sum(1)


def judge_lines(data: np.ndarray, offsets: np.ndarray, model: LineModel) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(probability that each line is good, weight of each line, offsets by text)."""
    look, size, by_text = looks(data, offsets, np.stack([model.own, model.before, model.after], 1))
    later, earlier = _neighbours(by_text)
    fields = look[:, 0] + model.intercept
    fields[later] += look[earlier, 1]
    fields[earlier] += look[later, 2]
    return good_lines(fields, by_text, model.bond), size + 1.0, by_text


def good_share(data: np.ndarray, offsets: np.ndarray, model: LineModel) -> np.ndarray:
    """The share of each text that lies in good lines, line ends included."""
    good, size, by_text = judge_lines(data, offsets, model)
    return tb.sums_by(good * size, by_text) / tb.sums_by(size, by_text)


def _line_rows(texts: DataFrame, model: LineModel | None) -> DataFrame:
    """(label, features) of all lines of ``texts`` (label, text): their own look and
    their neighbours', then the sum of the neighbours' labels as -1 and 1. With a
    ``model``, lines of bad documents that it finds good have label 1, all but the
    worst of each."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in tb.pieces(batches):
            data, offsets = tb.flat(batch.column("text"))
            look, _, by_text = looks(data, offsets, np.eye(WIDTH))
            label = np.repeat(batch.column("label").to_numpy(), np.diff(by_text))
            if model is not None:
                good, _, _ = judge_lines(data, offsets, model)
                worst = np.repeat(np.minimum.reduceat(good, by_text[:-1]), np.diff(by_text))
                label = np.where((label == 0) & (good > 0.5) & (good > worst), 1.0, label)
            later, earlier = _neighbours(by_text)
            rows = np.zeros((len(look), 3 * WIDTH + 1))
            rows[:, :WIDTH] = look
            rows[later, WIDTH : 2 * WIDTH] = look[earlier]
            rows[earlier, 2 * WIDTH : 3 * WIDTH] = look[later]
            if model is not None:
                rows[later, -1] += 2 * label[earlier] - 1
                rows[earlier, -1] += 2 * label[later] - 1
            features = pa.FixedSizeListArray.from_arrays(rows.ravel(), rows.shape[1]).cast(pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([pa.array(label), features], ["label", "features"])

    return texts.mapInArrow(run, "label double, features array<double>")


def _regression(rows: DataFrame, penalty: float) -> LogisticRegressionModel:
    rows = rows.select("label", array_to_vector("features").alias("features")).persist()
    try:
        return LogisticRegression(maxIter=60, regParam=penalty).fit(rows)
    finally:
        rows.unpersist()


def _line_model(fitted: LogisticRegressionModel) -> LineModel:
    weights = fitted.coefficients.toArray()
    return LineModel(*weights[:-1].reshape(3, WIDTH), fitted.intercept, float(weights[-1]))


def fit_line_quality(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> LineModel | None:
    """Fit on at most ``sample_rows`` of the documents that ``labels`` (doc_id,
    quality 0 or 1) marks; every fourth of them only serves to turn shares of good
    text into probabilities. None if they are not of both kinds in each part."""
    chosen = bounded_sample(labels.select("doc_id", "quality").where("doc_id IS NOT NULL AND quality IN (0, 1)"), "doc_id", sample_rows)
    fold = F.pmod(F.xxhash64("doc_id"), F.lit(4)).alias("fold")
    chosen = chosen.select("doc_id", F.col("quality").cast("double").alias("label"), fold)
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("label", "fold", "text")
    texts = write_table(texts.repartition(FIT_PARTS), f"{run_dir(docs.sparkSession, 'line_quality')}/texts")
    if len({(r.fold == 0, r.label) for r in texts.groupBy("fold", "label").count().collect()}) < 4:
        return None
    train = texts.where("fold <> 0").select("label", "text")
    model = _line_model(_regression(_line_rows(train, None), 1e-5))
    model = _line_model(_regression(_line_rows(train, model), 1e-5))

    def shares(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in tb.pieces(batches):
            share = good_share(*tb.flat(batch.column("text")), model)
            yield pa.RecordBatch.from_arrays([batch.column("label"), pa.array([[s] for s in share], pa.list_(pa.float64()))], ["label", "features"])

    curve = _regression(texts.where("fold = 0").select("label", "text").mapInArrow(shares, "label double, features array<double>"), 1e-3)
    return LineModel(model.own, model.before, model.after, model.intercept, model.bond, float(curve.coefficients[0]), curve.intercept)


def score_by_lines(docs: DataFrame, model: LineModel | None) -> DataFrame:
    """One row per document: doc_id, n_lines, good_share (of the text, in good lines)
    and score, the probability that the document is good.

    Texts are judged whole, however long. A null or empty text is one empty line and
    gets the score of such a line. Without a model (no labels of both kinds) all
    shares and scores are 0.5. Repeated rows are judged one by one, and other columns
    are ignored."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in tb.pieces(batches):
            data, offsets = tb.flat(batch.column("text"))
            share = np.full(batch.num_rows, 0.5) if model is None else good_share(data, offsets, model)
            score = share if model is None else 1 / (1 + np.exp(-np.clip(model.slope * share + model.shift, -500, 500)))
            n_lines = tb.sums_by(data == 10, offsets) + 1
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *map(pa.array, (n_lines, share, score))], ["doc_id", "n_lines", "good_share", "score"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, n_lines long, good_share double, score double")
