"""What each filter removes, in every order in which the filters can run.

Which filters a document fails does not depend on the order; only which of them
removes it does. So documents are reduced to a count for each source and set of
failed filters, and all orders are worked out on these counts. The step that
removes a set under an order is a product of two matrices in which addition
stands for multiplication and the minimum for the sum: failed filters cost 0 and
passed ones infinity, and each filter costs its place in the order.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabclass.llm import textbytes as tb
from tabclass.runtime import run_dir, write_table

FILTERS = "ABCDE"
MIN_WORDS = 200
MIN_DISTINCT_PERCENT = 50
MAX_CAPITALS_PERCENT = 2
SIGNS = b"#$%&*|"
CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
COPY = 1 << FILTERS.index("E")

AUDIT = (
    "part string, filter_order string, step int, kept long, removed long, redundant long, unique_fails long, "
    "good_lost long, toxic_lost long, shapley long"
)


def failed_by_text(text: bytes, code_points: int) -> int:
    """Bits of the filters A to D that a text fails: A, too few words; B, too few
    different ones; C, too many capitals; D, holds one of ``SIGNS``."""
    words = text.split()  # of bytes, so at ASCII white space only
    fails = (
        len(words) < MIN_WORDS,
        100 * len(set(words)) < MIN_DISTINCT_PERCENT * len(words),
        100 * (len(text) - len(text.translate(None, CAPITALS))) > MAX_CAPITALS_PERCENT * code_points,
        len(text.translate(None, SIGNS)) < len(text),
    )
    return sum(fail << i for i, fail in enumerate(fails))


def _failures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in tb.pieces(batches):
        texts = batch.column("text").cast(pa.binary()).to_pylist()
        failed = [failed_by_text(t, n) for t, n in zip(texts, batch.column("code_points").to_pylist())]
        columns = [batch.column(c) for c in ("doc_id", "part", "digest")]
        yield pa.RecordBatch.from_arrays([*columns, pa.array(failed, pa.int32())], ["doc_id", "part", "digest", "failed"])


def failed_filters(docs: DataFrame) -> DataFrame:
    """(doc_id, part, failed, n): the filters that documents fail, as bits.

    Filter E marks texts that a document with a smaller doc_id has too. Only the
    smallest doc_id of each text is looked up again, so a text that very many
    documents share meets no join as one key."""
    text = F.coalesce("text", F.lit(""))
    part = F.coalesce(F.col("source").cast("string"), F.lit(""))
    rows = docs.select("doc_id", part.alias("part"), text.alias("text"), F.length(text).alias("code_points"), F.unhex(F.sha2(text, 256)).alias("digest"))
    rows = rows.mapInArrow(_failures, "doc_id long, part string, digest binary, failed int")
    # Written once, so that texts are read once.
    rows = write_table(rows.groupBy("doc_id", "part", "digest", "failed").agg(F.count(F.lit(1)).alias("n")), f"{run_dir(docs.sparkSession, 'filter_audit')}/failures")
    first = rows.groupBy(F.col("digest").alias("same")).agg(F.min("doc_id").alias("first_id"))
    rows = rows.join(first, (F.col("digest") == F.col("same")) & F.col("doc_id").eqNullSafe(F.col("first_id")), "left")
    return rows.select("doc_id", "part", F.when(F.col("same").isNull(), F.col("failed") + COPY).otherwise(F.col("failed")).alias("failed"), "n")


def removal_steps(failed: np.ndarray, orders: np.ndarray) -> np.ndarray:
    """For each order and each row of ``failed`` (True where a filter fails), the
    step that removes the row, from 0; infinity if none does."""
    cost = np.where(failed, 0.0, np.inf)
    place = np.argsort(orders, 1)
    return (place[:, None, :] + cost[None, :, :]).min(2)


def _audit_part(counts: pa.Table) -> pa.Table:
    """All orders and steps of one part, from its (at most 32) counts."""
    size = len(FILTERS)
    failed = (counts.column("failed").to_numpy()[:, None] >> np.arange(size)) & 1 == 1
    n, good, toxic = (counts.column(c).to_numpy() for c in ("n", "good", "toxic"))
    orders = np.array(list(permutations(range(size))))
    steps = removal_steps(failed, orders)

    at = steps[:, None, :] == np.arange(size)[None, :, None]  # order, step, set of failed filters
    removed, good_lost, toxic_lost = at @ n, at @ good, at @ toxic
    fails = failed.T[orders]
    redundant = (fails & (steps[:, None, :] < np.arange(size)[None, :, None])) @ n
    alone = (failed & (failed.sum(1) == 1)[:, None]).T @ n
    shapley = np.bincount(orders.ravel(), removed.ravel(), size).astype(np.int64)
    columns = [
        [counts.column("part")[0].as_py()] * orders.size, np.repeat(["".join(FILTERS[i] for i in order) for order in orders], size),
        np.tile(np.arange(1, size + 1, dtype=np.int32), len(orders)), n.sum() - np.cumsum(removed, 1), removed, redundant, alone[orders],
        good_lost, toxic_lost, shapley[orders],
    ]
    return pa.table([pa.array(np.ravel(c)) for c in columns], [c.split()[0] for c in AUDIT.split(", ")])


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """One row for each source, order of the five filters and step.

    ``kept``: documents left after the step; ``removed``: those it takes;
    ``redundant``: those that fail its filter but are gone already;
    ``unique_fails``: those that fail no other filter; ``good_lost`` and
    ``toxic_lost``: removed ones that ``labels`` (doc_id, quality, toxic) marks;
    ``shapley``: what its filter removes over all orders together.

    Null texts are empty and a null source is the empty part. Repeated rows count
    each, and none of them is the other's copy, as their doc_id is the same. A
    null doc_id is larger than any other and has no labels. A document with several
    rows of labels has a mark if one of them does. Without documents there are no
    rows. Only doc_id, source and text are read."""
    marked = labels.where("doc_id IS NOT NULL AND (quality = 1 OR toxic = 1)").groupBy("doc_id").agg(
        F.max(F.coalesce(F.col("quality") == 1, F.lit(False))).cast("int").alias("good"), F.max(F.coalesce(F.col("toxic") == 1, F.lit(False))).cast("int").alias("toxic")
    )
    rows = failed_filters(docs).join(marked, "doc_id", "left")
    counts = rows.groupBy("part", "failed").agg(
        F.sum("n").alias("n"), F.sum(F.coalesce("good", F.lit(0)) * F.col("n")).alias("good"), F.sum(F.coalesce("toxic", F.lit(0)) * F.col("n")).alias("toxic")
    )
    return counts.groupBy("part").applyInArrow(_audit_part, AUDIT)
