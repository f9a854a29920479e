"""Exact search for the highest inner products between integer vectors.

Queries meet all candidates in blocks of bounded size. Within a block the
vectors lie column by column: products are summed over a few dimensions at a
time, those in which the vectors differ most first. What the remaining dimensions
can still add is at most the product of the vectors' remaining lengths, so
candidates that cannot reach any query's best any more are dropped and the others
moved together before the next dimensions are read.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabclass.runtime import run_dir, write_table

TOP = 5
SCALE = 256
CANDIDATES_PER_BLOCK, QUERIES_PER_BLOCK = 16_384, 4_096
DIMENSIONS_AT_ONCE = 16
QUERIES_AT_ONCE = 256

_FOUND = "query_row long, query_id long, vec_id long, score long"


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    """floor(SCALE * x) of all vectors, one vector in each column."""
    flat = column.combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return np.floor(SCALE * flat).reshape(len(column), -1).T


def _kth_best(scores: np.ndarray, k: int) -> np.ndarray:
    return np.partition(scores, scores.shape[1] - k, axis=1)[:, scores.shape[1] - k]


def best_in_block(queries: np.ndarray, candidates: np.ndarray, own: np.ndarray, k: int) -> list[np.ndarray]:
    """For each query (a column), the candidates that may be among its ``k`` best,
    with their scores, as pairs of arrays. ``own[i]`` is the query's own place
    among the candidates, or -1. Sums are exact below 2**53."""
    order = np.argsort(-candidates.var(1) * queries.var(1), kind="stable") if len(candidates) else np.zeros(0, int)
    queries, candidates = queries[order], np.ascontiguousarray(candidates[order])
    cuts = [*range(0, len(order), DIMENSIONS_AT_ONCE), len(order)]
    rest = [[np.sqrt((m[c:] ** 2).sum(0)) * (1 + 1e-12) for c in cuts] for m in (queries, candidates)]
    places = np.arange(candidates.shape[1])
    scores = np.zeros((queries.shape[1], len(places)))
    scores[np.flatnonzero(own >= 0), own[own >= 0]] = -np.inf
    k = min(k, len(places))
    for turn, (start, stop) in enumerate(zip(cuts[:-1], cuts[1:]), 1):
        scores += queries[start:stop].T @ candidates[start:stop][:, places]
        slack = rest[0][turn][:, None] * rest[1][turn][places]
        floor = _kth_best(scores - slack, k)
        alive = (scores + slack >= floor[:, None]).any(0)
        if alive.sum() < 0.8 * len(places):
            places, scores = places[alive], scores[:, alive]
    floor = _kth_best(scores, k)
    return [(places[hit], row[hit]) for row, hit in zip(scores, (scores >= floor[:, None]) & (scores > -np.inf))]


def _search(queries: pa.Table, candidates: pa.Table) -> pa.Table:
    found = []
    if len(queries) and len(candidates):
        candidates = candidates.sort_by("vec_id")
        ids, rows = candidates.column("vec_id").to_numpy(zero_copy_only=False), candidates.column("row").to_numpy()
        asked, names = queries.column("row").to_numpy(), queries.column("vec_id").to_numpy()
        by_row = np.argsort(rows)
        at = by_row[np.minimum(np.searchsorted(rows[by_row], asked), len(rows) - 1)]
        own = np.where(rows[at] == asked, at, -1)
        q, c = _matrix(queries.column("embedding")), _matrix(candidates.column("embedding"))
        for i in range(0, len(asked), QUERIES_AT_ONCE):
            part = slice(i, i + QUERIES_AT_ONCE)
            for row, name, (places, scores) in zip(asked[part], names[part], best_in_block(q[:, part], c, own[part], TOP)):
                best = np.lexsort((places, -scores))[:TOP]
                found += [(row, name, ids[p], int(s)) for p, s in zip(places[best], scores[best])]
    columns = zip(*found) if found else [()] * 4
    return pa.table([pa.array(c, pa.int64()) for c in columns], names=["query_row", "query_id", "vec_id", "score"])


def nearest_vectors(vectors: DataFrame, every: int = 50) -> DataFrame:
    """(query_id, rank, vec_id, score): for each row whose vec_id is divisible by
    ``every``, the five other rows of highest inner product, ties to the smaller
    vec_id; all others, if there are fewer.

    Components count as floor(256 * x). Vectors that are null or hold a null or
    non-finite component, and rows without a vec_id, take no part; vectors of
    different lengths do not meet. Rows that repeat a vec_id are rows of their
    own, as candidates and as queries. Other columns are ignored."""
    folder = run_dir(vectors.sparkSession, "top_k")
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.select("vec_id", "embedding").where(F.col("vec_id").isNotNull() & finite)
    rows = write_table(rows.withColumns({"row": F.monotonically_increasing_id(), "size": F.size("embedding")}), f"{folder}/rows")
    asked = rows.where(F.col("vec_id") % every == 0)
    n_candidates, n_queries = 1 + rows.count() // CANDIDATES_PER_BLOCK, 1 + asked.count() // QUERIES_PER_BLOCK

    def block(n: int) -> F.Column:
        return F.pmod(F.xxhash64("row"), F.lit(n)).cast("int")

    def every_block(n: int) -> F.Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    queries = asked.withColumn("q", block(n_queries)).withColumn("c", every_block(n_candidates))
    candidates = rows.withColumn("c", block(n_candidates)).withColumn("q", every_block(n_queries))
    keys = ["size", "q", "c"]
    found = queries.groupBy(*keys).cogroup(candidates.groupBy(*keys)).applyInArrow(_search, _FOUND)
    best = Window.partitionBy("query_row").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= TOP)
    return ranked.select("query_id", "rank", "vec_id", "score")
