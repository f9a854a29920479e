"""Groups of near-copies among documents: SetSketch registers propose pairs,
a likelihood estimate sifts them, and full shingle sets confirm them.

A document is its set of distinct five-word shingles. Documents with equal sets
form one class, and all further work is on classes, so exact copies cost
nothing beyond one aggregation. Each class has a SetSketch: per register the
largest logarithmic value over the set, which is mergeable and equal for two
sets about as often as they are similar. Registers are hashed in bands; classes
that agree in a band share a bucket.

Within a bucket of any size, every class is compared with one leader, not with
every other. Classes that confirmed links connect need no more comparisons.
Only where a bucket still holds classes of several groups are these compared
across groups, in blocks of bounded size. So no link between groups is lost and
large groups of near-copies cost one comparison for each member.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabclass.llm import textbytes as tb
from tabclass.llm.components import connected_components
from tabclass.runtime import run_dir, write_table

WINDOW = 5
MIN_PERCENT = 75  # 100 * shared shingles >= 75 * all shingles of both

BANDS, ROWS = 40, 4  # two sets at 75 % meet in no band once in four million times
BASE, RATE = 1.001, 20.0  # of the registers' logarithmic scale
MIN_ESTIMATE = 0.55  # five standard deviations below 0.75
LEADERS = 3
BLOCK_SHINGLES = 1_000_000

_rng = np.random.default_rng(20_240_229)
_FACTORS = _rng.integers(0, 1 << 31, BANDS * ROWS, np.uint32) * np.uint32(2) + np.uint32(1)
_SHIFTS = _rng.integers(0, 1 << 32, BANDS * ROWS, np.uint32)


def shingle_sets(data: np.ndarray, offsets: np.ndarray) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text, A-Z taken as a-z. A text
    of fewer than five words is one shingle; a text without words has none."""
    starts, ends, by_text = tb.words(data, offsets)
    hashes = tb.span_hashes(tb.ASCII_LOWER[data], starts, ends)
    windows, windows_by = tb.window_hashes(hashes, by_text, WINDOW)
    for i, n in enumerate(np.diff(by_text)):
        if n >= WINDOW:
            yield np.unique(windows[windows_by[i] : windows_by[i + 1]])
        elif n:
            own = hashes[by_text[i] : by_text[i + 1]]
            yield tb.mix(np.sum(tb.mix(own + np.arange(1, n + 1, dtype=np.uint64)), keepdims=True) + np.uint64(n))
        else:
            yield hashes[:0]


def digest(shingles: np.ndarray) -> tuple[int, int]:
    """128 bits that tell sets apart."""
    parts = (np.sum(tb.mix(shingles ^ np.uint64(k))) for k in (0x5555, 0xAAAA_0000))
    return tuple(int(np.array(p, np.uint64).view(np.int64)) for p in parts)


def registers(shingles: np.ndarray) -> np.ndarray:
    """SetSketch of a set; the element-wise maximum of two is that of their union."""
    low = np.full(len(_FACTORS), 0xFFFFFFFF, np.uint32)
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    for i in range(0, len(short), 2048):
        np.minimum(low, (short[i : i + 2048, None] * _FACTORS + _SHIFTS).min(0), out=low)
    exponential = -np.log1p(-(low + 0.5) / 2.0**32) / RATE
    return np.clip(np.floor(1 - np.log(exponential) / np.log(BASE)), 0, 65_535).astype(np.uint16)


def estimate_similarity(a: np.ndarray, b: np.ndarray, n_a: np.ndarray, n_b: np.ndarray) -> np.ndarray:
    """Most likely similarity of each pair of sets, given their registers and
    sizes: how many registers are larger, smaller and equal are the data."""
    larger, smaller = (a > b).sum(1)[:, None], (a < b).sum(1)[:, None]
    equal = a.shape[1] - larger - smaller
    u = (n_a / (n_a + n_b))[:, None]
    j = np.linspace(0, 1, 101)[None, :] * np.minimum(u / (1 - u), (1 - u) / u)

    def exceeds(x: np.ndarray) -> np.ndarray:
        return np.clip(-np.log1p(-x * (BASE - 1) / BASE) / np.log(BASE), 1e-12, 1)

    more, less = exceeds(np.maximum(u - (1 - u) * j, 0)), exceeds(np.maximum(1 - u - u * j, 0))
    likelihood = larger * np.log(more) + smaller * np.log(less) + equal * np.log(np.clip(1 - more - less, 1e-12, 1))
    return j[np.arange(len(j)), likelihood.argmax(1)]


def sketch_documents(docs: DataFrame) -> DataFrame:
    """(row, doc_id, n_shingles, d1, d2, registers) for each row of ``docs``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 36
        for batch in tb.pieces(batches):
            sets = list(shingle_sets(*tb.flat(batch.column("text"))))
            d1, d2 = zip(*map(digest, sets))
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(np.arange(row, row + len(sets))), batch.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()),
                    pa.array(d1, pa.int64()), pa.array(d2, pa.int64()), pa.array([registers(s).tobytes() for s in sets], pa.binary()),
                ],
                ["row", "doc_id", "n_shingles", "d1", "d2", "registers"],
            )
            row += len(sets)

    return docs.select("doc_id", "text").mapInArrow(run, "row long, doc_id long, n_shingles long, d1 long, d2 long, registers binary")


def _stacked(column: pa.Array, dtype: type = np.uint16) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), dtype).reshape(len(column), -1)


def _bands(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if batch.num_rows:
            rows = np.ascontiguousarray(_stacked(batch.column("registers"))).view(np.uint64)
            keys = tb.mix(tb.mix(rows) + np.arange(BANDS, dtype=np.uint64)).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(keys.ravel()), pa.array(np.tile(np.arange(BANDS, dtype=np.int32) % LEADERS, len(keys))),
                    pa.array(np.repeat(batch.column("class").to_numpy(), BANDS)),
                ],
                ["bucket", "turn", "class"],
            )


def _likely(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if batch.num_rows:
            j = estimate_similarity(
                _stacked(batch.column("ra")), _stacked(batch.column("rb")), batch.column("na").to_numpy(), batch.column("nb").to_numpy()
            )
            yield batch.filter(pa.array(j >= MIN_ESTIMATE)).select(["a", "b"])


def class_sets(asked: DataFrame, classes: DataFrame, docs: DataFrame, folder: str) -> DataFrame:
    """(class, shingles) for the classes in ``asked``, from their texts. A doc_id
    may stand for several texts, so the set's digest picks the right one."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in tb.pieces(batches):
            found = list(shingle_sets(*tb.flat(batch.column("text"))))
            same = [digest(s) == d for s, d in zip(found, zip(batch.column("d1").to_pylist(), batch.column("d2").to_pylist()))]
            out = pa.RecordBatch.from_arrays([batch.column("class"), pa.array([s.view(np.int64) for s in found], pa.list_(pa.int64()))], ["class", "shingles"])
            yield out.filter(pa.array(same))

    asked = asked.join(classes.select("class", "source_id", "d1", "d2"), "class")
    texts = docs.select(F.col("doc_id").alias("text_id"), "text")
    texts = texts.join(asked, F.col("text_id").eqNullSafe(F.col("source_id"))).select("class", "d1", "d2", "text")
    return write_table(texts.mapInArrow(run, "class long, shingles array<long>"), folder)


def confirm_pairs(pairs: DataFrame, classes: DataFrame, docs: DataFrame, folder: str) -> DataFrame:
    """The pairs (a, b) of classes whose full sets are similar enough."""
    sides = [classes.select(F.col("class").alias(x), F.col("n_shingles").alias(f"n{x}"), F.col("registers").alias(f"r{x}")) for x in "ab"]
    sized = pairs.join(sides[0], "a").join(sides[1], "b").where(100 * F.least("na", "nb") >= MIN_PERCENT * F.greatest("na", "nb"))
    likely = write_table(sized.mapInArrow(_likely, "a long, b long"), f"{folder}/likely")
    full = class_sets(likely.select(F.explode(F.array("a", "b")).alias("class")).distinct(), classes, docs, f"{folder}/sets")
    sides = [full.select(F.col("class").alias(x), F.col("shingles").alias(f"s{x}")) for x in "ab"]
    both = likely.join(sides[0], "a").join(sides[1], "b").withColumn("shared", F.size(F.array_intersect("sa", "sb")))
    similar = 100 * F.col("shared") >= MIN_PERCENT * (F.size("sa") + F.size("sb") - F.col("shared"))
    return write_table(both.where(similar).select("a", "b").distinct(), f"{folder}/links")


def _links_across(rows: pa.Table) -> pa.Table:
    """Links that connect different groups among the classes of one block."""
    classes, groups = rows.column("class").to_numpy(), rows.column("group").to_numpy().copy()
    column = rows.column("shingles")
    sizes = pc.list_value_length(column).to_numpy().astype(np.int64)
    shingles = pc.list_flatten(column).to_numpy()
    sets = np.split(shingles, np.cumsum(sizes)[:-1])
    order = np.argsort(shingles)
    shingles, owner = shingles[order], np.repeat(np.arange(len(sets), dtype=np.int32), sizes)[order]
    del order
    names, count = np.unique(groups, return_counts=True)
    found = []
    # Every pair across groups has a member outside the largest group.
    for i in np.flatnonzero(groups != names[count.argmax()]):
        low, high = np.searchsorted(shingles, sets[i], "left"), np.searchsorted(shingles, sets[i], "right")
        span = high - low
        at = np.repeat(low - np.cumsum(span) + span, span) + np.arange(span.sum())
        both = np.bincount(owner[at], minlength=len(sets))
        similar = 100 * both >= MIN_PERCENT * (sizes + sizes[i] - both)
        for other in np.flatnonzero(similar & (groups != groups[i])):
            if groups[other] != groups[i]:
                found.append((classes[i], classes[other]))
                groups[groups == groups[other]] = groups[i]
    a, b = zip(*found) if found else ((), ())
    return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})


def links_across_groups(members: DataFrame, groups: DataFrame, classes: DataFrame, docs: DataFrame, folder: str) -> DataFrame:
    """Links between classes that share a bucket but no group so far. Buckets
    with many shingles are dealt out as pairs of blocks."""
    grouped = members.select("bucket", "class").join(groups.select(F.col("node").alias("class"), "component"), "class", "left")
    grouped = grouped.join(classes.select("class", "n_shingles"), "class").withColumn("group", F.coalesce("component", "class"))
    mixed = grouped.groupBy("bucket").agg(
        F.min("group").alias("low"), F.max("group").alias("high"), F.count(F.lit(1)).alias("n"),
        F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).cast("int").alias("blocks"),
    )
    mixed = mixed.where("n > 2 AND low < high").select("bucket", "blocks")
    rows = write_table(grouped.join(mixed, "bucket").select("bucket", "class", "group", "blocks"), f"{folder}/mixed")
    full = class_sets(rows.select("class").distinct(), classes, docs, f"{folder}/sets")
    home = F.pmod(F.xxhash64("class"), F.col("blocks")).cast("int")
    dealt = rows.withColumn("home", home).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    dealt = dealt.where("blocks = 1 OR home <> other").withColumns({"i": F.least("home", "other"), "j": F.greatest("home", "other")})
    dealt = dealt.select("bucket", "i", "j", "class", "group").join(full, "class")
    return write_table(dealt.groupBy("bucket", "i", "j").applyInArrow(_links_across, "a long, b long"), f"{folder}/links")


def near_duplicates(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id, kept.

    Documents are linked if their sets share at least 75 % of their shingles;
    ``component_id`` is the smallest doc_id that links reach, and ``kept`` is true
    for the document that has it. Null texts and texts without words have no
    shingles and no links. Rows that repeat a doc_id are judged by their own
    text; a null doc_id is never the smallest while others are there. Only
    doc_id and text are read."""
    spark, docs = docs.sparkSession, docs.select("doc_id", "text")
    folder = run_dir(spark, "near_dup")
    sketches = write_table(sketch_documents(docs), f"{folder}/sketches")
    classes = sketches.where("n_shingles > 0").groupBy("d1", "d2").agg(
        F.min("row").alias("class"), F.first("n_shingles").alias("n_shingles"), F.first("registers").alias("registers"),
        F.min_by("doc_id", "row").alias("source_id"), F.min("doc_id").alias("first_id"), F.count(F.lit(1)).alias("copies"),
    )
    classes = write_table(classes, f"{folder}/classes")

    bands = classes.select("class", "registers").mapInArrow(_bands, "bucket long, turn int, class long")
    shared = bands.groupBy("bucket").agg(F.count(F.lit(1)).alias("n"), F.min_by("class", F.xxhash64("class", "turn")).alias("leader"))
    members = write_table(bands.select("bucket", "class").join(shared.where("n > 1"), "bucket"), f"{folder}/members")
    pairs = members.where("class <> leader").select(F.least("class", "leader").alias("a"), F.greatest("class", "leader").alias("b")).distinct()
    links = confirm_pairs(pairs, classes, docs, f"{folder}/leaders")
    groups = connected_components(links, f"{folder}/groups")
    across = links_across_groups(members, groups, classes, docs, f"{folder}/across")
    groups = connected_components(links.unionByName(across), f"{folder}/all_groups")

    named = classes.select("class", "d1", "d2", "first_id", "copies").join(groups.withColumnRenamed("node", "class"), "class", "left")
    smallest = named.where("component IS NOT NULL").groupBy("component").agg(F.min("first_id").alias("group_id"))
    known = named.where("copies > 1 OR component IS NOT NULL").join(smallest, "component", "left")
    known = known.select("d1", "d2", F.coalesce("group_id", "first_id").alias("known_id"))
    result = sketches.select("doc_id", "n_shingles", "d1", "d2").join(known, ["d1", "d2"], "left")
    return result.select("doc_id", "n_shingles", F.coalesce("known_id", "doc_id").alias("component_id")).withColumn(
        "kept", F.col("doc_id").eqNullSafe(F.col("component_id"))
    )


def keep_one_of_each_group(docs: DataFrame) -> DataFrame:
    """``docs`` with all columns, without the documents that are near-copies of
    one with a smaller doc_id. Rows that repeat a doc_id stay or go together, and
    stay if one of them does."""
    judged = near_duplicates(docs).groupBy(F.col("doc_id").alias("gone_id")).agg(F.max("kept").alias("kept"))
    gone = judged.where("NOT kept").select("gone_id")
    return docs.join(gone, docs["doc_id"].eqNullSafe(gone["gone_id"]), "left_anti")
