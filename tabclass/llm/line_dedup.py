"""Removal of lines that several documents share, kept up to date as documents
come and go.

A line's key is the line without white space at its ends and with A-Z in lower
case; keys under ten code points never count as shared. An index holds, as
tables in the shared folder:

* ``postings``: which document holds which key, one row for each pair;
* ``counts``: for each key, the exact number of documents that hold it and the
  smallest doc_id among them;
* ``filters``: for each shard of the key space, cuckoo filters of its keys.

Adding documents asks the filters first. Keys that they deny are new and are
appended to ``counts``; only the others are merged with their exact counts.
Removing documents subtracts their references and takes keys that nobody holds
any more out of the filters, so it undoes an addition completely.

A line in a third of all documents is one row of ``counts``: keys are counted
where the documents are read, and only sums are shuffled by key.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabclass.llm import textbytes as tb
from tabclass.llm.cuckoo import CuckooFilter
from tabclass.runtime import run_dir, write_table

MIN_CHARS = 10
KEYS_PER_SHARD = 1 << 17
PARTS = 2
NO_ID = (1 << 63) - 1  # stands for a null doc_id: one document, after all others

_LOWER = bytes(tb.ASCII_LOWER)
_COUNTED = "shard int, key binary, n_docs long, first_doc long"


@dataclass(frozen=True)
class LineIndex:
    postings: DataFrame
    counts: DataFrame
    filters: DataFrame
    shards: int


def line_key(line: bytes) -> bytes | None:
    """16-byte key of a line, or None if it is too short to count as shared."""
    line = line.strip(tb.SPACES)
    if len(line) < MIN_CHARS or len(line) < 4 * MIN_CHARS and len(line.decode("utf-8", "replace")) < MIN_CHARS:
        return None
    return hashlib.blake2b(line.translate(_LOWER), digest_size=16).digest()


def _keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in tb.pieces(batches):
        docs, keys = [], []
        for doc, text in zip(batch.column("doc").to_pylist(), batch.column("text").cast(pa.binary()).to_pylist()):
            own = {line_key(line) for line in text.split(b"\n")} if text else set()
            own.discard(None)
            docs += [doc] * len(own)
            keys += own
        yield pa.RecordBatch.from_arrays([pa.array(docs, pa.int64()), pa.array(keys, pa.binary())], ["doc", "key"])


def _with_doc(docs: DataFrame) -> DataFrame:
    return docs.select(F.coalesce("doc_id", F.lit(NO_ID)).alias("doc"), "text")


def postings_of(docs: DataFrame) -> DataFrame:
    """(doc, key), one row for each document and key that it holds."""
    return _with_doc(docs).mapInArrow(_keys, "doc long, key binary").distinct()


def _shards_for(keys: int) -> int:
    return 1 << max(0, (keys // KEYS_PER_SHARD).bit_length())


def _shard(shards: int) -> F.Column:
    return (F.conv(F.hex(F.substring("key", 1, 3)), 16, 10).cast("int") % shards).alias("shard")


def _counts(postings: DataFrame, shards: int) -> DataFrame:
    grouped = postings.groupBy("key").agg(F.count(F.lit(1)).alias("n_docs"), F.min("doc").alias("first_doc"))
    return grouped.select(_shard(shards), "key", "n_docs", "first_doc")


def _hashes(keys: pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(k[3:11] for k in keys.to_pylist()), np.uint64)


def _probe_and_insert(new: pa.Table, old: pa.Table) -> pa.Table:
    """Mark the keys of one shard that its filters may hold, insert the others,
    and return the keys followed by one row for each filter."""
    filters = [CuckooFilter.from_bytes(b) for b in old.column("filter").to_pylist()]
    hashes = _hashes(new.column("key"))
    known = np.zeros(len(hashes), bool)
    for f in filters:
        known |= f.contains(hashes)
    fresh = hashes[~known]
    if len(fresh):
        if not filters or filters[-1].room() < len(fresh):
            filters.append(CuckooFilter.sized_for(2 * len(fresh)))
        filters[-1].insert(fresh)
    shard = (new if new.num_rows else old).column("shard")[0].as_py()
    keys = new.select(["shard", "key", "n_docs", "first_doc"]).append_column("known", pa.array(known))
    blobs = pa.table({"shard": pa.array([shard] * len(filters), pa.int32()), "filter": pa.array([f.to_bytes() for f in filters], pa.binary())})
    return pa.concat_tables([keys.append_column("filter", pa.nulls(len(keys), pa.binary())), blobs], promote_options="default").select(
        ["shard", "key", "n_docs", "first_doc", "known", "filter"]
    )


def _fresh_filters(keys: pa.Table) -> pa.Table:
    """One filter with all keys of a shard."""
    f = CuckooFilter.sized_for(2 * len(keys))
    f.insert(_hashes(keys.column("key")))
    return pa.table({"shard": keys.column("shard")[:1], "filter": pa.array([f.to_bytes()], pa.binary())})


def _grown(index: LineIndex, more: int, base: str) -> LineIndex:
    """The index with enough shards for ``more`` further keys; its filters are
    built anew from the exact counts if it had too few."""
    shards = _shards_for(index.counts.count() + more)
    if shards <= index.shards:
        return index
    counts = index.counts.select(_shard(shards), "key", "n_docs", "first_doc")
    filters = counts.select("shard", "key").groupBy("shard").applyInArrow(_fresh_filters, "shard int, filter binary")
    return LineIndex(index.postings, counts, write_table(filters, f"{base}/regrown"), shards)


def _insert_confirmed(keys: pa.Table, old: pa.Table) -> pa.Table:
    """Insert each key into the first filter that confirms it, where it is also removed."""
    filters = [CuckooFilter.from_bytes(b) for b in old.column("filter").to_pylist()]
    hashes = _hashes(keys.column("key"))
    for f in filters:
        held = f.contains(hashes)
        if held.any():
            f.insert(hashes[held])
        hashes = hashes[~held]
    return pa.table({"shard": old.column("shard"), "filter": pa.array([f.to_bytes() for f in filters], pa.binary())})


def add_documents(index: LineIndex | None, docs: DataFrame) -> LineIndex:
    """The index with ``docs`` added; None starts a new one. The documents must
    not be in the index yet; rows that repeat a doc_id are one document."""
    spark = docs.sparkSession
    base = run_dir(spark, "line_index")
    postings = write_table(postings_of(docs), f"{base}/postings")
    first = index is None
    keys = postings.agg(F.approx_count_distinct("key")).first()[0]
    if first:
        index = LineIndex(*(spark.createDataFrame([], s) for s in ("doc long, key binary", _COUNTED, "shard int, filter binary")), _shards_for(keys))
    else:
        index = _grown(index, keys, base)
    new = _counts(postings, index.shards)
    probed = new.groupBy("shard").cogroup(index.filters.groupBy("shard")).applyInArrow(_probe_and_insert, f"{_COUNTED}, known boolean, filter binary")
    probed = write_table(probed, f"{base}/probed")
    filters = probed.where("filter IS NOT NULL").select("shard", "filter")
    names = ["shard", "key", "n_docs", "first_doc"]
    counts = probed.where("filter IS NULL AND NOT known").select(*names)
    asked = probed.where("filter IS NULL AND known").select(*names)
    if first:
        # No earlier counts: what a filter confirms here can only be a chance match within the batch.
        return LineIndex(postings, counts.unionByName(asked), filters, index.shards)
    both = index.counts.withColumn("counted", F.lit(True)).unionByName(asked.withColumn("counted", F.lit(False)))
    sums = [F.sum("n_docs").alias("n_docs"), F.min("first_doc").alias("first_doc"), F.max("counted").alias("counted")]
    merged = write_table(both.groupBy("shard", "key").agg(*sums), f"{base}/merged")
    # Keys confirmed by chance get a place of their own, which stays when the other key goes.
    chance = merged.where("NOT counted").select("shard", "key")
    filters = chance.groupBy("shard").cogroup(filters.groupBy("shard")).applyInArrow(_insert_confirmed, "shard int, filter binary")
    counts = write_table(counts.unionByName(merged.select(*names)), f"{base}/counts")
    return LineIndex(index.postings.unionByName(postings), counts, write_table(filters, f"{base}/filters"), index.shards)


def _remove_keys(gone: pa.Table, old: pa.Table) -> pa.Table:
    filters = [CuckooFilter.from_bytes(b) for b in old.column("filter").to_pylist()]
    hashes = _hashes(gone.column("key"))
    for f in filters:
        held = f.contains(hashes)
        f.remove(hashes[held])
        hashes = hashes[~held]
    return pa.table({"shard": old.column("shard"), "filter": pa.array([f.to_bytes() for f in filters], pa.binary())})


def remove_documents(index: LineIndex, doc_ids: DataFrame) -> LineIndex:
    """The index without the documents in ``doc_ids`` (column doc_id). Only keys
    that they hold are counted anew, from the postings that stay."""
    base = run_dir(index.postings.sparkSession, "line_index")
    ids = doc_ids.select(F.coalesce("doc_id", F.lit(NO_ID)).alias("doc")).distinct()
    touched = write_table(index.postings.join(ids, "doc", "left_semi").select("key").distinct(), f"{base}/touched")
    postings = write_table(index.postings.join(ids, "doc", "left_anti"), f"{base}/postings")
    recounted = write_table(_counts(postings.join(touched, "key", "left_semi"), index.shards), f"{base}/recounted")
    counts = write_table(index.counts.join(touched, "key", "left_anti").unionByName(recounted), f"{base}/counts")
    gone = touched.join(recounted, "key", "left_anti").select(_shard(index.shards), "key")
    filters = gone.groupBy("shard").cogroup(index.filters.groupBy("shard")).applyInArrow(_remove_keys, "shard int, filter binary")
    return LineIndex(postings, counts, write_table(filters, f"{base}/filters"), index.shards)


def _drops(index: LineIndex) -> DataFrame:
    """(doc, drop): the keys whose lines each document loses."""
    shared = index.counts.where("n_docs > 1").select("key", "first_doc")
    lost = index.postings.join(shared, "key").where("doc <> first_doc")
    return lost.groupBy("doc").agg(F.collect_list("key").alias("drop"))


def _kept(text: bytes, drop: list[bytes] | None) -> tuple[int, int, bytes]:
    """(lines, lines dropped, the text that stays)."""
    if not drop:
        return text.count(b"\n") + 1, 0, text
    drop, lines = set(drop), text.split(b"\n")
    stay = [line for line in lines if line_key(line) not in drop]
    return len(lines), len(lines) - len(stay), b"\n".join(stay)


def drop_shared_lines(docs: DataFrame, index: LineIndex, counted: bool = True) -> DataFrame:
    """``docs`` with all columns; each text without the lines that a document
    with a smaller doc_id holds too. If ``counted``, two columns are added: ``n_lines``
    (before) and ``n_dropped``; columns of these names are replaced.

    Null texts count as one empty line and stay null. A null doc_id stands for
    one document after all others. Rows that repeat a doc_id are one document,
    so neither loses a line to the other. Of a document all of whose lines go,
    an empty text stays."""
    names = [c for c in docs.columns if not counted or c not in ("n_lines", "n_dropped")]
    at = names.index("text")
    joined = docs.select(
        F.coalesce("doc_id", F.lit(NO_ID)).alias("doc"), F.struct(*(F.col(f"`{c}`").alias(f"c{i}") for i, c in enumerate(names))).alias("row")
    ).join(_drops(index), "doc", "left")
    fields = [f for c in names for f in docs.schema if f.name == c]
    flat = joined.select(*(F.col(f"row.c{i}").alias(f"c{i}") for i in range(len(names))), "drop")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in tb.pieces(batches, f"c{at}"):
            texts = batch.column(at)
            kept = [_kept(t or b"", d) for t, d in zip(texts.cast(pa.binary()).to_pylist(), batch.column("drop").to_pylist())]
            text = pa.array([k[2] if n else None for k, n in zip(kept, texts.is_valid().to_pylist())], pa.binary()).cast(pa.string())
            columns = [text if i == at else batch.column(i) for i in range(len(names))]
            columns += [pa.array([k[i] for k in kept], pa.int64()) for i in (0, 1)]
            yield pa.RecordBatch.from_arrays(columns, [*batch.schema.names[:-1], "n_lines", "n_dropped"])

    schema = ", ".join([*(f"c{i} {f.dataType.simpleString()}" for i, f in enumerate(fields)), "n_lines long", "n_dropped long"])
    result = flat.mapInArrow(run, schema)
    return result.toDF(*names, "n_lines", "n_dropped") if counted else result.drop("n_lines", "n_dropped").toDF(*names)


def dedup_lines(docs: DataFrame, counted: bool = True) -> DataFrame:
    """``drop_shared_lines`` of ``docs`` against an index of themselves. They are
    added in PARTS parts, so that most lines of the later ones, which the filters
    deny, need no merge with the counts before them."""
    index, part = None, F.pmod(F.xxhash64("doc_id"), F.lit(PARTS))
    for i in range(PARTS):
        index = add_documents(index, docs.where(part == i))
    return drop_shared_lines(docs, index, counted)

