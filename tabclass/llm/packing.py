"""Packing tokenised documents into training sequences of fixed length.

Only the histogram of piece lengths decides the packing, and it has at most as
many entries as a sequence has tokens. Filling sequences is then a covering
problem over configurations (multisets of lengths that fit together). It is
solved by multiplicative weights: a knapsack table finds the configurations of
highest weight, whole numbers of them are used, lengths that they cover lose weight,
and so on until the demand is covered. A remainder that does not grow with the number
of pieces is placed by best fit. The resulting plan says, for the r-th piece of each length, in which
sequence and where it goes; pieces look their place up where they are.
"""

from __future__ import annotations

from array import array
from collections import Counter
from collections.abc import Iterator
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tabclass.llm import textbytes as tb
from tabclass.llm.word_memory import WordMemory
from tabclass.runtime import run_dir, write_table

SEQUENCE_TOKENS = 4096
END_ID = 1

BATCH_BYTES = 2_000_000
NEAR_BEST = 0.98
# Punctuation that always starts a new token after a letter; apostrophes and the signs of special tokens may not.
IS_MARK = np.isin(np.arange(256), list(b".,!?;:%$*&#"))
# Byte-level tokenizers spell bytes that are no printable character as letters from code point 256 on.
_PRINTABLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
BYTE_LETTERS = {b: 256 + i for i, b in enumerate(b for b in range(256) if b not in _PRINTABLE)}
_RANKS = 1 << 44  # more than any number of pieces of one length


class WordEncoder:
    """Token ids of texts, as little-endian 32-bit numbers.

    For byte-level merge tokenizers that drop white space, set letters apart from
    punctuation and ignore case, a text's ids are those of its words in turn. Each word is
    encoded once and remembered for a while."""

    def __init__(self, tokenizer_json: str) -> None:
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.memory = WordMemory()

    def encode(self, texts: pa.Array) -> list[bytes]:
        """Null texts have no ids. Equal words of the batch are told by their
        hashes, so only different ones become strings."""
        data, offsets = tb.flat(texts)
        whole = data.tobytes()
        if b"<|" not in whole:  # special tokens are told by their exact case
            data = tb.ASCII_LOWER[data]
            whole = data.tobytes()
        starts, ends, by_text = self._words(data, offsets)
        _, first, which = np.unique(tb.span_hashes(data, starts, ends), return_index=True, return_inverse=True)
        words = [whole[a:b].decode() for a, b in zip(starts[first].tolist(), ends[first].tolist())]
        self.memory.start_batch()
        self._learn(self.memory.missing(set(words)))
        found = [self.memory.known[word] for word in words]
        sizes = np.fromiter(map(len, found), np.int64, len(found)) // 4
        table, length = np.frombuffer(b"".join(found), "<u4"), sizes[which]
        until = np.cumsum(length)
        at = np.arange(length.sum()) + np.repeat((np.cumsum(sizes) - sizes)[which] - until + length, length)
        ids, edges = table[at], np.concatenate([[0], until])[by_text].tolist()
        return [ids[a:b].tobytes() for a, b in zip(edges, edges[1:])]

    @staticmethod
    def _words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Like ``textbytes.words``, with punctuation after a letter as a word of its own."""
        starts, ends, _ = tb.words(data, offsets)
        cuts = (data[:-1] >= 97) & (data[:-1] <= 122) & IS_MARK[data[1:]]
        first, last = np.zeros(len(data) + 1, bool), np.zeros(len(data) + 1, bool)
        first[1:-1] = last[1:-1] = cuts
        first[starts] = last[ends] = True
        starts = np.flatnonzero(first)
        return starts, np.flatnonzero(last), np.searchsorted(starts, offsets)

    def _learn(self, words: list[str]) -> None:
        """Encode new words. Words of lower-case letters go straight to the
        merge table; for all others the tokenizer normalises and splits first."""
        other, tokenize, known = [], self.tokenizer.model.tokenize, self.memory.known
        for word in words:
            if word.isalpha() and word == word.lower() and is_normalized("NFC", word):
                spelled = word if word.isascii() else word.encode().decode("latin-1").translate(BYTE_LETTERS)
                known[word] = array("I", [t.id for t in tokenize(spelled)]).tobytes()
            else:
                other.append(word)
        for word, found in zip(other, self.tokenizer.encode_batch_fast(other, add_special_tokens=False)):
            known[word] = array("I", found.ids).tobytes()


_encoders: dict[str, WordEncoder] = {}


def encoder(tokenizer_json: str) -> WordEncoder:
    """One encoder for each tokenizer and worker process."""
    if tokenizer_json not in _encoders:
        _encoders.clear()
        _encoders[tokenizer_json] = WordEncoder(tokenizer_json)
    return _encoders[tokenizer_json]


def tokenize_pieces(docs: DataFrame, tokenizer_file: str, limit: int = SEQUENCE_TOKENS) -> DataFrame:
    """(doc_id, piece, start, length, ids, part, nth): each document's ids and an
    end id, cut into pieces of ``limit`` tokens where it is longer. ``ids`` holds
    little-endian 32-bit numbers; the piece is the ``nth`` of its length in the
    written part ``part``. The table is written to the shared folder, so that
    numbering does not change when a task runs again. Null texts are empty."""
    with open(tokenizer_file, encoding="utf-8") as f:
        shared = docs.sparkSession.sparkContext.broadcast(f.read())
    end = np.array([END_ID], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, seen, encode = TaskContext.get().partitionId(), Counter(), encoder(shared.value).encode
        for batch in tb.pieces(batches, limit=BATCH_BYTES):
            rows = []
            for doc, ids in zip(batch.column("doc_id").to_pylist(), encode(batch.column("text"))):
                ids += end
                for piece, at in enumerate(range(0, len(ids), 4 * limit)):
                    own = ids[at : at + 4 * limit]
                    rows.append((doc, piece, at // 4, len(own) // 4, own, part, seen[len(own)]))
                    seen[len(own)] += 1
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    names = ["doc_id", "piece", "start", "length", "ids", "part", "nth"]
    types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary(), pa.int32(), pa.int64()]
    schema = "doc_id long, piece int, start long, length long, ids binary, part int, nth long"
    return write_table(docs.select("doc_id", "text").mapInArrow(run, schema), f"{run_dir(docs.sparkSession, 'packing')}/pieces")


def best_fill(lengths: np.ndarray, weight: np.ndarray, room: int) -> tuple[np.ndarray, np.ndarray]:
    """(highest weight that fits into each room, the length to take first, as an
    index, or -1 if nothing fits)."""
    best, take = np.zeros(room + 1), np.full(room + 1, -1)
    fitting = np.searchsorted(lengths, np.arange(room + 1), "right")
    for r in range(1, room + 1):
        if fitting[r]:
            value = best[r - lengths[: fitting[r]]] + weight[: fitting[r]]
            take[r] = np.argmax(value)
            best[r] = value[take[r]]
    return best, take


def cover_demand(lengths: np.ndarray, demand: np.ndarray, room: int) -> tuple[Counter, np.ndarray]:
    """(configurations with their counts, demand that is left), where a configuration is
    a tuple of indexes into the sorted ``lengths``.

    In each pass a knapsack table finds, for every length, the best sequence that holds
    it. Those close to the best of all are used as often as the demand allows, and what
    they cover loses weight. Only lengths of which there are enough to fill a whole
    sequence take part, so every pass makes progress, and what is left is bounded by
    ``room`` alone: fewer than ``room // length`` pieces of each length."""
    weight, left, used = lengths / room, demand.copy(), Counter()
    while True:
        live = np.flatnonzero(left >= room // lengths)
        if not len(live):
            return used, left
        own = lengths[live]
        best, take = best_fill(own, weight[live], room)
        value, covered = weight[live] + best[room - own], np.zeros(len(live))
        for i in np.flatnonzero(value >= NEAR_BEST * value.max())[::-1].tolist():
            items, free = [i], room - own[i]
            while take[free] >= 0:
                items.append(int(take[free]))
                free -= own[take[free]]
            need = Counter(items)
            n = min(int(left[live[k]]) // c for k, c in need.items())
            if n:
                used[tuple(live[sorted(items, reverse=True)].tolist())] += n
                for k, c in need.items():
                    left[live[k]] -= n * c
                    covered[k] += n * c
        weight[live] *= np.exp(-covered / demand[live])
        weight /= weight.max()


def best_fit(lengths: list[int], room: int) -> list[list[int]]:
    """Longest first, each into the fullest sequence that still has room."""
    free: dict[int, list[list[int]]] = {}
    sizes = np.zeros(room + 1, bool)
    done = []
    for length in sorted(lengths, reverse=True):
        at = length + int(np.argmax(sizes[length:]))
        if sizes[at]:
            sequence = free[at].pop()
            sizes[at] = bool(free[at])
        else:
            at, sequence = room, []
            done.append(sequence)
        sequence.append(length)
        free.setdefault(at - length, []).append(sequence)
        sizes[at - length] = at > length
    return done


def plan_packing(histogram: dict[int, int], room: int = SEQUENCE_TOKENS) -> list[tuple[tuple[int, ...], int]]:
    """(lengths in a sequence, number of such sequences) that hold every piece
    counted in ``histogram`` exactly once."""
    lengths = np.array(sorted(k for k, n in histogram.items() if n), np.int64)
    used, left = cover_demand(lengths, np.array([histogram[k] for k in lengths.tolist()], np.int64), room)
    plan = Counter({tuple(lengths[list(items)].tolist()): n for items, n in used.items()})
    plan.update(map(tuple, best_fit(np.repeat(lengths, left).tolist(), room)))
    return list(plan.items())


def place_pieces(pieces: DataFrame, room: int = SEQUENCE_TOKENS) -> DataFrame:
    """``pieces`` (with ``length``, ``part`` and ``nth``) with ``sequence_id`` and
    ``offset``, in as few sequences as the plan finds; offsets leave no gap."""
    counts = write_table(pieces.groupBy("part", "length").agg(F.count(F.lit(1)).alias("n")), f"{run_dir(pieces.sparkSession, 'packing')}/counts")
    histogram = {r.length: r.n for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    used: Counter = Counter()
    slots, first_id = [], 0
    for items, n in plan_packing(histogram, room):
        offset = 0
        for length in items:
            slots.append((length * _RANKS + used[length], first_id, offset, n))
            used[length] += n
            offset += length
        first_id += n
    slots = np.array(sorted(slots), np.int64).reshape(-1, 4)

    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("part", "length", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    kept = [f for f in pieces.schema if f.name not in ("part", "nth")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rank = batch.column("rank").to_numpy()
            key = batch.column("length").to_numpy() * _RANKS + rank
            at = slots[np.searchsorted(slots[:, 0], key, "right") - 1]
            columns = [batch.column(f.name) for f in kept]
            yield pa.RecordBatch.from_arrays(
                [*columns, pa.array(at[:, 1] + key - at[:, 0]), pa.array(at[:, 2])], [*(f.name for f in kept), "sequence_id", "offset"]
            )

    ranked = pieces.join(starts, ["part", "length"]).select(*(f.name for f in kept), (F.col("before") + F.col("nth")).alias("rank"))
    schema = ", ".join([*(f"{f.name} {f.dataType.simpleString()}" for f in kept), "sequence_id long", "offset long"])
    return ranked.mapInArrow(run, schema)
