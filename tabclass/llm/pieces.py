"""Encoding and decoding with a SentencePiece merge vocabulary.

All new words of a batch are joined into one text whose suffixes are sorted. A
binary search finds, for every piece of the vocabulary at once, the range of
suffixes that start with it, and so every place where it occurs: an edge from
its start to its end. Edges are sorted by their end and relaxed in that order.

Merging in order of priority gives the one path in which no two neighbours would
have merged differently across their border. So at each place the edge is taken
that agrees with the piece before it, which needs no simulation of merges.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame

from tabclass.llm import textbytes as tb
from tabclass.llm.word_memory import WordMemory

SPACE = "▁"
BATCH_BYTES = 3_000_000  # searching the whole vocabulary pays off over many words
WORDS_AT_ONCE = 30_000
_WORD = re.compile(f"{SPACE}+[^{SPACE}\n]*|[^{SPACE}\n]+|\n")


class Vocabulary:
    """Pieces by id, their merge priority (0 first), the ids of single bytes, and
    for each longer piece the two pieces that it is merged from."""

    def __init__(self, model_file: str) -> None:
        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        self.texts = [model.id_to_piece(i) for i in range(model.get_piece_size())]
        self.bytes = {int(self.texts[i][3:5], 16): i for i in range(len(self.texts)) if model.is_byte(i)}
        normal = [i for i in range(len(self.texts)) if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))]
        if any("\n" in self.texts[i] or SPACE in self.texts[i].lstrip(SPACE) for i in normal):
            raise ValueError("pieces must not run across words or lines")
        self.ids = {self.texts[i]: i for i in normal}
        self.priority = {i: -model.get_score(i) for i in normal}
        self.parts: dict[int, tuple[int, int]] = {}
        for text, i in self.ids.items():
            if len(text) > 1 and (last := self._last_merge(text)):
                self.parts[i] = last

    def _last_merge(self, text: str) -> tuple[int, int] | None:
        """The last of the merges that make ``text``; None if they do not."""
        at, last = list(text), None
        while len(at) > 1:
            ranked = [(self.priority[self.ids[a + b]], k) for k, (a, b) in enumerate(zip(at, at[1:])) if a + b in self.ids]
            if not ranked:
                return None
            k = min(ranked)[1]
            last = at[k : k + 2]
            at[k : k + 2] = ["".join(last)]
        return tuple(self.ids.get(p, -1) for p in last)


class PieceEncoder:
    def __init__(self, vocabulary: Vocabulary) -> None:
        self.v = vocabulary
        self.memory = WordMemory()
        self.agreed: dict[int, bool] = {}
        chars = sorted({c for t in vocabulary.ids for c in t})
        self.code = np.zeros(0x110000, np.int32)  # characters of no piece are 0
        self.code[[ord(c) for c in chars]] = np.arange(1, len(chars) + 1)
        self.single = np.full(len(chars) + 1, -1, np.int64)
        self.single[1:] = [vocabulary.ids.get(c, -1) for c in chars]
        longer = [i for i in vocabulary.parts]
        self.longer = np.array(longer, np.int64)
        self.sizes = np.array([len(vocabulary.texts[i]) for i in longer], np.int64)
        self.width = int(self.sizes.max(initial=1))
        self.spelled = np.zeros((len(longer), self.width), np.int32)
        for row, i in enumerate(longer):
            self.spelled[row, : self.sizes[row]] = self.code[[ord(c) for c in vocabulary.texts[i]]]
        self.decoded = [t.replace(SPACE, " ").encode() for t in vocabulary.texts]
        for byte, i in vocabulary.bytes.items():
            self.decoded[i] = bytes([byte])

    def _spine(self, piece: int, side: int) -> list[tuple[int, float]]:
        """The pieces at one end of ``piece`` from the smallest up, each with the
        priority of the merge that ends it."""
        out, until = [], float("inf")
        while True:
            out.append((piece, until))
            if piece not in self.v.parts:
                return out[::-1]
            until = self.v.priority[piece]
            piece = self.v.parts[piece][side]

    def agrees(self, left: int, right: int) -> bool:
        """Whether merging the text of both leaves them as they are: at no time
        do the pieces at the border merge before their own next merges."""
        a, b = self._spine(left, 1), self._spine(right, 0)
        i = j = 0
        while True:
            (x, x_until), (y, y_until) = a[i], b[j]
            both = self.v.ids.get(self.v.texts[x] + self.v.texts[y])
            if both is not None and self.v.priority[both] < x_until and self.v.priority[both] <= y_until:
                return False
            if x_until == y_until == float("inf"):
                return True
            if x_until <= y_until:
                i += 1
            else:
                j += 1

    def _agree(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        size = len(self.v.texts)
        pairs, at = np.unique(left * size + right, return_inverse=True)
        known, out = self.agreed, np.empty(len(pairs), bool)
        for k, pair in enumerate(pairs.tolist()):
            if pair not in known:
                known[pair] = self.agrees(*divmod(pair, size))
            out[k] = known[pair]
        return out[at]

    def _suffixes(self, codes: np.ndarray) -> np.ndarray:
        """Places in the order of the text that follows, up to the longest piece."""
        rank, reach = codes.astype(np.int64), 1
        while reach < self.width:
            after = np.zeros_like(rank)
            after[:-reach] = rank[reach:]
            _, rank = np.unique(rank * (rank.max() + 1) + after, return_inverse=True)
            reach *= 2
        return np.argsort(rank, kind="stable")

    def _ranges(self, codes: np.ndarray, order: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each longer piece, the suffixes that start with it."""
        padded, columns = np.r_[codes, np.zeros(self.width, np.int32)], np.arange(self.width)
        inside = columns < self.sizes[:, None]
        edges = []
        for upper in (False, True):
            low, high = np.zeros(len(self.longer), np.int64), np.full(len(self.longer), len(order))
            while (open_ := np.flatnonzero(low < high)).size:
                middle = (low[open_] + high[open_]) // 2
                differs = (padded[order[middle][:, None] + columns] - self.spelled[open_]) * inside[open_]
                sign = differs[np.arange(len(open_)), (differs != 0).argmax(1)]
                before = sign <= 0 if upper else sign < 0
                low[open_[before]], high[open_[~before]] = middle[before] + 1, middle[~before]
            edges.append(low)
        return edges[0], edges[1]

    def _learn(self, words: list[str]) -> None:
        """Encode new words, all at once, and remember them."""
        sizes = np.array([len(w) for w in words])
        starts = np.cumsum(sizes + 1) - sizes - 1
        points = np.frombuffer("\0".join([*words, ""]).encode("utf-32-le", "surrogatepass"), np.uint32)
        codes = self.code[points]
        order = self._suffixes(codes)
        low, high = self._ranges(codes, order)
        count = high - low
        start = order[np.repeat(low - np.cumsum(count) + count, count) + np.arange(count.sum())]
        end, piece = start + np.repeat(self.sizes, count), np.repeat(self.longer, count)
        # Each character is a piece of its own too, or -1 if it has none.
        place = np.arange(len(points))
        start, end, piece = np.r_[start, place], np.r_[end, place + 1], np.r_[piece, self.single[codes]]
        first = np.repeat(starts, sizes + 1)
        depth = end - first[start]
        by_end = np.argsort(depth.astype(np.uint16) if sizes.max() < 1 << 16 else depth, kind="stable")
        start, end, piece, depth = start[by_end], end[by_end], piece[by_end], depth[by_end]
        last, origin = np.full(len(points) + 1, -1), np.zeros(len(points) + 1, np.int64)
        steps = np.searchsorted(depth, np.arange(1, sizes.max() + 2))
        for a, b in zip(steps[:-1], steps[1:]):
            s, e, p = start[a:b], end[a:b], piece[a:b]
            before = last[s]
            good = (s == first[s]) | (before < 0) | (p < 0)
            good[~good] = self._agree(before[~good], p[~good])
            last[e[good]], origin[e[good]] = p[good], s[good]
        last, origin, points, v = last.tolist(), origin.tolist(), points.tolist(), self.v
        for word, low, size in zip(words, starts.tolist(), sizes.tolist()):
            ids, at = [], low + size
            while at > low:
                if last[at] >= 0:
                    ids.append(last[at])
                else:
                    ids += [v.bytes[b] for b in reversed(chr(points[at - 1]).encode("utf-8", "surrogatepass"))]
                at = origin[at]
            self.memory.known[word] = array("i", ids[::-1]).tobytes()

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Ids of each text; a space is put before a text that is not empty."""
        split = [_WORD.findall(SPACE + t.replace(" ", SPACE)) if t else [] for t in texts]
        self.memory.start_batch()
        new = self.memory.missing(set().union(*split))
        for i in range(0, len(new), WORDS_AT_ONCE):
            self._learn(new[i : i + WORDS_AT_ONCE])
        return [np.frombuffer(b"".join(map(self.memory.known.__getitem__, words)), np.int32) for words in split]

    def decode(self, ids: np.ndarray) -> str:
        """The text of ``ids``, without the space that encoding put before it."""
        return b"".join(map(self.decoded.__getitem__, ids.tolist())).decode("utf-8", "replace")[1:]


_encoders: dict[str, PieceEncoder] = {}


def encode_documents(docs: DataFrame, model_file: str) -> DataFrame:
    """(doc_id, n_ids, ids, exact) for each row of ``docs``; ``exact`` says that
    decoding the ids gives the text back. Null texts have null ids and are exact;
    empty ones have no ids. Texts that hold the sign for a space itself come back
    with a space in its place and are not exact."""
    shared = docs.sparkSession.sparkContext.broadcast(Vocabulary(model_file))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Kept by the worker process, so that later tasks know the words.
        if model_file not in _encoders:
            _encoders[model_file] = PieceEncoder(shared.value)
        encoder = _encoders[model_file]
        for batch in tb.pieces(batches, limit=BATCH_BYTES):
            texts = batch.column("text").to_pylist()
            found = encoder.encode([t or "" for t in texts])
            offsets = np.r_[0, np.cumsum([len(f) for f in found])].astype(np.int32)
            ids = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(found)), mask=batch.column("text").is_null())
            exact = [encoder.decode(f) == (t or "") for f, t in zip(found, texts)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(np.diff(offsets)), ids, pa.array(exact)], ["doc_id", "n_ids", "ids", "exact"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, n_ids int, ids array<int>, exact boolean")
