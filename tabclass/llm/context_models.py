"""Variable-order byte models of labelled texts, by partial matching.

For each label, every context of up to ``ORDER`` bytes predicts the next byte by
how often it followed there, and keeps a share for bytes that never did (the
escape, in proportion to how many different ones did); these are predicted from
the context without its first byte. A text's code length under a label is the
sum over all its bytes. The counts are frozen when the models are made.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabclass.llm import textbytes as tb

ORDER = 4
_BITS = np.uint64(8)


def _tagged(values: np.ndarray, length: int) -> np.ndarray:
    """The last ``length`` bytes, marked with their number."""
    return (values & np.uint64((1 << 8 * length) - 1)) | np.uint64(length << 56)


def _rolling(data: np.ndarray, width: int) -> np.ndarray:
    """For each byte, it and the ``width - 1`` bytes before it as one number."""
    out = data.astype(np.uint64)
    for k in range(1, width):
        out[k:] |= data[:-k].astype(np.uint64) << np.uint64(8 * k)
    return out


def _places(offsets: np.ndarray, size: int) -> np.ndarray:
    """Each byte's place in its text, from 0."""
    return np.arange(size) - np.repeat(offsets[:-1], np.diff(offsets))


class Lookup:
    """Rows of values by 64-bit key, found with a few array reads. Keys whose
    place is taken go to a further table with another hash."""

    def __init__(self, keys: np.ndarray, values: np.ndarray) -> None:
        self.keys, self.values, self.tables = keys, values, []
        self.bits = np.uint64(64 - max(4, int(np.ceil(np.log2(max(len(keys), 1)))) + 2))
        left = np.arange(len(keys))
        while len(left):
            table = np.full(1 << (64 - int(self.bits)), -1, np.int32)
            place = self._hash(keys[left], len(self.tables))
            table[place] = left
            self.tables.append(table)
            left = left[table[place] != left]

    def _hash(self, keys: np.ndarray, turn: int) -> np.ndarray:
        return ((keys ^ (keys >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15 + 2 * turn * 0x1234567)) >> self.bits

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The row of each key, or -1."""
        found, open_ = np.full(len(keys), -1, np.int32), slice(None)
        for turn, table in enumerate(self.tables):
            at = table[self._hash(keys[open_], turn)]
            good = (at >= 0) & (self.keys[at] == keys[open_])
            if turn:
                found[open_[good]] = at[good]
                open_ = open_[~good]
            else:
                found[good] = at[good]
                open_ = np.flatnonzero(~good)
        return found


class ContextModels:
    """``labels`` and, for each context length, the bits of every known sequence
    and of every context's escape, one column for each label."""

    def __init__(self, labels: list[str], label: np.ndarray, key: np.ndarray, count: np.ndarray) -> None:
        """``key``: tagged byte sequences counted under label number ``label``."""
        self.labels, self.order = labels, int(key.max() >> np.uint64(56)) - 1 if len(key) else -1
        self.known, self.escapes = [], []
        for k in range(self.order + 1):
            own = key >> np.uint64(56) == k + 1
            keys, row = np.unique(key[own], return_inverse=True)
            n = np.zeros((len(keys), len(labels)))
            n[row, label[own]] = count[own]
            contexts, group = np.unique(_tagged(keys >> _BITS, k), return_inverse=True)
            total, kinds = np.zeros((len(contexts), len(labels))), np.zeros((len(contexts), len(labels)))
            np.add.at(total, group, n)
            np.add.at(kinds, group, n > 0)
            escape = np.where(total > 0, np.log2(np.maximum(total + kinds, 1) / np.maximum(kinds, 1)), 0)
            shorter = self.known[-1].values[self.known[-1].find(_tagged(keys, k))] if k else np.full(n.shape, 8.0)
            seen = np.log2(np.maximum(total + kinds, 1)[group] / np.maximum(n, 1))
            self.known.append(Lookup(keys, np.where(n > 0, seen, escape[group] + shorter).astype(np.float32)))
            self.escapes.append(Lookup(contexts, escape.astype(np.float32)))

    def code_lengths(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Bits of each text under each label."""
        rolling, place = _rolling(data, self.order + 1), _places(offsets, len(data))
        bits = np.zeros((len(data), len(self.labels)), np.float32)
        asked = np.flatnonzero(place >= self.order)
        for k in range(self.order, -1, -1):
            row = self.known[k].find(_tagged(rolling[asked], k + 1))
            bits[asked[row >= 0]] += self.known[k].values[row[row >= 0]]
            asked = asked[row < 0]
            row = self.escapes[k].find(_tagged(rolling[asked] >> _BITS, k))
            bits[asked[row >= 0]] += self.escapes[k].values[row[row >= 0]]
            if k:
                asked = np.concatenate([asked, np.flatnonzero(place == k - 1)])
        bits[asked] += 8
        return np.stack([tb.sums_by(bits[:, i], offsets) for i in range(len(self.labels))], 1)


def _sequences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in tb.pieces(batches):
        labels = np.array(batch.column("label").to_pylist(), object)
        for label in set(labels):
            data, offsets = tb.flat(batch.column("text").filter(pa.array(labels == label)))
            data = tb.ASCII_LOWER[data]
            place = _places(offsets, len(data))
            for k in range(ORDER + 1):
                keys, n = np.unique(_tagged(_rolling(data, k + 1)[place >= k], k + 1), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array([label] * len(keys), pa.string()), pa.array(keys.view(np.int64)), pa.array(n)], ["label", "key", "n"])


def fit_contexts(texts: DataFrame) -> ContextModels:
    """Models of the labels in ``texts`` (label, text), which must be a bounded
    sample, as the counts of its byte sequences reach the driver."""
    counts = texts.mapInArrow(_sequences, "label string, key long, n long").groupBy("label", "key").agg(F.sum("n").alias("n"))
    rows = counts.toArrow()
    names = sorted(set(rows.column("label").unique().to_pylist()))
    number = {name: i for i, name in enumerate(names)}
    label = rows.column("label").combine_chunks().dictionary_encode()
    label = np.array([number[x] for x in label.dictionary.to_pylist()], np.int64)[label.indices.to_numpy()] if len(rows) else np.zeros(0, np.int64)
    return ContextModels(names, label, rows.column("key").to_numpy().view(np.uint64), rows.column("n").to_numpy())
