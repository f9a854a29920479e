"""Texts of an Arrow batch as one flat byte array, for vectorised work.

Word boundaries, hashes and counts of all texts of a batch are computed with a
few array operations instead of a Python loop over words. Batches are cut so
that one piece holds a bounded number of text bytes (a longer text is a piece
of its own), which bounds a worker's memory.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 500_000

# Space, tab, line feed, vertical tab, form feed, carriage return.
SPACES = b" \t\n\x0b\x0c\r"
IS_SPACE = np.isin(np.arange(256), list(SPACES))
ASCII_LOWER = np.arange(256, dtype=np.uint8)
ASCII_LOWER[65:91] += 32

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_powers = np.ones(1, np.uint64)
_inverses = np.ones(1, np.uint64)


def pieces(batches: Iterable[pa.RecordBatch], column: str = "text", limit: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """The batches, cut so that ``column`` holds about ``limit`` bytes each."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(sizes.astype(np.int64))
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + limit, "right")))
            yield batch.slice(start, stop - start)
            start = stop


def flat(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(bytes of all texts, offsets of each text); a null text is empty."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    if data is None or at[-1] == at[0]:
        return np.zeros(0, np.uint8), np.zeros(len(at), np.int64)
    return np.frombuffer(data, np.uint8)[at[0] : at[-1]], at - at[0]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over a 64-bit number."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers_to(n: int) -> tuple[np.ndarray, np.ndarray]:
    global _powers, _inverses
    if len(_powers) < n:
        for name, base in (("_powers", _BASE), ("_inverses", _BASE_INVERSE)):
            factors = np.full(n + n // 4, base, np.uint64)
            factors[0] = 1
            globals()[name] = np.multiply.accumulate(factors)
    return _powers, _inverses


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span ``data[start:end]``; equal bytes give equal
    hashes wherever they stand."""
    powers, inverses = _powers_to(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers[: len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * inverses[starts] + (ends - starts).astype(np.uint64))


def words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(starts, ends, offsets into them by text) of the runs without white
    space; a word never crosses from one text into the next."""
    if not len(data):
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(len(offsets), np.int64)
    inside = ~IS_SPACE[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    starts, ends = inside.copy(), inside.copy()
    starts[1:] &= ~inside[:-1] | edge[1:-1]
    ends[:-1] &= ~inside[1:] | edge[1:-1]
    starts, ends = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def window_hashes(hashes: np.ndarray, by_text: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """(hashes of ``width`` consecutive words, offsets into them by text)."""
    count = np.maximum(np.diff(by_text) - width + 1, 0)
    offsets = np.concatenate([[0], np.cumsum(count)])
    total = np.zeros(max(len(hashes) - width + 1, 0), np.uint64)
    for k in range(width):
        total += mix(hashes[k : k + len(total)] + np.uint64(k + 1))
    first = np.repeat(by_text[:-1] - offsets[:-1], count) + np.arange(offsets[-1])
    return mix(total[first]), offsets


def char_starts(data: np.ndarray) -> np.ndarray:
    """True where a code point starts (UTF-8)."""
    return (data & 0xC0) != 0x80


def sums_by(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum of ``values`` between consecutive offsets; empty ranges give 0."""
    running = np.zeros(len(values) + 1, np.float64 if values.dtype.kind == "f" else np.int64)
    np.cumsum(values, out=running[1:])
    return running[offsets[1:]] - running[offsets[:-1]]


def lines(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(starts, ends, offsets into them by text) of the lines between line
    feeds; every text has at least one line, which may be empty."""
    feeds = np.flatnonzero(data == 10)
    feed_text = np.searchsorted(offsets, feeds, "right") - 1
    count = np.bincount(feed_text, minlength=len(offsets) - 1) + 1
    by_text = np.concatenate([[0], np.cumsum(count)])
    starts, ends = np.empty(by_text[-1], np.int64), np.empty(by_text[-1], np.int64)
    first = np.zeros(by_text[-1], bool)
    first[by_text[:-1]] = True
    starts[first], starts[~first] = offsets[:-1], feeds + 1
    last = np.zeros(by_text[-1], bool)
    last[by_text[1:] - 1] = True
    ends[last], ends[~last] = offsets[1:], feeds
    return starts, ends, by_text


def repeats_within(hashes: np.ndarray, text_of: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each item: (number of equal items in its text, True unless it is
    the first of them)."""
    keys = mix(hashes ^ mix(text_of.astype(np.uint64) + np.uint64(1)))
    order = np.argsort(keys, kind="stable")
    ranked = keys[order]
    new = np.ones(len(keys), bool)
    new[1:] = ranked[1:] != ranked[:-1]
    group = np.cumsum(new) - 1
    count, later = np.empty(len(keys), np.int64), np.empty(len(keys), bool)
    count[order] = np.bincount(group)[group] if len(keys) else 0
    later[order] = ~new
    return count, later
