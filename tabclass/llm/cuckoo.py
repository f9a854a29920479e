"""A cuckoo filter over 64-bit hashes: set membership with deletions.

It never denies a hash that it holds and confirms a foreign one about once in
8,000 times, so an exact table is asked only about hashes that it confirms.
Hashes are inserted many at a time.
"""

from __future__ import annotations

import numpy as np

SLOTS = 4
MAX_LOAD = 0.85
MAX_ROUNDS = 500


class CuckooFilter:
    """``slots`` holds fingerprints (0: free) in buckets of four. Fingerprints
    that find no place stay in ``stash`` with their bucket."""

    def __init__(self, slots: np.ndarray, stash: np.ndarray) -> None:
        self.slots, self.stash = slots, stash

    @classmethod
    def sized_for(cls, items: int) -> CuckooFilter:
        buckets = 1 << max(4, int(np.ceil(np.log2(max(items, 1) / (SLOTS * MAX_LOAD)))))
        return cls(np.zeros((buckets, SLOTS), np.uint16), np.zeros((0, 2), np.int64))

    @classmethod
    def from_bytes(cls, blob: bytes) -> CuckooFilter:
        stashed = int.from_bytes(blob[:8], "little")
        stash = np.frombuffer(blob, np.int64, 2 * stashed, 8).reshape(-1, 2)
        slots = np.frombuffer(blob, np.uint16, offset=8 + 16 * stashed).reshape(-1, SLOTS)
        return cls(slots.copy(), stash.copy())

    def to_bytes(self) -> bytes:
        return len(self.stash).to_bytes(8, "little") + self.stash.tobytes() + self.slots.tobytes()

    def room(self) -> int:
        """How many more items fit at the highest load."""
        return int(MAX_LOAD * self.slots.size) - int(np.count_nonzero(self.slots)) - len(self.stash)

    def _places(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        prints = (hashes & np.uint64(0xFFFF)).astype(np.int64)
        prints[prints == 0] = 1
        return prints, (hashes >> np.uint64(16)).astype(np.int64) & (len(self.slots) - 1)

    def _other(self, bucket: np.ndarray, prints: np.ndarray) -> np.ndarray:
        return bucket ^ ((prints * 0x5BD1E995) >> 7 & (len(self.slots) - 1))

    def contains(self, hashes: np.ndarray) -> np.ndarray:
        prints, first = self._places(hashes)
        second = self._other(first, prints)
        found = (self.slots[first] == prints[:, None]).any(1) | (self.slots[second] == prints[:, None]).any(1)
        for bucket, kept in self.stash:
            found |= (prints == kept) & ((first == bucket) | (second == bucket))
        return found

    def insert(self, hashes: np.ndarray) -> None:
        """Fill free slots of each item's bucket, then of its other bucket;
        items still without one push out an item, which moves on likewise."""
        prints, bucket = self._places(hashes)
        rng = np.random.default_rng(len(hashes))
        for turn in range(MAX_ROUNDS):
            order = np.argsort(bucket, kind="stable")
            prints, bucket = prints[order], bucket[order]
            start = np.flatnonzero(np.r_[True, bucket[1:] != bucket[:-1]]) if len(bucket) else np.zeros(0, np.int64)
            rank = np.arange(len(bucket)) - np.repeat(start, np.diff(np.r_[start, len(bucket)]))
            taken = self.slots[bucket] != 0
            fits = rank < SLOTS - taken.sum(1)
            slot = np.argsort(taken[fits], axis=1, kind="stable")[np.arange(fits.sum()), rank[fits]]
            self.slots[bucket[fits], slot] = prints[fits]
            prints, bucket, rank = prints[~fits], bucket[~fits], rank[~fits]
            if not len(prints):
                return
            if turn:
                _, pusher = np.unique(bucket, return_index=True)
                slot = rng.integers(0, SLOTS, len(pusher))
                out = self.slots[bucket[pusher], slot].astype(np.int64)
                self.slots[bucket[pusher], slot] = prints[pusher]
                prints[pusher] = out
            bucket = self._other(bucket, prints)
        self.stash = np.concatenate([self.stash, np.stack([bucket, prints], 1)])

    def remove(self, hashes: np.ndarray) -> None:
        """Take out one fingerprint for each hash; all must have been inserted."""
        prints, first = self._places(hashes)
        for value, a, b in zip(prints, first, self._other(first, prints)):
            for bucket in (a, b):
                at = np.flatnonzero(self.slots[bucket] == value)
                if len(at):
                    self.slots[bucket, at[0]] = 0
                    break
            else:
                at = np.flatnonzero((self.stash[:, 1] == value) & ((self.stash[:, 0] == a) | (self.stash[:, 0] == b)))
                self.stash = np.delete(self.stash, at[:1], 0)
