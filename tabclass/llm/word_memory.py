"""What a worker process remembers about words, in bounded memory."""

from __future__ import annotations

GENERATION = 200_000


class WordMemory:
    """Words and their ids in two generations. When the younger is full it
    becomes the older, and words that come up again move back; so frequent words
    stay and rare ones are forgotten."""

    def __init__(self, limit: int = GENERATION) -> None:
        self.limit = limit
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def start_batch(self) -> None:
        """Words that are known from here on stay so until the next call."""
        if len(self.known) > self.limit:
            self.older, self.known = self.known, {}

    def missing(self, words: set[str]) -> list[str]:
        """Those of ``words`` that neither generation knows."""
        # difference() looks words up in the dictionary; subtracting its keys would walk all of them.
        absent = words.difference(self.known)
        back = {w for w in absent if w in self.older}
        self.known.update((w, self.older[w]) for w in back)
        return list(absent - back)
