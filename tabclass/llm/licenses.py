"""Licences named or quoted in documents, recognised by their sentences.

Texts are cut where sentences or lines end, and the normalised pieces, alone or
joined with those after them, are looked up among known licence sentences. So it
does not matter how a text is wrapped or commented out. Some sentences have a gap
for the name of a holder. A licence is a rule: known sentences that follow each
other in a given order, with any other text between them. Longer rules are tried
first, and a sentence serves one rule only, so a text under three clauses is not
also reported under two.

Sentences that only name a licence count too: its title, "licensed under the ..."
within any sentence, and SPDX lines.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from tabclass.llm import textbytes as tb

# Known sentences by identifier, in lower case with single spaces for all other signs;
# GAP stands for the name of a person or organisation.
GAP = "*"
SENTENCES = {
    "apache-2-short": "licensed under the apache license version 2 0",
    "apache-2-header": "licensed under the apache license version 2 0 the license",
    "apache-2-comply": "you may not use this file except in compliance with the license",
    "mit-short": "released under the mit license",
    "mit-licensed": "licensed under the mit license",
    "mit-grant": "permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
    "documentation files the software to deal in the software without restriction including without limitation the rights to "
    "use copy modify merge publish distribute sublicense and or sell copies of the software and to permit persons to whom the "
    "software is furnished to do so subject to the following conditions",
    "mit-notice": "the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software",
    "isc-grant": "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby "
    "granted provided that the above copyright notice and this permission notice appear in all copies",
    "bsd-conditions": "redistribution and use in source and binary forms with or without modification are permitted provided "
    "that the following conditions are met",
    "bsd-source": "redistributions of source code must retain the above copyright notice this list of conditions and the following disclaimer",
    "bsd-binary": "redistributions in binary form must reproduce the above copyright notice this list of conditions and the "
    "following disclaimer in the documentation and or other materials provided with the distribution",
    "bsd-endorse": "neither the name of * nor the names of its contributors may be used to endorse or "
    "promote products derived from this software without specific prior written permission",
    "bsd-endorse-author": "the name of * may not be used to endorse or promote products derived from this software without "
    "specific prior written permission",
    "gpl-3-short": "this work is licensed under the gnu general public license version 3",
    "lgpl-3-title": "gnu lesser general public license version 3 29 june 2007",
    "mpl-2-form": "this source code form is subject to the terms of the mozilla public license v 2 0",
    "cc0-title": "cc0 1 0 universal",
    "cc0-code": "creative commons legal code cc0 1 0 universal",
    "cc0-short": "licensed under cc0 1 0",
    "cc0-dedicated": "to the extent possible under law the author s have dedicated all copyright and related and neighboring rights "
    "to this software to the public domain worldwide",
    "cc-by-4": "licensed under cc by 4 0",
    "cc-by-sa-4": "licensed under cc by sa 4 0",
    "cc-by-nc-4": "licensed under cc by nc 4 0",
    "cc-by-4-long": "this work is licensed under a creative commons attribution 4 0 international license",
    "cc-by-sa-4-long": "this work is licensed under a creative commons attribution sharealike 4 0 international license",
    "cc-by-nc-4-long": "this work is licensed under a creative commons attribution noncommercial 4 0 international license",
    "reserved": "all rights reserved",
}

# GNU licences: identifier, licence, word before "general" in its name, and version.
GNU = [
    ("gpl-2", "GPL-2.0", "", "2"),
    ("gpl-3", "GPL-3.0", "", "3"),
    ("lgpl-2", "LGPL-2.0", "library ", "2"),
    ("lgpl-2-1", "LGPL-2.1", "lesser ", "2 1"),
    ("lgpl-3", "LGPL-3.0", "lesser ", "3"),
    ("agpl-3", "AGPL-3.0", "affero ", "3"),
]

# Licence and the sentences that make it, in order.
RULES = [
    ("BSD-3-Clause", ("bsd-conditions", "bsd-source", "bsd-binary", "bsd-endorse")),
    ("BSD-3-Clause", ("bsd-conditions", "bsd-source", "bsd-binary", "bsd-endorse-author")),
    ("BSD-2-Clause", ("bsd-conditions", "bsd-source", "bsd-binary")),
    ("MIT", ("mit-grant", "mit-notice")),
    ("Apache-2.0", ("apache-2-header", "apache-2-comply")),
    ("Apache-2.0", ("apache-2-header",)),
    ("Apache-2.0", ("apache-2-short",)),
    ("MIT", ("mit-short",)),
    ("MIT", ("mit-licensed",)),
    ("ISC", ("isc-grant",)),
    ("GPL-3.0-only", ("gpl-3-short",)),
    *((f"{licence}-or-later", (f"{name}-header",)) for name, licence, _, _ in GNU),
    *((f"{licence}-only", (f"{name}-only",)) for name, licence, _, _ in GNU),
    ("LGPL-3.0-only", ("lgpl-3-title",)),
    ("MPL-2.0", ("mpl-2-form",)),
    ("CC0-1.0", ("cc0-title",)),
    ("CC0-1.0", ("cc0-code",)),
    ("CC0-1.0", ("cc0-short",)),
    ("CC0-1.0", ("cc0-dedicated",)),
    ("CC-BY-4.0", ("cc-by-4",)),
    ("CC-BY-4.0", ("cc-by-4-long",)),
    ("CC-BY-SA-4.0", ("cc-by-sa-4",)),
    ("CC-BY-SA-4.0", ("cc-by-sa-4-long",)),
    ("CC-BY-NC-4.0", ("cc-by-nc-4",)),
    ("CC-BY-NC-4.0", ("cc-by-nc-4-long",)),
    ("all rights reserved", ("reserved",)),
]

# Licences by the names that texts call them, without the word "license" at the end.
NAMES = {
    "mit": "MIT",
    "expat": "MIT",
    "isc": "ISC",
    "apache license version 2 0": "Apache-2.0",
    "apache license v2 0": "Apache-2.0",
    "apache license 2 0": "Apache-2.0",
    "apache version 2 0": "Apache-2.0",
    "apache 2 0": "Apache-2.0",
    "apache 2": "Apache-2.0",
    "bsd 2 clause": "BSD-2-Clause",
    "2 clause bsd": "BSD-2-Clause",
    "simplified bsd": "BSD-2-Clause",
    "bsd 3 clause": "BSD-3-Clause",
    "3 clause bsd": "BSD-3-Clause",
    "new bsd": "BSD-3-Clause",
    "modified bsd": "BSD-3-Clause",
    "mozilla public license version 2 0": "MPL-2.0",
    "mozilla public license v 2 0": "MPL-2.0",
    "mozilla public license 2 0": "MPL-2.0",
    "mpl 2 0": "MPL-2.0",
    "cc0 1 0": "CC0-1.0",
    "cc0": "CC0-1.0",
    "cc by 4 0": "CC-BY-4.0",
    "cc by sa 4 0": "CC-BY-SA-4.0",
    "cc by nc 4 0": "CC-BY-NC-4.0",
    "creative commons attribution 4 0": "CC-BY-4.0",
    "creative commons attribution sharealike 4 0": "CC-BY-SA-4.0",
    "creative commons attribution noncommercial 4 0": "CC-BY-NC-4.0",
    "boost software license version 1 0": "BSL-1.0",
    "boost software license 1 0": "BSL-1.0",
    "eclipse public license version 2 0": "EPL-2.0",
    "eclipse public license v 2 0": "EPL-2.0",
    "eclipse public license 2 0": "EPL-2.0",
}
GNU_SHORT = {"": "gpl", "library ": "lgpl", "lesser ": "lgpl", "affero ": "agpl"}
# Dates in the titles of licence texts.
TITLE_DATES = {
    "apache license version 2 0": "january 2004",
    "boost software license version 1 0": "august 17th 2003",
    "gnu general public license version 2": "june 1991",
    "gnu general public license version 3": "29 june 2007",
    "gnu lesser general public license version 2 1": "february 1999",
    "gnu affero general public license version 3": "19 november 2007",
}
NAMED = "named "

# Every known sentence has one of these; texts without any are not cut up.
MARKERS = re.compile(
    r"licen[sc]e|(?:released|distributed|available|published|provided|covered)[^a-z0-9]+(?:under|by)|name[^a-z0-9]+of|permission|redistribution|all[^a-z0-9]+rights|public[^a-z0-9]+domain|cc0",
    re.IGNORECASE,
)


def _gnu_sentences() -> Iterator[tuple[str, str]]:
    """(sentence, identifier) of the notices that put a program under a GNU licence.
    They name the program first, which most texts set off by a sign."""
    for name, _, kind, version in GNU:
        for subject in ("", "this program is free software ", "this library is free software "):
            terms = f"{subject}you can redistribute it and or modify it under the terms of the gnu {kind}general public license "
            published = "as published by the free software foundation"
            yield f"{terms}{published} either version {version} of the license or at your option any later version", f"{name}-header"
            for only in (f"{published} version {version}", f"{published} version {version} of the license", f"version {version} {published}"):
                yield terms + only, f"{name}-only"


def _gnu_names() -> Iterator[tuple[str, str]]:
    """(name, licence) for the GNU licences, without what follows the version."""
    for _, licence, kind, version in GNU:
        short = GNU_SHORT[kind]
        for name in (f"gnu {kind}general public license", f"{kind}general public license", f"gnu {short}", short):
            for number in (version, f"{version} 0"):
                for sign in (" version ", " v", " v ", " ", "v"):
                    yield f"{name}{sign}{number}", licence


_GNU_NAMES = dict(_gnu_names())


def _titles() -> Iterator[tuple[str, str]]:
    """(sentence, identifier) of the lines that stand over licence texts or say
    which licence holds."""
    for name, licence in (NAMES | {name: f"{licence}-only" for name, licence in _GNU_NAMES.items()}).items():
        full = name if "license" in name else f"{name} license"
        for title in (full, f"the {full}", f"license {name}", f"license {full}", f"{full} {TITLE_DATES.get(name, '')}".strip()):
            yield title, NAMED + licence
    yield "the mit license mit", f"{NAMED}MIT"


_IDS = dict(_titles()) | {sentence: name for name, sentence in SENTENCES.items()} | dict(_gnu_sentences())
# Known sentences by their first two words.
_BY_START: dict[str, list[str]] = {}
for _sentence in _IDS:
    _BY_START.setdefault(" ".join(_sentence.split()[:2]), []).append(_sentence)
# A sentence ends at its sign before white space or quotes, or with its line, and starts there or after a list letter.
_EDGES = re.compile(r"[.!?;:]+(?=[\s\"')\]]|$)|\n(?:[^a-z0-9\n]{0,40}(?:\d{1,2}|[a-z])\))?", re.IGNORECASE)
_OTHER = re.compile(r"[^a-z0-9]+")
_STARTS = re.compile(rf"[^a-z0-9]{{0,80}}+({'|'.join(words.replace(' ', '[^a-z0-9]+') for words in _BY_START)})(?![a-z0-9])", re.IGNORECASE)


_SPDX = re.compile(r"SPDX-License-Identifier:[ \t]*([^\n]{1,200})")
_SPDX_NAME = re.compile(r"(WITH +)?([A-Za-z0-9][A-Za-z0-9.-]*\+?)")
_SPDX_OLD = re.compile(r"(A?GPL|LGPL)-\d\.\d")
_BETWEEN = r"[^a-z0-9]{1,60}+"


def _any_name(names: Iterable[str]) -> str:
    return "|".join(_BETWEEN.join(name.split()) for name in sorted(names, key=len, reverse=True))


# "Licensed under the terms of the ..." and the like, within any sentence.
_MENTION = re.compile(
    rf"(?<![a-z0-9])(?:licen[sc]ed|released|distributed|available|published|provided|covered){_BETWEEN}(?:under|by){_BETWEEN}"
    rf"(?:(?:the|a|an|terms|conditions|and|of){_BETWEEN}){{0,7}}({_any_name(NAMES | _GNU_NAMES)})(?![a-z0-9]|\.\d)"
    rf"({_BETWEEN}or{_BETWEEN}(?:at{_BETWEEN}your{_BETWEEN}option{_BETWEEN})?(?:any{_BETWEEN})?(?:later|newer))?",
    re.IGNORECASE,
)
LONGEST_NAME = 120


def _normal(text: str) -> str:
    return _OTHER.sub(" ", text.lower()).strip()


def _begins(sentence: str, words: str) -> bool:
    """Whether ``words`` are the start of ``sentence``, or all of it. A gap holds
    up to LONGEST_NAME characters."""
    head, gap, tail = sentence.partition(GAP)
    if not gap or len(words) <= len(head):
        return head.startswith(words)
    if not words.startswith(head):
        return False
    after = " ".join(tail.split()[:2])
    at = words.find(f" {after} ", len(head))
    return len(words) - len(head) <= LONGEST_NAME if at < 0 else at - len(head) <= LONGEST_NAME and tail.startswith(words[at:])


def _identifier(known: list[str], words: str) -> str | None:
    """The sentence that ``words`` are, if any."""
    if words in _IDS:
        return _IDS[words]
    return next((_IDS[s] for s in known if GAP in s and words.endswith(s.partition(GAP)[2]) and _begins(s, words)), None)


def _named_licences(text: str) -> Iterator[tuple[int, int, str]]:
    """(start, end, identifier) of each licence that SPDX lines and other
    sentences name."""
    for line in _SPDX.finditer(text):
        for exception, name in _SPDX_NAME.findall(line[1]):
            if exception or name in ("AND", "OR"):
                continue
            if _SPDX_OLD.fullmatch(name.rstrip("+")):
                name = f"{name.rstrip('+')}-{'or-later' if name.endswith('+') else 'only'}"
            yield *line.span(), NAMED + name
    for mention in _MENTION.finditer(text):
        name = _normal(mention[1])
        yield *mention.span(), NAMED + (NAMES.get(name) or f"{_GNU_NAMES[name]}-{'or-later' if mention[2] else 'only'}")


def known_sentences(text: str) -> list[tuple[int, str]]:
    """(place, identifier) of the known sentences in order. A sentence may run
    over several lines, which may start with comment signs, or be a line of its own."""
    if not MARKERS.search(text):
        return []
    found: list[tuple[int, int, str]] = []
    edges = sorted({0, len(text)}.union(*(m.span() for m in _EDGES.finditer(text))))
    done = 0
    for i, edge in enumerate(edges):
        start = _STARTS.match(text, edge)
        if not start or start.start(1) < done:
            continue
        place, name = start.start(1), None
        known = _BY_START[_normal(start[1])]
        for k in range(i + 1, len(edges)):
            words = _normal(text[place : edges[k]])
            if not any(_begins(sentence, words) for sentence in known):
                break
            if whole := _identifier(known, words):
                name, done = whole, edges[k]
        if name:
            found.append((place, done, name))
    named = [n for n in _named_licences(text) if not any(n[0] < end and start < n[1] for start, end, _ in found)]
    return [(start, name) for start, _, name in sorted(found + named, key=lambda f: f[0])]


def match_rules(names: list[str]) -> list[tuple[int, str]]:
    """(index of its first sentence, licence) for every rule that ``names``
    follow, in order of appearance."""
    free, out = [True] * len(names), [(i, name.removeprefix(NAMED)) for i, name in enumerate(names) if name.startswith(NAMED)]
    for licence, sentences in sorted(RULES, key=lambda r: -len(r[1])):
        while True:
            taken = []
            for i, name in enumerate(names):
                if len(taken) < len(sentences) and free[i] and name == sentences[len(taken)]:
                    taken.append(i)
            if len(taken) < len(sentences):
                break
            for i in taken:
                free[i] = False
            out.append((taken[0], licence))
    return sorted(out)


def scan_licenses(docs: DataFrame) -> DataFrame:
    """(doc_id, licenses, sentences, places) for each row of ``docs``: the licences
    found, each once and in order, and the known sentences with the places where
    they start. All are empty for null and empty texts and where nothing is
    found. Only doc_id and text are read."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in tb.pieces(batches):
            found = [known_sentences(t or "") for t in batch.column("text").to_pylist()]
            licences = [list(dict.fromkeys(name for _, name in match_rules([s for _, s in f]))) for f in found]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"), pa.array(licences, pa.list_(pa.string())),
                    pa.array([[s for _, s in f] for f in found], pa.list_(pa.string())), pa.array([[p for p, _ in f] for f in found], pa.list_(pa.int64())),
                ],
                ["doc_id", "licenses", "sentences", "places"],
            )

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, licenses array<string>, sentences array<string>, places array<long>")
