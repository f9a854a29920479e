"""Spelling variants against a comparison of all pairs of words."""

from __future__ import annotations

import random
import re
from collections import Counter
from zlib import crc32

from tabclass.llm import spelling

DOCS = "doc_id long, text string, word string, n long"


def one_letter_apart(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def plain_groups(docs):
    count = Counter()
    for doc_id, text, *_ in docs:
        text = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for word in re.findall("[a-zÀ-ÿ]+", text):
            h = crc32(f"{'' if doc_id is None else doc_id}:{word}".encode())
            if h % 199 == 0:
                word = word[: h % len(word)] + word[h % len(word) + 1 :]
            count[word] += 1
    count = {w: n for w, n in count.items() if len(w) >= 6 and n >= 5}
    near = {w: [v for v in count if one_letter_apart(w, v)] for w in count}
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda v: (-count[v], v), default=None)
        form[word] = best if best and count[best] >= 5 * count[word] else None

    def root(word):
        return root(form[word]) if form[word] else word

    return {w: (form[w], root(w), n, len(near[w]), count.get(form[w])) for w, n in count.items()}


def found_groups(docs):
    rows = spelling.group_spellings(docs).collect()
    assert len({r.word for r in rows}) == len(rows)
    return {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in rows}


def test_groups_equal_a_comparison_of_all_pairs(spark):
    rng = random.Random(3)
    stems = ["lettter", "letters", "aaaaaaa", "abababa", "éténder", "größere", "Mistake"]

    def vary(word):
        for _ in range(rng.choice([0, 1, 1, 2])):
            i = rng.randrange(len(word))
            word = rng.choice([word[:i] + word[i + 1 :], word[:i] + rng.choice("abeté") + word[i:], word[:i] + rng.choice("abeté") + word[i + 1 :]])
        return word

    words = [vary(rng.choice(stems)) for _ in range(400)]
    weights = [rng.choice([1, 5, 30, 200]) for _ in words]
    docs = [(i, rng.choice([" ", ", ", "-", "1", "Ā"]).join(rng.choices(words, weights, k=120)), "x", 1) for i in range(300)]
    docs += [docs[0], (None, docs[1][1], None, None), (400, None, None, None), (401, "", None, None), (402, "LETTERS " * 30_000, None, None)]
    want = plain_groups(docs)
    assert sum(form is not None for form, *_ in want.values()) > 20 and len({root for _, root, *_ in want.values()}) > 5
    assert found_groups(spark.createDataFrame(docs, DOCS).repartition(5)) == want


def test_forms_are_followed_to_the_last(spark):
    docs = [(i, " ".join(["abcdefgh"] * n1 + ["abcdefgx"] * n2 + ["abcdefyx"] * n3), "", 0) for i, (n1, n2, n3) in enumerate([(130, 26, 5)])]
    found = found_groups(spark.createDataFrame(docs, DOCS))
    assert found == plain_groups(docs) and found["abcdefyx"][1] == "abcdefgh"


def test_no_frequent_words_give_no_rows(spark):
    assert found_groups(spark.createDataFrame([], DOCS)) == {}
    assert found_groups(spark.createDataFrame([(1, "seldom words only", "", 0)], DOCS)) == {}


def test_trie_nodes_are_the_same_for_equal_beginnings_only():
    words = sorted({"".join(random.Random(i).choices("ab", k=i % 6)) for i in range(60)} - {""})
    for cut in range(1, len(words)):
        starts = [words[0], words[cut]]
        first, second = spelling.trie_paths(starts, [0], 1)
        paths = list(spelling.trie_paths(words[:cut], first, 1000, words[cut], second)) + list(spelling.trie_paths(words[cut:], second, 2000))
        nodes = {(word[:i], node) for word, path in zip(words, paths) for i, node in enumerate(path)}
        assert len(nodes) == len({n for _, n in nodes}) == len({p for p, _ in nodes})
