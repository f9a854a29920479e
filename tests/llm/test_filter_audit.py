"""The filter audit against a loop over documents, orders and steps."""

from __future__ import annotations

import random
from collections import Counter
from itertools import permutations

from tabclass.llm.filter_audit import AUDIT, audit_filters

DOCS = "doc_id long, source string, text string, kept string, n long"
LABELS = "doc_id long, quality int, toxic int, text string"


def plain_failures(docs):
    """The failed filters of each document, from their definitions."""
    smallest = {}
    for doc_id, _, text, *_ in docs:
        if doc_id is not None:
            smallest[text or ""] = min(doc_id, smallest.get(text or "", doc_id))
    for doc_id, _, text, *_ in docs:
        text = text or ""
        words = [w for w in text.replace("\n", " ").replace("\t", " ").split(" ") if w]
        first = smallest.get(text)
        yield "".join(
            name
            for name, fails in [
                ("A", len(words) < 200), ("B", 100 * len(set(words)) < 50 * len(words)),
                ("C", 100 * sum("A" <= c <= "Z" for c in text) > 2 * len(text)), ("D", any(c in text for c in "#$%&*|")),
                ("E", first is not None and (doc_id is None or doc_id > first)),
            ]
            if fails
        )


def plain_audit(docs, marks):
    failed, out, shapley = list(plain_failures(docs)), {}, Counter()
    parts = {d[1] or "" for d in docs}
    for order in map("".join, permutations("ABCDE")):
        for part in parts:
            left = [i for i, d in enumerate(docs) if (d[1] or "") == part]
            everyone = left
            for step, name in enumerate(order, 1):
                gone = [i for i in left if name in failed[i]]
                left = [i for i in left if name not in failed[i]]
                shapley[part, name] += len(gone)
                redundant = sum(name in failed[i] for i in everyone) - len(gone)
                alone = sum(failed[i] == name for i in everyone)
                lost = [sum(marks.get(docs[i][0], (0, 0))[k] == 1 for i in gone) for k in (0, 1)]
                out[part, order, step] = [len(left), len(gone), redundant, alone, *lost]
    return {key: (*row, shapley[key[0], key[1][key[2] - 1]]) for key, row in out.items()}


def test_audit_equals_a_loop_over_documents(spark):
    rng = random.Random(5)
    texts = [None, "", "one", "ONE TWO", "a b c", " ".join(f"w{i}" for i in range(250)), "\t\n".join(["same"] * 300), "é" * 49 + "A", "5 % off"]
    texts += [" ".join(rng.choices(["ab", "cd", "EF", "g|h", "ij"] + [f"x{i}" for i in range(200)], k=n)) for n in (150, 199, 200, 201, 500)]
    docs = [(i, rng.choice(["web", "books", None, ""]), rng.choice(texts), "other", 7) for i in range(120)]
    docs += [docs[3], docs[3], (None, "web", "one", None, None), (None, "web", "nowhere else", None, None)]
    marks = {i: (rng.choice([0, 1, None]), rng.choice([0, 1])) for i in range(0, 120, 2)}
    labels = spark.createDataFrame([(i, *m, "x") for i, m in marks.items()] + [(None, 1, 1, "x")], LABELS)
    found = audit_filters(spark.createDataFrame(docs, DOCS), labels)
    assert [f"{f.name} {f.dataType.simpleString()}" for f in found.schema] == AUDIT.replace("long", "bigint").split(", ")
    assert {(r.part, r.filter_order, r.step): tuple(r)[3:] for r in found.collect()} == plain_audit(docs, marks)


def test_no_documents_give_no_rows(spark):
    assert audit_filters(spark.createDataFrame([], DOCS), spark.createDataFrame([], LABELS)).count() == 0
    found = audit_filters(spark.createDataFrame([(1, "a", "text", "", 0)], DOCS), spark.createDataFrame([], LABELS))
    assert found.count() == 600 and found.where("good_lost + toxic_lost > 0").count() == 0


def test_a_very_long_text_is_judged_whole(spark):
    text = "word " * 600_000 + "#"
    row = audit_filters(spark.createDataFrame([(1, "a", text, "", 0)], DOCS), spark.createDataFrame([], LABELS)).where("filter_order = 'DBACE'").orderBy("step").collect()
    assert [r.removed for r in row] == [1, 0, 0, 0, 0] and row[1].redundant == 1
