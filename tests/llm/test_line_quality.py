"""The line model: exact probabilities, odd texts and accuracy on documents that it
did not see."""

from __future__ import annotations

from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tabclass.llm import textbytes as tb
from tabclass.llm.line_quality import WIDTH, fit_line_quality, good_lines, looks, score_by_lines
from tabclass.sources.tables import read_table

DOCS = "doc_id long, text string, label string, fold long"


def enumerated(fields: np.ndarray, bond: float) -> np.ndarray:
    """Each line's probability to be good, over all ways to label the lines."""
    total, good = 0.0, np.zeros(len(fields))
    for labels in product([-1, 1], repeat=len(fields)):
        labels = np.array(labels)
        weight = np.exp((fields * labels).sum() / 2 + bond / 2 * (labels[1:] * labels[:-1]).sum())
        total, good = total + weight, good + weight * (labels == 1)
    return good / total


def test_marginals_equal_an_enumeration_of_all_labellings():
    rng = np.random.default_rng(1)
    sizes = [1, 5, 1, 9, 2, 3]
    offsets = np.concatenate([[0], np.cumsum(sizes)])
    for bond in (0.0, 1.7, -0.8, 9.0):
        fields = rng.normal(0, 3, offsets[-1])
        want = np.concatenate([enumerated(fields[a:b], bond) for a, b in zip(offsets, offsets[1:])])
        assert np.allclose(good_lines(fields, offsets, bond), want, atol=1e-9)


def test_a_long_chain_keeps_its_scale():
    good = good_lines(np.where(np.arange(200_000) < 100_000, 3.0, -3.0), np.array([0, 200_000]), 4.0)
    assert np.isfinite(good).all() and good[:99_990].min() > 0.9 and good[100_010:].max() < 0.1


def test_looks_do_not_depend_on_the_texts_beside():
    texts = ["", "Ab 1!\nword word word\n\n##", None, "word", "x" * 30 + "\n", "\n\n", "éé éé"]
    weights = np.random.default_rng(2).normal(size=(WIDTH, 3))
    together, _, by_text = looks(*tb.flat(pa.array(texts, pa.string())), weights)
    for i, text in enumerate(texts):
        alone, _, _ = looks(*tb.flat(pa.array([text], pa.string())), weights)
        assert np.allclose(together[by_text[i] : by_text[i + 1]], alone)


@pytest.fixture(scope="module")
def fitted(spark, sf001):
    docs, labels = (read_table(spark, sf001, name) for name in ("documents", "labels"))
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    return docs, labels.where(held_out), fit_line_quality(docs.withColumn("label", F.lit("x")), labels.where(~held_out))


def test_documents_held_out_are_judged_right(fitted):
    docs, unseen, model = fitted
    rows = score_by_lines(docs, model).join(unseen, "doc_id").collect()
    right = [(r.score >= 0.3) == (r.quality == 1) for r in rows]
    assert len(rows) > 40 and sum(right) >= 0.97 * len(rows)


def test_bad_lines_are_found_within_a_document(fitted, spark):
    docs, unseen, model = fitted
    good = docs.join(unseen.where("quality = 1"), "doc_id").where("length(text) > 2000").first().text
    # Made-up junk after good text.
    junk = "\n".join(["BUY!! NOW!! CHEAP!! THE!! BEST!! $$$ %%% ###"] * (len(good) // 44))
    rows = score_by_lines(spark.createDataFrame([(1, good, "", 0), (2, f"{good}\n{junk}", "", 0), (3, junk, "", 0)], DOCS), model).orderBy("doc_id").collect()
    assert rows[0].good_share > 0.9 and 0.3 < rows[1].good_share < 0.7 and rows[2].good_share < 0.1


def test_odd_texts_have_scores(fitted, spark):
    _, _, model = fitted
    long_text = "A word and a line.\n" * 200_000
    docs = spark.createDataFrame([(1, None, "", 0), (2, "", "", 0), (2, "", "", 0), (None, "\n\n", "", 0), (4, long_text, "", 0), (5, "x" * 3_000_000, "", 0)], DOCS)
    rows = score_by_lines(docs, model).collect()
    assert len(rows) == 6 and all(0 <= r.score <= 1 and 0 <= r.good_share <= 1 for r in rows)
    assert sorted(r.n_lines for r in rows) == [1, 1, 1, 1, 3, 200_001]
    assert score_by_lines(docs.limit(0), model).count() == 0


def test_without_both_kinds_of_labels_there_is_no_model(spark):
    docs = spark.createDataFrame([(i, f"text {i}", "", 0) for i in range(20)], DOCS)
    labels = spark.createDataFrame([(i, 1) for i in range(20)], "doc_id long, quality int")
    assert fit_line_quality(docs, labels) is None and fit_line_quality(docs.limit(0), labels.limit(0)) is None
    assert {r.score for r in score_by_lines(docs, None).collect()} == {0.5}

