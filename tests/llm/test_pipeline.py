"""The corpus pipeline on small, empty and odd tables."""

from __future__ import annotations

import random
import tempfile

import pytest

import corpus_pipeline
from tabclass.sources.tables import read_table

SCHEMA = "doc_id long, text string, n_chars int, n_lines long, n_dropped string, label string, ids int"


@pytest.fixture(scope="module")
def made_up(spark):
    """A folder with made-up documents whose columns have names that the stages use."""
    rng = random.Random(6)
    words = ["".join(rng.choices("abcdefgh", k=rng.randint(3, 8))) for _ in range(500)]
    texts = ["\n".join(" ".join(rng.choices(words, k=12)) + "." for _ in range(8)) for _ in range(60)]
    texts += [texts[0], texts[1] + " end", None, "", "$$$ %%% " * 40, texts[2] + "\nThis line is in two texts.", texts[3][:200] + "\nThis line is in two texts.\nwrite to jo@mail.example.com"]
    texts += ["### $$$ &&& *** " * rng.randint(10, 30) for _ in range(30)]
    rows = [(i, t, len(t or ""), 77, "kept", "x", i) for i, t in enumerate(texts)]
    folder = tempfile.mkdtemp(prefix="pipeline-")
    spark.createDataFrame([*rows, rows[5]], SCHEMA).write.parquet(f"{folder}/documents.parquet")
    labels = [(i, int(i < 60)) for i in range(len(texts)) if i < 60 or i > 66]
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(f"{folder}/labels.parquet")
    return folder


def test_each_stage_keeps_columns_and_takes_effect(spark, made_up):
    docs, seen = read_table(spark, made_up, "documents"), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = corpus_pipeline.write_table(stage(spark, docs, made_up), f"{tempfile.mkdtemp(prefix='stage-')}/t")
        assert after.columns == docs.columns
        assert {(r.n_lines, r.n_dropped, r.label) for r in after.collect()} == {(77, "kept", "x")}
        docs, seen[name] = after, {r.doc_id: r.text for r in after.collect()}
    good, lines, near, last = seen.values()
    assert set(range(60)) <= set(good) and not set(good) & {62, 63, 64, *range(67, 97)}
    assert set(lines) == set(good) and lines[60] == "" and "two texts" in lines[65] and "two texts" not in lines[66]
    assert set(range(60)) <= set(near) and "jo@mail" in near[66] and "jo@mail" not in last[66]


def test_all_stages_pack_every_document_that_stays(spark, made_up):
    packed = corpus_pipeline.run(spark, made_up).collect()
    assert set(range(60)) <= {r.doc_id for r in packed} and all(r.offset + r.length <= 4096 for r in packed)


def test_empty_tables_give_no_sequences(spark, made_up):
    folder = tempfile.mkdtemp(prefix="pipeline-")
    for name in ("documents", "labels"):
        read_table(spark, made_up, name).limit(0).write.parquet(f"{folder}/{name}.parquet")
    assert corpus_pipeline.run(spark, folder).count() == 0
