"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, docs, base_dir) and returns a table; ``run`` writes each
result to the shared folder and reads it back as the next stage's input, so a
lost executor costs one stage's tasks at most. All stages but the last return the
columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabclass.llm.jobs import EXAMPLE_SECRET, tokenizer_path
from tabclass.llm.line_dedup import dedup_lines
from tabclass.llm.near_dup import keep_one_of_each_group
from tabclass.llm.packing import place_pieces, tokenize_pieces
from tabclass.llm.pseudonyms import replace_personal_values
from tabclass.llm.quality import fit_quality, keep_good
from tabclass.runtime import run_dir, write_table
from tabclass.sources.tables import read_table


def _as_documents(changed: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of ``docs``, with the length that the text has now."""
    if "n_chars" in docs.columns:
        changed = changed.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return changed.select(*docs.columns)


def quality_rules(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that pass the fixed rules and that the model of labelled ones finds good.
    Repeated rows are judged one by one; null and empty texts go."""
    return keep_good(docs, fit_quality(docs, read_table(spark, base_dir, "labels")))


def line_dedup(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Texts without the lines that an earlier document has too. No document goes; of one
    that loses all lines an empty text stays, and null texts stay null."""
    return _as_documents(dedup_lines(docs, counted=False), docs)


def near_dedup(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """One document of each group of near-copies, that with the smallest doc_id. Null and
    empty texts are no copies of each other and stay; rows that repeat a doc_id stay or go
    together."""
    return keep_one_of_each_group(docs)


def pseudonyms(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Texts with pseudonyms in place of personal values. No document goes."""
    return _as_documents(replace_personal_values(docs, EXAMPLE_SECRET), docs)


def packing(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """doc_id, piece, start, length, ids (little-endian 32-bit numbers),
    sequence_id and offset of each piece."""
    return place_pieces(tokenize_pieces(docs, tokenizer_path("word_bpe_49k.json")))


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", line_dedup),
    ("near-duplicate removal", near_dedup),
    ("pseudonyms", pseudonyms),
    ("packing", packing),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` and return the last one's table."""
    folder, docs = run_dir(spark, "corpus_pipeline"), read_table(spark, base_dir, "documents")
    for i, (_, stage) in enumerate(STAGES):
        docs = write_table(stage(spark, docs, base_dir), f"{folder}/stage-{i}")
    return docs
