"""Corpus jobs over a data folder: each takes (spark, base_dir) and returns a
table with one or more rows for each row of ``documents``, ``embeddings`` or
``pages``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabclass.llm.filter_audit import audit_filters
from tabclass.llm.language_id import fit_languages, predict_languages
from tabclass.llm.licenses import scan_licenses
from tabclass.llm.line_dedup import dedup_lines
from tabclass.llm.line_quality import fit_line_quality, score_by_lines
from tabclass.llm.near_dup import near_duplicates
from tabclass.llm.packing import place_pieces, tokenize_pieces
from tabclass.llm.pieces import encode_documents
from tabclass.llm.pseudonyms import replace_personal_values
from tabclass.llm.quality import fit_quality, judge_quality
from tabclass.llm.spelling import group_spellings
from tabclass.llm.top_k import nearest_vectors
from tabclass.llm.url_filter import apply_rules, fit_addresses, judge_addresses
from tabclass.sources.tables import read_table

# Anyone who may undo or link pseudonyms must know this; give your own.
EXAMPLE_SECRET = "change-me"


def tokenizer_path(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def personal_values(spark: SparkSession, base_dir: str, secret: str = EXAMPLE_SECRET) -> DataFrame:
    """doc_id and the text with pseudonyms in place of personal values."""
    return replace_personal_values(read_table(spark, base_dir, "documents").select("doc_id", "text"), secret)


def near_duplicate_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """The group of near-copies that each document belongs to."""
    return near_duplicates(read_table(spark, base_dir, "documents"))


def packed_sequences(spark: SparkSession, base_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """Where each piece of each document lies in the training sequences; a check
    sum stands for its token ids."""
    pieces = tokenize_pieces(read_table(spark, base_dir, "documents"), tokenizer_file or tokenizer_path("word_bpe_49k.json"))
    return place_pieces(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "part", "nth"))


def shared_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines that each document loses because an earlier one has them, and a
    digest of the text that stays."""
    kept = dedup_lines(read_table(spark, base_dir, "documents").select("doc_id", "text"))
    digest = F.sha2(F.coalesce("text", F.lit("")), 256)
    return kept.select("doc_id", "n_lines", "n_dropped", digest.alias("kept_sha256"))


def quality_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Measures and verdict for each document, by a model of its labelled ones."""
    docs = read_table(spark, base_dir, "documents")
    return judge_quality(docs, fit_quality(docs, read_table(spark, base_dir, "labels")))


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The predicted language of each document, learned from labelled ones."""
    docs = read_table(spark, base_dir, "documents")
    return predict_languages(docs, fit_languages(docs))


def nearest_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five nearest other vectors of every fiftieth embedding."""
    return nearest_vectors(read_table(spark, base_dir, "embeddings"))


def page_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether each page's address is allowed or blocked, and by which rule."""
    judged = apply_rules(read_table(spark, base_dir, "pages"))
    return judge_addresses(judged, fit_addresses(judged))


def encoded_documents(spark: SparkSession, base_dir: str, model_file: str | None = None) -> DataFrame:
    """Token ids of each document, and whether they decode to its text."""
    return encode_documents(read_table(spark, base_dir, "documents"), model_file or tokenizer_path("piece_bpe_32k.model"))


def document_licenses(spark: SparkSession, base_dir: str) -> DataFrame:
    """Licences that each document names or quotes."""
    return scan_licenses(read_table(spark, base_dir, "documents"))


def filter_interactions(spark: SparkSession, base_dir: str) -> DataFrame:
    """What each of five filters removes from each source in every order of them."""
    return audit_filters(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "labels"))


def spelling_forms(spark: SparkSession, base_dir: str) -> DataFrame:
    """The usual form of each frequent word that may be a variant of another."""
    return group_spellings(read_table(spark, base_dir, "documents"))


def line_quality_scores(spark: SparkSession, base_dir: str, min_score: float = 0.3) -> DataFrame:
    """The quality of each document by its lines, learned from labelled documents.
    A fifth of the documents, chosen by their keys, is held out to measure it."""
    docs, labels = read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    scored = score_by_lines(docs, fit_line_quality(docs, labels.where(~held_out)))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= min_score).cast("int").alias("predicted"), "n_lines", "good_share")
