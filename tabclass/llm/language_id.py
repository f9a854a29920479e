"""The language of each document, by which language's byte model codes it in
the fewest bits."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabclass.llm import textbytes as tb
from tabclass.llm.context_models import ContextModels, fit_contexts
from tabclass.llm.samples import bounded_sample

FOLDS, HELD_OUT = 4, 2
SAMPLE_PER_LANGUAGE = 1_500
UNKNOWN = "und"


def fold(key: str = "doc_id") -> F.Column:
    return F.pmod(F.crc32(F.col(key).cast("string")), F.lit(FOLDS))


def fit_languages(docs: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE) -> ContextModels:
    """Models of the languages in ``lang``, each from at most ``per_language``
    documents outside the held-out fold."""
    docs = docs.select("doc_id", "lang", "text")
    known = docs.select("doc_id", "lang").where((fold() != HELD_OUT) & F.col("lang").isNotNull())
    languages = [r.lang for r in known.select("lang").distinct().collect()]
    chosen = known.limit(0)
    for language in languages:
        chosen = chosen.unionByName(bounded_sample(known.where(F.col("lang") == language), "doc_id", per_language))
    chosen = chosen.select("doc_id", F.col("lang").alias("label")).distinct()
    texts = docs.where("text IS NOT NULL").join(F.broadcast(chosen), (docs.lang == chosen.label) & (docs.doc_id == chosen.doc_id))
    return fit_contexts(texts.select("label", "text"))


def _has_letter(text: str | None) -> bool:
    return bool(text) and any(map(str.isalpha, text))


def predict_languages(docs: DataFrame, models: ContextModels) -> DataFrame:
    """doc_id, held_out, lang_pred, score for each row of ``docs``.

    The score is the language's share of the probability that all languages give
    to the text. Null texts and texts without a letter are ``und`` with score 0.
    A null doc_id is not held out. Only doc_id and text are read."""
    shared = docs.sparkSession.sparkContext.broadcast(models)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        models = shared.value
        names = np.array([*models.labels, UNKNOWN], object)
        for batch in tb.pieces(batches):
            data, offsets = tb.flat(batch.column("text"))
            if models.labels:
                bits = models.code_lengths(tb.ASCII_LOWER[data], offsets)
                best = bits.argmin(1)
                score = 1 / np.exp2(np.minimum(bits.min(1)[:, None] - bits, 0)).sum(1)
            else:
                best, score = np.zeros(batch.num_rows, int), np.zeros(batch.num_rows)
            lettered = np.array([_has_letter(t) for t in batch.column("text").to_pylist()]) & bool(models.labels)
            pred = names[np.where(lettered, best, len(models.labels))]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("held_out"), pa.array(pred, pa.string()), pa.array(np.where(lettered, score, 0.0))],
                ["doc_id", "held_out", "lang_pred", "score"],
            )

    held_out = F.coalesce(fold() == HELD_OUT, F.lit(False)).alias("held_out")
    return docs.select("doc_id", held_out, "text").mapInArrow(run, "doc_id long, held_out boolean, lang_pred string, score double")
