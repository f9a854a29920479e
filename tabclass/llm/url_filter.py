"""Which web pages to fetch or keep, judged by their addresses alone.

Rules on hosts and paths decide first. Addresses that no rule covers are judged
by two byte models, one of accepted and one of rejected addresses, learned from
those that rules do cover: the difference of the two code lengths for each byte
is held against a threshold that separates held-out addresses best.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabclass.llm import textbytes as tb
from tabclass.llm.context_models import ContextModels, fit_contexts
from tabclass.llm.samples import bounded_sample

ALLOW, BLOCK = "allow", "block"
RULES = (
    ("org/", ALLOW),
    ("example.org/es/", BLOCK),
    ("example.org/en/1", BLOCK),
    ("com/fr/", ALLOW),
    ("com/de/", BLOCK),
)
SAMPLE_ROWS = 40_000
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class AddressModel:
    contexts: ContextModels
    threshold: float


def split_address(url: Column) -> tuple[Column, Column]:
    """Host in lower case and path; both empty without ``://``."""
    rest = F.when(F.instr(url, "://") > 0, F.substring(url, F.instr(url, "://") + 3, F.length(url)))
    address = F.coalesce(F.regexp_extract(rest, r"^[^?#]*", 0), F.lit(""))
    host = F.regexp_extract(address, r"^[^/]*", 0)
    return F.translate(host, _UPPER, _LOWER), F.substring(address, F.length(host) + 1, F.length(address))


def apply_rules(pages: DataFrame, rules: tuple[tuple[str, str], ...] = RULES) -> DataFrame:
    """page_id, host, path, and rule and verdict where a rule fits. A rule is a
    host, which stands for its subdomains too, and the start of a path; of
    several, the longest holds."""
    host, path = split_address(F.col("url"))
    judged = pages.select("page_id", host.alias("host"), path.alias("path"))
    rule = verdict = F.lit(None).cast("string")
    for text, decision in sorted(rules, key=lambda r: len(r[0])):
        name, slash, start = text.partition("/")
        fits = F.concat(F.lit("."), "host").endswith(f".{name}") & F.col("path").startswith(slash + start)
        rule, verdict = F.when(fits, text).otherwise(rule), F.when(fits, decision).otherwise(verdict)
    return judged.withColumns({"rule": rule, "verdict": verdict})


def _margins(batches: Iterator[pa.RecordBatch], contexts: ContextModels) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Bits for each byte by which the model of accepted addresses is better."""
    for batch in tb.pieces(batches):
        data, offsets = tb.flat(batch.column("text"))
        bits = contexts.code_lengths(tb.ASCII_LOWER[data], offsets)
        margin = bits[:, contexts.labels.index(BLOCK)] - bits[:, contexts.labels.index(ALLOW)]
        yield batch, margin / np.maximum(np.diff(offsets), 1)


def fit_addresses(judged: DataFrame, sample_rows: int = SAMPLE_ROWS) -> AddressModel | None:
    """Fit on at most ``sample_rows`` addresses that rules judged; a quarter of
    them sets the threshold. None if rules did not both allow and block some."""
    sample = bounded_sample(judged.where("verdict IS NOT NULL"), "page_id", sample_rows)
    held = F.coalesce(F.pmod(F.xxhash64("host", "path"), F.lit(4)) == 0, F.lit(False))
    rows = sample.select(F.col("verdict").alias("label"), F.concat("host", "path").alias("text"), held.alias("held"))
    contexts = fit_contexts(rows.where("NOT held").select("label", "text"))
    if set(contexts.labels) != {ALLOW, BLOCK}:
        return None

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, margin in _margins(batches, contexts):
            yield pa.RecordBatch.from_arrays([batch.column("label"), pa.array(margin)], ["label", "margin"])

    seen = rows.where("held").mapInArrow(run, "label string, margin double").toArrow()
    margin, good = seen.column("margin").to_numpy(), np.array(seen.column("label").to_pylist()) == ALLOW
    order = np.argsort(margin)
    # Errors if everything from the i-th margin on is allowed.
    errors = np.r_[0, np.cumsum(good[order])] + np.r_[0, np.cumsum(~good[order])][-1] - np.r_[0, np.cumsum(~good[order])]
    best = int(errors.argmin())
    edges = np.r_[-np.inf, margin[order], np.inf]
    # Of the thresholds between two margins, the one nearest to equal likelihood.
    return AddressModel(contexts, float(np.clip(0.0, np.nextafter(edges[best], np.inf), edges[best + 1])))


def judge_addresses(judged: DataFrame, model: AddressModel | None) -> DataFrame:
    """page_id, host, path, rule, verdict, margin for each row of ``apply_rules``.

    The margin is computed where no rule fits, and null elsewhere. Null urls and
    urls without a host have no bytes to judge, margin 0, and are blocked, and so
    is every address that no rule fits if there is no model."""
    schema = "page_id long, host string, path string, rule string, verdict string, margin double"
    open_ = judged.where("verdict IS NULL").withColumn("text", F.concat("host", "path"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, margin in _margins(batches, model.contexts):
            allowed = (margin >= model.threshold) & np.array([bool(t) for t in batch.column("text").to_pylist()])
            yield pa.RecordBatch.from_arrays(
                [*batch.select(["page_id", "host", "path", "rule"]).columns, pa.array(np.where(allowed, ALLOW, BLOCK), pa.string()), pa.array(margin)],
                ["page_id", "host", "path", "rule", "verdict", "margin"],
            )

    ruled = judged.where("verdict IS NOT NULL").withColumn("margin", F.lit(None).cast("double"))
    if model is None:
        return ruled.unionByName(open_.drop("text").withColumns({"verdict": F.lit(BLOCK), "margin": F.lit(None).cast("double")}))
    return ruled.unionByName(open_.mapInArrow(run, schema))
