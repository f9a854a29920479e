"""Spelling variants: words of the corpus that differ by one letter.

All words are put into two tries, one read forwards and one backwards, whose nodes
have numbers. A beginning and an end of a word are then a pair of integers. A word
without its i-th letter is the pair around that letter, and two words share such a
pair exactly if they differ in that letter alone; a word that is one letter shorter
has the same pair where it is cut in two. So neighbours meet under equal pairs, and
no two words need to be compared. As many words share a pair as there are letters
that fit between its parts, whatever the size of the vocabulary.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from os.path import commonprefix
from zlib import crc32

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabclass.llm import textbytes as tb
from tabclass.runtime import run_dir, write_table

MIN_LETTERS = 6
MIN_COUNT = 5
MIN_RATIO = 5  # a form is at least this many times as frequent as its variant
SLIP_EVERY = 199  # one in so many words of a document loses a letter
BATCH_BYTES = 2_000_000

_RUN = re.compile(f"[a-zÀ-ÿ]{{{MIN_LETTERS},}}")
_PART = 40  # bits for the nodes that one task numbers


def word_with_slip(doc_id: int | None, word: str) -> str:
    """The word as it counts for a document: a check sum of both decides whether it
    loses a letter, and which, as if mistyped."""
    h = crc32(f"{'' if doc_id is None else doc_id}:{word}".encode())
    if h % SLIP_EVERY:
        return word
    at = h % len(word)
    return word[:at] + word[at + 1 :]


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in tb.pieces(batches, limit=BATCH_BYTES):
        found: Counter = Counter()
        for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").cast(pa.binary()).to_pylist()):
            # bytes.lower() changes A-Z only.
            for word, n in Counter(_RUN.findall((text or b"").lower().decode(errors="replace"))).items():
                found[word_with_slip(doc_id, word)] += n
        kept = [(word, n) for word, n in found.items() if len(word) >= MIN_LETTERS]
        yield pa.RecordBatch.from_arrays([pa.array([w for w, _ in kept], pa.string()), pa.array([n for _, n in kept], pa.int64())], ["word", "n"])


def frequent_words(docs: DataFrame) -> DataFrame:
    """(word, n): words of six letters or more that occur five times or more."""
    words = docs.select("doc_id", "text").mapInArrow(_counted, "word string, n long")
    return words.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= MIN_COUNT)


def trie_paths(words: list[str], first_path: list[int], fresh: int, border: str = "", border_path: list[int] | None = None) -> Iterator[list[int]]:
    """The numbers of the trie nodes along each of the sorted ``words``, root first.

    ``first_path`` numbers the nodes along the first word, and ``border_path`` those
    along ``border``, a later word; all others get numbers from ``fresh`` on."""
    before, path = words[0], first_path
    for word in words:
        path = path[: len(commonprefix([before, word])) + 1]
        path = path + (border_path or [])[len(path) : len(commonprefix([border, word])) + 1]
        new = len(word) + 1 - len(path)
        path = path + list(range(fresh, fresh + new))
        fresh += new
        before = word
        yield path


def number_nodes(words: DataFrame, text: str, folder: str) -> DataFrame:
    """(id, path): the trie nodes along column ``text`` of each word.

    Words are cut into ranges, and each range is numbered on its own. A node that
    several ranges hold lies on the way to the first word of one of them, so these
    words, one for each range, are numbered beforehand."""
    ranges = words.select("id", F.col(text).alias("text")).repartitionByRange("text")
    ranges = write_table(ranges.withColumn("part", F.spark_partition_id()), folder)
    firsts = sorted((r.first, r.part) for r in ranges.groupBy("part").agg(F.min("text").alias("first")).collect())
    starts = [first for first, _ in firsts]
    paths = list(trie_paths(starts, [0], 1)) if starts else []
    turn = {part: i for i, (_, part) in enumerate(firsts)}

    def run(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("text")
        i = turn[rows.column("part")[0].as_py()]
        border = (starts[i + 1], paths[i + 1]) if i + 1 < len(starts) else ("", None)
        found = list(trie_paths(rows.column("text").to_pylist(), paths[i], (i + 1) << _PART, *border))
        return pa.table({"id": rows.column("id"), "path": pa.array(found, pa.list_(pa.int64()))})

    return ranges.groupBy("part").applyInArrow(run, "id long, path array<long>")


def near_words(words: DataFrame, folder: str) -> DataFrame:
    """(id, n_near, best): for each word of ``words`` (id, word) with neighbours,
    how many there are and the smallest of their ids.

    Leaving out either of two equal letters in a row gives the same shorter word,
    so only the first of them counts for shorter neighbours."""
    front = number_nodes(words, "word", f"{folder}/front").withColumnRenamed("path", "front")
    back = number_nodes(words.withColumn("drow", F.reverse("word")), "drow", f"{folder}/back").withColumnRenamed("path", "back")
    known = words.select("id", F.split("word", "").alias("letters"), F.length("word").alias("size")).join(front, "id").join(back, "id")
    letters, size = F.col("letters"), F.col("size")

    def pair(i: F.Column, skipped: int, first: F.Column) -> F.Column:
        """The nodes before letter i (from 0) and after it, or after the cut there."""
        return F.struct(F.get("front", i).alias("front"), F.get("back", size - i - skipped).alias("back"), F.lit(skipped == 1).alias("skipped"), first.alias("first"))

    skips = F.transform(F.sequence(F.lit(0), size - 1), lambda i: pair(i, 1, (i == 0) | (F.get(letters, i) != F.coalesce(F.get(letters, i - 1), F.lit("")))))
    cuts = F.transform(F.sequence(F.lit(0), size), lambda i: pair(i, 0, F.lit(False)))
    pairs = known.select("id", F.explode(F.concat(skips, cuts)).alias("p")).select("id", "p.*")
    met = pairs.groupBy("front", "back").agg(F.collect_list(F.struct("id", "skipped", "first")).alias("words")).where("size(words) > 1 AND exists(words, w -> w.skipped)")

    def neighbours(w: F.Column) -> F.Column:
        return F.filter("words", lambda o: (o["id"] != w["id"]) & ((o["skipped"] & w["skipped"]) | (w["first"] & ~o["skipped"]) | (o["first"] & ~w["skipped"])))

    each = met.select(F.explode(F.transform("words", lambda w: F.struct(w["id"].alias("id"), F.transform(neighbours(w), lambda o: o["id"]).alias("near")))).alias("w"))
    return each.where("size(w.near) > 0").groupBy("w.id").agg(F.sum(F.size("w.near")).alias("n_near"), F.min(F.array_min("w.near")).alias("best"))


def last_forms(links: DataFrame, folder: str) -> DataFrame:
    """(word, root): where following ``links`` (word, form) ends. Each pass doubles
    the way a word has gone; forms are always more frequent, so there is an end."""
    roots, turn = write_table(links.select("word", F.col("form").alias("root"), F.lit(True).alias("moved")), f"{folder}/pass-0"), 0
    while roots.where("moved").limit(1).count():
        turn += 1
        beyond = roots.select(F.col("word").alias("root"), F.col("root").alias("beyond"))
        moved = roots.join(beyond, "root", "left").select("word", F.coalesce("beyond", "root").alias("root"), F.col("beyond").isNotNull().alias("moved"))
        roots = write_table(moved, f"{folder}/pass-{turn}")
    return roots.select("word", "root")


def group_spellings(docs: DataFrame) -> DataFrame:
    """One row per frequent word: word, form, root, n, n_near, form_n.

    Words are runs of letters (a-z and U+00C0 to U+00FF, A-Z lower-cased) in whole
    texts. ``n_near`` words differ by one letter; the most frequent of these (the
    first in code-point order, if several are) is the ``form`` if it is at least five times as
    frequent as the word, else there is none. ``root`` is where forms of forms
    end, the word itself if it has none. Null texts have no words; repeated rows
    count each; a null doc_id counts as an empty one. Words have any length. Without
    frequent words there are no rows. Only doc_id and text are read."""
    folder = run_dir(docs.sparkSession, "spelling")
    # Numbers follow frequency and then the alphabet, so the best neighbour has the smallest.
    ranked = frequent_words(docs).orderBy(F.col("n").desc(), "word").withColumn("id", F.monotonically_increasing_id())
    words = write_table(ranked, f"{folder}/words")
    near = near_words(words.select("id", "word"), folder)
    forms = words.select(F.col("id").alias("best"), F.col("word").alias("form"), F.col("n").alias("form_n"))
    found = words.join(near, "id", "left").join(forms, "best", "left").withColumn("good", F.coalesce(F.col("form_n") >= MIN_RATIO * F.col("n"), F.lit(False)))
    found = write_table(
        found.select("word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), *(F.when(F.col("good"), F.col(c)).alias(c) for c in ("form", "form_n"))),
        f"{folder}/forms",
    )
    roots = last_forms(found.where("form IS NOT NULL").select("word", "form"), f"{folder}/roots")
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
