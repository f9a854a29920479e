"""Corpus operators on small texts made up here, against plain Python versions."""

from __future__ import annotations

import hashlib
import random
import re
import textwrap
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tabclass.llm import jobs
from tabclass.llm.cuckoo import CuckooFilter
from tabclass.llm.language_id import fit_languages, predict_languages
from tabclass.llm.licenses import known_sentences, match_rules, scan_licenses
from tabclass.llm.line_dedup import add_documents, dedup_lines, drop_shared_lines, line_key, remove_documents
from tabclass.llm.near_dup import keep_one_of_each_group, near_duplicates
from tabclass.llm.packing import cover_demand, place_pieces, plan_packing, tokenize_pieces
from tabclass.llm.pieces import encode_documents
from tabclass.llm.pseudonyms import replace_personal_values
from tabclass.llm.quality import fit_quality, judge_quality, keep_good

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, kept boolean, row int, class string, drop string, doc string, _found int"


def made_up_texts() -> list[tuple[int | None, str | None]]:
    rng = random.Random(3)
    words = ["".join(rng.choice("abcdeéß") for _ in range(rng.randint(1, 7))) for _ in range(300)]
    rows: list[tuple[int | None, str | None]] = []
    for i in range(120):
        text = [rng.choice(words) for _ in range(rng.randint(1, 120))]
        rows.append((i, " ".join(text)))
        if i % 4 == 0 and len(text) > 60:  # near-copies, one changed word each
            for j in range(3):
                copy = list(text)
                copy[rng.randrange(len(copy))] = "changed"
                rows.append((1000 + 10 * i + j, " ".join(copy).upper() if j else " ".join(copy)))
    shared = "A line that\tmany documents share. \n"
    rows += [(200 + i, shared * (i % 3 + 1) + f"own line {i}\n  a LINE that\tmany documents share.") for i in range(30)]
    rows += [(300, None), (301, ""), (302, " \n\t"), (303, "one two"), (304, "ONE  two"), (None, "one two"), (303, "one two"), (305, "x" * 70_000)]
    rows += [(306, "again and again " * 400), (307, "#$% <|endoftext|> 你好 🎉 \x00 \x1c é.\r\n\n\n"), (5, "the same id with another text")]
    return rows


@pytest.fixture(scope="module")
def rows():
    return made_up_texts()


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame([(i, t, "xx", None, len(t or ""), True, 1, "c", "d", "e", 2) for i, t in rows], SCHEMA).repartition(5)


def test_quality_measures(docs, rows):
    def expected(text):
        words, windows, seen, repeats = WORD.findall(text), defaultdict(list), set(), 0
        for i in range(len(words) - 4):
            windows[tuple(words[i : i + 5])].append(i)
        covered = {k for at in windows.values() if len(at) > 1 for i in at for k in range(i, i + 5)}
        for line in text.split("\n"):
            if WORD.search(line):
                repeats += line in seen
                seen.add(line)
        failed = len(words) < 10 or 100 * len(covered) > 20 * len(words)
        return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), repeats, len(covered), failed

    got = judge_quality(docs, None).collect()
    measures = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]
    assert Counter((r.doc_id, *(r[m] for m in measures)) for r in got) == Counter((i, *expected(t or "")) for i, t in rows)
    assert all(r.kept != r.base_failed for r in got)


def test_quality_model_separates_held_out_texts(spark):
    rng = random.Random(1)
    texts = [(i, " ".join(rng.choice(["stone", "river", "light"]) + rng.choice(["s", "ed", ""]) + "|" * (i % 2) for _ in range(40))) for i in range(400)]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    model = fit_quality(docs.where("doc_id < 300"), spark.createDataFrame([(i, 1 - i % 2) for i in range(300)] + [(1, None), (None, 1)], "doc_id long, quality int"))
    assert {(r.doc_id % 2, r.p_good >= 0.5) for r in judge_quality(docs.where("doc_id >= 300"), model).collect()} == {(0, True), (1, False)}
    assert fit_quality(docs, spark.createDataFrame([(1, 1)], "doc_id long, quality int")) is None


def expected_lines(rows):
    key = lambda line: line.strip(" \t\n\x0b\x0c\r").translate(LOWER)
    last = 1 << 63
    holders = defaultdict(set)
    for i, text in rows:
        for line in (text or "").split("\n"):
            if len(key(line)) >= 10:
                holders[key(line)].add(last if i is None else i)
    out = Counter()
    for i, text in rows:
        lines = (text or "").split("\n")
        stay = [x for x in lines if len(holders[key(x)]) < 2 or min(holders[key(x)]) == (last if i is None else i)]
        out[(i, len(lines), len(lines) - len(stay), hashlib.sha256("\n".join(stay).encode()).hexdigest())] += 1
    return out


def line_results(df):
    return Counter(map(tuple, df.select("doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")), 256)).collect()))


def test_shared_lines(docs, rows):
    out = dedup_lines(docs)
    assert out.columns == [*docs.columns, "n_lines", "n_dropped"]
    assert line_results(out) == expected_lines(rows)


def test_line_index_takes_additions_back(spark, docs, rows):
    unique = docs.where("doc_id IS NOT NULL AND doc_id NOT IN (5, 303)")
    early, late = unique.where("doc_id % 2 = 0"), unique.where("doc_id % 2 = 1")
    before = add_documents(None, early)
    both = add_documents(before, late)
    known = [(i, t) for i, t in rows if i not in (None, 5, 303)]
    assert line_results(drop_shared_lines(unique, both)) == expected_lines(known)
    after = remove_documents(both, late.select("doc_id"))
    assert sorted(after.counts.collect()) == sorted(before.counts.select(after.counts.columns).collect())
    again = add_documents(after, late)
    assert sorted(again.counts.collect()) == sorted(both.counts.collect())


def test_line_index_grows_with_its_keys(spark, docs, rows, monkeypatch):
    monkeypatch.setattr("tabclass.llm.line_dedup.KEYS_PER_SHARD", 20)
    unique = docs.where("doc_id IS NOT NULL AND doc_id NOT IN (5, 303)")
    early, late = unique.where("doc_id < 20"), unique.where("doc_id >= 20")
    small = add_documents(None, early)
    grown = add_documents(small, late)
    assert grown.shards > small.shards
    assert {r.shard for r in grown.filters.collect()} == {r.shard for r in grown.counts.collect()}
    assert line_results(drop_shared_lines(unique, grown)) == expected_lines([(i, t) for i, t in rows if i not in (None, 5, 303)])
    back = remove_documents(grown, late.select("doc_id"))
    assert sorted(r.key for r in back.counts.collect()) == sorted(r.key for r in small.counts.collect())


def test_a_line_confirmed_by_chance_outlives_the_other(spark):
    def table(*rows):
        return spark.createDataFrame(list(rows), "doc_id long, text string")

    first = add_documents(None, table((1, "\n".join(f"an early line {i}" for i in range(2000)))))
    filters = [CuckooFilter.from_bytes(r.filter) for r in first.filters.collect()]
    lines = [f"a late line {i}" for i in range(200_000)]
    hashes = np.frombuffer(b"".join(line_key(line.encode())[3:11] for line in lines), np.uint64)
    chance = [lines[i] for i in np.flatnonzero(np.any([f.contains(hashes) for f in filters], axis=0))]
    assert chance
    later = remove_documents(add_documents(first, table((2, "\n".join(chance)))), table((1, "")).select("doc_id"))
    last = add_documents(later, table((3, "\n".join(chance))))
    assert [r.n_docs for r in last.counts.collect()] == [2] * len(chance)


def test_near_duplicates_against_all_pairs(docs, rows):
    sets = []
    for _, text in rows:
        words = WORD.findall((text or "").translate(LOWER))
        sets.append({tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    group = list(range(len(rows)))
    for a in range(len(rows)):
        for b in range(a):
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                group = [group[a] if g == group[b] else g for g in group]
    smallest = {}
    for (i, _), g in zip(rows, group):
        if i is not None:
            smallest[g] = min(i, smallest.get(g, i))
    got = near_duplicates(docs).collect()
    want = Counter((i, len(s), smallest.get(g)) for (i, _), s, g in zip(rows, sets, group))
    assert Counter((r.doc_id, r.n_shingles, r.component_id) for r in got) == want
    assert len({i for i, _, c in want if i != c}) > 30
    kept = keep_one_of_each_group(docs)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {i for i, _, c in want if i == c}


def test_packing(docs, rows):
    from tokenizers import Tokenizer

    path = jobs.tokenizer_path("word_bpe_49k.json")
    placed = place_pieces(tokenize_pieces(docs, path)).collect()
    whole, full = defaultdict(list), defaultdict(list)
    for r in placed:
        whole[r.doc_id].append((r.start, r.piece, bytes(r.ids)))
        full[r.sequence_id].append((r.offset, r.length))
    encode = Tokenizer.from_file(path).encode
    want = defaultdict(list)
    for i, text in rows:
        ids = [*encode(text or "", add_special_tokens=False).ids, 1]
        want[i] += [(a, a // 4096, np.array(ids[a : a + 4096], "<u4").tobytes()) for a in range(0, len(ids), 4096)]
    assert {k: sorted(v) for k, v in whole.items()} == {k: sorted(v) for k, v in want.items()}
    for pieces in full.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= 4096


@pytest.mark.parametrize("seed", range(4))
def test_packing_plan_is_near_the_lower_bound(seed):
    rng = random.Random(seed)
    histogram = Counter(min(4096, int(rng.lognormvariate(6, 1.2)) + 1) for _ in range(20_000))
    plan, used = plan_packing(histogram), Counter()
    for lengths, n in plan:
        assert sum(lengths) <= 4096
        for length in lengths:
            used[length] += n
    assert used == histogram
    assert sum(n for _, n in plan) <= 1.01 * sum(k * n for k, n in histogram.items()) / 4096 + 1
    assert plan_packing({}) == []


def test_what_the_packing_program_leaves_does_not_grow_with_the_pieces():
    rng = random.Random(9)
    few = Counter(min(4096, int(rng.lognormvariate(6, 1.2)) + 1) for _ in range(3_000))
    lengths = np.array(sorted(few))
    for times in (1, 10, 1000):
        demand = times * np.array([few[k] for k in lengths.tolist()])
        used, left = cover_demand(lengths, demand, 4096)
        covered = np.zeros(len(lengths), int)
        for items, n in used.items():
            assert lengths[list(items)].sum() <= 4096
            np.add.at(covered, list(items), n)
        assert used and (covered + left == demand).all() and (left < 4096 // lengths).all()


def test_pieces_equal_the_library_and_decode(docs, rows):
    import sentencepiece

    path = jobs.tokenizer_path("piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    got = Counter((r.doc_id, None if r.ids is None else tuple(r.ids)) for r in encode_documents(docs, path).collect())
    assert got == Counter((i, None if t is None else tuple(library.encode(t))) for i, t in rows)
    assert encode_documents(docs, path).where("NOT exact").count() == 0


# Personal values made up for the test.
PERSONAL = [
    ("mail anna.b@host7.example.com now", r"mail [a-z]{4}\.[a-z]@[a-z]{4}\d\.example\.com now"),
    ("on 2024-02-29, 31.12.1999", r"on \d{4}-\d\d-\d\d, \d\d\.\d\d\.\d{4}"),
    ("at 10.20.30.40!!", r"at \d+\.\d+\.\d+\.\d+!!"),
    ("call +1 (017) 555-7713.", r"call \+1 \(\d{3}\) \d{3}-\d{4}\."),
    ("pay 4111 1111 1111 1111", r"pay \d{4} \d{4} \d{4} \d{4}"),
    ("born 12/25/1980", r"born (0[1-9]|1[0-2])/(1[3-9]|2\d|3[01])/\d{4}"),
    ("born 5.3.1980", r"born \d\d?\.\d\d?\.\d{4}"),
    ("born 1900-01-01 or 31.12.2099", r"born \d{4}-\d\d-\d\d or \d\d\.\d\d\.\d{4}"),
    ("pay 3782 822463 10005", r"pay \d{4} \d{6} \d{5}"),
    ("call +33 1 23 45 67 89, 5 times", r"call \+\d\d \d \d\d \d\d \d\d \d\d, 5 times"),
]


def test_pseudonyms(spark):
    clean = ["", None, "version 4.0. of 3 things", "2024-02-31"]
    texts = [t for t, _ in PERSONAL] + clean + ["call (017) 555-7713, pay 4111111111111111"]
    df = spark.createDataFrame([(i, t, 7) for i, t in enumerate(texts)], "doc_id long, text string, _found int")
    out = {r.doc_id: r.text for r in replace_personal_values(df, "k").collect()}
    for i, (text, pattern) in enumerate(PERSONAL):
        assert re.fullmatch(pattern, out[i]) and out[i] != text
    assert [out[i + len(PERSONAL)] for i in range(len(clean))] == clean
    number = re.sub(r"\D", "", out[4])
    assert out[len(texts) - 1].endswith(number) and out[3][8:-1] in out[len(texts) - 1]  # the same values, written otherwise
    assert sum(int(d) if i % 2 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(number)) % 10 == 0
    other = {r.doc_id: r.text for r in replace_personal_values(df, "another key").collect()}
    assert other[4] != out[4]


def test_long_mail_hosts_keep_their_format(spark):
    # Addresses made up for the test.
    hosts = [".".join([letter * 60] * 4) + ".example.org" for letter in "ab"]
    df = spark.createDataFrame([(i, f"write to me@{h} now") for i, h in enumerate(hosts)], "doc_id long, text string")
    out = [r.text for r in replace_personal_values(df, "k").orderBy("doc_id").collect()]
    assert all(re.fullmatch(r"write to [a-z]{2}@([a-z]{60}\.){4}example\.org now", t) for t in out) and out[0] != out[1]


def test_only_valid_card_numbers_change(spark):
    # Numbers made up for the test; 4111111111111111 has a valid check digit.
    card, spaced = "4111111111111111", "4111 1111 1111 1111"
    stay = ["order 4111111111111112", "at 1700000000001", "4111 1111 1111 1112", "2024 2025 2026 2027 2028 2029"]
    change = [f"{spaced} 123", f"2023 {spaced}", f"{spaced} 12/27", f"{card} 4111111111111112", f"{spaced} 2024-01-05", f"{spaced} 017 555-7713"]
    df = spark.createDataFrame(list(enumerate([*stay, *change, card])), "doc_id long, text string")
    out = [r.text for r in replace_personal_values(df, "k").orderBy("doc_id").collect()]
    assert out[: len(stay)] == stay
    new = out[-1]
    new_spaced = " ".join(new[i : i + 4] for i in range(0, 16, 4))
    assert new != card
    got = out[len(stay) : -1]
    assert got[:4] == [t.replace(spaced, new_spaced).replace(card, new) for t in change[:4]]
    assert got[4].startswith(new_spaced) and "2024-01-05" not in got[4]
    assert got[5].startswith(new_spaced) and "017 555-7713" not in got[5]


def test_pseudonyms_are_one_to_one(spark):
    days = spark.range(3000).select("id", F.date_format(F.date_add(F.lit("1990-01-01").cast("date"), F.col("id").cast("int")), "yyyy-MM-dd").alias("text"))
    assert replace_personal_values(days, "k").select("text").distinct().count() == 3000


def test_pseudonyms_of_all_days_are_one_to_one(spark):
    day = F.date_add(F.lit("1900-01-01").cast("date"), F.col("id").cast("int"))
    days = spark.range(73_049).select("id", F.date_format(day, "yyyy-MM-dd").alias("text"))
    new = replace_personal_values(days, "k").select("text")
    assert new.distinct().count() == 73_049 and new.agg(F.min("text"), F.max("text")).first()[:] == ("1900-01-01", "2099-12-31")
    month_first = spark.range(3000).select("id", F.date_format(day, "MM/dd/yyyy").alias("text")).where(F.dayofmonth(day) > 12)
    assert replace_personal_values(month_first, "k").select("text").distinct().count() == month_first.count()


def test_languages_of_held_out_texts(spark, docs):
    rng = random.Random(5)
    sounds = {"aa": "ka lo mi ru", "bb": "schn eit ung ach", "cc": "ción que ella ño"}
    texts = [(i, "".join(rng.choice(sounds[lang].split()) + rng.choice(["", " "]) for _ in range(30)), lang) for i in range(300) for lang in [list(sounds)[i % 3]]]
    made = spark.createDataFrame([*texts, (300, "1 2 3", "aa"), (301, None, "bb"), (302, "", None)], "doc_id long, text string, lang string")
    got = {r.doc_id: r for r in predict_languages(made, fit_languages(made)).collect()}
    for i, _, lang in texts:
        assert got[i].held_out == (zlib.crc32(str(i).encode()) % 4 == 2)
        assert got[i].lang_pred == lang and 0.5 < got[i].score <= 1
    assert {(got[i].lang_pred, got[i].score) for i in (300, 301, 302)} == {("und", 0.0)}
    assert predict_languages(docs, fit_languages(docs.limit(0))).where("lang_pred <> 'und'").count() == 0


def test_licenses(spark):
    bsd = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this
   list of conditions and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice,
   this list of conditions and the following disclaimer in the documentation
   and/or other materials provided with the distribution.
"""
    texts = [bsd, "First line\nReleased under the MIT License.\nAll rights reserved.", "a license to print money", None, ""]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.licenses for r in scan_licenses(df).collect()}
    assert got == {0: ["BSD-2-Clause"], 1: ["MIT", "all rights reserved"], 2: [], 3: [], 4: []}


GNU_NOTICE = "This {} is free software{} you can redistribute it and/or modify it under the terms of the GNU {}General Public License as published by the Free Software Foundation{} either version {} of the License, or (at your option) any later version."
NOTICES = {
    "GPL-2.0-or-later": GNU_NOTICE.format("program", ";", "", ";", "2"),
    "GPL-3.0-or-later": GNU_NOTICE.format("program", ":", "", ",", "3"),
    "LGPL-2.1-or-later": GNU_NOTICE.format("library", ";", "Lesser ", ";", "2.1"),
    "AGPL-3.0-or-later": GNU_NOTICE.format("program", ":", "Affero ", ",", "3"),
    "GPL-2.0-only": "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License version 2 as published by the Free Software Foundation.",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.",
    "CC0-1.0": "To the extent possible under law, the author(s) have dedicated all copyright and related and neighboring rights to this software to the public domain worldwide. This software is distributed without any warranty.",
    "ISC": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    "MIT": 'Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:\n\nThe above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.',
}


@pytest.mark.parametrize("licence", NOTICES)
@pytest.mark.parametrize("sign", ["", " * ", "// ", "# "])
def test_wrapped_and_commented_licences(licence, sign):
    lines = [line for part in NOTICES[licence].split("\n") for line in textwrap.wrap(part, 70) or [""]]
    text = "\n".join(sign + line for line in ["Copyright 2020 A. Name", *lines, "", "Other words."])
    found = known_sentences(text)
    assert [name for _, name in match_rules([s for _, s in found])] == [licence]
    assert len({name for _, name in found}) == len(found)


def test_empty_tables(docs):
    none = docs.limit(0)
    path = jobs.tokenizer_path("word_bpe_49k.json")
    results = [judge_quality(none, None), keep_good(none, None), dedup_lines(none), near_duplicates(none), place_pieces(tokenize_pieces(none, path))]
    results += [replace_personal_values(none, "k"), scan_licenses(none), encode_documents(none, jobs.tokenizer_path("piece_bpe_32k.model"))]
    assert [r.count() for r in results] == [0] * len(results)
