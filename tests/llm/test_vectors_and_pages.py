"""Top-k search, address rules and the cuckoo filter on small made-up rows."""

from __future__ import annotations

from collections import Counter

import numpy as np

from tabclass.llm.cuckoo import CuckooFilter
from tabclass.llm.top_k import nearest_vectors
from tabclass.llm.url_filter import apply_rules, fit_addresses, judge_addresses


def test_top_k_against_brute_force(spark):
    rng = np.random.default_rng(2)
    vectors = np.round(rng.normal(size=(700, 40)) * 3, 1) / 10  # coarse values give ties
    vectors[500:540] = vectors[100]
    ids = np.r_[np.arange(650), np.arange(50)]  # fifty ids come twice
    odd = [(50, None), (100, [1.0, None]), (150, [float("nan")] * 40), (None, [0.0] * 40), (200, [1.0, 2.0])]
    rows = [(int(i), [float(x) for x in v]) for i, v in zip(ids, vectors)] + odd
    df = spark.createDataFrame([(i, v, 1) for i, v in rows], "vec_id long, embedding array<double>, row int").repartition(4)
    whole = np.floor(256 * vectors).astype(int)
    want = Counter()
    for q in np.flatnonzero(ids % 50 == 0):
        scores = whole @ whole[q]
        best = [j for j in np.lexsort((ids, -scores)) if j != q][:5]
        want.update((int(ids[q]), rank, int(ids[j]), int(scores[j])) for rank, j in enumerate(best, 1))
    assert Counter(map(tuple, nearest_vectors(df).collect())) == want
    assert nearest_vectors(df.limit(0)).count() == 0


def test_address_rules_and_model(spark):
    urls = [
        ("http://A.Example.ORG/es/1?x", "a.example.org", "/es/1", "example.org/es/", "block"),
        ("https://org/x#y", "org", "/x", "org/", "allow"),
        ("http://borg/x", "borg", "/x", None, None),
        ("http://x.org", "x.org", "", None, None),
        ("http://b.com/fr/?q=://z.org/", "b.com", "/fr/", "com/fr/", "allow"),
        ("no scheme.org/", "", "", None, None),
        (None, "", "", None, None),
    ]
    made = [f"http://{kind}{i}.{end}" for i in range(60) for kind, end in (("good", "org/a"), ("bad", "com/de/a"))]
    pages = spark.createDataFrame([(i, u) for i, u in enumerate([u[0] for u in urls] + made + ["http://good7.net/a", "http://bad7.net/de/a"])], "page_id long, url string")
    judged = apply_rules(pages)
    got = {r.page_id: r for r in judged.collect()}
    for i, (_, host, path, rule, verdict) in enumerate(urls):
        assert (got[i].host, got[i].path, got[i].rule, got[i].verdict) == (host, path, rule, verdict)
    out = {r.page_id: r.verdict for r in judge_addresses(judged, fit_addresses(judged.where(f"page_id >= {len(urls)}"))).collect()}
    n = len(urls) + len(made)
    assert len(out) == n + 2 and (out[n], out[n + 1], out[6]) == ("allow", "block", "block")
    assert fit_addresses(judged.limit(0)) is None
    assert set(judge_addresses(judged, None).where("rule IS NULL").toPandas().verdict) == {"block"}


def test_cuckoo_filter_holds_what_it_was_given():
    rng = np.random.default_rng(1)
    items, others = rng.integers(0, 1 << 63, (2, 20_000), np.uint64)
    f = CuckooFilter.sized_for(20_000)
    for part in np.split(items, 4):
        f.insert(part)
    f = CuckooFilter.from_bytes(f.to_bytes())
    assert f.contains(items).all() and f.contains(others).mean() < 0.001
    f.remove(items[:500])
    assert f.contains(items[500:]).all() and f.contains(items[:500]).mean() < 0.01
