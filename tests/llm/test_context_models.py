"""Code lengths against a plain version that counts and escapes byte by byte."""

from collections import Counter
from math import log2

import numpy as np
import pyarrow as pa
import pytest

from tabclass.llm import textbytes as tb
from tabclass.llm.context_models import ORDER, fit_contexts

# Made up for the test.
SAMPLE = [
    ("en", "The cat sat on the mat, and the hat."), ("en", "that THAT that"), ("en", "x"), ("en", ""),
    ("de", "Der Hut der Katze, über dem Haus"), ("de", "das das"), ("fr", "été où là"), ("fr", None),
]
ASKED = ["the cat", "Der Hut", "été", "zzzz", "", "a", "that hat on the mat", "qß日本"]


def plain_bits(text: bytes, texts: list[bytes]) -> float:
    follows: dict[bytes, Counter] = {}
    for t in texts:
        for i in range(len(t)):
            for k in range(min(i, ORDER) + 1):
                follows.setdefault(t[i - k : i], Counter())[t[i]] += 1
    bits = 0.0
    for i, byte in enumerate(text):
        for k in range(min(i, ORDER), -1, -1):
            seen = follows.get(text[i - k : i])
            if not seen:
                continue
            both = seen.total() + len(seen)
            if byte in seen:
                bits += log2(both / seen[byte])
                break
            bits += log2(both / len(seen))
        else:
            bits += 8
    return bits


def lowered(text: str | None) -> bytes:
    return bytes(tb.ASCII_LOWER[list((text or "").encode())]) if text else b""


@pytest.fixture(scope="module")
def models(spark):
    return fit_contexts(spark.createDataFrame(SAMPLE, "label string, text string"))


def test_code_lengths_are_those_of_the_sample(models):
    assert models.labels == ["de", "en", "fr"]
    data, offsets = tb.flat(pa.array(ASKED))
    got = models.code_lengths(tb.ASCII_LOWER[data], offsets)
    want = [[plain_bits(lowered(t), [lowered(s) for name, s in SAMPLE if name == label]) for label in models.labels] for t in ASKED]
    np.testing.assert_allclose(got, want, rtol=1e-4)


def test_no_sample(spark):
    assert fit_contexts(spark.createDataFrame([], "label string, text string")).labels == []
