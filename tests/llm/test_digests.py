"""Fingerprints follow how much of a text is shared."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np

from rechargeflow.llm.digests import WINDOW, add_digests, add_likeness, digests, likeness, window_entropy


def prose(rng, words):
    return " ".join("".join(rng.choices("etaoinshrdlu", k=rng.randint(2, 9))) for _ in range(words))


def test_entropy_matches_its_definition():
    data = np.random.default_rng(1).integers(97, 105, 300).astype(np.uint8)
    got = window_entropy(data)
    for n, value in enumerate(got):
        counts = Counter(data[n : n + WINDOW].tolist()).values()
        assert abs(value + sum(c / WINDOW * math.log2(c / WINDOW) for c in counts)) < 1e-4
    assert len(got) == len(data) - WINDOW + 1


def test_likeness_follows_the_shared_part():
    rng = random.Random(2)
    for words in (60, 900, 9000):
        text, other = prose(rng, words), prose(rng, words)
        cut = len(text) * 2 // 3
        a, b, c = digests([text.encode(), other.encode(), (text[:cut] + other[cut:]).encode()])
        assert likeness(a, a) == 1 and likeness(a, b) < 0.15 and 0.45 < likeness(a, c) < 0.85
        assert digests([text.encode()]) == [a]  # whatever else is in the batch


def test_short_and_long_texts_are_comparable():
    rng = random.Random(4)
    for _ in range(30):
        text, other = prose(rng, 60).encode(), prose(rng, 60).encode()
        below, above, strange = digests([text[:127], text[:127] + b"xyz", other[:140]])
        assert likeness(below, above) > 0.5 and likeness(below, strange) < 0.3 and likeness(above, strange) < 0.3


def test_table_with_odd_rows(spark):
    rows = [(1, None, "x"), (2, "", "x"), (3, "ab", "x"), (3, "ab", "x"), (4, "a" * 500_000, "x")]
    out = add_digests(spark.createDataFrame(rows, "doc_id long, text string, fingerprint string"))
    got = {r.doc_id: r for r in add_likeness(out, {"same": ("fingerprint", "fingerprint"), "text_like": ("fingerprint", "fingerprint")}).collect()}
    assert got[1].fingerprint == got[2].fingerprint == "" and all(r.same == 1 for r in got.values())
    assert likeness(got[1].fingerprint, got[3].fingerprint) == 0 and add_digests(out.limit(0)).count() == 0
