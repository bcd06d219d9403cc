"""Collocations against plain counting."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest

from rechargeflow.llm import phrases as P
from rechargeflow.llm.queries import phrase_collocations

COLUMNS = ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]


def plain(rows, least, most_words=5, top=2000):
    f, n = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        low = (text or "").encode().lower()
        for piece in re.split(rb"[.,;:!?\x0a-\x0d]", low):
            words = re.findall(rb"[^ \t]+", piece)
            n[lang] += len(words)
            for size in range(1, most_words + 1):
                f[lang].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    out = []
    for lang, counts in f.items():
        found = {p: a for p, a in counts.items() if len(p) > 1 and a >= least}
        hidden = {
            p[i:j] for p, c in found.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1)
            if j - i < len(p) and c >= found[p[i:j]]
        }
        scored = []
        for p, a in found.items():
            if p not in hidden:
                score, k = min((1000 * a * n[lang] // (counts[p[:k]] * counts[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, b" ".join(p), counts[p[:k]], counts[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, n[lang], -score))
    return sorted(out)


def test_made_up_texts(spark, monkeypatch):
    monkeypatch.setattr(P, "HASHED", 64)
    rng = random.Random(3)
    words = ["New", "york", "new", "Ünit", "ünit", "a", "b", "the", "x" * 100, "l'été"]
    marks = [" ", " ", " ", "  ", "\t", ". ", ",", "\n", "! ", " "]
    rows = [
        (rng.choice(["en", "de", None, ""]), "".join(rng.choice(words) + rng.choice(marks) for _ in range(rng.randrange(60))))
        for _ in range(300)
    ]
    rows += [("en", None), ("en", ""), ("fr", "only once"), ("en", " . "), ("en", "new york city " * 5000)] + [rows[0]] * 20
    docs = spark.createDataFrame([(*r, 1) for r in rows], "lang string, text string, kind int")
    got = P.collocations(docs.repartition(5), min_count=10, top=40)
    assert got.columns == COLUMNS and sorted(map(tuple, got.collect())) == plain(rows, 10, top=40)


@pytest.mark.parametrize("table", ["sf0.01", "odd"])
def test_documents(spark, data_root, table):
    rows = [(r.lang, r.text) for r in spark.read.parquet(f"{data_root}/{table}/documents.parquet").collect()]
    assert sorted(map(tuple, phrase_collocations(spark, f"{data_root}/{table}").collect())) == plain(rows, 100)


def test_nothing_to_find(spark):
    for rows in ([], [("en", None)], [("en", "one two")]):
        docs = spark.createDataFrame(rows, "lang string, text string")
        assert P.collocations(docs).collect() == []


def test_colliding_words_are_counted_again(spark, monkeypatch):
    whole = P._text_groups

    def colliding(texts, seed):
        found = whole(texts, seed)
        return found.withColumn("_other", found["phrase"] if seed else found["kind"])

    monkeypatch.setattr(P, "_text_groups", colliding)
    rows = [("en", "good morning. morning. good")] * 12
    got = P.collocations(spark.createDataFrame(rows, "lang string, text string"), min_count=10).collect()
    assert list(map(tuple, got)) == plain(rows, 10)


def test_places_are_stored_in_small_row_groups(spark, monkeypatch):
    """A few long rows of places must not end up in one row group, which readers hold in memory."""
    copies, stored_copy = {}, P.stored_copy

    def noted(df, name, **options):
        copies[name] = stored_copy(df, name, **options)
        return copies[name]

    monkeypatch.setattr(P, "stored_copy", noted)
    monkeypatch.setitem(P._LONG_ROWS, "parquet.block.size", "1000000")
    texts = [(f"l{i}", " ".join(map(str, range(i * 10_000, (i + 1) * 10_000)))) for i in range(30)]
    P.phrase_counts(spark.createDataFrame(texts, "lang string, text string").coalesce(1), 1, 2, "text", "lang")
    (file,) = copies["phrase-places"].inputFiles()
    groups = pq.ParquetFile(file.removeprefix("file://")).metadata
    assert groups.num_rows == 30 and groups.num_row_groups > 1


def test_first_parts_are_given_once(monkeypatch):
    monkeypatch.setattr(P, "can_hold", lambda bits, keys: np.ones(len(keys), bool))
    texts = [("en", b"a b c a b"), ("en", b"a b c d"), ("de", b"a b"), ("en", b"d a b")]
    pieces = [(kind, *P.split_words(text)[::3]) for kind, text in texts]
    got = [(kind, set(zip(keys.tolist(), left.tolist()))) for kind, keys, left in P._new_parts((P._relation(*p) for p in pieces), None)]
    word = dict(zip("abcd", P.split_words(b"a b c d")[0].reshape(4, 1)))
    pair = lambda x: (int(P.joined_keys(word[x[:1]], word[x[1:]])[0]), int(word[x[:1]][0]))
    assert got == [("en", {pair("ab"), pair("bc"), pair("ca")}), ("en", {pair("cd")}), ("de", {pair("ab")}), ("en", {pair("da")})]


def test_differing_first_parts_are_given_again(monkeypatch):
    monkeypatch.setattr(P, "can_hold", lambda bits, keys: np.ones(len(keys), bool))
    grown = [("en", np.array([5, 7], np.uint64), np.array(left, np.uint64), None) for left in ([1, 2], [1, 3], [1, 2])]
    monkeypatch.setattr(P, "_grown", lambda batches: iter(grown))
    assert [list(zip(k.tolist(), left.tolist())) for _, k, left in P._new_parts(None, None)] == [[(5, 1), (7, 2)], [(7, 3)], []]
