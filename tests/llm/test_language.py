"""Language identification by held-out accuracy and against plain parsing."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from rechargeflow.llm.language import BLOCK, build_model, fit_languages, identify


def test_phrases_match_plain_parsing():
    rng = np.random.default_rng(2)
    # The second sample holds one long stretch, so that blocks of its copy never meet their first parse.
    stretch = "".join(rng.choice(list("abc"), 900))
    samples = {"xy": "".join(rng.choice(list("xyabcé "), 400)), "zw": stretch}
    model = build_model(samples)
    coded = {k: bytes(model.encode(v)) for k, v in samples.items()}
    noise = "".join(rng.choice(list("abcxyzéq 1"), 3 * BLOCK + 7))
    texts = [model.encode(t) for t in (noise, "b", stretch[3:], noise[:BLOCK] + stretch + stretch[5:], noise[: BLOCK - 1])]
    counts = model.phrases(texts)
    for row, column in np.ndindex(counts.shape):
        text, name = texts[row], model.languages[column]
        at, phrases = 0, 0
        while at < len(text):
            end = at + 1
            while end <= len(text) and bytes(text[at:end]) in coded[name]:
                end += 1
            at, phrases = max(end - 1, at + 1), phrases + 1
        assert counts[row, column] == phrases


def test_many_letters_are_told_apart():
    # Letters in random order, made up for the test.
    rng = np.random.default_rng(3)
    letters = {k: [chr(p) for p in range(low, low + 900)] for k, low in (("a", 0x4E00), ("b", 0x5E00), ("c", 0xAC00))}
    model = build_model({k: "".join(rng.choice(v, 9000)) for k, v in letters.items()})
    codes = {bytes(model.encode(c)) for v in letters.values() for c in v}
    assert len(codes) == 2700
    texts = [(k, "".join(rng.choice(v, 8))) for k, v in letters.items() for _ in range(100)]
    assert model.predict([t for _, t in texts])[0] == [k for k, _ in texts]


def test_held_out_accuracy(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.1/documents.parquet")
    held = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    found = identify(docs, fit_languages(docs, ~held)).join(docs.select("doc_id", "lang"), "doc_id").where(held)
    right, total = found.agg(F.sum((F.col("lang") == F.col("lang_pred")).cast("int")), F.count("*")).first()
    assert right / total > 0.97


def test_languages_with_only_long_texts_are_learned(spark):
    rows = [(n, "the cat and the dog " * 9, "en") for n in range(20)] + [(99, "der hund und die katze " * 9000, "de")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = {r.doc_id: r.lang_pred for r in identify(docs, fit_languages(docs, F.lit(True), sample_docs=5)).collect()}
    assert found == {n: "en" for n in range(20)} | {99: "de"}


def test_odd_texts(spark):
    schema = "doc_id long, text string, lang string, score string, id long"
    train = [(n, "the cat and the dog " * 9, "en", "", 0) for n in range(5)] + [(n, "der hund und die katze " * 9, "de", "", 0) for n in range(5, 9)]
    docs = spark.createDataFrame(train, schema)
    model = fit_languages(docs, F.lit(True))
    odd = [(1, None, None, "", 1), (2, "", None, "", 1), (3, "12 34!", None, "", 1), (4, "THE DOG", None, "", 1), (4, "Die Katze " * 90_000, None, "", 1)]
    got = sorted((r.doc_id, r.lang_pred) for r in identify(spark.createDataFrame(odd, schema), model).collect())
    assert got == [(1, "und"), (2, "und"), (3, "und"), (4, "de"), (4, "en")]
    assert identify(docs.limit(0), model).count() == 0
    nothing = fit_languages(docs, F.lit(False))
    assert {r.lang_pred for r in identify(docs, nothing).collect()} == {"und"}
