"""Each stage of the corpus pipeline on odd rows, and what becomes of near copies. All texts are made up for the test."""

from __future__ import annotations

import random

import pytest

corpus_pipeline = pytest.importorskip("corpus_pipeline")

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars", "_id", "_source", "_text", "score", "_rows", "_before", "_earlier"]
TYPES = "doc_id long, text string, lang string, source string, n_chars long" + "".join(f", {c} string" for c in COLUMNS[5:])


def prose(seed, words):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("etaoinshrdlu", k=rng.randint(3, 9))) for _ in range(words))


def rows(texts):
    return [(n, t, "en", f"s{n % 2}", len(t or ""), *(f"{c}{n}" for c in COLUMNS[5:])) for n, t in texts]


@pytest.fixture()
def folder(spark, scratch):
    spark.createDataFrame([(1, 0), (2, 1)], "doc_id long, toxic int").write.parquet(f"{scratch}/labels.parquet")
    return scratch


@pytest.mark.parametrize("name,stage", corpus_pipeline.STAGES)
def test_stage_keeps_odd_rows_and_columns(spark, folder, name, stage):
    texts = [(1, prose(1, 200)), (2, None), (3, ""), (4, prose(4, 20_000)), (5, prose(5, 50)), (5, prose(5, 50)), (6, " \n")]
    docs = spark.createDataFrame([*rows(texts), (None, prose(7, 60), None, None, None, *[None] * 7)], TYPES)
    got = stage(spark, docs, folder)
    if name != "tokens":
        assert got.columns == COLUMNS
    found = {r.doc_id: r for r in got.collect()}
    if name == "near dedup":  # texts without words are alike
        assert found.keys() == {None, 1, 2, 4, 5}
    else:
        assert found.keys() == {None, 1, 2, 3, 4, 5, 6}
    if name != "tokens":
        assert all(r[c] == f"{c}{r.doc_id}" for r in found.values() if r.doc_id for c in COLUMNS[5:])
        assert found[4].text == texts[3][1] and found[2].text is None
    assert stage(spark, docs.limit(0), folder).count() == 0


def test_near_copies_leave_no_fragments(spark, folder):
    words = prose(9, 300).split()
    texts = [(0, " ".join(words))]
    for n in range(1, 11):
        changed = list(words)
        for at in (40, 110, 180, 250):
            changed[at] = f"changed{n}x{at}"
        texts.append((n, " ".join(changed)))
    own = prose(20, 400)
    texts.append((20, f"{own} {' '.join(words[:100])}"))
    docs = corpus_pipeline.without_repeated_passages(spark, spark.createDataFrame(rows(texts), TYPES), folder)
    found = {r.doc_id: r.text.strip() for r in docs.collect()}
    assert found == {0: texts[0][1], 20: own}
