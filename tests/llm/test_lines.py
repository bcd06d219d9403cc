"""Repeated passages go from later documents only."""

from __future__ import annotations

import random

import numpy as np

from rechargeflow.llm import lines
from rechargeflow.llm.lines import remove_repeated_passages

SCHEMA = "doc_id long, text string, key string, words_removed string"


def sentence(rng, words=12):
    return " ".join("".join(rng.choices("abcdefghij", k=6)) for _ in range(words)) + ". "


def clean(spark, rows):
    df = spark.createDataFrame([(i, t, "k", "w") for i, t in rows], SCHEMA)
    out = remove_repeated_passages(df)
    assert out.columns == df.columns
    return sorted(((r.doc_id, r.text, r.words_removed) for r in out.collect()), key=str)


def test_passages_and_copies(spark):
    rng = random.Random(3)
    passage = "".join(sentence(rng) for _ in range(5))
    own = ["".join(sentence(rng) for _ in range(4)) for _ in range(40)]
    licence = "All rights reserved.\n"
    rows = [(n, licence + own[n] + passage + own[-n - 1][:30]) for n in range(12)]
    rows += [(20, own[20]), (21, own[20]), (22, None), (23, ""), (24, " \n"), (None, passage), (25, "x y. " * 50_000)]
    got = clean(spark, rows)
    want = [(0, rows[0][1], 0)] + [(n, licence + own[n] + own[-n - 1][:30], 60) for n in range(1, 12)]
    want += [(20, own[20], 0), (21, "", 48), (22, None, 0), (23, "", 0), (24, " \n", 0), (None, passage, 0), (25, rows[-1][1], 0)]
    assert got == sorted(want, key=str)


def test_long_sentences_and_repetition_inside_a_copy(spark):
    rng = random.Random(5)
    endless = [sentence(rng, 200).replace(".", "") for _ in range(3)]
    drumming = "".join(f"{w}! " for w in sentence(rng, 40).split()) * 4
    got = clean(spark, [(1, endless[0]), (2, endless[1] + endless[0] + endless[2]), (3, drumming), (4, drumming)])
    assert got[0] == (1, endless[0], 0)
    assert got[1][1].startswith(endless[1][:700]) and got[1][1].endswith(endless[2][-700:])
    assert 150 <= got[1][2] <= 200
    assert got[2:] == [(3, drumming, 0), (4, "", 160)]


def test_short_passages_in_mid_sentence(spark):
    rng = random.Random(8)
    for length in (3, 6, 8):
        words = ["".join(rng.choices("abcdefghij", k=length)) + f"{n} " for n in range(400)]
        rows = [(1, "".join(words[:100]))]
        rows += [(n, "".join([*words[100 * n - 100 : 100 * n - 60], *words[20 : 50 + n - 2], *words[100 * n - 60 : 100 * n]])) for n in (2, 3)]
        want = [rows[0], *((n, "".join(words[100 * n - 100 : 100 * n])) for n in (2, 3))]
        assert clean(spark, rows) == [(i, t, gone) for (i, t), gone in zip(want, (0, 30, 31))]


def test_common_lines_of_different_documents_are_no_passage(spark):
    rng = random.Random(6)
    common = [sentence(rng, 18) for _ in range(3)]
    own = [sentence(rng, 15) for _ in range(8)]
    rows = [(n, own[2 * n] + common[n] + own[2 * n + 1]) for n in range(3)]
    rows.append((3, own[6] + "".join(common) + own[7]))
    assert clean(spark, rows) == [(i, t, 0) for i, t in rows]
    # A copy goes although parts of it stand in other documents before the one that has all of it.
    assert clean(spark, [*rows, (4, rows[3][1])]) == [*((i, t, 0) for i, t in rows), (4, "", 84)]


def test_scripts_without_spaces(spark):
    rng = random.Random(7)
    # Characters drawn at random for the test, no real sentences.
    for letters in ("天地人山水火木金土日月星", "あいうえおかきくけこサシスセソ", "กขคงจฉชซญดตถ"):
        own = ["".join(rng.choices(letters, k=40)) + "。" for _ in range(4)]
        passage = "".join(rng.choices(letters, k=50)) + "。"
        rows = [(1, own[0] + passage + own[1]), (2, own[2] + "A1 " + passage + "B2 " + own[3]), (3, own[0]), (4, own[2][:29])]
        want = [rows[0], (2, own[2] + "A1 B2 " + own[3]), (3, ""), rows[3]]
        assert clean(spark, rows) == [(i, t, n) for (i, t), n in zip(want, (0, 51, 41, 0))]
    # A mark stays with its letter.
    shared = "กขคงจฉชซญดตถ" * 3
    assert clean(spark, [(1, shared + "ก"), (2, shared + "กี")]) == [(1, shared + "ก", 0), (2, "กี", 36)]


def test_empty_table(spark):
    assert clean(spark, []) == []


def test_every_window_against_plain_search(spark):
    rng = random.Random(4)
    texts = []
    for n in range(150):
        parts = [" ".join(rng.choices("abcdefgh", k=rng.randrange(1, 60)))]
        for text in rng.sample(texts, min(n, rng.randrange(5))):
            words = text.split()
            start = rng.randrange(len(words))
            parts.append(rng.choice(" \n\u3000").join(words[start : start + rng.randrange(25, 80)]))
        parts.append("x y " * rng.randrange(20))
        rng.shuffle(parts)
        texts.append("\n ".join(parts))
    seen, want = set(), []
    for n, text in enumerate(texts):
        words = text.split()
        runs = [tuple(words[i : i + 30]) for i in range(len(words) - 29)]
        gone = {i + k for i, run in enumerate(runs) if run in seen for k in range(30)}
        want.append((n, [w for i, w in enumerate(words) if i not in gone], len(gone)))
        seen.update(runs)
    assert sum(n > 0 for _, _, n in want) > 50
    assert sorted((i, t.split(), n) for i, t, n in clean(spark, list(enumerate(texts)))) == want


def test_both_hashes_name_a_window():
    words = sentence(random.Random(9), 90).replace(".", "").split()
    texts = [" ".join(words), " ".join(words[20:70]), "short", ""]
    keys, checks, _, owner, place = lines.windows(texts, 30)
    assert owner.tolist() == [0] * 61 + [1] * 21 and place.tolist() == [*range(61), *range(21)]
    assert len(np.unique(keys[:61])) == len(np.unique(checks[:61])) == 61
    assert (keys[20:41] == keys[61:]).all() and (checks[20:41] == checks[61:]).all()
    assert [len(part) for part in lines.windows(["short", ""], 30)] == [0] * 5
