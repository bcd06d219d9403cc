"""Byte-level BPE against the tiktoken library, and exact round trips."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
import tiktoken

from rechargeflow.llm import bpe

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@pytest.fixture(scope="module")
def ranks():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as f:
        return bpe.parse_ranks(f.read())


@pytest.fixture(scope="module")
def library(ranks):
    return tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


ODD = [
    "", " ", "  ", "a", " a", "  a", "a ", "a  b", "a\n\n b\t c \n", "don't we'll I'd 's", "日本語 テスト 12 34",
    "\x1c\x1d x\x85y\xa0z  w　", "é" * 50, "<|endoftext|>", "ab" * 3000, "a" * 5000, "…—!!  ??", "🙂🙃 ok",
    " ​zero⁠width", "x" + " " * 200 + "y",
]


def unpack(b):
    return np.frombuffer(b, "<u4").tolist()


def test_matches_library(ranks, library):
    encoder, rng = bpe.Encoder(ranks), random.Random(4)
    letters = "aabbeett  \n\t'sdlr019.,!éß日  🙂A"
    texts = ODD + ["".join(rng.choices(letters, k=rng.randint(1, 60))) for _ in range(4000)]
    for t in texts:
        assert unpack(encoder.encode(t)) == library.encode_ordinary(t), repr(t[:80])


def test_stored_texts_match_library(spark, data_root, ranks, library):
    encoder = bpe.Encoder(ranks)
    for (t,) in spark.read.parquet(f"{data_root}/odd/documents.parquet").select("text").collect():
        assert unpack(encoder.encode(t)) == library.encode_ordinary(t or "")


def test_memory_is_bounded_while_words_in_use_stay(ranks, library, monkeypatch):
    monkeypatch.setattr(bpe, "REMEMBERED_CHUNKS", 50)
    encoder = bpe.Encoder(ranks)
    encoded = []
    monkeypatch.setattr(encoder, "_pieces", lambda chunk, find=encoder._pieces: encoded.append(chunk) or find(chunk))
    for i in range(1000):
        text = f"often {i * 7919:x}"  # made-up words, each seen once
        assert unpack(encoder.encode(text)) == library.encode_ordinary(text)
        assert len(encoder) <= 50 and len(encoder._older) <= 50 and len(encoder._last) < 100
    assert encoded.count("often") == 1


def test_every_token_is_its_own_encoding(ranks):
    vocabulary, rng = bpe.Vocabulary(ranks), random.Random(1)
    for token in rng.sample(list(ranks), 3000):
        assert vocabulary.merged(token) == [ranks[token]]


def test_append_and_replace_equal_encoding_anew(ranks):
    vocabulary, rng = bpe.Vocabulary(ranks), random.Random(6)
    words = ["the", "ing", "tion", "er", "xq", "é", "anti", "s", "able"]
    text = "".join(rng.choices(words, k=200)).encode()
    kept = bpe.PrefixEncoding(vocabulary, text[:300])
    kept.append(text[300:])
    assert kept.ids() == vocabulary.merged(text)
    for _ in range(60):
        start = rng.randrange(len(kept.text))
        stop = min(len(kept.text), start + rng.randint(0, 6))
        kept.replace(start, stop, "".join(rng.choices(words, k=rng.randint(0, 2))).encode())
        assert kept.last == bpe.PrefixEncoding(vocabulary, kept.text).last
        assert kept.ids() == vocabulary.merged(kept.text)


def test_edit_leaves_distant_prefixes_alone():
    short = bpe.Vocabulary({bytes([i]): i for i in range(256)} | {b"ab": 256, b"abc": 257})
    kept = bpe.PrefixEncoding(short, b"abcab" * 1000)
    assert kept.replace(100, 101, b"zz") < 20
    assert kept.last == bpe.PrefixEncoding(short, kept.text).last


def test_round_trip_of_a_table(spark, ranks):
    rows = [(n, t, "kept") for n, t in enumerate(ODD)] + [(99, None, None), (0, "a", "again")]
    df = spark.createDataFrame(rows, "doc_id long, text string, token_ids string")
    coded = bpe.encode(df, ranks)
    assert coded.columns == ["doc_id", "token_ids"]
    back = bpe.decode(coded, ranks)
    assert sorted((r[0], bytes(r[1]).decode()) for r in back.collect()) == sorted((i, t or "") for i, t, _ in rows)
    assert bpe.encode(df.limit(0), ranks).count() == 0
