"""Byte-level BPE encoding and decoding by prefix dynamic programming.

For every prefix of a piece of text there is exactly one token its encoding can
end with. Storing that token per prefix gives the whole encoding by walking
back from the end, lets text be appended without touching what is stored, and
after an edit needs new values only until they agree with the old ones again.
"""

from __future__ import annotations

import base64
import os
import re
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: White space as Unicode defines it.
SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: What the rank files' vocabularies were trained on; each match is encoded alone.
PIECES = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+"
    rf"| ?[^{SPACE}\p{{L}}\p{{N}}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+"
)
#: A run of white space and what follows it. No piece reaches over such a cut.
CHUNKS = rf"[{SPACE}]*[^{SPACE}]+|[{SPACE}]+"
#: Neighbours, and chunks or prefixes, that an encoder remembers.
REMEMBERED, REMEMBERED_CHUNKS = 400_000, 150_000
SHORT = 64
#: Texts that are encoded at once, so that ids of a whole batch never lie in memory twice.
TOGETHER = 256


def parse_ranks(content: bytes) -> dict[bytes, int]:
    """Token bytes to id, from lines of base64 text and rank."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, content.splitlines()) if token}


class Vocabulary:
    """Token ranks with the test that two tokens can stand side by side."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {i: t for t, i in ranks.items()}
        self.longest = max(map(len, ranks))
        self._beside: dict[tuple[int, int], bool] = {}

    def merged(self, text: bytes) -> list[int]:
        """Encode by merging the lowest-ranked neighbours; meant for a few bytes."""
        parts = [text[i : i + 1] for i in range(len(text))]
        while len(parts) > 1:
            rank, at = min((self.ranks.get(a + b, len(self.ranks)), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
            if rank == len(self.ranks):
                break
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return [self.ranks[p] for p in parts]

    def beside(self, a: int, b: int) -> bool:
        """True when the bytes of ``a`` then ``b`` are encoded as just these two."""
        known = self._beside.get((a, b))
        if known is None:
            if len(self._beside) > REMEMBERED:
                self._beside.clear()
            known = self._beside[a, b] = self.merged(self.tokens[a] + self.tokens[b]) == [a, b]
        return known


class PrefixEncoding:
    """The encoding of one piece, kept as the last token of each prefix."""

    def __init__(self, vocabulary: Vocabulary, text: bytes = b""):
        self.vocabulary, self.text, self.last = vocabulary, b"", [-1]
        self.append(text)

    def _last_token(self, end: int) -> int:
        text, ranks, last = self.text, self.vocabulary.ranks, self.last
        for start in range(max(0, end - self.vocabulary.longest), end):
            token = ranks.get(text[start:end])
            if token is not None and (start == 0 or self.vocabulary.beside(last[start], token)):
                return token
        raise ValueError("the vocabulary has no token for some byte")

    def append(self, more: bytes) -> None:
        """Add bytes at the end; what is stored stays as it is."""
        self.text += more
        for end in range(len(self.last), len(self.text) + 1):
            self.last.append(self._last_token(end))

    def replace(self, start: int, stop: int, new: bytes) -> int:
        """Put ``new`` in place of bytes ``start`` to ``stop``; return how many prefixes were worked out anew.

        A prefix's last token depends on the stored tokens of as many prefixes
        before it as the longest token has bytes. Once that many agree with the
        old values, all later ones do.
        """
        old = self.last[stop + 1 :]
        self.text = self.text[:start] + new + self.text[stop:]
        del self.last[start + 1 :]
        agreed = done = 0
        for end in range(start + 1, len(self.text) + 1):
            at = end - (start + len(new)) - 1
            if agreed >= self.vocabulary.longest:
                self.last += old[at:]
                break
            self.last.append(self._last_token(end))
            done += 1
            agreed = agreed + 1 if at >= 0 and old[at] == self.last[end] else 0
        return done

    def ids(self) -> list[int]:
        out, end = [], len(self.text)
        while end:
            out.append(self.last[end])
            end -= len(self.vocabulary.tokens[out[-1]])
        return out[::-1]


class Encoder(dict):
    """Texts to packed token ids; remembers chunks and prefixes it has seen lately, up to a bound."""

    def __init__(self, ranks: dict[bytes, int]):
        super().__init__()
        self.vocabulary = Vocabulary(ranks)
        self._older: dict[str, bytes] = {}
        self._last: dict[bytes, int] = {}
        self._pieces = regex.compile(PIECES).findall
        self._chunks = re.compile(CHUNKS).findall

    def _last_token(self, prefix: bytes) -> int:
        """What the encoding of ``prefix`` ends with; words that begin alike share the answers."""
        token = self._last.get(prefix)
        if token is None:
            ranks, beside = self.vocabulary.ranks, self.vocabulary.beside
            token = ranks.get(prefix)
            start = 0
            while token is None:
                start += 1
                token = ranks.get(prefix[start:])
                if token is not None and not beside(self._last_token(prefix[:start]), token):
                    token = None
            self._last[prefix] = token
        return token

    def _piece(self, data: bytes) -> list[int]:
        if len(data) > SHORT:
            return PrefixEncoding(self.vocabulary, data).ids()
        out = []
        while data:
            out.append(self._last_token(data))
            data = data[: -len(self.vocabulary.tokens[out[-1]])]
        return out[::-1]

    def __missing__(self, chunk: str) -> bytes:
        packed = self._older.get(chunk)
        if packed is None:
            if len(self._last) >= REMEMBERED_CHUNKS:
                self._last.clear()
            packed = array("I", [i for piece in self._pieces(chunk) for i in self._piece(piece.encode())]).tobytes()
        if len(chunk) <= SHORT:  # longer ones seldom come again
            if len(self) >= REMEMBERED_CHUNKS:
                # What is in use returns from here; the rest goes the next time.
                self._older = dict(self)
                self.clear()
            self[chunk] = packed
        return packed

    def encode(self, text: str | None) -> bytes:
        """Ids as little-endian unsigned 32-bit integers; none for a null text."""
        return b"".join(map(self.__getitem__, self._chunks(text or "")))


def read_ranks(spark: SparkSession, folder: str | None = None, name: str = "byte_bpe_50k.tiktoken") -> dict[bytes, int]:
    """Read a rank file from ``folder``, by default the one TOKENIZER_DIR names.

    Read through Spark, so the folder may be in any store that Spark reaches.
    """
    path = os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
    if "://" not in path:
        with open(path, "rb") as f:
            return parse_ranks(f.read())
    return parse_ranks(bytes(spark.read.format("binaryFile").load(path).first()["content"]))


def encode(df: DataFrame, ranks: dict[bytes, int], text_col: str = "text", ids_col: str = "token_ids") -> DataFrame:
    """Replace ``text_col`` by its token ids, packed as little-endian unsigned 32-bit integers.

    Special tokens' strings are ordinary text. A null or empty text gives no
    ids. All other columns stay; one named ``ids_col`` is replaced.
    """
    shared = df.sparkSession.sparkContext.broadcast(ranks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(shared.value)
        for whole in batches:
            for first in range(0, whole.num_rows, TOGETHER):
                b = whole.slice(first, TOGETHER)
                ids = pa.array([encoder.encode(t.as_py()) for t in b[text_col]], pa.binary())
                yield pa.RecordBatch.from_arrays([*(b[c] for c in others), ids], [*others, ids_col])

    others = [c for c in df.columns if c not in (text_col, ids_col)]
    schema = df.select(*others).schema.add(ids_col, "binary")
    return df.select(*others, text_col).mapInArrow(run, schema)


def decode(df: DataFrame, ranks: dict[bytes, int], ids_col: str = "token_ids", text_col: str = "text") -> DataFrame:
    """Replace packed ids by the bytes they stand for; the inverse of ``encode``.

    The result is binary: ids cut from a longer list need not be whole
    characters. Cast it to a string where they are.
    """
    shared = df.sparkSession.sparkContext.broadcast(ranks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = {i: t for t, i in shared.value.items()}
        for b in batches:
            ids = (np.frombuffer(x.as_py() or b"", "<u4").tolist() for x in b[ids_col])
            text = pa.array([b"".join(map(tokens.__getitem__, x)) for x in ids], pa.binary())
            yield pa.RecordBatch.from_arrays([*(b[c] for c in others), text], [*others, text_col])

    others = [c for c in df.columns if c not in (text_col, ids_col)]
    schema = df.select(*others).schema.add(text_col, "binary")
    return df.select(*others, ids_col).mapInArrow(run, schema)
