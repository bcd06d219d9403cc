"""Removing passages that an earlier document already has, exact to the word.

A passage is a number of words in a row. Each run of that many words is a
window, and a word goes if a window around it stands in an earlier document.
Windows are named by 96 bits of two hashes, so that different ones don't meet
even among 10^13 of them. Most text stands in one document only, so a first
reading finds short phrases that occur again, and a second one compares only
windows around such phrases. In scripts without spaces between words, each
character counts as a word.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from unicodedata import category

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rechargeflow.llm.columns import unused_names

BASE = 0x9E3779B97F4A7C15
#: Characters hashed together; a longer text is hashed alone.
TOGETHER = 1 << 17
#: Bits that tell which phrases occur again; when they fill up, more windows are compared, with the same result.
PHRASE_BITS = 1 << 28
#: Thai to Burmese, Khmer, Tai scripts, Balinese, Chinese and Japanese with Yi, Javanese, and their extensions.
SPACELESS = (
    (0xE00, 0x10A0),
    (0x1780, 0x1800),
    (0x1950, 0x1AB0),
    (0x1B00, 0x1B80),
    (0x2E80, 0x3000),
    (0x3001, 0x3130),
    (0x3190, 0x4DC0),
    (0x4E00, 0xA4D0),
    (0xA980, 0xAA00),
    (0xAA60, 0xAAE0),
    (0xF900, 0xFB00),
    (0xFF66, 0xFFA0),
    (0x1B000, 0x1B170),
    (0x20000, 0x32400),
)
SPACE, LETTER, ALONE, MARK = range(4)


def _kinds() -> np.ndarray:
    """What each code point is: white space, part of a word, a word of its own, or a mark on such a one."""
    kinds = np.full(0x110000, LETTER, np.uint8)
    kinds[:0x3001] = [LETTER if not chr(p).isspace() else SPACE for p in range(0x3001)]
    for low, high in SPACELESS:
        kinds[low:high] = [MARK if category(chr(p))[0] == "M" else ALONE for p in range(low, high)]
    return kinds


KINDS = _kinds()


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of ``BASE`` and of its inverse, modulo 2^64."""
    out = []
    for base in (BASE, pow(BASE, -1, 1 << 64)):
        row = np.full(size, base, np.uint64)
        row[0] = 1
        out.append(np.cumprod(row, dtype=np.uint64))
    return out[0], out[1]


def _mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def word_starts(points: np.ndarray, begins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where words start in joined texts, and which characters are white space."""
    kinds = KINDS[points]
    before = np.zeros_like(kinds)
    before[1:] = kinds[:-1]
    before[begins[begins < len(points)]] = SPACE
    start = (kinds == ALONE) | ((kinds == LETTER) & (before != LETTER)) | ((kinds == MARK) & (before == SPACE))
    return np.flatnonzero(start), kinds == SPACE


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "replace"), "<u4")


def windows(texts: list[str], size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Every window of ``size`` words: two hashes, its phrase, its text's number and its first word's place there.

    The phrase is the one with the smallest hash among those in the window,
    so equal windows have equal phrases.
    """
    sizes = np.array([len(t) for t in texts])
    begins = np.cumsum(sizes) - sizes
    points = code_points("".join(texts))
    starts, blank = word_starts(points, begins)
    count = len(starts) - size + 1
    if count < 1:
        none = np.zeros(0, np.int64)
        return none.view(np.uint64), none.astype(np.int32), none.view(np.uint64), none, none
    up, down = _powers(max(TOGETHER * 2, 1 << len(points).bit_length()))
    letters = points.astype(np.uint64)
    letters[blank] = 0
    letters *= up[: len(points)]
    words = _mixed(np.add.reduceat(letters, starts) * down[starts])
    others = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_mixed(words + np.uint64(BASE)) * up[: len(words)])])
    checks = (_mixed((others[size:] - others[:-size]) * down[:count]) >> np.uint64(32)).astype(np.uint32).view(np.int32)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words * up[: len(words)])])
    keys = _mixed((sums[size:] - sums[:-size]) * down[:count])
    short = max(size * 2 // 5, 1)
    least = _mixed((sums[short:] - sums[:-short]) * down[: len(words) - short + 1])
    reach = 1
    while reach < size - short + 1:
        step = min(reach, size - short + 1 - reach)
        least = np.minimum(least[:-step], least[step:])
        reach += step
    first_word = np.searchsorted(starts, begins)
    owner = np.repeat(np.arange(len(texts)), np.diff(first_word, append=len(starts)))
    whole = np.flatnonzero(owner[:count] == owner[size - 1 :])
    owner = owner[whole]
    return keys[whole], checks[whole], least[whole], owner, whole - first_word[owner]


def stretches(phrases: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """Where runs of neighbouring windows with one phrase begin."""
    new = np.ones(len(phrases), bool)
    new[1:] = (phrases[1:] != phrases[:-1]) | (owner[1:] != owner[:-1])
    return np.flatnonzero(new)


def _together(texts: pa.Array) -> Iterator[tuple[int, list[str]]]:
    """Texts in groups of about ``TOGETHER`` characters, each with its first row."""
    some, chars, first = [], 0, 0
    for n, text in enumerate(texts):
        text = text.as_py() or ""
        if some and chars + len(text) > TOGETHER:
            yield first, some
            some, chars, first = [], 0, n
        some.append(text)
        chars += len(text)
    if some:
        yield first, some


def _repeated_phrases(docs: DataFrame, size: int) -> np.ndarray:
    """Two bits for each slot of phrases: one occurs again in the same stretch of text, or in different ones."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for _, texts in _together(b["text"]):
                keys, _, phrases, owner, _ = windows(texts, size)
                at = stretches(phrases, owner)
                if len(at):
                    stretch = np.add.reduceat(keys, at) + keys[at] * np.uint64(2)
                    yield pa.RecordBatch.from_arrays([pa.array(phrases[at].view(np.int64)), pa.array(stretch.view(np.int64))], ["phrase", "stretch"])

    found = docs.select("text").mapInArrow(run, "phrase long, stretch long").groupBy("phrase")
    again = found.agg(F.count("*").alias("n"), F.min("stretch").alias("low"), F.max("stretch").alias("high")).where("n > 1")
    bit = F.pmod("phrase", F.lit(PHRASE_BITS // 2)) * 2 + (F.col("low") < F.col("high")).cast("long") + 1
    blocks = again.select(bit.alias("bit")).groupBy(F.bitmap_bucket_number("bit").alias("block"))
    bits = np.zeros((PHRASE_BITS // 32768, 4096), np.uint8)
    for block, some in blocks.agg(F.bitmap_construct_agg(F.bitmap_bit_position("bit"))).toLocalIterator():
        bits[block - 1] = np.frombuffer(some, np.uint8)
    return bits.ravel()


def _has_bit(bits: np.ndarray, bit: np.ndarray) -> np.ndarray:
    return (bits[bit >> 3] >> (bit & 7).astype(np.uint8)) & 1 > 0


def _candidates(docs: DataFrame, size: int) -> DataFrame:
    """(id, key, check, place, size): ``size`` words from ``place`` on that may stand elsewhere too.

    Where a phrase always stands in the same stretch of text, the first
    window is named for the whole stretch.
    """
    shared = docs.sparkSession.sparkContext.broadcast(_repeated_phrases(docs, size))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for first, texts in _together(b["text"]):
                keys, checks, phrases, owner, place = windows(texts, size)
                at = stretches(phrases, owner)
                lengths = np.diff(at, append=len(keys))
                slot = phrases[at].view(np.int64) % (PHRASE_BITS // 2) * 2
                varied = _has_bit(shared.value, slot + 1)
                same = ~varied & _has_bit(shared.value, slot)
                rows = np.concatenate([at[same], np.flatnonzero(np.repeat(varied, lengths))])
                sizes = np.full(len(rows), size, np.int32)
                sizes[: same.sum()] += (lengths[same] - 1).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [
                        b["id"].take(pa.array(owner[rows] + first)),
                        pa.array(keys[rows].view(np.int64)),
                        pa.array(checks[rows]),
                        pa.array(place[rows].astype(np.int32)),
                        pa.array(sizes),
                    ],
                    ["id", "key", "check", "place", "size"],
                )

    return docs.mapInArrow(run, f"id {docs.schema['id'].dataType.simpleString()}, key long, check int, place int, size int")


def without_words(text: str, places: np.ndarray, sizes: np.ndarray) -> tuple[str, int]:
    """The text without the words of the given ranges, and their number.

    White space goes with the word before it, at the start of the text with the first word.
    """
    starts, _ = word_starts(code_points(text), np.zeros(1, np.int64))
    depth = np.zeros(len(starts) + 1, np.int64)
    np.add.at(depth, places, 1)
    np.add.at(depth, places + sizes, -1)
    gone = np.cumsum(depth[:-1]) > 0
    cuts = [0, *starts[1:].tolist(), len(text)]
    turns = np.flatnonzero(np.diff(gone, prepend=True, append=True)).tolist()
    return "".join(text[cuts[a] : cuts[b]] for a, b in zip(turns[::2], turns[1::2])), int(gone.sum())


def remove_repeated_passages(
    docs: DataFrame, min_words: int = 30, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """All columns of ``docs``, with repeated passages gone from the text.

    Adds ``words_removed``. The document with the smallest id keeps a passage;
    a document that repeats others entirely ends up empty. Shorter common
    passages, such as a licence line or a usual opening, stay, and so does what
    a document repeats only within itself. Null and empty texts stay as they
    are, and so do rows without an id. Rows with the same id count as one
    document. A column named ``words_removed`` is replaced.

    Each window points to the first document that has it, not to all others, so
    a passage in very many documents costs a row per window for each of them.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where("id is not null")
    # Hashing the windows again for the join takes less than storing them.
    found = _candidates(texts, min_words)
    first = found.groupBy("key", "check").agg(F.min("id").alias("document"))
    earlier = (
        found.join(first, ["key", "check"])
        .where("id > document")
        .groupBy("id")
        .agg(F.collect_list(F.struct("place", "size")).alias("_earlier"))
    )
    others = [c for c in docs.columns if c not in (text_col, "words_removed")]
    ranges, key = unused_names(docs, "_earlier", "_id")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            texts, removed = [], []
            for text, earlier in zip(b[text_col], b[ranges]):
                text, gone = text.as_py(), 0
                if text and earlier.is_valid:
                    text, gone = without_words(text, *(earlier.values.field(c).to_numpy() for c in ("place", "size")))
                texts.append(text)
                removed.append(gone)
            yield pa.RecordBatch.from_arrays(
                [*(b[c] for c in others), pa.array(texts, pa.string()), pa.array(removed, pa.int64())],
                [*others, text_col, "words_removed"],
            )

    joined = docs.select(*others, text_col).join(
        earlier.select(F.col("id").alias(key), F.col("_earlier").alias(ranges)), F.col(id_col) == F.col(key), "left"
    )
    schema = docs.select(*others, text_col).schema.add("words_removed", "long")
    cleaned = joined.drop(key).mapInArrow(run, schema)
    return cleaned.select(*(c for c in docs.columns if c != "words_removed"), "words_removed")
