"""Collocations: phrases whose words stand together far more often than by chance.

Phrases grow word by word. The occurrences of all frequent phrases of one length
are kept as a sorted relation of places; two that start at adjacent places of a
piece of text join into one that is a word longer. These are counted by group, and
only occurrences of frequent ones are kept for the next length.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rechargeflow.config import stored_copy
from rechargeflow.llm.hash_filter import can_hold, hash_filter

#: Text that is cut into words at once, in bytes, and hashed at once.
TOGETHER, HASHED = 1 << 20, 1 << 17
BASE, JOIN, MIX = 0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93, 0xBF58476D1CE4E5B9
UNMIX = pow(MIX, -1, 1 << 64)
WORD, BLANK, BREAK = range(3)


def _bytes() -> tuple[np.ndarray, np.ndarray]:
    """What each byte is, and the byte with A-Z in lower case."""
    kinds = np.full(256, WORD, np.uint8)
    kinds[[0x20, 0x09]] = BLANK
    kinds[[*b".,;:!?", 0x0A, 0x0B, 0x0C, 0x0D]] = BREAK
    return kinds, np.frombuffer(bytes(range(256)).lower(), np.uint8)


KINDS, LOWER = _bytes()


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    out = []
    for base in (BASE, pow(BASE, -1, 1 << 64)):
        row = np.full(size, base, np.uint64)
        row[0] = 1
        out.append(np.cumprod(row, dtype=np.uint64))
    return out[0], out[1]


def _mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(32))) * np.uint64(MIX)
    return h ^ (h >> np.uint64(32))


def _unmixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(32))) * np.uint64(UNMIX)
    return h ^ (h >> np.uint64(32))


def joined_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The key of a phrase from those of all its words but the last, and all but the first."""
    return _mixed(left * np.uint64(JOIN) + right)


def right_keys(key: np.ndarray, left: np.ndarray) -> np.ndarray:
    """The second part of ``joined_keys``."""
    return _unmixed(key) - left * np.uint64(JOIN)


def split_words(data: bytes, seed: int = 0) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, bytes]:
    """Every word's key, start, end and place, and the lower-cased text.

    Places of neighbours differ by 1 within a piece of text, and by more across its end.
    """
    low = LOWER[np.frombuffer(data, np.uint8)]
    kinds = KINDS[low]
    edge = np.flatnonzero(np.diff(kinds == WORD, prepend=False, append=False))
    starts, ends = edge[::2], edge[1::2]
    places = np.arange(len(starts)) + np.cumsum(kinds == BREAK)[starts]
    keys = np.zeros(len(starts), np.uint64)
    first = 0
    while first < len(starts):
        # As many whole words as fit, at least one.
        last = max(first + 1, int(np.searchsorted(ends, starts[first] + HASHED, side="right")))
        begin, end = int(starts[first]), int(ends[last - 1])
        up, down = _powers(max(HASHED, 1 << (end - begin).bit_length()))
        letters = low[begin:end].astype(np.uint64) + np.uint64(seed + 1)
        letters[kinds[begin:end] != WORD] = 0
        at = starts[first:last] - begin
        keys[first:last] = _mixed(np.add.reduceat(letters * up[: end - begin], at) * down[at])
        first = last
    return keys, starts, ends, places, low.tobytes()


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, bytes]]:
    """Texts of one language at a time, joined by a break up to about ``TOGETHER`` bytes."""
    held: dict[str, list[bytes]] = {}
    sizes: dict[str, int] = {}
    for b in batches:
        for kind, text in zip(b["kind"].to_pylist(), b["text"].to_pylist()):
            if text:
                held.setdefault(kind, []).append(text)
                sizes[kind] = sizes.get(kind, 0) + len(text)
                if sizes[kind] >= TOGETHER:
                    yield kind, b"\n".join(held.pop(kind))
                    sizes.pop(kind)
    for kind, some in held.items():
        yield kind, b"\n".join(some)


def _long(values: np.ndarray) -> pa.Array:
    return pa.array(values.view(np.int64))


def _relation(kind: str, keys: np.ndarray, places: np.ndarray) -> pa.RecordBatch:
    """One row: occurrences in order, each with its key and its distance from the one before.

    Only distances of 1 matter, so larger ones are stored as 2.
    """
    ends = pa.array([0, len(keys)], pa.int32())
    steps = np.minimum(np.diff(places, prepend=-2), 2).astype(np.int8)
    lists = [pa.ListArray.from_arrays(ends, x) for x in (_long(keys), pa.array(steps))]
    return pa.RecordBatch.from_arrays([pa.array([kind], pa.string()), *lists], ["kind", "keys", "steps"])


_RELATION = "kind string, keys array<long>, steps array<tinyint>"
#: One row has the places of a megabyte of text. The Parquet writer looks at sizes only every
#: 100 rows unless told otherwise, and readers hold a whole page and row group in memory.
_LONG_ROWS = {"parquet.page.size.row.check.min": "1", "parquet.page.size.row.check.max": "1", "parquet.block.size": str(8 << 20)}


def _grown(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, np.ndarray, np.ndarray, np.ndarray]]:
    """(language, keys, first parts' keys, places) of the phrases that are one word longer."""
    for b in batches:
        for n, kind in enumerate(b["kind"].to_pylist()):
            keys = b["keys"][n].values.to_numpy().view(np.uint64)
            steps = b["steps"][n].values.to_numpy()
            at = np.flatnonzero(steps[1:] == 1)
            yield kind, joined_keys(keys[at], keys[at + 1]), keys[at], np.cumsum(steps, dtype=np.int64)[at]


def _frequent(counts: DataFrame, min_count: int) -> tuple[DataFrame, np.ndarray | None]:
    """Stored groups that are frequent enough, and a filter of their keys."""
    found = stored_copy(counts.where(F.col("n") >= min_count), "frequent-phrases")
    number = found.count()
    return found, hash_filter(found, "key", number) if number else None


def _text_groups(texts: DataFrame, seed: int) -> DataFrame:
    """(kind, key, phrase, n) of every word."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for kind, data in _texts(batches):
            keys, starts, ends, _, low = split_words(data, seed)
            some, at, n = np.unique(keys, return_index=True, return_counts=True)
            words = [low[s:e] for s, e in zip(starts[at].tolist(), ends[at].tolist())]
            yield pa.RecordBatch.from_arrays(
                [pa.array([kind] * len(some), pa.string()), _long(some), pa.array(words, pa.binary()).cast(pa.string()), pa.array(n)],
                ["kind", "key", "phrase", "n"])

    found = texts.mapInArrow(run, "kind string, key long, phrase string, n long")
    return found.groupBy("kind", "key").agg(F.min("phrase").alias("phrase"), F.max("phrase").alias("_other"), F.sum("n").alias("n"))


def _count_grown(relation: DataFrame) -> DataFrame:
    """(kind, key, n) of the phrases that are one word longer."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for kind, keys, _, _ in _grown(batches):
            some, n = np.unique(keys, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array([kind] * len(some), pa.string()), _long(some), pa.array(n)], ["kind", "key", "n"])

    # Most pairs are rare, so summing them again before the shuffle would only take memory.
    found = relation.mapInArrow(run, "kind string, key long, n long").repartition("kind", "key")
    return found.groupBy("kind", "key").agg(F.sum("n").alias("n"))


def _new_parts(batches: Iterator[pa.RecordBatch], bits: np.ndarray) -> Iterator[tuple[str, np.ndarray, np.ndarray]]:
    """(language, keys, first parts' keys) of phrases that the filter holds, each only where it first occurs.

    A phrase whose first part differs from the one given before is given again.
    """
    given: dict[str, tuple[np.ndarray, np.ndarray]] = {}
    none = np.zeros(0, np.uint64)
    for kind, keys, left, _ in _grown(batches):
        kept = can_hold(bits, keys)
        keys, at = np.unique(keys[kept], return_index=True)
        left = left[kept][at]
        known, parts = given.get(kind, (none, none))
        at = np.searchsorted(known, keys)
        old = np.zeros(len(keys), bool)
        inside = at < len(known)
        old[inside] = known[at[inside]] == keys[inside]
        same = old.copy()
        same[old] = parts[at[old]] == left[old]
        given[kind] = np.insert(known, at[~old], keys[~old]), np.insert(parts, at[~old], left[~old])
        yield kind, keys[~same], left[~same]


def _with_parts(found: DataFrame, relation: DataFrame, bits: np.ndarray) -> DataFrame:
    """Add the key of all words but the last to frequent groups: ``left``, and ``_other`` if it differs somewhere."""
    shared = found.sparkSession.sparkContext.broadcast(bits)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for kind, keys, left in _new_parts(batches, shared.value):
            yield pa.RecordBatch.from_arrays([pa.array([kind] * len(keys), pa.string()), _long(keys), _long(left)], ["kind", "key", "left"])

    parts = relation.mapInArrow(run, "kind string, key long, left long").groupBy("kind", "key")
    return found.join(parts.agg(F.min("left").alias("left"), F.max("left").alias("_other")), ["kind", "key"])


def _clash(found: DataFrame, one: str) -> bool:
    """Whether two different groups have the same key."""
    return not found.where(F.col(one) != F.col("_other")).isEmpty()


def _with_text(found: DataFrame, shorter: DataFrame) -> DataFrame:
    """Write out phrases, given those that are one word shorter."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            key, left = (b[c].to_numpy().view(np.uint64) for c in ("key", "left"))
            yield b.append_column("right", _long(right_keys(key, left)))

    parts = found.select("kind", "key", "left", "n").mapInArrow(run, "kind string, key long, left long, n long, right long")
    left = shorter.select("kind", F.col("key").alias("left"), F.col("phrase").alias("_first"))
    right = shorter.select("kind", F.col("key").alias("right"), F.substring_index("phrase", " ", -1).alias("_last"))
    whole = parts.join(left, ["kind", "left"]).join(right, ["kind", "right"])
    return whole.select("kind", "key", F.concat_ws(" ", "_first", "_last").alias("phrase"), "n")


def phrase_counts(
    docs: DataFrame, min_count: int, most_words: int, text_col: str, lang_col: str, seed: int = 0
) -> tuple[DataFrame, DataFrame]:
    """(kind, phrase, words, n) of every frequent phrase, single words included, and (kind, total) words.

    Groups are named by 64-bit hashes. Where two different frequent groups turn out to have
    one hash, all is counted again with another seed.
    """
    kind = F.coalesce(F.col(lang_col).cast("string"), F.lit("und"))
    texts = docs.select(kind.alias("kind"), F.col(text_col).cast("binary").alias("text"))
    words = stored_copy(_text_groups(texts, seed), "word-counts")
    totals = words.groupBy("kind").agg(F.sum("n").alias("total"))
    found, bits = _frequent(words, min_count)
    clash = _clash(found, "phrase")
    lengths = [found.select("kind", "key", "phrase", "n", F.lit(1).alias("words"))]
    relation = None
    for size in range(2, most_words + 1):
        if bits is None or clash:
            break
        shared = docs.sparkSession.sparkContext.broadcast(bits)

        def first_places(batches, shared=shared):
            for kind, data in _texts(batches):
                keys, _, _, places, _ = split_words(data, seed)
                kept = can_hold(shared.value, keys)
                yield _relation(kind, keys[kept], places[kept])

        def next_places(batches, shared=shared):
            for kind, keys, _, places in _grown(batches):
                kept = can_hold(shared.value, keys)
                yield _relation(kind, keys[kept], places[kept])

        relation = texts.mapInArrow(first_places, _RELATION) if relation is None else relation.mapInArrow(next_places, _RELATION)
        relation = stored_copy(relation, "phrase-places", **_LONG_ROWS)
        found, bits = _frequent(_count_grown(relation), min_count)
        if bits is None:
            break
        found = stored_copy(_with_parts(found, relation, bits), "phrase-parts")
        clash = _clash(found, "left")
        written = stored_copy(_with_text(found, lengths[-1]), "phrases")
        lengths.append(written.withColumn("words", F.lit(size)))
    if clash:
        return phrase_counts(docs, min_count, most_words, text_col, lang_col, seed + 1)
    return reduce(DataFrame.unionByName, lengths).drop("key"), totals


def _wide(column: str) -> Column:
    return F.col(column).cast("decimal(38,0)")


def collocations(
    docs: DataFrame,
    min_count: int = 100,
    most_words: int = 5,
    top: int = 2000,
    text_col: str = "text",
    lang_col: str = "lang",
) -> DataFrame:
    """The ``top`` phrases of each language by how much more often they occur than by chance.

    A-Z are lower-cased; pieces of text end at ``. , ; : ! ?`` and line ends, and
    words are separated by blanks and tabs. Phrases of 2 to ``most_words`` words that occur
    ``min_count`` times are candidates. Cut in two, a phrase that occurs ``a`` times
    among ``n`` words scores floor(1000 a n / (l r)), with ``l`` and ``r`` the counts of both
    parts; its worst cut decides. A phrase that never occurs outside a longer candidate
    is dropped. A null language is ``und``; null and empty texts hold nothing.
    """
    counts, totals = phrase_counts(docs, min_count, most_words, text_col, lang_col)
    counts = stored_copy(counts, "phrase-counts")
    found = counts.where("words > 1").withColumnRenamed("n", "a")
    # If any longer candidate occurs as often, so does one that is a single word longer.
    ends = F.array(F.expr("substring_index(phrase, ' ', words - 1)"), F.expr("substring_index(phrase, ' ', 1 - words)"))
    longer = found.where("words > 2").select("kind", F.explode(ends).alias("phrase"), F.col("a").alias("_a"))
    longer = longer.groupBy("kind", "phrase").agg(F.max("_a").alias("_longer"))
    kept = found.join(longer, ["kind", "phrase"], "left").where("_longer is null or _longer < a")
    cuts = kept.select("kind", "phrase", "a", "words", F.explode(F.expr("sequence(1, words - 1)")).alias("cut"))
    cuts = cuts.withColumn("_left", F.expr("substring_index(phrase, ' ', cut)"))
    cuts = cuts.withColumn("_right", F.expr("substring_index(phrase, ' ', cut - words)"))
    for part, name in (("_left", "l"), ("_right", "r")):
        cuts = cuts.join(counts.select("kind", F.col("phrase").alias(part), F.col("n").alias(name)), ["kind", part])
    scored = cuts.join(totals, "kind")
    scored = scored.withColumnRenamed("total", "n").withColumn("_above", (_wide("a") * 1000 * _wide("n")).cast("decimal(38,0)"))
    scored = scored.withColumn("_below", (_wide("l") * _wide("r")).cast("decimal(38,0)")).withColumn("score", F.expr("_above div _below"))
    worst = scored.groupBy("kind", "phrase", "a", "n").agg(F.min(F.struct("score", "cut", "l", "r")).alias("_worst"))
    rows = worst.select("kind", "phrase", "a", "n", "_worst.l", "_worst.r", "_worst.score")
    best = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    # First the best of each part of a language, so that no task sorts all phrases of one.
    part = F.pmod(F.xxhash64("phrase"), F.lit(64))
    rows = rows.withColumn("_part", part)
    rows = rows.withColumn("rank", F.row_number().over(Window.partitionBy("kind", "_part").orderBy(*best))).where(F.col("rank") <= top)
    ranked = rows.withColumn("rank", F.row_number().over(Window.partitionBy("kind").orderBy(*best)).cast("long"))
    return ranked.where(F.col("rank") <= top).select(F.col("kind").alias("lang"), "rank", "phrase", "a", "l", "r", "n", "score")
