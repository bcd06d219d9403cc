"""Near-duplicate documents by SimHash and covering locality-sensitive hashing.

A document's 64-bit fingerprint holds, for each bit, what the majority of its
word shingles' hashes say. Documents are linked when their fingerprints differ
in at most ``max_bits`` bits. Candidates come from a covering family of bit
masks: whatever ``max_bits`` positions two fingerprints differ in, at least one
mask hides all of them, so every pair within the radius shares a bucket.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rechargeflow.config import stored_copy
from rechargeflow.llm.buckets import block_pairs, runs, spanning_links
from rechargeflow.llm.components import components

BITS = 64
SEED = 42
MOST_BITS = 7
CHUNK = 60_000


def fingerprint(text: bytes | None, shingle_words: int) -> int:
    """The fingerprint of one text, unsigned; 0 for a text without words.

    A-Z are lower-cased and words are separated by ASCII white space. Texts
    shorter than a shingle are hashed whole. A bit is 1 when more than half of
    the shingles' XXH64 hashes have it; repeated shingles count each time.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    last = min(shingle_words, len(words)) - 1
    starts, ends = starts[: len(words) - last].tolist(), ends[last:].tolist()
    digest = xxhash.xxh64_intdigest
    ones = np.zeros(BITS, np.int64)
    for at in range(0, len(starts), CHUNK):
        spans = zip(starts[at : at + CHUNK], ends[at : at + CHUNK])
        hashes = np.array([digest(joined[s:e], SEED) for s, e in spans], "<u8")
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * ones > len(starts), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, fingerprint) of every document, the fingerprint as a signed long."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            prints = np.array([fingerprint(t.as_py(), shingle_words) for t in b["text"]], np.uint64)
            yield pa.RecordBatch.from_arrays([b["id"], pa.array(prints.view(np.int64))], ["id", "fingerprint"])

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("binary").alias("text"))
    return rows.mapInArrow(run, "id long, fingerprint long")


def covering_masks(max_bits: int) -> list[int]:
    """Masks such that any ``max_bits`` positions are all zero in one of them.

    Position i gets a nonzero binary vector of length ``max_bits`` + 1; mask v
    keeps the positions whose vector has an odd overlap with v. The vectors of
    any ``max_bits`` positions leave some v that overlaps none of them oddly.
    """
    if not 0 <= max_bits <= MOST_BITS:
        raise ValueError(f"max_bits must be 0 to {MOST_BITS}: the number of masks doubles with each bit")
    vectors = (1 << (max_bits + 1)) - 1
    return [
        sum(1 << i for i in range(BITS) if ((i % vectors + 1) & v).bit_count() % 2)
        for v in range(1, vectors + 1)
    ]


def _signed(mask: int) -> int:
    return mask - (1 << BITS) if mask >> (BITS - 1) else mask


def fingerprint_links(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links (a, b) that connect all fingerprints within ``max_bits`` bits.

    ``prints`` holds each ``fingerprint`` once.
    """
    tables = F.array(*[
        F.xxhash64(F.lit(n), F.col("fingerprint").bitwiseAND(F.lit(_signed(m)).cast("long")))
        for n, m in enumerate(covering_masks(max_bits))
    ])
    rows = prints.select("fingerprint", F.explode(tables).alias("bucket"))

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for one, other in runs(batches, lambda t: {"id": t["fingerprint"].to_numpy()}):
            left, right = (x["id"].view(np.uint64) for x in (one, one if other is None else other))
            near = np.bitwise_count(left[:, None] ^ right[None, :]) <= max_bits
            a, b = spanning_links(near, one["id"], None if other is None else other["id"])
            if len(a):
                yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    return block_pairs(rows, "fingerprint").mapInArrow(link, "a long, b long")


def near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_bits: int = 4, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """(id, ``fingerprint``, ``component_id``) for every document.

    ``component_id`` is the smallest id reachable over links. Equal texts share
    a fingerprint, and the graph's nodes are fingerprints, so copies are never
    compared. A null text counts as empty; texts without words all have
    fingerprint 0 and are linked like any other. Repeated ids give a row each;
    rows without an id get the component of their text.
    """
    prints = stored_copy(fingerprints(docs, shingle_words, id_col, text_col), "fingerprints")
    classes = prints.groupBy("fingerprint").agg(F.min("id").alias("_least"))
    roots = components(fingerprint_links(classes.select("fingerprint"), max_bits))
    classes = classes.join(roots, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "_least", F.coalesce("root", "fingerprint").alias("root")
    )
    least = classes.groupBy("root").agg(F.min("_least").alias("component_id"))
    classes = classes.join(least, "root").select("fingerprint", "component_id")
    return prints.join(classes, "fingerprint", "left").select(
        F.col("id").alias(id_col), "fingerprint", "component_id"
    )
