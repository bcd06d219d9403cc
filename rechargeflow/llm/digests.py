"""Document fingerprints from improbable features.

Every 16-byte window of a text is ranked by how unusual its entropy is. Windows
that stand out among their neighbours are features. They are inserted into a
chain of Bloom filters, and two documents are as alike as their filters overlap
beyond chance.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

WINDOW = 16
#: A window is compared with its neighbours in stretches of so many windows, and must stand out in so many of these.
STRETCH, POPULAR = 64, 16
#: Texts of fewer bytes have too few windows to choose from, so all of them are features. A
#: longer text's features are some of its windows, and likeness asks how many the smaller set shares.
SHORT = 128
FILTER_BITS, HASHES = 2048, 5
PER_FILTER = 160
#: Entropy in bits that windows of prose mostly have, and below which a window says nothing.
USUAL, POOR = 3.3, 1.0
TOGETHER = 300_000
SCALE = 1 << 20


def _steps() -> np.ndarray:
    """What the k-th copy of a byte adds to the sum of n log n over byte counts."""
    n = np.arange(WINDOW + 2, dtype=np.float64)
    total = np.rint(n * np.log2(np.maximum(n, 1)) * SCALE).astype(np.int64)
    return np.diff(total)


STEPS = _steps()


def window_entropy(data: np.ndarray) -> np.ndarray:
    """Entropy in bits of each window, updated from one to the next in exact integers."""
    before, after = np.zeros((2, len(data)), np.uint8)
    for lag in range(1, WINDOW):
        same = (data[lag:] == data[:-lag]).view(np.uint8)
        before[lag:] += same
        after[:-lag] += same
    first = np.bincount(data[:WINDOW], minlength=256)
    start = sum(int(STEPS[:n].sum()) for n in first)
    change = STEPS[before[WINDOW:]] - STEPS[after[: len(data) - WINDOW]]
    sums = np.concatenate([[start], start + np.cumsum(change)])
    return np.log2(WINDOW) - sums / (WINDOW * SCALE)


def _features(texts: list[bytes]) -> list[np.ndarray]:
    """Starts of the selected windows in each text; every text has at least ``WINDOW`` bytes."""
    gap = bytes(STRETCH)
    data = np.frombuffer(gap + gap.join(texts) + gap * 2, np.uint8)
    sizes = np.array([len(t) for t in texts])
    begins = STRETCH + np.concatenate([[0], np.cumsum(sizes[:-1] + STRETCH)])
    entropy = window_entropy(data)
    rarity = (np.abs(entropy - USUAL) * 1000).astype(np.int64)
    rarity[entropy < POOR] = 0
    key = ((8000 - rarity) << 32) | np.arange(len(rarity))
    inside = np.zeros(len(key) + 1, np.int8)
    inside[begins] += 1
    inside[begins + sizes - WINDOW + 1] -= 1
    key[np.cumsum(inside[:-1]) == 0] |= 1 << 60  # windows that reach over the end of a text
    least, reach = key, 1
    while reach < STRETCH:
        least = np.minimum(least[:-reach], least[reach:])
        reach *= 2
    least = least[least < 1 << 60] & 0xFFFFFFFF
    chosen = np.flatnonzero(np.bincount(least, minlength=1) >= POPULAR)
    edges = np.searchsorted(chosen, np.append(begins, len(data)))
    return [chosen[a:b] - s for a, b, s in zip(edges[:-1], edges[1:], begins)]


def _filters(features: list[bytes]) -> str:
    """The chain of filters as base64 text; repeated features count once."""
    hashes = np.array([xxhash.xxh64_intdigest(f) for f in dict.fromkeys(features)], np.uint64)
    chain = np.zeros((-(-len(hashes) // PER_FILTER), FILTER_BITS), np.uint8)
    for k in range(HASHES):
        bits = (hashes >> np.uint64(11 * k)) % np.uint64(FILTER_BITS)
        chain[np.arange(len(hashes)) // PER_FILTER, bits.astype(np.int64)] = 1
    return base64.b64encode(np.packbits(chain, axis=1).tobytes()).decode()


def digests(texts: list[bytes]) -> list[str]:
    """One fingerprint per text, which depends on that text alone; an empty text's is empty."""
    out = [_filters([t[p : p + WINDOW] for p in range(max(1, len(t) - WINDOW + 1))]) if 0 < len(t) < SHORT else "" for t in texts]
    long = [n for n, t in enumerate(texts) if len(t) >= SHORT]
    start = 0
    while start < len(long):
        end, size = start, 0
        while end < len(long) and (end == start or size < TOGETHER):
            size += len(texts[long[end]])
            end += 1
        some = long[start:end]
        for n, places in zip(some, _features([texts[n] for n in some])):
            out[n] = _filters([texts[n][p : p + WINDOW] for p in places.tolist()])
        start = end
    return out


def likeness(a: str | None, b: str | None) -> float:
    """How alike two fingerprints are, 0 to 1.

    For each filter of the shorter chain the best partner in the other counts:
    common bits beyond those expected by chance, as a part of the most there
    could be. Equal fingerprints give 1, an empty one and another 0.
    """
    if (a or "") == (b or ""):
        return 1.0
    if not a or not b:
        return 0.0
    x, y = (np.unpackbits(np.frombuffer(base64.b64decode(v), np.uint8)).reshape(-1, FILTER_BITS) for v in (a, b))
    if len(x) > len(y):
        x, y = y, x
    x, y = x.astype(np.float32), y.astype(np.float32)
    in_x, in_y = x.sum(axis=1)[:, None], y.sum(axis=1)[None, :]
    chance = in_x * in_y / FILTER_BITS
    score = (x @ y.T - chance) / np.maximum(np.minimum(in_x, in_y) - chance, 1e-6)
    return float(np.clip(score.max(axis=1), 0, 1).mean())


def add_digests(df: DataFrame, text_col: str = "text", digest_col: str = "fingerprint") -> DataFrame:
    """Add the fingerprint of every whole text; a null text counts as empty."""
    kept = df.drop(digest_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            found = digests([(t.as_py() or "").encode("utf-8", "replace") for t in b[text_col]])
            yield pa.RecordBatch.from_arrays([*b.columns, pa.array(found, pa.string())], [*b.schema.names, digest_col])

    return kept.mapInArrow(run, kept.select("*").schema.add(digest_col, "string"))


def add_likeness(df: DataFrame, pairs: dict[str, tuple[str, str]]) -> DataFrame:
    """Add a column for each pair of fingerprint columns, saying how alike they are."""
    kept = df.drop(*pairs)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            added = [
                pa.array([likeness(x.as_py(), y.as_py()) for x, y in zip(b[one], b[other])], pa.float64())
                for one, other in pairs.values()
            ]
            yield pa.RecordBatch.from_arrays([*b.columns, *added], [*b.schema.names, *pairs])

    schema = kept.select("*").schema
    for name in pairs:
        schema = schema.add(name, "double")
    return kept.mapInArrow(run, schema)
