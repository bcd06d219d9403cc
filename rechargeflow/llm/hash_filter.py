"""A bit array of bounded size that tells which hashes can be in a table."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK_BITS = 32768
#: 32 MB. A fuller array lets more strangers through and never loses a member.
MOST_BITS = 1 << 28


def hash_filter(hashes: DataFrame, column: str, rows: int) -> np.ndarray:
    """One bit per slot that some hash of ``column`` falls into; about 1 stranger in 64 passes.

    ``rows`` is the number of hashes; beyond ``MOST_BITS`` / 64 the share of
    strangers grows instead of the array.
    """
    size = min(MOST_BITS, max(BLOCK_BITS, 1 << (64 * rows).bit_length()))
    slot = F.pmod(F.col(column), F.lit(size)) + 1
    blocks = hashes.select(slot.alias("slot")).groupBy(F.bitmap_bucket_number("slot").alias("block"))
    bits = np.zeros((size // BLOCK_BITS, BLOCK_BITS // 8), np.uint8)
    for block, some in blocks.agg(F.bitmap_construct_agg(F.bitmap_bit_position("slot"))).toLocalIterator():
        bits[block - 1] = np.frombuffer(some, np.uint8)
    return bits.ravel()


def can_hold(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Which of the unsigned ``hashes`` may be in the table."""
    slot = hashes & np.uint64(len(bits) * 8 - 1)
    return (bits[(slot >> np.uint64(3)).astype(np.int64)] >> (slot & np.uint64(7)).astype(np.uint8)) & 1 > 0
