"""A set of 64-bit hashes as a filter of constant size, small enough to send to every task.

A listed hash always passes. Others pass now and then, so what passes is
settled afterwards, by a join or by its count.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FILTER_BITS = 1 << 27
_MASK = FILTER_BITS - 1
_BITMAP_BITS = 32_768


def build_filter(hashes: DataFrame) -> np.ndarray:
    """A Bloom filter of the first column: Spark sets two bits for each hash and merges them in pieces of 4 KB."""
    name = F.col(hashes.columns[0])
    bits = F.array(*[part.bitwiseAND(F.lit(_MASK)) + 1 for part in (name, F.shiftrightunsigned(name, 32))])
    maps = (hashes.select(F.explode(bits).alias("bit")).groupBy(F.bitmap_bucket_number("bit").alias("bucket"))
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position("bit")).alias("bits")))
    out = np.zeros(FILTER_BITS // 8, np.uint8)
    width = _BITMAP_BITS // 8
    for row in maps.toLocalIterator():
        start = (row["bucket"] - 1) * width
        out[start:start + width] = np.frombuffer(row["bits"], np.uint8)
    return out


def passes(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Which of the hashes (uint64) may be in the set."""
    found = np.ones(len(hashes), bool)
    for part in (hashes, hashes >> np.uint64(32)):
        place = (part & np.uint64(_MASK)).astype(np.int64)
        found &= (bits[place >> 3] >> (place & 7).astype(np.uint8)) & 1 == 1
    return found
