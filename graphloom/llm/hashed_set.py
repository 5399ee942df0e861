"""A set of 64-bit hashes in a bitmap of fixed size, small enough for every task to hold.

The bitmap may say yes for a hash that isn't in the set, never no for one that is. Jobs
use it to leave out rows that can't matter before a shuffle, and decide exactly afterwards:
a set too large for the bitmap costs rows, not results.
"""

from __future__ import annotations

import numpy as np
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS = 27  # 16 MB
PART = 1 << 15  # bits in what ``bitmap_construct_agg`` returns


def broadcast_set(df: DataFrame, hashes: Column) -> Broadcast:
    """The bitmap of a column of well-mixed 64-bit hashes: 16 MB whatever the number of rows."""
    slot = F.shiftrightunsigned(hashes, 64 - BITS)
    parts = (df.select(slot.alias("slot")).groupBy(F.floor(F.col("slot") / PART).alias("part"))
             .agg(F.bitmap_construct_agg(F.col("slot") % PART).alias("bits")))
    bits = np.zeros((1 << BITS) // PART * (PART // 8), np.uint8)
    for row in parts.collect():
        bits[row["part"] * (PART // 8):(row["part"] + 1) * (PART // 8)] = np.frombuffer(row["bits"], np.uint8)
    return df.sparkSession.sparkContext.broadcast(bits)


def may_contain(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether each of ``hashes`` (unsigned) may be in the set."""
    slots = hashes >> np.uint64(64 - BITS)
    return (bits[slots >> np.uint64(3)] >> (slots & np.uint64(7)).astype(np.uint8)) & np.uint8(1) != 0
