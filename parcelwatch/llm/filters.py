"""A table of bits that tells most absent keys from those in a large set.

It has a fixed size, whatever the size of the set, and can be sent to all tasks.
Absent keys pass now and then, so an exact join must follow.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_BITS = 27
#: Spark's bitmaps hold so many bits each.
_PART = 32768


def key_table(keys: DataFrame, key: Column) -> np.ndarray:
    """16 MB of bits, set for the given 64-bit hashes; only bitmaps are sent to the driver."""
    slots = keys.select(F.shiftrightunsigned(key, 64 - _BITS).alias("slot"))
    found = slots.groupBy(F.expr("bitmap_bucket_number(slot)").alias("part")).agg(F.expr("bitmap_construct_agg(bitmap_bit_position(slot))").alias("bits")).toArrow()
    table = np.zeros((2 + (1 << _BITS) // _PART, _PART // 8), np.uint8)
    for part, bits in zip(found["part"].to_pylist(), found["bits"].to_pylist()):
        table[part] = np.frombuffer(bits, np.uint8)
    return table.ravel()


def may_have(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Whether each 64-bit hash may be in the set; slot n > 0 is bit n - 1 of all parts after the first."""
    slot = (keys.view(np.uint64) >> np.uint64(64 - _BITS)).astype(np.int64)
    place = np.where(slot > 0, slot - 1 + _PART, 0)
    return table[place >> 3] >> (place & 7).astype(np.uint8) & 1 > 0
