"""Splitting a large table by a set of keys without shuffling its rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SIEVE_BITS = 1 << 26    # bits of the whole bitmap
PART_BITS = 1 << 15     # bits in one value of ``bitmap_construct_agg``


def sieve(rows: DataFrame, wanted: DataFrame, key: str, how: str = "left_semi") -> DataFrame:
    """The rows whose ``key`` may be in ``wanted``: all that are, and few others.

    ``how="left_anti"`` gives the remaining rows, none of which has a key in ``wanted``. The
    hashed keys of ``wanted`` set bits in a bitmap, which takes 8 MB at most however many keys
    there are, so it is broadcast and wide ``rows`` stay where they are. Null is a key like any
    other. ``key`` must have the same type in both tables.
    """
    slot = F.pmod(F.xxhash64(key), F.lit(SIEVE_BITS))
    part, place = F.floor(slot / PART_BITS), slot % PART_BITS
    bitmaps = (wanted.select(part.alias("_part"), place.alias("_place"))
               .groupBy("_part").agg(F.bitmap_construct_agg("_place").alias("_bits")))
    byte = F.conv(F.hex(F.substring("_bits", (F.floor(place / 8) + 1).cast("int"), F.lit(1))), 16, 10)
    found = F.getbit(byte.cast("int"), (place % 8).cast("int")) == 1
    return rows.join(F.broadcast(bitmaps), (part == F.col("_part")) & found, how)
