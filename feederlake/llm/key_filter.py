"""Tell rows whose key can't be in a set from the rest, before anything large is shuffled."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SLOTS = 1 << 27  # one bit each: 16 MB, however many keys there are


def possibly_among(rows: DataFrame, keys: DataFrame, how: str = "left_semi") -> DataFrame:
    """The rows whose ``key`` may be one of ``keys`` or, with ``left_anti``, those whose key surely isn't.

    Every key marks one bit of a fixed table, which all tasks get.  No row of a marked key is
    ever missed; a few others pass too, and more of them the fuller the table is, so an exact
    join has to follow.  Null keys are never among ``keys``.
    """
    slot = F.when(F.col("key").isNotNull(), F.pmod(F.xxhash64("key"), F.lit(SLOTS)) + 1)
    part, place = F.bitmap_bucket_number(slot), F.bitmap_bit_position(slot)
    marks = (keys.where("key is not null").select(part.alias("part"), place.alias("place")).repartition("part")
             .groupBy("part").agg(F.bitmap_construct_agg("place").alias("marks")))
    byte = F.conv(F.hex(F.substring("marks", F.floor(place / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    marked = F.floor(byte / F.pow(F.lit(2), place % 8)) % 2 == 1
    return rows.join(F.broadcast(marks), (F.col("part") == part) & marked, how)
