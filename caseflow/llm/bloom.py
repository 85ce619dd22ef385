"""Bloom filters as bitmap tables, built and tested with Spark's own functions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Slots per row; with two hashes, one absent key in about seventy passes.
SLOTS_PER_ROW = 16
#: A filter never takes more than 256 MB, which bounds its broadcast. With more than some
#: hundred million keys it fills up and clears fewer rows, but never a wrong one.
MOST_SLOTS = 1 << 31
_HASHES = 2


def slots_for(rows: int) -> int:
    return min(max(SLOTS_PER_ROW * rows, 1 << 15), MOST_SLOTS)


def slot(key: Column, k: int, slots: int) -> Column:
    return F.pmod(F.xxhash64(key, F.lit(k)), F.lit(slots))


def key_slots(keys: DataFrame, key: str, slots: int) -> DataFrame:
    """The slots of every key, one per row, in a column ``slot``."""
    return keys.select(F.explode(F.array(*(slot(F.col(key), k, slots) for k in range(_HASHES)))).alias("slot"))


def bitmaps(marked: DataFrame) -> DataFrame:
    """The slots of ``marked(slot)`` as a table of 4 KB bitmaps, each an array of 32-bit integers."""
    packed = marked.groupBy(F.bitmap_bucket_number("slot").alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position("slot")).alias("bits"))

    def word(at: Column) -> Column:
        value = F.conv(F.hex(F.substring(F.col("bits"), at * 4 + 1, F.lit(4))), 16, 10).cast("long")
        # Shifted up and back, the value gets the sign that an integer with these bits has.
        return F.shiftright(F.shiftleft(value, 32), 32).cast("int")

    return packed.select("bucket", F.transform(F.sequence(F.lit(0), F.lit(1023)), word).alias("bits"))


def test(rows: DataFrame, key: str, filled: DataFrame, slots: int, name: str) -> DataFrame:
    """Add ``name``: false only where a slot of the key is not marked in ``filled``."""
    maybe = F.lit(True)
    for k in range(_HASHES):
        at, bits = slot(F.col(key), k, slots), f"_bits{k}"
        part = filled.select(F.col("bucket").alias(f"_bucket{k}"), F.col("bits").alias(bits))
        rows = rows.join(F.broadcast(part), F.bitmap_bucket_number(at) == F.col(f"_bucket{k}"), "left").drop(f"_bucket{k}")
        # The bytes of a word begin with the highest, the bits of a byte with the lowest.
        bit = F.bitmap_bit_position(at).cast("int")
        place = (F.lit(3) - F.shiftright(bit, 3).bitwiseAND(F.lit(3))) * 8 + bit.bitwiseAND(F.lit(7))
        maybe = maybe & F.coalesce(F.getbit(F.get(F.col(bits), F.shiftright(bit, 5)), place) == 1, F.lit(False))
    return rows.withColumn(name, maybe).drop(*(f"_bits{k}" for k in range(_HASHES)))


def join_few(rows: DataFrame, few: DataFrame, key: str) -> DataFrame:
    """Inner join with a table that has few of the keys of ``rows``: the filter stops the others before the shuffle.

    ``few`` is counted first, so it should be cheap to read.
    """
    slots = slots_for(few.count())
    return test(rows, key, bitmaps(key_slots(few, key, slots)), slots, "_maybe").where("_maybe").drop("_maybe").join(few, key)
