"""Telling most rows apart from a small key set before a join shuffles them.

The keys' hashes set bits in a bitmap of bounded size, which is broadcast. A row
whose bit is unset surely has no match, so wide rows such as texts stay where they
are; the few others go on to the exact join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Bits per key, and bits at most: 16 MB, whatever the number of keys.
BITS_PER_KEY, MOST_BITS = 16, 2**27


def key_bits(keys: DataFrame, key: Column) -> tuple[DataFrame, int]:
    """The set bits of all ``keys`` as (bucket, bitmap) rows, and the number of bits used."""
    bits = min(MOST_BITS, max(1024, keys.count() * BITS_PER_KEY))
    place = F.pmod(F.xxhash64(key), F.lit(bits)) + 1
    return (keys.select(F.bitmap_bucket_number(place).alias("bucket"), F.bitmap_bit_position(place).alias("at"))
            .groupBy("bucket").agg(F.bitmap_construct_agg("at").alias("bitmap"))), bits


def with_match(rows: DataFrame, key: Column, keys: tuple[DataFrame, int], name: str) -> DataFrame:
    """Add ``name``: false where no key equals ``key``, true where one may."""
    bitmaps, bits = keys
    place = F.pmod(F.xxhash64(key), F.lit(bits)) + 1
    at = F.bitmap_bit_position(place)
    byte = F.conv(F.hex(F.substring("bitmap", (F.floor(at / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    is_set = F.expr("shiftright(_byte, cast(_at % 8 AS int)) & 1") == 1
    return (rows.withColumn("_bucket", F.bitmap_bucket_number(place)).withColumn("_at", at)
            .join(F.broadcast(bitmaps.withColumnRenamed("bucket", "_bucket")), "_bucket", "left")
            .withColumn("_byte", byte).withColumn(name, F.coalesce(is_set, F.lit(False)))
            .drop("_bucket", "_at", "_byte", "bitmap"))


def without_keys(rows: DataFrame, keys: DataFrame, column: str) -> DataFrame:
    """``rows`` whose ``column`` is not in ``keys`` (a written table); only likely matches are shuffled.

    ``rows`` are read twice, which costs less than shuffling wide ones.
    """
    marked = with_match(rows, F.col(column), key_bits(keys, F.col(column)), "_likely")
    rest = marked.where("_likely").join(keys, column, "left_anti")
    return marked.where("NOT _likely").unionByName(rest).drop("_likely")
