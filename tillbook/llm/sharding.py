"""Cutting a corpus into shards of bounded size by extendible hashing.

Every row has a hash code. The directory starts with as many leading bits as
the total size calls for; a bucket over the limit is split on its next bit,
again and again, while all others stay whole. Shards therefore differ in how
many bits name them, and growing data splits few of them.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.llm.staging import staged

# Bits of a code: the first ones hash the row's content, so equal rows share
# them; the rest hash its position, so even equal rows can be told apart.
CONTENT_BITS, ROW_BITS = 40, 22
CODE_BITS = CONTENT_BITS + ROW_BITS
# Bits by which one pass over the sizes looks ahead of the current depth.
STEP = 8


def prefix(code: Column, depth: Column | int) -> Column:
    """The first ``depth`` bits of a code as a text of zeros and ones."""
    bits = F.lpad(F.bin(code), CODE_BITS, "0")
    return F.substring(bits, F.lit(1), F.lit(depth) if isinstance(depth, int) else depth)


def assign_shards(docs: DataFrame, limit: int, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """One row per row of ``docs`` with its id, ``n_bytes`` and ``shard``.

    ``shard`` is the bucket's bit prefix (empty if all rows fit one shard).
    The UTF-8 bytes of a shard's texts never exceed ``limit``, except that a
    single text over the limit has a shard to itself, up to texts without
    bytes. A missing text has no bytes; missing and repeated ids are fine.

    Texts are read once. Bucket sizes are sums per prefix, and only prefixes
    over the limit are looked at again with more bits.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    content = F.shiftrightunsigned(F.xxhash64(F.col(id_col), text), 64 - CONTENT_BITS)
    row = F.shiftrightunsigned(F.xxhash64(F.monotonically_increasing_id()), 64 - ROW_BITS)
    rows = staged(docs.select(
        F.col(id_col).alias("id"), F.octet_length(text).cast("long").alias("n_bytes"),
        F.shiftleft(content, ROW_BITS).bitwiseOR(row).alias("code")), "row-codes")
    total = rows.agg(F.sum("n_bytes")).first()[0] or 0
    depth = min(CODE_BITS, max(0, math.ceil(math.log2(total / limit))) if total > limit else 0)
    done, low, pending = [], depth, rows
    while True:
        high = min(CODE_BITS, low + STEP)
        pending = pending.withColumn("cell", prefix(F.col("code"), high))
        cells = pending.groupBy("cell").agg(F.sum("n_bytes").alias("n_bytes"),
                                            F.count("*").alias("n"))
        levels = cells.select("cell", "n_bytes", "n", F.explode(
            F.sequence(F.lit(low), F.lit(high))).alias("depth"))
        bucket = F.substring("cell", F.lit(1), F.col("depth"))
        fits = (levels.groupBy(bucket.alias("shard"), "depth")
                .agg(F.sum("n_bytes").alias("size"), F.sum("n").alias("n"))
                .where((F.col("size") <= limit) | (F.col("n") == 1) | (F.col("depth") == CODE_BITS)))
        directory = staged(
            levels.select("cell", bucket.alias("shard"), "depth").join(fits, ["shard", "depth"])
            .groupBy("cell").agg(F.min_by("shard", "depth").alias("shard")), "shard-directory")
        placed = pending.join(directory, "cell", "left")
        done.append(placed.where("shard IS NOT NULL").select("id", "n_bytes", "shard"))
        if high == CODE_BITS or cells.join(directory, "cell", "left_anti").isEmpty():
            break
        pending = placed.where("shard IS NULL").select("id", "n_bytes", "code")
        low = high + 1
    out = done[0]
    for more in done[1:]:
        out = out.unionByName(more)
    return out.withColumnRenamed("id", id_col)
