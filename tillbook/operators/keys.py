"""Dense surrogate keys and dimension lookups.

A global ``row_number()`` without a partition runs in a single task, and
``monotonically_increasing_id`` is neither dense nor repeatable. Keys are
instead assigned in range buckets of the natural id: quantiles of the id split
the rows into balanced buckets, each bucket is numbered by a window
partitioned by the bucket, and a small table of running bucket sizes (one row
per bucket, so its size is bounded by the bucket count) is broadcast to shift
each bucket's numbers. The result equals ``row_number() OVER (ORDER BY id)``
and does not depend on how the input is partitioned.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_INF = float("inf")


# Rows numbered by one window task; a bucket this size sorts comfortably in
# executor memory and spills gracefully beyond it.
ROWS_PER_BUCKET = 500_000


def _bucket_count(df: DataFrame, rows: int | None) -> int:
    """As many buckets as shuffle tasks, or more if they would grow too large."""
    tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return max(tasks, -(-(rows or 0) // ROWS_PER_BUCKET))


def id_bucket_splits(df: DataFrame, order_col: str, buckets: int) -> list[float]:
    """Strictly increasing split points that cut ``order_col`` into ~equal buckets."""
    if buckets <= 1:
        return [-_INF, _INF]
    probs = [i / buckets for i in range(1, buckets)]
    cuts = df.approxQuantile(order_col, probs, 1.0 / (4 * buckets))
    inner = sorted(set(float(c) for c in cuts))
    return [-_INF, *inner, _INF]


def dense_keys(df: DataFrame, order_col: str, key_col: str, start: int = 0,
               buckets: int | None = None, rows: int | None = None) -> DataFrame:
    """Add ``key_col`` = start + 1, 2, ... in ascending ``order_col``, without gaps.

    ``order_col`` must be numeric and, for repeatable keys, unique. The input
    is read twice (bucket sizes, then numbering), so pass a materialized or
    cheap-to-scan DataFrame. A known row count ``rows`` keeps buckets at about
    half a million rows or less.
    """
    n = buckets or _bucket_count(df, rows)
    splits = id_bucket_splits(df, order_col, n)
    tmp_v, tmp_b, tmp_o = "_key_value", "_key_bucket", "_key_offset"
    if len(splits) == 2:
        # All ids are equal, or one bucket was asked for.
        within = Window.partitionBy(F.lit(0)).orderBy(F.col(order_col))
        return df.withColumn(
            key_col, (F.lit(int(start)) + F.row_number().over(within)).cast("long"))
    bucketed = Bucketizer(splits=splits, inputCol=tmp_v, outputCol=tmp_b,
                          handleInvalid="keep").transform(
        df.withColumn(tmp_v, F.col(order_col).cast("double")))
    sizes = bucketed.groupBy(tmp_b).agg(F.count(F.lit(1)).alias("_key_n"))
    # One row per bucket: running size of all earlier buckets.
    before = Window.orderBy(tmp_b).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        tmp_b, F.coalesce(F.sum("_key_n").over(before), F.lit(0)).alias(tmp_o))
    within = Window.partitionBy(tmp_b).orderBy(F.col(order_col))
    return (bucketed.join(F.broadcast(offsets), tmp_b)
            .withColumn(key_col, (F.lit(int(start)) + F.col(tmp_o)
                                  + F.row_number().over(within)).cast("long"))
            .drop(tmp_v, tmp_b, tmp_o))


def shuffled_anew(df: DataFrame, id_col: str) -> DataFrame:
    """``df`` with its numeric ``id_col`` computed again, for a join whose other side has busy ids.

    Where ``df`` is already partitioned by its id, Spark keeps those partitions and one task
    gets all rows of a busy id. It splits them among tasks only if the join shuffles both sides.
    Inverting the bits twice gives the same id, for every integer.
    """
    return df.withColumn(id_col, F.bitwise_not(F.bitwise_not(id_col)))


def lookup_key(rows: DataFrame, dim: DataFrame, id_col: str, dim_id: str,
               dim_key: str, out_col: str) -> DataFrame:
    """Left join ``rows.id_col`` to ``dim.dim_id`` and add ``dim.dim_key`` as ``out_col``.

    A NULL or unknown id gives a NULL key; rows are never dropped or
    repeated (the dimension's natural id is unique). Spark picks broadcast or
    sort-merge from the dimension's measured size, and AQE splits partitions
    of hot ids such as the walk-in customer.
    """
    tmp = f"_lk_{out_col}"
    d = dim.select(F.col(dim_id).alias(tmp), F.col(dim_key).alias(out_col))
    d = shuffled_anew(d, tmp)
    return rows.join(d, rows[id_col] == d[tmp], "left").drop(tmp)


def first_missing(checks: Sequence[tuple[str, str, str]]) -> tuple[Column, Column]:
    """Name of the first dimension whose key is NULL, and the id that missed.

    ``checks`` lists ``(dimension, key column, id column)`` in lookup order;
    both results are NULL when every key was found.
    """
    dim_expr = None
    id_expr = None
    for dim_name, key_col, id_col in checks:
        missing = F.col(key_col).isNull()
        if dim_expr is None:
            dim_expr = F.when(missing, F.lit(dim_name))
            id_expr = F.when(missing, F.col(id_col))
        else:
            dim_expr = dim_expr.when(missing, F.lit(dim_name))
            id_expr = id_expr.when(missing, F.col(id_col))
    return dim_expr, id_expr.cast("long")
