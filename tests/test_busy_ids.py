"""Rows of a busy id are dealt to several tasks, whatever their number."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tillbook.operators.keys import lookup_key, shuffled_anew

SMALL_TASKS = {"spark.sql.autoBroadcastJoinThreshold": "-1",
               "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
               "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
               "spark.sql.adaptive.coalescePartitions.enabled": "false"}


@pytest.fixture
def settings(spark):
    """Settings of the session, set back after the test."""
    before = {n: spark.conf.get(n, None) for n in SMALL_TASKS}
    yield spark.conf
    for name, value in before.items():
        spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def test_lines_of_a_busy_product_are_split(spark, settings):
    for name, value in SMALL_TASKS.items():
        settings.set(name, value)
    lines = spark.range(0, 40_000, 1, 8).select(
        "id", F.when(F.col("id") % 2 == 0, 1).otherwise(F.col("id")).alias("product"))
    # Looking up a key leaves the products partitioned by their id.
    products = lookup_key(spark.range(40_000).withColumnRenamed("id", "product"),
                          spark.range(40_000).select("id", (F.col("id") * 2).alias("key")),
                          "product", "id", "key", "key")
    joined = lines.join(shuffled_anew(products, "product"), "product")
    tasks = joined.groupBy(F.spark_partition_id()).agg(F.count_if(F.col("id") % 2 == 0).alias("busy")).collect()
    assert sum(r["busy"] for r in tasks) == 20_000
    assert max(r["busy"] for r in tasks) < 10_000
    assert joined.where(F.col("key") != 2 * F.col("product")).count() == 0
