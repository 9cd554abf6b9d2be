"""The bitmap filter misses no key and turns most other rows away."""

from pyspark.sql import functions as F

from tillbook.operators.membership import key_bits, with_match, without_keys


def test_keys_always_match_and_others_rarely(spark):
    rows = spark.range(-5000, 5000).withColumn("key", F.struct(F.when(F.col("id") != 7, F.col("id")).alias("id")))
    keys = rows.where("id % 20 = 7").select("key")
    found = with_match(rows, F.col("key"), key_bits(keys, F.col("key")), "may")
    assert found.columns == ["id", "key", "may"] and found.count() == 10_000
    assert found.where("id % 20 = 7 AND NOT may").count() == 0
    assert found.where("id % 20 != 7 AND may").count() < 1500
    none = with_match(rows, F.col("key"), key_bits(keys.limit(0), F.col("key")), "may")
    assert none.where("may").count() == 0
    left = without_keys(rows, keys, "key")
    # The remainder of a negative id is never positive, so 250 of the ids are keys.
    assert left.count() == 9750 and left.where("id % 20 = 7").count() == 0
