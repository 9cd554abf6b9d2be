"""Shuffles start with more partitions for larger tables."""

from __future__ import annotations

from tillbook import session
from tillbook.sources.tables import read_source


def test_partitions_grow_with_the_largest_table_read(spark, tmp_path, monkeypatch):
    from tillbook.sources.schemas import SOURCE_SCHEMAS

    before = spark.conf.get(session.FIRST_PARTITIONS, None)
    monkeypatch.setattr(session, "BYTES_PER_PARTITION", 50)
    try:
        for folder, n in (("large", 20), ("small", 1)):
            rows = spark.createDataFrame([(i, f"category {i}") for i in range(n)], SOURCE_SCHEMAS["categoria"])
            rows.write.parquet(f"{tmp_path}/{folder}/categoria.parquet")
        read_source(spark, f"{tmp_path}/large", "categoria")
        raised = int(spark.conf.get(session.FIRST_PARTITIONS))
        assert raised > int(spark.conf.get("spark.sql.shuffle.partitions"))
        monkeypatch.setattr(session, "BYTES_PER_PARTITION", 1 << 20)
        read_source(spark, f"{tmp_path}/small", "categoria")
        assert int(spark.conf.get(session.FIRST_PARTITIONS)) == raised
    finally:
        if before is None:
            spark.conf.unset(session.FIRST_PARTITIONS)
        else:
            spark.conf.set(session.FIRST_PARTITIONS, before)


def test_reading_a_table_bounds_what_a_task_takes_unless_set(spark, tmp_path):
    from tillbook.sources.schemas import SOURCE_SCHEMAS

    before = {n: spark.conf.get(n, None) for n in session.TASK_SIZES}
    first, second = session.TASK_SIZES
    try:
        spark.createDataFrame([(1, "Padaria")], SOURCE_SCHEMAS["categoria"]).write.parquet(f"{tmp_path}/categoria.parquet")
        spark.conf.unset(first)
        spark.conf.set(second, "1g")
        read_source(spark, str(tmp_path), "categoria")
        assert spark.conf.get(first) == session.TASK_SIZES[first]
        assert spark.conf.get(second) == "1g"
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def test_reading_a_table_bounds_what_a_task_scans_unless_set(spark, tmp_path):
    from tillbook.sources.schemas import SOURCE_SCHEMAS

    (name, size), = session.SCAN_SIZE.items()
    before = spark.conf.get(name, None)
    try:
        spark.createDataFrame([(1, "Padaria")], SOURCE_SCHEMAS["categoria"]).write.parquet(f"{tmp_path}/categoria.parquet")
        for given, expected in ((None, size), ("1g", "1g")):
            spark.conf.unset(name) if given is None else spark.conf.set(name, given)
            read_source(spark, str(tmp_path), "categoria")
            assert spark.conf.get(name) == expected
    finally:
        spark.conf.unset(name) if before is None else spark.conf.set(name, before)
