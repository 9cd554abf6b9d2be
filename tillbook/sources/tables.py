"""Typed reads of the source tables.

Every table is read with its declared schema: a column that is missing or
has another type stops the job with the table and column named, so no load
ever runs on guessed types.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillbook.session import keep_tasks_small, start_with_enough_partitions
from tillbook.sources.schemas import SOURCE_SCHEMAS, SOURCE_TABLES


class SchemaMismatch(ValueError):
    """A source table lacks a declared column or stores it with another type."""


def validate_schema(table: str, actual: T.StructType, declared: T.StructType) -> None:
    found = {f.name: f.dataType for f in actual.fields}
    for f in declared.fields:
        if f.name not in found:
            raise SchemaMismatch(f"{table}.{f.name}: column is missing")
        if found[f.name] != f.dataType:
            raise SchemaMismatch(
                f"{table}.{f.name}: expected {f.dataType.simpleString()}, "
                f"found {found[f.name].simpleString()}")


def conform(table: str, df: DataFrame, declared: T.StructType | None = None) -> DataFrame:
    """Check ``df`` against the declared schema and keep the declared columns."""
    declared = declared or SOURCE_SCHEMAS[table]
    validate_schema(table, df.schema, declared)
    return df.select([F.col(f.name) for f in declared.fields])


def table_path(folder: str, table: str) -> str:
    return f"{folder.rstrip('/')}/{table}.parquet"


def read_source(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """One source table from ``folder/<table>.parquet``, validated."""
    path = table_path(folder, table)
    keep_tasks_small(spark)
    start_with_enough_partitions(spark, path)
    return conform(table, spark.read.parquet(path))


class Sources(Mapping):
    """The source tables of one extract, read lazily and validated once.

    Tables can also be supplied directly (``Sources.of``), for example from
    JDBC reads or a streaming micro-batch.
    """

    def __init__(self, spark: SparkSession, folder: str | None = None,
                 frames: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.folder = folder
        self._given: dict[str, DataFrame] = dict(frames or {})
        self._frames: dict[str, DataFrame] = dict(self._given)

    @classmethod
    def of(cls, spark: SparkSession, frames: dict[str, DataFrame],
           folder: str | None = None) -> "Sources":
        checked = {t: conform(t, df) for t, df in frames.items()}
        return cls(spark, folder, checked)

    def __getitem__(self, table: str) -> DataFrame:
        if table not in self._frames:
            if table not in SOURCE_SCHEMAS:
                raise KeyError(table)
            if self.folder is None:
                raise KeyError(f"{table}: no folder and no frame supplied")
            self._frames[table] = read_source(self.spark, self.folder, table)
        return self._frames[table]

    def __iter__(self):
        return iter(SOURCE_TABLES)

    def __len__(self) -> int:
        return len(SOURCE_TABLES)

    def fresh(self) -> "Sources":
        """A copy that lists the folder's files again, so later arrivals are seen."""
        return Sources(self.spark, self.folder, self._given)

    def replace(self, **frames: DataFrame) -> "Sources":
        """A copy with some tables replaced, e.g. by a subset or a new batch."""
        merged = dict(self._given)
        merged.update({t: conform(t, df) for t, df in frames.items()})
        return Sources(self.spark, self.folder, merged)


def source_row_counts(sources: Sources, tables: Iterable[str] = SOURCE_TABLES) -> DataFrame:
    """One row per table: its name, row count (repeats counted) and column count.

    Each table contributes a single-row aggregate, so the counts run as one
    job whose partial counts are combined map-side.
    """
    parts = [
        sources[t].agg(F.count(F.lit(1)).alias("Rows")).select(
            F.lit(t).alias("TableName"), F.col("Rows"),
            F.lit(len(SOURCE_SCHEMAS[t].fields)).cast("int").alias("Columns"))
        for t in tables
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
