"""Reading tables and query results from operational databases with Spark's JDBC source.

Large tables are read in parallel: the id range is split into
``num_partitions`` strides, each read by one task. The id mark of an
incremental load is a predicate on the query, so the database filters it.
Values are brought to their declared types; one that would change stops the job.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import types as T

from tillbook.sources.extracts import exact_types
from tillbook.sources.schemas import SOURCE_ID, SOURCE_SCHEMAS
from tillbook.sources.tables import Sources

PARTITIONS = 32


def _reader(spark: SparkSession, url: str, properties: Mapping[str, str] | None) -> DataFrameReader:
    return spark.read.format("jdbc").option("url", url).options(**(properties or {}))


def read_jdbc_query(spark: SparkSession, url: str, query: str, declared: T.StructType,
                    properties: Mapping[str, str] | None = None) -> DataFrame:
    """The result of any query, such as a joined extract or a view, in the declared types."""
    return exact_types(_reader(spark, url, properties).option("query", query).load(), declared)


def read_jdbc_table(spark: SparkSession, url: str, table: str, declared: T.StructType,
                    id_column: str = "id", properties: Mapping[str, str] | None = None,
                    num_partitions: int = PARTITIONS, mark: int | None = None) -> DataFrame:
    """A table or view, read in ``num_partitions`` ranges of its id.

    ``mark`` keeps only ids above it. The database is asked for the smallest
    and largest id first; rows outside them, added later, still belong to the
    first or last range.
    """
    above = "" if mark is None else f" WHERE {id_column} > {int(mark)}"
    span = _reader(spark, url, properties).option(
        "query", f"SELECT MIN({id_column}) AS low, MAX({id_column}) AS high FROM {table}{above}"
    ).load().first()
    reader = _reader(spark, url, properties).option(
        "dbtable", f"(SELECT * FROM {table}{above}) src" if above else table)
    if span[0] is not None and span[0] < span[1]:
        reader = reader.options(partitionColumn=id_column, lowerBound=str(int(span[0])),
                                upperBound=str(int(span[1])), numPartitions=str(num_partitions))
    return exact_types(reader.load(), declared)


def jdbc_sources(spark: SparkSession, url: str, tables: Mapping[str, str] | None = None,
                 properties: Mapping[str, str] | None = None,
                 num_partitions: int = PARTITIONS) -> Sources:
    """All source tables from one database; ``tables`` maps declared names to
    qualified database names (``vendas.produto`` and so on)."""
    names = tables or {t: t for t in SOURCE_SCHEMAS}
    frames = {t: read_jdbc_table(spark, url, name, SOURCE_SCHEMAS[t], SOURCE_ID[t], properties,
                                 num_partitions) for t, name in names.items()}
    return Sources(spark, None, frames)
