"""Running a user-supplied SQL file over registered tables and views."""

from __future__ import annotations

from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession


def load_sql(spark: SparkSession, path: str) -> str:
    """The text of one UTF-8 SQL file (any Hadoop URI); a folder of several is refused."""
    texts = spark.read.text(path, wholetext=True).limit(2).collect()
    if len(texts) > 1:
        raise ValueError(f"{path} holds several files; name one SQL file")
    return texts[0][0] if texts else ""


def register_views(frames: Mapping[str, DataFrame]) -> None:
    """Register each DataFrame as a temporary view under its name."""
    for name, df in frames.items():
        df.createOrReplaceTempView(name)


def run_sql_file(spark: SparkSession, path: str, views: Mapping[str, DataFrame],
                 args: Mapping[str, Any] | None = None) -> DataFrame:
    """Register ``views``, then run the file's query with named parameters.

    Parameters are bound by Spark (``:name`` markers), never spliced into
    the text. The file holds one query in Spark SQL.
    """
    register_views(views)
    text = load_sql(spark, path).strip().rstrip(";")
    return spark.sql(text, args=dict(args or {}))
