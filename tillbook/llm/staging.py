"""Writing intermediate tables to the folder that all executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillbook.session import new_run_folder


def staged(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as Parquet below ``spark.checkpoint.dir`` and read back.

    Later steps read the files instead of computing ``df`` again, and a lost
    executor loses none of them. The files stay as long as the caller's lazy
    results may need them; the shared folder's usual retention removes them.
    """
    path = new_run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
