"""Taking over tables in the types a database delivers.

Databases deliver whole numbers as wide decimals and dates as timestamps. A
value is brought to its declared type only if converting it back gives the
same value, so nothing is rounded, cut or turned into NULL unnoticed.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillbook.session import new_run_folder
from tillbook.sources.schemas import SOURCE_SCHEMAS
from tillbook.sources.tables import SchemaMismatch


def _changed(df: DataFrame, declared: T.StructType) -> list[Column]:
    """Per declared column: whether its type would change the value."""
    found = {f.name: f.dataType for f in df.schema.fields}
    missing = [f.name for f in declared.fields if f.name not in found]
    if missing:
        raise SchemaMismatch(f"missing columns: {', '.join(missing)}")
    out = []
    for f in declared.fields:
        value = F.col(f.name)
        back = value.try_cast(f.dataType).try_cast(found[f.name])
        out.append(F.lit(False) if found[f.name] == f.dataType else ~value.eqNullSafe(back))
    return out


def _typed(declared: T.StructType) -> list[Column]:
    return [F.col(f.name).try_cast(f.dataType).alias(f.name) for f in declared.fields]


def exact_types(df: DataFrame, declared: T.StructType) -> DataFrame:
    """The declared columns in their declared types; a value that would change stops the job."""
    for f, changed in zip(declared.fields, _changed(df, declared)):
        error = F.concat(F.lit(f"{f.name}: not a {f.dataType.simpleString()}: "),
                         F.col(f.name).cast("string"))
        df = df.where(F.when(changed, F.raise_error(error).cast("boolean")).otherwise(True))
    return df.select(_typed(declared))


@dataclass(frozen=True)
class TakenOver:
    """The rows that fit their declared types, and the others as delivered."""

    accepted: DataFrame
    refused: DataFrame


def take_over(df: DataFrame, table: str, folder: str | None = None) -> TakenOver:
    """Write the rows of source ``table`` that fit its schema, and apart the refused ones.

    A row is refused whole. The extract is read once and staged, so both parts
    come from the same state of the database.
    """
    spark, declared = df.sparkSession, SOURCE_SCHEMAS[table]
    folder = folder or new_run_folder(spark, "extracts")
    refuse = reduce(lambda a, b: a | b, _changed(df, declared))
    staged = f"{new_run_folder(spark, 'delivered')}/{table}"
    df.withColumn("_refused", refuse).write.parquet(staged)
    rows = spark.read.parquet(staged)
    accepted, refused = f"{folder}/{table}.parquet", f"{folder}/refused/{table}.parquet"
    rows.where("NOT _refused").select(_typed(declared)).write.parquet(accepted)
    rows.where("_refused").drop("_refused").write.parquet(refused)
    return TakenOver(spark.read.parquet(accepted), spark.read.parquet(refused))


def take_over_all(frames: Mapping[str, DataFrame], folder: str | None = None) -> DataFrame:
    """Take over all tables; per table the accepted and refused rows and a control total.

    ``Total`` adds up every accepted value of the columns declared decimal.
    """
    parts = []
    for table, df in frames.items():
        taken = take_over(df, table, folder)
        amounts = [f.name for f in SOURCE_SCHEMAS[table].fields if isinstance(f.dataType, T.DecimalType)]
        zero = F.lit(0).cast("decimal(38,4)")
        total = reduce(lambda a, b: a + b, [
            F.coalesce(F.sum(F.col(c).cast("decimal(28,4)")), zero) for c in amounts], zero)
        counts = taken.accepted.agg(F.count(F.lit(1)).alias("Accepted"),
                                    total.cast("decimal(38,4)").alias("Total"), F.lit(0).alias("Refused"))
        refused = taken.refused.agg(F.lit(0).alias("Accepted"), zero.alias("Total"),
                                    F.count(F.lit(1)).alias("Refused"))
        parts.append(counts.unionByName(refused).agg(
            *[F.sum(c).cast(t).alias(c) for c, t in (
                ("Accepted", "long"), ("Refused", "long"), ("Total", "decimal(38,4)"))])
            .select(F.lit(table).alias("TableName"), "Accepted", "Refused", "Total"))
    return reduce(DataFrame.unionByName, parts)
