"""The financial transactions feed, taken continuously into the lake by month.

A file may be replayed and a transaction may be sent again at any time. Copies carry the
same date, so each micro-batch is compared only with its own months of the lake, and
there only with its own range of ids. No state grows with the feed.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from tillbook.sources.files import read_month_partitions, with_month_partition
from tillbook.sources.schemas import SOURCE_SCHEMAS
from tillbook.streaming.loads import BatchHandler

FEED = SOURCE_SCHEMAS["transacoes_financeiras"]
# The feed's columns, with the category in one spelling instead of the source's.
TRANSACTIONS = T.StructType([*(f for f in FEED.fields if f.name != "categoria_transacao"),
                             T.StructField("Categoria", T.StringType())])
MONTH = [T.StructField("ano", T.IntegerType()), T.StructField("mes", T.IntegerType())]


@F.pandas_udf(T.StringType())
def composed(texts: pd.Series) -> pd.Series:
    """Unicode's composed form (NFC), which Spark has no function for."""
    return texts.str.normalize("NFC")


def one_spelling(text: Column | str) -> Column:
    """Lower case, composed, single blanks inside and none around; NULL if nothing is left.

    All Unicode white space counts as blank, no-break spaces included.
    """
    return F.nullif(F.trim(F.regexp_replace(composed(F.lower(text)), r"(?U)\s+", " ")), F.lit(""))


def read_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """The lake's transactions; none before the first file has landed."""
    try:
        return read_month_partitions(spark, folder, TRANSACTIONS)
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], T.StructType([*TRANSACTIONS.fields, *MONTH]))


def transaction_handler(folder: str) -> BatchHandler:
    """Append each landed transaction once to ``folder``, partitioned by ``ano`` and ``mes``.

    Rows that are already there are left out, so a micro-batch that was cut short and
    runs again adds only what is missing.
    """
    month = F.coalesce(F.year("data_transacao") * 100 + F.month("data_transacao"), F.lit(0))

    def append(batch: DataFrame, epoch: int) -> None:
        spans = batch.groupBy(month.alias("month")).agg(F.min("id_transacao"), F.max("id_transacao")).collect()
        if not spans:
            return
        there = read_transactions(batch.sparkSession, folder).where(
            F.coalesce(F.col("ano") * 100 + F.col("mes"), F.lit(0)).isin([s[0] for s in spans])
            & F.col("id_transacao").between(min(s[1] for s in spans), max(s[2] for s in spans)))
        new = (batch.dropDuplicates(["id_transacao"])
               .join(there.select("id_transacao"), "id_transacao", "left_anti")
               .withColumn("Categoria", one_spelling("categoria_transacao")).select(TRANSACTIONS.fieldNames()))
        (with_month_partition(new, F.year("data_transacao"), F.month("data_transacao"))
         .hint("rebalance", "ano", "mes").write.mode("append").partitionBy("ano", "mes").parquet(folder))

    return append
