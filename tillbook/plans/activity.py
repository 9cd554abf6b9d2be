"""Distinct customers of any period, from small monthly summaries.

A month's summary is a theta sketch of the customer ids seen in it: a few kilobytes
whatever the month's size. Sketches of several months can be merged and intersected,
so a period is answered without reading the feeds again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillbook.sources.tables import Sources

# Customer and date column per feed.
FEEDS = {"nota_fiscal": ("id_cliente", "data_venda"),
         "transacoes_financeiras": ("id_cliente", "data_transacao")}
# A sketch keeps up to 2**13 hashed ids: about 1 % standard error, 64 KB at most.
SKETCH_BITS = 13


def summarise_months(src: Sources, folder: str, feed: str) -> None:
    """Write one summary per month of ``feed``, replacing those of the months it holds.

    Repeated rows and rows without a customer change nothing; each task sends one
    sketch per month.
    """
    customer, day = FEEDS[feed]
    (src[feed].groupBy(F.trunc(F.col(day).cast("date"), "month").alias("month"))
     .agg(F.theta_sketch_agg(customer, SKETCH_BITS).alias("customers"))
     .repartition("month").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("month").parquet(f"{folder}/{feed}"))


def read_summaries(spark: SparkSession, folder: str, feed: str) -> DataFrame:
    return spark.read.schema("customers binary, month date").parquet(f"{folder}/{feed}")


def active_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Buyers, payers and customers who are both, for every period of whole months.

    Periods start and end in months that a summary exists for. Each start month's
    sketches are merged month by month, so a longer period adds one merge.
    """
    buyers = read_summaries(spark, folder, "nota_fiscal").select("month", F.col("customers").alias("buyers"))
    payers = (read_summaries(spark, folder, "transacoes_financeiras")
              .select("month", F.col("customers").alias("payers")))
    months = buyers.join(payers, "month", "full")
    # One entry per calendar month that has data, however large the feeds.
    starts = [r.month for r in months.select("month").collect()]
    if not starts:
        return spark.createDataFrame([], "Inicio date, Fim date, Compradores double, Pagadores double, Ambos double")
    period = Window.partitionBy("Inicio").orderBy("Fim").rowsBetween(Window.unboundedPreceding, 0)
    merged = (months.select(F.explode(F.filter(F.lit(starts), lambda m: m <= F.col("month"))).alias("Inicio"),
                            F.col("month").alias("Fim"), "buyers", "payers")
              .select("Inicio", "Fim",
                      *(F.theta_union_agg(c, SKETCH_BITS).over(period).alias(c) for c in ("buyers", "payers"))))
    return merged.select(
        "Inicio", "Fim", *(F.theta_sketch_estimate(sketch).cast("double").alias(name) for sketch, name in (
            (F.col("buyers"), "Compradores"), (F.col("payers"), "Pagadores"),
            (F.theta_intersection("buyers", "payers"), "Ambos"))))
