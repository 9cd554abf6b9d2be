"""Weekly cash forecast from open bills, learned from how late earlier bills were settled.

Each bill is followed from its issue to its settlement, or to the forecast's date while it
is open. The share of bills settled on each day before or after the due date, among those
still open then, gives the chance that an open bill of a certain age is settled in a
coming week. Bills are summed by age first, so all later tables are as small as the calendar.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.dates import try_key_to_date
from tillbook.plans.predictions import written

WEEKS = 13
SUM = "decimal(38,2)"


def forecast_cash_flow(fact_receivables: DataFrame, fact_payables: DataFrame, dim_invoice: DataFrame,
                       as_of: dt.date) -> DataFrame:
    """Per week after ``as_of``: money due from open bills, and money expected in and out.

    Only issues and settlements up to ``as_of`` are used. A bill without a valid due date
    is left out.
    """
    sold = dim_invoice.select("NotaFiscalKey", F.col("DateKey").alias("issued"))
    receivables = _known_bills(fact_receivables.join(sold, "NotaFiscalKey"), "issued", "DataRecebimentoKey",
                               "ValorRecebido", as_of)
    payables = _known_bills(fact_payables, "DataEmissaoKey", "DataPagamentoKey", "ValorPago", as_of)
    weeks = fact_payables.sparkSession.range(1, WEEKS + 1).select(F.col("id").cast("int").alias("Semana"))
    for bills, due, expected in ((receivables, "AReceber", "RecebimentoPrevisto"),
                                 (payables, "APagar", "PagamentoPrevisto")):
        bills = written(bills, "bills-by-age")
        weeks = (weeks.join(_due_by_week(bills).withColumnRenamed("value", due), "Semana", "left")
                 .join(_settled_by_week(bills).withColumnRenamed("value", expected), "Semana", "left"))
    return weeks.select(
        "Semana", *(F.coalesce(c, F.lit(0)).cast(SUM).alias(c) for c in ("AReceber", "APagar")),
        *(F.coalesce(c, F.lit(0.0)).alias(c) for c in ("RecebimentoPrevisto", "PagamentoPrevisto")))


def _known_bills(fact: DataFrame, issued: str, settled: str, paid: str, as_of: dt.date) -> DataFrame:
    """Bills issued by ``as_of``, counted by the days from the due date to their issue (``entry``)
    and to their settlement or, while open, to ``as_of`` (``age``)."""
    due, last = try_key_to_date("DataVencimentoKey"), F.lit(as_of)
    done = F.coalesce(try_key_to_date(settled) <= last, F.lit(False))
    return (fact.where(try_key_to_date(issued) <= last).where(due.isNotNull())
            .select((~done).alias("open"), F.datediff(F.when(done, try_key_to_date(settled)).otherwise(last), due)
                    .alias("age"), F.datediff(try_key_to_date(issued), due).alias("entry"), "ValorOriginal",
                    F.when(done, F.col(paid)).alias("paid"))
            .groupBy("open", "age", F.least("entry", "age").alias("entry"))
            .agg(F.count("*").alias("n"), F.sum("ValorOriginal").cast(SUM).alias("value"),
                 F.sum("paid").cast(SUM).alias("paid")))


def _due_by_week(bills: DataFrame) -> DataFrame:
    return (bills.where("open AND age < 0").groupBy(F.ceil(-F.col("age") / 7).cast("int").alias("Semana"))
            .agg(F.sum("value").alias("value")))


def _still_open(bills: DataFrame) -> DataFrame:
    """The share of bills still open at the end of each day relative to the due date.

    Bills count from their issue to their settlement or the forecast's date. One more
    unsettled bill is assumed per day, so the share never reaches 0.
    """
    no = F.lit(0).cast("long")
    steps = (bills.select(F.col("entry").alias("day"), F.col("n").alias("came"), no.alias("left"), no.alias("settled"))
             .unionByName(bills.select(F.col("age").alias("day"), no.alias("came"), F.col("n").alias("left"),
                                       F.when(F.col("open"), no).otherwise(F.col("n")).alias("settled")))
             .groupBy("day").agg(*(F.sum(c).alias(c) for c in ("came", "left", "settled"))))
    # One row per day of the calendar's span, whatever the number of bills.
    in_order = Window.orderBy("day")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, 0)
    there = F.sum("came").over(so_far) - F.sum("left").over(so_far) + F.col("left")
    stays = steps.withColumn("stays", F.log1p(-F.col("settled") / (there + 1)))
    # Each day also stands for the days without bills up to the next one.
    spans = stays.select("day", F.exp(F.sum("stays").over(so_far)).alias("share"),
                         F.coalesce(F.lead("day").over(in_order) - 1, F.col("day") + 7 * WEEKS).alias("last"))
    return spans.select("share", F.explode(F.sequence("day", "last")).alias("day"))


def _settled_by_week(bills: DataFrame) -> DataFrame:
    curve = written(_still_open(bills), "open-shares")
    # What is paid per unit billed: late bills carry interest.
    paid = bills.where("NOT open").groupBy((F.col("age") > 0).alias("late")).agg(
        (F.sum("paid").cast("double") / F.sum("value").cast("double")).alias("rate"))
    ages = (bills.where("open").groupBy("age").agg(F.sum("value").cast("double").alias("value"))
            .withColumn("Semana", F.explode(F.sequence(F.lit(1), F.lit(WEEKS))))
            .withColumn("until", F.col("age") + 7 * F.col("Semana"))
            # By the middle of the week.
            .withColumn("late", F.col("until") - 3 > 0))
    now, start, end = (curve.select(F.col("day").alias(day), F.col("share").alias(share)) for day, share in (
        ("age", "now"), ("since", "start"), ("until", "end")))
    return (ages.withColumn("since", F.col("until") - 7).join(now, "age").join(start, "since").join(end, "until")
            .join(paid, "late", "left").groupBy("Semana")
            .agg(F.sum(F.col("value") * (F.col("start") - F.col("end")) / F.col("now")
                       * F.coalesce("rate", F.lit(1.0))).alias("value")))
