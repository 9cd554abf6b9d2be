"""Labelled datasets for machine learning, derived from the warehouse facts.

* repurchase: does the customer buy again within 90 days (not the same day)?
* late payment: was the receivable received more than 30 days after due?
* revenue: how much does the customer spend over the next 30 days?
* late payable: was the payable paid more than 30 days after due?

Labels are not censored: sales near the end of the data have incomplete
horizons, and open receivables count as not late. The revenue label drops
days whose window holds no purchase instead of setting them to zero.

All three look only forward in time, so a lower date bound (retention) may
be applied to their input: a kept row's horizon lies entirely after the bound.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.dates import require_valid_keys, try_key_to_date
from tillbook.functions.measures import threshold_flag
from tillbook.operators.forward import days_ahead_in, next_event_within, sum_next_days

REPURCHASE_COLUMNS = ["ClienteKey", "DateKey", "DataVenda", "Valor", "Recompra90Dias"]
LATE_COLUMNS = ["RecebimentoID", "ParcelaKey", "ClienteKey", "FormaPagamentoKey",
                "SituacaoTituloKey", "NotaFiscalKey", "DataVencimentoKey",
                "DataRecebimentoKey", "DataVencimento", "DataRecebimento",
                "ValorOriginal", "ValorAtual", "ValorRecebido", "DiasEmAtraso",
                "Atraso30Dias"]
REVENUE_COLUMNS = ["ClienteKey", "Dia", "ValorDia", "ValorProximos30Dias"]
LATE_PAYABLE_COLUMNS = ["PagamentoID", "Documento", "FormaPagamentoKey", "SituacaoTituloKey",
                        "DataEmissaoKey", "DataVencimentoKey", "DataPagamentoKey",
                        "DataVencimento", "DataPagamento", "ValorOriginal", "ValorAtual",
                        "ValorPago", "DiasEmAtraso", "Atraso30Dias"]


def sales_with_dates(fact_sales: DataFrame, calendar: DataFrame,
                     since: dt.date | None = None) -> DataFrame:
    """Sales fact rows with their sale date from the calendar.

    Keys outside the calendar drop. The calendar has one row per day of the
    source date span, a size bounded by the span and not by sales volume, so
    it is broadcast.
    """
    days = calendar.select("DateKey", F.col("Data").alias("DataVenda"))
    if since is not None:
        days = days.where(F.col("DataVenda") >= F.lit(since))
        # The same bound on the fact's own column reaches its scan.
        fact_sales = fact_sales.where(F.col("DateKey") >= since.year * 10000 + since.month * 100 + since.day)
    return fact_sales.join(F.broadcast(days), "DateKey")


def repurchase_label(fact_sales: DataFrame, calendar: DataFrame, horizon: int = 90,
                     since: dt.date | None = None) -> DataFrame:
    """One row per sales line: 1 when the customer buys again on days +1..+horizon."""
    sales = sales_with_dates(fact_sales, calendar, since).select(
        "ClienteKey", "DateKey", "DataVenda", F.col("ValorVendaReal").alias("Valor"))
    return next_event_within(sales, "ClienteKey", "DataVenda", horizon,
                             "Recompra90Dias").select(REPURCHASE_COLUMNS)


def late_label(fact_receivables: DataFrame, bound: int = 30, strict: bool = False,
               since_key: int | None = None) -> DataFrame:
    """One row per receivable: 1 when received more than ``bound`` days late.

    Date keys are read as dates; an invalid key gives NULL, or stops the job
    in ``strict`` mode. Open receivables (NULL days) are 0.
    """
    rows = fact_receivables
    if since_key is not None:
        rows = rows.where(F.col("DataVencimentoKey") >= F.lit(since_key))
    if strict:
        rows = require_valid_keys(rows, "DataVencimentoKey", "DataRecebimentoKey")
    return rows.select(
        "RecebimentoID", "ParcelaKey", "ClienteKey", "FormaPagamentoKey",
        "SituacaoTituloKey", "NotaFiscalKey", "DataVencimentoKey", "DataRecebimentoKey",
        try_key_to_date("DataVencimentoKey").alias("DataVencimento"),
        try_key_to_date("DataRecebimentoKey").alias("DataRecebimento"),
        "ValorOriginal", "ValorAtual", "ValorRecebido", "DiasEmAtraso",
        threshold_flag("DiasEmAtraso", bound).alias("Atraso30Dias"))


def late_payables_label(fact_payables: DataFrame, bound: int = 30) -> DataFrame:
    """One row per payable: 1 when paid more than ``bound`` days after due.

    The payable-side twin of :func:`late_label`, a row-wise projection of the
    payables fact with no shuffle. Unpaid payables (NULL days) are 0.
    """
    return fact_payables.select(
        "PagamentoID", "Documento", "FormaPagamentoKey", "SituacaoTituloKey",
        "DataEmissaoKey", "DataVencimentoKey", "DataPagamentoKey",
        try_key_to_date("DataVencimentoKey").alias("DataVencimento"),
        try_key_to_date("DataPagamentoKey").alias("DataPagamento"),
        "ValorOriginal", "ValorAtual", "ValorPago", "DiasEmAtraso",
        threshold_flag("DiasEmAtraso", bound).alias("Atraso30Dias"))


def daily_revenue(fact_sales: DataFrame, calendar: DataFrame,
                  since: dt.date | None = None) -> DataFrame:
    """Revenue and line count per customer and sale day (days with sales only)."""
    sales = sales_with_dates(fact_sales, calendar, since)
    return (sales.groupBy("ClienteKey", F.col("DataVenda").alias("Dia"))
            .agg(F.sum("ValorVendaReal").cast("decimal(38,2)").alias("ValorDia"),
                 F.count(F.lit(1)).alias("Lines")))


def revenue_label(fact_sales: DataFrame, calendar: DataFrame, horizon: int = 30,
                  since: dt.date | None = None) -> DataFrame:
    """Per customer and purchase day, revenue over days +1..+horizon; empty windows drop."""
    daily = daily_revenue(fact_sales, calendar, since).drop("Lines")
    return (sum_next_days(daily, "ClienteKey", "Dia", "ValorDia", horizon,
                          "ValorProximos30Dias")
            .where(F.col("ValorProximos30Dias").isNotNull())
            .select("ClienteKey", "Dia", "ValorDia",
                    F.col("ValorProximos30Dias").cast("decimal(38,2)")
                    .alias("ValorProximos30Dias")))


def purchases_after_receipts(fact_receivables: DataFrame, fact_sales: DataFrame, bound: int = 30,
                             event_days: int = 90, sum_days: int = 30) -> DataFrame:
    """Per received bill: did the customer buy again, and for how much, after the receipt?

    Sales on the receipt day don't count. Several receipts of a customer see the
    same sales.
    """
    received = fact_receivables.where(F.col("DataRecebimentoKey").isNotNull()).select(
        "RecebimentoID", "ClienteKey", "DiasEmAtraso", threshold_flag("DiasEmAtraso", bound).alias("Atraso30Dias"),
        try_key_to_date("DataRecebimentoKey").alias("Dia"))
    sales = (fact_sales.groupBy("ClienteKey", "DateKey").agg(F.sum("ValorVendaReal").alias("Valor"))
             .select("ClienteKey", try_key_to_date("DateKey").alias("Dia"), "Valor"))
    ahead = days_ahead_in(sales, received, "ClienteKey", "Dia", "Valor", event_days, sum_days,
                          "Comprou90Dias", "ValorProximos30Dias")
    return received.join(ahead, ["ClienteKey", "Dia"]).select(
        "RecebimentoID", "DiasEmAtraso", "Atraso30Dias", "Comprou90Dias",
        F.col("ValorProximos30Dias").cast("decimal(38,2)").alias("ValorProximos30Dias"))
