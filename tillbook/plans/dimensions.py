"""Rows of the dimension tables, built from the source tables.

Each builder returns the dimension's columns except its surrogate key; the
key is assigned when the rows are appended (``tillbook.operators.incremental``).
Text is copied byte for byte: no trimming, case change or normalization.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.dates import MISSING_DATE, calendar, date_to_key
from tillbook.operators.keys import lookup_key
from tillbook.sources.tables import Sources

# Person-type tags of the customer dimension.
INDIVIDUAL = "Pessoa Física"
COMPANY = "Pessoa Jurídica"


def category_rows(src: Sources) -> DataFrame:
    return src["categoria"].select(F.col("id").alias("CategoriaID"),
                                   F.col("descricao").alias("Descricao"))


def payment_method_rows(src: Sources) -> DataFrame:
    return src["forma_pagamento"].select(F.col("id").alias("FormaPagamentoID"),
                                         F.col("descricao").alias("Descricao"))


def bill_status_rows(src: Sources) -> DataFrame:
    return src["situacao_titulo"].select(F.col("id").alias("SituacaoTituloID"),
                                         F.col("descricao").alias("Descricao"))


def people(src: Sources, tagged: bool = False) -> DataFrame:
    """Individuals and companies stacked (id, Nome[, Tipo_Pessoa]), repeats kept."""
    pf = src["pessoa_fisica"].select("id", F.col("nome").alias("Nome"))
    pj = src["pessoa_juridica"].select("id", F.col("razao_social").alias("Nome"))
    if tagged:
        pf = pf.withColumn("Tipo_Pessoa", F.lit(INDIVIDUAL))
        pj = pj.withColumn("Tipo_Pessoa", F.lit(COMPANY))
    return pf.unionByName(pj)


def customer_rows(src: Sources, invoices: DataFrame | None = None) -> DataFrame:
    """People who are the customer of at least one invoice, tagged with their type.

    The invoice side is reduced to distinct customer ids map-side before the
    join, so the walk-in customer's many invoices never meet in one task. An inner
    join keeps the people tables stacked: Spark would do a semi-join once per people
    table, and one task would sort and hash the rows of all of them side by side.
    A person in both people tables yields two rows, which the unique check of
    the load rejects.
    """
    invoices = src["nota_fiscal"] if invoices is None else invoices
    buyers = invoices.select(F.col("id_cliente").alias("id")).distinct()
    return (people(src, tagged=True).join(buyers, "id")
            .select(F.col("id").alias("ClienteID"), "Nome", "Tipo_Pessoa"))


def seller_rows(src: Sources) -> DataFrame:
    """Individuals who are the seller of at least one invoice."""
    sellers = src["nota_fiscal"].select(F.col("id_vendedor").alias("id")).distinct()
    return (src["pessoa_fisica"].join(sellers, "id", "left_semi")
            .select(F.col("id").alias("VendedorID"), F.col("nome").alias("Nome")))


def supplier_rows(src: Sources, default_name: str | None = None) -> DataFrame:
    """Distinct supplier ids named on products, with the company's name.

    A supplier without a company record gets a NULL name (which the load's
    not-null check rejects) unless ``default_name`` is given.
    """
    ids = (src["produto"].where(F.col("id_fornecedor").isNotNull())
           .select(F.col("id_fornecedor").alias("FornecedorID")).distinct())
    names = src["pessoa_juridica"].select(F.col("id").alias("FornecedorID"),
                                          F.col("razao_social").alias("Nome"))
    out = ids.join(names, "FornecedorID", "left")
    if default_name is not None:
        out = out.withColumn("Nome", F.coalesce("Nome", F.lit(default_name)))
    return out


def product_rows(src: Sources, dim_category: DataFrame, dim_supplier: DataFrame) -> DataFrame:
    """Every product, with optional category and supplier keys."""
    rows = src["produto"].select(
        F.col("id").alias("ProdutoID"), F.col("nome").alias("Nome"),
        "id_categoria", "id_fornecedor",
        F.col("valor_custo").alias("ValorCusto"), F.col("valor_venda").alias("ValorVenda"))
    rows = lookup_key(rows, dim_category, "id_categoria", "CategoriaID", "CategoriaKey",
                      "CategoriaKey")
    rows = lookup_key(rows, dim_supplier, "id_fornecedor", "FornecedorID", "FornecedorKey",
                      "FornecedorKey")
    return rows.select("ProdutoID", "Nome", "CategoriaKey", "FornecedorKey",
                       "ValorCusto", "ValorVenda")


def invoice_rows(src: Sources) -> DataFrame:
    return src["nota_fiscal"].select(
        F.col("id").alias("NotaFiscalID"), F.col("numero_nf").alias("NumeroNF"),
        F.col("valor").alias("ValorTotal"), date_to_key("data_venda").alias("DateKey"))


def installment_rows(src: Sources) -> DataFrame:
    """Installments; a missing due date becomes 1900-01-01 (key 19000101)."""
    due = F.coalesce(F.col("vencimento"), F.lit(MISSING_DATE))
    return src["parcela"].select(
        F.col("id").alias("ParcelaID"), F.col("id_nota_fiscal").alias("NotaFiscalID"),
        F.col("numero").alias("NumeroParcela"), F.col("valor").alias("ValorParcela"),
        due.alias("Vencimento"), date_to_key(due).alias("DateKey"))


# Source dates the calendar must cover.
CALENDAR_DATES = (
    ("nota_fiscal", ("data_venda",)),
    ("parcela", ("vencimento",)),
    ("conta_receber", ("vencimento", "data_recebimento")),
    ("conta_pagar", ("emissao", "vencimento", "data_pagamento")),
)


def source_date_range(src: Sources, tables: Iterable[str] | None = None
                      ) -> tuple[dt.date | None, dt.date | None]:
    """Earliest and latest non-NULL date of the source tables (or of ``tables`` only)."""
    parts = []
    for table, cols in CALENDAR_DATES:
        if tables is not None and table not in tables:
            continue
        df = src[table]
        lows = [F.min(c) for c in cols]
        highs = [F.max(c) for c in cols]
        lo = F.least(*lows) if len(lows) > 1 else lows[0]
        hi = F.greatest(*highs) if len(highs) > 1 else highs[0]
        parts.append(df.agg(lo.alias("lo"), hi.alias("hi")))
    both = parts[0]
    for p in parts[1:]:
        both = both.unionByName(p)
    row = both.agg(F.min("lo").alias("lo"), F.max("hi").alias("hi")).first()
    return row["lo"], row["hi"]


def calendar_rows(src: Sources) -> DataFrame:
    """One row per day from the earliest to the latest source date."""
    lo, hi = source_date_range(src)
    if lo is None:
        return calendar(src.spark, dt.date(2000, 1, 2), dt.date(2000, 1, 1))
    return calendar(src.spark, lo, hi)
