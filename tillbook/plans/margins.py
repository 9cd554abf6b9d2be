"""Gross margin per product category and month, and sales per seller and
month, from the sales fact.

Lines are first summed per product and month. That aggregate is computed
partially on the map side, so the busiest product (bread sold by the kilo,
on a tenth of all lines) shrinks to one row per task and month before any
shuffle, and the product dimension is joined to a table bounded by products
times months rather than by sales. Categories are a fixed code table and
are broadcast.

Lines of products without a known cost carry no cost or margin; they count
in revenue and in ``LinhasSemCusto``, and the margin ratio divides the
margin by the revenue of the lines that have a cost.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.dates import key_month, key_year

MARGIN_COLUMNS = ["Ano", "Mes", "CategoriaKey", "Categoria", "Linhas", "Receita",
                  "LinhasSemCusto", "Custo", "MargemBruta", "MargemSobreReceita"]

_SUMS = ("Linhas", "Receita", "LinhasSemCusto", "ReceitaComCusto", "Custo", "MargemBruta")


def margin_by_category_month(fact_sales: DataFrame, products: DataFrame,
                             categories: DataFrame) -> DataFrame:
    """Lines, revenue, cost and gross margin per sale year, month and category.

    Products without a category form their own group (NULL category).
    """
    has_cost = F.col("ValorCustoTotal").isNotNull()
    per_product = fact_sales.groupBy(
        key_year("DateKey").alias("Ano"), key_month("DateKey").alias("Mes"), "ProdutoKey"
    ).agg(
        F.count(F.lit(1)).alias("Linhas"),
        F.sum("ValorVendaReal").alias("Receita"),
        F.count_if(~has_cost).alias("LinhasSemCusto"),
        F.sum(F.when(has_cost, F.col("ValorVendaReal"))).alias("ReceitaComCusto"),
        F.sum("ValorCustoTotal").alias("Custo"),
        F.sum("MargemBruta").alias("MargemBruta"))
    cats = categories.select("CategoriaKey", F.col("Descricao").alias("Categoria"))
    rows = (per_product.join(products.select("ProdutoKey", "CategoriaKey"), "ProdutoKey", "left")
            .join(F.broadcast(cats), "CategoriaKey", "left"))
    totals = rows.groupBy("Ano", "Mes", "CategoriaKey", "Categoria").agg(
        *[F.sum(c).alias(c) for c in _SUMS])
    with_cost = F.col("ReceitaComCusto")
    return totals.select(
        "Ano", "Mes", "CategoriaKey", "Categoria", "Linhas",
        F.col("Receita").cast("decimal(38,2)").alias("Receita"),
        "LinhasSemCusto",
        F.col("Custo").cast("decimal(38,2)").alias("Custo"),
        F.col("MargemBruta").cast("decimal(38,2)").alias("MargemBruta"),
        F.when(with_cost != 0, F.col("MargemBruta").cast("double") / with_cost.cast("double"))
        .alias("MargemSobreReceita"))


SELLER_COLUMNS = ["Ano", "Mes", "VendedorKey", "VendedorID", "Nome", "Notas", "Linhas",
                  "Receita", "LinhasSemCusto", "MargemBruta"]


def seller_monthly_sales(fact_sales: DataFrame, sellers: DataFrame) -> DataFrame:
    """Invoices, lines, revenue and gross margin per seller and sale month.

    The distinct invoice count makes Spark aggregate by seller, month and
    invoice first, so a busy seller's lines spread over their invoices
    before the final per-seller step; the seller's id and name are joined to
    the aggregate, whose size is bounded by sellers times months.
    """
    has_cost = F.col("ValorCustoTotal").isNotNull()
    totals = fact_sales.groupBy(
        key_year("DateKey").alias("Ano"), key_month("DateKey").alias("Mes"), "VendedorKey"
    ).agg(
        F.countDistinct("NotaFiscalKey").alias("Notas"),
        F.count(F.lit(1)).alias("Linhas"),
        F.sum("ValorVendaReal").cast("decimal(38,2)").alias("Receita"),
        F.count_if(~has_cost).alias("LinhasSemCusto"),
        F.sum("MargemBruta").cast("decimal(38,2)").alias("MargemBruta"))
    return (totals.join(sellers.select("VendedorKey", "VendedorID", "Nome"), "VendedorKey",
                        "left")
            .select(SELLER_COLUMNS))
