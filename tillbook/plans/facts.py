"""Rows of the three fact tables: extraction, key lookups, measures, rejects.

Lookups run at the coarsest grain that carries the id: the customer, seller,
payment method and invoice keys are resolved once per invoice and then joined
to its lines, so the largest table takes part in only two joins (invoice and
product). Rows whose required lookup fails carry the first failed dimension
and the id that missed in ``_reject_dimension``/``_reject_id``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.dates import date_to_key
from tillbook.functions.measures import cost_and_margin, settlement
from tillbook.operators.incremental import REJECT_DIMENSION, REJECT_ID
from tillbook.operators.keys import first_missing, lookup_key, shuffled_anew
from tillbook.sources.tables import Sources

SALES_LOOKUP_ORDER = (
    ("DimProduto", "ProdutoKey", "id_produto"),
    ("DimCliente", "ClienteKey", "id_cliente"),
    ("DimVendedor", "VendedorKey", "id_vendedor"),
    ("DimFormaPagamento", "FormaPagamentoKey", "id_forma_pagto"),
    ("DimNotaFiscal", "NotaFiscalKey", "id_nota_fiscal"),
)

RECEIVABLE_LOOKUP_ORDER = (
    ("DimParcela", "ParcelaKey", "id_parcela"),
    ("DimCliente", "ClienteKey", "id_cliente"),
)


def distinct_lines(lines: DataFrame) -> DataFrame:
    """One row per line id (rows equal in id are copies of one line).

    Lines are hash-partitioned by invoice once; the de-duplication (copies
    share their invoice) and the join to the invoices both reuse that
    partitioning, so the largest table is shuffled once before the product
    join instead of twice.
    """
    return lines.repartition("id_nota_fiscal").dropDuplicates(["id_nota_fiscal", "id"])


def extract_sales_lines(src: Sources, mark: int | None = None,
                        distinct_ids: bool = False) -> DataFrame:
    """Invoice lines above ``mark`` joined to their invoice and product.

    The id filter is a literal on the line table, so it is pushed into the
    Parquet scan. Lines whose invoice or product is absent drop (inner joins).
    Exact repeats of a line are kept unless ``distinct_ids``.
    """
    lines = src["item_nota_fiscal"]
    if mark is not None:
        lines = lines.where(F.col("id") > F.lit(mark))
    if distinct_ids:
        lines = distinct_lines(lines)
    invoices = src["nota_fiscal"].select(
        F.col("id").alias("id_nota_fiscal"), "id_cliente", "id_vendedor",
        "id_forma_pagto", "data_venda", "numero_nf")
    products = src["produto"].select(F.col("id").alias("id_produto"), "valor_custo")
    return (lines.join(invoices, "id_nota_fiscal").join(products, "id_produto")
            .select(F.col("id").alias("ItemID"), "id_nota_fiscal", "id_produto",
                    "quantidade", "valor_unitario", "valor_venda_real", "valor_custo",
                    "id_cliente", "id_vendedor", "id_forma_pagto", "data_venda",
                    "numero_nf"))


def sales_rows(src: Sources, dims: dict[str, DataFrame], mark: int | None = None,
               lines: DataFrame | None = None) -> DataFrame:
    """Sales fact rows (without VendasKey) for each distinct extracted line id.

    ``lines`` may replace the line table (a landed micro-batch).
    """
    if lines is not None:
        src = src.replace(item_nota_fiscal=lines)
    invoices = src["nota_fiscal"].select(
        F.col("id").alias("id_nota_fiscal"), "id_cliente", "id_vendedor",
        "id_forma_pagto", "data_venda", "numero_nf")
    invoices = lookup_key(invoices, dims["DimCliente"], "id_cliente", "ClienteID",
                          "ClienteKey", "ClienteKey")
    invoices = lookup_key(invoices, dims["DimVendedor"], "id_vendedor", "VendedorID",
                          "VendedorKey", "VendedorKey")
    invoices = lookup_key(invoices, dims["DimFormaPagamento"], "id_forma_pagto",
                          "FormaPagamentoID", "FormaPagamentoKey", "FormaPagamentoKey")
    invoices = lookup_key(invoices, dims["DimNotaFiscal"], "id_nota_fiscal",
                          "NotaFiscalID", "NotaFiscalKey", "NotaFiscalKey")
    products = src["produto"].select(F.col("id").alias("id_produto"), "valor_custo")
    products = lookup_key(products, dims["DimProduto"], "id_produto", "ProdutoID",
                          "ProdutoKey", "ProdutoKey")

    line_rows = src["item_nota_fiscal"]
    if mark is not None:
        line_rows = line_rows.where(F.col("id") > F.lit(mark))
    rows = distinct_lines(line_rows).join(invoices, "id_nota_fiscal").join(
        shuffled_anew(products, "id_produto"), "id_produto")

    cost, margin = cost_and_margin("valor_custo", "quantidade", "valor_venda_real")
    reject_dim, reject_id = first_missing(SALES_LOOKUP_ORDER)
    return rows.select(
        F.col("id").alias("ItemID"), date_to_key("data_venda").alias("DateKey"),
        "ProdutoKey", "ClienteKey", "VendedorKey", "FormaPagamentoKey", "NotaFiscalKey",
        F.col("numero_nf").alias("NumeroNF"), F.col("quantidade").alias("Quantidade"),
        F.col("valor_unitario").alias("ValorUnitario"),
        F.col("valor_venda_real").alias("ValorVendaReal"),
        cost.alias("ValorCustoTotal"), margin.alias("MargemBruta"),
        reject_dim.alias(REJECT_DIMENSION), reject_id.alias(REJECT_ID))


def bill_state(bills: DataFrame, dims: dict[str, DataFrame], settled: str, settled_key: str,
               settled_value: str, *more: Column) -> DataFrame:
    """The fact columns that come from a bill's own row, which change when it is settled.

    Payment method and status keys are optional. ``more`` are further columns to keep.
    """
    rows = lookup_key(bills, dims["DimFormaPagamento"], "id_forma_pagamento",
                      "FormaPagamentoID", "FormaPagamentoKey", "FormaPagamentoKey")
    rows = lookup_key(rows, dims["DimSituacaoTitulo"], "id_situacao", "SituacaoTituloID",
                      "SituacaoTituloKey", "SituacaoTituloKey")
    key, value, late = settlement(settled, "vencimento", "valor_atual")
    return rows.select(
        *more, "FormaPagamentoKey", "SituacaoTituloKey",
        date_to_key("vencimento").alias("DataVencimentoKey"), key.alias(settled_key),
        F.col("valor_original").alias("ValorOriginal"), F.col("valor_atual").alias("ValorAtual"),
        value.alias(settled_value), late.alias("DiasEmAtraso"))


def receivable_state(src: Sources, dims: dict[str, DataFrame], *more: Column) -> DataFrame:
    return bill_state(src["conta_receber"], dims, "data_recebimento", "DataRecebimentoKey",
                      "ValorRecebido", F.col("id").alias("RecebimentoID"), *more)


def receivable_rows(src: Sources, dims: dict[str, DataFrame]) -> DataFrame:
    """Receivables fact rows (without RecebimentoKey).

    Extracted: receivables whose installment and that installment's invoice
    exist. Installment and customer keys are required; payment method, status
    and invoice keys are optional.
    """
    inst = src["parcela"].select(F.col("id").alias("id_parcela"),
                                 F.col("id_nota_fiscal").alias("_invoice"))
    inv = src["nota_fiscal"].select(F.col("id").alias("_invoice"), "id_cliente")
    inv = lookup_key(inv, dims["DimCliente"], "id_cliente", "ClienteID", "ClienteKey",
                     "ClienteKey")
    inv = lookup_key(inv, dims["DimNotaFiscal"], "_invoice", "NotaFiscalID",
                     "NotaFiscalKey", "NotaFiscalKey")
    inst = inst.join(inv, "_invoice")
    inst = lookup_key(inst, dims["DimParcela"], "id_parcela", "ParcelaID", "ParcelaKey",
                      "ParcelaKey")
    rows = receivable_state(src, dims, F.col("id_parcela")).join(inst, "id_parcela")
    reject_dim, reject_id = first_missing(RECEIVABLE_LOOKUP_ORDER)
    return rows.select(
        "RecebimentoID", "ParcelaKey", "ClienteKey", "FormaPagamentoKey", "SituacaoTituloKey",
        "NotaFiscalKey", "DataVencimentoKey", "DataRecebimentoKey", "ValorOriginal", "ValorAtual",
        "ValorRecebido", "DiasEmAtraso",
        reject_dim.alias(REJECT_DIMENSION), reject_id.alias(REJECT_ID))


def payable_rows(src: Sources, dims: dict[str, DataFrame]) -> DataFrame:
    """Payables fact rows (without FatoPagamentosKey); no payable is skipped."""
    return bill_state(src["conta_pagar"], dims, "data_pagamento", "DataPagamentoKey", "ValorPago",
                      F.col("id").alias("PagamentoID"), F.col("documento").alias("Documento"),
                      date_to_key("emissao").alias("DataEmissaoKey"))
