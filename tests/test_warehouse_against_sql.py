"""The loaded warehouse, its labels and reports equal the reference SQL.

The warehouse is loaded once per data folder: the small scale and the odd
copy (nulls, repeated rows, repeated keys).
"""

from __future__ import annotations

import datetime as dt

import pytest

from tests.compare import assert_same_rows
from tests.conftest import data_dir, duck_for
from tillbook.operators.incremental import Warehouse
from tillbook.plans import labels as L
from tillbook.plans import margins as MG
from tillbook.plans import reference_sql as S
from tillbook.plans.loads import load_all
from tillbook.session import new_run_folder
from tillbook.sources.schemas import WAREHOUSE
from tillbook.sources.tables import Sources

AS_OF = dt.date(2026, 12, 31)

TABLE_SQL = {
    "DimCategoria": S.DIMENSION_SQL["load_dim_category"],
    "DimFormaPagamento": S.DIMENSION_SQL["load_dim_payment_method"],
    "DimSituacaoTitulo": S.DIMENSION_SQL["load_dim_bill_status"],
    "DimCliente": S.DIMENSION_SQL["load_dim_customer"],
    "DimVendedor": S.DIMENSION_SQL["load_dim_seller"],
    "DimFornecedor": S.DIMENSION_SQL["load_dim_supplier"],
    "DimProduto": S.DIMENSION_SQL["load_dim_product"],
    "DimNotaFiscal": S.DIMENSION_SQL["load_dim_invoice"],
    "DimParcela": S.DIMENSION_SQL["load_dim_installment"],
    "DimTempo": S.DIMENSION_SQL["build_dim_calendar"],
    "FatoVendas": S.SALES_FACT_SQL,
    "FatoRecebimentos": S.RECEIVABLES_FACT_SQL,
    "FatoPagamentos": S.PAYABLES_FACT_SQL,
}


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def loaded(request, spark):
    folder = data_dir(request.param)
    src = Sources(spark, folder)
    wh = Warehouse(spark, new_run_folder(spark, "test-warehouse"))
    results = load_all(wh, src)
    return wh, results, duck_for(folder)


@pytest.mark.parametrize("table", list(TABLE_SQL))
def test_table_matches_sql(loaded, table):
    wh, _, con = loaded
    assert_same_rows(wh.table(table), con, TABLE_SQL[table], WAREHOUSE[table].column_names)


def test_rejects_match_sql(loaded):
    wh, results, con = loaded
    sales = results["FatoVendas"].rejects.selectExpr(
        "ItemID", "_reject_dimension AS Dimension", "_reject_id AS MissingID")
    assert_same_rows(sales, con, S.SALES_REJECTS_SQL)
    rec = results["FatoRecebimentos"].rejects.selectExpr(
        "RecebimentoID", "_reject_dimension AS Dimension", "_reject_id AS MissingID")
    assert_same_rows(rec, con, S.RECEIVABLES_REJECTS_SQL)


def test_labels_match_sql(loaded):
    wh, _, con = loaded
    fv, fr, cal = wh.table("FatoVendas"), wh.table("FatoRecebimentos"), wh.table("DimTempo")
    assert_same_rows(L.repurchase_label(fv, cal), con, S.REPURCHASE_LABEL_SQL)
    assert_same_rows(L.late_label(fr), con, S.LATE_LABEL_SQL)
    assert_same_rows(L.late_label(fr, strict=True), con, S.LATE_LABEL_SQL)
    assert_same_rows(L.revenue_label(fv, cal), con, S.REVENUE_LABEL_SQL)
    assert_same_rows(L.daily_revenue(fv, cal), con, S.DAILY_REVENUE_SQL)
    assert_same_rows(L.late_payables_label(wh.table("FatoPagamentos")), con,
                     S.LATE_PAYABLES_LABEL_SQL)


def test_margin_report_matches_sql(loaded):
    wh, _, con = loaded
    got = MG.margin_by_category_month(wh.table("FatoVendas"), wh.table("DimProduto"),
                                      wh.table("DimCategoria"))
    assert got.columns == MG.MARGIN_COLUMNS
    assert_same_rows(got, con, S.SALES_MARGIN_BY_CATEGORY_MONTH_SQL)



def test_seller_report_matches_sql(loaded):
    wh, _, con = loaded
    got = MG.seller_monthly_sales(wh.table("FatoVendas"), wh.table("DimVendedor"))
    assert got.columns == MG.SELLER_COLUMNS
    assert_same_rows(got, con, S.SELLER_MONTHLY_SALES_SQL)
