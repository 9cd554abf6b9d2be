"""Boundary cases built by hand: horizons, bounds, rounding, rejects, reruns."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.small import D, base_sales, day, sources
from tillbook.functions.dates import calendar, keep_last_years, key_to_date, try_key_to_date
from tillbook.functions.measures import cost_and_margin
from tillbook.operators.checks import CheckFailed
from tillbook.operators.incremental import Warehouse
from tillbook.plans import labels as L
from tillbook.plans import margins as MG
from tillbook.plans.loads import load_all, load_table, load_with_dependencies
from tillbook.session import new_run_folder
from tillbook.sources.schemas import WAREHOUSE


def wh_for(spark):
    return Warehouse(spark, new_run_folder(spark, "test"))


def _fact(spark, rows):
    df = spark.createDataFrame(rows, "ClienteKey long, d date, ValorVendaReal decimal(18,2)")
    return df.select("ClienteKey", (F.year("d") * 10000 + F.month("d") * 100
                                    + F.dayofmonth("d")).cast("int").alias("DateKey"),
                     "ValorVendaReal")


def _cal(spark):
    return calendar(spark, dt.date(2024, 12, 1), dt.date(2025, 12, 31))


def test_repurchase_horizon_includes_day_90_not_91(spark):
    fact = _fact(spark, [(1, day("2025-01-01"), D("1.00")), (1, day("2025-01-01"), D("2.00")),
                         (1, day("2025-04-01"), D("3.00")), (1, day("2025-07-01"), D("4.00"))])
    got = sorted((r.DataVenda.isoformat(), r.Recompra90Dias)
                 for r in L.repurchase_label(fact, _cal(spark)).collect())
    assert got == [("2025-01-01", 1), ("2025-01-01", 1), ("2025-04-01", 0), ("2025-07-01", 0)]


def test_repurchase_same_day_does_not_count(spark):
    fact = _fact(spark, [(7, day("2025-03-03"), D("1.00")), (7, day("2025-03-03"), D("0.00"))])
    assert [r.Recompra90Dias for r in L.repurchase_label(fact, _cal(spark)).collect()] == [0, 0]


def test_revenue_window_days_1_to_30_and_empty_windows_drop(spark):
    fact = _fact(spark, [(1, day("2025-01-01"), D("10.00")), (1, day("2025-01-01"), D("5.00")),
                         (1, day("2025-01-31"), D("20.00")), (1, day("2025-02-01"), D("40.00"))])
    got = sorted((r.Dia.isoformat(), r.ValorDia, r.ValorProximos30Dias)
                 for r in L.revenue_label(fact, _cal(spark)).collect())
    assert got == [("2025-01-01", D("15.00"), D("20.00")),
                   ("2025-01-31", D("20.00"), D("40.00"))]


def test_revenue_zero_window_is_kept(spark):
    fact = _fact(spark, [(2, day("2025-05-01"), D("3.00")), (2, day("2025-05-02"), D("0.00"))])
    got = [(r.Dia.isoformat(), r.ValorProximos30Dias)
           for r in L.revenue_label(fact, _cal(spark)).collect()]
    assert got == [("2025-05-01", D("0.00"))]


def _receivables_world(spark, receipts):
    rec = [(i + 1, 11, D("10.00"), D("11.00"), r, day("2025-01-01"), 1, 2)
           for i, r in enumerate(receipts)]
    return sources(
        spark, forma_pagamento=[(1, "Dinheiro")], situacao_titulo=[(2, "Quitado")],
        pessoa_fisica=[(9, "ANA")],
        nota_fiscal=[(1000, "NF1", D("10.00"), day("2024-12-01"), 9, 9, 1)],
        parcela=[(11, 1000, 1, D("10.00"), day("2025-01-01"))],
        conta_receber=rec)


def test_late_label_bound_is_strictly_more_than_30_days(spark):
    src = _receivables_world(spark, [day("2025-01-31"), day("2025-02-01"),
                                     day("2024-12-27"), None])
    wh = wh_for(spark)
    load_with_dependencies(wh, src, "FatoRecebimentos")
    got = sorted((r.RecebimentoID, r.DiasEmAtraso, r.Atraso30Dias)
                 for r in L.late_label(wh.table("FatoRecebimentos")).collect())
    assert got == [(1, 30, 0), (2, 31, 1), (3, -5, 0), (4, None, 0)]
    open_row = wh.table("FatoRecebimentos").where("RecebimentoID = 4").first()
    assert open_row.DataRecebimentoKey is None and open_row.ValorRecebido is None


def test_cost_and_margin_round_once_half_up(spark):
    df = spark.createDataFrame([(D("0.25"), D("0.5000"), D("10.00"))],
                               "c decimal(18,2), q decimal(18,4), a decimal(18,2)")
    cost, margin = cost_and_margin("c", "q", "a")
    row = df.select(cost.alias("cost"), margin.alias("margin")).first()
    assert (row.cost, row.margin) == (D("0.13"), D("9.88"))


def test_invalid_date_key_is_null_or_fails_in_strict_mode(spark):
    df = spark.createDataFrame([(20250230,), (None,), (20250228,)], "k int")
    got = [r[0] for r in df.select(try_key_to_date("k")).collect()]
    assert got == [None, None, dt.date(2025, 2, 28)]
    with pytest.raises(Exception):
        df.select(key_to_date("k")).collect()


def test_first_failed_lookup_is_reported_once(spark):
    # Line 2 names an unknown product and an invoice whose customer is unknown.
    src = base_sales(
        spark,
        lines=[(1, 1000, 100, D("1.0000"), D("1.0000"), D("1.00")),
               (2, 1001, 101, D("1.0000"), D("1.0000"), D("1.00"))],
        invoices=[(1000, "NF1", D("1.00"), day("2025-01-01"), 9, 3, 1),
                  (1001, "NF2", D("1.00"), day("2025-01-02"), 77, 3, 1)],
        products=[(100, 1, 5, "PÃO", D("1.00"), D("0.25")),
                  (101, 1, 5, "LEITE", D("1.00"), D("0.50"))])
    wh = wh_for(spark)
    load_with_dependencies(wh, src, "DimProduto")
    # Remove product 101 from the dimension after loading, so its lookup misses.
    dim = wh.table("DimProduto").where("ProdutoID = 100")
    load_with_dependencies(wh, src, "DimCliente")
    for n in ("DimVendedor", "DimFormaPagamento", "DimNotaFiscal", "DimTempo"):
        load_with_dependencies(wh, src, n)
    from tillbook.plans.facts import sales_rows
    dims = {n: wh.table(n) for n in ("DimCliente", "DimVendedor", "DimFormaPagamento",
                                     "DimNotaFiscal")}
    dims["DimProduto"] = dim
    rows = sales_rows(src, dims).where("_reject_dimension IS NOT NULL").collect()
    assert [(r.ItemID, r._reject_dimension, r._reject_id) for r in rows] == [
        (2, "DimProduto", 101)]


def test_unknown_status_keeps_payable_with_null_key(spark):
    src = sources(spark, forma_pagamento=[(1, "Dinheiro")], situacao_titulo=[(1, "Aberto")],
                  conta_pagar=[(1, "DOC1", day("2025-01-01"), day("2025-01-31"), None,
                                D("5.00"), D("5.00"), 1, 9, None)])
    wh = wh_for(spark)
    load_with_dependencies(wh, src, "FatoPagamentos")
    row = wh.table("FatoPagamentos").first()
    assert row.SituacaoTituloKey is None and row.FormaPagamentoKey == 1
    assert row.DataPagamentoKey is None and row.DiasEmAtraso is None


def test_rerun_adds_nothing_and_keys_follow_line_ids(spark):
    lines = [(i, 1000, 100, D("1.0000"), D("1.0000"), D("1.00")) for i in (30, 10, 20)]
    src = base_sales(spark, lines + [lines[0]])
    wh = wh_for(spark)
    load_with_dependencies(wh, src, "FatoVendas")
    load_table(wh, src, "FatoVendas")
    got = sorted((r.ItemID, r.VendasKey) for r in wh.table("FatoVendas").collect())
    assert got == [(10, 1), (20, 2), (30, 3)]


def test_missing_due_date_becomes_1900(spark):
    src = sources(spark, parcela=[(1, 1000, 1, D("5.00"), None)])
    wh = wh_for(spark)
    load_table(wh, src, "DimParcela")
    row = wh.table("DimParcela").first()
    assert (row.Vencimento, row.DateKey) == (dt.date(1900, 1, 1), 19000101)


def test_supplier_without_company_fails_and_writes_nothing(spark):
    src = sources(spark, produto=[(1, None, 42, "X", None, None)], pessoa_juridica=[])
    wh = wh_for(spark)
    with pytest.raises(CheckFailed):
        load_table(wh, src, "DimFornecedor")
    assert wh.read("DimFornecedor") is None


def test_person_of_both_kinds_fails_customer_load(spark):
    src = sources(spark, pessoa_fisica=[(9, "ANA")], pessoa_juridica=[(9, "ANA LTDA")],
                  nota_fiscal=[(1, "NF", None, day("2025-01-01"), 9, 9, 1)])
    wh = wh_for(spark)
    with pytest.raises(CheckFailed):
        load_table(wh, src, "DimCliente")
    assert wh.read("DimCliente") is None


def test_too_long_description_fails_load(spark):
    src = sources(spark, categoria=[(1, "x" * 101)])
    with pytest.raises(CheckFailed):
        load_table(wh_for(spark), src, "DimCategoria")


@pytest.mark.parametrize("mode,expected", [("anti_join", [4, 9]), ("watermark", [9])])
def test_late_first_purchase_by_mode(spark, mode, expected):
    people = [(4, "BIA"), (9, "ANA")]
    first = sources(spark, pessoa_fisica=people,
                    nota_fiscal=[(1, "NF", None, day("2025-01-01"), 9, 9, 1)])
    both = sources(spark, pessoa_fisica=people,
                   nota_fiscal=[(1, "NF", None, day("2025-01-01"), 9, 9, 1),
                                (2, "NF", None, day("2025-02-01"), 4, 9, 1)])
    wh = wh_for(spark)
    load_table(wh, first, "DimCliente", mode)
    load_table(wh, both, "DimCliente", mode)
    got = sorted(r.ClienteID for r in wh.table("DimCliente").collect())
    assert got == expected


def test_zero_and_negative_ids_load_into_empty_target(spark):
    src = sources(spark, categoria=[(0, "Zero"), (-3, "Negativa"), (5, "Cinco")])
    wh = wh_for(spark)
    load_table(wh, src, "DimCategoria")
    got = sorted((r.CategoriaID, r.CategoriaKey) for r in wh.table("DimCategoria").collect())
    assert got == [(-3, 1), (0, 2), (5, 3)]


def test_retention_keeps_last_n_calendar_years_without_upper_bound(spark):
    df = spark.createDataFrame([(day("2022-12-31"),), (day("2023-01-01"),),
                                (day("2026-01-01"),), (None,)], "d date")
    kept = sorted(r.d for r in keep_last_years(df, "d", dt.date(2025, 6, 1), 3).collect())
    assert kept == [dt.date(2023, 1, 1), dt.date(2026, 1, 1)]


def test_calendar_names_and_weekend(spark):
    rows = {r.Data.isoformat(): r for r in
            calendar(spark, dt.date(2024, 3, 5), dt.date(2024, 3, 10)).collect()}
    assert rows["2024-03-05"].NomeDiaSemana == "Terça-feira"
    assert rows["2024-03-05"].NomeMes == "Março" and rows["2024-03-05"].Trimestre == 1
    assert rows["2024-03-09"].NomeDiaSemana == "Sábado" and rows["2024-03-09"].SeFimSemana
    assert rows["2024-03-10"].NomeDiaSemana == "Domingo" and rows["2024-03-10"].SeFimSemana
    assert not rows["2024-03-08"].SeFimSemana
    assert rows["2024-03-05"].DateKey == 20240305


def test_failed_check_stops_refresh_before_later_stages(spark):
    src = sources(spark, categoria=[(1, "A"), (1, "A")])
    wh = wh_for(spark)
    with pytest.raises(CheckFailed):
        load_all(wh, src)
    assert wh.read("DimCategoria") is None and wh.read("FatoVendas") is None
    results = load_all(wh_for(spark), src, stop_on_failure=False)
    assert results["DimCategoria"].inserted == 0 and results["DimCategoria"].extracted == 2
    assert set(results) == set(WAREHOUSE) - {"DimTempo"} | {"DimTempo"}


def test_late_payable_bound_is_strictly_more_than_30_days(spark):
    due = day("2025-01-31")
    payables = [(i, f"DOC{i}", day("2025-01-01"), due, paid, D("5.00"), D("5.00"), 1, 1, None)
                for i, paid in enumerate([day("2025-03-02"), day("2025-03-03"),
                                          day("2025-01-20"), None], start=1)]
    src = sources(spark, forma_pagamento=[(1, "Dinheiro")], situacao_titulo=[(1, "Aberto")],
                  conta_pagar=payables)
    wh = wh_for(spark)
    load_with_dependencies(wh, src, "FatoPagamentos")
    got = sorted((r.PagamentoID, r.DiasEmAtraso, r.Atraso30Dias, r.DataPagamento)
                 for r in L.late_payables_label(wh.table("FatoPagamentos")).collect())
    assert got == [(1, 30, 0, day("2025-03-02")), (2, 31, 1, day("2025-03-03")),
                   (3, -11, 0, day("2025-01-20")), (4, None, 0, None)]


def test_margin_groups_lines_without_cost_and_without_category(spark):
    src = base_sales(
        spark,
        lines=[(1, 1000, 100, D("2.0000"), D("1.0000"), D("2.00")),
               (2, 1000, 101, D("1.0000"), D("3.0000"), D("3.00")),
               (3, 1001, 102, D("1.0000"), D("5.0000"), D("5.00"))],
        invoices=[(1000, "NF1", D("5.00"), day("2025-01-31"), 9, 3, 1),
                  (1001, "NF2", D("5.00"), day("2025-02-01"), 9, 3, 1)],
        products=[(100, 1, 5, "PÃO", D("1.00"), D("0.25")),
                  (101, 1, 5, "BOLO", D("3.00"), None),
                  (102, None, 5, "AVULSO", D("5.00"), D("4.00"))])
    wh = wh_for(spark)
    load_with_dependencies(wh, src, "FatoVendas")
    got = sorted((tuple(r) for r in MG.margin_by_category_month(
        wh.table("FatoVendas"), wh.table("DimProduto"), wh.table("DimCategoria")).collect()),
        key=lambda r: (r[0], r[1]))
    assert got == [
        (2025, 1, 1, "Padaria", 2, D("5.00"), 1, D("0.50"), D("1.50"), 0.75),
        (2025, 2, None, None, 1, D("5.00"), 0, D("4.00"), D("1.00"), 0.2)]


def test_side_by_side_keeps_values_and_nulls_of_one_row_aggregates(spark):
    from tillbook.operators.checks import side_by_side
    a = spark.createDataFrame([(3, None)], "n long, lo long")
    b = spark.createDataFrame([("x", True)], "s string, ok boolean")
    row = side_by_side(a, b).collect()
    assert [tuple(r) for r in row] == [(3, None, "x", True)]


def test_seller_report_counts_invoices_once_and_lines_without_cost(spark):
    src = base_sales(
        spark,
        lines=[(1, 1000, 100, D("1.0000"), D("1.0000"), D("1.00")),
               (2, 1000, 101, D("1.0000"), D("3.0000"), D("3.00")),
               (3, 1001, 100, D("2.0000"), D("1.0000"), D("2.00")),
               (4, 1002, 100, D("1.0000"), D("1.0000"), D("1.00"))],
        invoices=[(1000, "NF1", D("4.00"), day("2025-01-05"), 9, 3, 1),
                  (1001, "NF2", D("2.00"), day("2025-01-20"), 9, 3, 1),
                  (1002, "NF3", D("1.00"), day("2025-02-01"), 9, 4, 1)],
        products=[(100, 1, 5, "PÃO", D("1.00"), D("0.25")),
                  (101, 1, 5, "BOLO", D("3.00"), None)],
        people=[(3, "VENDEDOR"), (4, "OUTRA"), (9, "ANA")])
    wh = wh_for(spark)
    load_with_dependencies(wh, src, "FatoVendas")
    got = sorted(tuple(r) for r in MG.seller_monthly_sales(
        wh.table("FatoVendas"), wh.table("DimVendedor")).collect())
    assert got == [(2025, 1, 1, 3, "VENDEDOR", 2, 3, D("6.00"), 1, D("2.25")),
                   (2025, 2, 2, 4, "OUTRA", 1, 1, D("1.00"), 0, D("0.75"))]
