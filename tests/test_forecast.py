"""The weekly cash forecast against what was really received and paid."""

from __future__ import annotations

import datetime as dt

import pytest

from tests.conftest import data_dir, duck_for
from tests.small import D
from tillbook.plans import jobs
from tillbook.plans import reference_sql as S
from tillbook.plans.forecast import forecast_cash_flow

AS_OF = dt.date(2025, 12, 31)


@pytest.mark.parametrize("scale", ["sf0.01"])
def test_forecast_is_closer_than_due_amounts(spark, scale):
    got = {r.Semana: r for r in jobs.forecast_cash_flow(spark, data_dir(scale), AS_OF).collect()}
    assert sorted(got) == list(range(1, 14))
    con = duck_for(data_dir(scale))
    con.execute("CREATE TABLE bills AS " + S._with("""
        SELECT 'in' AS kind, b.vencimento AS due, b.data_recebimento AS settled, b.valor_original AS value, b.valor_atual AS paid
        FROM fato_recebimentos f JOIN conta_receber b ON b.id = f.RecebimentoID JOIN parcela p ON p.id = b.id_parcela
        JOIN nota_fiscal n ON n.id = p.id_nota_fiscal
        WHERE n.data_venda <= DATE '2025-12-31' AND COALESCE(b.data_recebimento > DATE '2025-12-31', TRUE)
        UNION ALL SELECT 'out', vencimento, data_pagamento, valor_original, valor_atual FROM conta_pagar
        WHERE emissao <= DATE '2025-12-31' AND COALESCE(data_pagamento > DATE '2025-12-31', TRUE)"""))
    for kind, due, expected in (("in", "AReceber", "RecebimentoPrevisto"), ("out", "APagar", "PagamentoPrevisto")):
        n = con.execute("SELECT COUNT(*) FROM bills WHERE kind = ?", [kind]).fetchone()[0]

        def by_week(day, value):
            return dict(con.execute(f"SELECT ({day} - DATE '2025-12-31' + 6) // 7, SUM({value}) FROM bills "
                                    f"WHERE kind = '{kind}' AND {day} > DATE '2025-12-31' GROUP BY 1").fetchall())

        dues, truth = by_week("due", "value"), by_week("settled", "paid")
        assert {w: r[due] for w, r in got.items()} == {w: dues.get(w, D("0.00")) for w in got}
        error, plain = (sum(abs(float(r[c]) - float(truth.get(w, 0))) for w, r in got.items()) for c in (expected, due))
        print(scale, kind, n, "bills; error", error, "by due date", plain)
        assert min(r[expected] for r in got.values()) >= 0
        assert n < 300 or error <= (1.0 if n >= 3000 else 1.2) * plain


def test_later_settlements_do_not_shape_the_forecast(spark):
    invoices = spark.createDataFrame([(1, 20251101), (2, 20260105)], "NotaFiscalKey long, DateKey int")

    def forecast(later):
        # Bills 1 to 3 were settled a week late; the fourth is due on 5 January; the last is sold later.
        bills = [(1, 20251110, 20251117, "10.00", "11.00")] * 3 + [
            (1, 20260105, later, "10.00", later and "99.00"), (2, 20260106, None, "10.00", None)]
        receivables = spark.createDataFrame(
            [(*b[:3], D(b[3]), b[4] and D(b[4])) for b in bills],
            "NotaFiscalKey long, DataVencimentoKey int, DataRecebimentoKey int, ValorOriginal decimal(18,2), "
            "ValorRecebido decimal(18,2)")
        payables = spark.createDataFrame([], "DataEmissaoKey int, DataVencimentoKey int, DataPagamentoKey int, "
                                             "ValorOriginal decimal(18,2), ValorPago decimal(18,2)")
        return {r.Semana: r for r in forecast_cash_flow(receivables, payables, invoices, AS_OF).collect()}

    open_bill, settled = forecast(None), forecast(20260106)
    assert open_bill == settled
    assert [w for w, r in open_bill.items() if r.AReceber] == [1] and open_bill[1].AReceber == D("10.00")
    # Seven days after 5 January is in the second week; of four bills and the assumed one, three were settled.
    assert [w for w, r in open_bill.items() if r.RecebimentoPrevisto > 0] == [2]
    assert open_bill[2].RecebimentoPrevisto == pytest.approx(10 * 3 / 4 * 1.1)
    assert all(r.APagar == 0 and r.PagamentoPrevisto == 0 for r in open_bill.values())
