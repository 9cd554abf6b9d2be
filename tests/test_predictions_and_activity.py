"""What follows a date: purchases after receipts, predictions against true outcomes, active customers."""

from __future__ import annotations

import datetime as dt

import pytest

from tests.compare import assert_same_rows
from tests.conftest import data_dir, duck_for
from tillbook.plans import jobs
from tillbook.plans import reference_sql as S

AS_OF = dt.date(2025, 12, 31)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_purchases_after_receipts_match_sql(spark, scale):
    folder = data_dir(scale)
    assert_same_rows(jobs.purchases_after_receipts(spark, folder), duck_for(folder),
                     S.PURCHASES_AFTER_RECEIPTS_SQL)


def squared_errors(pairs):
    """Mean squared error of the predictions, and of the best single value."""
    truth = [t for _, t in pairs]
    mean = sum(truth) / len(truth)
    return (sum((p - t) ** 2 for p, t in pairs) / len(pairs), sum((mean - t) ** 2 for t in truth) / len(truth))


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_scores_of_open_receivables(spark, scale):
    folder = data_dir(scale)
    truth = {r[0]: r[1:] for r in duck_for(folder).execute(S._with("""
        SELECT r.RecebimentoID, CAST(COALESCE(r.DiasEmAtraso > 30, FALSE) AS INTEGER),
               DATE '2025-12-31' - b.vencimento
        FROM fato_recebimentos r JOIN conta_receber b ON b.id = r.RecebimentoID
        JOIN parcela p ON p.id = b.id_parcela JOIN nota_fiscal n ON n.id = p.id_nota_fiscal
        WHERE n.data_venda <= DATE '2025-12-31' AND DATE '2025-12-31' - b.vencimento <= 30
          AND (b.data_recebimento IS NULL OR b.data_recebimento > DATE '2025-12-31')""")).fetchall()}
    got = {r.RecebimentoID: r for r in jobs.score_open_receivables(spark, folder, AS_OF).collect()}
    assert {i: r.DiasVencidos for i, r in got.items()} == {i: t[1] for i, t in truth.items()}
    assert all(0 <= r.ProbAtraso <= 1 for r in got.values())
    error, constant = squared_errors([(r.ProbAtraso, truth[i][0]) for i, r in got.items()])
    print(scale, "late", len(got), error, constant)
    assert error <= 1.1 * constant
    groups = [[r.ProbAtraso for r in got.values() if (r.DiasVencidos > 0) == overdue] for overdue in (True, False)]
    assert not all(groups) or sum(groups[0]) / len(groups[0]) > sum(groups[1]) / len(groups[1])


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_predicted_purchases(spark, scale):
    folder = data_dir(scale)
    truth = {r[0]: r[1:] for r in duck_for(folder).execute(S._with("""
        SELECT c.ClienteID, MAX(s.day) FILTER (s.day <= DATE '2025-12-31'),
               CAST(COUNT(*) FILTER (s.day > DATE '2025-12-31' AND s.day <= DATE '2025-12-31' + 90) > 0 AS INTEGER),
               CAST(COALESCE(SUM(ValorVendaReal) FILTER (
                 s.day > DATE '2025-12-31' AND s.day <= DATE '2025-12-31' + 30), 0) AS DOUBLE)
        FROM (SELECT *, CAST(strptime(CAST(DateKey AS VARCHAR), '%Y%m%d') AS DATE) AS day FROM fato_vendas) s
        JOIN dim_cliente c USING (ClienteKey) GROUP BY 1 HAVING MIN(s.day) <= DATE '2025-12-31'""")).fetchall()}
    got = {r.ClienteID: r for r in jobs.predict_customer_purchases(spark, folder, AS_OF).collect()}
    assert {i: r.UltimaCompra for i, r in got.items()} == {i: t[0] for i, t in truth.items()}
    chance, constant = squared_errors([(r.ProbCompra90Dias, truth[i][1]) for i, r in got.items()])
    value, mean = squared_errors([(r.ValorPrevisto30Dias, truth[i][2]) for i, r in got.items()])
    print(scale, "buy", len(got), chance, constant, "value", value, mean)
    assert chance < constant and value <= 1.1 * mean
    assert min(r.ValorPrevisto30Dias for r in got.values()) >= 0


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_active_customers_of_any_period(spark, scale):
    folder = data_dir(scale)
    sets = {t: {} for t in ("nota_fiscal", "transacoes_financeiras")}
    for table, day in (("nota_fiscal", "data_venda"), ("transacoes_financeiras", "data_transacao")):
        for month, who in duck_for(folder).execute(
                f"SELECT CAST(date_trunc('month', {day}) AS DATE), list(DISTINCT id_cliente) FROM {table} GROUP BY 1"
        ).fetchall():
            sets[table][month] = {i for i in who if i is not None}
    months = sorted(set().union(*sets.values()))
    got = {(r.Inicio, r.Fim): r for r in jobs.active_customers_any_period(spark, folder).collect()}
    assert got.keys() == {(a, b) for a in months for b in months if a <= b}
    for (a, b), r in got.items():
        buyers, payers = (set().union(*(s for m, s in found.items() if a <= m <= b)) for found in sets.values())
        for estimate, exact in ((r.Compradores, len(buyers)), (r.Pagadores, len(payers))):
            assert abs(estimate - exact) <= 0.05 * exact
        assert abs(r.Ambos - len(buyers & payers)) <= 0.05 * len(buyers | payers)
