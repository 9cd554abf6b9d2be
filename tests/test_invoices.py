"""Invoices followed to cash, and products bought together."""

from __future__ import annotations

import pytest

from tests.compare import assert_same_rows
from tests.conftest import data_dir, duck_for
from tests.small import day
from tillbook.plans import jobs
from tillbook.plans import reference_sql as S


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
@pytest.mark.parametrize("job, sql", [
    (jobs.reconcile_invoice_to_cash, S.INVOICE_TO_CASH_SQL),
    (jobs.products_bought_together, S.PRODUCTS_BOUGHT_TOGETHER_SQL),
    (jobs.label_repurchase_90d, S.REPURCHASE_LABEL_SQL),
    (jobs.label_revenue_next_30d, S.REVENUE_LABEL_SQL),
    (jobs.customer_daily_revenue, S.DAILY_REVENUE_SQL)])
def test_jobs_match_sql(spark, name, job, sql):
    assert_same_rows(job(spark, data_dir(name)), duck_for(data_dir(name)), sql)
