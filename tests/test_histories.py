"""Customers at month ends, product versions, and transactions taken into the lake."""

from __future__ import annotations

import datetime as dt

import pytest

from tests.compare import assert_same_rows
from tests.conftest import data_dir, duck_for
from tests.small import D, day
from tillbook.operators.versions import VersionedTable
from tillbook.plans import jobs
from tillbook.plans import reference_sql as S
from tillbook.plans.product_history import product_versions, record_products
from tillbook.session import new_run_folder
from tillbook.sources.schemas import SOURCE_SCHEMAS


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_customer_months_match_sql(spark, scale):
    folder = data_dir(scale)
    assert_same_rows(jobs.build_customer_training_table(spark, folder), duck_for(folder), S.CUSTOMER_MONTHS_SQL)


def test_product_versions_follow_nightly_extracts(spark):
    history = VersionedTable(spark, new_run_folder(spark, "product-history"))
    nights = [dt.date(2025, 1, n) for n in (1, 2, 3, 4)]

    def product(i, name, category=1, cost="1.00"):
        return i, category, None, name, D("2.00"), cost and D(cost)

    extracts = [[product(1, "PÃO"), product(2, "LEITE", None), product(2, "LEITE", None)],
                [product(1, "pão"), product(3, "SAL", cost=None)],            # 2 is missing
                [product(1, "PÃO"), product(2, "LEITE", None), product(3, "SAL", cost=None)],
                [product(1, "PÃO"), product(2, "LEITE", None), product(3, "SAL", cost=None)]]
    for night, rows in zip(nights, extracts):
        frame = spark.createDataFrame(rows, SOURCE_SCHEMAS["produto"])
        assert record_products(history, frame, night)
        before = history.current()
        assert not record_products(history, frame, night) and not record_products(history, frame, nights[0])
        assert history.current() == before
    assert len(before.parts) == 3
    found = sorted((r.ProdutoID, r.Nome, r.ValidoDe.day, r.ValidoAte and r.ValidoAte.day)
                   for r in product_versions(history).collect())
    assert found == [(1, "PÃO", 1, 2), (1, "PÃO", 3, None), (1, "pão", 2, 3), (2, "LEITE", 1, None),
                     (3, "SAL", 2, None)]
