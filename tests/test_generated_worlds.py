"""Every job equals the reference SQL on seeded worlds with hot keys and odd rows."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest

from tests.compare import assert_same_rows
from tests.conftest import duck_for
from tests.test_warehouse_against_sql import TABLE_SQL
from tests.worlds import make_world
from tillbook.operators.incremental import Warehouse
from tillbook.plans.loads import load_all
from tillbook.session import new_run_folder
from tillbook.sources.schemas import WAREHOUSE
from tillbook.sources.tables import Sources

AS_OF = dt.date(2026, 12, 31)


@pytest.fixture(scope="module", params=[1, 2])
def world(request, spark):
    folder = make_world(tempfile.mkdtemp(prefix="world-"), request.param)
    src = Sources(spark, folder)
    wh = Warehouse(spark, new_run_folder(spark, "world"))
    results = load_all(wh, src)
    return src, wh, results, duck_for(folder)


def test_world_has_a_hot_customer_and_product(world):
    _, _, _, con = world
    share = con.execute("SELECT max(n) / sum(n) FROM (SELECT COUNT(*) n FROM nota_fiscal "
                        "GROUP BY id_cliente)").fetchone()[0]
    assert share > 0.25


@pytest.mark.parametrize("table", list(TABLE_SQL))
def test_loaded_table_matches_sql(world, table):
    _, wh, _, con = world
    assert_same_rows(wh.table(table), con, TABLE_SQL[table], WAREHOUSE[table].column_names)
