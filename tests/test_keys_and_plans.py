"""Dense keys equal a plain row_number; plans keep work JVM-side and pushed down."""

from __future__ import annotations

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tests.small import D, day, sources
from tillbook.operators.incremental import Warehouse, id_bounds, new_rows
from tillbook.operators.keys import dense_keys
from tillbook.plans import labels as L
from tillbook.plans.dimensions import customer_rows
from tillbook.plans.facts import extract_sales_lines
from tillbook.plans.loads import load_all
from tillbook.session import new_run_folder
from tillbook.sources.tables import Sources


def _expected(ids, start):
    return {v: start + i + 1 for i, v in enumerate(sorted(ids))}


@settings(max_examples=12, deadline=None)
@given(ids=st.sets(st.integers(-2**62, 2**62), min_size=0, max_size=300),
       buckets=st.integers(1, 9), parts=st.integers(1, 7), start=st.integers(0, 1000))
def test_dense_keys_equal_row_number(spark, ids, buckets, parts, start):
    df = spark.createDataFrame([(v,) for v in ids], "id long").repartition(parts)
    got = {r.id: r.k for r in dense_keys(df, "id", "k", start=start, buckets=buckets).collect()}
    assert got == _expected(ids, start)


def test_dense_keys_independent_of_partitioning_on_skewed_ids(spark):
    # Most ids crowd one narrow range, a few lie far away.
    df = spark.range(0, 5000).select(
        F.when(F.col("id") < 4990, F.col("id")).otherwise(F.col("id") * 10**9).alias("id"))
    plain = {r.id: r.k for r in df.select(
        "id", F.row_number().over(Window.orderBy("id")).alias("k")).collect()}
    for parts, buckets in ((1, 1), (8, 4), (3, 16)):
        got = {r.id: r.k for r in dense_keys(df.repartition(parts), "id", "k",
                                             buckets=buckets).collect()}
        assert got == plain


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_extraction_mark_reaches_the_scan(spark):
    src = Sources(spark, data_dir("sf0.001"))
    plan = _plan(extract_sales_lines(src, mark=1000000001000))
    assert "PushedFilters: [IsNotNull(id), GreaterThan(id,1000000001000)" in plan


def test_label_plans_have_no_python_and_no_cartesian_product(spark):
    src = Sources(spark, data_dir("sf0.001"))
    wh = Warehouse(spark, new_run_folder(spark, "plan"))
    load_all(wh, src)
    fv, fr, cal = wh.table("FatoVendas"), wh.table("FatoRecebimentos"), wh.table("DimTempo")
    for df in (L.repurchase_label(fv, cal), L.revenue_label(fv, cal), L.late_label(fr),
               L.repurchase_label(fv, cal, since=dt.date(2024, 1, 1))):
        plan = _plan(df)
        for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct",
                    "BroadcastNestedLoopJoin"):
            assert bad not in plan
        assert "SinglePartition" not in plan
    retained = _plan(L.repurchase_label(fv, cal, since=dt.date(2024, 1, 1)))
    assert "GreaterThanOrEqual(Data,2024-01-01)" in retained


@settings(max_examples=12, deadline=None)
@given(loaded=st.sets(st.integers(-1000, 1000), max_size=60),
       batch=st.lists(st.integers(-1200, 1200), max_size=40))
def test_anti_join_within_batch_bounds_equals_plain_anti_join(spark, loaded, batch):
    existing = spark.createDataFrame([(v,) for v in loaded], "id long")
    rows = spark.createDataFrame([(v,) for v in batch], "id long")
    plain = sorted(r.id for r in new_rows(rows, existing, "id").collect())
    bounded = sorted(r.id for r in new_rows(rows, existing, "id",
                                            bounds=id_bounds(rows, "id")).collect())
    assert bounded == plain == sorted(v for v in batch if v not in loaded)


def test_batch_bounds_reach_the_target_scan(spark, tmp_path):
    path = str(tmp_path / "target")
    spark.range(0, 1000).write.parquet(path)
    rows = spark.createDataFrame([(10,), (20,)], "id long")
    plan = new_rows(rows, spark.read.parquet(path), "id",
                    bounds=(10, 20))._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(id,10)" in plan and "LessThanOrEqual(id,20)" in plan


def test_nightly_sales_load_looks_up_only_parents_of_new_lines(spark):
    from tillbook.plans import loads
    src = Sources(spark, data_dir("sf0.001"))
    wh = Warehouse(spark, new_run_folder(spark, "test-plan"))
    loads.load_with_dependencies(wh, src, "FatoVendas", set())
    scope = loads._unloaded_source(wh, src, "FatoVendas")
    loaded = wh.table("FatoVendas").selectExpr("ItemID AS id")
    assert scope["item_nota_fiscal"].join(loaded, "id", "left_semi").isEmpty()
    plan = loads.BUILDERS["FatoVendas"](scope, wh)._jdf.queryExecution().optimizedPlan()
    above: list[tuple[int, str]] = []
    reduced = []
    for line in plan.toString().splitlines():
        depth = len(line) - len(line.lstrip(" :+-"))
        above = [x for x in above if x[0] < depth] + [(depth, line)]
        if "Join LeftSemi" in line:
            reduced.append(any("Join LeftOuter" in x for _, x in above))
    # Invoices and products are both cut down below their dimension lookups.
    assert reduced == [True, True]


def test_customers_of_both_people_tables_are_found_in_one_join(spark):
    src = sources(spark, pessoa_fisica=[(1, "ANA"), (2, "RUI")], pessoa_juridica=[(3, "LOJA LTDA"), (1, "ANA ME")],
                  nota_fiscal=[(n, f"NF{n}", D("1.00"), day("2025-01-01"), c, 2, 1) for n, c in enumerate([1, 1, 3])])
    rows = customer_rows(src)
    assert sorted((r.ClienteID, r.Nome) for r in rows.collect()) == [(1, "ANA"), (1, "ANA ME"), (3, "LOJA LTDA")]
    assert rows._jdf.queryExecution().optimizedPlan().toString().count("Join ") == 1
