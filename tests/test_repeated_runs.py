"""What must stay right when loads run again over changed sources."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.small import D, base_sales, day
from tillbook.functions.dates import require_valid_keys, try_key_to_date
from tillbook.operators.checks import duplicate_summary
from tillbook.operators.incremental import Warehouse
from tillbook.plans import jobs
from tillbook.plans.loads import load_all, load_table
from tillbook.session import new_run_folder
from tillbook.sources.sql_file import load_sql

LINE = (1, 1000, 100, D("1.0000"), D("1.0000"), D("1.00"))


def test_keys_that_are_no_date_give_null_or_fail(spark):
    keys = spark.createDataFrame([(20250228,), (202502281,), (20250230,), (-5,), (None,)], "k long")
    got = [r[0] for r in keys.select(try_key_to_date("k")).collect()]
    assert got == [dt.date(2025, 2, 28), None, None, None, None]
    with pytest.raises(Exception, match="invalid date key"):
        require_valid_keys(keys, "k").count()
    assert require_valid_keys(keys.where("k = 20250228 OR k IS NULL"), "k").count() == 2


def test_rows_that_differ_by_a_microsecond_conflict(spark):
    a = dt.datetime(2025, 1, 1, 0, 0, 0, 1)
    rows = spark.createDataFrame([(1, a), (1, a.replace(microsecond=2)), (2, a), (2, a)],
                                 "id long, at timestamp_ntz")
    assert duplicate_summary(rows, "id").first().ConflictingKeys == 1


def test_folder_of_sql_files_is_refused(spark, tmp_path):
    for name in ("a.sql", "b.sql"):
        (tmp_path / name).write_text("SELECT 1")
    assert load_sql(spark, str(tmp_path / "a.sql")) == "SELECT 1"
    with pytest.raises(ValueError, match="several files"):
        load_sql(spark, str(tmp_path))


def test_empty_fact_has_no_mark_and_calendar_never_shrinks(spark):
    wh = Warehouse(spark, new_run_folder(spark, "again"))
    load_all(wh, base_sales(spark, []))
    days = wh.table("DimTempo").count()
    later = base_sales(spark, [(-5, *LINE[1:]), (0, *LINE[1:])], invoices=[
        (1000, "NF1", D("1.00"), day("2025-01-03"), 9, 3, 1)])
    load_all(wh, later)
    load_table(wh, later, "FatoVendas", mode="watermark")
    assert {r.ItemID for r in wh.table("FatoVendas").collect()} == {-5, 0}
    assert wh.table("DimTempo").agg(F.min("Data")).first()[0] == day("2025-01-01")
    assert wh.table("DimTempo").count() == days + 2


def test_lake_published_from_a_loaded_warehouse_has_its_keys(spark, tmp_path):
    people = [(3, "VENDEDOR"), (4, "BIA"), (9, "ANA")]
    first = (1000, "NF1", D("1.00"), day("2025-01-01"), 9, 3, 1)
    later = (1001, "NF2", D("1.00"), day("2025-01-02"), 4, 3, 1)
    wh = Warehouse(spark, new_run_folder(spark, "test"))
    load_all(wh, base_sales(spark, [LINE], [first], people=people))
    # The customer of the second night has the lower id but the later key.
    load_all(wh, base_sales(spark, [LINE, (2, 1001, *LINE[2:])], [first, later], people=people))
    rows = jobs.lake_repurchase(spark, "unread", dt.date(2025, 12, 31), warehouse=wh.folder)
    keyed = rows.join(wh.table("DimCliente"), "ClienteKey")
    assert sorted((r.ClienteKey, r.ClienteID, r.DataVenda.day) for r in keyed.collect()) == [
        (1, 9, 1), (2, 4, 2)]
    (tmp_path / "count.sql").write_text("SELECT COUNT(*) AS n FROM vw_Recompra90Dias")
    assert jobs.run_sql_file(spark, "unread", str(tmp_path / "count.sql"),
                             warehouse=wh.folder).first().n == 2
