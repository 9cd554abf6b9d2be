"""Stored bills that change later, and tables that switch between versions in one step."""

from __future__ import annotations

import pytest

from tests.small import D, base_sales, day
from tillbook.operators.checks import CheckFailed
from tillbook.operators.incremental import Warehouse, update_rows
from tillbook.operators.versions import Version, VersionConflict, VersionedTable
from tillbook.plans.loads import build_calendar, load_all
from tillbook.session import new_run_folder
from tillbook.sources.schemas import SOURCE_SCHEMAS, WAREHOUSE


def with_bills(spark, receivables, payables=()):
    src = base_sales(spark, [])
    tables = {"parcela": [(500, 1000, 1, D("5.00"), day("2025-02-01"))],
              "conta_receber": receivables, "conta_pagar": list(payables)}
    return src.replace(**{t: spark.createDataFrame(rows, SOURCE_SCHEMAS[t]) for t, rows in tables.items()})


def receivable(i, value="5.00", received=None, status=1):
    return (i, 500, D("5.00"), D(value), received and day(received), day("2025-02-01"), None, status)


def payable(i, paid=None):
    return (i, None, day("2025-01-01"), day("2025-01-31"), paid and day(paid), D("7.00"), D("7.00"), 1, None, None)


def bills(wh):
    return {r.RecebimentoID: (r.RecebimentoKey, r.SituacaoTituloKey, r.DataRecebimentoKey, r.ValorRecebido,
                              r.DiasEmAtraso) for r in wh.table("FatoRecebimentos").collect()}


def test_update_that_breaks_a_constraint_writes_nothing(spark):
    wh = Warehouse(spark, new_run_folder(spark, "bills"))
    load_all(wh, with_bills(spark, [receivable(1)]))
    base = wh.files("FatoRecebimentos").current()
    for rows, columns in (([(1, None)], "ValorAtual decimal(18,2)"), ([(1, 19990101)], "DataRecebimentoKey int")):
        with pytest.raises(CheckFailed):
            update_rows(wh, WAREHOUSE["FatoRecebimentos"],
                        spark.createDataFrame(rows, f"RecebimentoID long, {columns}"))
    assert wh.files("FatoRecebimentos").current() == base


def test_stopped_write_leaves_the_calendar_whole(spark, monkeypatch):
    wh = Warehouse(spark, new_run_folder(spark, "calendar"))
    build_calendar(wh, with_bills(spark, [receivable(1)]))
    days = sorted(r.Data for r in wh.table("DimTempo").collect())
    later = with_bills(spark, [receivable(1, received="2025-04-01")])

    def stop(*args):
        raise KeyboardInterrupt

    with monkeypatch.context() as patched:
        patched.setattr(VersionedTable, "commit", stop)
        with pytest.raises(KeyboardInterrupt):
            build_calendar(wh, later)
    assert sorted(r.Data for r in wh.table("DimTempo").collect()) == days
    build_calendar(wh, later)
    grown = sorted(r.Data for r in wh.table("DimTempo").collect())
    assert grown[:len(days)] == days and grown[-1] == day("2025-04-01")
    assert len(set(grown)) == len(grown) == (grown[-1] - grown[0]).days + 1


def test_calendar_is_worked_out_again_when_another_load_extends_it(spark, monkeypatch):
    wh = Warehouse(spark, new_run_folder(spark, "calendar"))
    build_calendar(wh, with_bills(spark, [receivable(1)]))
    real, others = VersionedTable.commit, [with_bills(spark, [receivable(1, received="2025-03-01")])]

    def commit(self, *args):
        if others:
            build_calendar(wh, others.pop())
        return real(self, *args)

    monkeypatch.setattr(VersionedTable, "commit", commit)
    build_calendar(wh, with_bills(spark, [receivable(1, received="2025-03-05")]))
    found = [r.Data for r in wh.table("DimTempo").collect()]
    assert len(found) == len(set(found)) and max(found) == day("2025-03-05")


def test_versions_are_found_and_guarded(spark):
    table = VersionedTable(spark, new_run_folder(spark, "versions"))
    assert table.current() == Version()
    version = Version()
    for k in range(1, 12):
        version = table.commit(version, (*version.parts, f"part{k}"), k)
        assert table.current() == version and version.number == k
    with pytest.raises(VersionConflict):
        table.commit(Version(3), (), 0)
    assert table.current() == version


def test_staged_and_stored_rows_take_less_room_than_by_default(spark, tmp_path):
    wh = Warehouse(spark, f"{tmp_path}/warehouse")
    rows = spark.range(50_000).selectExpr("id AS CategoriaKey", "id AS CategoriaID", "concat('Seção ', id) AS Descricao")
    rows.coalesce(1).write.parquet(f"{tmp_path}/default")
    files = wh.files("DimCategoria")
    wh.stage(rows.coalesce(1), "categories")
    files.write(rows.coalesce(1))

    def size(folder) -> int:
        return sum(f.stat().st_size for f in folder.rglob("*.parquet") if f.is_file())

    for folder in ("_staging", "DimCategoria"):
        assert 0 < size(tmp_path / "warehouse" / folder) < 0.8 * size(tmp_path / "default")
