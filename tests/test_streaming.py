"""Landing-folder streams: restarts, replayed files and late low ids."""

from __future__ import annotations

from tests.small import D, base_sales, day
from tillbook.operators.incremental import Warehouse
from tillbook.plans.loads import DEPENDS_ON, load_with_dependencies
from tillbook.session import new_run_folder


def _line(line_id, invoice=1000):
    return (line_id, invoice, 100, D("1.0000"), D("2.0000"), D("2.00"))


def test_a_batch_reads_only_the_parents_in_its_id_range(spark):
    from tillbook.plans.loads import dimensions_near, with_parents_of

    src = base_sales(spark, lines=[_line(1, 1000), _line(2, 1001)],
                     invoices=[(i, f"NF{i}", D("2.00"), day("2025-01-01"), 9, 3, 1) for i in (1000, 1001, 1002)])
    wh = Warehouse(spark, new_run_folder(spark, "test-near"))
    done: set[str] = set()
    for name in DEPENDS_ON["FatoVendas"]:
        load_with_dependencies(wh, src, name, done)
    scope = with_parents_of(wh, src, "item_nota_fiscal", src["item_nota_fiscal"].where("id = 2"))
    assert [r.id for r in scope["nota_fiscal"].collect()] == [1001]
    dims = dimensions_near(wh, scope, "FatoVendas")
    assert [r.NotaFiscalID for r in dims["DimNotaFiscal"].collect()] == [1001]
    assert dims["DimCliente"].count() == wh.table("DimCliente").count()
