"""Loading the warehouse: each table's builder, its dependencies and the order.

Products load after categories and suppliers; facts after every dimension
they look keys up in and after the calendar their date keys refer to.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.operators.checks import CheckFailed
from tillbook.functions.dates import calendar
from tillbook.operators.incremental import (IdBounds, LoadResult, Warehouse, append_checked,
                                            append_load, id_bounds, in_range)
from tillbook.operators.versions import VersionConflict
from tillbook.plans import dimensions as D
from tillbook.plans import facts as FX
from tillbook.sources.schemas import WAREHOUSE
from tillbook.sources.tables import Sources

DIMENSIONS = ("DimCategoria", "DimFormaPagamento", "DimSituacaoTitulo", "DimCliente",
              "DimVendedor", "DimFornecedor", "DimNotaFiscal", "DimParcela")
FACTS = ("FatoVendas", "FatoRecebimentos", "FatoPagamentos")

DEPENDS_ON: dict[str, tuple[str, ...]] = {
    "DimProduto": ("DimCategoria", "DimFornecedor"),
    "FatoVendas": ("DimProduto", "DimCliente", "DimVendedor", "DimFormaPagamento",
                   "DimNotaFiscal", "DimTempo"),
    "FatoRecebimentos": ("DimParcela", "DimCliente", "DimFormaPagamento",
                         "DimSituacaoTitulo", "DimNotaFiscal", "DimTempo"),
    "FatoPagamentos": ("DimFormaPagamento", "DimSituacaoTitulo", "DimTempo"),
}

# Full refresh order: dimensions, calendar, products, facts.
REFRESH_ORDER = DIMENSIONS + ("DimTempo", "DimProduto") + FACTS

# The same tables in waves whose members do not depend on each other.
REFRESH_WAVES = (DIMENSIONS + ("DimTempo",), ("DimProduto",), FACTS)


def _dims(wh: Warehouse, names: Iterable[str]) -> dict[str, DataFrame]:
    return {n: wh.table(n) for n in names}


Builder = Callable[[Sources, Warehouse], DataFrame]

FACT_BUILDERS = {"FatoVendas": FX.sales_rows, "FatoRecebimentos": FX.receivable_rows,
                 "FatoPagamentos": FX.payable_rows}

BUILDERS: dict[str, Builder] = {
    "DimCategoria": lambda src, wh: D.category_rows(src),
    "DimFormaPagamento": lambda src, wh: D.payment_method_rows(src),
    "DimSituacaoTitulo": lambda src, wh: D.bill_status_rows(src),
    "DimCliente": lambda src, wh: D.customer_rows(src),
    "DimVendedor": lambda src, wh: D.seller_rows(src),
    "DimFornecedor": lambda src, wh: D.supplier_rows(src),
    "DimNotaFiscal": lambda src, wh: D.invoice_rows(src),
    "DimParcela": lambda src, wh: D.installment_rows(src),
    "DimProduto": lambda src, wh: D.product_rows(src, wh.table("DimCategoria"),
                                                 wh.table("DimFornecedor")),
    **{fact: (lambda src, wh, fact=fact: FACT_BUILDERS[fact](src, _dims(wh, DEPENDS_ON[fact])))
       for fact in FACTS},
}


# Source table and natural id of each fact. A fact's natural id is its source
# row's id, so rows already loaded can be dropped from the source table before
# the lookup joins run.
FACT_SOURCES = {
    "FatoVendas": ("item_nota_fiscal", "ItemID"),
    "FatoRecebimentos": ("conta_receber", "RecebimentoID"),
    "FatoPagamentos": ("conta_pagar", "PagamentoID"),
}


def _unloaded_source(wh: Warehouse, src: Sources, name: str) -> Sources | None:
    """Sources whose fact table holds only rows not yet loaded into ``name``.

    None when the target does not exist yet (every row is new). The
    anti-join runs on the source rows themselves, so a nightly load joins
    only its new rows to the invoices, products and dimensions rather than
    the table's whole history.
    """
    existing = wh.read(name)
    if existing is None:
        return None
    table, natural_id = FACT_SOURCES[name]
    loaded = existing.select(F.col(natural_id).alias("id"))
    new = wh.stage(src[table].join(loaded, "id", "left_anti"), f"{name}-new")
    return with_parents_of(wh, src, table, new, staged=table != "item_nota_fiscal")


def with_parents_of(wh: Warehouse, src: Sources, table: str, new: DataFrame, staged: bool = True) -> Sources:
    """Sources with only the rows ``new`` of ``table`` and the rows they refer to.

    Invoices, installments and products are reduced to the ids in the new rows
    before any dimension is looked up, so a small batch never joins the
    history of its parent tables to the dimensions. They are ``staged`` where the
    load reads them several times. ``new`` must be cheap to read.
    """
    def named(parent: str, children: DataFrame, column: str) -> DataFrame:
        ids = children.select(F.col(column).alias("id")).distinct()
        near = in_range(src[parent], "id", id_bounds(children, column))
        rows = near.join(ids, "id", "left_semi")
        return wh.stage(rows, f"{table}-{parent}") if staged else rows

    if table == "item_nota_fiscal":
        return src.replace(item_nota_fiscal=new, produto=named("produto", new, "id_produto"),
                           nota_fiscal=named("nota_fiscal", new, "id_nota_fiscal"))
    if table == "conta_receber":
        installments = named("parcela", new, "id_parcela")
        return src.replace(conta_receber=new, parcela=installments,
                           nota_fiscal=named("nota_fiscal", installments, "id_nota_fiscal"))
    return src.replace(**{table: new})


# The large dimensions, and the source table and id that their rows come from.
LARGE_DIMENSIONS = {"DimNotaFiscal": ("nota_fiscal", "NotaFiscalID"), "DimParcela": ("parcela", "ParcelaID")}


def dimensions_near(wh: Warehouse, scope: Sources, fact: str) -> dict[str, DataFrame]:
    """The dimensions of ``fact``, the large ones only in the id range that ``scope`` refers to."""
    dims = _dims(wh, DEPENDS_ON[fact])
    for name, (parent, column) in LARGE_DIMENSIONS.items():
        if name in dims:
            dims[name] = in_range(dims[name], column, id_bounds(scope[parent], "id"))
    return dims


def load_table(wh: Warehouse, src: Sources, name: str, mode: str = "anti_join",
               batch: DataFrame | None = None,
               bounds: IdBounds | None = None,
               parents: dict[str, DataFrame] | None = None) -> LoadResult:
    """Append the new rows of one keyed table (its dependencies must be loaded).

    In ``watermark`` mode the sales load reads the largest loaded line id
    first and filters the line table by it, so the filter reaches the scan.
    ``bounds`` are the smallest and largest natural id of a given ``batch``.
    """
    already_new = False
    if batch is not None:
        rows = batch
    elif name == "FatoVendas" and mode == "watermark":
        existing = wh.read(name)
        # An empty fact has no mark: ids at or below 0 are loaded too.
        mark = None if existing is None else existing.agg(F.max("ItemID")).first()[0]
        rows = FX.sales_rows(src, _dims(wh, DEPENDS_ON[name]), mark=mark)
    elif name in FACT_SOURCES and mode == "anti_join":
        unloaded = _unloaded_source(wh, src, name)
        already_new = unloaded is not None
        if unloaded is None:
            rows = BUILDERS[name](src, wh)
        else:
            parents = dimensions_near(wh, unloaded, name)
            rows = FACT_BUILDERS[name](unloaded, parents)
    else:
        rows = BUILDERS[name](src, wh)
    return append_load(wh, WAREHOUSE[name], rows, mode=mode, bounds=bounds,
                       already_new=already_new, parents=parents)


def build_calendar(wh: Warehouse, src: Sources, tables: Iterable[str] | None = None) -> LoadResult:
    """Extend DimTempo to the span of the source dates (of ``tables``; default: all).

    Only days it lacks are added: facts of archived source rows refer to the
    others. If another load extends it at the same time, the days that are still
    missing are worked out again.
    """
    lo, hi = D.source_date_range(src, tables)
    while True:
        try:
            return _extend_calendar(wh, lo, hi)
        except VersionConflict:
            continue


def _extend_calendar(wh: Warehouse, lo: dt.date | None, hi: dt.date | None) -> LoadResult:
    base = wh.files("DimTempo").current()
    first, last, n = None, None, 0
    if base.number:
        first, last, n = wh.read("DimTempo", base).agg(F.min("Data"), F.max("Data"), F.count("*")).first()
    one = dt.timedelta(days=1)
    if lo is None:
        spans = []
    elif not n:
        spans = [(lo, hi)]
    else:
        spans = [(a, b) for a, b in ((lo, first - one), (last + one, hi)) if a <= b]
    if spans or not base.number:
        # The first load writes the table even when there are no days yet.
        days = [calendar(wh.spark, a, b) for a, b in spans or [(dt.date(2000, 1, 2), dt.date(2000, 1, 1))]]
        append_checked(wh, WAREHOUSE["DimTempo"], days[0] if len(days) == 1 else days[0].unionByName(days[1]),
                       base)
        n += sum((b - a).days + 1 for a, b in spans)
    return LoadResult("DimTempo", n, 0, n)


def run_load(wh: Warehouse, src: Sources, name: str, mode: str = "anti_join") -> LoadResult:
    if name == "DimTempo":
        return build_calendar(wh, src)
    return load_table(wh, src, name, mode)


def run_concurrently(tasks: dict[str, Callable[[], object]]) -> dict[str, object]:
    """Run independent Spark jobs from driver threads; results or exceptions by name.

    Small jobs leave most executor slots idle, so independent loads submitted
    together share the cluster instead of waiting for each other.
    """
    if len(tasks) == 1:
        (name, task), = tasks.items()
        try:
            return {name: task()}
        except Exception as err:
            return {name: err}
    out: dict[str, object] = {}
    with ThreadPoolExecutor(max_workers=len(tasks)) as pool:
        futures = {name: pool.submit(task) for name, task in tasks.items()}
        for name, fut in futures.items():
            try:
                out[name] = fut.result()
            except Exception as err:
                out[name] = err
    return out


def _waves(names: set[str]) -> list[tuple[str, ...]]:
    return [tuple(n for n in wave if n in names) for wave in REFRESH_WAVES
            if any(n in names for n in wave)]


def _closure(name: str) -> set[str]:
    out = {name}
    for dep in DEPENDS_ON.get(name, ()):
        out |= _closure(dep)
    return out


def load_waves(wh: Warehouse, src: Sources, names: set[str], mode: str = "anti_join",
               stop_on_failure: bool = True) -> dict[str, LoadResult]:
    """Load ``names`` wave by wave, the tables of a wave concurrently.

    With ``stop_on_failure`` a failed check ends the load after its wave, so
    no later wave runs; otherwise the failed table is recorded with nothing
    inserted and loading goes on.
    """
    results: dict[str, LoadResult] = {}
    for wave in _waves(names):
        done = run_concurrently({n: (lambda n=n: run_load(wh, src, n, mode)) for n in wave})
        failures = []
        for n in wave:
            r = done[n]
            if isinstance(r, CheckFailed):
                failures.append(r)
                results[n] = LoadResult(n, getattr(r, "extracted", 0),
                                        getattr(r, "rejected", 0), 0)
            elif isinstance(r, Exception):
                raise r
            else:
                results[n] = r
        if failures and stop_on_failure:
            raise failures[0]
    return results


def load_with_dependencies(wh: Warehouse, src: Sources, name: str,
                           done: set[str] | None = None) -> dict[str, LoadResult]:
    """Load ``name`` after everything it depends on, each table once."""
    done = set() if done is None else done
    todo = _closure(name) - done
    results = load_waves(wh, src, todo)
    done |= todo
    return results


def load_all(wh: Warehouse, src: Sources, stop_on_failure: bool = True
             ) -> dict[str, LoadResult]:
    """Load every table, dependencies first, independent tables concurrently.

    With ``stop_on_failure`` the first failed check propagates and later
    waves do not run; otherwise a failed load is recorded with nothing
    inserted and the refresh goes on.
    """
    return load_waves(wh, src, set(REFRESH_ORDER), stop_on_failure=stop_on_failure)
