"""Warehouse tables derived from the sources without writing them.

Analytical jobs (labels, slices, exports, models) need the facts and the
dimension keys, not a materialized warehouse. Here the same builders and the
same dense keys as the loads are composed into one lazy plan: the dimension
checks of the loads (required values, unique ids, text bounds) run first as
a single Spark job, which also yields each dimension's size for sizing its
key buckets; then the consumer's action evaluates the whole plan at once.
Facts hold the rows their loads would insert (rejected rows excluded), with
every column but the fact's own surrogate key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.operators.checks import CheckFailed, problems_of, violation_counts
from tillbook.operators.incremental import REJECT_DIMENSION
from tillbook.operators.keys import dense_keys
from tillbook.plans import dimensions as D
from tillbook.plans import facts as FX
from tillbook.plans.loads import DEPENDS_ON
from tillbook.sources.schemas import WAREHOUSE
from tillbook.sources.tables import Sources

_DIMENSION_ORDER = ("DimCategoria", "DimFormaPagamento", "DimSituacaoTitulo", "DimCliente",
                    "DimVendedor", "DimFornecedor", "DimNotaFiscal", "DimParcela",
                    "DimProduto")


def _unkeyed(src: Sources, name: str, keyed: dict[str, DataFrame]) -> DataFrame:
    if name == "DimCategoria":
        return D.category_rows(src)
    if name == "DimFormaPagamento":
        return D.payment_method_rows(src)
    if name == "DimSituacaoTitulo":
        return D.bill_status_rows(src)
    if name == "DimCliente":
        return D.customer_rows(src)
    if name == "DimVendedor":
        return D.seller_rows(src)
    if name == "DimFornecedor":
        return D.supplier_rows(src)
    if name == "DimNotaFiscal":
        return D.invoice_rows(src)
    if name == "DimParcela":
        return D.installment_rows(src)
    if name == "DimProduto":
        spark = src.spark
        cat = keyed.get("DimCategoria")
        sup = keyed.get("DimFornecedor")
        if cat is None:
            cat = spark.createDataFrame([], WAREHOUSE["DimCategoria"].schema)
        if sup is None:
            sup = spark.createDataFrame([], WAREHOUSE["DimFornecedor"].schema)
        return D.product_rows(src, cat, sup)
    raise KeyError(name)


def _needed(names: tuple[str, ...]) -> list[str]:
    """Dimensions the requested tables need, in an order that respects keys."""
    out: set[str] = set()

    def visit(n: str) -> None:
        for dep in DEPENDS_ON.get(n, ()):
            if dep != "DimTempo":
                visit(dep)
        out.add(n)

    for n in names:
        visit(n)
    return [n for n in _DIMENSION_ORDER if n in out]


class DerivedWarehouse:
    """Lazily derived warehouse tables for the requested facts and dimensions.

    ``numbered`` names the dimensions whose keys the caller returns (default: all).
    The others are only looked up to reject rows, so their key is a constant.
    """

    def __init__(self, src: Sources, tables: tuple[str, ...], numbered: tuple[str, ...] | None = None):
        self.src = src
        self.tables: dict[str, DataFrame] = {}
        dims = _needed(tables)
        unkeyed = {n: _unkeyed(src, n, {}) for n in dims}
        sizes = self._check(unkeyed)
        for n in dims:
            spec = WAREHOUSE[n]
            rows = _unkeyed(src, n, self.tables) if n == "DimProduto" else unkeyed[n]
            if numbered is None or n in numbered:
                rows = dense_keys(rows, spec.natural_id, spec.key, rows=sizes[n])
            else:
                rows = rows.withColumn(spec.key, F.lit(1).cast("long"))
            self.tables[n] = rows.select(spec.column_names)
        if "DimTempo" in tables:
            self.tables["DimTempo"] = D.calendar_rows(src)
        if "FatoVendas" in tables:
            self.tables["FatoVendas"] = _accepted(FX.sales_rows(src, self.tables))
        if "FatoRecebimentos" in tables:
            self.tables["FatoRecebimentos"] = _accepted(FX.receivable_rows(src, self.tables))
        if "FatoPagamentos" in tables:
            self.tables["FatoPagamentos"] = FX.payable_rows(src, self.tables)

    @staticmethod
    def _check(unkeyed: dict[str, DataFrame]) -> dict[str, int]:
        """Run every dimension's load checks in one job; return row counts."""
        parts = []
        for n, rows in unkeyed.items():
            spec = WAREHOUSE[n]
            required = [c for c in spec.required if c != spec.key]
            parts.append(violation_counts(rows, required, spec.natural_id, spec.max_lengths)
                         .select(F.lit(n).alias("TableName"), "Check", "Count"))
        union = parts[0]
        for p in parts[1:]:
            union = union.unionByName(p)
        by_table: dict[str, dict[str, int]] = {}
        for r in union.collect():
            by_table.setdefault(r["TableName"], {})[r["Check"]] = int(r["Count"])
        for n, counts in by_table.items():
            problems = problems_of(counts)
            if problems:
                raise CheckFailed(n, problems)
        return {n: counts["rows"] for n, counts in by_table.items()}

    def table(self, name: str) -> DataFrame:
        return self.tables[name]


def _accepted(rows: DataFrame) -> DataFrame:
    return rows.where(F.col(REJECT_DIMENSION).isNull()).drop(REJECT_DIMENSION, "_reject_id")
