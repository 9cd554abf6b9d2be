"""Runnable jobs: each reads the source tables from a folder and returns a DataFrame.

Jobs that write (loads, exports, the lake) put their tables in a fresh run
folder below the session's shared folder (``spark.checkpoint.dir``) unless a
folder is given, so every run starts from an empty warehouse and lake.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillbook.functions.dates import retention_start
from tillbook.operators.incremental import Warehouse
from tillbook.plans import activity as A
from tillbook.plans import cash as C
from tillbook.plans import customer_months as CM
from tillbook.plans import exports as X
from tillbook.plans import forecast as FC
from tillbook.plans import invoices as I
from tillbook.plans import labels as L
from tillbook.plans import margins as MG
from tillbook.plans import models as M
from tillbook.plans import predictions as P
from tillbook.plans import quality as Q
from tillbook.plans.derived import DerivedWarehouse
from tillbook.plans import reconcile as R
from tillbook.plans.loads import load_all, load_with_dependencies
from tillbook.session import new_run_folder
from tillbook.sources.files import read_csv, write_csv
from tillbook.sources.schemas import WAREHOUSE
from tillbook.sources.sql_file import run_sql_file as run_sql_text_file
from tillbook.sources.tables import Sources, source_row_counts


def _sources(spark: SparkSession, source_folder: str) -> Sources:
    return Sources(spark, source_folder)


def warehouse_with(spark: SparkSession, src: Sources, tables: tuple[str, ...],
                   folder: str | None = None) -> Warehouse:
    """A warehouse holding ``tables`` and everything they depend on."""
    wh = Warehouse(spark, folder or new_run_folder(spark, "warehouse"))
    done: set[str] = set()
    for name in tables:
        load_with_dependencies(wh, src, name, done)
    return wh


def _loaded_table(spark: SparkSession, source_folder: str, name: str) -> DataFrame:
    wh = warehouse_with(spark, _sources(spark, source_folder), (name,))
    return wh.table(name).select(WAREHOUSE[name].column_names)


# Source checks -------------------------------------------------------------

def read_sources_typed(spark: SparkSession, source_folder: str) -> DataFrame:
    """Row and column count of every source table, read with its declared schema."""
    return source_row_counts(_sources(spark, source_folder))


def check_not_null_sources(spark: SparkSession, source_folder: str) -> DataFrame:
    return Q.null_report(_sources(spark, source_folder))


def check_unique_sources(spark: SparkSession, source_folder: str) -> DataFrame:
    return Q.unique_report(_sources(spark, source_folder))


def check_foreign_keys_sources(spark: SparkSession, source_folder: str) -> DataFrame:
    return Q.reference_report(_sources(spark, source_folder))


def check_type_bounds_sources(spark: SparkSession, source_folder: str) -> DataFrame:
    return Q.length_report(_sources(spark, source_folder))


def customer_kind_conflicts(spark: SparkSession, source_folder: str) -> DataFrame:
    return Q.customer_kind_conflicts(_sources(spark, source_folder))


def supplier_without_company(spark: SparkSession, source_folder: str) -> DataFrame:
    return Q.supplier_without_company(_sources(spark, source_folder))


def invoice_total_mismatch(spark: SparkSession, source_folder: str) -> DataFrame:
    """Invoices whose stated total differs from the sum of their lines."""
    return Q.invoice_total_mismatch(_sources(spark, source_folder))


def reconcile_invoice_to_cash(spark: SparkSession, source_folder: str) -> DataFrame:
    """Every invoice's money from sale to receipt, and the first step where some is missing."""
    return I.invoice_to_cash(_sources(spark, source_folder))


# Loads ---------------------------------------------------------------------

def load_dim_category(spark: SparkSession, source_folder: str) -> DataFrame:
    return _loaded_table(spark, source_folder, "DimCategoria")


def load_dim_payment_method(spark: SparkSession, source_folder: str) -> DataFrame:
    return _loaded_table(spark, source_folder, "DimFormaPagamento")


def load_dim_bill_status(spark: SparkSession, source_folder: str) -> DataFrame:
    return _loaded_table(spark, source_folder, "DimSituacaoTitulo")


def load_dim_customer(spark: SparkSession, source_folder: str) -> DataFrame:
    return _loaded_table(spark, source_folder, "DimCliente")


def load_dim_seller(spark: SparkSession, source_folder: str) -> DataFrame:
    return _loaded_table(spark, source_folder, "DimVendedor")


def load_dim_supplier(spark: SparkSession, source_folder: str) -> DataFrame:
    return _loaded_table(spark, source_folder, "DimFornecedor")


def load_dim_product(spark: SparkSession, source_folder: str) -> DataFrame:
    return _loaded_table(spark, source_folder, "DimProduto")


def load_dim_invoice(spark: SparkSession, source_folder: str) -> DataFrame:
    return _loaded_table(spark, source_folder, "DimNotaFiscal")


def load_dim_installment(spark: SparkSession, source_folder: str) -> DataFrame:
    return _loaded_table(spark, source_folder, "DimParcela")


def build_dim_calendar(spark: SparkSession, source_folder: str) -> DataFrame:
    return _loaded_table(spark, source_folder, "DimTempo")


def load_fact_sales(spark: SparkSession, source_folder: str) -> DataFrame:
    return _loaded_table(spark, source_folder, "FatoVendas")


def load_fact_receivables(spark: SparkSession, source_folder: str) -> DataFrame:
    return _loaded_table(spark, source_folder, "FatoRecebimentos")


def load_fact_payables(spark: SparkSession, source_folder: str) -> DataFrame:
    return _loaded_table(spark, source_folder, "FatoPagamentos")


def _rejects(spark: SparkSession, source_folder: str, name: str, id_col: str) -> DataFrame:
    src = _sources(spark, source_folder)
    wh = Warehouse(spark, new_run_folder(spark, "warehouse"))
    result = load_with_dependencies(wh, src, name)[name]
    return result.rejects.selectExpr(f"{id_col}", "_reject_dimension AS Dimension",
                                     "_reject_id AS MissingID")


def sales_load_rejects(spark: SparkSession, source_folder: str) -> DataFrame:
    """Invoice lines the sales load skips, with the first failed lookup."""
    return _rejects(spark, source_folder, "FatoVendas", "ItemID")


def receivables_load_rejects(spark: SparkSession, source_folder: str) -> DataFrame:
    """Receivables the receivables load skips, with the first failed lookup."""
    return _rejects(spark, source_folder, "FatoRecebimentos", "RecebimentoID")


def full_warehouse(spark: SparkSession, source_folder: str, folder: str | None = None,
                   stop_on_failure: bool = True) -> tuple[Warehouse, dict]:
    src = _sources(spark, source_folder)
    wh = Warehouse(spark, folder or new_run_folder(spark, "warehouse"))
    return wh, load_all(wh, src, stop_on_failure=stop_on_failure)


def warehouse_foreign_key_check(spark: SparkSession, source_folder: str) -> DataFrame:
    wh, _ = full_warehouse(spark, source_folder)
    return Q.warehouse_foreign_keys(wh)


def warehouse_unique_check(spark: SparkSession, source_folder: str) -> DataFrame:
    wh, _ = full_warehouse(spark, source_folder)
    return Q.warehouse_uniqueness(wh)


def high_water_marks(spark: SparkSession, source_folder: str) -> DataFrame:
    wh, _ = full_warehouse(spark, source_folder)
    return Q.high_water_marks(wh)


def load_counts(spark: SparkSession, source_folder: str) -> DataFrame:
    """Rows extracted, rejected and inserted by each load of a full refresh."""
    wh, results = full_warehouse(spark, source_folder, stop_on_failure=False)
    return Q.load_count_rows(wh, results)


# Labels --------------------------------------------------------------------
# Analytical jobs derive the warehouse tables they need in one lazy plan
# (after the dimension checks) instead of writing a warehouse first.

SALES_TABLES = ("FatoVendas", "DimTempo")
# Sales labels return no other dimension's keys.
SALES_KEYS = ("DimCliente",)


def _sales_read_twice(wh: Warehouse | DerivedWarehouse, since: dt.date | None = None) -> DataFrame:
    """The sales columns of the repurchase label, which reads them twice.

    Those of a derived warehouse are written first, so that its joins run once.
    """
    sales = wh.table("FatoVendas").select("ClienteKey", "DateKey", "ValorVendaReal")
    if isinstance(wh, Warehouse):
        return sales
    if since is not None:
        sales = sales.where(F.col("DateKey") >= since.year * 10000 + since.month * 100 + since.day)
    return _written(sales, "sales")


def _written(df: DataFrame, name: str) -> DataFrame:
    spark = df.sparkSession
    return Warehouse(spark, new_run_folder(spark, "derived")).stage(df, name)


def label_repurchase_90d(spark: SparkSession, source_folder: str,
                         horizon: int = 90) -> DataFrame:
    wh = DerivedWarehouse(_sources(spark, source_folder), SALES_TABLES, SALES_KEYS)
    return L.repurchase_label(_sales_read_twice(wh), wh.table("DimTempo"), horizon)


def label_late_30d(spark: SparkSession, source_folder: str, bound: int = 30,
                   strict: bool = False) -> DataFrame:
    wh = DerivedWarehouse(_sources(spark, source_folder), ("FatoRecebimentos",))
    return L.late_label(wh.table("FatoRecebimentos"), bound, strict=strict)


def label_late_30d_strict(spark: SparkSession, source_folder: str,
                          bound: int = 30) -> DataFrame:
    """The late-payment label where an invalid date key stops the job."""
    return label_late_30d(spark, source_folder, bound, strict=True)


def label_revenue_next_30d(spark: SparkSession, source_folder: str,
                           horizon: int = 30) -> DataFrame:
    wh = DerivedWarehouse(_sources(spark, source_folder), SALES_TABLES, SALES_KEYS)
    return L.revenue_label(wh.table("FatoVendas"), wh.table("DimTempo"), horizon)


def customer_daily_revenue(spark: SparkSession, source_folder: str) -> DataFrame:
    wh = DerivedWarehouse(_sources(spark, source_folder), SALES_TABLES, SALES_KEYS)
    return L.daily_revenue(wh.table("FatoVendas"), wh.table("DimTempo"))


def payables_late_30d(spark: SparkSession, source_folder: str, bound: int = 30) -> DataFrame:
    """Every payables fact row, flagged when paid more than ``bound`` days late."""
    wh = DerivedWarehouse(_sources(spark, source_folder), ("FatoPagamentos",))
    return L.late_payables_label(wh.table("FatoPagamentos"), bound)


def sales_margin_by_category_month(spark: SparkSession, source_folder: str) -> DataFrame:
    """Gross margin per product category and sale month from the sales fact."""
    wh = DerivedWarehouse(_sources(spark, source_folder),
                          ("FatoVendas", "DimProduto", "DimCategoria"))
    return MG.margin_by_category_month(wh.table("FatoVendas"), wh.table("DimProduto"),
                                       wh.table("DimCategoria"))


def seller_monthly_sales(spark: SparkSession, source_folder: str) -> DataFrame:
    """Invoices, lines, revenue and gross margin per seller and sale month."""
    wh = DerivedWarehouse(_sources(spark, source_folder), ("FatoVendas", "DimVendedor"))
    return MG.seller_monthly_sales(wh.table("FatoVendas"), wh.table("DimVendedor"))


def receivables_aging(spark: SparkSession, source_folder: str,
                      as_of: dt.date | None = None) -> DataFrame:
    """Receivables open on ``as_of`` (default: today) by days overdue and customer type."""
    wh = DerivedWarehouse(_sources(spark, source_folder),
                          ("FatoRecebimentos", "DimNotaFiscal", "DimCliente"))
    return C.receivables_aging(wh.table("FatoRecebimentos"), wh.table("DimNotaFiscal"),
                               wh.table("DimCliente"), as_of or dt.date.today())


def monthly_cash_flow(spark: SparkSession, source_folder: str) -> DataFrame:
    """Money received, paid and still due per month, with the running balance."""
    wh = DerivedWarehouse(_sources(spark, source_folder), ("FatoRecebimentos", "FatoPagamentos"))
    return C.monthly_cash_flow(wh.table("FatoRecebimentos"), wh.table("FatoPagamentos"))


def purchases_after_receipts(spark: SparkSession, source_folder: str) -> DataFrame:
    """What customers bought after each receipt of a bill."""
    wh = DerivedWarehouse(_sources(spark, source_folder), ("FatoVendas", "FatoRecebimentos"))
    return L.purchases_after_receipts(wh.table("FatoRecebimentos"), wh.table("FatoVendas"))


def products_bought_together(spark: SparkSession, source_folder: str, least: int = 5) -> DataFrame:
    """Pairs of products on at least ``least`` common invoices, with their lift."""
    wh = DerivedWarehouse(_sources(spark, source_folder), ("FatoVendas", "DimProduto"),
                          ("DimProduto", "DimNotaFiscal"))
    return I.bought_together(_written(I.baskets(wh.table("FatoVendas")), "baskets"), wh.table("DimProduto"), least)


def active_customers_any_period(spark: SparkSession, source_folder: str,
                                summaries: str | None = None) -> DataFrame:
    """Distinct buyers and payers of every period, from monthly summaries written first."""
    src, folder = _sources(spark, source_folder), summaries or new_run_folder(spark, "activity")
    for feed in A.FEEDS:
        A.summarise_months(src, folder, feed)
    return A.active_customers(spark, folder)


# Predictions ---------------------------------------------------------------

def score_open_receivables(spark: SparkSession, source_folder: str,
                           as_of: dt.date | None = None) -> DataFrame:
    """The chance of each receivable open on ``as_of`` (default: today) to be paid late."""
    wh = DerivedWarehouse(_sources(spark, source_folder), ("FatoRecebimentos", "DimNotaFiscal"))
    return P.score_open_bills(wh.table("FatoRecebimentos"), wh.table("DimNotaFiscal"), as_of or dt.date.today())


def predict_customer_purchases(spark: SparkSession, source_folder: str,
                               as_of: dt.date | None = None) -> DataFrame:
    """Each customer's chance of a purchase and expected revenue after ``as_of`` (default: today)."""
    wh = DerivedWarehouse(_sources(spark, source_folder), ("FatoVendas", "DimCliente"))
    return P.predict_purchases(wh.table("FatoVendas"), wh.table("DimCliente"), as_of or dt.date.today())


def forecast_cash_flow(spark: SparkSession, source_folder: str, as_of: dt.date | None = None) -> DataFrame:
    """Money that the bills open on ``as_of`` (default: today) will bring in and cost, week by week."""
    wh = DerivedWarehouse(_sources(spark, source_folder), ("FatoRecebimentos", "FatoPagamentos", "DimNotaFiscal"),
                          ("DimNotaFiscal",))
    return FC.forecast_cash_flow(wh.table("FatoRecebimentos"), wh.table("FatoPagamentos"),
                                 wh.table("DimNotaFiscal"), as_of or dt.date.today())


def build_customer_training_table(spark: SparkSession, source_folder: str) -> DataFrame:
    """What was known about each customer at every month end, and the purchases that followed."""
    wh = DerivedWarehouse(_sources(spark, source_folder), ("FatoVendas", "FatoRecebimentos"),
                          ("DimCliente", "DimNotaFiscal"))
    return CM.customer_months(*(wh.table(t) for t in ("FatoVendas", "FatoRecebimentos", "DimNotaFiscal",
                                                      "DimCliente")))


# Exports -------------------------------------------------------------------
# With ``warehouse``, the folder of a loaded warehouse, these jobs publish its own
# tables, so their keys are those of its dimensions; the sources aren't read.

def _published_from(spark: SparkSession, source_folder: str, warehouse: str | None,
                    tables: tuple[str, ...],
                    numbered: tuple[str, ...] | None = None) -> Warehouse | DerivedWarehouse:
    if warehouse:
        return Warehouse(spark, warehouse)
    return DerivedWarehouse(_sources(spark, source_folder), tables, numbered)


def export_repurchase_csv(spark: SparkSession, source_folder: str, as_of: dt.date | None = None,
                          years: int = 3, out_folder: str | None = None,
                          warehouse: str | None = None) -> DataFrame:
    """The last ``years`` years of the repurchase label as CSV ``recompra``."""
    as_of = as_of or dt.date.today()
    wh = _published_from(spark, source_folder, warehouse, SALES_TABLES, SALES_KEYS)
    rows = X.repurchase_slice(_sales_read_twice(wh, retention_start(as_of, years)), wh.table("DimTempo"),
                              as_of, years)
    return X.export_csv(rows, out_folder or new_run_folder(spark, "stage"), "recompra",
                        X.REPURCHASE_SCHEMA)


def export_late_csv(spark: SparkSession, source_folder: str, as_of: dt.date | None = None,
                    years: int = 3, out_folder: str | None = None,
                    warehouse: str | None = None) -> DataFrame:
    """The last ``years`` years (by due year) of the late label as CSV ``atrasos``."""
    as_of = as_of or dt.date.today()
    wh = _published_from(spark, source_folder, warehouse, ("FatoRecebimentos",))
    rows = X.late_slice(wh.table("FatoRecebimentos"), as_of, years)
    return X.export_csv(rows, out_folder or new_run_folder(spark, "stage"), "atrasos",
                        X.LATE_CSV_SCHEMA)


def export_revenue_csv(spark: SparkSession, source_folder: str, as_of: dt.date | None = None,
                       years: int = 3, out_folder: str | None = None,
                       warehouse: str | None = None) -> DataFrame:
    """The last ``years`` years of the revenue label as CSV ``valor_30dias``."""
    as_of = as_of or dt.date.today()
    wh = _published_from(spark, source_folder, warehouse, SALES_TABLES, SALES_KEYS)
    rows = X.revenue_slice(wh.table("FatoVendas"), wh.table("DimTempo"), as_of, years)
    return X.export_csv(rows, out_folder or new_run_folder(spark, "stage"), "valor_30dias",
                        X.REVENUE_SCHEMA)


def lake_repurchase(spark: SparkSession, source_folder: str, as_of: dt.date | None = None,
                    years: int = 3, lake: str | None = None,
                    warehouse: str | None = None) -> DataFrame:
    as_of = as_of or dt.date.today()
    wh = _published_from(spark, source_folder, warehouse, SALES_TABLES, SALES_KEYS)
    rows = X.repurchase_slice(_sales_read_twice(wh, retention_start(as_of, years)), wh.table("DimTempo"),
                              as_of, years)
    return X.publish_lake(rows, lake or new_run_folder(spark, "lake"), "recompra")


def lake_late(spark: SparkSession, source_folder: str, as_of: dt.date | None = None,
              years: int = 3, lake: str | None = None,
              warehouse: str | None = None) -> DataFrame:
    as_of = as_of or dt.date.today()
    wh = _published_from(spark, source_folder, warehouse, ("FatoRecebimentos",))
    rows = X.late_slice(wh.table("FatoRecebimentos"), as_of, years, with_year=False)
    return X.publish_lake(rows, lake or new_run_folder(spark, "lake"), "atrasos")


def lake_revenue(spark: SparkSession, source_folder: str, as_of: dt.date | None = None,
                 years: int = 3, lake: str | None = None,
                 warehouse: str | None = None) -> DataFrame:
    as_of = as_of or dt.date.today()
    wh = _published_from(spark, source_folder, warehouse, SALES_TABLES, SALES_KEYS)
    rows = X.revenue_slice(wh.table("FatoVendas"), wh.table("DimTempo"), as_of, years)
    return X.publish_lake(rows, lake or new_run_folder(spark, "lake"), "valor_30dias")


def export_slices_csv(spark: SparkSession, source_folder: str, as_of: dt.date | None = None,
                      years: int = 3, out_folder: str | None = None,
                      warehouse: str | None = None) -> str:
    """Write the three slice CSV files into one folder and return that folder."""
    as_of = as_of or dt.date.today()
    out = out_folder or new_run_folder(spark, "stage")
    wh = _published_from(spark, source_folder, warehouse,
                         ("FatoVendas", "FatoRecebimentos", "DimTempo"))
    fr, cal = wh.table("FatoRecebimentos"), wh.table("DimTempo")
    fv = _sales_read_twice(wh, retention_start(as_of, years))
    write_csv(X.repurchase_slice(fv, cal, as_of, years), f"{out}/recompra")
    write_csv(X.late_slice(fr, as_of, years), f"{out}/atrasos")
    write_csv(X.revenue_slice(fv, cal, as_of, years), f"{out}/valor_30dias")
    return out


def csv_stage_to_lake(spark: SparkSession, source_folder: str, as_of: dt.date | None = None,
                      years: int = 3, lake: str | None = None,
                      warehouse: str | None = None) -> DataFrame:
    """Stage the slices as CSV, then convert the CSV files into the lake."""
    stage = export_slices_csv(spark, source_folder, as_of, years, warehouse=warehouse)
    return X.stage_to_lake(spark, stage, lake or new_run_folder(spark, "lake"))


def retention_counts(spark: SparkSession, source_folder: str, as_of: dt.date | None = None,
                     years: int = 3,
                     warehouse: str | None = None) -> DataFrame:
    as_of = as_of or dt.date.today()
    wh = _published_from(spark, source_folder, warehouse,
                         ("FatoVendas", "FatoRecebimentos", "DimTempo"))
    return X.retention_counts(wh.table("FatoVendas"), wh.table("FatoRecebimentos"),
                              wh.table("DimTempo"), as_of, years)


# Reconciliation --------------------------------------------------------------

def transactions_with_customer(spark: SparkSession, source_folder: str) -> DataFrame:
    return R.transactions_with_customer(_sources(spark, source_folder))


def join_loss_report(spark: SparkSession, source_folder: str) -> DataFrame:
    return R.join_loss_report(_sources(spark, source_folder))


def orphan_transactions(spark: SparkSession, source_folder: str) -> DataFrame:
    return R.orphan_transactions(_sources(spark, source_folder))


def add_placeholder_members(spark: SparkSession, source_folder: str) -> DataFrame:
    return R.add_placeholder_members(_sources(spark, source_folder))


def lost_transaction_rows(spark: SparkSession, source_folder: str) -> DataFrame:
    return R.lost_transaction_rows(_sources(spark, source_folder))


def approx_distinct_key_counts(spark: SparkSession, source_folder: str) -> DataFrame:
    return R.approx_distinct_key_counts(_sources(spark, source_folder))


REPORT_SCHEMA = T.StructType([
    T.StructField("Ano", T.IntegerType()), T.StructField("Mes", T.IntegerType()),
    T.StructField("Categoria_Transacao", T.StringType()),
    T.StructField("Valor", T.DecimalType(38, 2))])


def monthly_category_report(spark: SparkSession, source_folder: str,
                            out_folder: str | None = None) -> DataFrame:
    """Monthly totals per category of the repaired join, saved as headed CSV."""
    path = f"{out_folder or new_run_folder(spark, 'reports')}/monthly_category_report"
    write_csv(R.monthly_category_report(_sources(spark, source_folder)), path)
    return read_csv(spark, path, REPORT_SCHEMA)


# SQL files -------------------------------------------------------------------

def warehouse_views(wh: Warehouse) -> dict[str, DataFrame]:
    """The warehouse tables and the three label views, by name."""
    views = {name: wh.table(name) for name in WAREHOUSE}
    views["vw_Recompra90Dias"] = L.repurchase_label(wh.table("FatoVendas"), wh.table("DimTempo"))
    views["vw_Atraso30Dias"] = L.late_label(wh.table("FatoRecebimentos"))
    views["vw_ValorProximos30Dias"] = L.revenue_label(wh.table("FatoVendas"),
                                                      wh.table("DimTempo"))
    return views


def run_sql_file(spark: SparkSession, source_folder: str, sql_path: str,
                 args: dict | None = None, warehouse: str | None = None) -> DataFrame:
    """Run a SQL file over the warehouse tables and label views.

    ``warehouse`` is the folder of a loaded warehouse; without it, one is loaded
    from the sources first.
    """
    wh = Warehouse(spark, warehouse) if warehouse else full_warehouse(spark, source_folder)[0]
    return run_sql_text_file(spark, sql_path, warehouse_views(wh), args)


# Models ----------------------------------------------------------------------

def _lake_slice(spark: SparkSession, source_folder: str, name: str, as_of: dt.date | None,
                years: int, lake: str | None) -> DataFrame:
    publish = {"recompra": lake_repurchase, "atrasos": lake_late,
               "valor_30dias": lake_revenue}[name]
    return publish(spark, source_folder, as_of, years, lake)


def train_repurchase_classifier(spark: SparkSession, source_folder: str,
                                as_of: dt.date | None = None, years: int = 3,
                                lake: str | None = None) -> DataFrame:
    return M.train_repurchase_classifier(_lake_slice(spark, source_folder, "recompra", as_of, years, lake))


def train_late_payment_classifier(spark: SparkSession, source_folder: str,
                                  as_of: dt.date | None = None, years: int = 3,
                                  lake: str | None = None) -> DataFrame:
    return M.train_late_payment_classifier(_lake_slice(spark, source_folder, "atrasos", as_of, years, lake))


def train_revenue_regressor(spark: SparkSession, source_folder: str,
                            as_of: dt.date | None = None, years: int = 3,
                            lake: str | None = None) -> DataFrame:
    return M.train_revenue_regressor(_lake_slice(spark, source_folder, "valor_30dias", as_of, years, lake))
