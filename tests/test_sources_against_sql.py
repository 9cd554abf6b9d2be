"""Source checks and the cross-source reconciliation equal the reference SQL."""

from __future__ import annotations

import pytest

from tests.compare import assert_same_rows
from tests.conftest import data_dir, duck_for
from tillbook.plans import reconcile as R
from tillbook.plans import reference_sql as S
from tillbook.plans.facts import extract_sales_lines
from tillbook.sources.tables import Sources


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    return data_dir(request.param)


def test_extraction_above_mark_matches_sql(spark, folder):
    src = Sources(spark, folder)
    con = duck_for(folder)
    mark = con.execute("SELECT (MIN(id) + MAX(id)) // 2 FROM item_nota_fiscal").fetchone()[0]
    assert_same_rows(extract_sales_lines(src, mark=mark), con, S.NEW_SALES_LINES_SQL)


def test_approximate_counts_within_five_percent(spark, folder):
    src = Sources(spark, folder)
    est = R.approx_distinct_key_counts(src).first()
    exact = R.join_loss_report(src).first()
    for col in ("TransactionKeys", "PeopleKeys", "MissingKeys"):
        if exact[col] == 0:
            assert est[col] == 0
        else:
            assert abs(est[col] - exact[col]) / exact[col] <= 0.05


def test_join_loss_laws(spark, folder):
    src = Sources(spark, folder)
    report = R.join_loss_report(src).first()
    orphans = R.orphan_transactions(src).collect()
    assert len(orphans) == report["MissingKeys"]
    assert sum(r["Rows"] for r in orphans) == report["LostRows"]
    assert R.lost_transaction_rows(src).count() == report["LostRows"]
    assert R.transactions_with_customer(src).count() == report["JoinedRows"]
    # The repaired registry loses only rows with a NULL customer id.
    feed = src["transacoes_financeiras"]
    registry = R.add_placeholder_members(src).withColumnRenamed("id", "id_cliente")
    joined = feed.join(registry.select("id_cliente").distinct(), "id_cliente", "left_semi")
    assert feed.count() - joined.count() == report["NullKeyRows"]


def test_saved_monthly_report_reads_back_exactly(spark, folder, tmp_path):
    from tillbook.plans import jobs
    saved = jobs.monthly_category_report(spark, folder, out_folder=str(tmp_path))
    assert_same_rows(saved, duck_for(folder), S.MONTHLY_CATEGORY_REPORT_SQL)
