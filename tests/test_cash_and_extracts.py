"""Aging buckets, months without bills, and extracts in a database's own types."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.small import D, day
from tillbook.sources.extracts import exact_types, take_over
from tillbook.sources.schemas import SOURCE_SCHEMAS

BILLS = ("ClienteKey long, NotaFiscalKey long, DataVencimentoKey int, DataRecebimentoKey int, "
         "ValorOriginal decimal(18,2), ValorAtual decimal(18,2), ValorRecebido decimal(18,2)")


def _delivered(spark, rows):
    return spark.createDataFrame(rows, "id int, id_nota_fiscal decimal(38,18), numero long, "
                                       "valor decimal(38,18), vencimento timestamp, extra string")


def test_extract_rows_that_would_change_are_refused_whole(spark):
    noon = dt.datetime(2025, 1, 1, 12)
    midnight = dt.datetime(2025, 1, 1)
    df = _delivered(spark, [
        (1, D("10"), 1, D("1.25"), midnight, "x"), (2, None, None, None, None, None),
        (3, D("10.5"), 1, D("1.25"), midnight, "x"), (4, D("10"), 2**40, D("1.25"), midnight, "x"),
        (5, D("10"), 1, D("1.255"), midnight, "x"), (6, D("10"), 1, D("1.25"), noon, "x")])
    taken = take_over(df, "parcela")
    assert taken.accepted.schema == SOURCE_SCHEMAS["parcela"]
    assert sorted(tuple(r) for r in taken.accepted.collect()) == [
        (1, 10, 1, D("1.25"), day("2025-01-01")), (2, None, None, None, None)]
    assert taken.refused.schema == df.schema
    assert sorted(taken.refused.collect()) == sorted(df.where("id > 2").collect())


def test_exact_types_convert_or_stop_even_when_only_counted(spark):
    fits = _delivered(spark, [(1, D("10"), 1, D("1.25"), dt.datetime(2025, 1, 1), "x")])
    assert exact_types(fits, SOURCE_SCHEMAS["parcela"]).schema == SOURCE_SCHEMAS["parcela"]
    assert exact_types(fits, SOURCE_SCHEMAS["parcela"]).count() == 1
    rounded = fits.withColumn("valor", F.lit("1.255").cast("decimal(38,18)"))
    with pytest.raises(Exception, match="valor: not a decimal"):
        exact_types(rounded, SOURCE_SCHEMAS["parcela"]).count()
