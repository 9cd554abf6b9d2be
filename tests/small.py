"""Building small source tables by hand for boundary tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from tillbook.sources.schemas import SOURCE_SCHEMAS
from tillbook.sources.tables import Sources


def D(text: str) -> Decimal:
    return Decimal(text)


def day(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


def sources(spark, **tables) -> Sources:
    """Sources whose listed tables hold the given tuples; all others are empty."""
    frames = {t: spark.createDataFrame(tables.get(t, []), schema)
              for t, schema in SOURCE_SCHEMAS.items()}
    return Sources.of(spark, frames)


def base_sales(spark, lines, invoices=None, products=None, people=None, companies=None):
    """A minimal sales world: one category, one method, one seller (id 3)."""
    return sources(
        spark,
        categoria=[(1, "Padaria")],
        forma_pagamento=[(1, "Dinheiro")],
        situacao_titulo=[(1, "Aberto"), (2, "Quitado")],
        pessoa_fisica=people if people is not None else [(3, "VENDEDOR"), (9, "ANA")],
        pessoa_juridica=companies if companies is not None else [(5, "FORNECEDOR LTDA")],
        produto=products if products is not None else [
            (100, 1, 5, "PÃO", D("1.00"), D("0.25"))],
        nota_fiscal=invoices if invoices is not None else [
            (1000, "NF1", D("10.00"), day("2025-01-01"), 9, 3, 1)],
        item_nota_fiscal=lines,
    )
