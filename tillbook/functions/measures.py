"""Money measures and thresholds of the facts and labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillbook.functions.dates import date_to_key, days_late


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def to_money(c: Column) -> Column:
    """Round to cents, half away from zero (Spark's decimal cast rounds half up)."""
    return c.cast("decimal(18,2)")


def cost_and_margin(unit_cost: Column | str, quantity: Column | str,
                    amount: Column | str) -> tuple[Column, Column]:
    """Line cost and gross margin, each rounded to cents once.

    ``decimal(18,2) * decimal(18,4)`` is exact in ``decimal(37,6)``; the
    margin subtracts the unrounded cost and is rounded last. A NULL cost gives
    NULL for both.
    """
    exact_cost = _c(unit_cost) * _c(quantity)
    return to_money(exact_cost), to_money(_c(amount) - exact_cost)


def settlement(settled: Column | str, due: Column | str,
               amount: Column | str) -> tuple[Column, Column, Column]:
    """Settlement date key, settled amount and days late; all NULL while open."""
    s = _c(settled)
    is_set = s.isNotNull()
    return (F.when(is_set, date_to_key(s)),
            F.when(is_set, _c(amount)),
            F.when(is_set, days_late(s, due)))


def threshold_flag(value: Column | str, bound: int) -> Column:
    """1 when ``value > bound``, else 0; NULL gives 0."""
    return F.when(_c(value) > F.lit(bound), F.lit(1)).otherwise(F.lit(0)).cast("int")
