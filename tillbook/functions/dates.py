"""Date keys, date parsing, retention and the day calendar.

A date key is the integer ``year*10000 + month*100 + day``.  All functions
return Columns built from Spark's own expressions, so they stay inside
whole-stage code generation.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Key used for a missing installment due date, and its date.
MISSING_DATE = dt.date(1900, 1, 1)
MISSING_DATE_KEY = 19000101

# Portuguese month names, January to December.
MONTH_NAMES = ["Janeiro", "Fevereiro", "Março", "Abril", "Maio", "Junho", "Julho",
               "Agosto", "Setembro", "Outubro", "Novembro", "Dezembro"]
# Portuguese weekday names, Monday to Sunday.
WEEKDAY_NAMES = ["Segunda-feira", "Terça-feira", "Quarta-feira", "Quinta-feira",
                 "Sexta-feira", "Sábado", "Domingo"]


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def date_to_key(d: Column | str) -> Column:
    """Date to ``yyyyMMdd`` integer; NULL stays NULL."""
    d = _c(d)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def key_to_date(k: Column | str) -> Column:
    """Key to date. A non-NULL key that is no valid date stops the job; NULL stays NULL.

    The failure is raised explicitly, so it does not depend on the session's
    ANSI setting.
    """
    k = _c(k)
    parsed = try_key_to_date(k)
    return F.when(k.isNotNull() & parsed.isNull(),
                  F.raise_error(F.concat(F.lit("invalid date key: "), k.cast("string")))
                  ).otherwise(parsed).cast("date")


def try_key_to_date(k: Column | str) -> Column:
    """Key to date; an invalid key such as 20250230 or 202502281 gives NULL."""
    k = _c(k)
    # lpad would cut longer keys, so only keys of up to eight digits are read.
    return F.when(k.between(0, 99_999_999),
                  F.try_to_date(F.lpad(k.cast("string"), 8, "0"), "yyyyMMdd"))


def require_valid_keys(df: DataFrame, *key_cols: str) -> DataFrame:
    """``df``, failing on a non-NULL key that is no valid date.

    The check is a filter, so it also runs when the dates aren't read.
    """
    for c in key_cols:
        invalid = F.col(c).isNotNull() & try_key_to_date(c).isNull()
        df = df.where(F.when(invalid, F.raise_error(F.concat(
            F.lit("invalid date key: "), F.col(c).cast("string"))).cast("boolean")).otherwise(True))
    return df


def key_year(k: Column | str) -> Column:
    return F.floor(_c(k) / 10000).cast("int")


def key_month(k: Column | str) -> Column:
    return F.pmod(F.floor(_c(k) / 100), F.lit(100)).cast("int")


def days_late(settled: Column | str, due: Column | str) -> Column:
    """Whole calendar days from due date to settlement; negative when early."""
    return F.datediff(_c(settled), _c(due)).cast("int")


def month_label(month: Column | str) -> Column:
    """Two-digit month text for partition folders (``mes=01``)."""
    return F.lpad(_c(month).cast("string"), 2, "0")


def retention_start(as_of: dt.date, years: int) -> dt.date:
    """First day kept when retaining the last ``years`` calendar years."""
    return dt.date(as_of.year - years + 1, 1, 1)


def keep_last_years(df: DataFrame, date_col: str, as_of: dt.date, years: int = 3) -> DataFrame:
    """Rows whose date falls in the last ``years`` calendar years up to ``as_of``.

    There is no upper bound and NULL dates drop. The bound is a literal, so
    the filter reaches the Parquet scan when the column comes from one.
    """
    return df.where(F.col(date_col) >= F.lit(retention_start(as_of, years)))


def calendar(spark: SparkSession, start: dt.date, end: dt.date) -> DataFrame:
    """One row per day from ``start`` to ``end``, both included.

    Days come from ``spark.range`` so rows are generated in parallel; the
    names are literal arrays because ``date_format`` only speaks English.
    """
    n_days = (end - start).days + 1
    days = spark.range(0, max(n_days, 0)).select(
        F.date_add(F.lit(start), F.col("id").cast("int")).alias("Data"))
    months = F.array(*[F.lit(m) for m in MONTH_NAMES])
    weekdays = F.array(*[F.lit(w) for w in WEEKDAY_NAMES])
    d = F.col("Data")
    return days.select(
        date_to_key(d).alias("DateKey"),
        d.alias("Data"),
        F.dayofmonth(d).alias("Dia"),
        F.month(d).alias("Mes"),
        F.year(d).alias("Ano"),
        F.element_at(months, F.month(d)).alias("NomeMes"),
        F.element_at(weekdays, F.weekday(d) + 1).alias("NomeDiaSemana"),
        F.quarter(d).alias("Trimestre"),
        (F.weekday(d) >= 5).alias("SeFimSemana"),
    )
