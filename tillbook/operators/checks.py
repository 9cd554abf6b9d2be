"""Integrity checks: required values, unique ids, foreign keys, text lengths.

Parquet enforces no constraint, so each check returns its violations and the
loads refuse to write when any is found. Checks that group large tables
aggregate map-side first, so a hot key (one id on a third of the rows) is
reduced before it is shuffled.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def length_profile(df: DataFrame, limits: Mapping[str, int]) -> DataFrame:
    """One row per bounded column: limit, rows over it and the longest length.

    Length counts Unicode code points as stored, blanks included.
    """
    if not limits:
        raise ValueError("no bounded column")
    aggs = []
    for c, limit in limits.items():
        n = F.length(F.col(c))
        aggs += [F.count_if(n > F.lit(limit)).alias(f"{c}__too_long"),
                 F.max(n).alias(f"{c}__max")]
    one = df.agg(*aggs)
    rows = [one.select(F.lit(c).alias("ColumnName"), F.lit(limit).cast("int").alias("Limit"),
                       F.col(f"{c}__too_long").cast("long").alias("TooLong"),
                       F.col(f"{c}__max").cast("int").alias("MaxLength"))
            for c, limit in limits.items()]
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out


def side_by_side(*rows: DataFrame) -> DataFrame:
    """One row holding the columns of several one-row aggregates, in order.

    Column names must differ between the inputs. Each input is widened with
    NULL columns for the others, the inputs are stacked and a single
    aggregate takes each column's value, so no join is needed.
    """
    cols = [(c, df.schema[c].dataType) for df in rows for c in df.columns]
    stacked = None
    for df in rows:
        own = set(df.columns)
        wide = df.select([F.col(c) if c in own else F.lit(None).cast(t).alias(c)
                          for c, t in cols])
        stacked = wide if stacked is None else stacked.unionByName(wide)
    return stacked.agg(*[F.max(c).alias(c) for c, _ in cols])


def duplicate_summary(df: DataFrame, id_col: str) -> DataFrame:
    """One row: DuplicateKeys, ExtraRows and ConflictingKeys of ``id_col``.

    Ids are counted first (only the id column is shuffled); only rows of
    repeated ids are then compared column by column.
    """
    others = [c for c in df.columns if c != id_col]
    per_id = df.groupBy(id_col).agg(F.count(F.lit(1)).alias("_n"))
    repeated = per_id.where(F.col("_n") > 1)
    counts = repeated.agg(
        F.count(F.lit(1)).alias("DuplicateKeys"),
        F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).cast("long").alias("ExtraRows"))
    if others:
        row = F.struct(*[F.col(c) for c in others])
        conflicts = (df.join(repeated.select(id_col), id_col, "left_semi")
                     .groupBy(id_col)
                     .agg(F.min(row).alias("_lo"), F.max(row).alias("_hi"))
                     .agg(F.count_if(~F.col("_lo").eqNullSafe(F.col("_hi"))).alias("ConflictingKeys")))
    else:
        conflicts = counts.sparkSession.range(1).select(F.lit(0).cast("long").alias("ConflictingKeys"))
    return side_by_side(counts, conflicts)


def orphan_summary(child: DataFrame, column: str, parent: DataFrame,
                   parent_column: str) -> DataFrame:
    """One row: OrphanRows and OrphanKeys of non-NULL ``child.column`` without parent.

    Child values are counted per value first, so the anti-join moves one row
    per distinct value rather than every child row.
    """
    per_value = (child.where(F.col(column).isNotNull())
                 .groupBy(F.col(column).alias("_v"))
                 .agg(F.count(F.lit(1)).alias("_n")))
    parents = parent.select(F.col(parent_column).alias("_v"))
    orphans = per_value.join(parents, "_v", "left_anti")
    return orphans.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("OrphanRows"),
        F.count(F.lit(1)).alias("OrphanKeys"))


class CheckFailed(RuntimeError):
    """A load's batch breaks a constraint; nothing was written."""

    def __init__(self, table: str, violations: list[str]):
        self.table = table
        self.violations = violations
        super().__init__(f"{table}: " + "; ".join(violations))


def violation_counts(batch: DataFrame, required: Sequence[str], unique: str | None,
                     max_lengths: Mapping[str, int],
                     parents: Sequence[tuple[str, DataFrame, str]] = (),
                     extra: Sequence[tuple[str, Column]] = (),
                     scope: Column | None = None) -> DataFrame:
    """All checks of a batch as one DataFrame of (Check, Count) rows.

    Only rows where ``scope`` holds are checked (all rows by default);
    ``extra`` conditions are counted over every row. Row counts, required
    columns and text bounds come from one aggregate pass; the unique id from
    one grouped pass over the id column; each foreign key from an anti-join of
    the distinct child values. The branches are unioned so a single Spark job
    evaluates every check.
    """
    inside = F.lit(True) if scope is None else scope
    counts = [("rows", F.count_if(inside))]
    counts += [(name, F.count_if(cond)) for name, cond in extra]
    counts += [(f"null:{c}", F.count_if(inside & F.col(c).isNull())) for c in required]
    counts += [(f"too_long:{c}:{n}", F.count_if(inside & (F.length(F.col(c)) > F.lit(n))))
               for c, n in max_lengths.items()]
    one = batch.agg(*[v.cast("long").alias(f"_c{i}") for i, (_, v) in enumerate(counts)])
    pairs = F.array(*[F.struct(F.lit(name).alias("Check"), F.col(f"_c{i}").alias("Count"))
                      for i, (name, _) in enumerate(counts)])
    branches = [one.select(F.inline(pairs))]
    checked = batch if scope is None else batch.where(scope)
    if unique:
        dups = (checked.groupBy(unique).agg(F.count(F.lit(1)).alias("_n"))
                .where(F.col("_n") > 1)
                .agg(F.count(F.lit(1)).cast("long").alias("Count"))
                .select(F.lit(f"repeated:{unique}").alias("Check"), "Count"))
        branches.append(dups)
    for column, parent, parent_column in parents:
        missing = (checked.select(column).where(F.col(column).isNotNull()).distinct()
                   .join(parent.select(F.col(parent_column).alias(column)), column,
                         "left_anti")
                   .agg(F.count(F.lit(1)).cast("long").alias("Count"))
                   .select(F.lit(f"orphan:{column}").alias("Check"), "Count"))
        branches.append(missing)
    out = branches[0]
    for b in branches[1:]:
        out = out.unionByName(b)
    return out


def problems_of(counts: Mapping[str, int]) -> list[str]:
    """Readable messages for the failed checks among ``violation_counts`` rows."""
    problems = []
    for check, n in counts.items():
        if not n or check == "rows" or check.startswith("rejected"):
            continue
        kind, _, rest = check.partition(":")
        if kind == "null":
            problems.append(f"{n} NULL values in {rest}")
        elif kind == "too_long":
            col, _, limit = rest.partition(":")
            problems.append(f"{n} values of {col} longer than {limit}")
        elif kind == "repeated":
            problems.append(f"{n} repeated values of {rest}")
        elif kind == "orphan":
            problems.append(f"{n} values of {rest} without a parent row")
        else:
            problems.append(f"{n} rows fail {check}")
    return problems


def validate_batch(table: str, batch: DataFrame, required: Sequence[str],
                   unique: str | None, max_lengths: Mapping[str, int],
                   parents: Sequence[tuple[str, DataFrame, str]] = ()) -> list[str]:
    """All constraint violations of a batch, as readable messages (one job)."""
    rows = violation_counts(batch, required, unique, max_lengths, parents).collect()
    return problems_of({r["Check"]: r["Count"] for r in rows})
