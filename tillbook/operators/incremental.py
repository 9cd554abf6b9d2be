"""Incremental, insert-only loads into warehouse tables.

A load appends the rows of a batch whose natural id is not yet in the
target, numbers them after the largest existing surrogate key in ascending
natural id, and never changes a loaded row. Two modes decide what "new" is:

* ``anti_join`` (default): every id absent from the target, so rows that
  arrive late with a low id are still loaded and a replayed batch adds
  nothing;
* ``watermark``: only ids above the largest loaded id, as a source that is
  polled by id would deliver them; lower ids arriving late are never loaded.

Each batch is first written to a staging folder below the shared folder.
That cuts its lineage (the batch may read the very table it appends to, and
a lost executor recomputes from the staged files, not from the sources), and
lets the checks, the key assignment and the append read it cheaply.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from tillbook.operators.checks import (CheckFailed, problems_of, validate_batch,
                                       violation_counts)
from tillbook.operators.keys import dense_keys
from tillbook.operators.versions import COMPRESSION, Version, VersionedTable
from tillbook.sources.schemas import WAREHOUSE, TableSpec

REJECT_DIMENSION = "_reject_dimension"
REJECT_ID = "_reject_id"
PENDING_DIMENSION = "_pending_dimension"
PENDING_MISSING = "_pending_missing"
PENDING_EPOCH = "_pending_epoch"


class Warehouse:
    """A folder of Parquet tables, one sub-folder per warehouse table.

    Warehouse tables have versions (:mod:`tillbook.operators.versions`), so read
    them with :meth:`table`. Records of streams are plain folders that only grow.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self._staged: list[str] = []

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def staging_path(self, name: str) -> str:
        return f"{self.folder}/_staging/{name}-{uuid.uuid4().hex[:12]}"

    def files(self, name: str) -> VersionedTable:
        return VersionedTable(self.spark, self.path(name))

    def read(self, name: str, version: Version | None = None) -> DataFrame | None:
        """The table as written (or as of ``version``), or None if it was never written."""
        if name in WAREHOUSE:
            files = self.files(name)
            version = version or files.current()
            return files.read(version, WAREHOUSE[name].schema) if version.number else None
        try:
            return self.spark.read.parquet(self.path(name))
        except AnalysisException as err:
            if err.getCondition() != "PATH_NOT_FOUND":
                raise
            return None

    def table(self, name: str) -> DataFrame:
        """The table, or an empty frame with its declared schema if never written."""
        df = self.read(name)
        if df is None:
            return self.spark.createDataFrame([], WAREHOUSE[name].schema)
        return df

    def read_pending(self, source_table: str) -> DataFrame | None:
        """Latest pending record per source id (see :meth:`write_pending`)."""
        history = self.read(f"_pending/{source_table}")
        if history is None:
            return None
        latest = history.groupBy("id").agg(F.max(PENDING_EPOCH).alias(PENDING_EPOCH))
        return history.join(latest, ["id", PENDING_EPOCH]).dropDuplicates(["id"])

    def write_pending(self, source_table: str, rows: DataFrame, epoch: int) -> None:
        """Append pending records of source rows, stamped with ``epoch``.

        ``rows`` hold the source columns plus ``PENDING_DIMENSION`` (the
        dimension a row waits for, NULL once it is resolved) and
        ``PENDING_MISSING`` (the id it waits for). The latest record per id
        is the row's state; a replayed epoch writes the same records again.
        """
        (rows.withColumn(PENDING_EPOCH, F.lit(int(epoch)).cast("long"))
         .write.mode("append").parquet(self.path(f"_pending/{source_table}")))

    def write_epoch(self, name: str, rows: DataFrame, epoch: int) -> None:
        """Keep rows of one micro-batch; if that is replayed, it replaces them."""
        rows.write.mode("overwrite").parquet(f"{self.path(name)}/epoch={epoch}")

    def read_epochs(self, name: str, schema: T.StructType, last: int) -> DataFrame | None:
        """The rows that :meth:`write_epoch` kept of micro-batches up to ``last``; None before any."""
        files = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(self.path(name))
        if not files.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).exists(files):
            return None
        reader = self.spark.read.schema(T.StructType([*schema.fields, T.StructField("epoch", T.LongType())]))
        return reader.parquet(self.path(name)).where(F.col("epoch") <= last).drop("epoch")

    def stage(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` to a fresh staging folder and read it back."""
        path = self.staging_path(name)
        df.write.mode("overwrite").option("compression", COMPRESSION).parquet(path)
        self._staged.append(path)
        return self.spark.read.parquet(path)

    def clear_staging(self) -> None:
        """Delete what this object staged so far; nothing may read it any more."""
        while self._staged:
            path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(self._staged.pop())
            path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


@dataclass
class LoadResult:
    table: str
    extracted: int
    rejected: int
    inserted: int
    rejects: DataFrame | None = field(default=None, repr=False)


IdBounds = tuple[int | None, int | None]


def id_bounds(df: DataFrame, column: str) -> IdBounds:
    """Smallest and largest ``column`` of ``df`` (both None when it is empty)."""
    row = df.agg(F.min(column).alias("lo"), F.max(column).alias("hi")).first()
    return row["lo"], row["hi"]


def in_range(df: DataFrame, column: str, bounds: IdBounds) -> DataFrame:
    """Rows whose ``column`` lies within ``bounds`` (none without bounds); the filter reaches the scan."""
    lo, hi = bounds
    return df.where(F.lit(False) if lo is None else F.col(column).between(lo, hi))


def new_rows(batch: DataFrame, existing: DataFrame | None, id_col: str,
             mode: str = "anti_join", bounds: IdBounds | None = None) -> DataFrame:
    """The rows of ``batch`` a load would add to ``existing``.

    ``bounds``, when the caller knows them cheaply (a small micro-batch),
    are the smallest and largest id of the batch. Only loaded ids inside
    them can match, so the target is filtered to that range before the
    anti-join: the filter reaches the Parquet scan, whose row-group
    statistics skip most of a large target written in id order, instead of
    shuffling every loaded id for every batch.
    """
    if existing is None:
        return batch
    if mode == "anti_join":
        loaded = existing.select(id_col)
        if bounds is not None:
            lo, hi = bounds
            if lo is None or hi is None:
                return batch
            loaded = loaded.where(F.col(id_col).between(F.lit(lo), F.lit(hi)))
        return batch.join(loaded, id_col, "left_anti")
    if mode == "watermark":
        mark = existing.agg(F.max(id_col)).first()[0]
        return batch if mark is None else batch.where(F.col(id_col) > F.lit(mark))
    raise ValueError(f"unknown load mode {mode!r}")


def append_load(wh: Warehouse, spec: TableSpec, batch: DataFrame,
                mode: str = "anti_join",
                parents: dict[str, DataFrame] | None = None,
                bounds: IdBounds | None = None, already_new: bool = False) -> LoadResult:
    """Append the new rows of ``batch`` to ``spec``'s table after checking them.

    ``batch`` holds the table's columns except the surrogate key, plus the
    optional reject columns ``_reject_dimension``/``_reject_id`` set by
    required lookups that failed. Rejected rows are reported, never written.
    A failed check raises :class:`CheckFailed` before anything is written.
    ``bounds`` (see :func:`new_rows`) narrow the anti-join to the batch's ids.
    ``already_new`` says the batch was built only from source rows whose id
    is not in the target yet, so the anti-join is not repeated. ``parents`` may
    hold the part of a referenced table that the batch can refer to. Keys go on
    from the largest one that the table's version records.
    """
    files = wh.files(spec.name)
    base = files.current()
    existing = wh.read(spec.name, base) if base.number else None
    candidates = batch if already_new else new_rows(batch, existing, spec.natural_id,
                                                    mode, bounds)
    has_rejects = REJECT_DIMENSION in batch.columns
    staged = wh.stage(candidates, f"{spec.name}-batch")
    if has_rejects:
        accepted = staged.where(F.col(REJECT_DIMENSION).isNull())
        rejects = staged.where(F.col(REJECT_DIMENSION).isNotNull())
    else:
        accepted, rejects = staged, None

    required = [c for c in spec.required if c != spec.key]
    fk_parents = []
    for fk in spec.foreign_keys:
        parent = (parents or {}).get(fk.parent)
        if parent is None:
            parent = wh.table(fk.parent)
        fk_parents.append((fk.column, parent, fk.parent_column))
    is_rejected = F.col(REJECT_DIMENSION).isNotNull() if has_rejects else F.lit(False)
    counts = {r["Check"]: r["Count"] for r in violation_counts(
        staged, required, spec.natural_id, spec.max_lengths, fk_parents,
        extra=[("rejected", is_rejected)], scope=~is_rejected).collect()}
    accepted_rows, rejected = int(counts["rows"]), int(counts["rejected"])
    extracted = accepted_rows + rejected
    problems = problems_of(counts)
    if problems:
        failure = CheckFailed(spec.name, problems)
        failure.extracted, failure.rejected = extracted, rejected
        raise failure

    inserted = extracted - rejected
    if inserted or existing is None:
        # The first load writes the table even when empty, so it exists with
        # its schema; later empty batches write nothing.
        keyed = dense_keys(accepted, spec.natural_id, spec.key, start=base.last_key,
                           rows=accepted_rows)
        part = files.write(keyed.select([F.col(c).cast(t) for c, t in spec.columns]))
        files.commit(base, (*base.parts, part), base.last_key + inserted)
    return LoadResult(spec.name, extracted, rejected, inserted, rejects)


def append_checked(wh: Warehouse, spec: TableSpec, rows: DataFrame, base: Version) -> None:
    """Append rows that bring their own key (calendar days) to version ``base`` of the table."""
    files = wh.files(spec.name)
    staged = wh.stage(rows.select([F.col(c).cast(t) for c, t in spec.columns]), f"{spec.name}-batch")
    problems = validate_batch(spec.name, staged, spec.required, spec.key, spec.max_lengths)
    if problems:
        raise CheckFailed(spec.name, problems)
    files.commit(base, (*base.parts, files.write(staged)), base.last_key)


def update_rows(wh: Warehouse, spec: TableSpec, rows: DataFrame) -> int:
    """Bring columns of stored rows up to date; returns how many rows changed.

    ``rows`` holds the natural id and the columns to compare. Only files that
    hold a row with a difference (NULL equals NULL) are written anew, and the
    table switches to them in one step. Ids that aren't stored are left out,
    stored rows that ``rows`` lacks stay as they are, and surrogate keys never
    change. A failed check raises :class:`CheckFailed` before anything is written.
    """
    files = wh.files(spec.name)
    base = files.current()
    if not base.number:
        return 0
    types = dict(spec.columns)
    columns = [c for c in rows.columns if c != spec.natural_id]
    new = rows.select(spec.natural_id, F.struct(*(
        F.col(c).cast(types[c]).alias(c) for c in columns)).alias("_new"))
    stored = files.read(base, spec.schema)
    changed = wh.stage(
        stored.select(spec.natural_id, F.struct(*columns).alias("_old"),
                      F.col("_metadata.file_path").alias("_file"))
        .join(new, spec.natural_id).where(~F.col("_old").eqNullSafe(F.col("_new")))
        .select(spec.natural_id, "_file", "_new.*"), f"{spec.name}-changed")
    counts = {r["Check"]: r["Count"] for r in violation_counts(
        changed, [c for c in spec.required if c in columns], spec.natural_id,
        {c: n for c, n in spec.max_lengths.items() if c in columns},
        [(fk.column, wh.table(fk.parent), fk.parent_column)
         for fk in spec.foreign_keys if fk.column in columns]).collect()}
    problems = problems_of(counts)
    if problems:
        raise CheckFailed(spec.name, problems)
    if not counts["rows"]:
        return 0
    touched = {"/".join(r[0].split("/")[-2:]) for r in changed.select("_file").distinct().collect()}
    old = files.read(Version(base.number, tuple(sorted(touched))), spec.schema)
    fresh = changed.select(spec.natural_id, F.struct(*columns).alias("_new"))
    # In id order, so that later reads of an id range skip most of each file.
    rewritten = (old.join(fresh, spec.natural_id, "left")
                 .select(*(F.when(F.col("_new").isNotNull(), F.col(f"_new.{c}")).otherwise(F.col(c)).alias(c)
                           if c in columns else F.col(c) for c in spec.column_names))
                 .repartitionByRange(spec.natural_id).sortWithinPartitions(spec.natural_id))
    files.commit(base, (*files.without(base, touched), files.write(rewritten)), base.last_key)
    return int(counts["rows"])
