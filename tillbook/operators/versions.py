"""Which files make up a table, switched in one step.

Data files never change once written. A small file per version lists the data
folders (or single files of them) that the table consists of. Readers see the
latest version whole; a writer that stops halfway leaves the table as it was.
Appends, rewrites of some files and replaced tables are all a new version.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Every load writes its rows twice, staged and stored, so their size counts.
COMPRESSION = "zstd"


class VersionConflict(RuntimeError):
    """Another writer changed the table since this one read it."""


@dataclass(frozen=True)
class Version:
    """``parts`` are data folders or files below the table's folder; 0 means never written.

    ``last_key`` is the largest surrogate key given out so far.
    """

    number: int = 0
    parts: tuple[str, ...] = ()
    last_key: int = 0


class VersionedTable:
    """A table folder on any file system that Hadoop can reach."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder.rstrip("/")
        self._jvm = spark.sparkContext._jvm
        self._files = self._path().getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def _path(self, *names: str):
        return self._jvm.org.apache.hadoop.fs.Path("/".join((self.folder, *names)))

    def _version_path(self, number: int):
        return self._path("_versions", f"{number:012d}.json")

    def current(self) -> Version:
        """The latest version. Numbers have no gaps, so a few probes find it."""
        low, high = 0, 1
        while self._files.exists(self._version_path(high)):
            low, high = high, 2 * high
        while high - low > 1:
            middle = (low + high) // 2
            if self._files.exists(self._version_path(middle)):
                low = middle
            else:
                high = middle
        if not low:
            return Version()
        stream = self._files.open(self._version_path(low))
        try:
            held = json.loads(self._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
        finally:
            stream.close()
        return Version(low, tuple(held["parts"]), held["last_key"])

    def read(self, version: Version, schema: T.StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(*(f"{self.folder}/{p}" for p in version.parts))

    def write(self, df: DataFrame) -> str:
        """Write ``df`` as a data folder that no version lists yet; returns its name."""
        name = uuid.uuid4().hex[:12]
        df.write.option("compression", COMPRESSION).parquet(f"{self.folder}/{name}")
        return name

    def commit(self, base: Version, parts: tuple[str, ...], last_key: int) -> Version:
        """Make ``parts`` the table's content, unless it changed since ``base``."""
        new = Version(base.number + 1, parts, last_key)
        draft = self._path("_versions", f"draft-{uuid.uuid4().hex}")
        stream = self._files.create(draft)
        try:
            stream.write(bytearray(json.dumps({"parts": parts, "last_key": last_key}).encode()))
        finally:
            stream.close()
        target = self._version_path(new.number)
        if self._files.exists(target) or not self._files.rename(draft, target):
            self._files.delete(draft, False)
            raise VersionConflict(f"{self.folder} has a version {new.number} already")
        return new

    def without(self, version: Version, files: set[str]) -> tuple[str, ...]:
        """The version's parts less ``files`` (named ``folder/file``); untouched folders stay whole."""
        touched = {f.split("/")[0] for f in files}
        kept: list[str] = []
        for part in version.parts:
            if "/" in part or part not in touched:
                kept += [part] if part not in files else []
                continue
            names = (s.getPath().getName() for s in self._files.listStatus(self._path(part)))
            kept += sorted(f"{part}/{n}" for n in names
                           if n.endswith(".parquet") and f"{part}/{n}" not in files)
        return tuple(kept)
