"""Session settings and the shared folder that jobs write their tables to."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: adaptive execution (runtime broadcast choice,
# partition coalescing and skew-join splitting), UTC session time, ANSI SQL,
# and dynamic partition overwrite for the month-partitioned lake.
JOB_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
}


def local_session(cores: int = 8, shuffle_partitions: int | None = None,
                  app_name: str = "tillbook") -> SparkSession:
    """A local session for tests and single-machine runs.

    The web UI stays off. A checkpoint folder is created only when none is
    configured, since on a cluster it must name shared storage.
    """
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions or cores))
        .config("spark.default.parallelism", str(cores))
    )
    for k, v in JOB_CONF.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    shared_folder(spark)
    return spark


def shared_folder(spark: SparkSession) -> str:
    """The folder shared by all executors, taken from ``spark.checkpoint.dir``.

    Staged batches, warehouse tables of derived runs and streaming
    checkpoints live below it, so a lost executor never loses a written step.
    Only a local session gets a folder of its own when the setting is unset.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir must name shared storage on a cluster")
        folder = tempfile.mkdtemp(prefix="tillbook-ckpt-")
        spark.conf.set("spark.checkpoint.dir", folder)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(folder)
    return folder.rstrip("/")


# A shuffle starts with a partition for so many bytes of the largest source table.
BYTES_PER_PARTITION = 2 << 20
FIRST_PARTITIONS = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"

# Shuffled keys and amounts compress to a few bytes a row: 64 MB, to which Spark merges
# partitions by default, are several million rows for one task to sort and hash. A busy
# product's or customer's rows are likewise split among tasks well before 256 MB.
TASK_SIZES = {
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "12m",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "24m",
}

# Stored rows are as compact: a task that scans 128 MB of them, Spark's default, and groups them
# before the shuffle would keep tens of millions of groups in memory.
SCAN_SIZE = {"spark.sql.files.maxPartitionBytes": "16m"}


def start_with_enough_partitions(spark: SparkSession, path: str) -> None:
    """Raise the number of partitions that shuffles start with to fit the table at ``path``.

    Adaptive execution merges small partitions, but one that a join or an
    aggregate needs whole is never split. With a fixed number, the rows that one
    task sorts and hashes grow with the tables, and so do its memory and spills.
    """
    files = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    system = files.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not system.exists(files):
        return
    wanted = system.getContentSummary(files).getLength() // BYTES_PER_PARTITION
    if wanted > int(spark.conf.get(FIRST_PARTITIONS, None) or spark.conf.get("spark.sql.shuffle.partitions")):
        spark.conf.set(FIRST_PARTITIONS, str(wanted))


def keep_tasks_small(spark: SparkSession) -> None:
    """Bound what one task takes from a shuffle or scan, where the session doesn't set it itself."""
    for name, size in (TASK_SIZES | SCAN_SIZE).items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, size)


def new_run_folder(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder below the shared folder for one job run."""
    return f"{shared_folder(spark)}/tillbook/{name}-{uuid.uuid4().hex[:12]}"
