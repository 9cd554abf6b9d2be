"""Exact duplicate removal that survives very frequent texts.

A text that makes up a third of the corpus would send a third of all rows to
one shuffle task. A Misra-Gries frequent-items sketch therefore finds the
frequent digests first. Their exact counts form a small table that is
broadcast, so their rows are settled where they are; only the remaining
digests are shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.llm.staging import staged
from tillbook.operators.membership import without_keys

# Digests that the sketch reports, and the counters it keeps. Any digest with
# more than about one in MAX_TRACKED rows is sure to be among the counters.
TOP_DIGESTS = 1000
MAX_TRACKED = 10_000


def frequent_digests(digests: DataFrame, top: int = TOP_DIGESTS,
                     tracked: int = MAX_TRACKED) -> DataFrame:
    """At most ``top`` frequent values of column ``digest``, by a Misra-Gries sketch."""
    sketch = digests.select(F.expr(f"approx_top_k(digest, {top}, {tracked})").alias("found"))
    return sketch.select(F.explode("found.item").alias("digest"))


def mark_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``, saying which row of its equal texts stays.

    Texts are equal when their UTF-8 bytes are; a missing text counts as
    empty. Of equal texts the row with the largest id stays; a missing id is
    the smallest. Where that id is repeated exactly one of its rows stays.

    Returns the id, ``digest`` (SHA-256 in hexadecimal), ``keep_id``,
    ``group_size`` and ``kept``. Texts are read once; all later steps use the
    staged digests.
    """
    digests = staged(docs.select(
        F.col(id_col).alias("id"),
        F.sha2(F.coalesce(F.col(text_col), F.lit("")), 256).alias("digest"),
        F.monotonically_increasing_id().alias("row")), "digests")
    winner = (F.max(F.struct("id", "row")).alias("winner"), F.count("*").alias("group_size"))
    frequent = F.broadcast(frequent_digests(digests))
    # Counted exactly: partial sums per task leave at most TOP_DIGESTS rows each.
    heavy = staged(digests.join(frequent, "digest").groupBy("digest").agg(*winner)
                   .where("group_size > 1"), "frequent-digests")
    settled = digests.join(F.broadcast(heavy), "digest", "left")
    rest = settled.where("winner IS NULL").select("id", "digest", "row")
    shuffled = rest.join(rest.groupBy("digest").agg(*winner), "digest")
    columns = [F.col("id").alias(id_col), "digest", F.col("winner.id").alias("keep_id"),
               "group_size", (F.col("winner.row") == F.col("row")).alias("kept")]
    return settled.where("winner IS NOT NULL").select(*columns).unionByName(
        shuffled.select(*columns))


def drop_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that :func:`mark_duplicates` keeps, with all columns.

    Rows are found again by id and digest. Only where the row that stays is
    itself repeated are those repeats reduced to one, in a step of their own.
    Column names don't matter: rows travel as one struct.
    """
    marks = mark_duplicates(docs, id_col, text_col).select(
        F.struct(F.col(id_col).alias("id"), "digest").alias("key"),
        F.col(id_col).eqNullSafe(F.col("keep_id")).alias("repeated"), "kept")
    losers = staged(marks.where("NOT kept").drop("kept").distinct(), "duplicates")
    digest = F.sha2(F.coalesce(F.col(text_col), F.lit("")), 256)
    rows = docs.select(F.struct("*").alias("doc"),
                       F.struct(F.col(id_col).alias("id"), digest.alias("digest")).alias("key"))
    kept = without_keys(rows, losers, "key")
    repeats = losers.where("repeated")
    if not repeats.isEmpty():
        kept = kept.unionByName(rows.join(repeats, "key", "left_semi").dropDuplicates(["key"]))
    return kept.select("doc.*")
