"""From raw documents to packed training sequences, one written stage at a time.

Each stage takes all documents that the stage before it kept. ``run`` writes
every stage's result to the shared folder and reads it back, so a failure
costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.llm.exact_dedup import drop_duplicates
from tillbook.llm.jobs import UNUSABLE
from tillbook.llm.near_dedup import near_duplicates
from tillbook.llm.packing import pack_documents
from tillbook.llm.quality_rules import judge_quality
from tillbook.llm.secret_scan import redact_secrets
from tillbook.llm.staging import staged
from tillbook.operators.membership import without_keys


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are unusable or probably bad.

    Every row is judged by its own text and kept or dropped on the spot, so
    missing and repeated ids don't matter. Missing and empty texts are unusable.
    """
    whole_rows = docs.select(F.struct("*").alias("doc_id"), "text")
    return judge_quality(whole_rows).where(f"good AND NOT ({UNUSABLE})").select("doc_id.*")


def keep_distinct(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each text, the one with the largest id; a missing text counts as empty."""
    return drop_duplicates(docs)


def keep_dissimilar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates.

    Rows count as one document only if both id and text are equal; such rows
    stay or go together. Texts without words are near duplicates of nothing.
    """
    key = F.struct("doc_id", F.xxhash64(F.coalesce("text", F.lit(""))).alias("text_hash"))
    groups = near_duplicates(docs.select(key.alias("key"), "text"), id_col="key")
    dropped = staged(groups.where("NOT kept").select("key").distinct(), "near-copies")
    rows = docs.select(F.struct("*").alias("doc"), key.alias("key"))
    return without_keys(rows, dropped, "key").select("doc.*")


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials in every text and bring ``n_chars`` up to date.

    No row is dropped; a missing text stays missing and has no ``n_chars``.
    """
    return redact_secrets(docs).withColumn("n_chars", F.length("text").cast("long"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Lay all documents out in training sequences; a text without tokens still has its end mark."""
    return pack_documents(docs)


STAGES = [
    ("quality rules", keep_good),
    ("exact dedup", keep_distinct),
    ("near dedup", keep_dissimilar),
    ("secret scans", redact),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``: the packed pieces with their token ids."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
