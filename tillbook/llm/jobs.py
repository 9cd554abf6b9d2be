"""The corpus operators applied to the whole tables of a folder.

Every job is a function of (spark, sf_dir) that reads ``documents`` (or the
table it names) from ``<sf_dir>/<table>.parquet`` and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.llm.bpe import encode_decode
from tillbook.llm.exact_dedup import mark_duplicates
from tillbook.llm.language import identify_languages
from tillbook.llm.license_scan import scan_licenses
from tillbook.llm.near_dedup import near_duplicates
from tillbook.llm.packing import pack_documents
from tillbook.llm.quality_model import score_quality
from tillbook.llm.quality_rules import judge_quality
from tillbook.llm.resampling import resample
from tillbook.llm.secret_scan import BASE_RULES, find_secrets, span_text
from tillbook.llm.sharding import assign_shards
from tillbook.llm.url_filter import judge_urls


def table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


# Texts that no vote can save: too short, or mostly repeated phrases.
UNUSABLE = "n_words < 50 OR 100 * n_repeat_words > 50 * n_words"


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Text statistics of every document and whether it is good enough to keep."""
    judged = judge_quality(table(spark, sf_dir, "documents"))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        F.expr(UNUSABLE).alias("base_failed"),
        (~F.expr(UNUSABLE) & F.col("good")).alias("kept"), "p_good")


def exact_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For every document, which of the documents with the same text stays."""
    return mark_duplicates(table(spark, sf_dir, "documents")).select(
        "doc_id", "keep_id", "group_size", "kept", F.col("digest").alias("text_sha256"))


# Which hosts and paths may be crawled; the longest fitting rule decides.
URL_RULES = [
    ("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"), ("net", "/fr/", "block"),
]
SHARD_BYTES = 64 * 2**20


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Host, path, fitting rule and verdict of every crawled page."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, action string")
    return judge_urls(table(spark, sf_dir, "pages"), rules)


def secret_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where every document holds credentials, counted per basic kind."""
    found = find_secrets(table(spark, sf_dir, "documents"))
    base = F.filter("spans", lambda s: s["kind_order"] < len(BASE_RULES))
    kinds = F.transform("spans", lambda s: s["kind"])
    counts = [(F.size("spans") - F.size(F.array_remove(kinds, r.kind))).cast("long")
              .alias(f"n_{r.kind}") for r in BASE_RULES]
    return found.select("doc_id", *counts, F.sha2(span_text(base), 256).alias("base_sha256"),
                        span_text(F.col("spans")).alias("spans"))


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The shard of every document when shards hold at most 64 MiB of text."""
    return assign_shards(table(spark, sf_dir, "documents"), SHARD_BYTES)


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's group of near duplicates and whether it stays."""
    return near_duplicates(table(spark, sf_dir, "documents"))


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where every piece of every document lies in the packed training sequences."""
    return pack_documents(table(spark, sf_dir, "documents")).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
        "sequence_id", "offset")


def encoded_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text they decode to."""
    coded = encode_decode(table(spark, sf_dir, "documents"))
    return coded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def id_remainder(by: int) -> Column:
    """A fixed pseudo-random share of documents, by the checksum of their id."""
    return F.crc32(F.col("doc_id").cast("string")) % by


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's quality score; a fifth of the labels is held out."""
    held_out = id_remainder(5) == 0
    labels = table(spark, sf_dir, "labels").where(~held_out)
    scored = score_quality(table(spark, sf_dir, "documents"), labels)
    return scored.select("doc_id", held_out.alias("held_out"), "score",
                         (F.col("score") >= 0.3).cast("int").alias("predicted"))


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's main language; a quarter of the labels is held out."""
    docs, held_out = table(spark, sf_dir, "documents"), id_remainder(4) == 2
    found = identify_languages(docs, docs.where(~held_out))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def document_licenses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which licences every document names or quotes, and where it names the common ones."""
    found = scan_licenses(table(spark, sf_dir, "documents"))
    starts, named = F.col("phrases.start"), F.col("phrases.label")

    def joined(labels: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(labels)), ",")

    return found.select(
        "doc_id", "n_words", F.size("phrases").cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
        joined(named).alias("base_labels"), joined(F.concat(named, F.col("spans.label"))).alias("labels"),
        "score", "spans")


def resampled_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's likeness to the benchmark texts; the best five per cent are ranked."""
    return resample(table(spark, sf_dir, "documents"), table(spark, sf_dir, "benchmark")).select(
        "doc_id", "n_features", "weight", "score", "rank")
