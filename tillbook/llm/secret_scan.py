"""Finding credentials in texts through a trigram index.

Each rule is a regular expression. A text can only match if it holds certain
three-letter substrings, so the texts' postings for those trigrams are
intersected first and the expression runs on the remaining candidates alone.
A rule without mandatory trigrams runs on every text.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.llm.staging import staged
from tillbook.llm.trigrams import required_trigrams
from tillbook.operators.membership import key_bits, with_match


@dataclass(frozen=True)
class SecretRule:
    """A match counts if its ``group`` (0: all of it) has ``min_length`` characters."""

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1


BASE_RULES = (
    SecretRule("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]"""
               r"""\x20*["']?([A-Za-z0-9+/_.=-]+)""", group=2, min_length=6),
    SecretRule("access", r"AKIA[A-Z0-9]+", min_length=20),
    SecretRule("hex", r"[0-9a-f]{24,}"),
)
MORE_RULES = (
    SecretRule("github", r"gh[opsu]_[A-Za-z0-9]{36,}"),
    SecretRule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("jwt", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]+"),
    SecretRule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
)
ALL_RULES = BASE_RULES + MORE_RULES


def rule_spans(text: Column, rule: SecretRule, order: int) -> Column:
    """All matches as structs (start, kind_order, kind, stop), in code points.

    The text between matches (a split by the same expression) and the matches
    themselves alternate, so their lengths add up to the positions.
    """
    pattern = F.lit(rule.pattern)
    found = F.arrays_zip(
        F.split(text, rule.pattern, -1).alias("gap"),
        F.regexp_extract_all(text, pattern, F.lit(0)).alias("hit"),
        F.regexp_extract_all(text, pattern, F.lit(rule.group)).alias("part"))
    span = "struct<start:bigint,kind_order:int,kind:string,stop:bigint>"
    empty = F.array().cast(f"array<{span}>")

    def step(state: Column, x: Column) -> Column:
        start = state["at"] + F.length(x["gap"])
        stop = start + F.coalesce(F.length(x["hit"]), F.lit(0))
        new = F.array(F.struct(start.alias("start"), F.lit(order).alias("kind_order"),
                               F.lit(rule.kind).alias("kind"), stop.alias("stop")).cast(span))
        keep = F.coalesce(F.length(x["part"]) >= rule.min_length, F.lit(False))
        return F.struct(stop.cast("long").alias("at"),
                        F.when(keep, F.concat(state["spans"], new))
                        .otherwise(state["spans"]).alias("spans"))

    start = F.struct(F.lit(0).cast("long").alias("at"), empty.alias("spans"))
    return F.when(text.rlike(rule.pattern), F.aggregate(found, start, step)["spans"]
                  ).otherwise(empty)


def find_secrets(docs: DataFrame, rules: tuple[SecretRule, ...] = ALL_RULES,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: its id, ``text_hash`` and ``spans``.

    ``spans`` is an array of (start, kind_order, kind, stop) sorted by start and
    then by the rules' order; positions count code points and ``stop`` is
    exclusive. Matches of one rule never overlap; those of different rules may.
    A missing text counts as empty. Rows with a missing or repeated id are
    told apart by their text; equal rows get equal spans.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    base = docs.select(F.col(id_col).alias("id"), text.alias("text"),
                       F.xxhash64(text).alias("text_hash"))
    conditions = {k: required_trigrams(r.pattern) for k, r in enumerate(rules)}
    scanned = [k for k, c in conditions.items() if frozenset() in c]
    clauses = [(k, j, gram) for k, c in conditions.items() if k not in scanned
               for j, grams in enumerate(c) for gram in sorted(grams)]
    grams = sorted({gram for _, _, gram in clauses})

    lowered = base.withColumn("lowered", F.lower("text"))
    held = F.array_compact(F.array(*(F.when(F.contains("lowered", F.lit(g)), F.lit(g))
                                     for g in grams))) if grams else F.array().cast("array<string>")
    full = F.concat(*(rule_spans(F.col("text"), rules[k], k) for k in scanned)) if scanned \
        else F.array().cast("array<struct<start:bigint,kind_order:int,kind:string,stop:bigint>>")
    index = staged(lowered.select("id", "text_hash", held.alias("grams"), full.alias("full")),
                   "trigram-index")
    if not clauses:
        return index.select(F.col("id").alias(id_col), "text_hash",
                            F.array_sort("full").alias("spans"))

    spark = docs.sparkSession
    needed = spark.createDataFrame(
        [(g, k, j, len(conditions[k][j])) for k, j, g in clauses],
        "gram string, rule int, clause int, size int")
    postings = index.select("id", "text_hash", F.explode("grams").alias("gram"))
    # Texts without a candidate rule are turned away where they are, not shuffled.
    candidates = staged(postings.join(F.broadcast(needed), "gram")
                  .groupBy("id", "text_hash", "rule", "clause", "size")
                  .agg(F.count_distinct("gram").alias("found")).where("found = size")
                  .groupBy("id", "text_hash").agg(F.collect_set("rule").alias("rules")), "candidates")
    key = F.struct("id", "text_hash")
    likely = with_match(base, key, key_bits(candidates, key), "likely").where("likely")

    spans = F.concat(*(F.when(F.array_contains("rules", k), rule_spans(F.col("text"), r, k))
                       .otherwise(F.array()) for k, r in enumerate(rules) if k not in scanned))
    verified = (likely.alias("a").join(candidates.alias("b"), F.col("a.id").eqNullSafe(F.col("b.id"))
                       & (F.col("a.text_hash") == F.col("b.text_hash")))
                .select("a.id", "a.text_hash", spans.alias("found"))
                .where(F.size("found") > 0).dropDuplicates(["id", "text_hash"]))
    return (index.alias("a").join(verified.alias("b"), F.col("a.id").eqNullSafe(F.col("b.id"))
                                  & (F.col("a.text_hash") == F.col("b.text_hash")), "left")
            .select(F.col("a.id").alias(id_col), "a.text_hash",
                    F.array_sort(F.concat("full", F.coalesce("found", F.array()))).alias("spans")))


def span_text(spans: Column) -> Column:
    """Spans as ``kind:start:stop``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["stop"].cast("string"))), ",")


def redact_secrets(docs: DataFrame, mark: str = "[secret]",
                   rules: tuple[SecretRule, ...] = ALL_RULES,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with every secret replaced by ``mark``; other columns stay.

    Overlapping secrets are replaced together. A missing text stays missing.
    Column names don't matter: rows travel as one struct.
    """
    text_hash = F.xxhash64(F.coalesce(F.col(text_col), F.lit("")))
    found = staged(find_secrets(docs, rules, id_col, text_col).where(F.size("spans") > 0)
                   .select(F.struct(F.col(id_col).alias("id"), "text_hash").alias("key"), "spans")
                   .dropDuplicates(["key"]), "secrets")
    rows = with_match(docs.select(F.struct("*").alias("doc"), F.struct(
        F.col(id_col).alias("id"), text_hash.alias("text_hash")).alias("key")),
        F.col("key"), key_bits(found, F.col("key")), "likely")
    text = F.col("doc").getField(text_col)

    def step(state: Column, s: Column) -> Column:
        fresh = s["start"] >= state["at"]
        gap = F.substring(text, (state["at"] + 1).cast("int"),
                          F.greatest(s["start"] - state["at"], F.lit(0)).cast("int"))
        return F.struct(F.greatest(state["at"], s["stop"]).alias("at"),
                        F.when(fresh, F.concat(state["out"], gap, F.lit(mark)))
                        .otherwise(state["out"]).alias("out"))

    clean = F.aggregate(
        "spans", F.struct(F.lit(0).cast("long").alias("at"), F.lit("").alias("out")), step,
        lambda s: F.concat(s["out"], F.substring(text, (s["at"] + 1).cast("int"),
                                                 F.lit(2**31 - 1))))
    new_text = F.when(F.col("spans").isNull(), text).otherwise(clean)
    changed = rows.where("likely").join(found, "key", "left").select(
        *(new_text.alias(c) if c == text_col else F.col("doc").getField(c).alias(c) for c in docs.columns))
    return changed.unionByName(rows.where("NOT likely").select("doc.*"))
