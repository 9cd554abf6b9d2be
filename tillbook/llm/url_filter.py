"""Judging URLs against a rule list with a Bloom filter cascade.

A Bloom filter of the listed keys also lets some unlisted keys through. All
keys that the corpus can ask for are known, so those false positives are known
too: a second filter encodes them, a third the listed keys that the second
wrongly catches, and so on until none is left. Over the corpus the cascade
answers exactly, in a few bytes per rule and without a join.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.llm.staging import staged

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
URL_PARTS = r"(?s)\A.*?://([^/?#]*)([^?#]*)"
ACTIONS = ("allow", "block")


@dataclass(frozen=True)
class Level:
    """One Bloom filter: its bits as 64-bit words, and how keys are hashed."""

    words: tuple[int, ...]
    n_bits: int
    n_hashes: int
    seed: int

    def holds(self, key: Column) -> Column:
        # One text literal, folded to an array once when the query is planned.
        bits = F.split(F.lit(",".join(map(str, self.words))), ",").cast("array<bigint>")
        return reduce(lambda a, b: a & b, (
            F.expr("1L").bitwiseAND(F.call_function(
                "shiftright", F.get(bits, F.shiftright(at, 6).cast("int")),
                at.bitwiseAND(63).cast("int"))) == 1
            for at in bit_positions(key, self.n_bits, self.n_hashes, self.seed)))


def bit_positions(key: Column, n_bits: int, n_hashes: int, seed: int) -> list[Column]:
    """The bits that ``key`` sets, by double hashing."""
    first = F.shiftrightunsigned(F.xxhash64(F.lit(seed), key), 2)
    step = F.shiftrightunsigned(F.xxhash64(key, F.lit(seed)), 8)
    return [F.pmod(first + F.lit(j) * step, F.lit(n_bits).cast("long")) for j in range(n_hashes)]


def bloom_level(keys: DataFrame, count: int, error: float, seed: int) -> Level:
    """A Bloom filter of column ``key``; only its words reach the driver."""
    n_hashes = max(1, round(math.log2(1 / error)))
    n_bits = max(64, math.ceil(count * n_hashes / math.log(2)))
    at = F.explode(F.array(*bit_positions(F.col("key"), n_bits, n_hashes, seed)))
    words = (keys.select(at.alias("at"))
             .groupBy(F.shiftright("at", 6).alias("word"))
             .agg(F.bit_or(F.call_function("shiftleft", F.expr("1L"),
                                           F.col("at").bitwiseAND(63).cast("int"))).alias("bits")))
    filled = {r.word: r.bits for r in words.collect()}
    return Level(tuple(filled.get(k, 0) for k in range(-(-n_bits // 64))), n_bits, n_hashes, seed)


class Cascade:
    """Alternating Bloom filters that know every key of a given universe."""

    def __init__(self, levels: list[Level]):
        self.levels = levels

    def holds(self, key: Column) -> Column:
        """Whether ``key``, a key of the universe, is listed."""
        out = F.lit(False)
        for level in reversed(self.levels):
            out = level.holds(key) & ~out
        return out

    @classmethod
    def build(cls, listed: DataFrame, universe: DataFrame, universe_size: int) -> Cascade:
        """Encode column ``key`` of ``listed`` exactly for all keys of ``universe``.

        The first filter's error rate leaves about as many false positives as
        there are listed keys, so all later levels are small.
        """
        listed = listed.select("key").distinct()
        count = listed.count()
        levels: list[Level] = []
        if count == 0:
            return cls(levels)
        error = min(0.25, count / max(1, universe_size))
        inside, outside = listed, None
        while count:
            level = bloom_level(inside, count, error, seed=len(levels) + 1)
            levels.append(level)
            if outside is None:
                caught = (universe.where(level.holds(F.col("key"))).distinct()
                          .join(listed, "key", "left_anti"))
            else:
                caught = outside.where(level.holds(F.col("key")))
            inside, outside = staged(caught, "cascade-level"), inside
            count, error = inside.count(), 0.25
        return cls(levels)


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty without ``://``."""
    host, path = (F.coalesce(F.regexp_extract(url, URL_PARTS, k), F.lit("")) for k in (1, 2))
    return F.translate(host, UPPER, LOWER), path


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow",
               id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """Every page's host, path, longest fitting rule and verdict.

    ``rules`` has the columns host, path and action (allow or block). A rule
    fits its host and all subdomains if the URL's path starts with the rule's
    path; the longest host and path together win, and block wins over allow
    for the same rule. Where none fits, ``rule`` is null and the verdict is
    ``default``. Missing and malformed URLs have an empty host and path.

    A page asks for one key per action and per combination of label count and
    path length among the rules, and the cascade answers for all of them.
    """
    host, path = url_parts(F.col(url_col))
    parsed = pages.select(F.col(id_col).alias("page"), host.alias("host"), path.alias("path"))
    listed = rules.select(
        F.concat_ws(" ", "action", F.concat("host", "path")).alias("key"),
        F.size(F.split("host", r"\.")).alias("labels"), F.length("path").alias("length"))
    shapes = [(r.labels, r.length) for r in listed.select("labels", "length").distinct().collect()]

    def address(labels: int, length: int) -> Column:
        return F.concat(F.substring_index("host", ".", -labels), F.substring("path", 1, length))

    if not shapes:
        shapes = [(1, 1)]
    asked = parsed.withColumn("asked", F.array(*(
        F.struct(F.length(address(*s)).alias("size"), F.lit(a).alias("action"),
                 address(*s).alias("rule")) for s in sorted(shapes) for a in ACTIONS)))

    def key(x: Column) -> Column:
        return F.concat_ws(" ", x["action"], x["rule"])

    universe = asked.select(F.explode(F.transform("asked", key)).alias("key"))
    cascade = Cascade.build(listed, universe, pages.count() * len(shapes) * len(ACTIONS))
    best = F.array_max(F.filter("asked", lambda x: cascade.holds(key(x))))
    judged = asked.withColumn("best", best)
    return judged.select(F.col("page").alias(id_col), "host", "path",
                         F.col("best.rule").alias("rule"),
                         F.coalesce("best.action", F.lit(default)).alias("verdict"))
