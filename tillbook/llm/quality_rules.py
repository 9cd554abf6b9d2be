"""Document quality by weak supervision.

Simple rules on text statistics each vote for good quality, for bad quality,
or abstain. No single rule decides: expectation-maximisation over the votes of
all documents estimates how often each rule is right, and a document is judged
by its posterior probability of being good.

Everything runs as built-in DataFrame functions. Only the table of vote
patterns (at most three to the number of rules, whatever the corpus size)
reaches the driver, where the estimation is a few sums per pattern.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.llm.staging import staged

BLANK_RUN = r"[\x20\x09-\x0D]+"
SYMBOLS = "[#*$%&|<>]"
# Stray ASCII marks: two or more in a row ("!!", "&&&"), or one standing alone (" | ").
STRAY_MARKS = r"[!-/:-@\[-`{-~]{2,}|\x20[!-/:-@\[-`{-~]\x20"


def text_statistics(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Count words, symbols, repeated lines and repeated phrases of every text.

    Words are runs of characters other than blank, tab and line breaks. A
    missing text counts as empty and gives zeros. ``n_repeat_words`` counts the
    words covered by three-word windows that occur at least twice in the text.

    Windows are compared by sorting their hashes within the row, each with its
    position in the low bits, so a text of n words costs n log n; windows with
    equal hashes are compared word by word. ``text_hash`` (the text's xxhash64)
    tells rows with a missing or repeated id apart.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    base = docs.select(F.col(id_col).alias("id"), text.alias("text"),
                       F.xxhash64(text).alias("text_hash"))
    lines = F.filter(F.split("text", "\n", -1), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    split = base.select(
        "id", "text_hash",
        F.array_remove(F.split("text", BLANK_RUN, -1), "").alias("words"),
        F.regexp_count("text", F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        F.regexp_count("text", F.lit("[A-Z]")).cast("long").alias("n_capitals"),
        F.regexp_count("text", F.lit(STRAY_MARKS)).cast("long").alias("n_stray_marks"),
        lines.alias("lines"))
    hashed = split.select(
        "id", "text_hash", "words", "n_symbols", "n_capitals", "n_stray_marks",
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.expr("""CASE WHEN size(words) < 4 THEN cast(array() AS array<bigint>)
                  ELSE transform(sequence(0, size(words) - 3),
                       i -> xxhash64(get(words, i), get(words, i + 1), get(words, i + 2))) END
               """).alias("windows"),
        F.expr("length(bin(size(words)))").alias("bits"))
    ordered = hashed.withColumn("ordered", F.expr("""
        CASE WHEN size(array_distinct(windows)) = size(windows) THEN cast(array() AS array<bigint>)
        ELSE sort_array(transform(windows, (h, i) -> shiftleft(h, bits) | i)) END"""))
    at = "cast({v} & (shiftleft(1L, bits) - 1) AS int)"
    same = """(shiftright(v ^ {o}, bits) = 0
               AND slice(words, {a} + 1, 3) = slice(words, {b} + 1, 3))"""
    before, after = "get(ordered, k - 1)", "get(ordered, k + 1)"
    repeated = ordered.withColumn("starts", F.expr(f"""
        sort_array(transform(filter(ordered, (v, k) ->
            coalesce({same.format(o=before, a=at.format(v='v'), b=at.format(v=before))}, false)
            OR coalesce({same.format(o=after, a=at.format(v='v'), b=at.format(v=after))}, false)),
            v -> {at.format(v='v')}))"""))
    covered = F.expr("""aggregate(
        transform(starts, (p, k) -> least(3, coalesce(get(starts, k + 1) - p, 3))),
        0L, (total, x) -> total + x)""")
    return repeated.select(
        F.col("id").alias(id_col),
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        "n_symbols", "n_dup_lines", covered.alias("n_repeat_words"), "n_lines", "n_capitals",
        "n_stray_marks", "text_hash")


@dataclass(frozen=True)
class Rule:
    """Votes for good quality where ``good`` holds, for bad where ``bad`` does."""

    name: str
    good: str
    bad: str

    def vote(self) -> Column:
        return F.expr(f"CASE WHEN {self.bad} THEN -1 WHEN {self.good} THEN 1 ELSE 0 END")


RULES = (
    Rule("length", "n_words >= 80", "n_words < 20"),
    Rule("word_length", "word_chars BETWEEN 3 * n_words AND 12 * n_words",
         "word_chars < 2 * n_words OR word_chars > 25 * n_words"),
    Rule("symbols", "100 * n_symbols <= word_chars", "100 * n_symbols > 8 * word_chars"),
    Rule("repeated_lines", "n_lines > 1 AND n_dup_lines = 0", "10 * n_dup_lines > 3 * n_lines"),
    Rule("repeated_phrases", "10 * n_repeat_words <= n_words", "10 * n_repeat_words > 3 * n_words"),
    Rule("stray_marks", "50 * n_stray_marks <= n_words", "10 * n_stray_marks > 2 * n_words"),
    Rule("capitals", "10 * n_capitals <= word_chars", "10 * n_capitals > 5 * word_chars"),
)


@dataclass(frozen=True)
class VoteModel:
    """Share of good documents, and each rule's chance of each vote by class."""

    prior: float
    rates: tuple[dict[int, tuple[float, float]], ...]

    def log_odds(self, rule: int, vote: int) -> float:
        good, bad = self.rates[rule][vote]
        return math.log(good / bad)


def fit_votes(patterns: list[tuple[tuple[int, ...], int]], n_rules: int,
              rounds: int = 50, weight: float = 20.0) -> VoteModel:
    """Expectation-maximisation over vote patterns and their counts.

    Bad documents differ in what is wrong with them, so the starting belief is
    that a bad document fails any one rule about three times in ten and a good
    one almost never. It keeps the weight of ``weight`` documents throughout,
    so an empty or one-sided corpus still gives a usable model.
    """
    start = {1: (0.89, 0.6), 0: (0.1, 0.1), -1: (0.01, 0.3)}
    model = VoteModel(0.8, tuple(dict(start) for _ in range(n_rules)))
    for _ in range(rounds):
        good_total, bad_total = 0.8 * weight, 0.2 * weight
        sums = [{v: [g * weight, b * weight] for v, (g, b) in start.items()}
                for _ in range(n_rules)]
        for votes, count in patterns:
            p = posterior(model, votes)
            good_total += count * p
            bad_total += count * (1 - p)
            for k, v in enumerate(votes):
                sums[k][v][0] += count * p
                sums[k][v][1] += count * (1 - p)
        rates = []
        for s in sums:
            good, bad = sum(x[0] for x in s.values()), sum(x[1] for x in s.values())
            rates.append({v: (g / good, b / bad) for v, (g, b) in s.items()})
        model = VoteModel(good_total / (good_total + bad_total), tuple(rates))
    return model


def posterior(model: VoteModel, votes: tuple[int, ...]) -> float:
    odds = math.log(model.prior / (1 - model.prior))
    odds += sum(model.log_odds(k, v) for k, v in enumerate(votes))
    return 1 / (1 + math.exp(-max(-500.0, min(500.0, odds))))


def judge_quality(docs: DataFrame, rules: tuple[Rule, ...] = RULES, threshold: float = 0.5,
                  id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Statistics, rule votes and the posterior probability of good quality.

    Returns one row per row of ``docs`` with its id, the statistics, ``votes``
    (one of -1, 0, 1 per rule), ``p_good`` and ``good`` (``p_good`` at or above
    the threshold). Texts are read once: the statistics are staged, then the
    votes are counted and judged from them. Other columns are not read, so
    their names and values don't matter; repeated rows are judged alike.
    """
    stats = staged(text_statistics(docs, id_col, text_col), "text-statistics")
    voted = stats.withColumn("votes", F.array(*(r.vote() for r in rules)))
    patterns = [(tuple(r.votes), r["count"]) for r in voted.groupBy("votes").count().collect()]
    model = fit_votes(patterns, len(rules))
    odds = F.lit(math.log(model.prior / (1 - model.prior)))
    for k in range(len(rules)):
        vote = F.get("votes", F.lit(k))
        odds = odds + (F.when(vote == 1, model.log_odds(k, 1))
                       .when(vote == -1, model.log_odds(k, -1))
                       .otherwise(model.log_odds(k, 0)))
    p_good = 1 / (1 + F.exp(-odds))
    return voted.withColumn("p_good", p_good).withColumn("good", F.col("p_good") >= threshold)
