"""Drawing the documents of a corpus that look most like a target collection.

Every run of one to three words falls into one of a fixed number of buckets.
Where the target uses a bucket more than the corpus does, its words speak for a
document. The documents' log weights plus random noise of the right shape, ranked,
are a draw without replacement in proportion to the weights.

Texts are read twice: once for the bucket counts, which are all that the tasks
report (at most one row per bucket and task), and once for the weights.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.llm.ranking import with_places
from tillbook.llm.staging import staged
from tillbook.llm.textblocks import slices
from tillbook.llm.words import word_pieces

BUCKETS, LONGEST_RUN = 10_000, 3


def run_buckets(text: bytes | None, buckets: int = BUCKETS,
                longest: int = LONGEST_RUN) -> Iterator[tuple[int, np.ndarray]]:
    """Number of words, and the buckets of all runs of up to ``longest`` words, piece by piece.

    A run's checksum continues that of the run without its last word, so each
    word is read once per length of run.
    """
    before: list[list[int]] = [[] for _ in range(longest - 1)]
    for words in word_pieces(text):
        sums = list(map(crc32, words))
        found, spaced = [sums], [b" " + w for w in words]
        for k in range(longest - 1):
            seeds = before[k] + sums
            before[k] = seeds[-1:]
            sums = list(map(crc32, spaced[len(spaced) + 1 - len(seeds):], seeds))
            found.append(sums)
        yield len(words), np.concatenate([np.array(s, np.int64) for s in found]) % buckets


def bucket_counts(texts: DataFrame, text_col: str = "text", buckets: int = BUCKETS) -> np.ndarray:
    """How many runs of all texts fall into each bucket."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter[int] = Counter()
        for batch in batches:
            for part in slices(batch, "text"):
                for text in part.column("text").cast(pa.large_binary()).to_pylist():
                    for _, places in run_buckets(text, buckets):
                        found.update(places.tolist())
        yield pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.int64()),
                                          pa.array(found.values(), pa.int64())], names=["bucket", "n"])

    out = np.zeros(buckets, np.int64)
    for bucket, n in (texts.select(F.col(text_col).alias("text")).mapInArrow(count, "bucket long, n long")
                      .groupBy("bucket").agg(F.sum("n")).collect()):
        out[bucket] = n
    return out


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's share in target and corpus, rounded down."""
    size, all_corpus, all_target = len(corpus), float(corpus.sum()), float(target.sum())
    return np.array([math.floor(1000 * math.log(
        (t + 1) * (all_corpus + size) / ((s + 1) * (all_target + size))))
        for s, t in zip(map(float, corpus), map(float, target))], np.int64)


def noise(id_col: Column, seed: int) -> Column:
    """A fixed Gumbel-distributed number per id, in thousandths, rounded down."""
    digits = F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), id_col.cast("string")), 256), 1, 8)
    share = (F.conv(digits, 16, 10).cast("double") + 0.5) / 4294967296
    return F.floor(-1000 * F.log(-F.log(share)))


def resample(docs: DataFrame, target: DataFrame, percent: int = 5, min_words: int = 20, seed: int = 42,
             id_col: str = "doc_id", text_col: str = "text", buckets: int = BUCKETS) -> DataFrame:
    """Every row's id, ``n_words``, ``n_features``, ``weight``, ``score`` and ``rank``.

    Of the rows with an id and at least ``min_words`` words, ``percent`` per cent
    (rounded down) with the highest scores are drawn and ranked from 1; ties go
    to the smaller id. All others have no rank. ``target`` needs the text column
    only. Missing and empty texts have weight 0; a row without an id has no
    score. Repeated rows are drawn on their own, with the same score.
    """
    gains = bucket_gains(bucket_counts(docs, text_col, buckets), bucket_counts(target, text_col, buckets))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                sums = np.zeros((3, len(part)), np.int64)
                for k, text in enumerate(part.column("text").cast(pa.large_binary()).to_pylist()):
                    for n_words, places in run_buckets(text, buckets):
                        sums[:, k] += n_words, len(places), gains[places].sum()
                yield pa.RecordBatch.from_arrays([part.column("id"), *map(pa.array, sums)],
                                                 names=["id", "n_words", "n_features", "weight"])

    kind = dict(docs.dtypes)[id_col]
    weighed = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(
        weigh, f"id {kind}, n_words long, n_features long, weight long")
    scored = staged(weighed.withColumn("score", F.col("weight") + noise(F.col("id"), seed)), "weights")
    eligible = F.col("id").isNotNull() & (F.col("n_words") >= min_words)
    ranked = with_places(scored.where(eligible), [], [F.desc("score"), F.asc("id")], "ranges")
    drawn = F.col("place") < F.floor(F.col("n") * percent / 100)
    columns = [F.col("id").alias(id_col), "n_words", "n_features", "weight", "score"]
    return ranked.select(*columns, F.when(drawn, F.col("place") + 1).alias("rank")).unionByName(
        scored.where(~eligible).select(*columns, F.lit(None).cast("long").alias("rank")))
