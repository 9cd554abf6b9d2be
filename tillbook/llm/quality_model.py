"""A document quality classifier: boosted trees over text statistics.

Histogram gradient boosting puts every statistic into a few dozen bins and
finds splits from sums per bin. The fitted trees are flattened into arrays, so
a whole batch of documents walks each tree in a handful of numpy steps.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.llm.staging import staged
from tillbook.llm.textblocks import Block, Hasher, slices

# Labelled documents that the trees are fitted on at most; all are scored.
TRAIN_ROWS = 100_000
BINS, TREES, DEPTH, RATE = 64, 60, 4, 0.15
FEATURES = ["log_words", "word_bytes", "distinct_words", "repeated_triples", "repeated_lines",
            "line_words", "capitals", "digits", "marks", "symbols", "doubled_marks", "stops",
            "commas", "high_bytes", "long_words"]


def _byte_class(characters: bytes | range) -> np.ndarray:
    out = np.zeros(256, np.int64)
    out[list(characters)] = 1
    return out


BYTE_CLASSES = {
    "capitals": _byte_class(range(65, 91)), "digits": _byte_class(range(48, 58)),
    "marks": _byte_class([*range(33, 48), *range(58, 65), *range(91, 97), *range(123, 127)]),
    "symbols": _byte_class(b"#*$%&|<>"), "stops": _byte_class(b".!?"), "commas": _byte_class(b",;:"),
    "high_bytes": _byte_class(range(128, 256)),
}


def _distinct(owner: np.ndarray, value: np.ndarray, n: int) -> np.ndarray:
    """Distinct values per owner."""
    order = np.lexsort((value, owner))
    o, v = owner[order], value[order]
    new = np.ones(len(o), bool)
    new[1:] = (o[1:] != o[:-1]) | (v[1:] != v[:-1])
    return np.bincount(o[new], minlength=n)


def text_features(texts: pa.Array) -> np.ndarray:
    """One row of FEATURES per text; a text without words has zeros."""
    block, n = Block.of(texts), len(texts)
    starts, ends = block.words()
    owner = block.text_of(starts)
    words = np.bincount(owner, minlength=n)
    per_word = np.maximum(words, 1)
    hasher = Hasher(block.data)
    word = hasher(starts, ends)
    size = ends - starts
    used = np.maximum(np.bincount(owner, weights=size, minlength=n), 1)
    triple = owner[:-2] == owner[2:]
    triples = (word[:-2] * np.uint64(3) + word[1:-1] * np.uint64(5) + word[2:] * np.uint64(7))[triple]
    n_triples = np.bincount(owner[:-2][triple], minlength=n)
    breaks = np.flatnonzero(block.data == 10)
    line_start = np.concatenate(([0], breaks[:-1] + 1))
    full = breaks > line_start
    lines = block.text_of(line_start[full])
    n_lines = np.bincount(lines, minlength=n)
    out = {
        "log_words": np.log1p(words), "word_bytes": used / per_word,
        "distinct_words": _distinct(owner, word, n) / per_word,
        "repeated_triples": 1 - _distinct(owner[:-2][triple], triples, n) / np.maximum(n_triples, 1),
        "repeated_lines": 1 - _distinct(lines, hasher(line_start[full], breaks[full]), n)
        / np.maximum(n_lines, 1),
        "line_words": words / np.maximum(n_lines, 1),
        "long_words": np.bincount(owner, weights=size > 20, minlength=n) / per_word,
    }
    marks = BYTE_CLASSES["marks"][block.data]
    doubled = np.append(marks[:-1] & marks[1:], 0)
    for name, hits in [(k, c[block.data]) for k, c in BYTE_CLASSES.items()] + [
            ("doubled_marks", doubled)]:
        out[name] = np.add.reduceat(hits, block.bounds[:-1]) / used
    return np.where(words[:, None] > 0, np.stack([out[f] for f in FEATURES], axis=1), 0.0)


@dataclass
class Trees:
    """Complete trees of one depth: per inner node a feature and a bound, per leaf a value."""

    feature: np.ndarray
    bound: np.ndarray
    value: np.ndarray
    start: float

    def score(self, x: np.ndarray) -> np.ndarray:
        """The probability of label 1 for each row of features."""
        total, rows = np.full(len(x), self.start), np.arange(len(x))
        for feature, bound, value in zip(self.feature, self.bound, self.value):
            node = np.zeros(len(x), np.int64)
            while len(node) and node[0] < len(feature):
                node = 2 * node + 1 + (x[rows, feature[node]] > bound[node])
            total += value[node - len(feature)]
        return 1 / (1 + np.exp(-total))


def fit_trees(x: np.ndarray, y: np.ndarray, trees: int = TREES, depth: int = DEPTH,
              rate: float = RATE, bins: int = BINS) -> Trees:
    """Gradient boosting of the log loss; without both labels, a constant score."""
    share = (y.sum() + 1) / (len(y) + 2)
    start = float(np.log(share / (1 - share)))
    inner, width = 2**depth - 1, x.shape[1]
    none = Trees(np.zeros((0, inner), np.int64), np.zeros((0, inner)), np.zeros((0, inner + 1)), start)
    if len(np.unique(y)) < 2:
        return none
    cuts = np.quantile(x, np.linspace(0, 1, bins + 1)[1:-1], axis=0)
    binned = np.stack([np.searchsorted(cuts[:, f], x[:, f]) for f in range(width)], axis=1)
    total = np.full(len(y), start)
    features, bounds, values = [], [], []
    for _ in range(trees):
        p = 1 / (1 + np.exp(-total))
        slope, bend = y - p, p * (1 - p)
        node = np.zeros(len(y), np.int64)
        feature, bound = np.zeros(inner, np.int64), np.full(inner, np.inf)
        for level in range(depth):
            first, n = 2**level - 1, 2**level
            best = np.full(n, 1e-6)
            for f in range(width):
                cell = (node - first) * bins + binned[:, f]
                g, h = (np.bincount(cell, weights=w, minlength=n * bins).reshape(n, bins)
                        .cumsum(axis=1) for w in (slope, bend))
                gain = (g**2 / (h + 1) + (g[:, -1:] - g)**2 / (h[:, -1:] - h + 1)
                        - g[:, -1:]**2 / (h[:, -1:] + 1))[:, :-1]
                at = gain.argmax(axis=1)
                top = gain[np.arange(n), at]
                better = np.flatnonzero(top > best)
                best[better] = top[better]
                feature[first + better], bound[first + better] = f, cuts[at[better], f]
            node = 2 * node + 1 + (x[np.arange(len(y)), feature[node]] > bound[node])
        leaf = node - inner
        value = rate * np.bincount(leaf, slope, inner + 1) / (np.bincount(leaf, bend, inner + 1) + 1)
        total += value[leaf]
        features.append(feature), bounds.append(bound), values.append(value)
    return Trees(np.array(features), np.array(bounds), np.array(values), start)


def score_quality(docs: DataFrame, labelled: DataFrame, id_col: str = "doc_id",
                  text_col: str = "text", train_rows: int = TRAIN_ROWS) -> DataFrame:
    """Every row's id and ``score``, the probability that its label is 1.

    ``labelled`` has the id and ``quality`` (0 or 1) of the documents to learn
    from; at most ``train_rows`` of them, those with the smallest id hashes,
    are used. Only the text's statistics enter a score. Missing and empty texts
    are scored like any other, as texts without words.
    """
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                x = text_features(part.column("text")).astype(np.float32)
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), pa.FixedSizeListArray.from_arrays(
                        x.reshape(-1), len(FEATURES)).cast(pa.list_(pa.float32()))],
                    names=["id", "features"])

    kind = dict(docs.dtypes)[id_col]
    features = staged(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
                      .mapInArrow(measure, f"id {kind}, features array<float>"), "text-features")
    known = labelled.select(F.col(id_col).alias("id"), "quality").where("quality IS NOT NULL")
    # Ids are cut off at the hash below which a few more than ``train_rows`` lie, so
    # all tasks together send no more than that to the driver.
    share = min(1.0, (1.05 * train_rows + 100) / max(known.count(), 1))
    chosen = (features.join(known.where(F.xxhash64("id") <= int(share * (2**64 - 2**12)) - 2**63), "id")
              .orderBy(F.xxhash64("id"), "id", "quality", "features")
              .limit(train_rows).select("features", "quality").toPandas())
    x = np.array(chosen["features"].tolist(), np.float32).reshape(-1, len(FEATURES))
    trees = fit_trees(x.astype(float), chosen["quality"].to_numpy(float))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.column("features").flatten().to_numpy().reshape(-1, len(FEATURES))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(trees.score(rows.astype(float)))],
                names=["id", "score"])

    return features.mapInArrow(score, f"id {kind}, score double").withColumnRenamed("id", id_col)
