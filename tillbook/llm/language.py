"""Language identification word by word, for texts that switch languages.

A linear-chain conditional random field scores each word by its spelling
(the word itself, its beginning and end, and all three-byte strings in it) and
each step from one word's language to the next. Forward-backward gives every
word's language probabilities; a text's language is the one with most words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.llm.textblocks import TO_LOWER, Block, Hasher, mix, slices

UNKNOWN = "und"
# Labelled documents that the weights are learned from at most.
TRAIN_DOCS = 3000
TABLE_BITS = 18
# Made-up training sequences: this many words, in stretches of one language.
SEQUENCES, SEQUENCE_WORDS, STRETCH = 2000, 64, 16
EPOCHS, RATE, BATCH = 4, 0.3, 100
# Longer texts are worked on in blocks of this many words, all at once.
BLOCK_WORDS = 2048


def spelling_features(data: np.ndarray, starts: np.ndarray,
                      ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows of the weight table for every word, and which word each belongs to."""
    hasher, n = Hasher(data), len(starts)
    found = [hasher(starts, ends)]
    for size in (1, 2, 3):
        found.append(mix(hasher(starts, np.minimum(starts + size, ends)) + np.uint64(size)))
        found.append(mix(hasher(np.maximum(ends - size, starts), ends) + np.uint64(10 + size)))
    owner = [np.tile(np.arange(n), len(found))]
    counts = np.maximum(ends - starts - 2, 0)
    word = np.repeat(np.arange(n), counts)
    at = starts[word] + np.arange(len(word)) - np.repeat(np.cumsum(counts) - counts, counts)
    found.append(mix(hasher(at, at + 3) + np.uint64(20)))
    owner.append(word)
    return ((np.concatenate(found) >> np.uint64(64 - TABLE_BITS)).astype(np.int64),
            np.concatenate(owner))


def marginals(emission: np.ndarray, lengths: np.ndarray, steps: np.ndarray,
              pairs: np.ndarray | None = None,
              around: tuple[np.ndarray, np.ndarray] | None = None) -> np.ndarray:
    """Label probabilities of every word, by forward-backward over all sequences.

    If given, ``pairs`` receives the expected number of steps between labels, and
    ``around`` holds what the words before and after each sequence say about its
    first and last label.

    ``emission`` holds the words of all sequences one after another. Step t
    handles the t-th word of every sequence that is long enough at once.
    """
    local = np.exp(emission - emission.max(axis=1, keepdims=True, initial=-np.inf))
    order = np.argsort(-lengths, kind="stable")
    start, size = (np.cumsum(lengths) - lengths)[order], lengths[order]
    longest = int(size[0]) if len(size) else 0
    active = np.searchsorted(-size, -np.arange(longest), side="left")
    change = np.exp(steps)
    before, after = (x[order] for x in around or (np.ones((len(lengths), local.shape[1])),) * 2)
    forward = np.empty_like(local)
    for t in range(longest):
        at = start[:active[t]] + t
        state = (before[:active[t]] if t == 0 else state[:active[t]] @ change) * local[at]
        state /= state.sum(axis=1, keepdims=True)
        forward[at] = state
    back = np.ones((0, local.shape[1]))
    for t in range(longest - 1, -1, -1):
        at = start[:active[t]] + t
        back = np.concatenate((back, after[len(back):active[t]]))
        seen = back * local[at]
        if pairs is not None and t:
            previous = forward[start[:active[t]] + t - 1]
            joint = previous[:, :, None] * change * seen[:, None, :]
            pairs += (joint / joint.sum(axis=(1, 2), keepdims=True)).sum(axis=0)
        forward[at] *= back
        back = seen @ change.T
        back /= back.sum(axis=1, keepdims=True)
    return forward / np.maximum(forward.sum(axis=1, keepdims=True), 1e-300)


def block_marginals(emission: np.ndarray, lengths: np.ndarray, steps: np.ndarray,
                    size: int = BLOCK_WORDS) -> np.ndarray:
    """The same as :func:`marginals`, with as many steps for a very long text as for ``size`` words.

    A block's words together act on the labels around it like one matrix. All
    blocks' matrices are multiplied up side by side; a pass over them tells each
    block what lies before and after it.
    """
    blocks = -(-lengths // size)
    if not len(lengths) or blocks.max() <= 1:
        return marginals(emission, lengths, steps)
    text = np.repeat(np.arange(len(lengths)), blocks)
    nth = np.arange(len(text)) - np.repeat(np.cumsum(blocks) - blocks, blocks)
    parts = np.minimum(lengths[text] - nth * size, size)
    start = np.cumsum(parts) - parts
    joined = np.flatnonzero(blocks[text] > 1)
    change, k = np.exp(steps), emission.shape[1]
    product = np.zeros((len(text), k, k))
    for t in range(size):
        here = joined[parts[joined] > t]
        word = emission[start[here] + t]
        word = np.exp(word - word.max(axis=1, keepdims=True))
        found = (np.eye(k) if t == 0 else product[here] @ change) * word[:, None, :]
        product[here] = found / found.sum(axis=(1, 2), keepdims=True)
    before, after = np.ones((len(text), k)), np.ones((len(text), k))
    for b in joined[nth[joined] > 0]:
        before[b] = before[b - 1] @ product[b - 1] @ change
        before[b] /= before[b].sum()
    for b in joined[nth[joined] > 0][::-1]:
        after[b - 1] = change @ product[b] @ after[b]
        after[b - 1] /= after[b - 1].sum()
    return marginals(emission, parts, steps, around=(before, after))


@dataclass
class LanguageModel:
    labels: list[str]
    weights: np.ndarray
    steps: np.ndarray

    def emissions(self, rows: np.ndarray, owner: np.ndarray, n: int) -> np.ndarray:
        return np.stack([np.bincount(owner, self.weights[rows, k], n)
                         for k in range(len(self.labels))], axis=1).astype(float)

    def shares(self, texts: pa.Array) -> np.ndarray:
        """The expected share of each text's words in each language."""
        block = Block.of(texts)
        data = TO_LOWER[block.data]
        starts, ends = block.words()
        lengths = np.bincount(block.text_of(starts), minlength=len(texts))
        # Every distinct word is scored once.
        _, first, which = np.unique(Hasher(data)(starts, ends), return_index=True, return_inverse=True)
        rows, owner = spelling_features(data, starts[first], ends[first])
        found = block_marginals(self.emissions(rows, owner, len(first))[which], lengths, self.steps)
        sums = np.concatenate((np.zeros((1, len(self.labels))), found.cumsum(axis=0)))
        stops = np.cumsum(lengths)
        return (sums[stops] - sums[stops - lengths]) / np.maximum(lengths, 1)[:, None]


def fit_language_model(texts: list[str], langs: list[str], seed: int = 7) -> LanguageModel:
    """Learn from texts of one language each, spliced so that languages switch."""
    labels = sorted(set(langs))
    model = LanguageModel(labels, np.zeros((2**TABLE_BITS, len(labels))),
                          np.zeros((len(labels), len(labels))))
    block = Block.of(pa.array(texts, pa.string()))
    starts, ends = block.words()
    if len(labels) < 2 or not len(starts):
        return model
    rng = np.random.default_rng(seed)
    label = np.array([labels.index(x) for x in langs])[block.text_of(starts)]
    by_label = [p for p in (np.flatnonzero(label == k) for k in range(len(labels))) if len(p)]
    stretches = SEQUENCES * SEQUENCE_WORDS // STRETCH
    # A language goes on for two stretches on average.
    pick = [by_label[rng.integers(len(by_label))]]
    for _ in range(stretches - 1):
        pick.append(pick[-1] if rng.random() < 0.5 else by_label[rng.integers(len(by_label))])
    word = np.concatenate([p[(rng.integers(len(p)) + np.arange(STRETCH)) % len(p)] for p in pick])
    rows, owner = spelling_features(TO_LOWER[block.data], starts[word], ends[word])
    order = np.argsort(owner, kind="stable")
    rows, owner = rows[order], owner[order]
    truth = np.eye(len(labels))[label[word]]
    lengths = np.full(BATCH, SEQUENCE_WORDS)
    size = BATCH * SEQUENCE_WORDS
    power, step_power = np.full_like(model.weights, 1e-6), np.full_like(model.steps, 1e-6)
    for _ in range(EPOCHS):
        for a in range(0, len(word), size):
            cut = slice(*np.searchsorted(owner, (a, a + size)))
            batch_rows, batch_owner = rows[cut], owner[cut] - a
            right = truth[a:a + size]
            pairs = np.zeros_like(model.steps)
            found = marginals(model.emissions(batch_rows, batch_owner, size), lengths,
                              model.steps, pairs)
            error = right - found
            used, where = np.unique(batch_rows, return_inverse=True)
            slope = np.stack([np.bincount(where, error[batch_owner, k], len(used))
                              for k in range(len(labels))], axis=1)
            power[used] += slope**2
            model.weights[used] += RATE * slope / np.sqrt(power[used])
            inner = np.arange(size) % SEQUENCE_WORDS != 0
            before = np.flatnonzero(inner) - 1
            slope = right[before].T @ right[before + 1] - pairs
            step_power += slope**2
            model.steps += 0.1 * RATE * slope / np.sqrt(step_power)
    return model


def identify_languages(docs: DataFrame, labelled: DataFrame, id_col: str = "doc_id",
                       text_col: str = "text", train_docs: int = TRAIN_DOCS) -> DataFrame:
    """Every row's id, ``lang_pred`` and ``score`` (that language's share of words).

    ``labelled`` has the id, text and ``lang`` of the documents to learn from;
    at most ``train_docs`` of them, those with the smallest id hashes, are
    used. A missing text, a text without letters, and every text when there is
    nothing to learn from, is ``und`` with score 0.
    """
    known = labelled.where(F.col("lang").isNotNull() & F.col(text_col).isNotNull()
                           & F.col(id_col).isNotNull())
    chosen = known.select(id_col).orderBy(F.xxhash64(id_col), id_col).limit(train_docs)
    sample = (known.join(F.broadcast(chosen.distinct()), id_col, "left_semi")
              .select(id_col, text_col, "lang").orderBy(id_col, text_col).limit(train_docs).collect())
    model = fit_language_model([r[text_col] for r in sample], [r["lang"] for r in sample])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                column = part.column("text")
                spoken = np.array([bool(t) and any(map(str.isalpha, t)) and bool(model.labels)
                                   for t in column.to_pylist()], bool)
                share = model.shares(column) if model.labels else np.zeros((len(column), 1))
                best = share.argmax(axis=1)
                names = [model.labels[k] if s else UNKNOWN for k, s in zip(best, spoken)]
                score = np.where(spoken, np.clip(share.max(axis=1), 0, 1), 0.0)
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), pa.array(names, pa.string()), pa.array(score)],
                    names=["id", "lang_pred", "score"])

    kind = dict(docs.dtypes)[id_col]
    return (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
            .mapInArrow(run, f"id {kind}, lang_pred string, score double")
            .withColumnRenamed("id", id_col))
