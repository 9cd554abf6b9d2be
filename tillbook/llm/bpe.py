"""Byte-pair encoding by speculation and verification, and decoding.

Byte-pair encoding merges the pair of highest priority again and again, which
is slow. Most words are encoded the same by taking the longest vocabulary
entry from left to right. Such a guess is right exactly when every pair of
neighbouring tokens is compatible, that is, when merging would never have
joined letters across their border. All pairs of a block are tested at once;
only words with an incompatible pair are merged step by step.
"""

from __future__ import annotations

import json
import os
import unicodedata
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillbook.llm.packing import byte_letters
from tillbook.llm.textblocks import kept_in_worker, slices

TOKENIZER_FILE = "word_bpe_49k.json"
NEVER = np.int64(2**31)
# Blank-separated pieces of text that a worker remembers.
CACHE_PIECES = 500_000


class MergeTable:
    """The vocabulary as arrays: how each token was merged, and every pair's rank."""

    def __init__(self, vocab: dict[str, int], merges: list, word_end: str):
        self.vocab, self.word_end = vocab, word_end
        self.size = max(vocab.values()) + 1
        # Lengths of the tokens that start with the same three letters, longest first.
        lengths: dict[str, set[int]] = {}
        for token in vocab:
            if not token.endswith(word_end):
                lengths.setdefault(token[:3], set()).add(len(token))
        self.lengths = {start: sorted(found, reverse=True) for start, found in lengths.items()}
        self.longest_end = max((len(t) - len(word_end) for t in vocab if t.endswith(word_end)),
                               default=0)
        pairs = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in merges]
        left, right, merged = (np.array([vocab[t] for t in column], np.int64) for column in (
            [a for a, _ in pairs], [b for _, b in pairs], [a + b for a, b in pairs]))
        keys = left * self.size + right
        self.rank_order = np.argsort(keys)
        self.keys = np.append(keys[self.rank_order], np.iinfo(np.int64).max)
        self.merged = merged
        self.born = np.full(self.size, -1)
        self.left, self.right = np.zeros(self.size, np.int64), np.zeros(self.size, np.int64)
        self.born[merged], self.left[merged], self.right[merged] = np.arange(len(pairs)), left, right
        # A token is reachable if merging its own letters ends in that token.
        reachable = np.ones(self.size, bool)
        clean = self.compatible(left, right, np.arange(len(pairs)))
        for a, b, t, ok in zip(left.tolist(), right.tolist(), merged.tolist(), clean.tolist()):
            reachable[t] = ok and reachable[a] and reachable[b]
        if len(set(merged.tolist())) < len(merged):
            reachable[:] = False  # Tokens with two origins: every word is merged exactly.
        self.reachable = reachable

    def rank(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """The priority of merging each pair (lowest first), or NEVER."""
        key = a * self.size + b
        at = np.searchsorted(self.keys, key)
        found = self.keys[at] == key
        return np.where(found, self.rank_order[np.where(found, at, 0)], NEVER)

    def compatible(self, a: np.ndarray, b: np.ndarray, limit: np.ndarray | None = None) -> np.ndarray:
        """Whether merging would leave the border between tokens a and b alone.

        Goes back in time from the finished tokens: the one merged last is
        taken apart, and at each moment the two parts at the border must not
        have a merge that comes before the ones that used them up. Of equal
        merges the left one comes first.
        """
        x, y = a.copy(), b.copy()
        x_used = np.full(len(a), NEVER) if limit is None else limit.copy()
        y_used = x_used.copy()
        good = np.ones(len(a), bool)
        left = np.arange(len(a))
        while len(left):
            p, q = x[left], y[left]
            across = self.rank(p, q)
            bad = (across < x_used[left]) & (across <= y_used[left])
            good[left[bad]] = False
            born_x, born_y = self.born[p], self.born[q]
            left_last = born_x > born_y
            u, v = left[left_last], left[~left_last & (born_y >= 0)]
            x_used[u], x[u] = self.born[x[u]], self.right[x[u]]
            y_used[v], y[v] = self.born[y[v]], self.left[y[v]]
            left = left[~bad & ((born_x >= 0) | (born_y >= 0))]
        return good

    def guess(self, word: str) -> list[int]:
        """Tokens of one word by longest match from the left."""
        out, start, n = [], 0, len(word)
        find, lengths = self.vocab.get, self.lengths.get
        while start < n:
            if n - start <= self.longest_end:
                token = find(word[start:] + self.word_end)
                if token is not None:
                    out.append(token)
                    break
            # Tokens of one or two letters are filed under themselves.
            for size in (*lengths(word[start:start + 3], ()), 2, 1):
                # The last letter always carries the word end.
                if start + size < n and (token := find(word[start:start + size])) is not None:
                    break
            out.append(token)
            start += size
        return out

    def merge(self, words: list[str]) -> list[list[int]]:
        """Tokens of all words by merging, one rank per word and step."""
        ids = np.array([self.vocab[c] for w in words for c in (*w[:-1], w[-1] + self.word_end)],
                       np.int64)
        word = np.repeat(np.arange(len(words)), [len(w) for w in words])
        done: list[tuple[np.ndarray, np.ndarray]] = []
        while len(ids):
            rank = np.full(len(ids), NEVER)
            rank[:-1] = np.where(word[:-1] == word[1:], self.rank(ids[:-1], ids[1:]), NEVER)
            starts = np.flatnonzero(np.diff(word, prepend=-1))
            best = np.repeat(np.minimum.reduceat(rank, starts), np.diff(np.append(starts, len(ids))))
            finished = best == NEVER
            done.append((word[finished], ids[finished]))
            chosen = np.flatnonzero((rank == best) & ~finished)
            # Of overlapping equal pairs, every other one merges, from the left.
            index = np.arange(len(chosen))
            run = np.maximum.accumulate(np.where(np.diff(chosen, prepend=-9) > 1, index, 0))
            chosen = chosen[(index - run) % 2 == 0]
            ids[chosen] = self.merged[rank[chosen]]
            stays = ~finished
            stays[chosen + 1] = False
            ids, word = ids[stays], word[stays]
        word, ids = (np.concatenate(x) for x in zip(*done))
        order = np.argsort(word, kind="stable")
        return [x.tolist() for x in np.split(
            ids[order], np.searchsorted(word[order], np.arange(1, len(words))))]

    def encode_words(self, words: list[str]) -> list[list[int]]:
        """Guess all words, test all neighbouring tokens, merge where a test fails."""
        if not words:
            return []
        out = [self.guess(w) for w in words]
        ids = np.array([t for tokens in out for t in tokens], np.int64)
        word = np.repeat(np.arange(len(out)), [len(tokens) for tokens in out])
        wrong = ~self.reachable[ids]
        inner = np.flatnonzero(word[:-1] == word[1:])
        pairs, which = np.unique(ids[inner] * self.size + ids[inner + 1], return_inverse=True)
        wrong[inner] |= ~self.compatible(pairs // self.size, pairs % self.size)[which]
        failed = np.unique(word[wrong]).tolist()
        if failed:
            for k, tokens in zip(failed, self.merge([words[k] for k in failed])):
                out[k] = tokens
        return out


class Codec:
    """Encodes and decodes texts as a tokenizers file with word ends does."""

    def __init__(self, path: str):
        import regex

        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        model = spec["model"]
        self.table = MergeTable(model["vocab"], model["merges"], model["end_of_word_suffix"])
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.tokens = {i: t for t, i in (model["vocab"] | self.special).items()}
        self.letters = {b: c for c, b in byte_letters().items()}
        self.words = regex.compile(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self.parts = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")")
        # Token ids and decoded text of known pieces.
        self.ids: dict[str, bytes] = {}
        self.texts: dict[str, str] = {}

    def split(self, piece: str) -> list[str | int]:
        """Normalized words, as byte letters, and ids of special tokens."""
        out: list[str | int] = []
        for part in self.parts.split(piece) if "<|" in piece else (piece,):
            if part in self.special:
                out.append(self.special[part])
                continue
            if part.isascii() and part.isprintable():
                out += self.words.findall(part.lower())
                continue
            part = "".join(map(str.lower, unicodedata.normalize("NFC", part)))
            out += ["".join(map(self.letters.__getitem__, w.encode()))
                    for w in self.words.findall(part)]
        return out

    def learn(self, pieces: set[str]) -> None:
        """Encode new pieces together and remember their ids and decoded text."""
        new = {p: self.split(p) for p in pieces}
        words = list({w for parts in new.values() for w in parts if isinstance(w, str)})
        ids = dict(zip(words, self.table.encode_words(words)))
        for piece, parts in new.items():
            tokens = [t for p in parts for t in (ids[p] if isinstance(p, str) else (p,))]
            self.ids[piece], self.texts[piece] = array("i", tokens).tobytes(), self.decode(tokens)

    def decode(self, ids: list[int]) -> str:
        """The tokens' texts, separated by blanks; the file names no other decoder."""
        return " ".join(map(self.tokens.__getitem__, ids))

    def __call__(self, texts: list[str]) -> tuple[list[bytes], list[str]]:
        """Token ids (32-bit) and decoded text of every text."""
        split = [t.replace("\n", " ").split(" ") for t in texts]
        used = set().union(*split)
        if len(self.ids) > CACHE_PIECES:
            self.ids = {p: self.ids[p] for p in used & self.ids.keys()}
            self.texts = {p: self.texts[p] for p in self.ids}
        self.learn(used - self.ids.keys())
        ids, decoded = self.ids.__getitem__, self.texts.__getitem__
        return ([b"".join(map(ids, pieces)) for pieces in split],
                [" ".join(filter(None, map(decoded, pieces))) for pieces in split])


def encode_decode(docs: DataFrame, tokenizer: str | None = None, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: its id, ``ids`` (array of int) and ``decoded``.

    A missing text counts as empty and has no tokens. Special tokens spelled
    out in a text become their ids. Rows are independent, so repeated or
    missing ids don't matter.

    ``tokenizer`` is the path of a BPE file with word ends on every executor;
    the default is word_bpe_49k.json in the folder named by TOKENIZER_DIR.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = kept_in_worker(("bpe", path), lambda: Codec(path))
        for batch in batches:
            for part in slices(batch, "text"):
                ids, decoded = codec([t or "" for t in part.column("text").to_pylist()])
                ends = np.cumsum([0] + [len(x) // 4 for x in ids])
                tokens = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(
                    np.frombuffer(b"".join(ids), "<i4")))
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), tokens, pa.array(decoded, pa.string())],
                    names=["id", "ids", "decoded"])

    kind = dict(docs.dtypes)[id_col]
    return (docs.selectExpr(f"`{id_col}` AS id", f"`{text_col}` AS text")
            .mapInArrow(run, f"id {kind}, ids array<int>, decoded string")
            .withColumnRenamed("id", id_col))
