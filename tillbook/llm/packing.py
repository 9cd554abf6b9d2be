"""Packing tokenized documents into fixed training windows with little padding.

Documents longer than a window are cut into full windows first. What remains
is packed by best-fit decreasing: the longest piece goes to the open window
with the least room that still takes it. A segment tree over remaining
capacities finds that window in a few steps.

Each task packs its own documents in groups of bounded size, so no text or
token is shuffled and memory doesn't grow with the corpus.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from tillbook.llm.textblocks import kept_in_worker, slices

WINDOW = 1024
TOKENIZER_FILE = "byte_bpe_50k.json"
# Tokens that a task packs together, and word spellings that it remembers.
GROUP_TOKENS = 8 * 2**20
CACHE_WORDS = 400_000
# The split into words before byte-pair merging that the vocabulary was made for.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def byte_letters() -> dict[str, int]:
    """The printable stand-in of each byte in byte-level vocabularies.

    Printable Latin-1 characters stand for themselves, all other bytes for the
    code points from 256 on.
    """
    own = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in own]
    return {chr(b): b for b in own} | {chr(256 + k): b for k, b in enumerate(rest)}


class WordCache(dict):
    """Token ids (little-endian 32-bit) per blank-separated piece of text."""

    def __init__(self, encode: Callable[[str], list[int]]):
        self.encode = encode

    def __missing__(self, piece: str) -> bytes:
        if len(self) >= CACHE_WORDS:
            self.clear()
        self[piece] = out = np.array(self.encode(piece), dtype="<u4").tobytes()
        return out


class Encoder:
    """Byte-level BPE from a tokenizers file, without added special tokens.

    A blank in front of a word starts a new token, so blank-separated pieces
    are encoded one by one and remembered. Texts where a blank is followed by
    more white space, or that spell a special token, are encoded whole.
    """

    def __init__(self, path: str):
        import tiktoken

        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        letters = byte_letters()
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        ranks = {bytes(letters[c] for c in token): i
                 for token, i in spec["model"]["vocab"].items() if token not in special}
        coding = tiktoken.Encoding("file", pat_str=WORDS, mergeable_ranks=ranks,
                                   special_tokens=special)
        self.whole = lambda text: coding.encode(text, allowed_special="all")
        self.first, self.later = WordCache(coding.encode_ordinary), WordCache(
            lambda piece: coding.encode_ordinary(" " + piece))
        self.odd = re.compile(r" \s|\s\Z|" + "|".join(map(re.escape, special)) if special
                              else r" \s|\s\Z")

    def __call__(self, text: str) -> np.ndarray:
        if self.odd.search(text):
            return np.array(self.whole(text), dtype="<u4")
        first, *rest = text.split(" ")
        ids = self.first[first] + b"".join(map(self.later.__getitem__, rest))
        return np.frombuffer(ids, dtype="<u4")


class RoomTree:
    """Open windows by remaining room, with the tightest fit found in a tree walk."""

    def __init__(self, window: int):
        self.leaves = 1 << window.bit_length()
        self.counts = [0] * (2 * self.leaves)
        self.open: list[list[int]] = [[] for _ in range(window + 1)]

    def add(self, room: int, sequence: int) -> None:
        self.open[room].append(sequence)
        self._count(room, 1)

    def _count(self, room: int, change: int) -> None:
        node = room + self.leaves
        while node:
            self.counts[node] += change
            node >>= 1

    def take(self, size: int) -> tuple[int, int] | None:
        """Remove and return (room, sequence) with the least room of at least ``size``."""
        node = size + self.leaves
        if not self.counts[node]:
            # Up until a right neighbour holds windows, then down its left side.
            while node > 1 and (node & 1 or not self.counts[node + 1]):
                node >>= 1
            if node <= 1:
                return None
            node += 1
            while node < self.leaves:
                node = 2 * node if self.counts[2 * node] else 2 * node + 1
        room = node - self.leaves
        self._count(room, -1)
        return room, self.open[room].pop()


def best_fit(sizes: np.ndarray, window: int = WINDOW) -> tuple[np.ndarray, np.ndarray, int]:
    """Sequence and offset of every piece, and the number of sequences."""
    tree = RoomTree(window)
    sequence, offset = np.zeros(len(sizes), np.int64), np.zeros(len(sizes), np.int64)
    used = 0
    for k in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[k])
        found = tree.take(size)
        if found is None:
            room, at = window, used
            used += 1
        else:
            room, at = found
        sequence[k], offset[k] = at, window - room
        if room > size:
            tree.add(room - size, at)
    return sequence, offset, used


def pack_documents(docs: DataFrame, tokenizer: str | None = None, window: int = WINDOW,
                   end_id: int = 0, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Tokenize all documents and lay them out in sequences of ``window`` tokens.

    Returns one row per piece of a document: its id, ``start`` (tokens of the
    document before it), ``length``, ``ids`` (little-endian unsigned 32-bit
    token ids), ``doc_tokens``, ``sequence_id`` and ``offset`` in that sequence.
    Every document ends with ``end_id``, so an empty or missing text still has
    one token. Sequences are filled from offset 0 without gaps. Every row is
    packed, including rows with a missing or repeated id.

    ``tokenizer`` is the path of a byte-level BPE file on every executor; the
    default is byte_bpe_50k.json in the folder named by TOKENIZER_DIR.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = kept_in_worker(("packing", path), lambda: Encoder(path))
        # Sequence ids are unique over tasks and the same when a task is repeated.
        next_id = TaskContext.get().partitionId() << 36
        ids: list = []
        tokens: list[np.ndarray] = []
        held = 0
        for batch in batches:
            for part in slices(batch, "text"):
                ids.append(part.column("id"))
                for text in part.column("text").to_pylist():
                    tokens.append(np.append(encode(text or ""), np.uint32(end_id)).astype("<u4"))
                    held += len(tokens[-1])
                if held >= GROUP_TOKENS:
                    rows, used = _lay_out(ids, tokens, window, next_id)
                    yield from rows
                    next_id += used
                    ids, tokens, held = [], [], 0
        if tokens:
            yield from _lay_out(ids, tokens, window, next_id)[0]

    kind = dict(docs.dtypes)[id_col]
    return (docs.selectExpr(f"`{id_col}` AS id", f"`{text_col}` AS text").mapInArrow(
        pack, f"id {kind}, start long, length long, ids binary, doc_tokens long, "
        "sequence_id long, offset long").withColumnRenamed("id", id_col))


def _lay_out(ids: list, tokens: list[np.ndarray], window: int,
             next_id: int) -> tuple[list[pa.RecordBatch], int]:
    totals = np.array([len(t) for t in tokens])
    pieces = -(-totals // window)
    doc = np.repeat(np.arange(len(tokens)), pieces)
    start = (np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)) * window
    length = np.minimum(window, totals[doc] - start)
    sequence, offset, used = best_fit(length, window)
    names = pa.chunked_array(ids).combine_chunks()
    rows = []
    for a in range(0, len(doc), 4096):
        cut = slice(a, a + 4096)
        data = [tokens[d][s:s + n].tobytes()
                for d, s, n in zip(doc[cut].tolist(), start[cut].tolist(), length[cut].tolist())]
        rows.append(pa.RecordBatch.from_arrays(
            [names.take(pa.array(doc[cut])), pa.array(start[cut]), pa.array(length[cut]),
             pa.array(data, pa.binary()), pa.array(totals[doc[cut]]),
             pa.array(sequence[cut] + next_id), pa.array(offset[cut])],
            names=["id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]))
    return rows, used
