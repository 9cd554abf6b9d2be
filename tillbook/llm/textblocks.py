"""Texts in blocks of bounded size, as flat byte and word arrays.

Work on texts is vectorised over whole blocks: a block is one byte array with
all its texts, and words are index ranges in it. Words are runs of characters
other than blank, tab and line breaks.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from types import ModuleType

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 2 * 2**20
# An odd multiplier, so that it can be inverted modulo 2**64.
BASE = np.uint64(0x9E3779B97F4A7C15)
IS_BLANK = np.zeros(256, bool)
IS_BLANK[[9, 10, 11, 12, 13, 32]] = True
TO_LOWER = np.arange(256, dtype=np.uint8)
TO_LOWER[65:91] += 32


def kept_in_worker(key: tuple, make: Callable):
    """``make()`` once per Python worker; Spark reuses workers for many tasks.

    Functions are sent anew with every task, so what should outlast a task is
    held by a module of the worker's interpreter.
    """
    held = sys.modules.setdefault("_tillbook_worker", ModuleType("_tillbook_worker")).__dict__
    if key not in held:
        held[key] = make()
    return held[key]


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every bit depends on all bits."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def slices(batch: pa.RecordBatch, text: str, limit: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows with at most ``limit`` text bytes, or one row."""
    sizes = np.asarray(pa.compute.fill_null(pa.compute.binary_length(batch.column(text)), 0),
                       dtype=np.int64)
    ends = np.cumsum(sizes)
    start = 0
    while start < len(sizes):
        done = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, done + limit, side="right")))
        yield batch.slice(start, stop - start)
        start = stop


@dataclass
class Block:
    """``data``: all bytes, a line break after each text; ``bounds``: where texts start."""

    data: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Block:
        parts = [t.as_buffer() if t.is_valid else b"" for t in texts.cast(pa.large_binary())]
        data = np.frombuffer(b"\n".join(parts) + b"\n", dtype=np.uint8)
        sizes = np.fromiter((len(p) + 1 for p in parts), np.int64, len(parts))
        return cls(data, np.concatenate(([0], np.cumsum(sizes))))

    def words(self) -> tuple[np.ndarray, np.ndarray]:
        """Start and end of every word, in order."""
        blank = IS_BLANK[self.data]
        edge = np.flatnonzero(np.diff(blank, prepend=True))
        return edge[::2], edge[1::2]

    def text_of(self, starts: np.ndarray) -> np.ndarray:
        """The row of the text that each byte position lies in."""
        return np.searchsorted(self.bounds, starts, side="right") - 1


class Hasher:
    """Hashes of any substrings of a byte array, by one running sum.

    With powers P^i of an odd base, a substring's bytes weighted by P^i add up
    to its polynomial hash times P^start, and P^start can be divided out.
    """

    def __init__(self, data: np.ndarray):
        n = len(data) + 1
        power = np.full(n, BASE, np.uint64)
        power[0] = 1
        power = np.cumprod(power, dtype=np.uint64)
        inverse = np.full(n, pow(int(BASE), -1, 2**64), np.uint64)
        inverse[0] = 1
        self.inverse = np.cumprod(inverse, dtype=np.uint64)
        self.sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(
            (data.astype(np.uint64) + np.uint64(1)) * power[:-1], dtype=np.uint64)))

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * self.inverse[starts])
