"""Finding licence texts, whole or with small changes, in one pass over each document.

All licence texts together form one suffix automaton over words: from any run of
licence words it knows every word that continues the run in some licence. Reading
a document through it gives, at every word, the longest run up to there that some
licence holds. Runs that can't be continued are chained per licence, in order and
with small gaps, into spans that cover a share of it.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.llm.license_texts import PHRASES, TEMPLATES
from tillbook.llm.textblocks import kept_in_worker, slices
from tillbook.llm.words import word_pieces

# Shorter runs are chance; a span covers this share of a licence or more.
LEAST_RUN, LEAST_SHARE = 5, 0.75
# Words of other text that may stand between two runs of one span.
LARGEST_GAP = 25


class LicenseAutomaton:
    """Every run of words of all texts, each state being the runs that end at the same places."""

    def __init__(self, phrases: list[tuple[str, str]], templates: list[tuple[str, str]]):
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        # Where in each template a state's runs end first.
        self.ends: list[dict[int, int]] = [{}]
        self.numbers: dict[bytes, int] = {}
        self.phrases, self.templates = [label for label, _ in phrases], [label for label, _ in templates]
        self.sizes = []
        closing: dict[int, list[tuple[int, int]]] = {}
        for k, (_, text) in enumerate(templates):
            self.sizes.append(self._add(self._words(text), k))
        for _, text in phrases:
            self._add(self._words(text))
        # Later texts may have split the state that a phrase first ended in.
        for k, (_, text) in enumerate(phrases):
            words, state = self._words(text), 0
            for word in words:
                state = self.next[state][word]
            closing.setdefault(state, []).append((k, len(words)))
        order = sorted(range(1, len(self.next)), key=self.length.__getitem__)
        for state in reversed(order):
            for k, end in self.ends[state].items():
                known = self.ends[self.link[state]]
                known[k] = min(end, known.get(k, end))
        # The phrases that a state's runs end with, and their lengths.
        self.closing: list[list[tuple[int, int]]] = [[] for _ in self.next]
        for state in order:
            self.closing[state] = closing.get(state, []) + self.closing[self.link[state]]

    def _words(self, text: str) -> list[int]:
        return [self.numbers.setdefault(w, len(self.numbers))
                for piece in word_pieces(text.encode()) for w in piece]

    def _add(self, words: list[int], template: int | None = None) -> int:
        state = 0
        for at, word in enumerate(words, 1):
            state = self._extend(state, word)
            if template is not None:
                self.ends[state].setdefault(template, at)
        return len(words)

    def _state(self, length: int, link: int, following: dict[int, int]) -> int:
        self.next.append(following), self.link.append(link), self.length.append(length)
        self.ends.append({})
        return len(self.next) - 1

    def _extend(self, last: int, word: int) -> int:
        """The state of ``last``'s longest run with one more word."""
        if word in self.next[last]:
            return self._exact(last, word)
        new = self._state(self.length[last] + 1, 0, {})
        while last >= 0 and word not in self.next[last]:
            self.next[last][word] = new
            last = self.link[last]
        if last >= 0:
            self.link[new] = self._exact(last, word)
        return new

    def _exact(self, state: int, word: int) -> int:
        """The state after ``word``, split if it also holds longer runs."""
        target = self.next[state][word]
        if self.length[target] == self.length[state] + 1:
            return target
        part = self._state(self.length[state] + 1, self.link[target], dict(self.next[target]))
        self.link[target] = part
        while state >= 0 and self.next[state].get(word) == target:
            self.next[state][word] = part
            state = self.link[state]
        return part


class Reading:
    """One document read word by word; ``phrases`` and ``spans`` fill as it goes."""

    def __init__(self, automaton: LicenseAutomaton):
        self.automaton = automaton
        self.state = self.length = self.stop = self.n_words = 0
        self.phrases: list[tuple[int, int]] = []
        self.spans: list[tuple[int, int, int, float]] = []
        self.chains: dict[int, list[int]] = {}
        self.best = 0.0

    def read(self, pieces: Iterable[list[bytes]]) -> Reading:
        for words in pieces:
            known = np.fromiter(map(self.automaton.numbers.get, words, repeat(-1)), np.int64, len(words))
            edges = np.flatnonzero(np.diff(known >= 0, prepend=False, append=False))
            # A single licence word among others starts no run worth following.
            for a, b in edges.reshape(-1, 2).tolist():
                if b - a > 1 or a == 0 or b == len(words):
                    if a:
                        self._break()
                    self._follow(known[a:b].tolist(), self.n_words + a)
            if len(words) and known[-1] < 0:
                self._break()
            self.n_words += len(words)
        self._break()
        for template in list(self.chains):
            self._finish(template)
        if self.phrases:
            self.best = 1.0
        return self

    def _follow(self, words: list[int], at: int) -> None:
        following, link, length = self.automaton.next, self.automaton.link, self.automaton.length
        for at, word in enumerate(words, at + 1):
            if word not in following[self.state]:
                self._run_ends()
                while word not in following[self.state]:
                    self.state = link[self.state]
                self.length = length[self.state]
            self.state = following[self.state][word]
            self.length, self.stop = self.length + 1, at
            for phrase, size in self.automaton.closing[self.state]:
                if size <= self.length:
                    self.phrases.append((phrase, at - size))

    def _break(self) -> None:
        self._run_ends()
        self.state = self.length = 0

    def _run_ends(self) -> None:
        """Add the run read last to the chain of every template that holds it."""
        for template, end in self.automaton.ends[self.state].items():
            if self.length < min(LEAST_RUN, self.automaton.sizes[template]):
                continue
            start, chain = self.stop - self.length, self.chains.get(template)
            if chain and (start - chain[1] > LARGEST_GAP or end <= chain[2]):
                self._finish(template)
                chain = None
            if chain is None:
                chain = self.chains[template] = [start, start, end - self.length, 0]
            # First word, stop, how far into the template, and its words covered.
            covered = end - max(chain[2], end - self.length)
            self.chains[template] = [chain[0], self.stop, end, chain[3] + covered]

    def _finish(self, template: int) -> None:
        start, stop, _, covered = self.chains.pop(template)
        share = covered / self.automaton.sizes[template]
        self.best = max(self.best, share)
        if share >= LEAST_SHARE:
            self.spans.append((template, start, stop, share))


def scan_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  phrases: list[tuple[str, str]] = PHRASES,
                  templates: list[tuple[str, str]] = TEMPLATES) -> DataFrame:
    """Every row's id, ``n_words``, ``phrases``, ``spans`` and ``score``.

    ``phrases`` lists every place of a phrase (``label`` and first word, counted
    from 0). ``spans`` lists where most of a template stands: ``label``, ``start``,
    ``stop`` (exclusive) and ``share`` of the template's words. ``score`` is the
    largest share found, also below the bound; a phrase counts as whole. Upper-case
    A-Z counts as lower case. Missing and empty texts have no words and score 0;
    every row is read on its own, repeated rows and ids too. Texts of any length
    are read in pieces of bounded size.
    """
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = kept_in_worker(("licences", str((phrases, templates))),
                                   lambda: LicenseAutomaton(phrases, templates))
        for batch in batches:
            for part in slices(batch, "text"):
                read = [Reading(automaton).read(word_pieces(t))
                        for t in part.column("text").cast(pa.large_binary()).to_pylist()]
                places = [[(automaton.phrases[k], at) for k, at in r.phrases] for r in read]
                spans = [[(automaton.templates[k], *rest) for k, *rest in sorted(
                    r.spans, key=lambda s: s[1])] for r in read]
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), pa.array([r.n_words for r in read], pa.int64()),
                     pa.array(places, pa.list_(PLACE)), pa.array(spans, pa.list_(SPAN)),
                     pa.array([r.best for r in read], pa.float64())],
                    names=["id", "n_words", "phrases", "spans", "score"])

    kind = dict(docs.dtypes)[id_col]
    return (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(
        scan, f"id {kind}, n_words long, phrases array<struct<label:string,start:long>>, "
        "spans array<struct<label:string,start:long,stop:long,share:double>>, score double")
        .withColumnRenamed("id", id_col))


PLACE = pa.struct([("label", pa.string()), ("start", pa.int64())])
SPAN = pa.struct([("label", pa.string()), ("start", pa.int64()), ("stop", pa.int64()),
                  ("share", pa.float64())])
