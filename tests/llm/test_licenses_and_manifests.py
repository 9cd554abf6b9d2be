"""Licence scans, manifests and resampling against plain Python on small tables."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

from tillbook.llm import license_scan, words
from tillbook.llm.license_texts import PHRASES, TEMPLATES
from tillbook.llm.merkle import merkle_manifest, path_digest
from tillbook.llm.resampling import resample

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def plain_words(text):
    return re.findall(WORD, "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))


def test_words_of_any_script_and_piece_size():
    text = "Ärger, NBSP x 日本—ok a_b\x00c " * 40
    for size in (1, 7, 2**20):
        got = [w.decode() for piece in words.word_pieces(text.encode(), size) for w in piece]
        assert got == plain_words(text)
    assert list(words.word_pieces(None)) == list(words.word_pieces(b"")) == []


def test_phrases_are_found_at_every_place(docs):
    rng = random.Random(4)
    parts = ["MIT license", "apache", "License,", "general public", "the gnu", "x", "is", "é", "mit"]
    texts = ["", None, "MIT", "mit-license mit license"] + [
        " ".join(rng.choice(parts) for _ in range(n)) for n in (3, 30, 400) for _ in range(5)]
    rows = list(enumerate(texts)) + [(None, texts[3]), (3, texts[3])]
    got = {r.doc_id: r for r in license_scan.scan_licenses(docs(rows)).collect()}
    for i, text in enumerate(texts):
        found = plain_words(text)
        want = [(label, k) for label, phrase in PHRASES for k in range(len(found))
                if found[k:k + len(phrase.split())] == phrase.lower().split()]
        assert sorted(map(tuple, got[i].phrases)) == sorted(want)
        assert got[i].n_words == len(found) and 0 <= got[i].score <= 1
    assert got[None].phrases == got[3].phrases
    assert license_scan.scan_licenses(docs([])).count() == 0


def test_changed_licence_texts_are_found_whole():
    automaton = license_scan.LicenseAutomaton(PHRASES, TEMPLATES)
    rng = random.Random(5)
    for k, (label, text) in enumerate(TEMPLATES):
        body = plain_words(text)
        if len(body) > 40:
            for at in range(12, len(body), 25):
                body[at] = "changed"
        text = " ".join(["intro"] * 9 + body + ["outro"] * 5).encode()
        for size in (20, 2**20):
            read = license_scan.Reading(automaton).read(words.word_pieces(text, size))
            span = next(s for s in read.spans if s[0] == k)
            assert span[1:3] == (9, 9 + len(body)) and span[3] > 0.9
    common = [w for _, text in TEMPLATES for w in plain_words(text)]
    shuffled = " ".join(rng.choice(common) for _ in range(3000)).encode()
    assert not license_scan.Reading(automaton).read(words.word_pieces(shuffled)).spans


def test_longest_runs_match_a_plain_search():
    texts = [("x", "a b a b c"), ("y", "b a b a"), ("z", "c c a")]
    automaton = license_scan.LicenseAutomaton([("p", "a b"), ("q", "b")], texts)
    held = {tuple(t.split()[i:j]) for _, t in texts for i in range(5) for j in range(i, 6)}
    rng = random.Random(6)
    line = [rng.choice("abcd") for _ in range(300)]
    reading = license_scan.Reading(automaton)
    for at, letter in enumerate(line, 1):
        if letter == "d":
            reading._break()
            continue
        reading._follow([automaton.numbers[letter.encode()]], at - 1)
        longest = max(n for n in range(at + 1) if tuple(line[at - n:at]) in held)
        assert reading.length == longest


def test_resampling_matches_a_plain_version(docs, spark):
    rng = random.Random(7)
    texts = [None, "", "one two"] + [" ".join(rng.choice(["a", "B", "é", "dd", "7"])
                                              for _ in range(rng.choice((19, 20, 60)))) for _ in range(200)]
    target = ["a b a b a dd", None, "é"]

    def features(text):
        w = plain_words(text)
        return [zlib.crc32(" ".join(w[i:i + n]).encode()) % 10_000
                for n in (1, 2, 3) for i in range(len(w) - n + 1)]

    rows = list(enumerate(texts)) + [(None, texts[50]), (50, texts[50])]
    corpus = Counter(b for _, t in rows for b in features(t))
    wanted = Counter(b for t in target for b in features(t))
    s_all, t_all = corpus.total(), wanted.total()
    want = []
    for i, text in rows:
        weight = sum(math.floor(1000 * math.log((wanted[b] + 1) * (s_all + 10_000)
                                                / ((corpus[b] + 1) * (t_all + 10_000)))) for b in features(text))
        h = int(hashlib.sha256(f"42:{i}".encode()).hexdigest()[:8], 16)
        score = None if i is None else weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))
        want.append((i, len(features(text)), weight, score, len(plain_words(text)) >= 20))
    able = sorted((-s, i) for i, _, _, s, ok in want if ok and i is not None)
    ranks = Counter((i, -s, k + 1) for k, (s, i) in enumerate(able[:len(able) * 10 // 100]))
    got = resample(docs(rows), spark.createDataFrame([(t,) for t in target], "text string"), percent=10)
    got = got.collect()
    assert Counter((r.doc_id, r.n_features, r.weight, r.score) for r in got) == Counter(w[:4] for w in want)
    assert Counter((r.doc_id, r.score, r["rank"]) for r in got if r["rank"]) == ranks
    assert resample(docs([]), docs([])).count() == 0


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_tree(leaves, fanout):
    """Root, and per leaf the siblings on its way up."""
    paths, nodes = [[] for _ in leaves], [(d, [k]) for k, d in enumerate(leaves)]
    while len(nodes) > 1:
        above = []
        for a in range(0, len(nodes), fanout):
            run = nodes[a:a + fanout]
            for k, (_, below) in enumerate(run):
                for leaf in below:
                    paths[leaf] += [d for j, (d, _) in enumerate(run) if j != k]
            above.append((digest(*(d for d, _ in run)), [leaf for _, below in run for leaf in below]))
        nodes = above
    return nodes[0][0], paths


def test_manifest_matches_a_plain_tree(spark):
    rng = random.Random(8)
    rows = [(i, rng.choice(["é", "a", "a", "a", "Z", None, ""]), rng.choice([None, "", "x\ny", "日"]))
            for i in range(70)]
    rows += [(70, "alone", "t"), (None, "a", "t"), (5, "a", "t"), (5, "a", "t")]
    table = spark.createDataFrame([(*r, (r[2] or "").replace("\n", "") if r[2] else r[2], 1) for r in rows],
                                  "doc_id long, source string, text string, copy string, tree int")
    for fanout in (2, 3):
        groups = {}
        for i, source, text in rows:
            leaf = digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (i, source, text)))
            groups.setdefault(source, []).append((i is not None, i or 0, leaf, text))
        order = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
        trees = {s: plain_tree([leaf for _, _, leaf, _ in sorted(groups[s], key=lambda g: g[:3])], fanout)
                 for s in order}
        root, above = plain_tree([trees[s][0] for s in order], fanout)
        want = Counter()
        for s, path in zip(order, above):
            for (known, i, leaf, text), own in zip(sorted(groups[s], key=lambda g: g[:3]), trees[s][1]):
                want[(i if known else None, leaf, trees[s][0], root, digest(*own, *path),
                      "\n" not in (text or ""))] += 1
        found = merkle_manifest(table, ["doc_id", "source", "text"], "source", "doc_id",
                                received=["doc_id", "source", "copy"], fanout=fanout)
        got = Counter((r.doc_id, r.leaf, r.subroot, r.root, r.proof, r.folded_root == r.root)
                      for r in found.withColumn("proof", path_digest(found.path)).collect())
        assert got == want
    empty = table.limit(0)
    assert merkle_manifest(empty, ["text"], "source", "doc_id").count() == 0


def test_manifest_plan_does_not_grow_with_the_trees(spark):
    def joins(rows):
        table = spark.range(rows).selectExpr("id AS doc_id", "cast(id % 5 AS string) AS source", "'t' AS text")
        found = merkle_manifest(table, ["doc_id", "source", "text"], "source", "doc_id")
        return found._jdf.queryExecution().optimizedPlan().toString().count("Join ")

    assert joins(10) == joins(200) <= 3
