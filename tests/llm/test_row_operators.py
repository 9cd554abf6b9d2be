"""Duplicates, URLs and shards against plain Python on small tables."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

from tillbook.llm import near_dedup
from tillbook.llm.exact_dedup import drop_duplicates, mark_duplicates
from tillbook.llm.near_dedup import near_duplicates
from tillbook.llm.sharding import assign_shards
from tillbook.llm.url_filter import judge_urls


def test_one_row_of_equal_texts_stays(docs):
    rows = [(1, "a"), (2, "a"), (2, "a"), (3, None), (4, ""), (5, "b"), (None, "b"), (None, "c")]
    marked = mark_duplicates(docs(rows)).collect()
    assert Counter((r.doc_id, r.keep_id, r.group_size, r.kept) for r in marked) == Counter([
        (1, 2, 3, False), (2, 2, 3, True), (2, 2, 3, False), (3, 4, 2, False), (4, 4, 2, True),
        (5, 5, 2, True), (None, 5, 2, False), (None, None, 1, True)])
    left = drop_duplicates(docs(rows))
    assert left.columns == ["doc_id", "text", "id"]
    assert Counter((r.doc_id, r.text) for r in left.collect()) == Counter(
        [(2, "a"), (4, ""), (5, "b"), (None, "c")])
    assert mark_duplicates(docs([])).count() == 0


def test_near_duplicates_match_all_pairs(docs):
    rng = random.Random(3)
    words = [f"w{k}" for k in range(500)]
    texts = ["", None, "A b", "a  B", "one two three four five"]
    for _ in range(6):
        base = [rng.choice(words) for _ in range(rng.choice((12, 60, 200)))]
        for _ in range(8):
            copy = list(base)
            for _ in range(rng.randrange(4)):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            texts.append(" ".join(copy))

    def shingles(text):
        w = (text or "").lower().split()
        return {tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set()

    sets = [shingles(t) for t in texts]
    group = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets[:i]):
                if a and b and 100 * len(a & b) >= 75 * len(a | b):
                    group[i] = group[j] = min(group[i], group[j])
    rows = list(enumerate(texts)) + [(7, texts[7]), (None, texts[7])]
    got = defaultdict(set)
    for r in near_duplicates(docs(rows)).collect():
        got[r.doc_id].add((r.n_shingles, r.component_id, r.kept))
    assert got.pop(None) == {(len(sets[7]), None, True)}
    assert got == {i: {(len(s), group[i], group[i] == i)} for i, s in enumerate(sets)}


def test_frequent_shingles_bring_every_pair_together_once(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "SQUARE", 3)
    # Forty made-up sets that hold the same eight shingles; every fourth has two of its own.
    sets = {n: list(range(8)) + ([100 + n, 200 + n] if n % 4 == 0 else []) for n in range(40)}
    nodes = spark.createDataFrame([(n, len(s), n // 2) for n, s in sets.items()],
                                  "node long, n_shingles long, component long")
    items = spark.createDataFrame(list(sets.items()), "node long, items array<long>")
    found = [tuple(r) for r in near_dedup._rare_shingle_pairs(nodes, items).collect()]
    wanted = {(a, b) for a in sets for b in sets if a > b and a // 2 != b // 2
              and 100 * 8 >= 75 * len(set(sets[a]) | set(sets[b]))}
    assert len(found) == len(set(found)) and wanted <= set(found)


def test_longest_rule_judges_urls(spark):
    rules = spark.createDataFrame([("com", "/", "allow"), ("bad.com", "/x", "block"),
                                   ("ok.bad.com", "/x", "allow"), ("org", "/", "block")],
                                  "host string, path string, action string")
    urls = ["http://BAD.com/xy?q", "https://a.bad.com/x", "https://ok.bad.com/x/1", "http://bad.com/y",
            "http://notbad.com/x", "http://bad.com", "ftp://w.org/#a", "no url", None, "", "a://x.net/"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = {r.page_id: (r.rule, r.verdict) for r in judge_urls(pages, rules).collect()}
    assert [got[i] for i in range(len(urls))] == [
        ("bad.com/x", "block"), ("bad.com/x", "block"), ("ok.bad.com/x", "allow"), ("com/", "allow"),
        ("com/", "allow"), (None, "allow"), ("org/", "block"), *[(None, "allow")] * 4]
    assert judge_urls(pages, rules.limit(0)).where("rule IS NULL").count() == len(urls)


def test_shards_stay_within_their_limit(docs):
    rows = [(k, "x" * (k % 90)) for k in range(400)] + [(5, "same" * 5)] * 60 + [
        (None, None), (900, "y" * 2000)]
    shards = defaultdict(list)
    for r in assign_shards(docs(rows), 1000).collect():
        shards[r.shard].append(r.n_bytes)
    assert sum(map(len, shards.values())) == len(rows)
    assert all(sum(s) <= 1000 or len(s) == 1 for s in shards.values())
    names = sorted(shards)
    # No shard's prefix leads into another shard.
    assert not any(b.startswith(a) for a, b in zip(names, names[1:]))
    assert assign_shards(docs([]), 1000).count() == 0
