"""Each stage of the corpus pipeline on rows with odd ids, texts and column names."""

from __future__ import annotations

import random
from collections import Counter

import pytest

import corpus_pipeline as pipeline
from tillbook.llm.textblocks import BLOCK_BYTES

# Names that the operators use inside.
CLASHING = ["id", "key", "doc", "text_hash", "spans", "digest", "kept", "row", "bad_id", "_id"]
STAGES = dict(pipeline.STAGES)


def prose(seed: int, n: int = 90) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("aeioulnrst") for _ in range(rng.randrange(3, 9))) for _ in range(n)) + "."


def near(text: str) -> str:
    return text.rsplit(" ", 1)[0] + " changed."


@pytest.fixture
def table(spark):
    def make(rows):
        return spark.createDataFrame(
            [(i, t, "en", "s", len(t or ""), *CLASHING) for i, t in rows],
            "doc_id long, text string, lang string, source string, n_chars long, "
            + ", ".join(f"`{c}` string" for c in CLASHING))
    return make


def run(spark, name, docs):
    out = STAGES[name](spark, docs, "")
    assert name == "packing" or out.columns == docs.columns
    return out


def ids_and_texts(df):
    return Counter((r.doc_id, r.text) for r in df.collect())


def test_no_stage_fails_on_an_empty_table(spark, table):
    for name in STAGES:
        assert run(spark, name, table([])).count() == 0


def test_quality_rules_judge_each_row_by_its_text(spark, table):
    good = [(1, prose(1)), (1, prose(2)), (None, prose(3)), (4, prose(4)), (4, prose(4)),
            (9, " ".join(prose(k, 2000) for k in range(200)))]
    assert len(good[-1][1]) > BLOCK_BYTES
    bad = [(1, "###"), (5, None), (6, ""), (None, "one two"), (4, "spam spam spam " * 60)]
    assert ids_and_texts(run(spark, "quality rules", table(good + bad))) == Counter(good)


def test_exact_dedup_keeps_one_row_of_each_text(spark, table):
    rows = [(1, "a"), (2, "a"), (2, "a"), (2, "b"), (None, "c"), (None, "c"), (3, None), (4, "")]
    got = ids_and_texts(run(spark, "exact dedup", table(rows)))
    assert got == Counter([(2, "a"), (2, "b"), (None, "c"), (4, "")])


def test_near_dedup_keeps_other_texts_of_a_dropped_id(spark, table):
    a, b, c = prose(1), prose(2), prose(3, 340_000)
    assert len(c) > BLOCK_BYTES
    rows = [(1, a), (7, near(a)), (7, b), (8, c), (9, near(c)), (None, None), (10, ""), (11, "")]
    got = ids_and_texts(run(spark, "near dedup", table(rows)))
    assert got == Counter([(1, a), (7, b), (8, c), (None, None), (10, ""), (11, "")])


def test_secret_scans_change_only_texts_with_secrets(spark, table):
    # Made-up credentials.
    rows = [(1, "password: abcdefg1 end"), (1, "plain"), (None, "x AKIA" + "Q" * 16), (3, None),
            (4, "y " * BLOCK_BYTES + "token=1234567"), (1, "password: abcdefg1 end")]
    got = run(spark, "secret scans", table(rows))
    assert ids_and_texts(got) == Counter([
        (1, "[secret] end"), (1, "[secret] end"), (1, "plain"), (None, "x [secret]"), (3, None),
        (4, "y " * BLOCK_BYTES + "[secret]")])
    assert all(r.n_chars == (None if r.text is None else len(r.text)) for r in got.collect())


def test_packing_takes_every_row(spark, table):
    rows = [(1, "a"), (1, "a"), (None, "b c"), (3, None), (4, prose(5, 340_000))]
    pieces = run(spark, "packing", table(rows)).collect()
    assert Counter(p.doc_id for p in pieces if p.start == 0) == Counter(i for i, _ in rows)
    assert sum(p.length for p in pieces if p.doc_id == 4) == next(p.doc_tokens for p in pieces if p.doc_id == 4)
