"""Quality, secrets, encoding, packing and languages on small texts made up for the tests."""

from __future__ import annotations

import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
from tokenizers import Tokenizer

from tillbook.llm.bpe import encode_decode
from tillbook.llm.language import block_marginals, fit_language_model, identify_languages, marginals
from tillbook.llm.packing import best_fit, pack_documents
from tillbook.llm.quality_model import score_quality
from tillbook.llm.quality_rules import fit_votes, judge_quality, posterior
from tillbook.llm.secret_scan import find_secrets, redact_secrets, span_text
from tillbook.llm.trigrams import required_trigrams

ODD = ["", None, "  ", "a", "a b", "one two three one two three", "x\n\n y  z", "é 日本 <|endoftext|>",
       "don't \t WE'LL  a   b", "same line\nsame line\nother", "a" * 3000, "12 3.5 %%%"]


def test_text_statistics_match_plain_counts(docs):
    rng = random.Random(1)
    texts = ODD + [" ".join(rng.choice("abcd") for _ in range(n)) for n in (3, 9, 60)]
    rows = {r.doc_id: r for r in judge_quality(docs(list(enumerate(texts)))).collect()}
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        triples = [tuple(words[k:k + 3]) for k in range(len(words) - 2)]
        often = Counter(triples)
        covered = {k + j for k, t in enumerate(triples) if often[t] > 1 for j in range(3)}
        lines = [x for x in (text or "").split("\n") if x.strip(" \t\r\x0b\f")]
        got = rows[i]
        assert (got.n_words, got.word_chars, got.n_repeat_words, got.n_dup_lines) == (
            len(words), sum(map(len, words)), len(covered), len(lines) - len(set(lines))), text
    assert judge_quality(docs([])).count() == 0


def test_votes_of_agreeing_rules_decide():
    model = fit_votes([((1, 1, 1), 900), ((-1, -1, 1), 60), ((1, 0, 1), 40)], 3)
    assert posterior(model, (1, 1, 1)) > 0.9 > 0.1 > posterior(model, (-1, -1, 1))


def test_secrets_are_found_and_replaced(docs):
    # Made-up credentials.
    texts = ["é password: abcdefg1 end", "api-key = x; APIKEY='12345'; token=123456", None, "",
             "AKIA" + "Q" * 16 + " and AKIAQ", "f" * 24 + " " + "a" * 23, "secret=" + "0a" * 12]
    table = docs([(k, t) for k, t in enumerate(texts)] + [(0, texts[0]), (None, texts[4])])
    found = find_secrets(table).select("doc_id", span_text("spans").alias("s")).collect()
    got = defaultdict(list)
    for r in found:
        got[r.doc_id].append(r.s)
    assert got == {0: ["assign:2:20"] * 2, 1: ["assign:29:41"], 2: [""], 3: [""],
                   4: ["access:0:20"], 5: ["hex:0:24"], 6: ["assign:0:31,hex:7:31"],
                   None: ["access:0:20"]}
    clean = {r.text for r in redact_secrets(table).collect()}
    assert "é [secret] end" in clean and "[secret] and AKIAQ" in clean and "[secret]" in clean


def test_trigrams_a_match_must_hold():
    assert required_trigrams("ab(cd|ef)?g") == [
        frozenset({"abc", "bcd", "cdg"}), frozenset({"abe", "bef", "efg"}), frozenset({"abg"})]
    assert required_trigrams("[0-9a-f]+") == [frozenset()]


def test_encoding_equals_the_tokenizers_library(docs):
    theirs = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    rng = random.Random(2)
    texts = ODD + ["".join(rng.choice("aabcdeinorst'.!1é ") for _ in range(50)) for _ in range(300)]
    for r in encode_decode(docs(list(enumerate(texts)))).collect():
        ids = theirs.encode(texts[r.doc_id] or "", add_special_tokens=False).ids
        assert r.ids == ids
        assert r.decoded == theirs.decode(ids, skip_special_tokens=False)


def test_packing_holds_every_token_once(docs):
    theirs = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    texts = ODD + ["word " * n for n in (5, 1023, 1500)]
    pieces, room = defaultdict(dict), defaultdict(dict)
    for r in pack_documents(docs(list(enumerate(texts)))).collect():
        pieces[r.doc_id][r.start] = np.frombuffer(r.ids, "<u4").tolist()
        room[r.sequence_id][r.offset] = r.length
    for i, text in enumerate(texts):
        joined = [t for start in sorted(pieces[i]) for t in pieces[i][start]]
        assert joined == theirs.encode(text or "", add_special_tokens=False).ids + [0]
    for parts in room.values():
        at = 0
        for offset in sorted(parts):
            assert offset == at
            at += parts[offset]
        assert at <= 1024


def test_best_fit_takes_the_tightest_window():
    sequence, offset, used = best_fit(np.array([6, 5, 4, 3, 2]), window=10)
    assert used == 2 and sequence.tolist() == [0, 1, 0, 1, 1] and offset.tolist() == [0, 0, 6, 5, 8]


def test_classifier_learns_and_scores_odd_texts(docs, spark):
    good = ["the cat sat on the mat and looked at the rain, then slept. " * k for k in range(2, 42)]
    bad = ["BUY!! NOW!! $$$ ### " * k for k in range(2, 42)]
    table = docs(list(enumerate(good + bad + ODD)))
    labels = spark.createDataFrame([(i, int(i < 40)) for i in range(0, 80, 2)],
                                   "doc_id long, quality int")
    score = {r.doc_id: r.score for r in score_quality(table, labels).collect()}
    assert len(score) == 80 + len(ODD) and all(0 <= s <= 1 for s in score.values())
    assert min(score[i] for i in range(1, 40, 2)) > max(score[i] for i in range(41, 80, 2))
    assert score_quality(table, labels.limit(0)).count() == 80 + len(ODD)


def test_languages_within_a_text(docs, spark):
    english = "the weather was nice and they walked through the old town"
    german = "das Wetter war schön und wir gingen durch die alte Stadt"
    model = fit_language_model([english] * 5 + [german] * 5, ["en"] * 5 + ["de"] * 5)
    assert model.labels == ["de", "en"] and model.steps[0, 0] > model.steps[0, 1]
    table = docs([(1, english), (2, german), (3, f"{english} {english} {german}"), (4, None),
                  (5, "12 %"), (6, "")])
    known = spark.createDataFrame([(1, english, "en"), (2, german, "de"), (9, "x", None)],
                                  "doc_id long, text string, lang string")
    got = {r.doc_id: (r.lang_pred, r.score) for r in identify_languages(table, known).collect()}
    assert [got[i][0] for i in range(1, 7)] == ["en", "de", "en", "und", "und", "und"]
    assert got[3][1] < got[1][1]


def test_long_texts_in_blocks_match_one_pass():
    rng = np.random.default_rng(5)
    lengths = np.array([0, 5, 16, 17, 100, 1, 32, 0])
    words, steps = rng.normal(size=(lengths.sum(), 3)) * 3, rng.normal(size=(3, 3))
    assert np.allclose(block_marginals(words, lengths, steps, size=16), marginals(words, lengths, steps))
    assert block_marginals(words[:0], lengths[:1], steps).shape == (0, 3)
