"""The class language model: counts against plain Python, and held-out quality."""

from __future__ import annotations

import math
import os
import zlib
from collections import Counter

import numpy as np
import pytest

from candela.llm import class_language_model as lm
from candela.llm.word_classes import exchange_classes
from tests.llm import plain


def base(rows):
    """(held out, tokens, known, N, base score) by id, from plain counts."""
    out = lambda i: zlib.crc32(("" if i is None else str(i)).encode()) % 10 == 0
    counts = Counter(w for i, t in rows if not out(i) for w in plain.words(t) + [None])
    total, distinct = sum(counts.values()), len(counts)
    found = {}
    for i, text in rows:
        w = plain.words(text) + [None]
        score = sum(math.log10((counts[x] + 0.1) / (total + 0.1 * (distinct + 1))) for x in w)
        found[i] = (out(i), len(w), sum(counts[x] > 0 for x in w), total, score)
    return found


def check(scored, rows):
    want = base(rows)
    assert len(scored) == len(rows)
    for r in scored:
        held, n, known, total, score = want[r["doc_id"]]
        assert (r["held_out"], r["n_tokens"], r["n_known"], r["train_tokens"]) == (held, n, known, total)
        assert r["base_score"] == pytest.approx(score, rel=1e-9)
        assert r["score"] < 0 and r["perplexity"] >= 1


@pytest.mark.parametrize("size", [lm.CHUNK_TOKENS, 5000])
def test_counts_and_held_out_quality(spark, monkeypatch, size):
    """Also with small chunks, so that most counts are added up over many of them."""
    monkeypatch.setattr(lm, "CHUNK_TOKENS", size)
    path = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "documents.parquet")
    docs = spark.read.parquet(path)
    scored = lm.scored_documents(docs).collect()
    check(scored, [(r["doc_id"], r["text"]) for r in docs.select("doc_id", "text").collect()])
    held = [r for r in scored if r["held_out"]]
    assert sum(r["score"] for r in held) > sum(r["base_score"] for r in held)


def test_odd_rows(spark):
    rows = [(1, None), (2, ""), (None, "a b"), (4, "É é " * 50000), (5, "a b a b"), (6, "x")]
    docs = spark.createDataFrame([(i, t, 1.0) for i, t in rows], "doc_id long, text string, score double")
    check(lm.scored_documents(docs).collect(), rows)
    assert lm.scored_documents(docs.limit(0)).count() == 0


def test_exchange_finds_planted_classes():
    """Units 0-9 are always followed by units 10-19 and the other way round."""
    rng = np.random.default_rng(0)
    bigrams = np.zeros((21, 21))
    bigrams[:10, 10:20] = rng.integers(50, 100, (10, 10))
    bigrams[10:20, :10] = rng.integers(50, 100, (10, 10))
    bigrams[20, 0] = bigrams[10, 20] = 5
    classes = exchange_classes(bigrams, 3, 20)
    assert classes[20] == 0 and len(set(classes[:10])) == 1 and len(set(classes[10:20])) == 1 and classes[0] != classes[10]


def test_rare_words_get_classes_of_their_own(spark):
    """Made-up texts take words from two lists in turn. Most words are rare and all end
    alike, so only their neighbours tell the lists apart; knowing the list halves the choice."""
    rng = np.random.default_rng(0)
    weights = 1 / (np.arange(3000) + 300)
    picks = rng.choice(3000, (1500, 60), p=weights / weights.sum())
    rows = [(i, " ".join(f"{'ab'[k % 2]}{w}xyz" for k, w in enumerate(p))) for i, p in enumerate(picks.tolist())]
    scored = lm.scored_documents(spark.createDataFrame(rows, "doc_id long, text string")).filter("held_out").collect()
    gain = sum(r["score"] - r["base_score"] for r in scored) / sum(r["n_tokens"] for r in scored)
    assert gain > 2 / 3 * math.log10(2)


def test_probabilities_sum_to_one(spark):
    """Over all words and one unseen word in each class, after any class."""
    rows = [(i, "a b c a b d e a") for i in range(1, 9)]
    tagged, distinct, _ = lm.tagged_documents(spark.createDataFrame(rows, "doc_id long, text string"))
    transitions, sizes = lm.class_probabilities(lm.class_bigrams(tagged), distinct)
    assert np.allclose((10.0**transitions).sum(1), 1.0)
    counts, classes = Counter(), {}
    for r in tagged.filter("not held_out").collect():
        tokens = [*plain.words(rows[r["doc_id"] - 1][1]), None]
        counts.update(tokens)
        classes.update(zip(tokens, r["classes"]))
    for c in set(classes.values()):
        inside = sum(10.0 ** (math.log10(counts[w] + lm.SMOOTHING) - sizes[c]) for w in classes if classes[w] == c)
        assert inside + 10.0 ** (math.log10(lm.SMOOTHING) - sizes[c]) == pytest.approx(1.0)
