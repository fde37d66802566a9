"""Ranked search against scoring every document with every item."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from candela.llm import lexical_search
from tests.llm import plain

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall((text or "").translate(plain.LOWER))


def plain_search(documents, items, top):
    counted = [(i, Counter(terms(text))) for i, text in documents]
    counted = [(i, c) for i, c in counted if c]
    n = len(counted)
    total = sum(sum(c.values()) for _, c in counted)
    df = Counter(t for _, c in counted for t in c)
    wanted = {}
    for item, text in items:
        wanted.setdefault(item, set()).update(terms(text))
    out = []
    for item, own in wanted.items():
        found = []
        for i, c in counted:
            m = 50 + (50 * sum(c.values()) * n) // total
            score = sum(
                math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * ((10**9 * c[t]) // (1000 * c[t] + 20 * m))
                for t in own if c[t]
            )
            if score > 0:
                found.append((-score, i is None, i or 0))
        out += [(item, rank + 1, None if missing else i, -score) for rank, (score, missing, i) in enumerate(sorted(found)[:top])]
    return out


def in_order(rows):
    return sorted(map(tuple, rows), key=lambda row: [(x is not None, x) for x in row])


def search(spark, documents, items, top, parts=4):
    docs = spark.createDataFrame(documents, "doc_id long, text string").withColumn("terms", F.lit("own column")).repartition(parts)
    found = lexical_search.search_documents(docs, spark.createDataFrame(items, "item_id long, text string"), top)
    return in_order(found.collect())


# Invented texts over a small vocabulary with a few frequent words, so that scores tie often.
def invented(draw, words):
    return " ".join(f"W{int(draw.paretovariate(0.4)) % 400}" for _ in range(words))


@pytest.mark.parametrize("query_terms", [40, 500_000])
def test_equals_scoring_every_document(spark, monkeypatch, query_terms):
    monkeypatch.setattr(lexical_search, "QUERY_TERMS", query_terms)
    draw = random.Random(11)
    documents = [(i, invented(draw, draw.choice([1, 5, 30, 300]))) for i in range(1500)]
    documents += [(5000 + i, documents[7][1]) for i in range(300)] + [(9000, invented(draw, 60_000))]
    items = [(i, invented(draw, draw.choice([1, 8, 40]))) for i in range(30)]
    assert search(spark, documents, items, 20) == in_order(plain_search(documents, items, 20))


def test_odd_rows(spark):
    documents = [
        (1, None), (2, ""), (3, " .,;- "), (None, "Été 42 a_b"), (4, "été 42 A b"), (4, "été 42 A b"), (5, "ÉTÉ 42"), (6, "x " * 5000),
    ]
    items = [(1, "été 42"), (1, "b été"), (None, "x"), (2, None), (3, "..."), (4, "unknown"), (5, "A a a")]
    assert search(spark, documents, items, 3) == in_order(plain_search(documents, items, 3))


def test_without_documents_or_items(spark):
    assert search(spark, [], [(1, "a")], 5) == []
    assert search(spark, [(1, "a")], [], 5) == []
    assert search(spark, [(1, None)], [(1, "a")], 5) == []


def test_bounds_hold_and_exclude(spark):
    """A term's bound is never below its part of the score, and mostly 0 where it is absent."""
    draw = random.Random(3)
    texts = [invented(draw, 200) for _ in range(400)]
    _, lengths, sizes, held, counts = next(lexical_search.document_terms(pa.array(texts)))
    vocabulary = np.unique(held)
    absent = empty = 0
    for row in lexical_search._block_rows(list(range(400)), lengths, sizes, held, counts):
        share = np.full(row["n_documents"], 100)
        slices = np.frombuffer(row["slices"], np.uint8).reshape(row["n_rows"], -1)
        most = lexical_search.most_parts(slices, vocabulary, share)
        for column, i in enumerate(row["ids"]):
            own = Counter(dict(zip(*(x[sizes[:i].sum() : sizes[: i + 1].sum()].tolist() for x in (held, counts)))))
            parts = np.array([lexical_search.term_part(own[t], 100) if own[t] else 0 for t in vocabulary.tolist()])
            assert (most[:, column] >= parts).all()
            absent += (parts == 0).sum()
            empty += ((parts == 0) & (most[:, column] == 0)).sum()
    assert empty > 0.9 * absent
