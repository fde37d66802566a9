"""The n-gram Jaccard join against comparing every pair of documents."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from candela.llm import jaccard_join
from candela.llm.tokens import shingle_sets
from tests.llm import plain


def components(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("key", F.lit("own column")).repartition(5)
    found = jaccard_join.near_duplicate_components(docs).collect()
    return {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found}, len(found)


def invented(rng, n):
    return [f"w{rng.randrange(3000)}" for _ in range(n)]


def test_matches_all_pairs_on_edited_copies(spark):
    """Groups larger than the rare limit, edits around the threshold, shared passages."""
    rng = random.Random(5)
    passage = invented(rng, 60)
    texts = [invented(rng, rng.randrange(60, 400)) for _ in range(60)]
    texts += [invented(rng, 80)[:20] + passage + invented(rng, 200) for _ in range(50)]
    for size, copies in ((40, 60), (300, 60), (900, 12), (12, 40), (5, 6)):
        base = invented(rng, size)
        for _ in range(copies):
            edited = list(base)
            for _ in range(rng.randrange(0, max(2, size // 40))):
                edited[rng.randrange(size)] = f"new{rng.randrange(9999)}"
            texts.append(edited)
    rows = [(i, " ".join(t)) for i, t in enumerate(texts)]
    found, n = components(spark, rows)
    assert n == len(rows)
    assert found == plain.near_components(dict(rows))


def test_odd_rows(spark):
    long_text = " ".join(f"w{i}" for i in range(30000))
    rows = [(1, None), (2, ""), (3, " \t\n"), (4, "one two"), (5, "One  TWO"), (6, "one two three"), (7, long_text),
            (8, long_text + " end"), (9, "É é"), (10, "é é")]
    found, _ = components(spark, rows)
    assert found == plain.near_components(dict(rows))
    assert found[1] == (0, 1) and found[5][1] == 4 and found[8][1] == 7


def test_empty_table_and_repeated_rows(spark):
    assert components(spark, [])[0] == {}
    text = " ".join(f"w{i}" for i in range(50))
    docs = spark.createDataFrame([(2, text, "a"), (2, text, "a"), (1, text, "b"), (3, "x", None)], "doc_id long, text string, source string")
    kept = jaccard_join.without_near_duplicates(docs).collect()
    assert sorted(r["doc_id"] for r in kept) == [1, 3]


# Invented texts: two unlike ones, and a near copy of the second.
FIRST, SECOND = (" ".join(f"{letter}{i}" for i in range(60)) for letter in "ab")
NEAR_SECOND = SECOND + " end"


def test_rows_that_share_an_id_go_only_as_copies(spark):
    rows = [(1, FIRST), (2, FIRST), (2, SECOND), (3, NEAR_SECOND), (None, FIRST), (None, "alone"), (5, None), (5, None), (6, "")]
    docs = spark.createDataFrame([(*row, "x") for row in rows], "doc_id long, text string, text_hash string")
    kept = jaccard_join.without_near_duplicates(docs)
    assert kept.columns == docs.columns
    found = sorted(((r.doc_id, r.text) for r in kept.collect()), key=str)
    assert found == sorted([(1, FIRST), (2, SECOND), (None, "alone"), (5, None), (6, "")], key=str)


def test_texts_without_an_id_are_compared(spark):
    rows = [(None, SECOND), (None, SECOND), (7, NEAR_SECOND), (8, FIRST)]
    found = jaccard_join.near_duplicate_components(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((str(r.doc_id), r.component_id) for r in found) == [("7", 7), ("8", 8), ("None", 7), ("None", 7)]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_matches_all_pairs_on_tables(spark, folder):
    import os

    docs = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], folder, "documents.parquet"))
    found = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in jaccard_join.near_duplicate_components(docs).collect()}
    assert found == plain.near_components({r["doc_id"]: r["text"] for r in docs.select("doc_id", "text").collect()})


def test_shingles_respect_text_borders():
    texts = ["a b c d e f", None, "", "a b", "A B C D E F", "b c d e f a", "x" * 3_000_000 + " a b c d e f"]
    sets = list(shingle_sets(pa.array(texts)))
    assert [len(s) for s in sets] == [2, 0, 0, 1, 2, 2, 3]
    assert (sets[0] == sets[4]).all() and len(np.intersect1d(sets[0], sets[5])) == 1
    assert set(sets[0]) < set(sets[6])
