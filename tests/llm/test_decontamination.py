"""Benchmark decontamination against looking for every window in every text."""

from __future__ import annotations

import os
import random

import pytest

from candela.llm import decontamination
from candela.llm.suffix_automaton import SuffixAutomaton
from tests.llm import plain


def result(found):
    rows = found.collect()
    return {
        r["doc_id"]: (r["n_words"], sum(s["last"] - s["first"] for s in r["hit_spans"]), len(r["items"]), r["items"])
        for r in rows
    }


def expected(docs, items):
    out = {}
    for i, text in docs:
        n, hit, found, _, _ = plain.contamination(text, items)
        ids = sorted({str(k) for k, item in items if plain.contamination(text, [(k, item)])[4]})
        out[i] = (n, hit, found, ids)
    return out


@pytest.mark.parametrize("most_words", [100_000, 60])
def test_matches_window_search(spark, most_words):
    """Few distinct words, so that runs repeat, overlap and cross items."""
    rng = random.Random(3)
    said = lambda n: " ".join(rng.choice(["a", "b", "C", "é", "d"]) for _ in range(n))
    items = [(i, said(rng.choice([1, 3, 6, 9, 10, 12, 30])) if i > 2 else None) for i in range(12)] + [(50, ""), (51, "...")]
    docs = [(i, said(rng.randrange(0, 200))) for i in range(60)] + [(900, None), (901, ""), (902, "é, é! É\n" * 400)]
    frame = spark.createDataFrame(docs, "doc_id long, text string").repartition(3)
    bench = spark.createDataFrame(items, "item_id long, text string")
    found = result(decontamination.scanned_for_items(frame, bench, most_words=most_words))
    assert found == expected(docs, [(i, t) for i, t in items if i != 50])


def test_automaton_tracks_runs_of_several_sequences():
    rng = random.Random(1)
    for _ in range(200):
        items = [[rng.randrange(3) for _ in range(rng.randrange(1, 12))] for _ in range(4)]
        text = [rng.randrange(3) for _ in range(40)]
        spans, numbers = SuffixAutomaton(items, 4).matches(text)
        want, where = set(), set()
        for k, item in enumerate(items):
            size = min(4, len(item))
            windows = {tuple(item[i : i + size]) for i in range(len(item) - size + 1)}
            for i in range(len(text) - size + 1):
                if tuple(text[i : i + size]) in windows:
                    want.add((i, i + size))
                    where.add(k)
        assert (set(spans), numbers) == (want, where)


def test_cleaning_cuts_spans_and_drops_covered_documents(spark):
    item = " ".join(f"q{i}" for i in range(12))
    before, after = "élan " * 10, " ".join(f"z{i}" for i in range(10))
    rows = [(1, f"{before}{item}. {after}", 5, "x"), (2, item, 5, "x"), (3, None, None, None), (4, before, 7, "y")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_chars long, items string")
    bench = spark.createDataFrame([(7, item), (7, item)], "item_id long, text string")
    kept = {r["doc_id"]: r for r in decontamination.decontaminated(docs, bench).collect()}
    assert set(kept) == {1, 3, 4}
    assert kept[1]["text"] == f"{before}. {after}" and kept[1]["n_chars"] == len(kept[1]["text"])
    assert kept[4]["text"] == before and kept[4]["n_chars"] == 7 and kept[4]["items"] == "y"
    assert decontamination.decontaminated(docs, bench.limit(0)).count() == 4
    assert decontamination.decontaminated(docs.limit(0), bench).count() == 0


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_matches_window_search_on_tables(spark, folder):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    items = [(r["item_id"], r["text"]) for r in spark.read.parquet(f"{tables}/benchmark.parquet").collect()]
    docs = spark.read.parquet(f"{tables}/documents.parquet").limit(300).collect()
    found = {r["doc_id"]: tuple(r[1:]) for r in decontamination.document_contamination(spark, tables).collect()}
    for r in docs:
        assert found[r["doc_id"]] == plain.contamination(r["text"], items)
