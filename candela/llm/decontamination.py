"""Benchmark decontamination with a generalised suffix automaton of the test items.

The items' words form one automaton; every text is streamed through it, tracking the
longest run that ends at each word and stands in some item. Runs of ten words (or a whole
shorter item) are hits. Cleaning removes hit spans from the texts and drops a document when
more than half of its words are hit.

Texts never move: the automaton goes to them. It is built from at most ``BLOCK_WORDS`` item
words at a time, so its size is bounded; a larger benchmark takes several passes, each of
which adds to the hits found before. Only runs of words that all occur in the block's items
are streamed; numpy finds those.

Defined cases: null or wordless texts have no hits, null or wordless items match nothing;
repeated items and item ids count once; an empty benchmark leaves every text clean; other
columns pass through, and result columns replace input columns of the same name.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from candela.llm.columns import read_corpus
from candela.llm.storage import stored
from candela.llm.suffix_automaton import SuffixAutomaton
from candela.llm.tokens import LETTER_WORDS, text_blocks, word_hashes

WINDOW = 10
MAX_COVERAGE = 0.5
BLOCK_WORDS = 100_000

SPAN = T.StructType([T.StructField(name, T.IntegerType()) for name in ("first", "last", "begin", "end")])
FOUND = T.StructType([
    T.StructField("n_words", T.LongType()),
    T.StructField("hit_spans", T.ArrayType(SPAN)),
    T.StructField("items", T.ArrayType(T.StringType())),
])


def item_blocks(items: DataFrame, most_words: int = BLOCK_WORDS) -> Iterator[tuple[list[str], list[np.ndarray]]]:
    """Items as ids and word hashes, in blocks of at most ``most_words`` words or one item."""
    ids, texts, total = [], [], 0
    for row in items.select(F.col("item_id").cast("string"), "text").distinct().toLocalIterator():
        words = text_words(row["text"])
        if ids and total + len(words) > most_words:
            yield ids, texts
            ids, texts, total = [], [], 0
        if len(words):
            ids.append(row["item_id"] or "")
            texts.append(words)
            total += len(words)
    if ids:
        yield ids, texts


def text_words(text: str | None) -> np.ndarray:
    data = np.frombuffer((text or "").encode(), np.uint8)
    return word_hashes(data, np.array([0, len(data)]), LETTER_WORDS)[0]


class ItemIndex:
    """The automaton of one block of items and the vocabulary that leads into it."""

    def __init__(self, ids: list[str], texts: list[np.ndarray], window: int):
        self.ids = ids
        self.vocabulary = np.unique(np.concatenate(texts))
        self.shortest = min(window, min(map(len, texts)))
        self.automaton = SuffixAutomaton([np.searchsorted(self.vocabulary, t).tolist() for t in texts], window)

    def hits(self, words: np.ndarray, firsts: np.ndarray) -> Iterator[tuple[int, list[tuple[int, int]], set[int]]]:
        """``(text, spans of words, items)`` of every streamed run with a hit."""
        at = np.minimum(np.searchsorted(self.vocabulary, words), len(self.vocabulary) - 1)
        known = np.concatenate([[False], self.vocabulary[at] == words, [False]])
        edges = np.flatnonzero(known[1:] != known[:-1])
        for a, b in zip(edges[::2], edges[1::2]):
            if b - a < self.shortest:
                continue
            text = int(np.searchsorted(firsts, a, "right")) - 1
            while a < b:  # a run may go on into the next text
                stop = min(b, firsts[text + 1])
                if stop - a >= self.shortest:
                    spans, numbers = self.automaton.matches(at[a:stop].tolist())
                    if spans:
                        base = int(a - firsts[text])
                        yield text, [(base + begin, base + end) for begin, end in spans], numbers
                a, text = stop, text + 1


def _merged(spans: list[tuple[int, int]]) -> list[list[int]]:
    out: list[list[int]] = []
    for begin, end in sorted(spans):
        if out and begin <= out[-1][1]:
            out[-1][1] = max(out[-1][1], end)
        else:
            out.append([begin, end])
    return out


def _scan(batches: Iterator[pa.RecordBatch], index) -> Iterator[pa.RecordBatch]:
    """Add the hits of one block of items to each row's ``hit_spans`` and ``items``."""
    index = index.value if index is not None else None
    kind = pa.list_(pa.struct([(name, pa.int32()) for name in ("first", "last", "begin", "end")]))
    for batch in batches:
        counts, all_spans, all_items = [], [], []
        earlier = batch.column("_before").to_pylist() if "_before" in batch.schema.names else None
        for row, data, offsets in text_blocks(batch.column("_text")):
            words, firsts, start, end = word_hashes(data, offsets, LETTER_WORDS)
            spans: dict[int, list[tuple[int, int]]] = {}
            items: dict[int, set[str]] = {}
            for text, found, numbers in index.hits(words, firsts) if index else ():
                spans.setdefault(text, []).extend(found)
                items.setdefault(text, set()).update(index.ids[n] for n in numbers)
            for text in range(len(offsets) - 1):
                before = earlier[row + text] if earlier else None
                if before and before["hit_spans"]:
                    spans.setdefault(text, []).extend((x["first"], x["last"]) for x in before["hit_spans"])
                    items.setdefault(text, set()).update(before["items"])
                base, shift = firsts[text], offsets[text]
                all_spans.append([
                    {"first": a, "last": b, "begin": int(start[base + a] - shift), "end": int(end[base + b - 1] - shift)}
                    for a, b in _merged(spans[text])
                ] if text in spans else [])
                all_items.append(sorted(items.get(text, ())))
            counts.extend(np.diff(firsts).tolist())
        found = pa.StructArray.from_arrays(
            [pa.array(counts, pa.int64()), pa.array(all_spans, kind), pa.array(all_items, pa.list_(pa.string()))],
            ["n_words", "hit_spans", "items"],
        )
        names = [n for n in batch.schema.names if n != "_before"]
        yield pa.RecordBatch.from_arrays([batch.column(n) for n in names] + [found], [*names, "_found"])


def with_hits(docs: DataFrame, items: DataFrame, text: str = "text", window: int = WINDOW,
              most_words: int = BLOCK_WORDS) -> DataFrame:
    """All rows and columns, ``text`` renamed to ``_text``, with a ``_found`` struct of hits."""
    spark = docs.sparkSession
    rows = docs.withColumnRenamed(text, "_text")
    plain = rows.schema
    blocks = item_blocks(items, most_words)
    block = next(blocks, None)
    while True:
        index = spark.sparkContext.broadcast(ItemIndex(*block, window)) if block else None
        schema = T.StructType([*plain.fields, T.StructField("_found", FOUND)])
        rows = rows.mapInArrow(partial(_scan, index=index), schema)
        block = next(blocks, None) if block else None
        if block is None:
            return rows
        rows = stored(rows, "scanned").withColumnRenamed("_found", "_before")


def scanned_for_items(docs: DataFrame, items: DataFrame, text: str = "text", **options) -> DataFrame:
    """All rows with ``n_words``, ``hit_spans`` and ``items``, the ids of the items found.

    A span has its first word and the word after its last, and the same in bytes.
    """
    kept = [F.col("_text").alias(text) if c == text else F.col(c) for c in docs.columns if c not in FOUND.names]
    return with_hits(docs, items, text, **options).select(*kept, "_found.*")


def decontaminated(docs: DataFrame, items: DataFrame, max_coverage: float = MAX_COVERAGE) -> DataFrame:
    """Documents without their hit spans, in the input's columns.

    A document with more than ``max_coverage`` of its words hit is dropped.
    """
    found = with_hits(docs, items)
    spans, raw = F.col("_found.hit_spans"), F.col("_text").cast("binary")
    hit = F.aggregate(spans, F.lit(0), lambda n, s: n + s["last"] - s["first"])

    def cut(state, span):
        between = F.substring(raw, state["at"] + 1, span["begin"] - state["at"]).cast("string")
        return F.struct(span["end"].alias("at"), F.concat(state["parts"], F.array(between)).alias("parts"))

    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))
    left = F.aggregate(spans, start, cut, lambda s: F.concat(
        F.array_join(s["parts"], ""), F.substring(raw, s["at"] + 1, F.octet_length("_text")).cast("string")
    ))
    changed = F.size(spans) > 0
    columns = {"text": F.when(changed, left).otherwise(F.col("_text"))}
    if "n_chars" in docs.columns:
        size = F.when(changed, F.length(left)).otherwise(F.col("n_chars"))
        columns["n_chars"] = size.cast(docs.schema["n_chars"].dataType)
    return found.filter(hit <= max_coverage * F.col("_found.n_words")).select(
        *[columns[c].alias(c) if c in columns else F.col(c) for c in docs.columns]
    )


def document_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document stands in the benchmark, and in which items."""
    docs = read_corpus(spark, tables_dir, "documents").select("doc_id", "text")
    found = scanned_for_items(docs, read_corpus(spark, tables_dir, "benchmark"))
    hit = F.aggregate("hit_spans", F.lit(0).cast("long"), lambda n, s: n + s["last"] - s["first"])
    return found.select(
        "doc_id", "n_words", hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        (hit > 0).alias("contaminated"),
    )
