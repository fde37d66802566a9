"""Ranked lexical search over bit-sliced Bloom signatures.

The index holds documents in blocks. Within a block, documents of like size share a bit
matrix: a column per document and as many bit rows as their number of terms calls for. A
term sets three bits of its document's column, and again for every power of two that its
count reaches. A query reads only the rows of its terms: the *and* of a term's rows says
which documents may hold it, at least how often, never missing one that does. Summing the
most that each term can then give bounds every document's score from above.

A task scores documents exactly in order of falling bounds and stops where a bound is below
the k-th best exact score found so far. Such a document cannot be among the k best, so the
result is that of scoring all documents.

Scores: a term's weight is floor(1000 ln((2N+2)/(2df+1))), its part of the score
``weight * (10^9 tf div (1000 tf + 20 m))`` with ``m = 50 + 50 n N div L`` for a document of n terms,
where the corpus has N documents with terms and L terms. Terms are runs of letters and
digits, with A-Z in lower case, and known by 64-bit hashes.

Queries are handled in blocks of a bounded number of terms; each block reads the index, not
the texts. Defined cases: null and empty texts have no terms and never match; a null document
id ranks last among equal scores; repeated documents rank one by one; rows that share an
item id are one item, whose terms count once; an item without terms or matches has no rows.
Other columns are ignored.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from candela.llm.columns import read_corpus
from candela.llm.storage import stored
from candela.llm.tokens import LETTER_WORDS, mixed, text_blocks, word_hashes

BLOCK_BYTES, BLOCK_DOCUMENTS = 8 << 20, 4096
ROWS_PER_ENTRY, MOST_ROWS = 8, 1 << 21
QUERY_TERMS = 500_000  # terms of all items in a query block, held by the driver and every task
CHUNK_TERMS = 512  # terms whose presence in a block of documents is unpacked at once
MERGE_GROUPS = 256

INDEX_SCHEMA = (
    "ids array<long>, n_documents long, n_terms long, lengths binary, sizes binary, terms binary, counts binary, "
    "n_rows int, slices binary"
)


def document_terms(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Per block of texts: its first row, and each text's number of terms, of distinct terms,
    and the sorted distinct terms with their counts."""
    for row, data, offsets in text_blocks(texts):
        words, firsts, _, _ = word_hashes(data, offsets, LETTER_WORDS)
        lengths = np.diff(firsts)
        owner = np.repeat(np.arange(len(lengths)), lengths)
        order = np.lexsort((words, owner))
        words = words[order]
        new = np.ones(len(words), bool)
        new[1:] = (words[1:] != words[:-1]) | (owner[1:] != owner[:-1])
        starts = np.flatnonzero(new)
        counts = np.diff(np.append(starts, len(words)))
        yield row, lengths, np.bincount(owner[starts], minlength=len(lengths)), words[starts], counts


def signature_rows(terms: np.ndarray, level: int, n_rows: int) -> tuple[np.ndarray, ...]:
    """The three bit rows of every term for counts of at least ``2 ** level``."""
    code = mixed(terms ^ mixed(np.array([level + 1], np.uint64)))
    return tuple(((code >> np.uint64(21 * k)) & np.uint64(n_rows - 1)).astype(np.int64) for k in range(3))


def ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """All positions of the ranges, one range after another."""
    before = np.cumsum(sizes) - sizes
    return np.repeat(starts - before, sizes) + np.arange(int(sizes.sum()))


def _block_rows(ids: list, lengths: np.ndarray, sizes: np.ndarray, terms: np.ndarray, counts: np.ndarray) -> list[dict]:
    """Index rows of a block: one for each class of documents with a like number of entries."""
    levels = np.frexp(counts.astype(float))[1]
    owner = np.repeat(np.arange(len(sizes)), sizes)
    entries = np.bincount(owner, weights=levels, minlength=len(sizes))
    classes = np.ceil(np.log2(np.maximum(entries, 1))).astype(int)
    starts = np.cumsum(sizes) - sizes
    rows = []
    for size_class in np.unique(classes[lengths > 0]):
        chosen = np.flatnonzero((classes == size_class) & (lengths > 0))
        at = ranges(starts[chosen], sizes[chosen])
        column = np.repeat(np.arange(len(chosen)), sizes[chosen])
        own_terms, own_counts = terms[at], counts[at]
        n_rows = min(ROWS_PER_ENTRY << int(size_class), MOST_ROWS)
        bits = np.zeros((n_rows, len(chosen)), bool)
        for level in range(int(levels[at].max())):
            reached = own_counts >= 1 << level
            for row in signature_rows(own_terms[reached], level, n_rows):
                bits[row, column[reached]] = True
        rows.append({
            "ids": [ids[i] for i in chosen], "n_documents": len(chosen), "n_terms": int(lengths[chosen].sum()),
            "lengths": lengths[chosen].astype(np.int64).tobytes(), "sizes": sizes[chosen].astype(np.int64).tobytes(),
            "terms": own_terms.tobytes(), "counts": own_counts.astype(np.uint32).tobytes(),
            "n_rows": n_rows, "slices": np.packbits(bits, axis=1).tobytes(),
        })
    return rows


def signature_index(docs: DataFrame) -> DataFrame:
    """The index of ``doc_id, text`` rows, written to the shared folder."""
    schema = pa.schema([
        ("ids", pa.list_(pa.int64())), ("n_documents", pa.int64()), ("n_terms", pa.int64()), ("lengths", pa.binary()),
        ("sizes", pa.binary()), ("terms", pa.binary()), ("counts", pa.binary()), ("n_rows", pa.int32()), ("slices", pa.binary()),
    ])

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, parts, held = [], [], 0

        def closed() -> Iterator[pa.RecordBatch]:
            for row in _block_rows(ids, *(np.concatenate(part) for part in zip(*parts))):
                yield pa.RecordBatch.from_pylist([row], schema)

        for batch in batches:
            own_ids = batch.column(0).to_pylist()
            for row, *found in document_terms(batch.column(1)):
                lengths, sizes, terms, counts = found
                ends = np.cumsum(sizes)
                for start in range(0, len(lengths), BLOCK_DOCUMENTS):
                    stop = min(start + BLOCK_DOCUMENTS, len(lengths))
                    if ids and (held > BLOCK_BYTES or len(ids) + stop - start > BLOCK_DOCUMENTS):
                        yield from closed()
                        ids, parts, held = [], [], 0
                    a, b = int(ends[start] - sizes[start]), int(ends[stop - 1])
                    ids += own_ids[row + start : row + stop]
                    parts.append((lengths[start:stop], sizes[start:stop], terms[a:b], counts[a:b]))
                    held += 16 * (b - a)
        if ids:
            yield from closed()

    return stored(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(blocks, INDEX_SCHEMA), "signature-index")


def query_terms(items: DataFrame) -> DataFrame:
    """Distinct ``item_id, term`` rows of ``item_id, text`` rows."""
    def terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, _, sizes, found, _ in document_terms(batch.column(1)):
                owner = np.repeat(np.arange(row, row + len(sizes)), sizes)
                yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(owner)), pa.array(found.view(np.int64))], ["item_id", "term"])

    return items.select(F.col("item_id").cast("long"), "text").mapInArrow(terms, "item_id long, term long").distinct()


def document_frequencies(index: DataFrame, terms: np.ndarray) -> np.ndarray:
    """How many documents hold each of the sorted ``terms``."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(terms), np.int64)
        for batch in batches:
            for held in batch.column(0):
                held = np.frombuffer(held.as_buffer(), np.uint64)
                place = np.minimum(np.searchsorted(terms, held), len(terms) - 1)
                total += np.bincount(place[terms[place] == held], minlength=len(terms))
        known = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(known), pa.array(total[known])], ["place", "df"])

    found = index.select("terms").mapInArrow(counted, "place long, df long").groupBy("place").agg(F.sum("df").alias("df")).toPandas()
    out = np.zeros(len(terms), np.int64)
    out[found["place"].to_numpy(np.int64)] = found["df"].to_numpy(np.int64)
    return out


def term_part(count, share: np.ndarray) -> np.ndarray:
    """What a term with weight 1 gives for its count in documents whose m is ``share``."""
    return (1_000_000_000 * count) // (1000 * count + 20 * share)


def most_parts(slices: np.ndarray, terms: np.ndarray, share: np.ndarray) -> np.ndarray:
    """For every term and document of a block, the most that the term can give with weight 1."""
    n_rows, columns = len(slices), len(share)
    most = np.zeros((len(terms), columns))
    open_terms, present, before = np.arange(len(terms)), None, 0
    for level in range(64):
        a, b, c = signature_rows(terms[open_terms], level, n_rows)
        reached = slices[a] & slices[b] & slices[c]
        present = reached if present is None else present & reached
        some = present.any(axis=1)
        open_terms, present = open_terms[some], present[some]
        if not len(open_terms):
            break
        gives = term_part((2 << level) - 1, share)
        most[open_terms] += np.unpackbits(present, axis=1, count=columns) * (gives - before).astype(float)
        before = gives
    return most


class _Best:
    """The best exact scores of one item so far, ties by document id with nulls last."""

    def __init__(self, top: int):
        self.top, self.rows = top, (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, bool))

    def add(self, scores: np.ndarray, ids: np.ndarray, missing: np.ndarray) -> None:
        merged = [np.concatenate(x) for x in zip(self.rows, (scores, ids, missing))]
        order = np.lexsort((merged[1], merged[2], -merged[0]))[: self.top]
        self.rows = tuple(x[order] for x in merged)

    @property
    def least(self) -> int:
        """A document with a lower score cannot enter."""
        return int(self.rows[0][-1]) if len(self.rows[0]) == self.top else 1


def best_documents(index: DataFrame, items: pd.DataFrame, totals: tuple[int, int], top: int) -> DataFrame:
    """Each task's ``top`` best documents for every item of one query block (``item_id, term``)."""
    documents, all_terms = totals
    terms, place = np.unique(items["term"].to_numpy(np.int64).view(np.uint64), return_inverse=True)
    weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * int(df) + 1))) for df in document_frequencies(index, terms)])
    queries = [(None if pd.isna(item) else int(item), place[rows]) for item, rows in items.groupby("item_id", dropna=False).indices.items()]
    chunks, size = [[]], 0
    for query in queries:
        if size + len(query[1]) > CHUNK_TERMS and chunks[-1]:
            chunks.append([])
            size = 0
        chunks[-1].append(query)
        size += len(query[1])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = {item: _Best(top) for item, _ in queries}
        for batch in batches:
            for row in range(batch.num_rows):
                block = batch.slice(row, 1).to_pylist()[0]
                ids = np.array([i or 0 for i in block["ids"]], np.int64)
                missing = np.array([i is None for i in block["ids"]])
                lengths, sizes = np.frombuffer(block["lengths"], np.int64), np.frombuffer(block["sizes"], np.int64)
                held, counts = np.frombuffer(block["terms"], np.uint64), np.frombuffer(block["counts"], np.uint32)
                slices = np.frombuffer(block["slices"], np.uint8).reshape(block["n_rows"], -1)
                share = 50 + (50 * lengths * documents) // all_terms
                starts = np.cumsum(sizes) - sizes

                def exact(chosen: np.ndarray, own: np.ndarray) -> np.ndarray:
                    at = ranges(starts[chosen], sizes[chosen])
                    column = np.repeat(np.arange(len(chosen)), sizes[chosen])
                    wanted = terms[own]
                    found = np.minimum(np.searchsorted(wanted, held[at]), len(wanted) - 1)
                    hit = np.flatnonzero(wanted[found] == held[at])
                    scores = np.zeros(len(chosen), np.int64)
                    parts = term_part(counts[at[hit]].astype(np.int64), share[chosen[column[hit]]])
                    np.add.at(scores, column[hit], weights[own[found[hit]]] * parts)
                    return scores

                for chunk in chunks:
                    used = np.unique(np.concatenate([own for _, own in chunk]))
                    most = most_parts(slices, terms[used], share)
                    for item, own in chunk:
                        own, kept = np.sort(own), best[item]
                        bounds = weights[own].astype(float) @ most[np.searchsorted(used, own)]
                        open_documents = np.flatnonzero(bounds >= kept.least)
                        open_documents = open_documents[np.argsort(-bounds[open_documents])]
                        step = top
                        while len(open_documents):
                            chosen, open_documents = open_documents[:step], open_documents[step:]
                            scores = exact(chosen, own)
                            found = scores >= kept.least
                            kept.add(scores[found], ids[chosen[found]], missing[chosen[found]])
                            open_documents = open_documents[bounds[open_documents] >= kept.least]
                            step *= 2
        for item, kept in best.items():
            scores, ids, missing = kept.rows
            yield pa.RecordBatch.from_arrays(
                [pa.array([item] * len(ids), pa.int64()), pa.array(ids, mask=missing), pa.array(scores)], ["item_id", "doc_id", "score"]
            )

    columns = ["ids", "lengths", "sizes", "terms", "counts", "n_rows", "slices"]
    return index.select(columns).mapInArrow(search, "item_id long, doc_id long, score long")


def ranked(found: DataFrame, top: int, *groups: str) -> DataFrame:
    """The ``top`` best rows of every item and group, with their ``rank``."""
    order = Window.partitionBy("item_id", *groups).orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top)


def search_documents(docs: DataFrame, items: DataFrame, top: int = 50) -> DataFrame:
    """``item_id, rank, doc_id, score``: the ``top`` best documents with a score above 0."""
    index = signature_index(docs)
    totals = index.agg(F.coalesce(F.sum("n_documents"), F.lit(0)), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
    wanted = stored(query_terms(items), "query-terms")
    size = wanted.count() if totals[0] else 0
    if not size:
        return docs.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    blocks = -(-size // QUERY_TERMS)
    found = reduce(DataFrame.unionByName, [
        best_documents(index, rows, tuple(totals), top)
        for rows in (wanted.filter(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == n).toPandas() for n in range(blocks))
        if len(rows)
    ])
    # Tasks merge in groups first: an item's rows grow with the number of tasks.
    merged = ranked(found.withColumn("part", F.spark_partition_id() % MERGE_GROUPS), top, "part").drop("part", "rank")
    return ranked(merged, top).select("item_id", "rank", "doc_id", "score")


def benchmark_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 50 documents that match each benchmark item best."""
    return search_documents(read_corpus(spark, tables_dir, "documents"), read_corpus(spark, tables_dir, "benchmark"))
