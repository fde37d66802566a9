"""Brown class-based language model: train on part of a corpus, score all of it.

Words fall into classes by exchange clustering. A text's probability is that of its class
sequence, each class given the one before, times that of each word within its class. Both
are smoothed, so unseen words and transitions keep some probability.

Every word is clustered, however many there are. Texts are kept in chunks, as positions in
the chunk's list of distinct words. In each sweep a chunk counts the classes beside each of
its words and sends them to the words' buckets, by hash. A bucket adds up what all chunks
sent, moves its words to their best classes and answers each chunk. Only the class-by-class
matrix is held in one place.

To start from, the most frequent words are clustered with all others taken as one. A word
leaves the others' class once its neighbours speak for another one by more than naming a
class costs; without that, words seen once or twice would follow chance.

Defined cases: a null or empty text is just its end token; a null id counts as an empty one
for the hold-out; repeated rows are learned and scored each; an empty corpus gives no rows,
and a corpus without training rows scores by smoothing alone. Words that training has not
seen stay in the others' class. Other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from candela.llm.columns import read_corpus
from candela.llm.storage import stored
from candela.llm.tokens import text_blocks, word_hashes
from candela.llm.word_classes import exchange_classes

CHUNK_TOKENS = 3 << 18
FIRST_WORDS = 700  # clustered one by one to start from
SWEEPS = 4
CLASSES = 32
SMOOTHING = 0.1

END = np.uint64(0x5EED5EED5EED5EED)  # the token after each text's last word
HELD_OUT = 10

COUNTS = "chunk long, bucket int, words binary, classes binary, cells binary, n binary"
ANSWERS = "chunk long, bucket int, classes binary, counts binary"


def held_out(doc_id: Column) -> Column:
    """One id in ten is kept out of training."""
    text = F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")
    return F.crc32(text) % HELD_OUT == 0


def packed(values: np.ndarray) -> bytes:
    """32-bit numbers with all low bytes first, which compresses well."""
    return values.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes()


def unpacked(data: bytes) -> np.ndarray:
    return np.frombuffer(data, np.uint8).reshape(4, -1).T.copy().view("<u4").ravel().astype(np.int64)


def _chunks(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """Whole texts, about ``size`` tokens a row: ``words`` are the sorted distinct
    hashes, ``tokens`` positions among them, ``sizes`` the tokens of each text."""
    context = TaskContext.get()
    chunk = (context.partitionId() if context else 0) << 32

    def row(parts):
        words, tokens = np.unique(np.concatenate([p[0] for p in parts]), return_inverse=True)
        ids = pa.concat_arrays([p[2] for p in parts])
        held = pa.concat_arrays([p[3] for p in parts])
        ends = pa.array([0, len(ids)], pa.int32())
        return pa.RecordBatch.from_arrays([
            pa.array([chunk], pa.int64()), pa.array([words.tobytes()], pa.binary()), pa.array([packed(tokens)], pa.binary()),
            pa.array([packed(np.concatenate([p[1] for p in parts]))], pa.binary()),
            pa.ListArray.from_arrays(ends, ids), pa.ListArray.from_arrays(ends, held),
        ], ["chunk", "words", "tokens", "sizes", "doc_ids", "held_out"])

    parts, waiting = [], 0
    for batch in batches:
        for first, data, offsets in text_blocks(batch.column("text")):
            words, firsts, _, _ = word_hashes(data, offsets)
            sizes = np.diff(firsts) + 1
            beside = [batch.column(c).slice(first, len(sizes)) for c in ("doc_id", "held_out")]
            parts.append((np.insert(words, firsts[1:], END), sizes, *beside))
            waiting += int(sizes.sum())
            if waiting >= size:
                yield row(parts)
                parts, waiting, chunk = [], 0, chunk + 1
    if parts:
        yield row(parts)


def rows_of(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """Rows one at a time, since each holds a whole chunk."""
    for batch in batches:
        for at in range(len(batch)):
            yield batch.slice(at, 1).to_pylist()[0]


def _training_pairs(row: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The chunk's words, and every training token with the one before it."""
    words, tokens = np.frombuffer(row["words"], np.uint64), unpacked(row["tokens"])
    before = np.concatenate([[np.searchsorted(words, END)], tokens[:-1]])
    training = np.repeat(~np.array(row["held_out"], bool), unpacked(row["sizes"]))
    return words, before[training], tokens[training]


def _frequent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``word, n`` of each chunk's most frequent training words."""
    for row in rows_of(batches):
        words, _, tokens = _training_pairs(row)
        n = np.bincount(tokens, minlength=len(words))
        n[words == END] = 0
        top = np.argsort(-n, kind="stable")[: 8 * FIRST_WORDS]
        top = top[n[top] > 0]
        yield pa.RecordBatch.from_arrays([pa.array(words[top].view(np.int64)), pa.array(n[top])], ["word", "n"])


def places(words: np.ndarray, among: np.ndarray) -> np.ndarray:
    """Each word's position in the sorted ``among``; its length for words not in it."""
    if not len(among):
        return np.zeros(len(words), np.int64)
    at = np.minimum(np.searchsorted(among, words), len(among) - 1)
    return np.where(among[at] == words, at, len(among))


def _first_bigrams(batches: Iterator[pa.RecordBatch], first: np.ndarray) -> Iterator[pa.RecordBatch]:
    """``pair, n``: how often one of the ``first`` words, or any other word, follows another."""
    size = len(first) + 1
    total = np.zeros(size * size, np.int64)
    for row in rows_of(batches):
        words, before, tokens = _training_pairs(row)
        at = places(words, first)
        total += np.bincount(at[before] * size + at[tokens], minlength=size * size)
    seen = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["pair", "n"])


def first_classes(chunks: DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The most frequent words, sorted; their classes, then that of all others; class bigrams."""
    top = chunks.select("words", "tokens", "sizes", "held_out").mapInArrow(_frequent, "word long, n long")
    top = top.groupBy("word").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "word").limit(FIRST_WORDS).toArrow()
    first = np.sort(np.append(top["word"].to_numpy().view(np.uint64), END))
    pairs = chunks.select("words", "tokens", "sizes", "held_out").mapInArrow(partial(_first_bigrams, first=first), "pair long, n long")
    found = pairs.groupBy("pair").agg(F.sum("n").alias("n")).toArrow()
    size = len(first) + 1
    bigrams = np.zeros(size * size)
    bigrams[found["pair"].to_numpy()] = found["n"].to_numpy()
    bigrams = bigrams.reshape(size, size)
    classes = exchange_classes(bigrams, CLASSES, int(np.searchsorted(first, END)))
    member = np.eye(CLASSES)[classes]
    return first, classes, member.T @ bigrams @ member


def neighbour_counts(row: dict, classes: np.ndarray, buckets: int) -> pa.RecordBatch:
    """How often each class stands before and after each of the chunk's words, by bucket.

    A cell is the word's position in its bucket's part times ``2 * CLASSES``, plus the class of
    the token before, or ``CLASSES`` plus that of the token after. Cells are sent as differences.
    """
    words, before, tokens = _training_pairs(row)
    small = np.int32 if len(words) * 2 * CLASSES < 1 << 31 else np.int64
    before, tokens, classes = before.astype(small), tokens.astype(small), classes.astype(small)
    keys = np.concatenate([tokens * (2 * CLASSES) + classes[before], before * (2 * CLASSES) + CLASSES + classes[tokens]])
    keys, n = np.unique(keys, return_counts=True)
    keys = keys.astype(np.int64)
    bucket = (words >> np.uint64(32)).astype(np.int64) * buckets >> 32
    used, start = np.unique(bucket, return_index=True)
    edges = np.append(start, len(words))
    cuts = np.searchsorted(keys, edges * (2 * CLASSES))
    columns = [[], [], [], []]
    for a, b, low, high in zip(edges[:-1], edges[1:], cuts[:-1], cuts[1:]):
        columns[0].append(words[a:b].tobytes())
        columns[1].append(classes[a:b].astype(np.uint8).tobytes())
        columns[2].append(packed(np.diff(keys[low:high], prepend=a * 2 * CLASSES)))
        columns[3].append(packed(n[low:high]))
    return pa.RecordBatch.from_arrays(
        [pa.array([row["chunk"]] * len(used), pa.int64()), pa.array(used.astype(np.int32)), *[pa.array(c, pa.binary()) for c in columns]],
        ["chunk", "bucket", "words", "classes", "cells", "n"],
    )


def _first_counts(batches: Iterator[pa.RecordBatch], first: np.ndarray, classes: np.ndarray, buckets: int) -> Iterator[pa.RecordBatch]:
    for row in rows_of(batches):
        yield neighbour_counts(row, classes[places(np.frombuffer(row["words"], np.uint64), first)], buckets)


def answered(answers: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Classes and training counts of a chunk's words, from the answers of all buckets."""
    rows = answers.sort_by("bucket").to_pydict()
    classes = np.frombuffer(b"".join(rows["classes"]), np.uint8).astype(np.int64)
    return classes, np.concatenate([unpacked(c) for c in rows["counts"]])


def _next_counts(chunk: pa.Table, answers: pa.Table, buckets: int) -> pa.Table:
    return pa.Table.from_batches([neighbour_counts(chunk.to_pylist()[0], answered(answers)[0], buckets)])


def transitions_of(joint: np.ndarray) -> np.ndarray:
    """Smoothed probability of a class after a class."""
    share = (joint.sum(0) + 1.0) / (joint.sum() + CLASSES)
    return (joint + share) / (joint.sum(1, keepdims=True) + 1.0)


def best_classes(counts: np.ndarray, joint: np.ndarray, others: int) -> np.ndarray:
    """The class in which each word's neighbours are most likely; never that of the end."""
    steps = np.log(transitions_of(joint))
    share = np.log(joint.sum(0) + 1.0)  # of the word in its class
    gain = counts @ np.concatenate([steps - share, steps.T])
    gain[:, others] += np.log(CLASSES)
    return np.argmax(gain[:, 1:], axis=1) + 1


def _moved(counts: pa.Table, joint: np.ndarray, others: int, half: int) -> pa.Table:
    """Answers to every chunk; and, as chunk -1, the class bigrams and words of each class."""
    rows = counts.to_pydict()
    asked = [np.frombuffer(w, np.uint64) for w in rows["words"]]
    words, at = np.unique(np.concatenate(asked), return_inverse=True)
    edges = np.cumsum([0, *map(len, asked)])
    total = np.zeros(len(words) * 2 * CLASSES)
    for a, cells, n in zip(edges, rows["cells"], rows["n"]):
        cells = np.cumsum(unpacked(cells))
        np.add.at(total, at[a + cells // (2 * CLASSES)] * (2 * CLASSES) + cells % (2 * CLASSES), unpacked(n))
    total = total.reshape(-1, 2 * CLASSES)
    seen = total[:, :CLASSES].sum(1)
    classes = np.zeros(len(words), np.int64)
    classes[at] = np.frombuffer(b"".join(rows["classes"]), np.uint8)
    moving = (words % np.uint64(2) == half) & (seen > 0) & (words != END)
    classes[moving] = best_classes(total[moving], joint, others)
    member = np.eye(CLASSES)[classes].T @ np.column_stack([total, seen > 0])
    out = [(c, b, classes[at[x:y]].astype(np.uint8).tobytes(), packed(seen[at[x:y]]))
           for c, b, x, y in zip(rows["chunk"], rows["bucket"], edges[:-1], edges[1:])]
    out.append((-1, rows["bucket"][0], b"", member.tobytes()))
    types = (pa.int64(), pa.int32(), pa.binary(), pa.binary())
    return pa.table([pa.array(c, t) for c, t in zip(zip(*out), types)], ["chunk", "bucket", "classes", "counts"])


def clustered(chunks: DataFrame) -> tuple[DataFrame, np.ndarray, int]:
    """Every chunk's answers with the final classes, the words of each class, and the
    number of training tokens."""
    buckets = max(8, chunks.count())
    first, classes, joint = first_classes(chunks)
    others = int(classes[-1])
    needed = chunks.select("chunk", "words", "tokens", "sizes", "held_out")
    counts = needed.mapInArrow(partial(_first_counts, first=first, classes=classes, buckets=buckets), COUNTS)
    for sweep in range(SWEEPS):
        half = sweep % 2  # the other half of the words stays, so that neighbours do not swap
        moved = counts.groupBy("bucket").applyInArrow(lambda rows: _moved(rows, joint, others, half), ANSWERS)
        answers = stored(moved, "word-classes")
        member = np.zeros((CLASSES, 2 * CLASSES + 1))
        for row in answers.filter("chunk = -1").select("counts").toLocalIterator():
            member += np.frombuffer(row[0]).reshape(member.shape)
        joint = (member[:, CLASSES:-1] + member[:, :CLASSES].T) / 2
        answers = answers.filter("chunk >= 0")
        counts = needed.groupBy("chunk").cogroup(answers.groupBy("chunk")).applyInArrow(
            lambda chunk, found: _next_counts(chunk, found, buckets), COUNTS
        )
    return answers, member[:, -1], int(member[:, :CLASSES].sum())


def _tagged(chunk: pa.Table, answers: pa.Table) -> pa.Table:
    """Every text with the classes of its tokens and the sum of their words' log counts."""
    classes, counts = answered(answers)
    tokens, sizes = unpacked(chunk["tokens"][0].as_py()), unpacked(chunk["sizes"][0].as_py())
    ends = np.cumsum(sizes)
    data = classes.astype(np.uint8)[tokens].tobytes()
    columns = [
        chunk["doc_ids"].combine_chunks().flatten(), chunk["held_out"].combine_chunks().flatten(), pa.array(sizes),
        pa.array(np.add.reduceat((counts > 0)[tokens].astype(np.int64), ends - sizes)),
        pa.array(np.add.reduceat(np.log10(counts + SMOOTHING)[tokens], ends - sizes)),
        pa.array([data[a:b] for a, b in zip(ends - sizes, ends)], pa.binary()),
    ]
    return pa.table(columns, ["doc_id", "held_out", "n_tokens", "n_known", "count_score", "classes"])


def _parts(batches: Iterator[pa.RecordBatch], rows: int = 1000) -> Iterator[pa.RecordBatch]:
    """The batches in smaller ones, to bound memory."""
    for batch in batches:
        for at in range(0, len(batch), rows):
            yield batch.slice(at, rows)


def _class_pairs(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Each token's class and the one before it, with the number of tokens before each text."""
    texts = column.to_pylist()
    classes = np.frombuffer(b"".join(texts), np.uint8).astype(np.int64)
    return np.concatenate([[0], classes[:-1]]) * CLASSES + classes, np.cumsum([0, *map(len, texts)])[:-1]


def _joint(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(CLASSES**2, np.int64)
    for batch in _parts(batches):
        total += np.bincount(_class_pairs(batch.column("classes"))[0], minlength=len(total))
    yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], ["pair", "n"])


def class_probabilities(joint: np.ndarray, distinct: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """log10 of each class's probability after each class, and of its smoothed size."""
    return np.log10(transitions_of(joint)), np.log10(joint.sum(0) + SMOOTHING * (distinct + 1))


def _scored(batches: Iterator[pa.RecordBatch], steps: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in _parts(batches):
        pairs, firsts = _class_pairs(batch.column("classes"))
        kept = [n for n in batch.schema.names if n != "classes"]
        score = pa.array(np.add.reduceat(steps[pairs], firsts))
        yield pa.RecordBatch.from_arrays([*[batch.column(n) for n in kept], score], [*kept, "class_score"])


def tagged_documents(docs: DataFrame) -> tuple[DataFrame, np.ndarray, int]:
    """Every row's counts and the classes of its tokens; the words of each class; the
    number of training tokens."""
    id_type = docs.schema["doc_id"].dataType.simpleString()
    texts = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "text")
    chunks = stored(texts.mapInArrow(
        partial(_chunks, size=CHUNK_TOKENS),
        f"chunk long, words binary, tokens binary, sizes binary, doc_ids array<{id_type}>, held_out array<boolean>",
    ), "token-chunks")
    answers, distinct, total = clustered(chunks)
    tagged = chunks.drop("words").groupBy("chunk").cogroup(answers.groupBy("chunk")).applyInArrow(
        lambda chunk, found: _tagged(chunk, found),
        f"doc_id {id_type}, held_out boolean, n_tokens long, n_known long, count_score double, classes binary",
    )
    return stored(tagged, "token-classes"), distinct, total


def class_bigrams(tagged: DataFrame) -> np.ndarray:
    """How often each class follows each class in the training texts."""
    pairs = tagged.filter("not held_out").select("classes").mapInArrow(_joint, "pair long, n long")
    found = pairs.groupBy("pair").agg(F.sum("n").alias("n")).toArrow()
    joint = np.zeros(CLASSES**2)
    joint[found["pair"].to_numpy()] = found["n"].to_numpy()
    return joint.reshape(CLASSES, CLASSES)


def scored_documents(docs: DataFrame) -> DataFrame:
    """Every row's ``score`` under the class model and ``base_score`` under single words.

    Scores are log10 probabilities of the whole text with its end; ``perplexity`` is the
    class model's, per token. ``train_tokens`` counts the tokens learned from.
    """
    tagged, distinct, total = tagged_documents(docs)
    transitions, sizes = class_probabilities(class_bigrams(tagged), distinct)
    scored = tagged.mapInArrow(
        partial(_scored, steps=(transitions - sizes).ravel()),
        T.StructType([*tagged.drop("classes").schema.fields, T.StructField("class_score", T.DoubleType())]),
    )
    size = F.log10(F.lit(total + SMOOTHING * (float(distinct.sum()) + 1)))
    score = F.col("class_score") + F.col("count_score")
    return scored.select(
        "doc_id", "held_out", "n_tokens", "n_known", F.lit(total).cast("long").alias("train_tokens"),
        (F.col("count_score") - F.col("n_tokens") * size).alias("base_score"), score.alias("score"),
        F.pow(F.lit(10.0), F.least(-score / F.col("n_tokens"), F.lit(300.0))).alias("perplexity"),
    )


def document_language_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language-model scores of every document."""
    return scored_documents(read_corpus(spark, tables_dir, "documents"))
