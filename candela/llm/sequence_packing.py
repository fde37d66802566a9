"""Vector bin packing of examples into training sequences.

A sequence has room for so many tokens, so many segments and so many loss-bearing tokens at
once; a prompt's tokens bear no loss. Each task packs the examples of its own partition, so
nothing is shuffled. Long examples are first cut to what one sequence may hold. The rest wait
in a pool of bounded size, from which a sequence takes one example after another: among those
that fit, the one whose sizes have the largest dot product with the room left, each measure
weighted by how scarce it is in the pool. If none fits, the piece that fills most of the room
is cut off one of them. A sequence that still cannot be filled is split at powers of two, sizes
that batches by length need no padding for.

Every token lies in exactly one piece. Sequence ids carry the partition's number, like
Spark's own increasing ids. They follow the order of rows, so store examples first that come
from a shuffle and are used more than once.

Defined cases: a null text or prompt is empty; each example gets the end id, so an empty one
is a piece of one token; a text that looks like a special token is ordinary text; repeated rows
are examples of their own; a null id stays null; an empty table gives no pieces. Columns other
than those named are ignored.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candela.llm.columns import read_corpus

END_ID = 0
POOL = 4096

# How byte-level vocabularies of this kind split a text before merging.
WORD_PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

PIECES = pa.schema([
    ("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary()), ("loss_tokens", pa.int64()),
    ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()), ("offset", pa.int64()),
])
PIECE_COLUMNS = (
    "doc_id long, start long, length long, ids binary, loss_tokens long, doc_tokens long, sequence_id long, offset long"
)


@dataclass(frozen=True)
class Limits:
    """What one sequence may hold; each at least 1."""

    tokens: int = 1024
    segments: int = 64
    loss_tokens: int = 1024


@dataclass(frozen=True)
class Example:
    doc_id: int | None
    ids: np.ndarray
    prompt: int  # leading ids without loss

    def loss(self, start: int, stop: int) -> int:
        return max(0, stop - max(start, self.prompt))


Piece = tuple[Example, int, int]  # example, first id, end


class Pool:
    """Pieces that wait for a sequence."""

    def __init__(self, limits: Limits):
        self.limits, self.pieces = limits, []
        self.tokens, self.loss = np.zeros(0, np.int64), np.zeros(0, np.int64)

    def __len__(self) -> int:
        return len(self.pieces)

    def add(self, pieces: list[Piece]) -> None:
        self.pieces += pieces
        self.tokens = np.append(self.tokens, [stop - start for _, start, stop in pieces]).astype(np.int64)
        self.loss = np.append(self.loss, [example.loss(start, stop) for example, start, stop in pieces]).astype(np.int64)

    def _take(self, chosen: int, size: int) -> Piece:
        """The first ``size`` tokens of a piece; what is left of it stays."""
        example, start, stop = self.pieces[chosen]
        if start + size < stop:
            self.pieces[chosen] = (example, start + size, stop)
            self.tokens[chosen], self.loss[chosen] = stop - start - size, example.loss(start + size, stop)
        else:
            last = self.pieces.pop()
            if chosen < len(self.pieces):
                self.pieces[chosen] = last
                self.tokens[chosen], self.loss[chosen] = self.tokens[-1], self.loss[-1]
            self.tokens, self.loss = self.tokens[:-1], self.loss[:-1]
        return example, start, start + size

    def sequence(self, scarce: tuple[float, float]) -> list[Piece]:
        """The pieces of the next sequence. Every piece is one segment, so that measure's share
        of the dot product is the same for all and left out."""
        room, loss_room, taken = self.limits.tokens, self.limits.loss_tokens, []
        while room and len(taken) < self.limits.segments and self.pieces:
            value = self.tokens * (scarce[0] * room) + self.loss * (scarce[1] * loss_room)
            value[(self.tokens > room) | (self.loss > loss_room)] = -1
            chosen = int(value.argmax())
            size = int(self.tokens[chosen])
            if value[chosen] < 0:
                most = np.minimum(room, self.tokens - self.loss + loss_room)
                chosen = int(most.argmax())
                size = int(most[chosen])
                if not size:
                    break
            piece = self._take(chosen, size)
            taken.append(piece)
            room -= size
            loss_room -= piece[0].loss(*piece[1:])
        return taken

    def sequences(self, keep: int) -> Iterator[list[Piece]]:
        """Sequences until no more than ``keep`` pieces wait."""
        most = self.limits
        scarce = self.tokens.sum() / most.tokens**2, self.loss.sum() / most.loss_tokens**2
        while len(self) > keep:
            yield from whole_or_split(self.sequence(scarce), most.tokens)


def whole_or_split(pieces: list[Piece], full: int) -> Iterator[list[Piece]]:
    """A full sequence as it is, any other cut into sequences whose sizes are powers of two."""
    left = sum(stop - start for _, start, stop in pieces)
    if left == full:
        yield pieces
        return
    waiting = pieces[::-1]
    while left:
        size = room = 1 << (left.bit_length() - 1)
        part = []
        while room:
            example, start, stop = waiting.pop()
            end = min(stop, start + room)
            part.append((example, start, end))
            if end < stop:
                waiting.append((example, end, stop))
            room -= end - start
        left -= size
        yield part


def cut(example: Example, limits: Limits) -> Iterator[Piece]:
    """An example in pieces that one sequence may hold."""
    start, size = 0, len(example.ids)
    while start < size:
        stop = min(size, start + limits.tokens, max(start, example.prompt) + limits.loss_tokens)
        yield example, start, stop
        start = stop


@cache
def _encoding(path: str) -> tiktoken.Encoding:
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding(os.path.basename(path), pat_str=WORD_PIECES, mergeable_ranks=ranks, special_tokens={})


def packed_examples(examples: DataFrame, rank_file: str | None = None, limits: Limits = Limits()) -> DataFrame:
    """Pieces of all examples ``doc_id, prompt, text`` with their place in a sequence.

    ``ids`` are little-endian unsigned 32-bit ids, ``start`` the example's ids before the piece
    and ``doc_tokens`` all of its ids. ``rank_file`` holds a byte-level vocabulary's tokens by
    rank and must be readable by executors; by default it is ``byte_bpe_50k.tiktoken`` in the
    folder that their ``TOKENIZER_DIR`` names.
    """
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = _encoding(rank_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
        pool, end = Pool(limits), np.array([END_ID], "<u4")
        sequence_id = TaskContext.get().partitionId() << 33

        def placed(sequences: Iterator[list[Piece]]) -> pa.RecordBatch:
            nonlocal sequence_id
            rows = []
            for pieces in sequences:
                offset = 0
                for example, start, stop in pieces:
                    rows.append((
                        example.doc_id, start, stop - start, example.ids[start:stop].tobytes(), example.loss(start, stop),
                        len(example.ids), sequence_id, offset,
                    ))
                    offset += stop - start
                sequence_id += 1
            columns = zip(*rows) if rows else [[]] * len(PIECES)
            return pa.RecordBatch.from_arrays([pa.array(x, field.type) for x, field in zip(columns, PIECES)], schema=PIECES)

        for batch in batches:
            doc_ids, prompts, texts = (column.to_pylist() for column in batch.columns)
            full, waiting = [], []
            for doc_id, *said in zip(doc_ids, prompts, texts):
                prompt, ids = (np.array(encoding.encode_ordinary(text or ""), "<u4") for text in said)
                for piece in cut(Example(doc_id, np.concatenate([prompt, ids, end]), len(prompt)), limits):
                    (full if piece[2] - piece[1] == limits.tokens else waiting).append(piece)
                if len(full) + len(waiting) >= POOL // 2:
                    pool.add(waiting)
                    yield placed([piece] for piece in full)
                    yield placed(pool.sequences(POOL // 2))
                    full, waiting = [], []
            pool.add(waiting)
            yield placed([piece] for piece in full)
        yield placed(pool.sequences(0))

    return examples.select(F.col("doc_id").cast("long"), "prompt", "text").mapInArrow(pack, PIECE_COLUMNS)


def document_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents as sequences of at most 1024 tokens; documents have no prompt."""
    docs = read_corpus(spark, tables_dir, "documents").select("doc_id", F.lit(None).cast("string").alias("prompt"), "text")
    return packed_examples(docs).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
