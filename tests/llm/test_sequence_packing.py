"""Packed sequences give back every token and keep every limit."""

from __future__ import annotations

import os
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from candela.llm.sequence_packing import Limits, document_sequences, packed_examples

SCHEMA = "doc_id long, prompt string, text string, length string"


@pytest.fixture(scope="module")
def tokenizer():
    """Another library with the same vocabulary, whose ids must be equal."""
    found = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    found.encode_special_tokens = True
    return found


def packed(spark, examples, limits, parts=3):
    rows = spark.createDataFrame([(*row, "own column") for row in examples], SCHEMA).repartition(parts)
    return packed_examples(rows, limits=limits).collect()


def checked(pieces, examples, tokenizer, limits):
    """Every law of the result; gives back the share of padding."""
    ids = lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids
    by_example, by_sequence = defaultdict(list), defaultdict(list)
    for piece in pieces:
        by_example[piece.doc_id].append(piece)
        by_sequence[piece.sequence_id].append(piece)
    assert set(by_example) == {doc_id for doc_id, _, _ in examples}
    for doc_id, prompt, text in examples:
        own, found, loss = sorted(by_example[doc_id], key=lambda p: p.start), [], 0
        for piece in own:
            assert piece.start == len(found)
            found += np.frombuffer(piece.ids, "<u4").tolist()
            loss += piece.loss_tokens
        assert found == ids(prompt) + ids(text) + [0]
        assert {piece.doc_tokens for piece in own} == {len(found)} and loss == len(found) - len(ids(prompt))
    padding = total = 0
    for sequence in by_sequence.values():
        size = 0
        for piece in sorted(sequence, key=lambda p: p.offset):
            assert piece.offset == size and piece.length == len(piece.ids) // 4 > 0
            size += piece.length
        assert size <= limits.tokens and len(sequence) <= limits.segments
        assert sum(piece.loss_tokens for piece in sequence) <= limits.loss_tokens
        padding += 0 if size & (size - 1) == 0 else limits.tokens - size
        total += size
    return padding / total


# Invented instructions and answers of varied length, and odd ones.
def invented(seed, count):
    draw = random.Random(seed)
    words = lambda n: " ".join(draw.choice(["alpha", "Beta", "été", "x1", "語"]) for _ in range(n))
    examples = [(i, words(draw.choice([0, 3, 40, 200])), words(draw.choice([0, 1, 10, 90, 700]))) for i in range(count)]
    return examples + [(-1, None, None), (-2, "", "<|endoftext|>"), (-3, None, words(30_000)), (-4, words(3000), None)]


@pytest.mark.parametrize("limits", [Limits(), Limits(256, 4, 100), Limits(100, 3, 7), Limits(1024, 1, 1024)])
def test_every_token_once_within_all_limits(spark, tokenizer, limits):
    examples = invented(1, 800)
    padding = checked(packed(spark, examples, limits), examples, tokenizer, limits)
    assert padding == 0


def test_prompts_are_mixed_with_answers(spark, tokenizer):
    """Where loss-bearing tokens are scarce, sequences still fill up by taking long prompts along."""
    limits = Limits(512, 64, 256)
    long = " ".join(["word"] * 300)
    examples = [(i, long if i % 2 else None, None if i % 2 else long) for i in range(400)]
    pieces = packed(spark, examples, limits, parts=1)
    checked(pieces, examples, tokenizer, limits)
    sizes = defaultdict(int)
    for piece in pieces:
        sizes[piece.sequence_id] += piece.length
    assert sum(size == 512 for size in sizes.values()) > 0.8 * len(sizes)


def test_repeated_rows_null_ids_and_no_rows(spark):
    pieces = packed(spark, [(1, None, "same"), (1, None, "same"), (None, None, "same")], Limits())
    assert sorted(str(p.doc_id) for p in pieces if p.start == 0) == ["1", "1", "None"]
    assert packed(spark, [], Limits()) == []


def test_documents_keep_their_tokens(spark, sf0001, tokenizer):
    found = document_sequences(spark, sf0001).groupBy("doc_id").agg(F.sum("length").alias("n"), F.max("doc_tokens").alias("all"))
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{sf0001}/documents.parquet").select("doc_id", "text").collect()}
    rows = found.collect()
    assert len(rows) == len(texts)
    for row in rows:
        assert row.n == row["all"] == len(tokenizer.encode(texts[row.doc_id] or "", add_special_tokens=False).ids) + 1
