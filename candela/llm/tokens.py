"""Words of whole Arrow text columns as 64-bit hashes, computed with numpy.

A batch's texts lie one after another in a single byte buffer. Word boundaries, word hashes
and word-window hashes come from array operations on that buffer, so no Python code runs
per word. Buffers are handled in blocks of whole texts to bound memory; only a single very
long text makes a larger block.

Two different words get the same hash with a probability of about 2^-60.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2^64


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over the whole range (the finalizer of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _byte_table(separators: bytes) -> tuple[np.ndarray, np.ndarray]:
    """For each byte: does it belong to a word, and its code with A-Z as a-z."""
    inside = np.ones(256, bool)
    inside[list(separators)] = False
    lower = np.arange(256, dtype=np.uint64)
    lower[65:91] += np.uint64(32)
    return inside, mixed(lower + np.uint64(_BASE))


WHITE_SPACE_WORDS = _byte_table(b" \t\n\v\f\r")
LETTER_WORDS = _byte_table(bytes(b for b in range(128) if not chr(b).isalnum()))


@cache
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse, modulo 2^64."""
    def powers(base: int) -> np.ndarray:
        steps = np.full(size, base, np.uint64)
        steps[0] = 1
        return np.multiply.accumulate(steps)

    return powers(_BASE), powers(pow(_BASE, -1, 1 << 64))


def text_blocks(texts: pa.Array, size: int = BLOCK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """``(first row, bytes, offsets)`` of blocks of whole texts; null texts are empty."""
    texts = pc.fill_null(texts, "")
    if not len(texts):
        return
    wide = pa.types.is_large_string(texts.type)
    offsets = np.frombuffer(texts.buffers()[1], np.int64 if wide else np.int32)[texts.offset : texts.offset + len(texts) + 1]
    offsets = offsets.astype(np.int64)
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    row = 0
    while row < len(texts):
        last = max(row + 1, int(np.searchsorted(offsets, offsets[row] + size, "right")) - 1)
        yield row, data[offsets[row] : offsets[last]], offsets[row : last + 1] - offsets[row]
        row = last


def word_hashes(data: np.ndarray, offsets: np.ndarray, table=WHITE_SPACE_WORDS) -> tuple[np.ndarray, ...]:
    """``(hashes, firsts, start, end)``: the hash and byte span of every word in the block,
    and the number of words before each text, with the total at the end."""
    inside, codes = table
    n = len(data)
    if not n:
        none = np.zeros(0, np.int64)
        return none.view(np.uint64), np.zeros(len(offsets), np.int64), none, none
    word = inside[data]
    begins, ends = word.copy(), word.copy()
    begins[1:] &= ~word[:-1]
    ends[:-1] &= ~word[1:]
    edges = offsets[1:-1]  # a text's end also ends its last word
    edges = edges[(edges > 0) & (edges < n)]
    begins[edges] = word[edges]
    ends[edges - 1] = word[edges - 1]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    size = 1 << max(20, int(n).bit_length())
    power, inverse = _powers(size)
    total = np.zeros(n + 1, np.uint64)
    np.cumsum(codes[data] * power[:n], out=total[1:])
    hashes = (total[end] - total[start]) * inverse[start]
    return mixed(hashes + (end - start).astype(np.uint64)), np.searchsorted(start, offsets), start, end


def window_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """Hash of every run of ``width`` words; the i-th starts at word i."""
    n = len(words) - width + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out = np.zeros(n, np.uint64)
    for k in range(width):
        out = out * np.uint64(_BASE) + words[k : k + n]
    return mixed(out + np.uint64(width))


def shingle_sets(texts: pa.Array, width: int = 5) -> Iterator[np.ndarray]:
    """The sorted distinct word-window hashes of every text, in row order.

    A text with fewer words than ``width`` has its whole word sequence as one; a text
    without words has none.
    """
    for _, data, offsets in text_blocks(texts):
        words, firsts, _, _ = word_hashes(data, offsets)
        windows = window_hashes(words, width)
        for a, b in zip(firsts[:-1], firsts[1:]):
            if b - a >= width:
                yield np.unique(windows[a : b - width + 1])
            else:
                yield window_hashes(words[a:b], int(b - a)) if b > a else np.zeros(0, np.uint64)
