"""Words of many texts at once, as numpy arrays over their UTF-8 bytes.

Used inside tasks, on one Arrow batch at a time.  A batch is cut into pieces of
about a megabyte, so the arrays stay small whatever the batch size is; only a
longer single text makes a longer piece.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

PIECE_BYTES = 1 << 20
GOLDEN = 0x9E3779B97F4A7C15     # 2^64 over the golden ratio, the usual odd constant for mixing


def mix64(x: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits (one-to-one)."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(GOLDEN)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(GOLDEN)
    return x ^ (x >> np.uint64(32))


BYTE_VALUES = mix64(np.arange(1, 257, dtype=np.uint64))
IS_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


@dataclass
class Piece:
    """Some rows of a batch: text i is data[starts[i]:starts[i + 1]]; rows says which they are."""

    rows: slice
    data: np.ndarray
    starts: np.ndarray


def pieces(texts: pa.Array, limit: int = PIECE_BYTES) -> Iterator[Piece]:
    """The texts of a string column (null: empty) in pieces of about ``limit`` bytes."""
    if not len(texts):
        return
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, ends, data = texts.buffers()
    offsets = np.frombuffer(ends, dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data else np.zeros(0, dtype=np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, side="right")) - 1)
        yield Piece(slice(first, last), data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first])
        first = last


def tidy(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The ``batches`` of a task; after the last one, Arrow gives back the memory it holds in reserve.

    Python workers outlive their tasks, and would keep it from later steps.
    """
    yield from batches
    pa.default_memory_pool().release_unused()


def powers(base: int, n: int) -> np.ndarray:
    """base^0 .. base^(n-1) modulo 2^64."""
    out = np.full(max(n, 1), base & (2**64 - 1), dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)[:n]


@dataclass
class Words:
    """Words of a piece: word j is data[begin[j]:end[j]]; text i has words first[i] .. first[i + 1] - 1."""

    begin: np.ndarray
    end: np.ndarray
    first: np.ndarray


def find_words(piece: Piece) -> Words:
    """Runs of bytes other than ASCII white space, never across texts."""
    space = IS_SPACE[piece.data]
    before = np.ones(len(space) + 1, dtype=bool)
    before[1:] = space
    after = before[1:].copy()
    inner = piece.starts[piece.starts < len(space)]
    before[inner] = True                            # a text's first byte begins a word
    after = np.append(space[1:], True)[:len(space)]
    after[inner[inner > 0] - 1] = True              # and its last byte ends one
    begin = np.flatnonzero(~space & before[:-1])
    end = np.flatnonzero(~space & after) + 1
    return Words(begin, end, np.searchsorted(begin, piece.starts))


def word_hashes(data: np.ndarray, words: Words) -> np.ndarray:
    """A 64-bit hash of each word: a polynomial in its bytes, then mixed with its length."""
    if not len(words.begin):
        return np.zeros(0, dtype=np.uint64)
    n = len(data)
    base = GOLDEN
    terms = BYTE_VALUES[data] * powers(base, n)
    terms[IS_SPACE[data]] = 0
    sums = np.add.reduceat(terms, words.begin)
    # Divide by base^begin, so that a word's hash doesn't depend on its place.
    sums = sums * powers(pow(base, -1, 2**64), n)[words.begin]
    return mix64(sums ^ mix64((words.end - words.begin).astype(np.uint64)))


def shingles(hashes: np.ndarray, first: np.ndarray, k: int) -> list[np.ndarray]:
    """For each text the sorted distinct hashes of its runs of ``k`` words.

    A text with fewer words has one shingle, its whole sequence; one without words none.
    """
    n = len(hashes)
    runs = np.full(max(n - k + 1, 0), k, dtype=np.uint64)
    for i in range(k if n >= k else 0):
        runs = mix64(runs) + hashes[i:n - k + 1 + i]
    runs = mix64(runs)
    sets = []
    for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
        if b - a >= k:
            sets.append(np.unique(runs[a:b - k + 1]))
        elif b > a:
            h = np.array([b - a], dtype=np.uint64)
            for w in hashes[a:b]:
                h = mix64(h) + w
            sets.append(mix64(h))
        else:
            sets.append(np.zeros(0, dtype=np.uint64))
    return sets
