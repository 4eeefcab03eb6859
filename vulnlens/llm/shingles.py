"""Word and shingle hashing of whole Arrow batches with numpy.

Words are runs of bytes other than ASCII white space, compared with A-Z
lowered. A document's shingles are its distinct runs of ``SIZE`` words; a
shorter document has its whole word sequence as one shingle, an empty one has
none. Hashes have 64 bits and stand for the shingles themselves: two different
shingles of one pair of documents collide with a chance below 1e-10.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

SIZE = 5
CHUNK_BYTES = 1 << 20

_STEP = np.uint64(0x9E3779B97F4A7C13)
_MULTIPLIER = np.uint64(0xD6E8FEB86659FD93)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits (a bijection)."""
    x = (x ^ (x >> np.uint64(32))) * _MULTIPLIER
    x = (x ^ (x >> np.uint64(32))) * _MULTIPLIER
    return x ^ (x >> np.uint64(32))


@lru_cache(maxsize=1)
def _byte_tables() -> tuple[np.ndarray, np.ndarray]:
    codes = np.arange(256, dtype=np.uint64)
    codes[65:91] += np.uint64(32)
    blank = np.zeros(256, dtype=bool)
    blank[[9, 10, 11, 12, 13, 32]] = True
    return mix(codes + np.uint64(1)), blank


@lru_cache(maxsize=2)
def _powers(log_size: int) -> tuple[np.ndarray, np.ndarray]:
    """``step**i`` and its inverse modulo 2**64 for ``i < 2**log_size``."""
    size = 1 << log_size
    inverse = np.uint64(pow(int(_STEP), -1, 1 << 64))
    with np.errstate(over="ignore"):
        return tuple(np.multiply.accumulate(np.concatenate([[np.uint64(1)], np.full(size - 1, base)]))
                     for base in (_STEP, inverse))


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in UTF-8 ``data``, and where each document's words begin.

    Document ``i`` holds the bytes from ``offsets[i]`` to ``offsets[i + 1]``.
    A word's hash is a polynomial over its bytes, taken from running sums.
    """
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    codes, blank = _byte_tables()
    filled = ~blank[data]
    cut = np.zeros(len(data) + 1, dtype=bool)
    cut[offsets] = True
    before = np.concatenate([[False], filled[:-1]])
    after = np.concatenate([filled[1:], [False]])
    starts = np.flatnonzero(filled & (~before | cut[:-1]))
    ends = np.flatnonzero(filled & (~after | cut[1:]))
    powers, inverses = _powers(max(20, int(len(data)).bit_length()))
    sums = np.cumsum(codes[data] * powers[: len(data)])
    upto = np.concatenate([[np.uint64(0)], sums])
    return mix((sums[ends] - upto[starts]) * inverses[starts]), np.searchsorted(starts, offsets)


def shingle_sets(data: np.ndarray, offsets: np.ndarray, size: int = SIZE) -> tuple[np.ndarray, np.ndarray]:
    """Each document's distinct shingle hashes in ascending order, and where they begin."""
    hashes, first = word_hashes(data, offsets)
    n_words = np.diff(first)
    counts = np.where(n_words >= size, n_words - size + 1, np.minimum(n_words, 1))
    begin = np.concatenate([[0], np.cumsum(counts)])
    out = np.empty(begin[-1], np.uint64)
    place = np.arange(len(out)) - np.repeat(begin[:-1], counts) + np.repeat(first[:-1], counts)
    length = np.repeat(np.minimum(n_words, size), counts)
    value = length.astype(np.uint64)
    for i in range(size):
        inside = i < length
        value = np.where(inside, value * _STEP + hashes[np.minimum(place + i, max(len(hashes) - 1, 0))], value) \
            if not inside.all() else value * _STEP + hashes[place + i]
    out[:] = mix(value)
    for a, b in zip(begin[:-1].tolist(), begin[1:].tolist()):
        out[a:b].sort()
    new = np.ones(len(out), dtype=bool)
    new[1:] = out[1:] != out[:-1]
    new[begin[:-1][counts > 0]] = True
    kept = np.concatenate([[0], np.cumsum(new)])
    return out[new], kept[begin]


def text_chunks(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a string array into runs of about ``CHUNK_BYTES``: first row, end row, bytes, offsets.

    Null texts count as empty. A longer text is one run of its own.
    """
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset: texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + CHUNK_BYTES, side="right")) - 1)
        end = min(end, len(texts))
        yield row, end, data[offsets[row]: offsets[end]], offsets[row: end + 1] - offsets[row]
        row = end
