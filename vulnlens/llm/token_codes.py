"""Directly addressable codes for token ids: random access without decoding a block.

An id is split into chunks of eight bits. Level 0 holds the lowest chunk of
every id and a bitmap that says which ids continue; level 1 holds the next chunk
of those, and so on. The place of a continued id in the next level is the number
of set bits before it. A rank directory holds that number for every
``RANK_BITS``-th bit, so it takes one short read to find.

File layout, all integers little-endian: ``MAGIC``, the header's length (8
bytes), the JSON header with the place of every array, then the arrays.
"""

from __future__ import annotations

import json
from typing import BinaryIO

import numpy as np

MAGIC = b"TOKCODE1"
RANK_BITS = 4096


def _levels(ids: np.ndarray) -> list[dict[str, np.ndarray]]:
    levels, rest = [], ids.astype(np.uint32)
    while True:
        above = rest >> np.uint32(8)
        more = above > 0
        bitmap = np.packbits(more, bitorder="little")
        padded = np.zeros(-(-max(1, len(bitmap)) // (RANK_BITS // 8)) * (RANK_BITS // 8), np.uint8)
        padded[: len(bitmap)] = bitmap
        counts = np.bitwise_count(padded.reshape(-1, RANK_BITS // 8)).sum(axis=1, dtype=np.uint64)
        ranks = np.concatenate([[np.uint64(0)], np.cumsum(counts)]).astype("<u8")
        levels.append({"chunks": rest.astype(np.uint8), "bitmap": bitmap, "ranks": ranks})
        if not more.any():
            return levels
        rest = above[more]


def write_codes(out: BinaryIO, ids: np.ndarray, doc_ids: list[int | None], starts: np.ndarray) -> None:
    """Write the ids of consecutive documents; document ``i`` begins at ``starts[i]``, the last of ``starts`` is the end."""
    levels = _levels(ids)
    arrays = [np.asarray(starts, "<i8"), np.array([d or 0 for d in doc_ids], "<i8"),
              np.packbits([d is not None for d in doc_ids], bitorder="little"), *[a for level in levels for a in level.values()]]
    sizes = [a.nbytes for a in arrays]
    header = json.dumps({"documents": len(doc_ids), "tokens": len(ids), "levels": len(levels), "sizes": sizes}).encode()
    out.write(MAGIC + len(header).to_bytes(8, "little") + header)
    for array in arrays:
        out.write(array.tobytes())


class TokenFile:
    """Reads any run of tokens or any document of a file that ``write_codes`` wrote."""

    def __init__(self, source: BinaryIO):
        self._source = source
        source.seek(0)
        if source.read(8) != MAGIC:
            raise ValueError("not a token code file")
        length = int.from_bytes(source.read(8), "little")
        header = json.loads(source.read(length))
        self.n_tokens, self.n_documents, self._n_levels = header["tokens"], header["documents"], header["levels"]
        self._places = np.cumsum([16 + length, *header["sizes"]]).tolist()

    def _read(self, array: int, kind: str, first: int, count: int) -> np.ndarray:
        width = np.dtype(kind).itemsize
        self._source.seek(self._places[array] + first * width)
        return np.frombuffer(self._source.read(count * width), kind)

    def _rank(self, level: int, place: int) -> int:
        """Continued ids of ``level`` before ``place``."""
        block = place // RANK_BITS
        before = int(self._read(5 + 3 * level, "<u8", block, 1)[0])
        rest = place - block * RANK_BITS
        bits = self._read(4 + 3 * level, "u1", block * RANK_BITS // 8, -(-rest // 8))
        return before + int(np.unpackbits(bits, bitorder="little", count=rest).sum())

    def tokens(self, start: int, end: int, level: int = 0) -> np.ndarray:
        """The ids from ``start`` to ``end``, as unsigned 32-bit integers."""
        if start >= end:
            return np.zeros(0, "<u4")
        ids = self._read(3 + 3 * level, "u1", start, end - start).astype("<u4")
        if level + 1 < self._n_levels:
            first = start // 8
            bits = np.unpackbits(self._read(4 + 3 * level, "u1", first, -(-end // 8) - first), bitorder="little")
            more = bits[start - 8 * first: end - 8 * first].astype(bool)
            place = self._rank(level, start)
            ids[more] |= self.tokens(place, place + int(more.sum()), level + 1) << np.uint32(8)
        return ids

    def token(self, place: int) -> int:
        return int(self.tokens(place, place + 1)[0])

    def starts(self) -> np.ndarray:
        """Where each document begins, and the end of the last."""
        return self._read(0, "<i8", 0, self.n_documents + 1)

    def doc_ids(self) -> list[int | None]:
        named = np.unpackbits(self._read(2, "u1", 0, -(-self.n_documents // 8)), bitorder="little", count=self.n_documents)
        return [d if is_named else None for d, is_named in zip(self._read(1, "<i8", 0, self.n_documents).tolist(), named)]
