"""Pack tokenized documents into training sequences of equal length and similar cost.

A model spends time on a piece of a document in proportion to its length, and on
attention in proportion to the square of it. Sequences of the same length can
thus differ in cost, which makes the workers of a training step wait for each
other. Pieces are therefore placed in descending order, each in the sequence that
has cost the least so far and has room left; a piece too long for it is cut there.

Documents longer than a sequence fill whole ones first. What is left of all
documents is packed in pools of bounded size. A pool's last tokens fill sequences
whose lengths are powers of two, which need no padding.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from vulnlens.llm.tokens import broadcast_tokenizer, piece_encoder, text_runs

SEQUENCE_TOKENS = 1024
# Cost of attention between two tokens of a piece, as a share of a token's other cost: one sixth of 1 / model width.
ATTENTION_COST = 1 / (6 * 1024)
POOL_TOKENS = 4_000_000

PACKED = "sequence_id long, offset long, doc_id long, start long, doc_tokens long, ids binary"


def piece_cost(n_tokens: int, attention: float = ATTENTION_COST) -> float:
    return n_tokens + attention * n_tokens * n_tokens


def balanced_sequences(lengths: list[int], size: int, attention: float = ATTENTION_COST) -> list[list[tuple[int, int, int]]]:
    """Sequences as lists of ``(piece, first token, tokens)``, which cover all pieces of these ``lengths`` once.

    All sequences have ``size`` tokens, but for the last ones, whose lengths are
    different powers of two. Pieces of the same length keep their order.
    """
    whole, rest = divmod(sum(lengths), size)
    sequences, used = [[] for _ in range(whole)], [0] * whole
    costs = [(0.0, i) for i in range(whole)]
    queue = ([i, 0, lengths[i]] for i in sorted(range(len(lengths)), key=lambda i: -lengths[i]) if lengths[i])
    piece = next(queue, None)
    while costs and piece:
        cost, i = costs[0]
        n = min(piece[2], size - used[i])
        sequences[i].append((piece[0], piece[1], n))
        used[i] += n
        if used[i] < size:
            heapq.heapreplace(costs, (cost + piece_cost(n, attention), i))
        else:
            heapq.heappop(costs)
        piece = [piece[0], piece[1] + n, piece[2] - n] if n < piece[2] else next(queue, None)
    for room in (1 << bit for bit in reversed(range(rest.bit_length())) if rest >> bit & 1):
        sequences.append([])
        while room:
            n = min(piece[2], room)
            sequences[-1].append((piece[0], piece[1], n))
            room -= n
            piece = [piece[0], piece[1] + n, piece[2] - n] if n < piece[2] else next(queue, None)
    return sequences


class _Pool:
    """Collects the pieces of one task and turns them into sequences, numbered from ``first``."""

    def __init__(self, size: int, first: int):
        self.size, self.next, self.tokens = size, first, 0
        self.pieces: list[tuple[int | None, int, int, np.ndarray]] = []
        self.rows: list[tuple] = []

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        whole = len(ids) // self.size * self.size
        for start in range(0, whole, self.size):
            self.rows.append((self.next, 0, doc_id, start, len(ids), ids[start: start + self.size].tobytes()))
            self.next += 1
        if whole < len(ids):
            self.pieces.append((doc_id, whole, len(ids), ids[whole:].copy()))
        self.tokens += len(ids)

    def packed(self) -> pa.RecordBatch:
        for sequence in balanced_sequences([len(ids) for *_, ids in self.pieces], self.size):
            offset = 0
            for piece, first, n in sequence:
                doc_id, start, doc_tokens, ids = self.pieces[piece]
                self.rows.append((self.next, offset, doc_id, start + first, doc_tokens, ids[first: first + n].tobytes()))
                offset += n
            self.next += 1
        columns = zip(*self.rows)
        kinds = [pa.int64()] * 5 + [pa.binary()]
        names = ["sequence_id", "offset", "doc_id", "start", "doc_tokens", "ids"]
        batch = pa.RecordBatch.from_arrays([pa.array(values, kind) for values, kind in zip(columns, kinds)], names)
        self.pieces, self.rows, self.tokens = [], [], 0
        return batch


def pack_documents(docs: DataFrame, size: int = SEQUENCE_TOKENS, tokenizer_path: str | None = None) -> DataFrame:
    """Encode ``docs`` (``doc_id``, ``text``) and pack them into sequences of ``size`` tokens.

    Returns one row per piece: ``sequence_id``, the piece's ``offset`` there,
    ``doc_id``, ``start`` (the document's tokens before the piece), ``doc_tokens``,
    and ``ids`` as little-endian unsigned 32-bit integers. Every document ends with
    id 0, so a null or empty text has one token. Rows that share an id are documents of
    their own. ``size`` is a power of two.

    Documents are packed where they are read: nothing is shuffled, and a task
    that runs again gives the same sequences. Sequence numbers have gaps
    between tasks.
    """
    if size < 1 or size & (size - 1):
        raise ValueError(f"the sequence length {size} is not a power of two")
    tokenizer = broadcast_tokenizer(docs.sparkSession, tokenizer_path)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, pool = piece_encoder(tokenizer.value), _Pool(size, TaskContext.get().partitionId() << 40)
        for doc_ids, texts in text_runs(batches):
            ids, counts = encoder.encode(texts)
            for doc_id, own in zip(doc_ids, np.split(ids, np.cumsum(counts)[:-1])):
                pool.add(doc_id, own)
                if pool.tokens >= POOL_TOKENS:
                    yield pool.packed()
        if pool.tokens:
            yield pool.packed()

    return docs.selectExpr("CAST(doc_id AS LONG) AS doc_id", "text").mapInArrow(pack, PACKED)
