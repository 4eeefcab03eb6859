"""Mine hard negatives: rows of another label that are almost as similar as the positives.

Candidates are split into blocks, and each block is indexed by a cover tree. An
extra coordinate lifts all vectors to the same norm, so that the inner product
with an anchor falls as the distance grows. A node's centre covers its points
within a radius, which bounds their inner products from both sides. The search
takes nodes by their best bound first, skips those whose bounds lie outside all
wanted windows or below what has been found, and verifies the points of a leaf
exactly. Vectors are scaled to integers, so scores and ties are exact.

Trees are files in the shared folder. Anchors are dealt to tasks, and a task
reads one tree at a time: memory is bounded by a block and a chunk of anchors.
"""

from __future__ import annotations

import heapq
import io
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vulnlens.llm.files import locate, new_file
from vulnlens.llm.tables import saved
from vulnlens.session import run_folder

# Numbers in the vectors of a block.
BLOCK_VALUES = 1 << 21
LEAF_ROWS = 256
CHILDREN = 16
# Anchors that a task searches for together. They read every tree at most twice: for positives and for negatives.
CHUNK_ANCHORS = 2048

POSITIVES, NEGATIVES = 5, 3
# A negative's score lies between these percentages of the positive's.
LOWEST_PERCENT, HIGHEST_PERCENT = 50, 95

_TREES = "label long, dim int, path string"
_MINED = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"


class CoverTree:
    """Points in the order of the tree's leaves, and its nodes.

    A node has a centre, and ``(radius, begin, end, first child, number of children)``.
    Its children's centres are chosen farthest first, so they lie farther apart than
    the widest of them covers.
    """

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        norms = np.einsum("ij,ij->i", vectors, vectors)
        self.norm = float(norms.max())
        lifted = np.column_stack([vectors, np.sqrt(self.norm - norms)])

        def distances(points: np.ndarray, centre: np.ndarray) -> np.ndarray:
            return np.sqrt(np.maximum(2 * (self.norm - points @ centre), 0))

        order, centres, nodes, queue = np.argsort(ids, kind="stable"), [lifted[0]], [], [(0, len(ids))]
        for begin, end in queue:
            points = lifted[order[begin:end]]
            distance = distances(points, centres[len(nodes)])
            radius, first, n_children = distance.max(), len(queue), 0
            if end - begin > LEAF_ROWS and radius > 0:
                nearest, chosen = np.zeros(len(points), int), [int(distance.argmin())]
                distance = distances(points, points[chosen[0]])
                while len(chosen) < min(CHILDREN, 2 + len(points) // LEAF_ROWS) and distance.max() > 0:
                    chosen.append(int(distance.argmax()))
                    other = distances(points, points[chosen[-1]])
                    nearest[other < distance] = len(chosen) - 1
                    distance = np.minimum(distance, other)
                sizes = np.bincount(nearest, minlength=len(chosen))
                used = np.flatnonzero(sizes)
                if len(used) > 1:
                    order[begin:end] = order[begin:end][np.argsort(nearest, kind="stable")]
                    edges = begin + np.concatenate([[0], np.cumsum(sizes[used])])
                    queue += list(zip(edges[:-1].tolist(), edges[1:].tolist()))
                    centres += [points[chosen[i]] for i in used]
                    n_children = len(used)
            nodes.append((radius, begin, end, first, n_children))
        self.ids, self.vectors = ids[order], vectors[order]
        self.centres, self.nodes = np.array(centres), np.array(nodes, float)

    def save(self, path: str) -> None:
        buffer = io.BytesIO()
        np.savez(buffer, **vars(self))
        system, name = locate(path)
        with system.open_output_stream(name) as out:
            out.write(buffer.getvalue())

    @classmethod
    def load(cls, path: str) -> CoverTree:
        system, name = locate(path)
        with system.open_input_file(name) as source, np.load(io.BytesIO(source.read())) as arrays:
            tree = cls.__new__(cls)
            vars(tree).update({field: arrays[field] for field in arrays.files})
        return tree

    def bounds(self, node: np.ndarray, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The least and greatest inner product of each query with the points of each of these nodes."""
        own = np.einsum("ij,ij->i", queries, queries)[:, None] + self.norm
        distance = np.sqrt(np.maximum(own - 2 * (queries @ self.centres[node, :-1].T), 0))
        radius = self.nodes[node, 0]
        # Rounding must not cut off a point at the edge.
        slack = 1e-6 * own + 1
        return (own - (distance + radius) ** 2) / 2 - slack, (own - np.maximum(distance - radius, 0) ** 2) / 2 + slack


class Search:
    """The ``count`` best points for each query: the highest scores from ``low`` to ``high``, ties by the least id."""

    def __init__(self, queries: np.ndarray, own_ids: np.ndarray, low: np.ndarray, high: np.ndarray, count: int):
        self.queries, self.own_ids, self.low, self.high, self.count = queries, own_ids, low.astype(float), high, count
        self.found = np.zeros((0, 3), np.int64)  # query, score, id

    def _keep(self, query: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        found = np.concatenate([self.found, np.column_stack([query, scores, ids])])
        found = found[np.lexsort((found[:, 2], -found[:, 1], found[:, 0]))]
        place = np.arange(len(found)) - np.searchsorted(found[:, 0], found[:, 0])
        self.found = found[place < self.count]
        last = found[place == self.count - 1]
        self.low[last[:, 0]] = last[:, 1]

    def visit(self, tree: CoverTree, chosen: np.ndarray) -> None:
        """Search ``tree`` for the queries at the places ``chosen``."""
        heap = [(0.0, 0, chosen, np.full(len(chosen), np.inf))]
        while heap:
            _, node, asking, most = heapq.heappop(heap)
            asking = asking[most >= self.low[asking]]
            if not len(asking):
                continue
            begin, end, first, n_children = (int(x) for x in tree.nodes[node, 1:])
            if not n_children:
                for at in range(begin, end, LEAF_ROWS):
                    self._verify(asking, tree.ids[at: min(end, at + LEAF_ROWS)], tree.vectors[at: min(end, at + LEAF_ROWS)])
                continue
            children = np.arange(first, first + n_children)
            least, most = tree.bounds(children, self.queries[asking])
            wanted = (most >= self.low[asking, None]) & (least <= self.high[asking, None])
            for child, inside, bound in zip(children.tolist(), wanted.T, most.T):
                if inside.any():
                    heapq.heappush(heap, (-bound[inside].max(), child, asking[inside], bound[inside]))

    def _verify(self, asking: np.ndarray, ids: np.ndarray, vectors: np.ndarray) -> None:
        scores = self.queries[asking] @ vectors.T
        fits = (scores >= self.low[asking, None]) & (scores <= self.high[asking, None]) & (ids != self.own_ids[asking, None])
        query, point = np.nonzero(fits)
        if len(query):
            self._keep(asking[query], scores[query, point].astype(np.int64), ids[point])


def integer_vectors(vectors: DataFrame, scale: int) -> DataFrame:
    """``vec_id, label, vector`` with each component as ``floor(scale * x)``; without rows that have a null or non-finite part."""
    whole = F.transform("embedding", lambda x: F.floor(scale * x.cast("double")).cast("double"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.where(F.col("label").isNotNull() & F.col("embedding").isNotNull() & F.coalesce(finite, F.lit(False))).select(
        F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"), whole.alias("vector"))


def _matrix(column: pa.Array, dim: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), dim)


def cover_trees(vectors: DataFrame) -> DataFrame:
    """Write a cover tree for each block of ``vectors`` and return the list of them: ``label, dim, path``.

    A block holds vectors of one label and length; a frequent label has many blocks.
    """
    folder = run_folder(vectors.sparkSession, "cover-trees")
    sized = vectors.withColumn("dim", F.size("vector"))
    # Written, so that Spark knows the size of this table and broadcasts it only if it is small.
    blocks = saved(sized.groupBy("label", "dim").agg(F.ceil(F.count("*") * F.col("dim") / BLOCK_VALUES).alias("blocks")), "blocks")
    block = F.pmod(F.xxhash64("vec_id"), F.greatest("blocks", F.lit(1))).alias("block")
    dealt = sized.join(blocks, ["label", "dim"]).select("label", "dim", block, "vec_id", "vector")

    def write(key: tuple, rows: pa.Table) -> pa.Table:
        label, dim, _ = (part.as_py() for part in key)
        rows, path = rows.combine_chunks(), new_file(folder, ".npz")
        CoverTree(rows["vec_id"].to_numpy(), _matrix(rows["vector"].chunk(0), dim)).save(path)
        return pa.table({"label": [label], "dim": pa.array([dim], pa.int32()), "path": [path]})

    return saved(dealt.groupBy("label", "dim", "block").applyInArrow(write, _TREES), "trees")


def _mined(ids: np.ndarray, labels: np.ndarray, queries: np.ndarray, trees: list[tuple[int, str]]) -> pa.RecordBatch:
    """The negatives of anchors of one vector length, searched in the trees ``(label, path)``."""
    positives = Search(queries, ids, np.full(len(ids), -np.inf), np.full(len(ids), np.inf), POSITIVES)
    for label, path in trees:
        if (same := np.flatnonzero(labels == label)).size:
            positives.visit(CoverTree.load(path), same)
    anchor, score, positive = positives.found.T
    low, high = -(-LOWEST_PERCENT * score // 100), HIGHEST_PERCENT * score // 100
    negatives = Search(queries[anchor], ids[anchor], low, high, NEGATIVES)
    for label, path in trees:
        if (other := np.flatnonzero((labels[anchor] != label) & (low <= high))).size:
            negatives.visit(CoverTree.load(path), other)
    pair, negative_score, negative = negatives.found.T
    rank = np.arange(len(pair)) - np.searchsorted(pair, pair) + 1
    columns = [ids[anchor[pair]], positive[pair], rank.astype(np.int32), negative, score[pair], negative_score]
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], [field.split()[0] for field in _MINED.split(", ")])


def mine_negatives(vectors: DataFrame, anchors: Column, scale: int = 256) -> DataFrame:
    """Hard negatives for each positive of the rows of ``vectors`` that ``anchors`` selects.

    ``vectors`` has ``vec_id, embedding, label``; components count as ``floor(scale * x)``,
    and a score is the inner product. Higher scores come first, ties by the least ``vec_id``.
    An anchor's positives are its first ``POSITIVES`` other rows with the same label. For
    each of them, the result has the first ``NEGATIVES`` rows of another label whose score is
    from ``LOWEST_PERCENT`` to ``HIGHEST_PERCENT`` of the positive's: ``anchor_id, positive_id,
    rank, negative_id, positive_score, negative_score``.

    Rows without a label or a complete, finite vector take no part. Only vectors of the
    same length are compared. Rows that share an id are no partners of each other.
    """
    spark, whole = vectors.sparkSession, integer_vectors(vectors, scale)
    # One short row per block.
    trees = [tuple(row) for row in cover_trees(whole).orderBy("label", "path").collect()]

    def mine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # About CHUNK_ANCHORS rows.
        if not (parts := list(batches)):
            return
        table = pa.Table.from_batches(parts)
        for dim in table["dim"].unique().to_pylist():
            of_dim = [(label, path) for label, size, path in trees if size == dim]
            some = table.filter(pc.equal(table["dim"], dim))
            for at in range(0, some.num_rows, CHUNK_ANCHORS):
                part = some.slice(at, CHUNK_ANCHORS).combine_chunks()
                yield _mined(part["vec_id"].to_numpy(), part["label"].to_numpy(), _matrix(part["vector"].chunk(0), dim), of_dim)

    chosen = saved(integer_vectors(vectors.where(anchors), scale).withColumn("dim", F.size("vector")), "anchors")
    tasks = max(spark.sparkContext.defaultParallelism, -(-chosen.count() // CHUNK_ANCHORS))
    return chosen.repartition(tasks, "vec_id").mapInArrow(mine, _MINED)
