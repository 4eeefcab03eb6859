import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from vulnlens.llm import hard_negatives
from vulnlens.llm.hard_negatives import CoverTree, mine_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, block string"


def brute_force(rows, every):
    """All negatives by comparing each anchor with every row."""
    known = [(i, [math.floor(256 * float(np.float32(x))) for x in v], label) for i, v, label, _ in rows
             if label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    out = set()
    for anchor, query, label in known:
        if anchor % every:
            continue
        scored = sorted((-sum(a * b for a, b in zip(query, v)), i, other) for i, v, other in known if i != anchor and len(v) == len(query))
        for score, positive, _ in [s for s in scored if s[2] == label][:5]:
            fits = [s for s in scored if s[2] != label and 50 * -score <= 100 * -s[0] <= 95 * -score]
            out |= {(anchor, positive, rank + 1, i, -score, -s) for rank, (s, i, _) in enumerate(fits[:3])}
    return out


@pytest.fixture
def rows():
    rng = np.random.default_rng(5)
    spread, near = rng.normal(size=(500, 8)), rng.normal(size=8) + 0.05 * rng.normal(size=(150, 8))
    vectors = np.concatenate([spread, near, np.repeat(near[:1], 100, axis=0), 5 * spread[:20], np.zeros((3, 8))]).astype(np.float32)
    return [(i, v.tolist(), int(i * 7919 % 4), "x") for i, v in enumerate(vectors)]


def test_equals_comparing_all_rows(spark, rows, monkeypatch):
    monkeypatch.setattr(hard_negatives, "LEAF_ROWS", 16)
    monkeypatch.setattr(hard_negatives, "BLOCK_VALUES", 600)
    rows += [(2000, None, 1, ""), (2010, [1.0, None] + [0.0] * 6, 1, ""), (2020, [float("nan")] * 8, 1, ""),
             (2030, [float("inf")] * 8, 1, ""), (2040, [1.0] * 8, None, ""), (2050, [1.0, 2.0], 1, ""), (2051, [1.0, 1.0], 1, ""),
             (2052, [0.5, 1.0], 2, ""), (2060, [], 3, "")]
    found = mine_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 10 == 0).collect()
    assert len(found) == len(set(found))
    assert set(map(tuple, found)) == brute_force(rows, 10)


def test_no_rows_or_no_anchors_give_no_negatives(spark, rows):
    vectors = spark.createDataFrame(rows[:20], SCHEMA)
    assert mine_negatives(vectors.limit(0), F.col("vec_id") % 10 == 0).count() == 0
    assert mine_negatives(vectors, F.col("vec_id") < 0).count() == 0


def test_bounds_hold_for_every_node(rows, monkeypatch):
    monkeypatch.setattr(hard_negatives, "LEAF_ROWS", 16)
    vectors = np.floor(256 * np.array([v for _, v, _, _ in rows]))
    tree = CoverTree(np.arange(len(vectors)), vectors)
    least, most = tree.bounds(np.arange(len(tree.nodes)), vectors[:50])
    scores = vectors[:50] @ tree.vectors.T
    for node, (_, begin, end, _, n_children) in enumerate(tree.nodes.astype(int)):
        assert (scores[:, begin:end] >= least[:, node, None]).all() and (scores[:, begin:end] <= most[:, node, None]).all()
    assert sorted(tree.ids) == list(range(len(vectors)))
    assert sum(end - begin for _, begin, end, _, n in tree.nodes.astype(int) if not n) == len(vectors)
