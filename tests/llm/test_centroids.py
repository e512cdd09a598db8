"""Clustering against plain k-means in whole numbers, on vectors made up for the test."""

import hashlib
import math
import random

import numpy as np
import pytest

from candlewick.llm import centroids as C

SCHEMA = "vec_id long, embedding array<double>, cluster string"


def _plain(rows, k, rounds, dimensions):
    kept = [(i, [min(max(math.floor(1024 * x), -C.LIMIT), C.LIMIT) for x in v]) for i, v in rows
            if i is not None and v is not None and len(v) == dimensions and all(x is not None and math.isfinite(x) for x in v)]
    order = sorted(kept, key=lambda r: (hashlib.sha256(f"3:{r[0]}".encode()).hexdigest(), r[1]))
    centres = [v for _, v in order[:k]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), n) for n, c in enumerate(centres))

    for _ in range(rounds):
        groups = [[] for _ in centres]
        for _, v in kept:
            groups[nearest(v)[1]].append(v)
        centres = [[sum(x) // len(g) for x in zip(*g)] if g else c for g, c in zip(groups, centres)]
    found = [(i, *nearest(v)[::-1]) for i, v in kept]
    total = {c: sum(d for _, n, d in found if n == c) for c in range(len(centres))}
    digest = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centres]
    return sorted((i, c, d, total[c], sum(total.values()), digest[c]) for i, c, d in found)


@pytest.mark.parametrize("spread", [0.02, 1.0, 1e6])
def test_clusters_equal_plain_k_means(spark, monkeypatch, spread):
    monkeypatch.setattr(C, "BLOCK_BYTES", 400)
    rng = random.Random(5)
    near = [[rng.uniform(-1, 1) for _ in range(4)] for _ in range(5)]
    rows = [(i, [x + rng.gauss(0, spread) for x in rng.choice(near)]) for i in range(400)]
    rows += rows[:30] + [(900 + i, rows[7][1]) for i in range(40)]  # repeated rows and equal vectors
    odd = [(None, [0.0] * 4), (950, None), (951, []), (952, [1.0, None, 0.0, 0.0]), (953, [math.nan] * 4),
           (954, [math.inf] * 4), (955, [1.0] * 5)]
    got = C.cluster_vectors(spark.createDataFrame([(*r, "own") for r in rows + odd], SCHEMA), 6, 7, 4).collect()
    assert sorted(map(tuple, got)) == _plain(rows, 6, 7, 4)


def test_few_vectors_and_none(spark):
    rows = [(1, [0.5, 0.5]), (2, [0.5, 0.5]), (3, [-1.0, 2.0])]
    got = C.cluster_vectors(spark.createDataFrame([(*r, None) for r in rows], SCHEMA), 8, 3, 2)
    assert sorted(map(tuple, got.collect())) == _plain(rows, 8, 3, 2)
    none = C.cluster_vectors(spark.createDataFrame([], SCHEMA))
    assert none.columns == got.columns and none.count() == 0


def test_settled_vectors_are_not_measured_again():
    """Two groups far apart: after a small move of the centroids no gap is used up."""
    rng = np.random.default_rng(1)
    vectors = np.concatenate([rng.integers(-9, 9, (50, 3)), rng.integers(991, 1009, (50, 3))]).astype(np.int16)
    block = {"narrow": True, "vectors": vectors.tobytes(), "clusters": np.full(100, -1, np.int32).tobytes(),
             "entries": b"", "members": b"", "heap_sizes": [0, 0], "sums": [0] * 8}
    first = np.array([[0, 0, 0], [1000, 1000, 1000]])
    assert C._assign_block(block, first, np.zeros(2)) == 100
    then = first + 5
    assert C._assign_block(block, then, C._movement(first, then)) == 0
    assert C._assign_block(block, then, np.array([1e9, 0.0])) == 50
