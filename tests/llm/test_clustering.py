"""K-means with bounds against plain k-means; all vectors are made up for the tests."""

from __future__ import annotations

import hashlib
import math
import random

import numpy as np

from donorlake.llm import clustering

SCHEMA = "vec_id long, embedding array<float>, cluster string, v int"


def plain_clusters(rows: list[tuple]) -> tuple[dict, list[int]]:
    kept = [(i, [math.floor(1024 * float(np.float32(x))) for x in v]) for i, v, *_ in rows
            if v is not None and len(v) == 64 and all(x is not None and math.isfinite(x) for x in v)]
    start = sorted(((hashlib.sha256(f"3:{i}".encode()).hexdigest(), v) for i, v in kept if i is not None))[:8]
    centroids = [v for _, v in start]
    distance = lambda v, c: sum((a - b) ** 2 for a, b in zip(v, c))
    assign = lambda: [min(range(len(centroids)), key=lambda j: (distance(v, centroids[j]), j)) for _, v in kept]
    for _ in range(10):
        own = assign()
        for j in range(len(centroids)):
            members = [v for (_, v), k in zip(kept, own) if k == j]
            if members:
                centroids[j] = [sum(x) // len(members) for x in zip(*members)]
    found = sorted(((i, j, distance(v, centroids[j])) for (i, v), j in zip(kept, assign())), key=str)
    return found, centroids


def made_up_vectors(count: int, middles: int) -> list[tuple]:
    draw = random.Random(8)
    centres = [[draw.uniform(-1, 1) for _ in range(64)] for _ in range(middles)]
    return [(i, [x + draw.gauss(0, 0.4) for x in draw.choice(centres)], "spare", 1) for i in range(count)]


def test_clusters_match_plain_k_means(spark, monkeypatch):
    monkeypatch.setattr(clustering, "BLOCK_ROWS", 50)
    rows = made_up_vectors(400, 5)
    odd = [(1000, None, None, None), (1001, [0.5] * 63, None, None), (1002, [0.5] * 63 + [None], None, None),
           (1003, [0.5] * 63 + [float("nan")], None, None), (1004, [float("inf")] * 64, None, None), (None, [0.25] * 64, None, None),
           (1005, [0.1] * 64, None, None), (1006, [0.1] * 64, None, None), *rows[:30]]
    found, centroids = clustering.cluster_vectors(spark.createDataFrame(rows + odd, SCHEMA).repartition(3))
    expected, middle = plain_clusters(rows + odd)
    assert centroids.tolist() == middle
    assert sorted((tuple(r) for r in found.collect()), key=str) == expected


def test_few_equal_and_no_vectors(spark):
    same = [(i, [0.5] * 64, None, None) for i in range(3)]
    found, _ = clustering.cluster_vectors(spark.createDataFrame(same, SCHEMA))
    assert sorted(map(tuple, found.collect())) == [(0, 0, 0), (1, 0, 0), (2, 0, 0)]
    assert clustering.cluster_vectors(spark.createDataFrame([], SCHEMA))[0].count() == 0


def test_bounds_spare_most_distances():
    """After a small step of the centroids only few vectors are measured again."""
    vectors = np.array([np.floor(np.array(v) * 1024) for _, v, *_ in made_up_vectors(500, 2)], dtype=np.int32)
    centroids = np.stack([vectors[0], vectors[1], vectors[2]]).astype(np.int64)
    own, heaps, sums = np.full(500, -1), [[], [], []], np.zeros((3, 65), dtype=np.int64)
    clustering._measure(vectors, np.arange(500), own, heaps, sums, centroids, np.zeros(3))
    assert sums[:, -1].sum() == 500
    used_up = sum(key <= 2.0 + clustering.SLACK for heap in heaps for key, _ in heap)
    assert used_up < 50
