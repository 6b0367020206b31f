"""Exact k-means over whole-number vectors, with heaps of bounds that spare most distances.

A vector keeps its centroid for as long as the gap between its distance to the
second nearest and to its own centroid exceeds what the centroids have moved
since the gap was measured (Hamerly and Drake 2015).  Vectors lie in blocks, and
in each block every cluster has a heap of those gaps, each raised by what the
centroids had already moved.  A round pops the gaps that the movement has used up,
measures these vectors again, and leaves all others unseen.

A block is one row: its vectors, its heaps, and what its moved vectors add to and
take from each cluster's sums.  A round writes all blocks anew and the driver
reads only the sums, so nothing that grows with the data leaves the executors, and
a lost executor costs one round's tasks.
"""

from __future__ import annotations

import hashlib
import heapq
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from donorlake.llm.shared import discard, stored

CLUSTERS = 8
ROUNDS = 10
DIMENSIONS = 64
SCALE = 1024
# With components up to this size every squared distance fits 64 bits.
LARGEST = 1 << 27
# Gaps this small are measured again whatever has moved: it covers the rounding of square roots, and ties.
SLACK = 1e-4
BLOCK_ROWS = 8192

_BLOCK = "ids binary, known binary, vectors binary, own binary, heaps array<binary>, members array<binary>, sums array<long>"


def whole_vectors(embeddings: DataFrame) -> DataFrame:
    """(vec_id, v): vectors of 64 finite components as whole numbers, floor(1024 * x)."""
    v = F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE))
    usable = (F.size("embedding") == DIMENSIONS) & F.forall(
        "embedding", lambda x: F.coalesce(F.abs(x.cast("double") * SCALE) <= LARGEST, F.lit(False)) & ~F.isnan(x))
    return embeddings.where(F.coalesce(usable, F.lit(False))).select(F.col("vec_id").cast("long").alias("vec_id"), v.alias("v"))


def first_centroids(vectors: DataFrame, clusters: int, seed: int) -> np.ndarray:
    """The vectors with the smallest hashes of seed and id, in that order."""
    drawn = vectors.where("vec_id is not null").orderBy(F.sha2(F.concat_ws(":", F.lit(seed), "vec_id"), 256), "v").limit(clusters)
    return np.array([r.v for r in drawn.collect()], dtype=np.int64).reshape(-1, DIMENSIONS)


def _squares(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Squared distance of every vector to every centroid, exactly."""
    out = np.empty((len(vectors), len(centroids)), dtype=np.int64)
    for j, centroid in enumerate(centroids):
        apart = vectors.astype(np.int64) - centroid
        out[:, j] = np.einsum("ij,ij->i", apart, apart)
    return out


def _block_row(ids: bytes, known: bytes, vectors: np.ndarray, own: np.ndarray, heaps: list[list[tuple[float, int]]],
               sums: np.ndarray) -> pa.RecordBatch:
    parts = [[np.array([x[i] for x in heap], dtype=kind).tobytes() for heap in heaps] for i, kind in enumerate((np.float64, np.int32))]
    return pa.record_batch({
        "ids": pa.array([ids], pa.binary()), "known": pa.array([known], pa.binary()), "vectors": pa.array([vectors.tobytes()], pa.binary()),
        "own": pa.array([own.astype(np.int32).tobytes()], pa.binary()), "heaps": pa.array([parts[0]], pa.list_(pa.binary())),
        "members": pa.array([parts[1]], pa.list_(pa.binary())), "sums": pa.array([sums.ravel()], pa.list_(pa.int64()))})


def _measure(vectors: np.ndarray, at: np.ndarray, own: np.ndarray, heaps: list, sums: np.ndarray, centroids: np.ndarray,
             moved: np.ndarray) -> None:
    """Assign the vectors ``at`` exactly, push their gaps and book their moves."""
    if not len(at):
        return
    far = _squares(vectors[at], centroids)
    nearest = far.argmin(axis=1)
    roots = np.sort(np.sqrt(far.astype(np.float64)), axis=1)
    gaps = roots[:, 1] - roots[:, 0] if len(centroids) > 1 else np.full(len(at), np.inf)
    for i, cluster, key in zip(at.tolist(), nearest.tolist(), (gaps + moved[nearest]).tolist()):
        heapq.heappush(heaps[cluster], (key, i))
    changed = own[at] != nearest
    rows, old, new = vectors[at[changed]].astype(np.int64), own[at[changed]], nearest[changed]
    with_count = np.column_stack([rows, np.ones(len(rows), dtype=np.int64)])
    np.add.at(sums, new, with_count)
    np.subtract.at(sums, old[old >= 0], with_count[old >= 0])
    own[at] = nearest


def _first_round(centroids: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, BLOCK_ROWS):
                part = batch.slice(start, BLOCK_ROWS)
                ids = part.column("vec_id")
                vectors = part.column("v").flatten().to_numpy(zero_copy_only=False).astype(np.int32).reshape(-1, DIMENSIONS)
                own, heaps = np.full(len(vectors), -1), [[] for _ in centroids]
                sums = np.zeros((len(centroids), DIMENSIONS + 1), dtype=np.int64)
                _measure(vectors, np.arange(len(vectors)), own, heaps, sums, centroids, np.zeros(len(centroids)))
                yield _block_row(ids.fill_null(0).to_numpy().tobytes(), ids.is_valid().to_numpy(zero_copy_only=False).tobytes(),
                                 vectors, own, heaps, sums)

    return blocks


def _open(row: dict) -> tuple[np.ndarray, np.ndarray, list[list[tuple[float, int]]]]:
    vectors = np.frombuffer(row["vectors"], dtype=np.int32).reshape(-1, DIMENSIONS)
    heaps = [list(zip(np.frombuffer(keys).tolist(), np.frombuffer(members, dtype=np.int32).tolist()))
             for keys, members in zip(row["heaps"], row["members"])]
    return vectors, np.frombuffer(row["own"], dtype=np.int32).astype(np.int64), heaps


def _next_round(centroids: np.ndarray, moved: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in (batch.slice(i, 1).to_pylist()[0] for i in range(batch.num_rows)):
                vectors, own, heaps = _open(row)
                expired = []
                for heap, limit in zip(heaps, moved + SLACK):
                    while heap and heap[0][0] <= limit:
                        expired.append(heapq.heappop(heap)[1])
                sums = np.zeros((len(centroids), DIMENSIONS + 1), dtype=np.int64)
                _measure(vectors, np.array(expired, dtype=np.int64), own, heaps, sums, centroids, moved)
                yield _block_row(row["ids"], row["known"], vectors, own, heaps, sums)

    return blocks


def _assigned(centroids: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Each vector with its cluster and exact distance to that centroid."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in (batch.slice(i, 1).to_pylist()[0] for i in range(batch.num_rows)):
                vectors = np.frombuffer(row["vectors"], dtype=np.int32).reshape(-1, DIMENSIONS).astype(np.int64)
                own = np.frombuffer(row["own"], dtype=np.int32)
                apart = vectors - centroids[own]
                yield pa.record_batch({
                    "vec_id": pa.array(np.frombuffer(row["ids"], dtype=np.int64), mask=~np.frombuffer(row["known"], dtype=bool)),
                    "cluster": pa.array(own), "distance": pa.array(np.einsum("ij,ij->i", apart, apart))})

    return rows


def cluster_vectors(embeddings: DataFrame, clusters: int = CLUSTERS, rounds: int = ROUNDS, seed: int = 3) -> tuple[DataFrame, np.ndarray]:
    """Cluster vectors of 64 components; returns (vec_id, cluster, distance) and the final centroids.

    ``embeddings`` needs vec_id and embedding; other columns are ignored.  Vectors
    that are null, of another length, or hold a null, non-finite or huge component
    (over 131,072, whose squared distances would not fit a long) are left out.  Each
    of ``rounds`` rounds assigns all vectors to the nearest centroid, the smaller
    number on ties, and moves centroids to the floor of their vectors' mean; empty
    ones stay.  A last assignment follows.  Repeated rows count and are answered one
    by one; vectors without vec_id take part, but never start a cluster.  Without
    any usable vector that has an id, the result is empty.
    """
    vectors = whole_vectors(embeddings)
    centroids = first_centroids(vectors, clusters, seed)
    if not len(centroids):
        return embeddings.sparkSession.createDataFrame([], "vec_id long, cluster int, distance long"), centroids
    totals = np.zeros((len(centroids), DIMENSIONS + 1), dtype=np.int64)
    moved = np.zeros(len(centroids))
    blocks = stored(vectors.mapInArrow(_first_round(centroids), _BLOCK), "blocks")
    for _ in range(rounds):
        for at, total in blocks.select(F.posexplode("sums").alias("at", "total")).groupBy("at").agg(F.sum("total")).collect():
            totals.flat[at] += total
        new = centroids.copy()
        filled = totals[:, -1] > 0
        new[filled] = totals[filled, :-1] // totals[filled, -1:]
        steps = np.sqrt(((new - centroids).astype(np.float64) ** 2).sum(axis=1))
        # A gap shrinks by its own centroid's step and by the longest step of the others.
        others = [max(np.delete(steps, j), default=0.0) for j in range(len(steps))]
        moved, centroids, old = moved + steps + others, new, blocks
        blocks = stored(old.mapInArrow(_next_round(centroids, moved), _BLOCK), "blocks")
        discard(old)
    return stored(blocks.select("ids", "known", "vectors", "own")
                  .mapInArrow(_assigned(centroids), "vec_id long, cluster int, distance long"), "clusters"), centroids


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every usable embedding with its cluster, its distance and how tight the clusters are."""
    found, centroids = cluster_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
    digests = [(j, hashlib.sha256(",".join(map(str, c.tolist())).encode()).hexdigest()) for j, c in enumerate(centroids)]
    # One row for each cluster.
    tightness = found.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia")) \
        .withColumn("inertia", F.sum("cluster_inertia").over(Window.partitionBy(F.lit(1))))
    known = spark.createDataFrame(digests, "cluster int, centroid_sha256 string").join(tightness, "cluster")
    return found.join(F.broadcast(known), "cluster") \
        .select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
