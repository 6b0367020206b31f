"""Toxicity scores from a sparse logistic regression over hashed word patterns.

A document's features are the distinct single words, word pairs and pairs that
skip one word, hashed into ``BUCKETS`` buckets.  A single word also counts by its
first bytes, so that inflected forms share a weight.  FTRL-proximal (McMahan et al.
2013) learns them one document at a time: each weight has a learning rate of
its own, and the L1 term keeps most weights at exactly zero, so the model that
goes to every task is a short list of buckets and weights.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from donorlake.llm.shared import held_out, labelled_sample
from donorlake.llm.words import mix, split_words, word_hashes

BUCKETS = 1 << 20
STEM_BYTES = (4, 6)
# The fit reads at most this many labelled documents; scoring reads them all.
FIT_ROWS = 20_000
EPOCHS = 3
ALPHA, BETA, L1, L2 = 0.5, 1.0, 5.0, 1.0
TOXIC_FROM = 0.5


def _features(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (rows, row of each feature, bucket of each feature) for slices of the texts."""
    for words in split_words(column, marks=False):
        hashes = word_hashes(words)
        rows = np.repeat(np.arange(words.last - words.first), words.counts())
        found_rows, found = [rows], [hashes]
        for stem in STEM_BYTES:
            found_rows.append(rows)
            found.append(mix(word_hashes(words, stem) + np.uint64(stem)))
        for gap in (1, 2):
            same = rows[gap:] == rows[:-gap]
            pairs = hashes[:-gap] * np.uint64(0x9E3779B97F4A7C15) + hashes[gap:] + np.uint64(gap)
            found_rows.append(rows[gap:][same])
            found.append(mix(pairs[same]))
        buckets = (np.concatenate(found) % np.uint64(BUCKETS)).astype(np.int64)
        yield words.last - words.first, np.concatenate(found_rows), buckets


def _train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """FTRL-proximal over the sample; yields buckets with a weight, the intercept as bucket -1."""
    texts, labels = [], []
    for batch in batches:
        labels.extend(batch.column("label").to_pylist())
        for count, rows, buckets in _features(batch.column("text")):
            keys = np.unique(rows * BUCKETS + buckets)
            bounds = np.searchsorted(keys, np.arange(count + 1) * BUCKETS)
            texts.extend((keys[a:b] % BUCKETS).astype(np.int32) for a, b in zip(bounds[:-1], bounds[1:]))
    z, n = np.zeros(BUCKETS + 1), np.zeros(BUCKETS + 1)
    order = np.random.default_rng(7)
    l1 = np.full(BUCKETS + 1, L1)
    l1[BUCKETS] = 0.0  # the intercept is not shrunk

    def weights(at: np.ndarray) -> np.ndarray:
        own = z[at]
        return -np.sign(own) * np.maximum(np.abs(own) - l1[at], 0) / ((BETA + np.sqrt(n[at])) / ALPHA + L2)

    for _ in range(EPOCHS):
        for i in order.permutation(len(texts)):
            at = np.append(texts[i], BUCKETS)
            w = weights(at)
            error = 1 / (1 + np.exp(-np.clip(w.sum(), -30, 30))) - labels[i]
            z[at] += error - (np.sqrt(n[at] + error * error) - np.sqrt(n[at])) / ALPHA * w
            n[at] += error * error
    learned = weights(np.arange(BUCKETS + 1))
    kept = np.flatnonzero(learned)
    yield pa.record_batch({"bucket": pa.array(np.where(kept == BUCKETS, -1, kept), pa.int64()),
                           "weight": pa.array(learned[kept], pa.float64())})


def fit_toxicity(docs: DataFrame, labels: DataFrame, rows: int = FIT_ROWS) -> dict[int, float]:
    """Learn ``labels.toxic`` from a bounded sample of the documents not held out.

    Returns the weights other than zero by bucket, the intercept under -1.
    One task learns them, because each step needs the step before; ``rows``
    bounds what it holds.  Without any labels the model is empty and scores 0.5.
    """
    sample = labelled_sample(docs, labels, "toxic", rows).repartition(1).sortWithinPartitions("doc_id", "text")
    return {r.bucket: r.weight for r in sample.mapInArrow(_train, "bucket bigint, weight double").collect()}


def _scorer(model: dict[int, float]) -> Callable:
    dense = np.zeros(BUCKETS, dtype=np.float32)
    for bucket, weight in model.items():
        if bucket >= 0:
            dense[bucket] = weight
    bias = model.get(-1, 0.0)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = []
            for count, rows, buckets in _features(batch.column("text")):
                hit = np.flatnonzero(dense[buckets])
                keys = np.unique(rows[hit] * BUCKETS + buckets[hit])
                total = bias + np.bincount(keys // BUCKETS, dense[keys % BUCKETS], minlength=count)
                scores.append(1 / (1 + np.exp(-np.clip(total, -30, 30))))
            column = pa.array(np.concatenate(scores) if scores else np.zeros(0), pa.float64())
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], column], names=[*batch.schema.names[1:], "score"])
    return score


def score_toxicity(docs: DataFrame, model: dict[int, float], keep: list[str], name: str = "score") -> DataFrame:
    """The columns ``keep`` of each row with its score between 0 and 1, called ``name``.

    Null and empty texts get the score of a text without any known pattern.
    """
    own = docs.select(F.col("text").cast("string").alias("text"), *[F.col(f"`{c}`").alias(f"c{i}") for i, c in enumerate(keep)])
    schema = ", ".join([*(f"c{i} {own.schema[f'c{i}'].dataType.simpleString()}" for i in range(len(keep))), "score double"])
    return own.mapInArrow(_scorer(model), schema).toDF(*keep, name)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document by a model that never saw the held-out fifth."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    model = fit_toxicity(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return score_toxicity(docs, model, ["doc_id"]).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
        (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))
