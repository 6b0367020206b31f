"""Text quality from a generalised additive model with pairwise interactions.

Each text is described by a dozen shape features (word lengths, repeats,
symbols, capitals, lines).  Boosting goes round the features in turn: a tree of
at most four leaves, grown on one feature's bins, adds to that feature's lookup
table (Lou et al. 2013).  The pairs with the most left to explain then get
tables of their own.  A score is the sum of the tables' entries for a text's
bins, so the model can be read, drawn and applied by array lookups.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from donorlake.llm.shared import held_out, labelled_sample
from donorlake.llm.words import split_words, word_hashes

FEATURES = ["words", "word_length", "distinct_words", "distinct_pairs", "odd_ends", "lines", "letters", "capitals",
            "digits", "pipes", "stops", "symbols"]
# The fit reads at most this many labelled documents; scoring reads them all.
FIT_ROWS = 50_000
GOOD_FROM = 0.3
BINS, PAIR_BINS, PAIRS = 32, 8, 6
ROUNDS, PAIR_ROUNDS, RATE = 150, 60, 0.1

# What a byte counts as: 1 letter, 2 capital, 3 digit, 4 pipe, 5 stop, 6 other symbol, 0 blank or control.
_KIND = np.zeros(256, dtype=np.uint8)
_KIND[33:127] = 6
_KIND[97:123] = _KIND[128:] = 1
_KIND[65:91] = 2
_KIND[48:58] = 3
_KIND[124] = 4
_KIND[[33, 44, 46, 58, 59, 63]] = 5


class Model(NamedTuple):
    """Cut points, one table per feature, and tables of feature pairs."""

    base: float
    cuts: list[np.ndarray]
    tables: np.ndarray
    pairs: list[tuple[int, int]]
    pair_tables: np.ndarray


def _distinct(rows: np.ndarray, hashes: np.ndarray, count: int) -> np.ndarray:
    """Number of distinct hashes in each row (44 bits of each are compared)."""
    keys = np.sort((rows.astype(np.uint64) << np.uint64(44)) | (hashes >> np.uint64(20)))
    fresh = np.ones(len(keys), dtype=bool)
    fresh[1:] = keys[1:] != keys[:-1]
    return np.bincount((keys[fresh] >> np.uint64(44)).astype(np.int64), minlength=count)


def _describe(column: pa.Array) -> Iterator[np.ndarray]:
    """Feature rows of the texts, slice by slice; an empty text is all zeros."""
    for words in split_words(column, lower=False):
        count, n_words = words.last - words.first, words.counts()
        rows, hashes = np.repeat(np.arange(count), n_words), word_hashes(words)
        same = rows[1:] == rows[:-1]
        pairs = (hashes[1:] * np.uint64(0x9E3779B97F4A7C15) + hashes[:-1])[same]
        kinds = _KIND[words.data]

        def total(hit: np.ndarray) -> np.ndarray:
            return np.diff(np.concatenate([[0], np.cumsum(hit, dtype=np.int64)])[words.offsets])

        per_word, per_byte = np.maximum(n_words, 1), np.maximum(total(kinds > 0), 1)
        odd_ends = np.bincount(rows, np.isin(kinds[words.ends - 1], (4, 6)), minlength=count)
        yield np.column_stack([
            np.log1p(n_words), np.bincount(rows, words.ends - words.starts, minlength=count) / per_word,
            _distinct(rows, hashes, count) / per_word,
            _distinct(rows[1:][same], pairs, count) / np.maximum(n_words - 1, 1),
            odd_ends / per_word, total(words.data == 10) / per_word,
            *(total(kinds == kind) / per_byte for kind in range(1, 7))])


def _describe_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = np.concatenate([*_describe(batch.column("text")), np.zeros((0, len(FEATURES)))])
        yield pa.RecordBatch.from_arrays([batch.column("label"), *(pa.array(x) for x in rows.T)], ["label", *FEATURES])


def _tree(gradient: np.ndarray, weight: np.ndarray, leaves: int = 4) -> np.ndarray:
    """Step for each bin from a tree that splits the ordered bins where it helps most."""
    parts = [(0, len(gradient))]
    g, h = np.concatenate([[0], np.cumsum(gradient)]), np.concatenate([[0], np.cumsum(weight)])
    gain_of = lambda a, b: (g[b] - g[a]) ** 2 / (h[b] - h[a] + 1.0)
    while len(parts) < leaves:
        options = [(gain_of(a, at) + gain_of(at, b) - gain_of(a, b), a, at, b) for a, b in parts for at in range(a + 1, b)]
        best = max(options, default=(0.0, 0, 0, 0))
        if best[0] <= 1e-9:
            break
        parts.remove((best[1], best[3]))
        parts += [(best[1], best[2]), (best[2], best[3])]
    step = np.zeros(len(gradient))
    for a, b in parts:
        step[a:b] = (g[b] - g[a]) / (h[b] - h[a] + 1.0)
    return step


def _quarter(gradient: np.ndarray, weight: np.ndarray) -> tuple[float, np.ndarray]:
    """Best cut of a pair's grid into four blocks: its gain and the step for each cell."""
    g = np.pad(gradient.cumsum(0).cumsum(1), ((1, 0), (1, 0)))
    h = np.pad(weight.cumsum(0).cumsum(1), ((1, 0), (1, 0)))
    best, step = 0.0, np.zeros_like(gradient)
    for i in range(1, PAIR_BINS):
        for j in range(1, PAIR_BINS):
            blocks = [(a, b, c, d) for a, b in ((0, i), (i, PAIR_BINS)) for c, d in ((0, j), (j, PAIR_BINS))]
            sums = [(g[b, d] - g[a, d] - g[b, c] + g[a, c], h[b, d] - h[a, d] - h[b, c] + h[a, c] + 1.0)
                    for a, b, c, d in blocks]
            gain = sum(x * x / y for x, y in sums)
            if gain > best:
                best, step = gain, np.zeros_like(gradient)
                for (a, b, c, d), (x, y) in zip(blocks, sums):
                    step[a:b, c:d] = x / y
    return best, step


def fit_tables(rows: np.ndarray, labels: np.ndarray) -> Model:
    """Boost the lookup tables on described texts with labels 0 and 1."""
    cuts = [np.unique(np.quantile(x, np.arange(1, BINS) / BINS)) if len(x) else np.zeros(0) for x in rows.T]
    bins = np.stack([np.searchsorted(c, x, side="right") for c, x in zip(cuts, rows.T)])
    rate = (labels.sum() + 1) / (len(labels) + 2)
    base = float(np.log(rate / (1 - rate)))
    total = np.full(len(labels), base)
    tables = np.zeros((len(cuts), BINS))

    def slopes() -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-total))
        return labels - p, p * (1 - p)

    for _ in range(ROUNDS):
        for i, own in enumerate(bins):
            g, h = slopes()
            step = RATE * _tree(np.bincount(own, g, minlength=BINS), np.bincount(own, h, minlength=BINS))
            tables[i] += step
            total += step[own]

    coarse = bins * PAIR_BINS // BINS
    cells = {pair: coarse[pair[0]] * PAIR_BINS + coarse[pair[1]] for pair in combinations(range(len(cuts)), 2)}

    def quarter(pair: tuple[int, int]) -> tuple[float, np.ndarray]:
        return _quarter(*(np.bincount(cells[pair], x, minlength=PAIR_BINS ** 2).reshape(PAIR_BINS, PAIR_BINS)
                          for x in slopes()))

    pairs = sorted(cells, key=lambda pair: (-quarter(pair)[0], pair))[:PAIRS]
    pair_tables = np.zeros((len(pairs), PAIR_BINS ** 2))
    for _ in range(PAIR_ROUNDS):
        for i, pair in enumerate(pairs):
            step = RATE * quarter(pair)[1].ravel()
            pair_tables[i] += step
            total += step[cells[pair]]
    return Model(base, cuts, tables, pairs, pair_tables)


def apply_tables(model: Model, rows: np.ndarray) -> np.ndarray:
    """Probability of label 1 for described texts."""
    bins = np.stack([np.searchsorted(c, x, side="right") for c, x in zip(model.cuts, rows.T)])
    total = model.base + sum(table[own] for table, own in zip(model.tables, bins))
    for (i, j), table in zip(model.pairs, model.pair_tables):
        total = total + table[bins[i] * PAIR_BINS // BINS * PAIR_BINS + bins[j] * PAIR_BINS // BINS]
    return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def fit_quality(docs: DataFrame, labels: DataFrame, rows: int = FIT_ROWS) -> Model:
    """Learn ``labels.quality`` from a bounded sample of the documents not held out.

    Executors describe the texts; only ``rows`` short feature rows reach the
    driver.  Without any labels every text scores 0.5.
    """
    schema = "label int, " + ", ".join(f"{name} double" for name in FEATURES)
    sample = labelled_sample(docs, labels, "quality", rows).select("text", "label") \
        .mapInArrow(_describe_batches, schema).toPandas().sort_values(["label", *FEATURES]).to_numpy(dtype=float)
    return fit_tables(sample[:, 1:], sample[:, 0])


def _scorer(model: Model) -> Callable:
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = np.concatenate([*(apply_tables(model, x) for x in _describe(batch.column("text"))), np.zeros(0)])
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "score": pa.array(scores)})
    return score


def score_quality(docs: DataFrame, model: Model) -> DataFrame:
    """doc_id and score (0 to 1) of each row; null and empty texts are described by zeros."""
    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text")) \
        .mapInArrow(_scorer(model), "doc_id bigint, score double")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document by a model that never saw the held-out fifth."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    model = fit_quality(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return score_quality(docs, model).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
        (F.col("score") >= GOOD_FROM).cast("int").alias("predicted"))
