"""Benchmark items that leaked into training documents, also paraphrased or edited.

1. A seed is a pair of item words that follow each other, at most one word
   apart.  A copy that reaches the score keeps such pairs from about half of the
   item's positions, so it holds a seed of any larger choice of positions.  Each
   item seeds with its rarest ones, as counted over all documents: common
   wording starts no comparison.
2. Wherever a document holds seeds of an item, the words around them, as many
   as a copy may span, are a passage.  Its words that the item also has bound
   the score from above, which settles most passages.
3. Smith-Waterman alignment over words scores the others: inserted, lost and
   exchanged words cost a little.

Words are compared in lower case without punctuation.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from donorlake.llm.shared import stored
from donorlake.llm.words import Words, mix, split_words, word_hashes

LEAST_WORDS = 3  # shorter items stand in any text
MATCH, MISMATCH, GAP = 2, -1, -1
# The alignment must reach this part of an exact copy of the item, or of so many words of a longer one.
MIN_SCORE, ENOUGH_WORDS = 0.5, 50
# Item words that two scans of the documents count and look for; more of them take more scans.
SCAN_WORDS = 1_000_000


def _word_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lists = []
        for words in split_words(batch.column("text"), marks=False):
            hashes = word_hashes(words).view(np.int64)
            lists += [hashes[a:b] for a, b in zip(words.bounds[:-1], words.bounds[1:])]
        yield pa.record_batch({"item_id": batch.column("item_id"), "item": pa.array(lists, pa.list_(pa.int64()))})


def align(passage: np.ndarray, item: np.ndarray) -> tuple[int, int]:
    """Best local alignment of two word lists (Smith and Waterman 1981): score and end in the passage.

    A row of the score matrix is one array step: the running maximum carries
    gaps along the row.
    """
    above, best, end = np.zeros(len(passage) + 1, dtype=np.int64), 0, 0
    slope = GAP * np.arange(len(passage) + 1)
    for word in item:
        row = np.maximum(above + GAP, 0)
        row[1:] = np.maximum(row[1:], above[:-1] + np.where(passage == word, MATCH, MISMATCH))
        row = np.maximum.accumulate(row - slope) + slope
        top = int(row.argmax())
        if row[top] > best:
            best, end = int(row[top]), top
        above = row
    return best, end


def _can_score(passage: np.ndarray, item: np.ndarray, least: float) -> bool:
    """Whether an alignment may reach ``least``, as if the item's words came in the passage's order."""
    sums = np.concatenate([[0], np.cumsum(np.where(np.isin(passage, item), MATCH, max(MISMATCH, GAP)))])
    return bool((sums - np.minimum.accumulate(sums)).max() >= least)


def _pair_hashes(words: np.ndarray, apart: int) -> np.ndarray:
    """Hash of each word with the one ``apart`` places on; how far apart they are leaves no trace."""
    return mix(words[:-apart] * np.uint64(0xD1342543DE82EF95) + words[apart:])


def _least_score(n_words: int) -> float:
    return MIN_SCORE * MATCH * min(n_words, ENOUGH_WORDS)


def _item_pairs(item: np.ndarray) -> np.ndarray:
    """Both pairs that start at each position; the last position but one has the same pair twice."""
    near, far = _pair_hashes(item, 1), _pair_hashes(item, 2)
    return np.stack([near, np.append(far, near[-1])], axis=1)


def rare_seeds(item: np.ndarray, count: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The rarest pairs of an item that no copy reaching the score can avoid.

    Successive matches of an alignment that are not such a pair cost at least as
    much as a match gains.  So g pairs score 2 + 2g at most, which gives the
    least g, and every choice of all positions but g - 1 meets one of them.
    """
    pairs = _item_pairs(item)
    kept = max(1, int(np.ceil((_least_score(len(item)) - MATCH) / MATCH)))
    order = np.argsort(count(pairs).sum(axis=1), kind="stable")
    return np.unique(pairs[order[:len(pairs) - kept + 1]])


def _hits(sought: np.ndarray) -> Callable[[Words, np.ndarray], tuple[np.ndarray, ...]]:
    """Finds sorted pair hashes in texts: positions, rows and which pair each is."""
    shift = np.uint64(64 - 22)
    likely = np.zeros(1 << 22, dtype=bool)  # settles most pairs by their first bits
    likely[sought >> shift] = True

    def find(words: Words, hashes: np.ndarray) -> tuple[np.ndarray, ...]:
        parts = []
        for apart in (1, 2):
            if len(hashes) > apart:
                pairs = _pair_hashes(hashes, apart)
                at = np.flatnonzero(likely[pairs >> shift])
                pair = np.minimum(np.searchsorted(sought, pairs[at]), len(sought) - 1)
                row = np.searchsorted(words.bounds, at, side="right") - 1
                right = (sought[pair] == pairs[at]) & (at + apart < words.bounds[row + 1])
                parts.append((at[right], row[right], pair[right]))
        return tuple(map(np.concatenate, zip(*parts))) if parts else (np.zeros(0, np.int64),) * 3
    return find


def _counter(sought: np.ndarray) -> Callable:
    """Counts how often the texts of a partition hold each pair."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find, total = _hits(sought), np.zeros(len(sought), dtype=np.int64)
        for batch in batches:
            for words in split_words(batch.column("text"), marks=False):
                total += np.bincount(find(words, word_hashes(words))[2], minlength=len(sought))
        seen = np.flatnonzero(total)
        yield pa.record_batch({"pair": pa.array(seen, pa.int64()), "n": pa.array(total[seen], pa.int64())})
    return count


def _finder(ids: list[int], items: list[np.ndarray], seeds: list[np.ndarray]) -> Callable:
    """Scores the passages of each text that hold seeds of these items."""
    owners = np.repeat(np.arange(len(items)), [len(s) for s in seeds])
    order = np.argsort(np.concatenate(seeds), kind="stable")
    owners = owners[order]
    sought, first_owner, n_owners = np.unique(np.concatenate(seeds)[order], return_index=True, return_counts=True)
    least = np.array([_least_score(len(item)) for item in items])
    # Words of a copy at most: all of the item, and as many others as the score can bear.
    span = np.array([(1 + MATCH) * len(item) for item in items]) - least.astype(np.int64)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hits = _hits(sought)
        for batch in batches:
            doc_ids, out = batch.column("doc_id").to_pylist(), []
            for words in split_words(batch.column("text"), marks=False):
                hashes, bounds = word_hashes(words), words.bounds
                hit, row, seed = hits(words, hashes)
                # One entry for each item that has the seed, by item and position.
                n = n_owners[seed]
                owner = owners[np.repeat(first_owner[seed] - np.cumsum(n) + n, n) + np.arange(n.sum())]
                hit, row = np.repeat(hit, n), np.repeat(row, n)
                order = np.lexsort((hit, owner))
                hit, row, owner = hit[order], row[order], owner[order]
                parts = np.flatnonzero((np.diff(owner) > 0) | (np.diff(row) > 0) | (np.diff(hit) > 2 * span[owner[1:]])) + 1
                for low, high in zip([0, *parts], [*parts, len(hit)]) if len(hit) else []:
                    r, own = row[low], owner[low]
                    start = max(hit[low] - span[own], bounds[r])
                    passage = hashes[start:min(hit[high - 1] + span[own] + 1, bounds[r + 1])]
                    if _can_score(passage, items[own], least[own]):
                        score, end = align(passage, items[own])
                        if score >= least[own]:
                            full = MATCH * min(len(items[own]), ENOUGH_WORDS)
                            out.append((doc_ids[words.first + r], ids[own], min(1.0, score / full), int(start - bounds[r]) + end))
            yield pa.record_batch({name: pa.array([o[i] for o in out], pa.float64() if name == "score" else pa.int64())
                                   for i, name in enumerate(["doc_id", "item_id", "score", "end_word"])})
    return find


def _search(texts: DataFrame, ids: list[int], items: list[np.ndarray]) -> DataFrame:
    """Count the items' pairs over all texts, then look for the rare ones."""
    sought = np.unique(np.concatenate([_item_pairs(item).ravel() for item in items]))
    counts = np.zeros(len(sought), dtype=np.int64)
    found = texts.select("text").mapInArrow(_counter(sought), "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).toPandas()
    counts[found["pair"].to_numpy(np.int64)] = found["n"].to_numpy(np.int64)
    seeds = [rare_seeds(item, lambda pairs: counts[np.searchsorted(sought, pairs)]) for item in items]
    return texts.mapInArrow(_finder(ids, items, seeds), "doc_id long, item_id long, score double, end_word long")


def _blocks(items: DataFrame) -> Iterator[tuple[list[int], list[np.ndarray]]]:
    """Ids and words of the items, about ``SCAN_WORDS`` words at a time; an item is never split."""
    parts = -(-(items.agg(F.sum(F.size("item"))).first()[0] or 0) // SCAN_WORDS)
    for part in range(parts):
        own = items.where(F.pmod(F.xxhash64("item_id", "item"), F.lit(parts)) == part).toPandas()
        if len(own):
            yield own["item_id"].tolist(), [np.array(words, np.int64).view(np.uint64) for words in own["item"]]


def contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """(doc_id, item_id, score, end_word): each document with each item it holds a copy of.

    ``docs`` needs doc_id and text, ``benchmark`` item_id and text.  The score
    is 1 for an exact copy and at least ``MIN_SCORE``; end_word is where the
    copy ends.  Null and empty texts match nothing, nor do items under three words.
    Repeated rows give one result for each doc_id and item_id, the best.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    items = stored(benchmark.select(F.col("item_id").cast("long").alias("item_id"), F.col("text").cast("string").alias("text"))
                   .distinct().mapInArrow(_word_rows, "item_id long, item array<long>")
                   .where((F.size("item") >= LEAST_WORDS) & F.col("item_id").isNotNull()), "items")
    found = [_search(texts, *own) for own in _blocks(items)]
    if not found:
        return docs.sparkSession.createDataFrame([], "doc_id long, item_id long, score double, end_word long")
    return reduce(DataFrame.unionAll, found).groupBy("doc_id", "item_id") \
        .agg(F.max(F.struct("score", "end_word")).alias("best")).select("doc_id", "item_id", "best.score", "best.end_word")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold benchmark items, with the items and scores."""
    return contaminated(spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text"),
                        spark.read.parquet(f"{data_dir}/benchmark.parquet"))
