"""Mixing sources to target weights by balanced sampling with the cube method.

Every source has a target number of words.  A document's expected number of
copies is its source's target over its source's size: the whole part is certain
and the rest is an inclusion probability.  The cube method (Deville and Tille
2004) settles those probabilities: it moves three undecided documents at a time
along the direction that leaves their total words and their number unchanged,
until one of them is in or out.  So a source ends within about one document of
its target in words and in documents, whatever the chances decide.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from donorlake.llm.shared import stored

WORD = r"[^ \t-\r]+"
WEIGHTS = (3, 1, 2)
TOTAL_SHARE = 1.5
MOST_REPEATS = 2.0
# Documents that one task settles together; what it leaves open is settled in the next pass.
BLOCK = 10_000


def word_count(text: str) -> Column:
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = TOTAL_SHARE,
                   repeats: float = MOST_REPEATS) -> DataFrame:
    """Target words per source from (source, source_size).

    Sources by code point, null last, take the weights in turn and divide
    ``share`` of all words; none gets over ``repeats`` times its size, and the
    excess is shared again by weight.  With the sources sorted by the level at
    which they fill up, running sums give that level in one pass.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    turn = F.element_at(F.array(*map(F.lit, weights)), (F.row_number().over(by_name) - 1) % len(weights) + 1)
    ranked = sizes.withColumn("weight", turn.cast("double")).withColumn("most", F.col("source_size") * repeats)
    fill = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    before, after = fill.rowsBetween(Window.unboundedPreceding, -1), fill.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    level = (F.sum("source_size").over(everything) * share - F.coalesce(F.sum("most").over(before), F.lit(0.0))) \
        / F.sum("weight").over(after)
    levels = ranked.withColumns({"level": level, "place": F.row_number().over(fill)})
    # The first source that the level no longer fills fixes the level of all others, also if they would fill up alike.
    common = F.min(F.when(F.col("most") >= F.col("level") * F.col("weight"), F.struct("place", "level"))).over(everything)["level"]
    return levels.withColumn("target", F.least("most", F.coalesce(common * F.col("weight"), F.col("most")))) \
        .select("source", "source_size", "target")


def settle(sizes: np.ndarray, chances: np.ndarray, draws: np.ndarray) -> np.ndarray:
    """Flight phase: chances moved to 0 or 1, but for at most two of them."""
    chances = chances.astype(float)
    sizes, p = sizes.astype(float).tolist(), chances.tolist()
    active: list[int] = []
    for i, draw in zip(range(len(p)), draws.tolist()):
        if p[i] <= 0.0 or p[i] >= 1.0:
            continue
        active.append(i)
        if len(active) < 3:
            continue
        a, b, c = active
        u = (sizes[b] - sizes[c], sizes[c] - sizes[a], sizes[a] - sizes[b])
        if u == (0.0, 0.0, 0.0):
            u = (1.0, -1.0, 0.0)
        up = min((1 - p[k]) / x if x > 0 else p[k] / -x for k, x in zip(active, u) if x)
        down = min(p[k] / x if x > 0 else (1 - p[k]) / -x for k, x in zip(active, u) if x)
        step = up if draw * (up + down) < down else -down
        for k, x in zip(active, u):
            moved = p[k] + step * x
            p[k] = 0.0 if moved < 1e-9 else 1.0 if moved > 1 - 1e-9 else moved
        active = [k for k in active if 0.0 < p[k] < 1.0]
    return np.array(p)


def land(sizes: np.ndarray, chances: np.ndarray) -> np.ndarray:
    """Landing phase for the last two: the choice nearest to the words still due."""
    chances = chances.copy()
    open_ = np.flatnonzero((chances > 0) & (chances < 1))
    due = float((sizes[open_] * chances[open_]).sum())
    options = [np.array([(m >> k) & 1 for k in range(len(open_))], dtype=float) for m in range(1 << len(open_))]
    chances[open_] = min(options, key=lambda x: (abs(float((sizes[open_] * x).sum()) - due), x.tolist()))
    return chances


def _pass(units: DataFrame, blocks: Column, last: bool) -> DataFrame:
    def run(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["doc_id", "size"]).reset_index(drop=True)
        seed = np.random.default_rng([int(key[1]), int(rows["size"].sum())])
        # Long documents first, so that short ones are left to land.
        order = np.argsort(-rows["size"].to_numpy(), kind="stable")
        sizes, chances = rows["size"].to_numpy()[order], rows["chance"].to_numpy()[order]
        chances = settle(sizes, chances, seed.random(len(rows)))
        rows.loc[order, "chance"] = land(sizes, chances) if last else chances
        return rows

    return units.withColumn("block", blocks).groupBy("source", "block").applyInPandas(run, units.withColumn(
        "block", F.lit(0).cast("long")).schema).drop("block")


def mix(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = TOTAL_SHARE,
        repeats: float = MOST_REPEATS) -> tuple[DataFrame, DataFrame]:
    """Copies that the mix takes of each document of (doc_id, source, size).

    Returns (doc_id, source, copies) and the sources' targets.  A null text has
    no words and size 0.  Rows that share doc_id and source are taken together,
    and so are all rows of a source that lack an id.  Sources are split into blocks of
    bounded size by a hash of doc_id, each pass leaves at most two documents of
    a block open, and the last pass has one block per source.  The draws follow
    from the data alone, so a repeated run decides alike.
    """
    units = stored(docs.groupBy("doc_id", "source").agg(F.sum("size").cast("long").alias("size")), "units")
    sources = stored(units.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("documents")),
                     "sources")
    targets = source_targets(sources.select("source", "source_size"), weights, share, repeats)
    ratio = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    rates = stored(targets.withColumn("whole", F.floor(ratio + 1e-12)).withColumn(
        "chance", F.greatest(ratio - F.col("whole"), F.lit(0.0))).join(
        sources.select(F.col("source").alias("s"), "documents"), F.col("source").eqNullSafe(F.col("s"))).drop("s"), "rates")
    open_ = units.join(rates.select(F.col("source").alias("s"), "whole", "chance", "documents"),
                       F.col("source").eqNullSafe(F.col("s"))).drop("s")
    most = sources.agg(F.max("documents")).first()[0] or 0
    settled = None
    while True:
        last = most <= BLOCK
        blocks = F.lit(0) if last else F.pmod(F.xxhash64("doc_id"), F.ceil(F.col("documents") / BLOCK))
        done = _pass(open_, blocks.cast("long"), last)
        if last:
            break
        done = stored(done.withColumn("documents", F.ceil(F.col("documents") / BLOCK) * 2), "pass")
        decided = done.where("chance = 0 or chance = 1")
        settled = decided if settled is None else settled.unionByName(decided)
        open_ = done.where("chance > 0 and chance < 1")
        most = math.ceil(most / BLOCK) * 2
    done = done if settled is None else settled.unionByName(done)
    return done.select("doc_id", "source", (F.col("whole") + F.col("chance")).cast("long").alias("copies")), \
        rates.select("source", "source_size", "target")


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that the mix takes of every document, next to its source's size and target."""
    docs = stored(spark.read.parquet(f"{data_dir}/documents.parquet")
                  .select(F.col("doc_id").cast("long").alias("doc_id"), "source", word_count("text").alias("size")), "sizes")
    copies, targets = mix(docs)
    return docs.alias("d").join(copies.alias("c"), F.col("d.doc_id").eqNullSafe(F.col("c.doc_id"))
                                & F.col("d.source").eqNullSafe(F.col("c.source"))) \
        .join(targets.alias("t"), F.col("d.source").eqNullSafe(F.col("t.source"))) \
        .select("d.doc_id", "size", F.col("source_size").cast("long").alias("source_size"), "target",
                (F.col("size") * F.col("copies")).alias("taken"))
