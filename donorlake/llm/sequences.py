"""Running totals and list ranking over tables whose groups and lists may be of any length."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from donorlake.llm.shared import stored

# Rows of one key that meet in one task when a table of keys joins them.
PART_ROWS = 100_000
# A list of at most this many elements is ranked in one task.
LIST_ROWS = 1_000_000
# Elements that one step of the local contraction looks at together.
CHUNK_ROWS = 250_000

# How totals of two successive stretches combine, with the aggregate that gives them.
ADD = (F.sum, lambda a, b: a + b)
XOR = (F.bit_xor, lambda a, b: a.bitwiseXOR(b))


def running(rows: DataFrame, group: list[str], order: list[Column | str], totals: dict[str, tuple[tuple, Column]],
            drop: tuple[str, ...] = ()) -> DataFrame:
    """Running totals (this row included) along each group in the given order.

    ``totals`` maps each new column to (ADD or XOR, value).  Rows are dealt to
    blocks by range, so a group of any size spreads over many tasks; only the
    totals of the blocks before come in, and at most one group of each block has
    any.  Columns in ``drop`` serve the order alone and are not stored.
    """
    keys = [*map(F.col, group), *order]
    laid = stored(rows.repartitionByRange(*keys).sortWithinPartitions(*keys)
                  .withColumn("at", F.monotonically_increasing_id()).drop(*drop), "laid") \
        .withColumn("block", F.shiftright("at", 33))
    inside = Window.partitionBy(*group, "block").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    before = Window.partitionBy(*group).orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    carried = laid.groupBy(*group, "block").agg(*[agg(value).alias(name) for name, ((agg, _), value) in totals.items()]) \
        .select(*group, "block", F.count("*").over(before).alias("earlier"),
                *[agg(name).over(before).alias(f"_{name}") for name, ((agg, _), _) in totals.items()]) \
        .where("earlier > 0").drop("earlier")
    own = laid.select("*", *[agg(value).over(inside).alias(name) for name, ((agg, _), value) in totals.items()])
    # One group at most runs on into each block, so there are no more carried rows than blocks.
    joined = own.join(F.broadcast(carried), [*group, "block"], "left")
    sums = {name: F.when(F.col(f"_{name}").isNull(), F.col(name)).otherwise(join(F.col(name), F.col(f"_{name}")))
            for name, ((_, join), _) in totals.items()}
    return joined.withColumns(sums).drop("at", "block", *[f"_{name}" for name in totals])


def join_in_parts(many: DataFrame, one: DataFrame, keys: list[str], place: str, size: str) -> DataFrame:
    """Join rows numbered 1, 2, ... within each key (``place``) with the key's only row in ``one``.

    That row states in ``size`` how many there are and meets them in parts of
    ``PART_ROWS``, so no key gathers more than that in one task.
    """
    parts = F.explode(F.sequence(F.lit(0), F.floor((F.greatest(F.col(size), F.lit(1)) - 1) / PART_ROWS).cast("int")))
    return many.withColumn("part", F.floor((F.col(place) - 1) / PART_ROWS).cast("int")) \
        .join(one.withColumn("part", parts), [*keys, "part"]).drop("part")


def _contract(sums: list[str]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Join elements whose successor is in the same chunk into segments."""

    def chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
        held, count = [], 0
        for batch in batches:
            if batch.num_rows:
                held.append(batch)
                count += batch.num_rows
            if count >= CHUNK_ROWS:
                yield pa.Table.from_batches(held)
                held, count = [], 0
        if held:
            yield pa.Table.from_batches(held)

    def contracted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches):
            ids = chunk["id"].to_numpy()
            following = chunk["next"].to_numpy()
            weights = np.stack([chunk[s].to_numpy() for s in sums])
            order = np.argsort(ids)
            at = np.minimum(np.searchsorted(ids, following, sorter=order), len(ids) - 1)
            target = order[at]
            here = ids[target] == following
            # ``head`` leads back along the chunk's links, ``before`` sums what it has passed.
            head = np.arange(len(ids))
            head[target[here]] = np.flatnonzero(here)
            before = np.where(head != np.arange(len(ids)), weights[:, head], 0)
            while not np.array_equal(head[head], head):
                before = before + before[:, head]  # heads have passed nothing
                head = head[head]
            tail = np.flatnonzero(~here)
            onward = np.full(len(ids), -1)
            whole = np.zeros_like(weights)
            onward[head[tail]] = following[tail]
            whole[:, head[tail]] = before[:, tail] + weights[:, tail]
            yield from pa.table({"id": ids, "head": ids[head], "onward": onward,
                                 **{f"before_{s}": before[i] for i, s in enumerate(sums)},
                                 **{s: whole[i] for i, s in enumerate(sums)}}).to_batches(10_000)

    return contracted


def rank_list(elements: DataFrame, sums: list[str], list_rows: int = LIST_ROWS) -> DataFrame:
    """For each element of a linked list, the sums over all elements before it.

    ``elements`` has long columns id (unique, not negative), next (the following
    id, -1 at the end) and those named in ``sums``.  Elements are dealt by ranges
    of id first, so that lists which mostly step to near ids shrink at once.
    While more than ``list_rows`` segments are left, each round sends about a
    quarter of them to the segment that they point to, by a coin for each id.
    The short list that remains is ranked in one task, and the sums come back
    down level by level.  Returns (id, before_<sum>...).
    """
    befores = [f"before_{s}" for s in sums]
    schema = ", ".join(f"{c} long" for c in ["id", "head", "onward", *befores, *sums])
    levels, dealt, last, turn = [], elements.repartitionByRange("id").sortWithinPartitions("id"), False, 0
    while True:
        level = stored(dealt.select("id", "next", *sums).mapInArrow(_contract(sums), schema), "segments")
        levels.append(level)
        if last:
            break
        left = level.where("id = head").select("id", F.col("onward").alias("next"), *sums)
        last = left.count() <= list_rows
        turn += 1
        heads = lambda c: F.xxhash64(F.lit(turn), c) % 2 == 0
        joins = ~heads("id") & heads("next") & (F.col("next") >= 0)
        mate = F.when(joins, F.col("next")).otherwise(F.col("id"))
        dealt = left.coalesce(1) if last else left.withColumn("mate", mate).repartition("mate").sortWithinPartitions("mate")
    above = levels.pop().select("id", *befores)
    while levels:
        level = levels.pop().select("id", "head", *[F.col(b).alias(f"own_{b}") for b in befores])
        above = level.join(above.withColumnRenamed("id", "head"), "head") \
            .select("id", *[(F.col(b) + F.col(f"own_{b}")).alias(b) for b in befores])
    return above
