"""Shared beginnings of conversations as a trie, measured along its Euler tour.

A node is a distinct sequence of first turns.  What a training or serving job
saves by computing each of them once shows in the number of conversations that
pass through it.

1. Running totals number the turns and give each beginning a 128-bit digest;
   equal beginnings are counted as one node.
2. Every node gets an arc in and an arc out.  Its children, in the order of their
   conversations, chain these arcs into one tour around the tree.
3. List ranking sums leaves and savings along the tour.  What lies between a
   node's two arcs is its subtree.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from donorlake.llm.sequences import ADD, LIST_ROWS, XOR, join_in_parts, rank_list, running
from donorlake.llm.shared import stored

# Each conversation starts with up to five turns of the first of its hundred.
FAMILY = 100
MOST_BORROWED = 5


def ordered_turns(conversations: DataFrame) -> DataFrame:
    """(conv_id, place, a, b, size): turns numbered from 1, with two digests and the text's length.

    Turns stand by turn, nulls first, then role and text; null roles and texts
    are empty.  Repeated rows are turns of their own; rows without conv_id belong
    to no conversation.
    """
    text = lambda c: F.coalesce(F.col(c).cast("string"), F.lit(""))
    turns = conversations.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"), text("role").alias("role"),
        text("text").alias("text"), F.monotonically_increasing_id().alias("tie")) \
        .select("*", F.xxhash64("role", "text").alias("a"), F.xxhash64(F.lit(1), "text", "role").alias("b"),
                F.length("text").cast("long").alias("size"))
    order = ["turn", "role", "text", "tie"]
    return running(turns, ["conv_id"], order, {"place": (ADD, F.lit(1))}, drop=tuple(order))


def rebuild_conversations(turns: DataFrame) -> DataFrame:
    """Put the family's opening before each conversation, in place of as many of its own turns.

    Conversation c takes the first h turns of conversation c - c % 100, or all
    if there are fewer, and goes on with its own turns after its first h, where
    h = crc32(c) % 6.  A row with place 0 stands for the start of each.
    """
    lengths = turns.groupBy("conv_id").agg(F.max("place").alias("own"))
    family = F.col("conv_id") - F.col("conv_id") % FAMILY
    borrowed = (F.crc32(F.col("conv_id").cast("string").cast("binary")) % (MOST_BORROWED + 1)).cast("int")
    others = lengths.select("conv_id", "own", family.alias("family"), borrowed.alias("h"))
    plan = stored(others.join(lengths.select(F.col("conv_id").alias("family"), F.col("own").alias("there")), "family", "left")
                  .withColumn("h", F.when(F.col("conv_id") == F.col("family"), 0).otherwise(F.col("h")))
                  .withColumn("opening", F.least("h", F.coalesce("there", F.lit(0)))), "plan")
    kept = join_in_parts(turns, plan.select("conv_id", "own", "h", "opening"), ["conv_id"], "place", "own") \
        .where("place > h").select("conv_id", (F.col("place") - F.col("h") + F.col("opening")).alias("place"), "a", "b", "size")
    openings = turns.where(F.col("place") <= MOST_BORROWED).where(F.col("conv_id") % FAMILY == 0) \
        .withColumnRenamed("conv_id", "family")
    lent = plan.where("opening > 0").select("conv_id", "family", "opening").join(openings, "family") \
        .where("place <= opening").select("conv_id", "place", "a", "b", "size")
    zero = F.lit(0).cast("long")
    starts = plan.select("conv_id", zero.alias("place"), zero.alias("a"), zero.alias("b"), zero.alias("size"))
    return kept.unionAll(lent).unionAll(starts)


def _ending_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One SHA-256 for each run of rows with equal (place, a, b); the ids stream through, however many there are."""

    def finished(key: tuple, digest) -> pa.RecordBatch:
        return pa.record_batch({**{name: pa.array([x], pa.int64()) for name, x in zip(("place", "a", "b"), key)},
                                "ends_sha256": pa.array([digest.hexdigest()])})

    current, digest = None, None
    for batch in batches:
        rows = zip(*(batch.column(c).to_pylist() for c in ("place", "a", "b", "ending")))
        for key, own in groupby(rows, key=lambda r: r[:3]):
            listed = ",".join(str(r[3]) for r in own).encode()
            if key == current:
                digest.update(b"," + listed)
                continue
            if digest:
                yield finished(current, digest)
            current, digest = key, hashlib.sha256(listed)
    if digest:
        yield finished(current, digest)


def _endings(steps: DataFrame) -> DataFrame:
    """(place, a, b, ends_sha256): the conversations that end at each node, hashed in order."""
    last = steps.groupBy("conv_id").agg(F.max(F.struct("place", "a", "b")).alias("last"))
    return last.select("last.*", F.col("conv_id").alias("ending")).repartition("place", "a", "b") \
        .sortWithinPartitions("place", "a", "b", "ending") \
        .mapInArrow(_ending_batches, "place long, a long, b long, ends_sha256 string")


def build_trie(rebuilt: DataFrame, list_rows: int = LIST_ROWS) -> DataFrame:
    """Every node of the trie over conversations given as (conv_id, place, a, b, size).

    Each conversation needs a row with place 0 and gapless places after it.
    Returns conv_id (smallest member), depth, parent_conv_id, n_convs,
    n_children, n_leaves, saved_tokens, ends_sha256, and tour_start, the number of
    arcs before the node's own: ordering by it visits the trie depth first.
    """
    salted = lambda seed, *parts: F.when(F.col("place") > 0, F.xxhash64(F.lit(seed), "place", *parts)).otherwise(F.lit(0))
    steps = stored(running(rebuilt.withColumns({"own_a": salted(1, "a", "b"), "own_b": salted(2, "b", "a")}).drop("a", "b"),
                           ["conv_id"], ["place"], {"a": (XOR, F.col("own_a")), "b": (XOR, F.col("own_b"))}), "steps")
    counted = steps.groupBy("place", "a", "b").agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.max("size").alias("size"),
        F.min(F.col("a").bitwiseXOR(F.col("own_a"))).alias("up_a"), F.min(F.col("b").bitwiseXOR(F.col("own_b"))).alias("up_b"))
    # Numbered by conversation, most arcs of the tour lead to a near number.
    nodes = stored(counted.repartitionByRange("conv_id", "place").sortWithinPartitions("conv_id", "place")
                   .withColumn("node", F.monotonically_increasing_id()), "nodes")

    children = stored(running(nodes.where("place > 0").select((F.col("place") - 1).alias("place"), F.col("up_a").alias("a"),
                                                             F.col("up_b").alias("b"), "conv_id", "node"),
                              ["place", "a", "b"], ["conv_id"], {"sibling": (ADD, F.lit(1))}), "children")
    families = children.groupBy("place", "a", "b").agg(F.max("sibling").alias("n_children"),
                                                       F.min_by("node", "sibling").alias("first_child"))
    parents = stored(nodes.join(families, ["place", "a", "b"], "left").fillna(0, ["n_children"]), "parents")
    born = stored(join_in_parts(children.withColumnRenamed("conv_id", "child_conv_id").withColumnRenamed("node", "child"),
                                parents.where("n_children > 0").select("place", "a", "b", "conv_id", "node", "n_children"),
                                ["place", "a", "b"], "sibling", "n_children")
                  .select("child", "sibling", F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id")), "born")

    saved = (F.col("n_convs") - 1) * F.col("size")
    enter, leave = lambda c: F.col(c) * 2, lambda c: F.col(c) * 2 + 1
    zero, one = F.lit(0).cast("long"), F.lit(1).cast("long")
    into = parents.select(enter("node").alias("id"), F.coalesce(enter("first_child"), leave("node")).alias("next"), one.alias("arcs"),
                          F.when(F.col("n_children") == 0, one).otherwise(zero).alias("leaves"), saved.alias("saved"))
    following = born.select("parent", (F.col("sibling") - 1).alias("sibling"), F.col("child").alias("younger"))
    out = born.join(following, ["parent", "sibling"], "left") \
        .select(leave("child").alias("id"), F.coalesce(enter("younger"), leave("parent")).alias("next"))
    root = nodes.where("place = 0").select(leave("node").alias("id"), F.lit(-1).cast("long").alias("next"))
    tour = into.unionAll(out.unionAll(root).select("*", one.alias("arcs"), zero.alias("leaves"), zero.alias("saved")))
    sums = rank_list(tour, ["arcs", "leaves", "saved"], list_rows)
    # Sums never fall along the tour: the least is at the arc in, the greatest at the arc out.
    span = lambda c: F.max(f"before_{c}") - F.min(f"before_{c}")
    subtrees = sums.groupBy(F.shiftright("id", 1).alias("node")).agg(
        F.min("before_arcs").alias("tour_start"), span("leaves").alias("n_leaves"), span("saved").alias("saved_tokens"))

    return parents.join(subtrees, "node").join(born.select(F.col("child").alias("node"), "parent_conv_id"), "node", "left") \
        .join(_endings(steps), ["place", "a", "b"], "left") \
        .select("conv_id", F.col("place").alias("depth"), "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
                F.coalesce("ends_sha256", F.sha2(F.lit(b""), 256)).alias("ends_sha256"), "tour_start")


def conversation_prefixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every shared beginning of the rebuilt conversations with its members, leaves and savings."""
    turns = ordered_turns(spark.read.parquet(f"{data_dir}/conversations.parquet"))
    return build_trie(rebuild_conversations(turns))
