"""Near-duplicate documents by bottom-k sketches of their word shingles.

One hash function turns every five-word shingle into a number, and the
smallest ``SKETCH`` numbers of a document are its sketch.

1. Documents with equal shingle sets are one class, and classes are compared.
2. Inverted lists of the retained values join classes.  Classes over the
   threshold share a known part of their retained values, so each enters the
   lists of its rarest values only, as many as it takes to meet every partner.
   A member also states how many rarer values it has; two members with too many
   of them cannot reach the overlap.  Common phrases thus join nothing.
3. Each list first links its members to the one with the fewest rarer values,
   in a group of edited copies the one nearest to their origin.  The sketch of
   the union estimates the resemblance, the full shingle sets settle it exactly.
4. Classes that still share a list with another component repeat step 2 on
   their full sets.  There the needed overlap is known exactly, and copies with
   too many edits of their own enter no list that others are in.  So no link is
   lost, and large groups of copies are never expanded into pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from donorlake.llm.shared import components, discard, stored
from donorlake.llm.words import mix, shingles, split_words

SHINGLE_WORDS = 5
MIN_PERCENT = 85
SKETCH = 128
# Overlaps and estimates from sketches may miss the true figure by this many
# standard errors, about twice in a thousand million pairs.
ERRORS = 6


def _sets(column: pa.Array) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text, in row order."""
    for words in split_words(column):
        hashes, bounds = shingles(words, SHINGLE_WORDS)
        rows = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
        order = np.lexsort((hashes, rows))
        hashes, rows = hashes[order], rows[order]
        fresh = np.ones(len(hashes), dtype=bool)
        fresh[1:] = (hashes[1:] != hashes[:-1]) | (rows[1:] != rows[:-1])
        hashes, rows = hashes[fresh], rows[fresh]
        yield from np.split(hashes, np.searchsorted(rows, np.arange(1, len(bounds) - 1)))


def _long_lists(parts: list[np.ndarray]) -> pa.ListArray:
    offsets = np.concatenate([[0], np.cumsum([len(x) for x in parts])]).astype(np.int32)
    flat = np.concatenate(parts) if parts else np.zeros(0, np.uint64)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat.view(np.int64)))


def _sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, first, second, sketches = [], [], [], []
        for own in _sets(batch.column("text")):
            sizes.append(len(own))
            first.append(int(own.sum(dtype=np.uint64).view(np.int64)))
            second.append(int(np.bitwise_xor.reduce(mix(own)).view(np.int64)) if len(own) else 0)
            sketches.append(own[:SKETCH].copy())
        yield pa.record_batch({"doc_id": batch.column("doc_id"), "n_shingles": pa.array(sizes, pa.int64()),
                               "d1": pa.array(first, pa.int64()), "d2": pa.array(second, pa.int64()),
                               "sketch": _long_lists(sketches)})


def _set_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, 500):
            part = batch.slice(at, 500)
            grams = list(_sets(part.column("text")))
            yield pa.record_batch({"d1": pa.array([int(g.sum(dtype=np.uint64).view(np.int64)) for g in grams], pa.int64()),
                                   "d2": pa.array([int(np.bitwise_xor.reduce(mix(g)).view(np.int64)) if len(g) else 0 for g in grams], pa.int64()),
                                   "n": pa.array([len(g) for g in grams], pa.int64()), "grams": _long_lists(grams)})


def sketch_documents(docs: DataFrame) -> DataFrame:
    """Size, digest and bottom-k sketch of each document's shingle set."""
    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text")) \
        .mapInArrow(_sketch_batches, "doc_id bigint, n_shingles bigint, d1 bigint, d2 bigint, sketch array<bigint>")


def overlap_needed(size: Column, percent: int) -> Column:
    """Retained values that a document shares with any other over the threshold."""
    share = percent / 100
    error = F.sqrt(SKETCH * share * (1 - share) * F.greatest(1 - SKETCH * share / size, F.lit(0.0)))
    return F.greatest(F.least(F.ceil(size * percent / 100), F.floor(SKETCH * share - ERRORS * error)),
                      F.lit(1)).cast("int")


def _needed(x: str, y: str, percent: int) -> Column:
    """Retained values that this pair shares if it is at the threshold.

    Sets of m and n shingles then have (m + n) * t / (1 + t) in common.
    """
    m, n = F.col(f"{x}.n"), F.col(f"{y}.n")
    larger = F.greatest(m, n)
    part = (m + n) * (percent / (100 + percent)) / larger
    error = F.sqrt(part * F.greatest(1 - part, F.lit(0.0)) * SKETCH * F.greatest(1 - SKETCH / larger, F.lit(0.0)))
    return F.least(larger, F.lit(SKETCH)) * part - ERRORS * error - 1e-6


def _can_meet(x: str, y: str, percent: int) -> Column:
    """Whether two members of a list can reach the threshold, by sizes and rarer values."""
    m, n = F.col(f"{x}.n"), F.col(f"{y}.n")
    left = F.least(F.least(m, F.lit(SKETCH)) - F.col(f"{x}.rarer"), F.least(n, F.lit(SKETCH)) - F.col(f"{y}.rarer"))
    return (F.least(m, n) * 100 >= F.greatest(m, n) * percent) & (left >= _needed(x, y, percent))


def _resembles(x: str, y: str, percent: int) -> Column:
    """Whether the resemblance estimated from the union's sketch can reach the threshold."""
    share = percent / 100
    m, n = F.col(f"{x}.n"), F.col(f"{y}.n")
    union = F.slice(F.sort_array(F.array_union(f"{x}.sketch", f"{y}.sketch")), 1, SKETCH)
    shared = F.size(F.array_intersect(F.array_intersect(f"{x}.sketch", f"{y}.sketch"), union))
    unseen = F.greatest(1 - SKETCH * (1 + share) / (m + n), F.lit(0.0))
    slack = F.sqrt(unseen * (share * (1 - share) / SKETCH)) * ERRORS
    return shared >= F.size(union) * (share - slack) - 1e-6


def _likely(pairs: DataFrame, classes: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) that the sketches of their unions let pass."""
    return pairs.join(classes.alias("x"), F.col("a") == F.col("x.node")) \
        .join(classes.alias("y"), (F.col("b") == F.col("y.node")) & _resembles("x", "y", percent)).select("a", "b")


def _full_sets(docs: DataFrame, classes: DataFrame, nodes: DataFrame) -> DataFrame:
    """(node, n, grams): the whole shingle sets of the given classes, from the text of their first document."""
    chosen = classes.select("node", "least", "d1", "d2").join(nodes, "node")
    texts = docs.select(F.col("doc_id").cast("bigint").alias("least"), F.col("text").cast("string").alias("text"))
    found = texts.join(chosen.select("least").distinct(), "least", "left_semi").select("text") \
        .mapInArrow(_set_batches, "d1 bigint, d2 bigint, n bigint, grams array<bigint>")
    # A repeated id may bring texts of other classes along, and equal rows the same one again.
    return stored(found.join(chosen, ["d1", "d2"]).dropDuplicates(["node"]).select("node", "n", "grams"), "sets")


def _verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) whose full shingle sets meet the threshold.

    The sets' hashes cut to 16 bits bound the overlap from above at a quarter
    of the bytes; only pairs that pass are compared in full.
    """
    short = F.array_distinct(F.transform("grams", lambda g: F.shiftright(g, 48).cast("smallint")))

    def alike(pairs: DataFrame, values: Column) -> DataFrame:
        most = F.size(F.array_intersect("x", "y")) + F.least(F.col("m") - F.size("x"), F.col("n") - F.size("y"))
        side = lambda key, size, name: sets.select(F.col("node").alias(key), F.col("n").alias(size), values.alias(name))
        return pairs.join(side("a", "m", "x"), "a").join(side("b", "n", "y"), "b").withColumn("shared", most) \
            .where(F.col("shared") * 100 >= percent * (F.col("m") + F.col("n") - F.col("shared"))).select("a", "b")

    likely = stored(alike(pairs, short), "pairs")
    links = stored(alike(likely, F.col("grams")), "links")
    discard(likely)
    return links


def _rarest(values: DataFrame, room: Column) -> DataFrame:
    """Inverted lists (value, node, n, rarer) of each class's rarest values.

    ``values`` has node, n, held (how many values the class has) and value.
    Values that only one class has come first, though their lists hold nobody
    else; ``room`` says how many places there are.
    """
    often = values.groupBy("value").agg(F.count("*").alias("often")).where("often > 1")
    met = values.join(often, "value").groupBy("node", "n", "held") \
        .agg(F.sort_array(F.collect_list(F.struct("often", "value"))).alias("met")) \
        .withColumn("alone", F.col("held") - F.size("met")).withColumn("room", (room - F.col("alone")).cast("int")).where("room > 0")
    return stored(met.select("node", "n", "alone", F.posexplode(F.expr("slice(met, 1, room)")).alias("at", "m"))
                  .select("node", "n", (F.col("alone") + F.col("at")).alias("rarer"), F.col("m.value").alias("value")), "lists")


def _star_pairs(lists: DataFrame, percent: int) -> DataFrame:
    """Each list's members with the one that has the fewest rarer values."""
    lead = lists.groupBy("value").agg(F.min(F.struct("rarer", "node", "n")).alias("x")).select("value", "x.*")
    return lists.alias("y").join(lead.alias("x"), "value").where((F.col("x.node") != F.col("y.node")) & _can_meet("x", "y", percent)) \
        .select(F.col("x.node").alias("a"), F.col("y.node").alias("b")).distinct()


def _open_classes(lists: DataFrame, parts: DataFrame) -> DataFrame:
    """(node, part): classes that share a list with another component."""
    own = lists.join(parts, "node", "left").select("value", "node", F.coalesce("part", "node").alias("part"))
    split = own.groupBy("value").agg(F.min("part").alias("low"), F.max("part").alias("high")).where("low < high")
    return stored(own.join(split.select("value"), "value", "left_semi").select("node", "part").distinct(), "open")


def _remaining_pairs(sets: DataFrame, parts: DataFrame, percent: int) -> DataFrame:
    """Pairs of different components that can reach the threshold by their full sets.

    Sets of m <= n shingles over it have (m + n) * t / (1 + t) in common, which is
    at least 2m * t / (1 + t) and n * t.  So they share one of the rarest values
    that leave the smaller set less than the first and the larger less than the second.
    """
    n = F.col("n")
    values = sets.select("node", "n", n.alias("held"), F.explode("grams").alias("value"))
    lists = _rarest(values, n - F.ceil(n * percent / 100) + 1).join(parts, "node")
    left = F.least(F.col("x.n") - F.col("x.rarer"), F.col("y.n") - F.col("y.rarer")) * (100 + percent)
    smaller = lists.where((n - F.col("rarer")) * (100 + percent) >= n * 2 * percent)
    pairs = smaller.alias("x").join(lists.alias("y"), (F.col("x.value") == F.col("y.value")) & (F.col("x.part") != F.col("y.part"))
                                    & (F.struct("x.n", "x.node") < F.struct("y.n", "y.node"))
                                    & (F.col("x.n") * 100 >= F.col("y.n") * percent) & (left >= (F.col("x.n") + F.col("y.n")) * percent))
    return pairs.select(F.col("x.node").alias("a"), F.col("y.node").alias("b")).distinct()


def near_duplicates(docs: DataFrame, percent: int = MIN_PERCENT) -> DataFrame:
    """Components of documents linked by a shingle resemblance of ``percent`` or more.

    ``docs`` needs doc_id and text; other columns are ignored.  Returns doc_id,
    n_shingles, component_id (smallest id reachable) and kept (true for that
    smallest id).  Empty and null texts have no shingles and stay alone; a
    text under five words is one shingle.  Every row is a document of its own,
    also if its id repeats.  A row without doc_id links nothing: if documents
    with an id have the same shingles, it takes their component and is not kept;
    else it has no component and is kept.
    """
    found = stored(sketch_documents(docs), "sketches")
    classes = stored(found.where("n_shingles > 0 and doc_id is not null").groupBy("d1", "d2", F.col("n_shingles").alias("n"))
                     .agg(F.min("doc_id").alias("least"), F.first("sketch").alias("sketch"))
                     .withColumn("node", F.monotonically_increasing_id()), "classes")
    rows = stored(found.drop("sketch"), "rows")
    discard(found)

    held = F.least("n", F.lit(SKETCH))
    lists = _rarest(classes.select("node", "n", held.alias("held"), F.explode("sketch").alias("value")),
                    held - overlap_needed(F.col("n"), percent) + 1)
    pairs = stored(_likely(_star_pairs(lists, percent), classes, percent), "stars")
    sets = _full_sets(docs, classes, pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct())
    links = _verified(pairs, sets, percent)
    discard(sets)
    parts = components(links).withColumnRenamed("component", "part")

    still = _open_classes(lists, parts)
    discard(lists)
    sets = _full_sets(docs, classes, still.select("node"))
    more = _verified(_likely(_remaining_pairs(sets, still, percent), classes, percent), sets, percent)
    discard(sets)
    parts = stored(components(links.unionAll(more)), "parts")

    members = classes.select("node", "least", "d1", "d2", F.col("n").alias("n_shingles")).join(parts, "node", "left") \
        .withColumn("component", F.coalesce("component", "node"))
    least = members.groupBy("component").agg(F.min("least").alias("component_id"))
    linked = members.join(least, "component").select("d1", "d2", "n_shingles", "component_id")
    return rows.join(linked, ["d1", "d2", "n_shingles"], "left") \
        .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")) \
        .withColumn("kept", F.col("component_id").isNull() | F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(False)))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its component of near copies."""
    return near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text"))
