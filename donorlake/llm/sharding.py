"""Shards of near-equal bytes by histogram sort.

Documents are ordered by a hash of their text, then a hash of their id, so
equal texts lie together.  To find the borders between shards, each round
counts the exact bytes in the key ranges that still hold a border, splits these
ranges and looks closer, until every border is within tolerance (Kale and
Solomonik 2010).  Only then do the documents move, once.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from donorlake.llm.shared import stored

SHARDS = 24
ROW_BYTES = 8
# Error of a border as a part of a shard; a group of equal texts is cut only if it would cause the second.
TOLERANCE, GROUP_TOLERANCE = 0.002, 0.01
_DIGIT = 10  # bits by which each round narrows a range; both halves of the key have 60
PART_BYTES = 1 << 26  # parts of about this size are numbered side by side


def document_keys(docs: DataFrame) -> DataFrame:
    """Adds size, text_crc32 and the key (k1, k2) to rows with doc_id and text; a null text is empty."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return docs.withColumns({
        "size": (F.octet_length(text) + ROW_BYTES).cast("long"), "text_crc32": F.crc32(text.cast("binary")),
        "k1": F.shiftrightunsigned(F.xxhash64(text), 4),
        "k2": F.shiftrightunsigned(F.xxhash64(F.lit(1), F.col("doc_id")), 4)})


def _prefix(depth: int) -> Column:
    """The first ``depth`` digits of the key; beyond k1, the digits of k2 within one k1."""
    return F.shiftright("k1" if depth <= 6 else "k2", 60 - _DIGIT * ((depth - 1) % 6 + 1))


def find_borders(keys: DataFrame, shards: int) -> tuple[list[tuple[int, int]], int]:
    """Lowest key of each shard but the first, from the exact bytes below each candidate; and all bytes."""
    total = keys.agg(F.sum("size")).first()[0] or 0
    share = total / shards
    borders: dict[int, tuple[int, int]] = {}
    # Of each open border: the range it lies in, as (k1, k2) so far, and the bytes below that range.
    ranges = {i: (0, 0, 0) for i in range(1, shards)} if total else {}
    for depth in range(1, 13):
        if not ranges:
            break
        found = sorted({(a, b) for a, b, _ in ranges.values()})
        if depth == 1:
            inside = F.lit(0)
        else:
            same = [(F.shiftright("k1", 60 - _DIGIT * (depth - 1)) == a) if depth <= 7 else
                    (F.col("k1") == a) & (F.shiftright("k2", 60 - _DIGIT * (depth - 7)) == b) for a, b in found]
            inside = reduce(lambda c, x: c.when(x[1], x[0]), enumerate(same[1:], 1), F.when(same[0], 0))
        rows = keys.withColumn("inside", inside).where("inside is not null") \
            .groupBy("inside", _prefix(depth).alias("digit")).agg(F.sum("size").alias("size")).collect()
        counted: dict[tuple[int, int], list] = {key: [] for key in found}
        for r in sorted(rows, key=lambda r: r.digit):
            counted[found[r.inside]].append((r.digit, r.size))
        still = {}
        for i, (a, b, below) in ranges.items():
            due = share * i
            for digit, size in counted[a, b]:
                if below + size > due:
                    break
                below += size
            low, high = due - below, below + size - due
            allowed = share * (GROUP_TOLERANCE if depth >= 6 else TOLERANCE)
            unit = 1 << (60 - _DIGIT * ((depth - 1) % 6 + 1))
            if min(low, high) <= allowed or depth == 12:
                at = digit + (high < low)
                borders[i] = (at * unit, 0) if depth <= 6 else (a, at * unit)
            else:
                still[i] = (digit, 0, below) if depth <= 6 else (a, digit, below)
        ranges = still
    return [borders[i] for i in sorted(borders)], total


def place(keyed: DataFrame, borders: list[tuple[int, int]], total: int) -> DataFrame:
    """Adds shard and a slot that numbers each shard's rows from 0 without gaps.

    A shard is numbered in parts side by side, each starting where the parts
    before it end, so that no task holds a whole shard; ``total`` are all bytes.
    """
    above = [(F.col("k1") > a) | ((F.col("k1") == a) & (F.col("k2") >= b)) for a, b in borders]
    shard = reduce(lambda x, y: x + y, [x.cast("int") for x in above], F.lit(0))
    parts = 1 + total // ((len(borders) + 1) * PART_BYTES)
    dealt = keyed.withColumns({"shard": shard, "part": F.pmod(F.xxhash64("k2", "k1"), F.lit(parts))})
    starts = dealt.groupBy("shard", "part").agg(F.count("*").alias("rows"))
    starts = starts.select("shard", "part", (F.sum("rows").over(
        Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, 0)) - F.col("rows")).alias("start"))
    own = Window.partitionBy("shard", "part").orderBy("k1", "k2")
    # One row of starts for each PART_BYTES: 40 MB of them for 100 TB.
    return dealt.withColumn("slot", F.row_number().over(own)).join(F.broadcast(starts), ["shard", "part"]) \
        .withColumn("slot", (F.col("slot") - 1 + F.col("start")).cast("long")).drop("part", "start")


def shard_documents(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """All columns of ``docs`` with shard and slot; a column of either name is replaced.

    Sizes count the text's UTF-8 bytes plus ``ROW_BYTES``.  Null and empty
    texts are equal texts.  Equal texts share a shard, unless so many bytes of
    one text lie across a border that the shards could not be of near-equal size.
    Repeated rows are placed one by one.  Without rows the result is empty.
    """
    whole = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c not in ("shard", "slot")]).alias("row")
    keyed = document_keys(docs.select("doc_id", "text", whole)).select("row", "size", "k1", "k2")
    borders, total = find_borders(stored(keyed.select("size", "k1", "k2"), "keys"), shards)
    return place(keyed, borders, total).select("row.*", "shard", "slot")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and slot of every document, balanced by bytes."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    keys = stored(document_keys(docs).drop("text"), "keys")
    return place(keys, *find_borders(keys, SHARDS)).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), F.col("shard").cast("int").alias("shard"), "slot",
        F.lit(None).cast("int").alias("grown_shard"))
