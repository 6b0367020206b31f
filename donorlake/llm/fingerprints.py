"""Document fingerprints: bottom-k sketches of word shingles, in DataFrame functions only.

A fingerprint holds the ``KEPT`` smallest hashes of a text's distinct five-word
shingles.  The fingerprints of parts merge into that of the whole, and two of
them estimate resemblance, containment and the number of distinct shingles
without the texts.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from donorlake.llm.shared import stored

SHINGLE_WORDS = 5
KEPT = 128
# Documents put in order together; beyond the second figure, blocks grow instead of their number.
BLOCK_ROWS, MOST_BLOCKS = 2_000, 100_000
# A block is cut again if it holds this many times its share.
UNEVEN = 4
_HASHES = 2.0 ** 32


def sketch(text: Column) -> Column:
    """The smallest shingle hashes of a text, ascending.

    Words are parted by blanks.  A text of fewer words is one shingle; a null
    text or one without words has an empty sketch.
    """
    words = F.transform(F.array_remove(F.split(F.coalesce(text, F.lit("")), r"[ \t-\r]+"), ""),
                        lambda w: F.xxhash64(w))
    return F.transform(F.array(words), lambda w: F.slice(F.sort_array(F.array_distinct(
        F.when(F.size(w) == 0, F.array().cast("array<int>"))
        .when(F.size(w) < SHINGLE_WORDS, F.array(F.hash(w)))
        .otherwise(F.transform(F.sequence(F.lit(0), F.size(w) - SHINGLE_WORDS),
                               lambda i: F.hash(*[F.get(w, i + k) for k in range(SHINGLE_WORDS)]))))), 1, KEPT))[0]


def merged(a: Column, b: Column) -> Column:
    """Sketch of two parts together."""
    return F.slice(F.sort_array(F.array_union(a, b)), 1, KEPT)


def merge_by(parts: DataFrame, key: str, column: str) -> DataFrame:
    """Sketch of all rows of each ``key``: its smallest distinct hashes."""
    hashes = parts.select(key, F.explode(column).alias("hash")).distinct()
    ranked = hashes.withColumn("rank", F.row_number().over(Window.partitionBy(key).orderBy("hash")))
    return ranked.where(F.col("rank") <= KEPT).groupBy(key).agg(F.sort_array(F.collect_list("hash")).alias(column))


def resemblance(a: Column, b: Column) -> Column:
    """Estimated shared part of both texts' shingles: 1 for two empty texts, 0 if only one is."""
    both = merged(a, b)
    return F.when(F.size(both) == 0, F.lit(1.0)).otherwise(
        F.size(F.array_intersect(F.array_intersect(a, b), both)) / F.size(both))


def distinct_shingles(a: Column) -> Column:
    """Estimated number of distinct shingles; exact while the sketch is not full."""
    filled = (F.element_at(a, -1).cast("double") + _HASHES / 2 + 1) / _HASHES
    return F.when(F.size(a) < KEPT, F.size(a).cast("double")).otherwise((KEPT - 1) / filled)


def containment(a: Column, b: Column) -> Column:
    """Estimated part of the first text's shingles that the second has too."""
    shared = resemblance(a, b) * distinct_shingles(merged(a, b))
    return F.when(F.size(a) == 0, F.lit(1.0)).otherwise(F.least(shared / distinct_shingles(a), F.lit(1.0)))


def as_text(a: Column) -> Column:
    """A sketch as text, 8 hexadecimal digits for each hash, counted from the lowest possible."""
    return F.array_join(F.transform(a, lambda h: F.lpad(F.hex(h - F.lit(-1 << 31).cast("long")), 8, "0")), "")


def _id_blocks(ids: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """A function that adds ``block``, the number of an id's range, to rows with doc_id; ranges keep the order of ids."""
    # Halved, the distance between any two ids fits a long.
    low, high, count = ids.agg(F.min(F.shiftright("doc_id", 1)), F.max(F.shiftright("doc_id", 1)), F.count("*")).first()
    blocks = min(MOST_BLOCKS, -(-count // BLOCK_ROWS) or 1)
    most = UNEVEN * max(BLOCK_ROWS, count // MOST_BLOCKS)
    width = ((high or 0) - (low or 0)) // blocks + 1
    # Each step cuts (from, width) ranges that hold too many rows; block numbers are where ranges start.
    steps = []

    def cut(rows: DataFrame) -> DataFrame:
        at = F.shiftright("doc_id", 1)
        rows = rows.withColumn("block", at - (at - F.lit(low or 0)) % F.lit(width))
        for dense, finer in steps:
            # Few ranges hold over ``most`` rows.
            rows = rows.join(F.broadcast(dense), "block", "left").withColumn("block", F.when(
                F.col("dense"), at - (at - F.col("block")) % F.lit(finer)).otherwise(F.col("block"))).drop("dense")
        return rows

    finer = width
    while finer > 1:
        dense = stored(cut(ids).groupBy("block").count().where(F.col("count") > most).select("block", F.lit(True).alias("dense")), "dense")
        if dense.isEmpty():
            break
        finer = -(-finer // 1000)
        steps.append((dense, finer))
    return cut


def with_next(docs: DataFrame, columns: list[str]) -> DataFrame:
    """Adds next, the ``columns`` of the row with the next doc_id; the first row follows the last.

    Rows are dealt into blocks by even ranges of doc_id and move once; ranges
    in which ids lie dense are cut again, so far-off ids do no harm.  The first rows of each block also go to the block before, where they end the
    order.  Rows that share an id follow each other by a hash of their columns; those without one have no next.
    """
    ids = docs.where("doc_id is not null")
    cut = _id_blocks(ids.select("doc_id"))
    ids = cut(ids)
    firsts = cut(docs.select("doc_id").where("doc_id is not null")).groupBy(F.col("block").alias("own")).agg(F.min("doc_id").alias("first_id"))
    around = Window.orderBy("own")
    firsts = firsts.select("first_id", F.coalesce(F.lag("own").over(around), F.max("own").over(Window.partitionBy())).alias("block"),
                           F.lag("own").over(around).isNull().alias("around"))
    dealt = ids.withColumns({"around": F.lit(False), "guest": F.lit(False)})
    # At most MOST_BLOCKS rows of firsts exist.
    guests = ids.drop("block").join(F.broadcast(firsts), F.col("doc_id") == F.col("first_id")).drop("first_id").withColumn("guest", F.lit(True))
    order = Window.partitionBy("block").orderBy("around", "doc_id", "guest", F.xxhash64(*columns))
    ordered = dealt.unionByName(guests).withColumn("next", F.lead(F.struct(*columns)).over(order)) \
        .where("not guest").drop("block", "around", "guest")
    return ordered.unionByName(docs.where("doc_id is null").withColumn("next", F.lit(None).cast(ordered.schema["next"].dataType)))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint of every document and of its edited text.

    In the edited text, the next document's beginning stands in for the second
    half.  A row without doc_id is followed by an empty text.
    """
    docs = spark.read.parquet(f"{data_dir}/documents.parquet") \
        .select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    sketched = docs.withColumn("own", sketch(F.col("text")))
    half = F.floor(F.length("text") / 2).cast("int")
    start = F.substring(F.coalesce("next.text", F.lit("")), F.lit(1), half)
    done = with_next(sketched, ["text", "own"]).select(
        "doc_id", "text", "own", F.coalesce("next.own", F.array().cast("array<int>")).alias("following"),
        F.concat(F.substring("text", F.lit(1), F.length("text") - half), start).alias("edited")) \
        .select("doc_id", F.length("text").cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"),
                "own", sketch(F.col("edited")).alias("changed"), "following")
    return done.select("doc_id", "n_chars", "edited_sha256", as_text(F.col("own")).alias("fingerprint"),
                       as_text(F.col("changed")).alias("edited_fingerprint"),
                       resemblance(F.col("own"), F.col("changed")).alias("near_edited"),
                       resemblance(F.col("own"), F.col("following")).alias("near_next"))
