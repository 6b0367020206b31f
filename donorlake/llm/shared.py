"""Small tools that several corpus operators use."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from donorlake.session import work_dir
from donorlake.sources.tables import delete_own_path

_WRITTEN: set[str] = set()  # folders that this run wrote


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a table into the shared work folder and read it back.

    This cuts the lineage: later stages reread files that every executor can
    reach, so a lost executor costs no recomputation of what came before.
    """
    spark = df.sparkSession
    folder = f"{name}-{uuid.uuid4().hex}"
    path = f"{work_dir(spark)}/corpus/{folder}"
    df.write.parquet(path)
    _WRITTEN.add(folder)
    return spark.read.schema(df.schema).parquet(path)


def held_out(doc_id: Column) -> Column:
    """True for the fifth of the documents whose labels no model may learn."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def discard(df: DataFrame) -> None:
    """Delete a table that ``stored`` wrote in this run and that nothing reads any more."""
    for path in {name.rsplit("/", 1)[0] for name in df.inputFiles()}:
        if path.rsplit("/", 1)[-1] in _WRITTEN:
            _WRITTEN.remove(path.rsplit("/", 1)[-1])
            delete_own_path(df.sparkSession, path)


def listed_spans(spans: Column, kinds: list[str]) -> Column:
    """An array of spans (start, kind, stop) as text: kind:start:stop, joined by commas."""
    name = lambda s: F.element_at(F.array(*map(F.lit, kinds)), s["kind"] + 1)
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", name(s), s["start"], s["stop"])), ",")


def components(edges: DataFrame) -> DataFrame:
    """Connected components of the graph with edges (a, b).

    Returns (node, component) for each node of an edge, the component being
    its smallest node.  Alternates large-star and small-star steps (Kiveris et
    al. 2014): each node links its neighbours to the smallest of them, until
    nothing changes.  Neighbour lists are never gathered, only their minimum.
    """
    links = stored(edges.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
                   .distinct(), "links")
    state = None
    while True:
        both = links.unionAll(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")) \
            .where("u <> v").distinct()
        low = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(low, "u").select(F.col("v").alias("u"), F.col("m").alias("v")) \
            .unionAll(low.select("u", F.col("m").alias("v"))).where("u <> v").distinct()
        links = stored(small, "links")
        now = tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first())
        if now == state:
            break
        state = now
    roots = links.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return links.select(F.col("u").alias("node"), F.col("v").alias("component")).unionAll(roots)


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int) -> DataFrame:
    """Texts with their label (text, label), at most ``rows`` of them, to fit a model on.

    Held-out documents never enter.  The lowest hashes of doc_id are taken, so
    the choice is even and repeatable; an id labelled twice counts once, as 1
    if either label is.  Only ids and labels are ordered and broadcast, which
    ``rows`` bounds.
    """
    chosen = labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id"))) \
        .groupBy(F.col("doc_id").alias("labelled_id")).agg(F.max(F.col(label).cast("int")).alias("label")) \
        .orderBy(F.xxhash64("labelled_id"), "labelled_id").limit(rows)
    return docs.join(F.broadcast(chosen), docs.doc_id == chosen.labelled_id) \
        .select("doc_id", F.col("text").cast("string").alias("text"), "label")
