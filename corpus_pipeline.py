"""From raw documents to balanced shards of clean, mixed training text.

Each stage takes (spark, docs, data_dir) and returns the documents it keeps,
with their own columns; the last adds where each one goes.  ``run`` stores
every stage's result as Parquet in the shared work folder and reads it again.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from donorlake.llm import decontamination, mixing, near_duplicates, sharding, toxicity
from donorlake.llm.shared import stored

# Documents that share so many percent of their shingles teach a model the same text twice.
NEAR_PERCENT = 80


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that score below the toxicity threshold; null and empty texts stay."""
    model = toxicity.fit_toxicity(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    name = "score" + "_" * max(map(len, docs.columns))
    return toxicity.score_toxicity(docs, model, docs.columns, name) \
        .where(F.col(name) < toxicity.TOXIC_FROM).drop(name)


def _keyed(docs: DataFrame) -> tuple[DataFrame, str]:
    """The documents with a key from id and text, so that rows without an id and repeated ids have one too."""
    key = "key" + "_" * max(map(len, docs.columns))
    return docs.withColumn(key, F.xxhash64("doc_id", "text")), key


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near copies, and one row of each repeated row."""
    keyed, key = _keyed(docs)
    groups = near_duplicates.near_duplicates(keyed.select(F.col(key).alias("doc_id"), "text"), NEAR_PERCENT)
    return keyed.join(groups.where("not kept").select(F.col("doc_id").alias(key)).distinct(), key, "left_anti") \
        .dropDuplicates([key]).select(_all(docs))


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without a copy of a benchmark item."""
    keyed, key = _keyed(docs)
    leaks = decontamination.contaminated(keyed.select(F.col(key).alias("doc_id"), "text"), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    return keyed.join(leaks.select(F.col("doc_id").alias(key)).distinct(), key, "left_anti").select(_all(docs))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Every document as often as the mix takes it, which may be never."""
    sizes = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "source", mixing.word_count("text").alias("size"))
    copies, _ = mixing.mix(sizes)
    return docs.alias("d").join(copies.where("copies > 0").alias("c"), F.col("d.doc_id").eqNullSafe(F.col("c.doc_id"))
                                & F.col("d.source").eqNullSafe(F.col("c.source"))) \
        .select("d.*", F.explode(F.sequence(F.lit(1), F.col("c.copies"))).alias("c.copy")).select(_all(docs))


def shard(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents with their shard and slot."""
    return sharding.shard_documents(docs)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("mixing", mix_sources),
    ("sharding", shard),
]


def _all(docs: DataFrame) -> list:
    return [F.col(f"`{c}`") for c in docs.columns]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name)
    return docs
