"""Repeated forms collapse without moving the others."""

from __future__ import annotations

from pyspark.sql import functions as F

from donorlake.operators import clean


def test_forms_that_occur_once_are_not_shuffled(spark):
    rows = spark.range(0, 400, 1, 4).select(F.when(F.col("id") % 100 < 90, F.col("id")).when(F.col("id") % 100 < 99, F.col("id") % 100)
                                            .alias("candidate_id"), F.lit("x").alias("answer"), F.spark_partition_id().alias("home"))
    found = clean.single_forms(rows).withColumn("now", F.spark_partition_id()).collect()
    ids = [r.candidate_id for r in found]
    assert len(ids) == len(set(ids)) == 370 and None in ids
    again = {*range(90, 99), None}
    assert all(r.now == r.home and r.answer == "x" for r in found if r.candidate_id not in again)
