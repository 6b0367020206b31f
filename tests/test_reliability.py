"""Streams over stored tables, restarts, strict request parsing and zone-free times."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from donorlake.operators import clean
from donorlake.schema import REGISTRATIONS
from donorlake.sources.tables import read_table, rename_path
from donorlake.streaming.intake import drain, file_stream


def test_stream_reads_file_and_folder_and_restarts_after_a_broken_first_batch(spark, small_dir, tmp_path):
    table = read_table(spark, small_dir, "registrations")
    table.repartition(3).write.parquet(f"{tmp_path}/registrations.parquet")
    keys = table.select("registration_id").distinct().count()
    for i, data_dir in enumerate((small_dir, str(tmp_path))):
        sink = tmp_path / f"sink{i}"
        table.limit(7).write.parquet(str(sink))  # as a crash in the first batch leaves it: files, but no record of them
        drain(file_stream(spark, data_dir, "registrations", REGISTRATIONS).dropDuplicates(["registration_id"]), str(sink),
              str(tmp_path / f"log{i}"))
        assert spark.read.parquet(str(sink)).count() == keys


def test_entry_times_do_not_depend_on_the_session_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        rows = spark.createDataFrame([("3/12/2023 2:30:00",), ("13/1/2023 0:00:00",), (None,)], "entry_time string")
        times = [r[0] for r in rows.select(clean.parse_entry_time().cast("string")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert times == ["2023-03-12 02:30:00", None, None]


def test_publishing_onto_an_existing_table_leaves_it_alone(spark, tmp_path):
    spark.range(3).write.parquet(f"{tmp_path}/copy")
    spark.range(5).write.parquet(f"{tmp_path}/table")
    assert not rename_path(spark, f"{tmp_path}/copy", f"{tmp_path}/table")
    assert spark.read.parquet(f"{tmp_path}/table").agg(F.count("*")).first()[0] == 5
