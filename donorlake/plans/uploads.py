"""Jobs over uploaded files: inventory, clean tables, map features, and the dashboard's refresh."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from donorlake.operators import clean, geo
from donorlake.plans.dashboard import refresh_dashboard
from donorlake.plans.store import materialize
from donorlake.schema import CAMPAIGN_STATS, SCREENINGS
from donorlake.sources import upload
from donorlake.sources.tables import read_table, table_path

# Columns of an uploaded donation register.
REGISTER = [T.StructField(name, T.DoubleType() if name == "age" else T.StringType())
            for name in ("timestamp", "gender", "age", "donation_type", "blood_group", "phenotype")]


def _stored(spark: SparkSession, data_dir: str, name: str, build) -> DataFrame:
    """A table written once per version of the uploads."""
    return materialize(spark, name, [table_path(data_dir, t) for t in ("uploads", "upload_headers")], build)


def _rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return _stored(spark, data_dir, "upload_rows", lambda: upload.read_uploads(
        read_table(spark, data_dir, "uploads"), read_table(spark, data_dir, "upload_headers")))


def scan_upload_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every uploaded file with its kind, its data rows and why it gave none."""
    return upload.inventory(_rows(spark, data_dir))


def ingest_candidate_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """The written clean table of all uploaded candidate forms.

    Exports carry no form id, so upload_id and row_no tell forms apart and equal ones all stay.
    """
    return _stored(spark, data_dir, "uploaded_candidates", lambda: candidate_rows(_rows(spark, data_dir)))


def candidate_rows(rows: DataFrame) -> DataFrame:
    return clean.canonical_answers(upload.typed_rows(rows, "candidates", SCREENINGS.fields[1:])).select(
        "upload_id", "row_no", *clean.CLEAN_CANDIDATE_COLUMNS[1:], "other_columns")


def register_rows(rows: DataFrame) -> DataFrame:
    return upload.typed_rows(rows, "donor", REGISTER).withColumnRenamed("timestamp", "entry_time")


def campaign_rows(rows: DataFrame) -> DataFrame:
    return upload.typed_rows(rows, "campaign", CAMPAIGN_STATS.fields)


def ingest_donation_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """The written clean table of all uploaded donation registers; ages are filled over all files."""
    keys = ["upload_id", "row_no"]
    return _stored(spark, data_dir, "uploaded_donations", lambda: clean.clean_donations(
        register_rows(_rows(spark, data_dir)), [*keys, "other_columns"]).select(
        *keys, "ts", "donation_date", "hour", "gender", "age", "age_group", "donation_type", "blood_group", "rh",
        "phenotype", "kell", "other_columns"))


def load_boundary_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Named areas of all uploaded map files with their outer boundary.

    The features are stored in the layout of the boundaries table, so the map jobs can read them.
    """
    stored = materialize(spark, "uploaded_boundaries", [table_path(data_dir, "uploads")],
                         lambda: upload.boundary_features(read_table(spark, data_dir, "uploads")))
    ring = F.transform(geo.outer_ring(F.col("geometry")), lambda point: F.slice(point, 1, 2))
    return stored.select("upload_id", "feature_no", F.col("properties.shapeName").alias("shape_name"),
                         F.col("geometry.type").alias("geometry_type"), ring.alias("ring"))


def dashboard_refresh(spark: SparkSession, data_dir: str, **filters) -> DataFrame:
    """Every row of every dashboard table, recomputed from the uploaded files.

    ``filters`` narrow the cohort, as in the candidate reports.
    """
    rows = _rows(spark, data_dir)
    return refresh_dashboard(
        ingest_candidate_uploads(spark, data_dir), register_rows(rows), ingest_donation_uploads(spark, data_dir),
        campaign_rows(rows), read_table(spark, data_dir, "lexicon"), read_table(spark, data_dir, "boundaries"), **filters)
