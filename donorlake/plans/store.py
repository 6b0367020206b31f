"""Derived tables written once per input version and shared by later jobs.

A report over clean candidates should not repeat the de-duplication shuffle
of the raw forms.  ``materialize`` writes a derived table under the work
folder, keyed by a fingerprint of its inputs, and later calls read it back.
Writing to a private folder and renaming it publishes the table atomically,
so a job that dies half-way leaves nothing a reader could pick up.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from donorlake.session import work_dir
from donorlake.sources.tables import (delete_own_path, fingerprint, path_digest,
                                      path_exists, rename_path)


# Raised whenever the logic behind a stored table, fit or model changes, so a
# new release never reads what an older one wrote.
STORE_VERSION = 3


def store_path(spark: SparkSession, kind: str, name: str, inputs: list[str]) -> str:
    return f"{work_dir(spark)}/donorlake-v{STORE_VERSION}/{kind}/{name}-{fingerprint(spark, inputs)}"


def lasting_path(spark: SparkSession, kind: str, name: str, source: str) -> str:
    """A place for what grows with ``source``: it depends on the source's path, not on its files."""
    return f"{work_dir(spark)}/donorlake-v{STORE_VERSION}/{kind}/{name}-{path_digest(spark, source)}"


def materialize(spark: SparkSession, name: str, inputs: list[str],
                build: Callable[[], DataFrame]) -> DataFrame:
    """Return the stored table ``name`` for these inputs, building it if absent."""
    path = store_path(spark, "tables", name, inputs)
    if not path_exists(spark, f"{path}/_SUCCESS"):
        staging = f"{path}.staging-{uuid.uuid4().hex}"
        build().write.mode("errorifexists").parquet(staging)
        if not rename_path(spark, staging, path):
            # Another job published the same table first; drop our copy.
            delete_own_path(spark, staging)
    return spark.read.parquet(path)


def fit_or_load(spark: SparkSession, name: str, inputs: list[str], fit: Callable[[], object]):
    """A small fitted result (JSON-serializable) stored once per input version.

    Used for model-sized results such as cluster centres, so every job that
    reads them in one deployment sees the same fit.
    """
    import json

    path = store_path(spark, "fits", name, inputs)
    if path_exists(spark, f"{path}/_SUCCESS"):
        return json.loads(spark.read.text(path).first()["value"])
    value = fit()
    staging = f"{path}.staging-{uuid.uuid4().hex}"
    spark.createDataFrame([(json.dumps(value),)], "value string").coalesce(1).write.text(staging)
    if not rename_path(spark, staging, path):
        delete_own_path(spark, staging)
        return json.loads(spark.read.text(path).first()["value"])
    return value
