"""Reading the input tables with their declared schemas."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from donorlake.schema import TABLE_SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table as parquet with its declared schema.

    The declared schema makes the scan independent of whatever the files
    infer, and lets Catalyst prune columns and push filters into the scan.
    """
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def fingerprint(spark: SparkSession, paths: list[str]) -> str:
    """A short digest of the given inputs' file names, sizes and times.

    Derived tables are stored under this digest, so a changed input is never
    answered from a stale derived table.
    """
    digest = hashlib.sha1()
    for path in paths:
        hpath, fs = _hadoop_fs(spark, path)
        digest.update(str(hpath.makeQualified(fs.getUri(), fs.getWorkingDirectory())).encode())
        if not fs.exists(hpath):
            digest.update(b"missing")
            continue
        files = fs.listFiles(hpath, True)
        entries = []
        while files.hasNext():
            status = files.next()
            entries.append(f"{status.getPath().getName()}:{status.getLen()}:{status.getModificationTime()}")
        for entry in sorted(entries):
            digest.update(entry.encode())
    return digest.hexdigest()[:16]


def path_digest(spark: SparkSession, path: str) -> str:
    """A short digest of the path alone."""
    hpath, fs = _hadoop_fs(spark, path)
    return hashlib.sha1(str(hpath.makeQualified(fs.getUri(), fs.getWorkingDirectory())).encode()).hexdigest()[:16]


def path_exists(spark: SparkSession, path: str) -> bool:
    hpath, fs = _hadoop_fs(spark, path)
    return bool(fs.exists(hpath))


def is_folder(spark: SparkSession, path: str) -> bool:
    hpath, fs = _hadoop_fs(spark, path)
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())


def child_names(spark: SparkSession, path: str) -> list[str]:
    """Names of what lies in a folder; none if it doesn't exist."""
    hpath, fs = _hadoop_fs(spark, path)
    return [status.getPath().getName() for status in fs.listStatus(hpath)] if fs.exists(hpath) else []


def make_folder(spark: SparkSession, path: str) -> None:
    hpath, fs = _hadoop_fs(spark, path)
    fs.mkdirs(hpath)


def rename_path(spark: SparkSession, source: str, target: str) -> bool:
    """Publish a folder written under a private name; false if the target exists.

    Some file systems move a folder into an existing target instead of
    refusing, so a copy that another job's publishing overtook is taken out again.
    """
    src, fs = _hadoop_fs(spark, source)
    dst, _ = _hadoop_fs(spark, target)
    if fs.exists(dst) or not fs.rename(src, dst):
        return False
    inside = f"{target}/{src.getName()}"
    if path_exists(spark, inside):
        delete_own_path(spark, inside)
        return False
    return True


def delete_own_path(spark: SparkSession, path: str) -> None:
    """Remove a folder this process wrote itself (never an input)."""
    hpath, fs = _hadoop_fs(spark, path)
    if fs.exists(hpath):
        fs.delete(hpath, True)
