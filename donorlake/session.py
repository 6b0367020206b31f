"""Spark session settings and the shared work folder.

The library never hard-codes a scratch location: derived tables, saved models
and streaming progress live under the folder the cluster names in
``spark.checkpoint.dir``.  Only a local session without that setting gets a
fresh temporary folder of its own (as in tests and laptop runs).
"""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

# Settings every job relies on: ANSI-safe arithmetic is written explicitly in
# the operators, timestamps are zone-free, and AQE re-plans joins and skewed
# partitions at run time.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, shuffle_partitions: int | None = None,
                  app_name: str = "donorlake", extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the library's defaults."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("WARN")
    return spark


def work_dir(spark: SparkSession) -> str:
    """Folder for derived tables, models and stream progress.

    Reads ``spark.checkpoint.dir`` from the session.  When it is unset and the
    session runs in local mode, a new temporary folder is created and
    registered as the checkpoint folder; on a cluster an unset value is an
    error, because a machine-local folder would not survive executor loss.
    """
    conf = spark.sparkContext.getConf()
    base = conf.get("spark.checkpoint.dir", None)
    if not base:
        try:
            base = spark.conf.get("spark.checkpoint.dir")
        except Exception:
            base = None
    if not base:
        base = spark.conf.get("donorlake.work.dir", None)
    if not base:
        master = spark.sparkContext.master or ""
        if not master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        base = tempfile.mkdtemp(prefix="donorlake-")
        spark.sparkContext.setCheckpointDir(base)
        spark.conf.set("donorlake.work.dir", base)
    elif spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(base)
    return base.rstrip("/")
