"""Headed CSV folders: export and read-back with a declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Writer and reader options that round-trip every value: inner quotes are
# doubled, blanks are kept, null is an empty field and empty text is a quoted
# empty field.
CSV_OPTIONS = {
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": '""',
    "encoding": "UTF-8",
    "dateFormat": "yyyy-MM-dd",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "lineSep": "\n",
}


def export_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as a headed CSV folder at a new ``path`` (never over existing data)."""
    df.write.mode("errorifexists").options(**CSV_OPTIONS).csv(path)


# On reading, an unquoted empty field is reported as this marker and so read
# as null, while a quoted empty field stays empty text.
_NULL_MARKER = "\u0000"


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a headed CSV folder with a declared schema; quoted fields may span lines."""
    read_opts = {k: v for k, v in CSV_OPTIONS.items() if k not in ("lineSep",)}
    read_opts.update({"nullValue": _NULL_MARKER, "emptyValue": "", "multiLine": "true"})
    return spark.read.schema(schema).options(**read_opts).csv(path)
