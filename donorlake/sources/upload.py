"""Uploaded files: form exports as CSV or workbook, and GeoJSON maps.

Uploads are rows of (upload_id, file_name, content).  Files are routed by the
beginning of their name, in any case, and parsed where Spark holds them, one
file at a time; no content passes through the driver.  Columns are found by
header, so files may order or omit them freely.
"""

from __future__ import annotations

import csv
import datetime as dt
import io
import re
import zipfile
import zlib
from collections.abc import Callable, Iterator
from xml.etree import ElementTree

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from donorlake.schema import BOUNDARIES, CAMPAIGN_STATS

KINDS = ["donor", "candidates", "campaign"]
# Cell texts that stand for a missing value.
MISSING = ("", "NA", "N/A")
# Number formats of workbooks that show a date.
DATE_FORMATS = {14, 15, 16, 17, 22}
# Rows handed back to Spark together.
CHUNK = 2_000

_MAIN = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
_RELATION = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}id"
_TIME = r"(?:[ T][\s\S]*)?$"  # whatever follows the date, such as 2:05 PM or 14:05Z
_ISO_DATE = r"^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})" + _TIME
_US_DATE = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})" + _TIME
_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

ROW = (
    "upload_id bigint, file_name string, kind string, problem string, row_no bigint, cells map<string,string>, "
    "other_columns array<struct<header:string,value:string>>")
_ARROW_ROW = pa.schema([
    ("upload_id", pa.int64()), ("file_name", pa.string()), ("kind", pa.string()), ("problem", pa.string()),
    ("row_no", pa.int64()), ("cells", pa.map_(pa.string(), pa.string())),
    ("other_columns", pa.list_(pa.struct([("header", pa.string()), ("value", pa.string())])))])


def read_folder(spark: SparkSession, folder: str) -> DataFrame:
    """The files of a folder as an uploads table; upload_id is a hash of the path."""
    return spark.read.format("binaryFile").load(folder).select(
        F.xxhash64("path").alias("upload_id"), F.element_at(F.split("path", "/"), -1).alias("file_name"), "content")


def csv_rows(content: bytes) -> Iterator[list[str]]:
    """Lines of a UTF-8 CSV file; blank lines are left out."""
    text = content.decode("utf-8-sig")
    if "\0" in text:
        raise ValueError("not UTF-8 text")
    csv.field_size_limit(2 ** 31 - 1)
    return (line for line in csv.reader(io.StringIO(text, newline="")) if line)


def _date_styles(styles: ElementTree.Element) -> set[int]:
    """Positions of the cell styles that show a number as a date."""
    own = {int(f.get("numFmtId")): re.sub(r'"[^"]*"|\[[^]]*\]|\\.', "", f.get("formatCode", "")).lower()
           for f in styles.iter(f"{_MAIN}numFmt")}
    dates = DATE_FORMATS | {number for number, code in own.items() if "y" in code or "d" in code}
    return {at for at, style in enumerate(styles.findall(f"{_MAIN}cellXfs/{_MAIN}xf"))
            if int(style.get("numFmtId", 0)) in dates}


def _column_number(reference: str) -> int:
    number = 0
    for letter in re.match("[A-Z]+", reference)[0]:
        number = number * 26 + ord(letter) - 64
    return number - 1


def workbook_rows(content: bytes) -> Iterator[list[str | None]]:
    """Rows of a workbook's first sheet as text; dates read month/day/year with their time."""
    with zipfile.ZipFile(io.BytesIO(content)) as archive:
        def part(name: str) -> ElementTree.Element:
            return ElementTree.fromstring(archive.read(name) if name in archive.namelist() else b"<none/>")

        book = part("xl/workbook.xml")
        targets = {r.get("Id"): r.get("Target") for r in part("xl/_rels/workbook.xml.rels")}
        target = targets[book.find(f"{_MAIN}sheets/{_MAIN}sheet").get(_RELATION)]
        sheet = part(target[1:] if target.startswith("/") else f"xl/{target}")
        shared = ["".join(t.text or "" for t in [*s.findall(f"{_MAIN}t"), *s.findall(f"{_MAIN}r/{_MAIN}t")])
                  for s in part("xl/sharedStrings.xml")]
        dates = _date_styles(part("xl/styles.xml"))
    properties = book.find(f"{_MAIN}workbookPr")
    late = properties is not None and properties.get("date1904") in ("1", "true")
    first_day = dt.datetime(1904, 1, 1) if late else dt.datetime(1899, 12, 30)

    def text(cell: ElementTree.Element) -> str | None:
        if cell.get("t") == "inlineStr":
            return "".join(t.text or "" for t in cell.iter(f"{_MAIN}t"))
        value = cell.findtext(f"{_MAIN}v")
        if value is None:
            return None
        if cell.get("t") == "s":
            return shared[int(value)]
        if cell.get("t", "n") == "n" and int(cell.get("s", 0)) in dates:
            return (first_day + dt.timedelta(seconds=round(float(value) * 86400))).strftime("%m/%d/%Y %H:%M:%S")
        return value

    for row in sheet.iter(f"{_MAIN}row"):
        found = {_column_number(c.get("r")) if c.get("r") else at: text(c)
                 for at, c in enumerate(row.findall(f"{_MAIN}c"))}
        if any(v is not None for v in found.values()):
            yield [found.get(at) for at in range(max(found) + 1)]


READERS: dict[str, Callable] = {"csv": csv_rows, "xlsx": workbook_rows}


def route(file_name: str | None) -> str | None:
    """Kind of a file by the beginning of its name."""
    return next((kind for kind in KINDS if (file_name or "").lower().startswith(kind)), None)


def file_rows(file_name: str, content: bytes | None, columns: dict[str, str]) -> list[tuple]:
    """(row_no, cells by column name, other cells) of one file; raises ValueError if it can't be read."""
    reader = READERS.get(file_name.lower().rpartition(".")[2])
    if reader is None:
        raise ValueError("unknown file type")
    try:
        header, *lines = reader(content or b"")
    except (ValueError, KeyError, IndexError, AttributeError, TypeError, OverflowError, csv.Error, zlib.error,
            NotImplementedError, RuntimeError, EOFError, zipfile.BadZipFile, ElementTree.ParseError) as error:
        raise ValueError("damaged, empty or in another encoding") from error
    out = []
    for number, line in enumerate(lines, start=1):
        known: dict[str, str] = {}
        other = []
        for name, value in zip(header, line):
            if value is None or value in MISSING:
                continue
            if name in columns:
                known.setdefault(columns[name], value)
            else:
                other.append({"header": name, "value": value})
        out.append((number, list(known.items()), other))
    return out


def read_uploads(uploads: DataFrame, headers: DataFrame) -> DataFrame:
    """Every data row of every upload, as text by column name.

    ``headers`` gives the column behind each raw header of a kind (kind,
    header, column_name); cells under other headers go to other_columns.  Each
    file also has a row numbered 0, whose ``problem`` tells why it gave no
    rows: 'unrouted', or what made it unreadable.
    """
    columns: dict[str, dict[str, str]] = {"campaign": {c: c for c in CAMPAIGN_STATS.names}}
    for line in headers.select("kind", "header", "column_name").toLocalIterator():
        columns.setdefault(line["kind"], {})[line["header"]] = line["column_name"]

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for upload_id, name, content in zip(*(batch.column(c) for c in ("upload_id", "file_name", "content"))):
                upload_id, name = upload_id.as_py(), name.as_py()
                kind, problem, rows = route(name), None, []
                try:
                    if kind is None:
                        problem = "unrouted"
                    else:
                        rows = file_rows(name, content.as_py(), columns.get(kind, {}))
                except ValueError as error:
                    problem = str(error)
                rows = [(0, None, None), *rows]
                for at in range(0, len(rows), CHUNK):
                    numbers, cells, other = zip(*rows[at:at + CHUNK])
                    same = [[value] * len(numbers) for value in (upload_id, name, kind, problem)]
                    yield pa.record_batch([pa.array(v, f.type) for v, f in zip([*same, numbers, cells, other], _ARROW_ROW)],
                                          schema=_ARROW_ROW)

    return uploads.select("upload_id", "file_name", "content").mapInArrow(parse, ROW)


def inventory(rows: DataFrame) -> DataFrame:
    """Per uploaded file: its kind, the data rows read, and why there are none."""
    return rows.groupBy("upload_id").agg(F.first("file_name").alias("file_name"), F.first("kind").alias("kind"),
                                         F.max("row_no").alias("data_rows"), F.first("problem").alias("problem"))


def as_type(text: Column, dtype: T.DataType) -> Column:
    """A cell's text as a date, number or whole number; null where it reads as none."""
    if isinstance(dtype, T.DateType):
        def day(pattern: str, *order: int) -> Column:
            return F.try_to_date(F.concat_ws("-", *[F.regexp_extract(text, pattern, i) for i in order]), "yyyy-M-d")
        return F.coalesce(day(_ISO_DATE, 1, 2, 3), day(_US_DATE, 3, 1, 2))
    if isinstance(dtype, T.DoubleType):
        return F.when(text.rlike(_NUMBER), text.try_cast("double"))
    if isinstance(dtype, (T.IntegerType, T.LongType)):
        exact = F.when(text.rlike(_NUMBER), text.try_cast("decimal(38,10)"))
        return F.when(exact == F.floor(exact), exact).try_cast(dtype)
    return text


def typed_rows(rows: DataFrame, kind: str, fields: list[T.StructField]) -> DataFrame:
    """Data rows of one kind with the given columns; a column that a file lacks is null."""
    return rows.where((F.col("kind") == kind) & (F.col("row_no") > 0)).select(
        "upload_id", "row_no", *[as_type(F.col("cells")[f.name], f.dataType).alias(f.name) for f in fields],
        "other_columns")


def boundary_features(uploads: DataFrame) -> DataFrame:
    """Features of all GeoJSON uploads in the layout of the boundaries table.

    upload_id and feature_no (0-based place in the file) follow its columns;
    feature_index is unique over all files, in the order of upload_id.
    """
    feature = "struct<properties:struct<shapeName:string,shapeLevel:string>,geometry:struct<type:string,coordinates:string>>"
    text = F.regexp_replace(F.try_validate_utf8(F.col("content").cast("string")), "^﻿", "")
    files = uploads.where(F.lower("file_name").endswith(".geojson")).select(
        "upload_id", F.from_json(text, f"struct<type:string,features:array<{feature}>>").alias("map")) \
        .where("map.type = 'FeatureCollection'")
    # One row for each file, not for each feature.
    sizes = files.select("upload_id", F.greatest(F.size("map.features"), F.lit(0)).alias("size"))
    before = sizes.select(F.col("upload_id").alias("file"), F.expr(
        "sum(size) over (order by upload_id rows between unbounded preceding and current row) - size").alias("before"))
    features = files.select("upload_id", F.posexplode("map.features").alias("feature_no", "feature"))
    return features.join(before, features.upload_id == before.file).select(
        (F.col("before") + F.col("feature_no")).cast("int").alias("feature_index"),
        *[F.col(f"feature.{f.name}").cast(f.dataType).alias(f.name) for f in BOUNDARIES.fields[1:]],
        "upload_id", "feature_no")
