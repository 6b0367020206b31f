"""Helpers for comparing Spark results with reference rows."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

TABLES = ["screenings", "donations", "screening_requests", "registrations", "donation_entries",
          "campaign_stats", "profession_groups", "lexicon", "boundaries"]


def normalize(value):
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 6)
    if isinstance(value, dict):
        return tuple(normalize(v) for v in value.values())
    if isinstance(value, (list, tuple)):
        return tuple(normalize(v) for v in value)
    return value


def _key(row):
    return tuple((v is None, str(v)) for v in row)


def sorted_rows(rows):
    return sorted((tuple(normalize(v) for v in r) for r in rows), key=_key)


def duckdb_rows(data_dir: str, sql: str):
    con = duckdb.connect()
    for table in TABLES:
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{data_dir}/{table}.parquet')")
    return con.execute(sql).fetchall()


def as_date(text: str) -> dt.date:
    return dt.date.fromisoformat(text)
