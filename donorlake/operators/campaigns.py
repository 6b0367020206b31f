"""Recruitment channel performance from the daily campaign reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def spelling_totals(reports: DataFrame) -> DataFrame:
    """Totals of each trimmed spelling of a channel; ``key`` is the same for all spellings of one."""
    trimmed = F.trim(F.col("channel"))
    return reports.groupBy(F.lower(trimmed).alias("key"), trimmed.alias("spelling")).agg(
        F.count(F.lit(1)).alias("reports"),
        F.sum("impressions").alias("impressions"), F.sum("conversions").alias("conversions"),
        F.sum("cost").alias("cost"))


def merged_channels(spellings: DataFrame) -> DataFrame:
    """Channel totals; each is shown with its most frequent spelling (ties: smallest)."""
    shown = F.min(F.struct((-F.col("reports")).alias("neg"), F.col("spelling").alias("s")))["s"]
    return spellings.groupBy("key").agg(
        shown.alias("channel"), F.sum("reports").cast("bigint").alias("reports"),
        F.coalesce(F.sum("impressions"), F.lit(0)).cast("bigint").alias("impressions"),
        F.coalesce(F.sum("conversions"), F.lit(0)).cast("bigint").alias("conversions"),
        F.coalesce(F.sum("cost"), F.lit(0.0)).alias("cost"))


def channel_conversion(reports: DataFrame) -> DataFrame:
    return conversion_rates(merged_channels(spelling_totals(reports)))


def conversion_rates(totals: DataFrame) -> DataFrame:
    return totals.select("channel", "reports", "impressions", "conversions",
                         F.try_divide(F.col("conversions") * F.lit(100.0), F.col("impressions").cast("double"))
                         .alias("conversion_pct"))


def campaign_roi(reports: DataFrame, value: float = 25.0) -> DataFrame:
    """Cost per conversion and return on spend, given the worth of one conversion."""
    totals = merged_channels(spelling_totals(reports))
    cost, conv = F.col("cost"), F.col("conversions").cast("double")
    return totals.select(
        "channel", "cost", "conversions",
        F.when(conv != 0, cost / conv).alias("cost_per_conversion"),
        F.when(cost != 0, (conv * F.lit(value) - cost) / cost).alias("roi"))
