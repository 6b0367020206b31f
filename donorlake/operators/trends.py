"""Quartiles of candidate measures over any span of months and districts, from small summaries.

The forms are read once for each month: every month, district and measure leaves a
count and a KLL sketch (Karnin, Lang and Liberty 2016), a sample of its values from
which ranks can be told within a known error.  Sketches merge without adding to that
error, so a year, a region or the whole campaign comes from the summaries alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MEASURES = ["age", "weight", "hemoglobin_level"]
# Ranks are off by at most 0.4% of the count, with 99% confidence; up to this many values are exact.
SKETCH_SIZE = 1000
QUARTILES = [0.25, 0.5, 0.75]


def monthly_summaries(candidates: DataFrame) -> DataFrame:
    """(measure, district, month, count, sketch) of all candidates with a form date.

    Districts are compared trimmed and in capitals; candidates without one have a
    row of their own with a null district.
    """
    district = F.upper(F.trim("residence_district"))
    values = F.explode(F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("value")) for m in MEASURES]))
    return candidates.where("form_fill_date is not null") \
        .select(F.when(district != "", district).alias("district"), F.trunc("form_fill_date", "month").alias("month"), values.alias("m")) \
        .select("district", "month", "m.*").where("value is not null").groupBy("measure", "district", "month") \
        .agg(F.count("*").alias("count"), F.kll_sketch_agg_double("value", F.lit(SKETCH_SIZE)).alias("sketch"))


def quartiles(summaries: DataFrame, groups: list[str]) -> DataFrame:
    """Count and quartiles of the summaries that share ``groups``; each quartile is a value that occurs."""
    merged = summaries.groupBy(*groups).agg(F.sum("count").alias("count"), F.expr(f"kll_merge_agg_double(sketch, {SKETCH_SIZE})").alias("sketch"))
    found = F.kll_sketch_get_quantile_double("sketch", F.array(*map(F.lit, QUARTILES)))
    return merged.select(*groups, "count", found.alias("q")) \
        .select(*groups, "count", *[F.col("q")[i].alias(f"q{round(q * 100)}") for i, q in enumerate(QUARTILES)])


def measure_trends(summaries: DataFrame) -> DataFrame:
    """Quartiles by month, by year and over all, for each district and for all candidates together."""
    start = lambda unit: F.trunc("month", unit)
    periods = F.array(*[F.struct(F.lit(name).alias("period"), first.alias("period_start")) for name, first in (
        ("month", F.col("month")), ("year", start("year")), ("all", F.lit(None).cast("date")))])
    scopes = F.array(F.struct(F.lit("district").alias("scope"), F.col("district")),
                     F.struct(F.lit("all").alias("scope"), F.lit(None).cast("string").alias("district")))
    spans = summaries.select("measure", "month", "count", "sketch", F.explode(scopes).alias("s")) \
        .where("s.scope = 'all' or s.district is not null") \
        .select("measure", "count", "sketch", "s.*", F.explode(periods).alias("p")).select("measure", "count", "sketch", "scope", "district", "p.*")
    return quartiles(spans, ["measure", "scope", "district", "period", "period_start"])
