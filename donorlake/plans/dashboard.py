"""The dashboard's whole refresh: every tab's table from candidates, donations and campaign reports."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from donorlake.operators import campaigns, geo, reports, stats, text


def refresh_dashboard(cands: DataFrame, register: DataFrame, dons: DataFrame, campaign_reports: DataFrame,
                      lexicon: DataFrame, bounds: DataFrame, **filters) -> DataFrame:
    """Recompute every tab's table; returns (tab, row), each table row as a JSON object.

    ``register`` holds the donations before cleaning, ``dons`` after it.  The
    cohort filters apply to candidate tabs; the rejection-reason tab ignores them.
    """
    cands = cands.withColumn("candidate_id", F.xxhash64("upload_id", "row_no"))
    cohort = reports.filter_cohort(cands, **filters)
    names = {c: cohort.where(F.col(c).isNotNull()).select(F.col(c).alias("name")).distinct()
             for c in ("residence_district", "residence_neighborhood")}
    tabs = {
        "overview": reports.dashboard_overview(cohort, register),
        "value_counts": reports.value_counts(dons, cohort),
        "daily_donations": reports.daily_donations(dons),
        "district_counts": reports.district_counts(cohort),
        "top_neighborhoods": reports.top_neighborhoods(cohort),
        "rejection_reasons": reports.rejection_reason_counts(cands),
        "age_demographics": reports.age_demographics(cohort),
        "gender_eligibility": reports.gender_eligibility_crosstab(cohort),
        "histograms": stats.histograms(cohort),
        "box_stats": stats.box_stats(cohort),
        "sentiment": text.sentiment_distribution(text.sentiment_scores(cohort, lexicon)),
        "word_cloud": text.word_frequencies(cohort),
        "map_layers": geo.boundary_map_layers(bounds, names["residence_district"],
                                              names["residence_neighborhood"]),
        "channel_conversion": campaigns.channel_conversion(campaign_reports),
    }
    return reduce(DataFrame.unionByName, [
        table.select(F.lit(name).alias("tab"), F.to_json(F.struct("*"), {"ignoreNullFields": "false"}).alias("row"))
        for name, table in tabs.items()])
