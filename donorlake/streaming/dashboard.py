"""Dashboard tables that follow the uploads, at the cost of the new files only.

New files are reduced to totals: how often each value, or each combination that
some table needs, occurs in them.  Totals add up, so those of all files so far are
the stored ones plus the new ones; their number follows the variety of answers, not
the number of forms.  Every table, its medians, histogram edges and top lists
included, is then worked out from the totals alone.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

from donorlake.functions.columns import DONOR_AGE_BINS, bucketize, pct
from donorlake.operators import campaigns, clean, reports, stats, text
from donorlake.sources.tables import child_names, delete_own_path, make_folder, path_exists, rename_path
from donorlake.streaming.intake import finish

TOTALS = ("report string, series string, item string, gender string, eligibility string, age double, "
          "hemoglobin_level double, height double, weight double, n bigint, impressions bigint, conversions bigint")
SUMS = ["n", "impressions", "conversions"]
KEYS = [field.split()[0] for field in TOTALS.split(", ") if field.split()[0] not in SUMS]

# Per table: the columns that name a series, and the one that names its items.
LAYOUT = {
    "overview": ([], None),
    "value_counts": (["column_name"], "value"),
    "daily_donations": ([], "donation_date"),
    "district_counts": ([], "residence_district"),
    "top_neighborhoods": ([], "residence_neighborhood"),
    "rejection_reasons": ([], "flag"),
    "age_demographics": ([], "age_bin"),
    "gender_eligibility": (["gender"], "eligibility"),
    "histograms": (["spec", "grp"], "bin"),
    "box_stats": (["spec"], "grp"),
    "sentiment": ([], "sentiment"),
    "word_cloud": ([], "term"),
    "channel_conversion": ([], "channel"),
}


def add_up(*totals: DataFrame) -> DataFrame:
    return reduce(DataFrame.unionByName, totals).groupBy(*KEYS).agg(*[F.sum(c).alias(c) for c in SUMS])


def _total_rows(rows: DataFrame, report: str, **columns: Column | str) -> DataFrame:
    """Rows in the layout of the totals; each stands for one unless ``n`` is given."""
    given = {"report": F.lit(report), "n": F.lit(1)} | columns
    return rows.select(*[F.lit(None).cast(kind).alias(name) if name not in given else
                         (F.col(given[name]) if isinstance(given[name], str) else given[name]).cast(kind).alias(name)
                         for name, kind in (field.split() for field in TOTALS.split(", "))])


def file_totals(candidates: DataFrame, register: DataFrame, campaign_reports: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Totals of some files: clean candidates with a candidate_id, donations before cleaning, and campaign reports."""
    cohort = reports.filter_cohort(candidates)
    donations = clean.clean_donations(register.withColumn("typed_age", F.col("age")), ["typed_age"])
    feelings = text.sentiment_distribution(text.sentiment_scores(cohort, lexicon))
    charted = ["blood_group", "donation_type", "kell"]
    return add_up(
        # Each measure by itself, so that their values don't multiply.
        _total_rows(cohort, "age", gender="gender", eligibility="eligibility", age="age"),
        _total_rows(cohort.where("hemoglobin_level is not null"), "hemoglobin", gender="gender", eligibility="eligibility",
                    hemoglobin_level="hemoglobin_level"),
        _total_rows(cohort, "size", eligibility="eligibility", height="height", weight="weight"),
        _total_rows(cohort, "district_counts", item="residence_district"),
        _total_rows(cohort.where("residence_neighborhood is not null"), "top_neighborhoods", item="residence_neighborhood"),
        _total_rows(reports.rejection_reason_counts(candidates), "rejection_reasons", item="flag", n="count"),
        _total_rows(feelings, "sentiment", item="sentiment", n="count"),
        _total_rows(text.term_counts(cohort), "word_cloud", item="term", n="count"),
        _total_rows(register, "register", gender="gender", item="donation_type"),
        _total_rows(donations, "donor_age", age="typed_age"),
        _total_rows(donations.where("donation_date is not null"), "daily_donations", item="donation_date"),
        *[_total_rows(donations.where(F.col(c).isNotNull()), "value_counts", series=F.lit(c), item=c) for c in charted],
        _total_rows(campaigns.spelling_totals(campaign_reports), "channel_conversion", series="key", item="spelling",
                    n="reports", impressions="impressions", conversions="conversions"))


def _values(table: DataFrame, report: str) -> DataFrame:
    """A table as (report, series, item, value), one row for each of its figures; ranks follow from the figures."""
    series, item = LAYOUT[report]
    figures = [c for c in table.columns if c not in (*series, item, "rank")]
    return table.select(F.lit(report).alias("report"), F.inline(F.array(*[F.struct(
        F.concat_ws("/", *series, F.lit(c)).alias("series"),
        (F.col(item).cast("string") if item else F.lit("all")).alias("item"),
        F.col(c).cast("double").alias("value")) for c in figures])))


def dashboard_tables(totals: DataFrame) -> DataFrame:
    """Every figure of every dashboard table as (report, series, item, value)."""
    def of(report: str, name: str = "item") -> DataFrame:
        return totals.where(F.col("report") == report).select(F.col("item").alias(name), F.col("n").alias("count"))

    def top(counts: DataFrame, name: str, k: int) -> DataFrame:
        return counts.orderBy(F.col("count").desc(), F.col(name)).limit(k)

    everything = Window.partitionBy()
    people = totals.where(F.col("report").isin("age", "hemoglobin", "size"))
    aged = totals.where("report = 'age'")
    register = totals.where("report = 'register'").withColumnRenamed("item", "donation_type")
    filled = F.coalesce("age", F.percentile("age", F.lit(0.5), F.col("n")).over(everything))
    donor_ages = totals.where("report = 'donor_age'").select(filled.alias("age"), "n")
    charts = reduce(DataFrame.unionAll, [
        totals.where("report = 'value_counts'").select(F.col("series").alias("column_name"), F.col("item").alias("value"), "n"),
        donor_ages.select(F.lit("age_group"), bucketize(F.col("age"), DONOR_AGE_BINS), "n"),
        *[aged.select(F.lit(c), F.col(c), "n") for c in reports.CANDIDATE_CHART_COLUMNS]])
    charts = charts.where("value is not null").groupBy("column_name", "value").agg(F.sum("n").alias("count"))
    terms = top(of("word_cloud", "term"), "term", 200)
    spellings = totals.where("report = 'channel_conversion'").select(
        F.col("series").alias("key"), F.col("item").alias("spelling"), F.col("n").alias("reports"), "impressions",
        "conversions", F.lit(0.0).alias("cost"))
    tables = {
        "overview": reports.dashboard_overview(aged, register, "n"),
        "value_counts": charts.withColumn("share_pct", pct(F.col("count"), F.sum("count").over(Window.partitionBy("column_name")))),
        "daily_donations": of("daily_donations", "donation_date"),
        "district_counts": of("district_counts", "residence_district"),
        "top_neighborhoods": top(of("top_neighborhoods", "residence_neighborhood"), "residence_neighborhood", 20),
        "rejection_reasons": of("rejection_reasons", "flag"),
        "age_demographics": reports.age_demographics(aged, "n"),
        "gender_eligibility": reports.gender_eligibility_crosstab(aged, "n"),
        "histograms": stats.histograms(people, weight="n"),
        "box_stats": stats.box_stats(people, "n"),
        "sentiment": of("sentiment", "sentiment").withColumn("pct", pct(F.col("count"), F.sum("count").over(everything))),
        "word_cloud": terms.withColumn("weight", F.col("count") / F.max("count").over(everything)),
        "channel_conversion": campaigns.conversion_rates(campaigns.merged_channels(spellings)),
    }
    return reduce(DataFrame.unionByName, [_values(table, report) for report, table in tables.items()])


def follow(uploads: DataFrame, folder: str, parse: Callable[[DataFrame], DataFrame],
           totals_of: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Take in what is new in a stream of uploads and return the totals of all uploads so far.

    ``parse`` reads the files, once each, and ``totals_of`` reduces their rows to
    totals.  An upload_id counts once, whichever run brings it.  Each batch publishes its totals under its own number,
    so a batch that breaks off, or comes again after a restart, adds nothing twice.
    """
    spark, own = uploads.sparkSession, []

    def take_in(batch: DataFrame, number: int) -> None:
        target = f"{folder}/totals/{number}"
        if path_exists(spark, target):
            return
        rows = parse(batch).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            totals = totals_of(rows)
            if number:
                totals = add_up(totals, batch.sparkSession.read.schema(TOTALS).parquet(f"{folder}/totals/{number - 1}"))
            staging = f"{folder}/staging-{uuid.uuid4().hex}"
            totals.write.parquet(staging)
        finally:
            rows.unpersist()
        if rename_path(spark, staging, target):
            own.append(target)
        if len(own) > 2:  # a batch that comes again needs the totals before it
            delete_own_path(spark, own.pop(0))

    make_folder(spark, f"{folder}/totals")
    finish(spark, uploads.dropDuplicates(["upload_id"]).writeStream.foreachBatch(take_in), f"{folder}/checkpoint")
    latest = max(map(int, child_names(spark, f"{folder}/totals")), default=None)
    if latest is None:
        return spark.createDataFrame([], TOTALS)
    return spark.read.schema(TOTALS).parquet(f"{folder}/totals/{latest}")
