"""Donation history: monthly trends, donor retention cohorts and the recall list."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from donorlake.functions.columns import as_of_lit
from donorlake.operators.clean import parse_entry_time
from donorlake.schema import DEFAULT_AS_OF

# Days that a donor waits between donations.
WAITING_DAYS = 90


def donation_trends(donations: DataFrame) -> DataFrame:
    """Monthly counts per donor gender and donation type, peak months ranked."""
    dated = donations.where(F.col("donation_date").isNotNull())
    month = F.trunc(F.col("donation_date"), "month")
    melted = dated.select(month.alias("month"), F.inline(F.array(
        F.struct(F.lit("gender").alias("dimension"), F.col("gender").alias("grp")),
        F.struct(F.lit("donation_type").alias("dimension"), F.col("donation_type").alias("grp")))))
    counts = melted.groupBy("dimension", "grp", "month").count()
    rank = F.row_number().over(Window.partitionBy("dimension", "grp").orderBy(F.col("count").desc(), "month"))
    return counts.select("dimension", "grp", "month", "count", rank.cast("int").alias("rank")).withColumn(
        "is_peak", F.col("rank") == 1)


def retention_cohorts(donations: DataFrame) -> DataFrame:
    """Distinct donors per first-donation month and months since.

    One shuffle by donor gathers each donor's distinct donation months (at
    most one per calendar month, de-duplicated map-side); the cohort is the
    earliest of them.  A second, small aggregate counts donors per cell.
    """
    dated = donations.where(F.col("donor_id").isNotNull() & F.col("donation_date").isNotNull())
    per_donor = dated.groupBy("donor_id").agg(
        F.collect_set(F.trunc(F.col("donation_date"), "month")).alias("months"))
    cells = per_donor.select(F.array_min("months").alias("cohort_month"), F.explode("months").alias("month"))
    cells = cells.select("cohort_month", F.months_between("month", "cohort_month").cast("int").alias("months_since"))
    counts = cells.groupBy("cohort_month", "months_since").agg(F.count(F.lit(1)).alias("donors"))
    size = F.max(F.when(F.col("months_since") == 0, F.col("donors"))).over(Window.partitionBy("cohort_month"))
    return counts.select("cohort_month", "months_since", "donors", size.alias("cohort_size"),
                         F.try_divide(F.col("donors") * F.lit(100.0), size.cast("double")).alias("retention_pct"))


def donor_recall_list(donations: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per donor: donations, last date, the date of the next possible one, status and blood group.

    ``donations`` is the register before cleaning, so donors of unknown age
    count.  The blood group is the donor's most frequent entry, without blanks
    and in upper case; ties go to the smallest text.
    """
    typed = F.upper(F.regexp_replace("blood_group", r"\s", ""))
    entries = donations.select("donor_id", F.to_date(parse_entry_time()).alias("day"),
                               F.when(typed != "", typed).alias("blood_group")) \
        .where("donor_id is not null and day is not null")
    counted = entries.groupBy("donor_id", "blood_group").agg(F.count("*").alias("n"), F.max("day").alias("day"))
    best = F.min(F.when(F.col("blood_group").isNotNull(), F.struct(-F.col("n"), "blood_group")))
    last = counted.groupBy("donor_id").agg(F.sum("n").alias("donations"), F.max("day").alias("last_donation_date"),
                                           best["blood_group"].alias("blood_group"))
    since = F.datediff(as_of_lit(as_of), "last_donation_date")
    next_date = F.date_add("last_donation_date", WAITING_DAYS)
    return last.select("donor_id", "donations", "last_donation_date", next_date.alias("next_date"),
                       (next_date <= as_of_lit(as_of)).alias("due"),
                       F.when(since < 180, "Recent Donor").when(since < 365, "Regular Donor")
                       .otherwise("Returning Donor").alias("donor_status"), "blood_group")


# Hemoglobin below which nobody of that gender may give.
LEAST_HEMOGLOBIN = {"Féminin": 12.5, "Masculin": 13.0}
_BLANKS = r"(?U)\s"


def _with_history(records: DataFrame) -> DataFrame:
    """Adds days_since_previous and other_groups to records with donor, day and blood_group; null without a donor."""
    typed = F.upper(F.regexp_replace("blood_group", _BLANKS, ""))
    known = records.where("donor is not null").withColumn("group", F.when(typed != "", typed))
    own = Window.partitionBy("donor")
    return known.select(
        *records.columns, F.datediff("day", F.lag("day").over(own.orderBy(F.col("day").asc_nulls_last(), "record_id"))).alias("days_since_previous"),
        (F.min("group").over(own) < F.max("group").over(own)).alias("other_groups")) \
        .unionByName(records.where("donor is null").withColumns({  # all in one window, they would meet in one task
            "days_since_previous": F.lit(None).cast("int"), "other_groups": F.lit(False)}))


def donation_safety_audit(donations: DataFrame, entries: DataFrame) -> DataFrame:
    """Donations that came too early or against the rules, and donors on record with several blood groups.

    ``donations`` is the register before cleaning, ``entries`` the log of
    donation forms, whose copies count once.  Donors are compared within each.
    """
    register = donations.select(F.col("donation_id").alias("record_id"), F.col("donor_id").cast("string").alias("donor"),
                                F.to_date(parse_entry_time()).alias("day"), "blood_group")
    code = F.upper(F.regexp_replace("donor_code", rf"{_BLANKS}|-", ""))
    low = F.lit(False)
    for gender, least in LEAST_HEMOGLOBIN.items():
        low = low | ((F.col("gender") == gender) & (F.col("hemoglobin") < least))
    forms = entries.dropDuplicates(["entry_id"]).select(
        F.col("entry_id").alias("record_id"), F.when(code.rlike("^DN[0-9]{9}$"), code).alias("donor"), F.col("donation_date").alias("day"),
        "blood_group", F.col("under_antibiotics").alias("antibiotics"), "recent_sti", low.alias("low_hemoglobin"))
    audited = None
    for source, records, own in (("register", register, []), ("form", forms, ["antibiotics", "recent_sti", "low_hemoglobin"])):
        broken = {"interval": F.col("days_since_previous") < WAITING_DAYS, "blood_group": F.col("other_groups"), **{c: F.col(c) for c in own}}
        found = _with_history(records).select(
            F.lit(source).alias("source"), "record_id", "donor", "days_since_previous",
            F.array_compact(F.array(*[F.when(rule, F.lit(name)) for name, rule in broken.items()])).alias("findings"))
        audited = found if audited is None else audited.unionByName(found)
    return audited.where(F.size("findings") > 0)
