"""Clean candidate and donation tables from the raw registers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

from donorlake.functions.columns import DONOR_AGE_BINS, bucketize, canonical_gender
from donorlake.schema import (CANDIDATE_FIELDS, CLASS_ORDER, CLEAN_CANDIDATE_COLUMNS)

# Raw eligibility answers that mean "eligible" in the loose 0/1 flag.
ELIGIBLE_ANSWERS = ["yes", "oui", "1", "true", "eligible"]


def canonical_label(c="eligibility"):
    """One of the three outcome labels, matched after trimming and case-folding."""
    folded = F.lower(F.trim(F.col(c)))
    expr = None
    for label in CLASS_ORDER:
        cond = folded == label.lower()
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def canonical_answers(forms: DataFrame) -> DataFrame:
    """Rewrites gender and eligibility to their labels and adds is_eligible; flags and free text stay as typed."""
    return forms.withColumns({
        "gender": canonical_gender("gender"), "eligibility": canonical_label("eligibility"),
        "is_eligible": F.coalesce(F.lower(F.col("eligibility")).isin(ELIGIBLE_ANSWERS), F.lit(False)).cast("int")})


# Up to so many repeated form ids (some 100 MB) are shipped to every task.
REPEATED_IDS = 5_000_000


def single_forms(screenings: DataFrame) -> DataFrame:
    """One row per ``candidate_id``; repeated forms are identical copies.

    Forms are wide, so only their ids are shuffled to find the repeated ones.
    Forms that occur once then stay where they are.
    """
    repeated = screenings.groupBy("candidate_id").count().where("count > 1 and candidate_id is not null") \
        .select("candidate_id", F.lit(True).alias("_repeated")).persist(StorageLevel.MEMORY_AND_DISK)
    if repeated.limit(REPEATED_IDS + 1).count() > REPEATED_IDS:
        repeated.unpersist()
        return screenings.dropDuplicates(["candidate_id"])
    marked = screenings.join(F.broadcast(repeated), "candidate_id", "left")
    once = F.col("_repeated").isNull() & F.col("candidate_id").isNotNull()
    return marked.where(once).unionAll(marked.where(~once).dropDuplicates(["candidate_id"])).drop("_repeated")


def clean_candidates(screenings: DataFrame) -> DataFrame:
    """Collapse repeated forms and canonicalize gender and outcome labels."""
    return canonical_answers(single_forms(screenings)).select(*CLEAN_CANDIDATE_COLUMNS)


DONATION_COLUMNS = ["donation_id", "donor_id", "ts", "donation_date", "hour", "gender", "age",
                    "age_group", "donation_type", "blood_group", "rh", "phenotype", "kell"]


def parse_entry_time(c="entry_time"):
    """month/day/year hour:minute:second, leading zeros optional; else null."""
    pattern = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}) ([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})$"
    month, day, year, hour, minute, second = (F.regexp_extract(F.col(c), pattern, i).try_cast("int") for i in range(1, 7))
    # Built from its parts, the time does not pass through the session's zone.
    return F.try_make_timestamp_ntz(year, month, day, hour, minute, second)


def clean_donations(donations: DataFrame, keys: Sequence[str] = ("donation_id", "donor_id")) -> DataFrame:
    """Drop unknown (zero) ages, fill missing ages with the median, derive markers.

    The median is one exact aggregate over the kept rows; ages have few
    distinct values, so the exact percentile's value map stays small.
    ``keys`` are columns to carry along.
    """
    kept = donations.where(~F.col("age").eqNullSafe(F.lit(0.0)))
    median_age = kept.agg(F.percentile(F.col("age"), F.lit(0.5)).alias("m")).first()["m"]
    fill = F.lit(median_age).cast("double") if median_age is not None else F.lit(None).cast("double")
    ts = parse_entry_time()
    staged = kept.select(
        *keys, ts.alias("ts"), "gender",
        F.coalesce(F.col("age"), fill).alias("age"),
        "donation_type", "blood_group", "phenotype",
    )
    return staged.select(
        *keys, "ts",
        F.to_date("ts").alias("donation_date"),
        F.hour("ts").alias("hour"),
        "gender", "age",
        bucketize(F.col("age"), DONOR_AGE_BINS).alias("age_group"),
        "donation_type", "blood_group",
        F.substring(F.col("blood_group"), -1, 1).alias("rh"),
        "phenotype",
        F.regexp_substr(F.col("phenotype"), F.lit(r"[+-]kell1")).alias("kell"),
    )


def _clean_candidates_sql() -> str:
    plain = [name for name, _ in CANDIDATE_FIELDS]
    cols = []
    for name in plain:
        if name == "gender":
            cols.append("CASE lower(trim(gender)) WHEN 'homme' THEN 'Homme' "
                        "WHEN 'femme' THEN 'Femme' END AS gender")
        elif name == "eligibility":
            cases = " ".join(f"WHEN '{label.lower()}' THEN '{label}'" for label in CLASS_ORDER)
            cols.append(f"CASE lower(trim(eligibility)) {cases} END AS eligibility")
        else:
            cols.append(name)
    answers = ", ".join(f"'{a}'" for a in ELIGIBLE_ANSWERS)
    cols.append(f"CAST(coalesce(lower(eligibility) IN ({answers}), false) AS INTEGER) AS is_eligible")
    return ("clean_candidates AS (SELECT " + ", ".join(cols)
            + " FROM (SELECT DISTINCT * FROM screenings))")


# DuckDB common-table expression giving the clean candidate rows.
CLEAN_CANDIDATES_CTE = _clean_candidates_sql()

# DuckDB common-table expression giving the clean donation rows.
CLEAN_DONATIONS_CTE = """clean_donations AS (
  WITH kept AS (SELECT * FROM donations WHERE age IS DISTINCT FROM 0),
  med AS (SELECT median(age) AS m FROM kept),
  parsed AS (
    SELECT kept.*, coalesce(age, (SELECT m FROM med)) AS age_filled,
      try_strptime(entry_time, '%m/%d/%Y %H:%M:%S') AS ts
    FROM kept)
  SELECT donation_id, donor_id, ts, CAST(ts AS DATE) AS donation_date,
    CAST(hour(ts) AS INTEGER) AS hour, gender, age_filled AS age,
    CASE WHEN age_filled >= 18 AND age_filled <= 25 THEN '18-25'
         WHEN age_filled > 25 AND age_filled <= 35 THEN '26-35'
         WHEN age_filled > 35 AND age_filled <= 45 THEN '36-45'
         WHEN age_filled > 45 AND age_filled <= 60 THEN '46-59' END AS age_group,
    donation_type, blood_group, right(blood_group, 1) AS rh, phenotype,
    nullif(regexp_extract(phenotype, '[+-]kell1'), '') AS kell
  FROM parsed)"""

CLEAN_CANDIDATES_SQL = f"WITH {CLEAN_CANDIDATES_CTE} SELECT * FROM clean_candidates"
