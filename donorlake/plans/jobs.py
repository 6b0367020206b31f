"""Runnable jobs: each takes a session and the folder holding the input tables.

A job reads the tables it needs (through the shared clean tables where the
work calls for clean rows), composes the operators and returns a lazy
DataFrame.  Jobs that must write (ingest, export, streams, model training)
write under the session's work folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from donorlake.functions.rules import GATE_ORDER
from donorlake.operators import clean, donations as history, eligibility, reports, requests
from donorlake.plans.store import materialize
from donorlake.schema import DEFAULT_AS_OF
from donorlake.sources.tables import read_table, table_path


# --- shared clean tables -------------------------------------------------------------------

def candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean candidates, written once per version of the screenings table."""
    return materialize(spark, "clean_candidates", [table_path(data_dir, "screenings")],
                       lambda: clean.clean_candidates(read_table(spark, data_dir, "screenings")))


def donations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean donations, written once per version of the donation register."""
    return materialize(spark, "clean_donations", [table_path(data_dir, "donations")],
                       lambda: clean.clean_donations(read_table(spark, data_dir, "donations")))


def ingest_screening_forms(spark: SparkSession, data_dir: str) -> DataFrame:
    """The written clean candidate table: one row per form id, canonical labels."""
    return candidates(spark, data_dir).select(*clean.CLEAN_CANDIDATE_COLUMNS)


def ingest_donation_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """The written clean donation table: parsed times, filled ages, Rh, Kell, age group."""
    return donations(spark, data_dir).select(*clean.DONATION_COLUMNS)


# --- per-candidate screening ------------------------------------------------------------------

def screening_features(spark, data_dir, as_of=DEFAULT_AS_OF):
    """Model features of every clean candidate: answer flags, BMI, markers, recency, risk."""
    return eligibility.screening_features(candidates(spark, data_dir), as_of)


def menstrual_flag(spark, data_dir, as_of=DEFAULT_AS_OF):
    """Days since the last period and the recent-period answer for women."""
    return eligibility.menstrual_flag(candidates(spark, data_dir), as_of)


def screening_warnings(spark, data_dir, as_of=DEFAULT_AS_OF):
    """Intake-form warnings per candidate, in display order."""
    return eligibility.screening_warnings(candidates(spark, data_dir), as_of)


def ineligibility_reasons(spark, data_dir, as_of=DEFAULT_AS_OF):
    """Every firing screening rule per candidate, most severe first."""
    return eligibility.ineligibility_reasons(candidates(spark, data_dir), as_of)


def rule_verdict(spark, data_dir, as_of=DEFAULT_AS_OF):
    """Verdict, fixed probabilities and deciding rules from the gating rules alone."""
    return eligibility.rule_verdict(candidates(spark, data_dir), as_of)


def donor_profile(spark, data_dir, as_of=DEFAULT_AS_OF):
    """Age, health and donation-history profile labels per candidate."""
    return eligibility.donor_profile(candidates(spark, data_dir), as_of)


def eligibility_timeline(spark, data_dir, as_of=DEFAULT_AS_OF):
    """Days to wait and renewed-eligibility dates for non-permanent reasons."""
    return eligibility.eligibility_timeline(candidates(spark, data_dir), as_of)


def improvement_tips(spark, data_dir, as_of=DEFAULT_AS_OF):
    """Up to five improvement tips per candidate, one per category."""
    return eligibility.improvement_tips(candidates(spark, data_dir), as_of)


def explain_reasons(spark, data_dir, as_of=DEFAULT_AS_OF):
    """One row per candidate and reason with an explanation and severity band."""
    return eligibility.explain_reasons(ineligibility_reasons(spark, data_dir, as_of))


def district_deferral_summary(spark, data_dir, as_of=DEFAULT_AS_OF):
    """Per district: candidates by gate verdict and the leading deferral rule."""
    cands = candidates(spark, data_dir)
    v = eligibility.verdict_columns(as_of)
    verdicts = cands.select("residence_district", v["verdict"].alias("verdict"), v["rules"].alias("rules"))
    return reports.district_deferral_summary(verdicts, GATE_ORDER)


def screening_drift(spark, data_dir, as_of=DEFAULT_AS_OF):
    """Per form-fill month: candidates by gate verdict and the leading deferral rule.

    Shows how rule outcomes move over the campaign; forms without a fill date
    form their own (null) month.
    """
    cands = candidates(spark, data_dir)
    v = eligibility.verdict_columns(as_of)
    verdicts = cands.select(F.trunc(F.col("form_fill_date"), "month").alias("form_month"),
                            v["verdict"].alias("verdict"), v["rules"].alias("rules"))
    summary = reports.deferral_summary(verdicts, GATE_ORDER, "form_month")
    share = F.col("candidates") * F.lit(100.0) / F.sum("candidates").over(Window.partitionBy("form_month"))
    return summary.select("form_month", "verdict", "candidates", share.alias("share_pct"), "leading_rule",
                          "leading_count")


# --- reports ------------------------------------------------------------------------------------

def value_counts(spark, data_dir):
    """Counts and shares of the charted donation and candidate categories."""
    return reports.value_counts(donations(spark, data_dir), candidates(spark, data_dir))


def daily_donations(spark, data_dir):
    """Donations per calendar day."""
    return reports.daily_donations(donations(spark, data_dir))


def filter_cohort(spark, data_dir, **filters):
    """The dashboard cohort under inclusive ranges and equality filters."""
    return reports.filter_cohort(candidates(spark, data_dir), **filters)


def filter_bounds(spark, data_dir):
    """Whole-number age and weight bounds of the cohort filters."""
    return reports.filter_bounds(candidates(spark, data_dir))


def district_counts(spark, data_dir, **filters):
    """Cohort size per residence district, ranked."""
    return reports.district_counts(filter_cohort(spark, data_dir, **filters))


def top_neighborhoods(spark, data_dir, district=None, **filters):
    """The twenty largest neighborhoods of the cohort, optionally in one district."""
    return reports.top_neighborhoods(filter_cohort(spark, data_dir, **filters), district)


def rejection_reason_counts(spark, data_dir):
    """How often each recorded reason flag reads 'Oui' among non-eligible candidates."""
    return reports.rejection_reason_counts(candidates(spark, data_dir))


def condition_prevalence(spark, data_dir):
    """Prevalence of chronic and body-art conditions over all candidates."""
    return reports.condition_prevalence(candidates(spark, data_dir))


def top_rejection_reasons(spark, data_dir):
    """The five most common recorded reasons among non-eligible candidates."""
    return reports.top_rejection_reasons(candidates(spark, data_dir))


def eligibility_by_condition(spark, data_dir):
    """Outcome counts among candidates with each recorded condition."""
    return reports.eligibility_by_condition(candidates(spark, data_dir))


def age_demographics(spark, data_dir):
    """Share and eligible rate of each population age bin."""
    return reports.age_demographics(candidates(spark, data_dir))


def gender_demographics(spark, data_dir):
    """Share and eligible rate of each gender."""
    return reports.gender_demographics(candidates(spark, data_dir))


def eligibility_distribution(spark, data_dir):
    """Share of each outcome among labelled candidates."""
    return reports.eligibility_distribution(candidates(spark, data_dir))


def demographics_impact(spark, data_dir):
    """High- and low-risk age, gender and BMI groups from eligible rates."""
    return reports.demographics_impact(candidates(spark, data_dir))


def gender_eligibility_crosstab(spark, data_dir):
    """Gender by outcome as row percentages."""
    return reports.gender_eligibility_crosstab(candidates(spark, data_dir))


def repeat_donation_rate(spark, data_dir):
    """Share of repeat donors by gender, age bin and district."""
    return reports.repeat_donation_rate(candidates(spark, data_dir))


def named_subset_sizes(spark, data_dir):
    """Sizes of the named candidate populations the reports use."""
    return reports.named_subset_sizes(candidates(spark, data_dir))


def candidate_bins(spark, data_dir):
    """Age bins and BMI category of every candidate."""
    return reports.candidate_bins(candidates(spark, data_dir))


def select_profile_columns(spark, data_dir, drop=("candidate_id",), min_fill=0.5):
    """Which numeric candidate columns are worth profiling."""
    return reports.select_profile_columns(candidates(spark, data_dir), drop, min_fill)


def preview_rows(spark, data_dir):
    """The first five clean candidates by id."""
    return reports.preview_rows(candidates(spark, data_dir))


def distinct_values(spark, data_dir):
    """Distinct values behind the dashboard's filter and form choices."""
    return reports.distinct_values(candidates(spark, data_dir))


def dashboard_overview(spark, data_dir):
    """Headline counts, conversion and donation shares."""
    return reports.dashboard_overview(candidates(spark, data_dir), read_table(spark, data_dir, "donations"))


def population_demographics(spark, data_dir):
    """Age-bin and gender shares with eligible rates, and four-condition prevalence."""
    cands = candidates(spark, data_dir)
    age = reports.age_demographics(cands).select(
        F.lit("age").alias("section"), F.col("age_bin").alias("category"), "share_pct", "eligible_pct")
    gender = reports.gender_demographics(cands).select(
        F.lit("gender").alias("section"), F.col("gender").alias("category"), "share_pct", "eligible_pct")
    cond = (reports.condition_prevalence(cands).where(F.col("variant") == "four")
            .select(F.lit("condition").alias("section"), F.col("condition").alias("category"),
                    F.col("pct").alias("share_pct"), F.lit(None).cast("double").alias("eligible_pct")))
    return age.unionByName(gender).unionByName(cond)


def eligibility_stats(spark, data_dir):
    """Label distribution, top rejection reasons and demographic risk labels."""
    cands = candidates(spark, data_dir)
    null_s, null_d, null_i = (F.lit(None).cast("string"), F.lit(None).cast("double"),
                              F.lit(None).cast("int"))
    dist = reports.eligibility_distribution(cands).select(
        F.lit("distribution").alias("section"), F.col("label").alias("item"), F.col("pct").alias("value"),
        null_s.alias("label"), null_i.alias("rank"))
    top = reports.top_rejection_reasons(cands).select(
        F.lit("top_reason").alias("section"), F.col("reason").alias("item"), F.col("pct").alias("value"),
        null_s.alias("label"), F.col("rank"))
    impact_row = reports.demographics_impact(cands)
    fields = impact_row.columns
    impact = impact_row.select(F.inline(F.array(*[
        F.struct(F.lit("impact").alias("section"), F.lit(f).alias("item"), null_d.alias("value"),
                 F.col(f).alias("label"), null_i.alias("rank")) for f in fields])))
    return dist.unionByName(top).unionByName(impact)


def validate_screening_requests(spark, data_dir):
    """Error codes of every distinct screening request body."""
    return requests.validate_requests(read_table(spark, data_dir, "screening_requests"))


def donor_recall_list(spark, data_dir, as_of=DEFAULT_AS_OF):
    """Every known donor with the date from which they may give again."""
    return history.donor_recall_list(read_table(spark, data_dir, "donations"), as_of)


def outcome_audit(spark, data_dir):
    """Screening forms whose recorded outcome contradicts the medical rules."""
    return eligibility.outcome_audit(candidates(spark, data_dir))
