"""Dashboard and population reports over clean candidates and donations.

Every report is one scan followed by a hash aggregate with map-side partial
aggregation, so hot keys (one neighborhood holds a tenth of all forms, one
profession dominates) collapse to a single partial row per task before the
shuffle.  Ranking windows run only on the already aggregated rows, whose
size is bounded by the number of distinct groups, not by the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from donorlake.functions.columns import (BMI_CATEGORIES, DONOR_AGE_BINS, MODEL_AGE_BINS,
                                         POPULATION_AGE_BINS, bmi, bucketize, is_lower_oui, is_oui,
                                         pct, round_half_even, spec_labels)
from donorlake.schema import (CLASS_ORDER, CLEAN_CANDIDATE_COLUMNS, LABEL_ELIGIBLE, REASON_FLAGS)


def count_if(cond: Column) -> Column:
    return F.count_if(F.coalesce(cond, F.lit(False)))


def tally(cond: Column, weight: str | None = None) -> Column:
    """Rows for which ``cond`` holds; with ``weight``, each row stands for so many."""
    if weight is None:
        return count_if(cond)
    return F.coalesce(F.sum(F.when(cond, F.col(weight))), F.lit(0)).cast("bigint")


def rows_of(df: DataFrame, structs: list[Column]) -> DataFrame:
    """Turn the columns of an aggregated row into rows, one struct per row."""
    return df.select(F.inline(F.array(*structs)))


def merge_single_rows(*frames: DataFrame) -> DataFrame:
    """Fold single-row aggregates with disjoint columns into one row, without a join."""
    merged = frames[0]
    for frame in frames[1:]:
        merged = merged.unionByName(frame, allowMissingColumns=True)
    columns = []
    for frame in frames:
        columns += [c for c in frame.columns if c not in columns]
    return merged.agg(*[F.first(c, ignorenulls=True).alias(c) for c in columns])


def rank_over(order: list[Column], partition: list[str] | None = None) -> Column:
    w = Window.partitionBy(*partition) if partition else Window.partitionBy()
    return F.row_number().over(w.orderBy(*order)).cast("int")


def not_eligible(c: str = "eligibility") -> Column:
    return ~F.col(c).eqNullSafe(F.lit(LABEL_ELIGIBLE))


def is_eligible_label(c: str = "eligibility") -> Column:
    return F.col(c).eqNullSafe(F.lit(LABEL_ELIGIBLE))


# --- value counts, time series, cohort -------------------------------------------------

DONATION_CHART_COLUMNS = ["blood_group", "donation_type", "kell", "age_group"]
CANDIDATE_CHART_COLUMNS = ["gender", "eligibility"]


def _melt(df: DataFrame, columns: list[str]) -> DataFrame:
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
                      for c in columns])
    return df.select(F.inline(pairs))


def value_counts(donations: DataFrame, candidates: DataFrame) -> DataFrame:
    """Count and share of every non-null value of the charted columns."""
    melted = _melt(donations, DONATION_CHART_COLUMNS).unionByName(
        _melt(candidates, CANDIDATE_CHART_COLUMNS))
    counts = melted.where(F.col("value").isNotNull()).groupBy("column_name", "value").count()
    total = F.sum("count").over(Window.partitionBy("column_name"))
    return counts.select(
        "column_name", "value", "count", pct(F.col("count"), total).alias("share_pct"),
        rank_over([F.col("count").desc(), F.col("value").asc()], ["column_name"]).alias("rank"))


def daily_donations(donations: DataFrame) -> DataFrame:
    return (donations.where(F.col("donation_date").isNotNull()).groupBy("donation_date").count()
            .orderBy("donation_date"))


def filter_cohort(candidates: DataFrame, age_min=None, age_max=None, weight_min=None, weight_max=None,
                  gender="All", district="All", eligibility="All") -> DataFrame:
    """The dashboard cohort: inclusive age and weight ranges plus equality filters.

    Omitted bounds default to the whole-number range of the data, which every
    non-null value lies in, so they reduce to a null check and need no
    separate pass over the data.
    """
    cond = F.col("age").isNotNull() & F.col("weight").isNotNull()
    if age_min is not None:
        cond &= F.col("age") >= age_min
    if age_max is not None:
        cond &= F.col("age") <= age_max
    if weight_min is not None:
        cond &= F.col("weight") >= weight_min
    if weight_max is not None:
        cond &= F.col("weight") <= weight_max
    for column, value in (("gender", gender), ("residence_district", district),
                          ("eligibility", eligibility)):
        if value != "All":
            cond &= F.col(column) == F.lit(value)
    return candidates.where(cond)


def filter_bounds(candidates: DataFrame) -> DataFrame:
    return candidates.agg(
        F.floor(F.min("age")).cast("bigint").alias("age_min"),
        F.ceil(F.max("age")).cast("bigint").alias("age_max"),
        F.floor(F.min("weight")).cast("bigint").alias("weight_min"),
        F.ceil(F.max("weight")).cast("bigint").alias("weight_max"))


def district_counts(cohort: DataFrame) -> DataFrame:
    counts = cohort.groupBy("residence_district").count()
    return counts.select("residence_district", "count", rank_over(
        [F.col("count").desc(), F.col("residence_district").asc_nulls_last()]).alias("rank"))


def top_neighborhoods(cohort: DataFrame, district: str | None = None, k: int = 20) -> DataFrame:
    rows = cohort if district is None else cohort.where(F.col("residence_district") == F.lit(district))
    counts = rows.where(F.col("residence_neighborhood").isNotNull()).groupBy("residence_neighborhood").count()
    order = [F.col("count").desc(), F.col("residence_neighborhood").asc()]
    # A per-partition top-k merge, then ranks over the k rows only.
    top = counts.orderBy(*order).limit(k)
    return top.select("residence_neighborhood", "count", rank_over(order).alias("rank"))


# --- reason flags and conditions -------------------------------------------------------

def rejection_reason_counts(candidates: DataFrame) -> DataFrame:
    """How often each of the 19 reason flags reads exactly 'Oui' among non-eligible rows."""
    agg = candidates.where(not_eligible()).agg(*[count_if(is_oui(c)).alias(c) for c in REASON_FLAGS])
    rows = rows_of(agg, [F.struct(F.lit(c).alias("flag"), F.col(c).alias("count")) for c in REASON_FLAGS])
    return rows.select("flag", "count", rank_over([F.col("count").desc(), F.col("flag").asc()]).alias("rank"))


# Conditions named by the form's bracket text, and the four-condition variant.
PREVALENCE_EIGHT = [
    ("Porteur(HIV,hbs,hcv)", "total_ineligible_hiv_hbs_hcv"),
    ("Drepanocytaire", "total_ineligible_sickle_cell"),
    ("Diabetique", "total_ineligible_diabetes"),
    ("Hypertendus", "total_ineligible_hypertension"),
    ("Asthmatiques", "total_ineligible_asthma"),
    ("Cardiaque", "total_ineligible_heart_disease"),
    ("Tatoue", "total_ineligible_tattoo"),
    ("Scarifie", "total_ineligible_scarification"),
]
PREVALENCE_FOUR = [
    ("Hypertension", "total_ineligible_hypertension"),
    ("Diabetes", "total_ineligible_diabetes"),
    ("Heart Condition", "total_ineligible_heart_disease"),
    ("Low Hemoglobin", "ineligible_low_hemoglobin"),
]


def condition_prevalence(candidates: DataFrame) -> DataFrame:
    """% of all candidates whose lower-cased answer is 'oui', per condition."""
    columns = sorted({c for _, c in PREVALENCE_EIGHT + PREVALENCE_FOUR})
    agg = candidates.agg(F.count(F.lit(1)).alias("_n"), *[count_if(is_lower_oui(c)).alias(c) for c in columns])
    structs = []
    for variant, spec in (("eight", PREVALENCE_EIGHT), ("four", PREVALENCE_FOUR)):
        for pos, (name, column) in enumerate(spec):
            structs.append(F.struct(F.lit(variant).alias("variant"), F.lit(name).alias("condition"),
                                    pct(F.col(column), F.col("_n")).alias("pct"), F.lit(pos).alias("_pos")))
    rows = rows_of(agg, structs)
    return rows.select("variant", "condition", "pct", rank_over(
        [F.col("pct").desc_nulls_last(), F.col("_pos")], ["variant"]).alias("rank"))


TOP_REASONS = [
    ("Low Hemoglobin", "ineligible_low_hemoglobin"),
    ("Recent Donation", "ineligible_recent_donation"),
    ("Medication", "ineligible_antibiotics"),
    ("Recent STI", "ineligible_recent_sti"),
    ("Carrier HIV/HBS/HCV", "total_ineligible_hiv_hbs_hcv"),
    ("Sickle Cell", "total_ineligible_sickle_cell"),
    ("Diabetes", "total_ineligible_diabetes"),
    ("Hypertension", "total_ineligible_hypertension"),
    ("Asthma", "total_ineligible_asthma"),
    ("Heart Condition", "total_ineligible_heart_disease"),
]


def top_rejection_reasons(candidates: DataFrame, k: int = 5) -> DataFrame:
    """The k most common recorded reasons among non-eligible rows, by rounded %."""
    agg = candidates.where(not_eligible()).agg(
        F.count(F.lit(1)).alias("_n"), *[count_if(is_lower_oui(c)).alias(c) for _, c in TOP_REASONS])
    rows = rows_of(agg, [F.struct(F.lit(name).alias("reason"), pct(F.col(c), F.col("_n")).alias("raw"),
                                  F.lit(pos).alias("_pos")) for pos, (name, c) in enumerate(TOP_REASONS)])
    kept = rows.where(F.col("raw") > 0).withColumn("pct", round_half_even(F.col("raw"), 1))
    ranked = kept.select("reason", "pct", rank_over([F.col("pct").desc(), F.col("_pos")]).alias("rank"))
    return ranked.where(F.col("rank") <= k)


def eligibility_by_condition(candidates: DataFrame) -> DataFrame:
    label = F.col("eligibility")
    aggs = []
    for c in REASON_FLAGS:
        has = is_oui(c)
        aggs += [count_if(has & (label == LABEL_ELIGIBLE)).alias(f"{c}__e"),
                 count_if(has & label.isNotNull() & (label != LABEL_ELIGIBLE)).alias(f"{c}__n"),
                 count_if(has & label.isNull()).alias(f"{c}__u")]
    agg = candidates.agg(*aggs)
    rows = rows_of(agg, [F.struct(
        F.lit(c).alias("flag"), F.col(f"{c}__e").alias("eligible"), F.col(f"{c}__n").alias("not_eligible"),
        F.col(f"{c}__u").alias("unlabelled"),
        (F.col(f"{c}__e") + F.col(f"{c}__n") + F.col(f"{c}__u")).alias("total")) for c in REASON_FLAGS])
    return rows


# --- demographics -----------------------------------------------------------------------

def age_demographics(candidates: DataFrame, weight: str | None = None) -> DataFrame:
    """Share of each population age bin and its eligible rate; all bins listed."""
    binned = candidates.select(bucketize(F.col("age"), POPULATION_AGE_BINS).alias("b"),
                               is_eligible_label().alias("e"), *([weight] if weight else []))
    labels = spec_labels(POPULATION_AGE_BINS)
    aggs = [tally(F.col("b").isNotNull(), weight).alias("_n")]
    for i, label in enumerate(labels):
        aggs += [tally(F.col("b") == label, weight).alias(f"n{i}"),
                 tally((F.col("b") == label) & F.col("e"), weight).alias(f"e{i}")]
    agg = binned.agg(*aggs)
    return rows_of(agg, [F.struct(F.lit(label).alias("age_bin"),
                                  pct(F.col(f"n{i}"), F.col("_n")).alias("share_pct"),
                                  pct(F.col(f"e{i}"), F.col(f"n{i}")).alias("eligible_pct"))
                         for i, label in enumerate(labels)])


def gender_demographics(candidates: DataFrame) -> DataFrame:
    counts = (candidates.where(F.col("gender").isNotNull()).groupBy("gender")
              .agg(F.count(F.lit(1)).alias("n"), count_if(is_eligible_label()).alias("e")))
    total = F.sum("n").over(Window.partitionBy())
    return counts.select("gender", pct(F.col("n"), total).alias("share_pct"),
                         pct(F.col("e"), F.col("n")).alias("eligible_pct"))


def eligibility_distribution(candidates: DataFrame) -> DataFrame:
    agg = candidates.agg(F.count("eligibility").alias("_n"),
                         *[count_if(F.col("eligibility") == lab).alias(f"l{i}")
                           for i, lab in enumerate(CLASS_ORDER)])
    order = [CLASS_ORDER[1], CLASS_ORDER[2], CLASS_ORDER[0]]
    return rows_of(agg, [F.struct(F.lit(lab).alias("label"),
                                  pct(F.col(f"l{CLASS_ORDER.index(lab)}"), F.col("_n")).alias("pct"))
                         for lab in order])


def _rate_a(e: Column, labelled: Column) -> Column:
    return F.coalesce(F.try_divide(e.cast("double"), labelled.cast("double")), F.lit(0.0))


def demographics_impact(candidates: DataFrame) -> DataFrame:
    """High- and low-risk age, gender and BMI groups from eligible rates."""
    age, b, label = F.col("age"), bmi(), F.col("eligibility")
    elig = label == LABEL_ELIGIBLE
    groups = {
        "old": age > 60, "mid": (age >= 25) & (age <= 45),
        "bmi_normal": (b >= 18.5) & (b < 25), "bmi_low": b < 18.5, "bmi_high": b >= 30,
    }
    aggs = []
    for name, cond in groups.items():
        aggs += [count_if(cond & elig).alias(f"{name}_e"), count_if(cond & label.isNotNull()).alias(f"{name}_l")]
    for name, g in (("f", "Femme"), ("m", "Homme")):
        aggs += [count_if((F.col("gender") == g) & elig).alias(f"{name}_e"),
                 count_if(F.col("gender") == g).alias(f"{name}_n")]
    agg = candidates.agg(*aggs)
    rate = {n: _rate_a(F.col(f"{n}_e"), F.col(f"{n}_l")) for n in groups}
    rate_f = F.try_divide(F.col("f_e").cast("double"), F.col("f_n").cast("double"))
    rate_m = F.try_divide(F.col("m_e").cast("double"), F.col("m_n").cast("double"))
    bmi_normal_wins = rate["bmi_normal"] > F.greatest(rate["bmi_low"], rate["bmi_high"])
    return agg.select(
        F.when(rate["old"] < 0.5, F.lit(">60")).otherwise(F.lit(">50")).alias("age_high_risk"),
        F.when(rate["mid"] > 0.6, F.lit("25-45")).otherwise(F.lit("18-35")).alias("age_low_risk"),
        F.when(F.coalesce(rate_f < rate_m, F.lit(False)), F.lit("Female")).otherwise(F.lit("Male"))
        .alias("gender_high_risk"),
        F.when(F.coalesce(rate_m > rate_f, F.lit(False)), F.lit("Male")).otherwise(F.lit("Female"))
        .alias("gender_low_risk"),
        F.when(bmi_normal_wins, F.lit("<18.5 or >30")).otherwise(F.lit("Extreme ranges")).alias("bmi_high_risk"),
        F.when(bmi_normal_wins, F.lit("18.5-25")).otherwise(F.lit("Normal range")).alias("bmi_low_risk"))


def gender_eligibility_crosstab(candidates: DataFrame, weight: str | None = None) -> DataFrame:
    """Gender by outcome as row percentages over the full grid of present values."""
    rows = candidates.where(F.col("gender").isNotNull() & F.col("eligibility").isNotNull())
    wide = rows.groupBy("gender").pivot("eligibility", CLASS_ORDER).agg(
        F.sum(weight) if weight else F.count(F.lit(1)))
    long = wide.select("gender", F.inline(F.array(*[
        F.struct(F.lit(lab).alias("eligibility"), F.coalesce(F.col(f"`{lab}`"), F.lit(0)).cast("bigint")
                 .alias("count")) for lab in CLASS_ORDER])))
    label_total = F.sum("count").over(Window.partitionBy("eligibility"))
    gender_total = F.sum("count").over(Window.partitionBy("gender"))
    return (long.select("gender", "eligibility", "count", label_total.alias("_lt"),
                        pct(F.col("count"), gender_total).alias("pct"))
            .where(F.col("_lt") > 0).drop("_lt"))


def repeat_donation_rate(candidates: DataFrame) -> DataFrame:
    dims = F.array(
        F.struct(F.lit("gender").alias("dimension"), F.col("gender").alias("grp")),
        F.struct(F.lit("age_bin").alias("dimension"), bucketize(F.col("age"), POPULATION_AGE_BINS).alias("grp")),
        F.struct(F.lit("residence_district").alias("dimension"), F.col("residence_district").alias("grp")))
    melted = candidates.select(is_oui("has_donated_before").alias("repeat"), F.inline(dims))
    counts = (melted.where(F.col("grp").isNotNull()).groupBy("dimension", "grp")
              .agg(F.count(F.lit(1)).alias("candidates"), count_if(F.col("repeat")).alias("r")))
    return counts.select("dimension", "grp", "candidates", pct(F.col("r"), F.col("candidates")).alias("repeat_pct"))


# --- subsets, bins, profile columns -------------------------------------------------------

def named_subset_sizes(candidates: DataFrame) -> DataFrame:
    b = bmi()
    subsets = [
        ("eligible", is_eligible_label()),
        ("not_eligible", not_eligible()),
        ("age_16_80", F.col("age").between(16, 80)),
        ("bmi_15_40", b.between(15, 40)),
        ("has_feedback", F.col("other_total_ineligible_reasons").isNotNull()),
    ]
    agg = candidates.agg(F.count(F.lit(1)).alias("_n"), *[count_if(c).alias(n) for n, c in subsets])
    return rows_of(agg, [F.struct(F.lit(n).alias("subset"), F.col(n).alias("rows"),
                                  pct(F.col(n), F.col("_n")).alias("pct")) for n, _ in subsets])


def candidate_bins(candidates: DataFrame) -> DataFrame:
    b = bmi()
    age = F.col("age")
    return candidates.select(
        "candidate_id", b.alias("bmi"), bucketize(age, DONOR_AGE_BINS).alias("donor_age_bin"),
        bucketize(age, POPULATION_AGE_BINS).alias("population_age_bin"),
        bucketize(age, MODEL_AGE_BINS).alias("model_age_bin"),
        bucketize(b, BMI_CATEGORIES).alias("bmi_category"))


PROFILE_CANDIDATE_COLUMNS = ["candidate_id", "age", "height", "weight", "hemoglobin_level", "is_eligible"]


def select_profile_columns(candidates: DataFrame, drop=("candidate_id",), min_fill: float = 0.5,
                           columns=PROFILE_CANDIDATE_COLUMNS, unique=("candidate_id",)) -> DataFrame:
    """Which numeric columns are worth profiling: not dropped, not near-binary, well filled.

    Columns in ``unique`` hold no value twice, so a plain count serves and no id is shuffled.
    """
    agg = candidates.agg(F.count(F.lit(1)).alias("_n"),
                         *[(F.count(c) if c in unique else F.count_distinct(c)).alias(f"{c}__d") for c in columns],
                         *[F.count(F.col(c)).alias(f"{c}__f") for c in columns])
    rows = rows_of(agg, [F.struct(
        F.lit(c).alias("column_name"), F.col(f"{c}__d").alias("distinct_count"),
        F.try_divide(F.col(f"{c}__f").cast("double"), F.col("_n").cast("double")).alias("fill_ratio"),
        F.lit(c in drop).alias("_dropped")) for c in columns])
    return rows.select("column_name", "distinct_count", "fill_ratio",
                       ((~F.col("_dropped")) & (F.col("distinct_count") > 2)
                        & F.coalesce(F.col("fill_ratio") >= min_fill, F.lit(False))).alias("kept"))


def preview_rows(candidates: DataFrame, n: int = 5) -> DataFrame:
    first = candidates.orderBy("candidate_id").limit(n)
    return first.select(*CLEAN_CANDIDATE_COLUMNS, rank_over([F.col("candidate_id")]).alias("rank"))


# Filter and form choices: field name, source column, whether it is lower-cased.
DISTINCT_FIELDS = [
    ("gender", "gender", False), ("residence_district", "residence_district", False),
    ("eligibility", "eligibility", False), ("profession_lower", "profession", True),
    ("district_lower", "residence_district", True),
    ("neighborhood_lower", "residence_neighborhood", True),
]


def distinct_values(candidates: DataFrame) -> DataFrame:
    melted = candidates.select(F.inline(F.array(*[
        F.struct(F.lit(f).alias("field"), (F.lower(F.col(c)) if low else F.col(c)).alias("value"))
        for f, c, low in DISTINCT_FIELDS])))
    values = melted.where(F.col("value").isNotNull()).distinct()
    return values.select("field", "value", rank_over([F.col("value")], ["field"]).alias("rank"))


# --- overview and deferrals -------------------------------------------------------------------

def dashboard_overview(candidates: DataFrame, raw_donations: DataFrame, weight: str | None = None) -> DataFrame:
    """Headline counts and shares; donations are counted before any age cleaning."""
    zero = F.lit(0).cast("bigint")
    c_side = candidates.agg(tally(F.lit(True), weight).alias("candidates")).select(
        "candidates", *[zero.alias(n) for n in ("donations", "m", "f", "b", "fa")])
    d_side = raw_donations.agg(
        tally(F.lit(True), weight).alias("donations"),
        tally(F.col("gender") == "M", weight).alias("m"), tally(F.col("gender") == "F", weight).alias("f"),
        tally(F.col("donation_type") == "B", weight).alias("b"), tally(F.col("donation_type") == "F", weight).alias("fa"),
    ).select(zero.alias("candidates"), "donations", "m", "f", "b", "fa")
    # Two single-row aggregates folded into one row by a union and a sum.
    both = c_side.unionByName(d_side).agg(*[F.sum(n).alias(n) for n in
                                            ("candidates", "donations", "m", "f", "b", "fa")])
    return both.select(
        "candidates", "donations", pct(F.col("donations"), F.col("candidates")).alias("conversion_pct"),
        pct(F.col("m"), F.col("donations")).alias("male_pct"), pct(F.col("f"), F.col("donations")).alias("female_pct"),
        pct(F.col("b"), F.col("donations")).alias("voluntary_pct"),
        pct(F.col("fa"), F.col("donations")).alias("family_pct"))


def district_deferral_summary(verdicts: DataFrame, gate_rules) -> DataFrame:
    """Per district and verdict: candidates and the leading deferral rule."""
    return deferral_summary(verdicts, gate_rules, "residence_district")


def deferral_summary(verdicts: DataFrame, gate_rules, key: str) -> DataFrame:
    """Per ``key`` value and verdict: candidates and the leading deferral rule.

    One grouped pass counts, for every gate rule, the candidates whose rule
    list holds it; the leader is the largest count, ties by gate order.
    """
    verdict = F.coalesce(F.col("verdict"), F.lit("Undecided"))
    counts = verdicts.groupBy(key, verdict.alias("verdict")).agg(
        F.count(F.lit(1)).alias("candidates"),
        *[count_if(F.array_contains(F.col("rules"), r.name)).alias(f"r_{r.name}") for r in gate_rules])
    best = F.greatest(*[F.struct(F.col(f"r_{r.name}").alias("n"), F.lit(-r.gate).alias("g"),
                                 F.lit(r.name).alias("rule")) for r in gate_rules])
    return counts.select(
        key, "verdict", "candidates",
        F.when(best["n"] > 0, best["rule"]).alias("leading_rule"),
        F.when(best["n"] > 0, best["n"]).cast("bigint").alias("leading_count"))
