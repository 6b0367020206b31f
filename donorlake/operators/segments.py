"""Donor segmentation: coded categories, z-scores, k-means segments, ideal profile."""

from __future__ import annotations

from pyspark.ml.feature import StringIndexer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from donorlake.functions.lookups import bounded_broadcast
from donorlake.operators.peers import fit_centres, nearest_centre
from donorlake.operators.reports import merge_single_rows, rank_over
from donorlake.operators.stats import modal_values
from donorlake.schema import LABEL_ELIGIBLE

OTHER_GROUP = "Autres"


def profession_lookup(groups: DataFrame) -> DataFrame:
    """One group per profession: a profession listed twice keeps its highest-position row."""
    return groups.groupBy("profession").agg(
        F.max_by("profession_group", "list_position").alias("profession_group"))


def group_professions(candidates: DataFrame, groups: DataFrame) -> DataFrame:
    """Attach the profession group by exact match; anything unmatched is 'Autres'."""
    lookup = bounded_broadcast(profession_lookup(groups))
    joined = candidates.join(lookup, "profession", "left")
    group = F.when((F.col("profession").isNull()) | (F.col("profession") == ""), F.lit(OTHER_GROUP)) \
        .otherwise(F.coalesce(F.col("profession_group"), F.lit(OTHER_GROUP)))
    return joined.withColumn("profession_group", group)


ENCODED = [("education_level", "education_code"), ("gender", "gender_code"),
           ("marital_status", "marital_code"), ("profession_group", "profession_group_code")]


def label_encode(rows: DataFrame) -> DataFrame:
    """Codes by position in ascending order of the distinct non-null values; null codes one above.

    StringIndexer collects only the distinct values of each column (a
    vocabulary, not the data) and maps rows inside the task.
    """
    indexer = StringIndexer(inputCols=[c for c, _ in ENCODED], outputCols=[f"{o}_idx" for _, o in ENCODED],
                            stringOrderType="alphabetAsc", handleInvalid="keep")
    coded = indexer.fit(rows).transform(rows)
    return coded.select("*", *[F.col(f"{o}_idx").cast("int").alias(o) for _, o in ENCODED]).drop(
        *[f"{o}_idx" for _, o in ENCODED])


Z_COLUMNS = [("age", "age_z"), ("weight", "weight_z"), ("hemoglobin_level", "hemoglobin_z")]


def population_moments(rows: DataFrame, columns: list[str]) -> dict[str, tuple[float, float]]:
    """Mean and population standard deviation per column: one small aggregate row."""
    agg = rows.agg(*[F.avg(F.col(c).cast("double")).alias(f"{c}__m") for c in columns],
                   *[F.stddev_pop(F.col(c).cast("double")).alias(f"{c}__s") for c in columns]).first()
    return {c: (agg[f"{c}__m"], agg[f"{c}__s"]) for c in columns}


def zscore(c: str, moments: dict[str, tuple[float, float]]) -> Column:
    mean, std = moments[c]
    if mean is None or not std:
        return F.lit(None).cast("double")
    return (F.col(c).cast("double") - F.lit(mean)) / F.lit(std)


def standardize_features(rows: DataFrame) -> DataFrame:
    moments = population_moments(rows, [c for c, _ in Z_COLUMNS])
    return rows.select("candidate_id", *[zscore(c, moments).alias(z) for c, z in Z_COLUMNS])


SEGMENT_INPUTS = ["age", "weight", "hemoglobin_level", "education_code", "gender_code", "marital_code",
                  "profession_group_code"]


def segment_rows(candidates_with_groups: DataFrame) -> DataFrame:
    """Eligible candidates with age, weight and hemoglobin present."""
    return candidates_with_groups.where(
        F.col("eligibility").eqNullSafe(F.lit(LABEL_ELIGIBLE)) & F.col("age").isNotNull()
        & F.col("weight").isNotNull() & F.col("hemoglobin_level").isNotNull())


def segment_donors(rows: DataFrame, k: int = 4, seed: int = 42, starts: int = 10) -> tuple[DataFrame, list]:
    """K-means segments on scaled measures and coded categories; best of several seeded starts.

    Returns the rows with ``cluster_id`` (numbered by size descending, ties by
    the smaller centre) and the ordered centres in scaled space.
    """
    scaled, zcols = scaled_segment_inputs(rows)
    ordered = fit_centres(scaled.select(*zcols), k, [seed + i for i in range(starts)])
    assigned = scaled.withColumn("cluster_id", nearest_centre([F.col(c) for c in zcols], ordered))
    return assigned, ordered


def scaled_segment_inputs(rows: DataFrame) -> tuple[DataFrame, list[str]]:
    """Coded categories and measures, each as a population z-score over ``rows``."""
    coded = label_encode(rows)
    moments = population_moments(coded, SEGMENT_INPUTS)
    # A constant input has no spread; it carries no information and scales to 0.
    scaled = coded.select("*", *[F.coalesce(zscore(c, moments), F.lit(0.0)).alias(f"{c}__z")
                                 for c in SEGMENT_INPUTS])
    return scaled, [f"{c}__z" for c in SEGMENT_INPUTS]


def assign_segments(rows: DataFrame, centres: list[list[float]]) -> DataFrame:
    """Each row's nearest segment centre, ties to the lower cluster id."""
    scaled, zcols = scaled_segment_inputs(rows)
    return scaled.withColumn("cluster_id", nearest_centre([F.col(c) for c in zcols], centres))


def dominant_segment(segmented: DataFrame) -> DataFrame:
    sizes = segmented.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("size"))
    total = F.sum("size").over(Window.partitionBy())
    ranked = sizes.select("cluster_id", "size", (F.col("size") * F.lit(100.0) / total).alias("share_pct"),
                          rank_over([F.col("size").desc(), F.col("cluster_id")]).alias("_r"))
    return ranked.select(F.col("cluster_id").cast("int").alias("cluster_id"), "size", "share_pct",
                         (F.col("_r") == 1).alias("dominant"))


def _range_text(low: Column, high: Column, integer: bool) -> Column:
    def fmt(x: Column) -> Column:
        return x.cast("bigint").cast("string") if integer else F.regexp_replace(F.format_number(x, 1), ",", "")
    return F.when(low.isNotNull(), F.concat(fmt(low), F.lit("-"), fmt(high)))


def ideal_donor_profile(segment: DataFrame) -> DataFrame:
    """Describe the largest segment: rounded means, modal categories, modal value spans."""
    summary = segment.agg(
        F.count(F.lit(1)).alias("cluster_size"),
        F.rint(F.avg("age")).cast("bigint").alias("mean_age"),
        F.rint(F.avg("weight")).cast("bigint").alias("mean_weight"),
        F.rint(F.avg("hemoglobin_level")).cast("bigint").alias("mean_hemoglobin"),
        *[F.mode(F.col(c), True).alias(c) for c in ("education_level", "gender", "marital_status",
                                                    "profession_group")])
    spans = modal_values(segment).groupBy().agg(*[
        F.min(F.when(F.col("measure") == m, F.col("value"))).alias(f"{m}_lo") for m in ("age", "weight", "hemoglobin")
    ], *[F.max(F.when(F.col("measure") == m, F.col("value"))).alias(f"{m}_hi") for m in ("age", "weight", "hemoglobin")])
    return merge_single_rows(summary, spans).select(
        "cluster_size", "mean_age", "mean_weight", "mean_hemoglobin", "education_level", "gender",
        "marital_status", "profession_group",
        _range_text(F.col("age_lo"), F.col("age_hi"), True).alias("age_range"),
        _range_text(F.col("weight_lo"), F.col("weight_hi"), False).alias("weight_range"),
        _range_text(F.col("hemoglobin_lo"), F.col("hemoglobin_hi"), False).alias("hemoglobin_range"))

