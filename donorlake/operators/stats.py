"""Statistical summaries of candidate measures.

Summaries are global or few-group aggregates: each task folds its rows into
partial buffers (sums, min/max, value-count maps for exact quantiles) and
only those small buffers cross the shuffle.  Exact quantiles keep one count
per distinct value, which suits ages and lab values; very wide domains
should use ``approx_describe_numeric``.  Per-value work (KDE, histograms)
joins the data against a grid of fixed, small size that is broadcast.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from donorlake.functions.columns import bmi, round_half_even
from donorlake.operators.reports import rows_of

NUMERIC_MEASURES = ["age", "height", "weight", "hemoglobin_level"]
QUARTILES = [0.25, 0.5, 0.75]


def _summary(df: DataFrame, columns: list[str], quantiles) -> DataFrame:
    aggs = []
    for c in columns:
        v = F.col(c).cast("double")
        aggs += [F.count(v).alias(f"{c}__n"), F.avg(v).alias(f"{c}__mean"),
                 F.stddev_samp(v).alias(f"{c}__std"), F.min(v).alias(f"{c}__min"),
                 F.max(v).alias(f"{c}__max"), quantiles(v).alias(f"{c}__q")]
    agg = df.agg(*aggs)
    return rows_of(agg, [F.struct(
        F.lit(c).alias("column_name"), F.col(f"{c}__n").alias("count"), F.col(f"{c}__mean").alias("mean"),
        F.when(F.col(f"{c}__n") >= 2, F.col(f"{c}__std")).alias("std"), F.col(f"{c}__min").alias("min"),
        F.col(f"{c}__q")[0].alias("q25"), F.col(f"{c}__q")[1].alias("q50"), F.col(f"{c}__q")[2].alias("q75"),
        F.col(f"{c}__max").alias("max")) for c in columns])


def describe_numeric(candidates: DataFrame, columns=NUMERIC_MEASURES) -> DataFrame:
    """Count, mean, sample std, min, linearly interpolated quartiles and max."""
    return _summary(candidates, columns,
                    lambda v: F.percentile(v, F.array(*[F.lit(q) for q in QUARTILES])))


def approx_describe_numeric(candidates: DataFrame, columns=NUMERIC_MEASURES, accuracy: int = 10000) -> DataFrame:
    """As describe_numeric, with quartiles from a mergeable quantile sketch.

    The sketch's rank error is at most 1/accuracy of the count, so memory per
    task stays bounded however wide the value domain is.
    """
    return _summary(candidates, columns,
                    lambda v: F.percentile_approx(v, F.array(*[F.lit(q) for q in QUARTILES]), accuracy))


def column_profile(candidates: DataFrame) -> DataFrame:
    """Type, present and missing counts of every column, in table order."""
    fields = candidates.schema.fields
    agg = candidates.agg(F.count(F.lit(1)).alias("__n"),
                         *[F.count(F.col(f"`{f.name}`")).alias(f"c{i}") for i, f in enumerate(fields)])
    return rows_of(agg, [F.struct(
        F.lit(i + 1).alias("position"), F.lit(f.name).alias("column_name"),
        F.lit(f.dataType.simpleString()).alias("data_type"), F.col(f"c{i}").alias("non_null"),
        (F.col("__n") - F.col(f"c{i}")).alias("null_count")) for i, f in enumerate(fields)])


# Histogram specs: name, value expression, group expression, bin count.
def histogram_specs():
    label = F.col("eligibility")
    gender = F.col("gender")
    return [
        ("hemoglobin_by_gender", F.col("hemoglobin_level"),
         F.when(gender.isin("Homme", "Femme"), gender), 30),
        ("weight", F.col("weight"), F.lit("All"), 50),
        ("age", F.col("age").cast("double"), F.lit("All"), 20),
        ("age_by_label", F.col("age").cast("double"), label, 20),
        ("bmi_by_label", bmi(), label, 25),
    ]


def histograms(candidates: DataFrame, specs=None, weight: str | None = None) -> DataFrame:
    """Equal-width bin counts per spec and group, empty bins kept.

    Edges span the spec's min to max over all its groups; the maximum falls
    in the last bin, and a constant column gives a single bin.  With ``weight``,
    each row stands for so many.
    """
    specs = specs or histogram_specs()
    carried = [weight] if weight else []
    melted = candidates.select(*carried, F.inline(F.array(*[
        F.struct(F.lit(name).alias("spec"), grp.cast("string").alias("grp"), value.cast("double").alias("v"),
                 F.lit(bins).alias("bins"))
        for name, value, grp, bins in specs])))
    melted = melted.where(F.col("v").isNotNull() & F.col("grp").isNotNull())
    # One row per spec: its range and bin count, a table of fixed small size.
    bounds = melted.groupBy("spec").agg(F.min("v").alias("lo"), F.max("v").alias("hi"),
                                        F.first("bins").alias("bins"))
    bounds = bounds.select("spec", "lo", "hi", F.when(F.col("hi") > F.col("lo"), F.col("bins"))
                           .otherwise(F.lit(1)).alias("nb"),
                           ((F.col("hi") - F.col("lo")) / F.col("bins")).alias("width"))
    bounded = F.broadcast(bounds)
    binned = melted.join(bounded, "spec").select(
        "spec", "grp", *carried, F.when(F.col("width") > 0, F.least(
            F.floor((F.col("v") - F.col("lo")) / F.col("width")).cast("int"), F.col("nb") - 1))
        .otherwise(F.lit(0)).alias("bin"))
    counts = binned.groupBy("spec", "grp", "bin").agg((F.sum(weight) if weight else F.count(F.lit(1))).alias("count"))
    groups = melted.select("spec", "grp").distinct().join(bounded, "spec")
    grid = groups.select("spec", "grp", "lo", "hi", "nb", "width",
                         F.explode(F.sequence(F.lit(0), F.col("nb") - 1)).alias("bin"))

    def edge(i: Column) -> Column:
        inner = F.when(i >= F.col("nb"), F.col("hi")).otherwise(F.col("lo") + i * F.col("width"))
        return F.when(F.col("width") > 0, inner).otherwise(F.col("lo"))

    return grid.join(counts, ["spec", "grp", "bin"], "left").select(
        "spec", "grp", F.col("bin").cast("int").alias("bin"), edge(F.col("bin")).alias("bin_start"),
        edge(F.col("bin") + 1).alias("bin_end"), F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"))


def _gender_groups(value: Column) -> Column:
    """(grp, v) pairs: every value under 'All', and again under its gender."""
    gender = F.col("gender")
    return F.array(F.struct(F.lit("All").alias("grp"), value.alias("v")),
                   F.struct(F.when(gender.isin("Homme", "Femme"), gender).alias("grp"), value.alias("v")))


def density_histogram(candidates: DataFrame, width: float = 0.5) -> DataFrame:
    hb = F.col("hemoglobin_level")
    pairs = candidates.where(hb.isNotNull()).select(F.inline(_gender_groups(hb))).where(F.col("grp").isNotNull())
    counts = pairs.groupBy("grp", (F.floor(F.col("v") / width) * width).alias("bin_start")).count()
    n = F.sum("count").over(Window.partitionBy("grp"))
    return counts.select("grp", "bin_start", "count", (F.col("count") / (n * F.lit(width))).alias("density"))


def kde_curves(candidates: DataFrame, points: int = 100) -> DataFrame:
    """Gaussian KDE per group at evenly spaced points, Scott-style bandwidth s * n^(-1/5)."""
    hb = F.col("hemoglobin_level")
    pairs = candidates.where(hb.isNotNull()).select(F.inline(_gender_groups(hb))).where(F.col("grp").isNotNull())
    values = pairs.groupBy("grp", "v").agg(F.count(F.lit(1)).alias("w"))
    stats = pairs.groupBy("grp").agg(F.count(F.lit(1)).alias("n"), F.stddev_samp("v").alias("s"),
                                     F.min("v").alias("lo"), F.max("v").alias("hi"))
    stats = stats.where((F.col("n") >= 2) & (F.col("s") > 0) & (F.col("hi") > F.col("lo")))
    # At most `points` rows per group and three groups: a fixed-size grid.
    grid = stats.select("grp", "n", (F.col("s") * F.pow(F.col("n").cast("double"), F.lit(-0.2))).alias("h"),
                        "lo", "hi", F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("point_index"))
    grid = grid.withColumn("x", F.col("lo") + F.col("point_index") * (F.col("hi") - F.col("lo")) / F.lit(points - 1))
    joined = values.join(F.broadcast(grid), "grp")
    z = (F.col("x") - F.col("v")) / F.col("h")
    dens = joined.groupBy("grp", "point_index", "x", "n", "h").agg(
        F.sum(F.col("w") * F.exp(-0.5 * z * z)).alias("k"))
    return dens.select("grp", F.col("point_index").cast("int").alias("point_index"), "x",
                       (F.col("k") / (F.col("n") * F.col("h") * F.lit(math.sqrt(2 * math.pi)))).alias("density"))


def box_stats(candidates: DataFrame, weight: str | None = None) -> DataFrame:
    """Quartiles, 1.5 IQR whiskers and outlier counts per spec and group; ``weight`` as in ``histograms``."""
    label, gender = F.col("eligibility"), F.col("gender")
    times = F.col(weight) if weight else F.lit(1)
    melted = candidates.select(times.cast("bigint").alias("times"), F.inline(F.array(
        F.struct(F.lit("hemoglobin_by_gender").alias("spec"), gender.alias("grp"),
                 F.col("hemoglobin_level").cast("double").alias("v")),
        F.struct(F.lit("hemoglobin_by_label").alias("spec"), label.alias("grp"),
                 F.col("hemoglobin_level").cast("double").alias("v")),
        F.struct(F.lit("age_by_label").alias("spec"), label.alias("grp"), F.col("age").cast("double").alias("v")),
    ))).where(F.col("grp").isNotNull() & F.col("v").isNotNull())
    quart = melted.groupBy("spec", "grp").agg(
        F.sum("times").alias("n"), F.percentile("v", F.array(*[F.lit(q) for q in QUARTILES]), F.col("times")).alias("q"))
    quart = quart.select("spec", "grp", "n", F.col("q")[0].alias("q1"), F.col("q")[1].alias("median"),
                         F.col("q")[2].alias("q3"))
    fences = quart.select("*", (F.col("q1") - 1.5 * (F.col("q3") - F.col("q1"))).alias("lo"),
                          (F.col("q3") + 1.5 * (F.col("q3") - F.col("q1"))).alias("hi"))
    # One row per spec and group: small and bounded by the number of groups.
    joined = melted.join(F.broadcast(fences), ["spec", "grp"])
    v = F.col("v")
    agg = joined.groupBy("spec", "grp", "n", "q1", "median", "q3").agg(
        F.min(F.when(v >= F.col("lo"), v)).alias("whisker_low"),
        F.max(F.when(v <= F.col("hi"), v)).alias("whisker_high"),
        F.sum(F.when((v < F.col("lo")) | (v > F.col("hi")), F.col("times")).otherwise(0)).alias("outliers"))
    return agg.select("spec", "grp", "n", "q1", "median", "q3", "whisker_low", "whisker_high", "outliers")


def correlation_matrix(candidates: DataFrame, variables: list[str]) -> DataFrame:
    """Pairwise-complete Pearson correlations of the variables and BMI.

    One aggregate computes count and co-moments for every unordered pair;
    each pair is then emitted in both orders.
    """
    exprs = {name: F.col(name).cast("double") for name in variables}
    exprs["bmi"] = bmi()
    names = list(exprs)
    staged = candidates.select(*[e.alias(n) for n, e in exprs.items()])
    aggs, pairs = [], []
    for i, a in enumerate(names):
        for b in names[i:]:
            key = f"{a}__{b}"
            pairs.append((a, b, key))
            aggs += [F.regr_count(F.col(a), F.col(b)).alias(f"{key}__n"),
                     F.regr_sxy(F.col(a), F.col(b)).alias(f"{key}__sxy"),
                     F.regr_sxx(F.col(a), F.col(b)).alias(f"{key}__sxx"),
                     F.regr_syy(F.col(a), F.col(b)).alias(f"{key}__syy")]
    agg = staged.agg(*aggs)
    structs = []
    for a, b, key in pairs:
        n, sxy, sxx, syy = (F.col(f"{key}__{s}") for s in ("n", "sxy", "sxx", "syy"))
        defined = (n >= 2) & (sxx > 0) & (syy > 0)
        corr = F.when(defined, F.lit(1.0) if a == b else F.try_divide(sxy, F.sqrt(sxx * syy)))
        structs.append(F.struct(F.lit(a).alias("var_a"), F.lit(b).alias("var_b"), n.cast("bigint").alias("n"),
                                corr.alias("corr")))
        if a != b:
            structs.append(F.struct(F.lit(b).alias("var_a"), F.lit(a).alias("var_b"),
                                    n.cast("bigint").alias("n"), corr.alias("corr")))
    return rows_of(agg, structs)


def weight_hemoglobin_grid(candidates: DataFrame, weight_width: float = 5.0,
                           hemoglobin_width: float = 0.5) -> DataFrame:
    rows = candidates.where(F.col("weight").isNotNull() & F.col("hemoglobin_level").isNotNull())
    return rows.groupBy(
        (F.floor(F.col("weight") / weight_width) * weight_width).cast("double").alias("weight_start"),
        (F.floor(F.col("hemoglobin_level") / hemoglobin_width) * hemoglobin_width).cast("double")
        .alias("hemoglobin_start")).count()


MODAL_MEASURES = ["age", "weight", "hemoglobin"]


def modal_values(rows: DataFrame, k: int = 5) -> DataFrame:
    """The k most frequent values per measure (ties: smaller value first)."""
    melted = rows.select(F.inline(F.array(
        F.struct(F.lit("age").alias("measure"), F.col("age").cast("double").alias("value")),
        F.struct(F.lit("weight").alias("measure"), round_half_even(F.col("weight"), 1).alias("value")),
        F.struct(F.lit("hemoglobin").alias("measure"),
                 round_half_even(F.col("hemoglobin_level"), 1).alias("value"))))).where(F.col("value").isNotNull())
    counts = melted.groupBy("measure", "value").count()
    rank = F.row_number().over(Window.partitionBy("measure").orderBy(F.col("count").desc(), F.col("value")))
    return counts.select("measure", "value", rank.alias("rank")).where(F.col("rank") <= k)


def modal_ranges(rows: DataFrame, k: int = 5) -> DataFrame:
    spans = modal_values(rows, k).groupBy("measure").agg(F.min("value").alias("low"), F.max("value").alias("high"))
    measures = rows.sparkSession.range(1).select(
        F.explode(F.array(*[F.lit(m) for m in MODAL_MEASURES])).alias("measure"))
    return measures.join(spans, "measure", "left").select("measure", "low", "high")
