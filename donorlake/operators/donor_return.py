"""Which donors come back: a logistic regression over each donor's history before a cutoff date."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from donorlake.functions.columns import as_of_lit
from donorlake.operators.clean import parse_entry_time

CUTOFF = dt.date(2023, 2, 1)
# Days from the cutoff on within which a donation counts as a return.
RETURN_DAYS = 365
SEED = 42


def donor_histories(donations: DataFrame, cutoff=CUTOFF, seed: int = SEED) -> DataFrame:
    """One row per donor with a donation before ``cutoff``: attributes up to then, and whether they came back.

    ``donations`` is the register before cleaning, so donors of unknown age count.
    A fifth of the donors, drawn by id, is held out.
    """
    limit, before = as_of_lit(cutoff), F.col("day") < as_of_lit(cutoff)
    entries = donations.select("donor_id", F.to_date(parse_entry_time()).alias("day"), F.when(F.col("age") > 0, F.col("age")).alias("age"),
                               F.upper("gender").alias("gender"), F.upper("donation_type").alias("type")).where("donor_id is not null and day is not null")

    def past(value: Column) -> Column:
        return F.when(before, value)

    known = entries.groupBy("donor_id").agg(
        F.count_if(before).alias("past_donations"), F.min(past(F.col("day"))).alias("first"), F.max(past(F.col("day"))).alias("last_donation_date"),
        F.count_if(~before & (F.col("day") < F.date_add(limit, RETURN_DAYS))).alias("later"), F.avg(past(F.col("age"))).alias("age"),
        F.avg(past((F.col("gender") == "M").cast("int"))).alias("men"), F.avg(past((F.col("type") == "B").cast("int"))).alias("voluntary"))
    since, span = F.datediff(limit, "last_donation_date"), F.datediff("last_donation_date", "first")
    return known.where("past_donations > 0").select(
        "donor_id", "past_donations", "last_donation_date", (F.col("later") > 0).alias("returned"),
        (F.pmod(F.xxhash64("donor_id", F.lit(seed)), F.lit(5)) == 0).alias("held_out"),
        F.log(F.col("past_donations").cast("double")).alias("log_donations"), F.log1p(since.cast("double")).alias("log_days_since_last"),
        (since / 365.0).alias("years_since_last"), (span / 365.0).alias("years_as_donor"), (F.col("past_donations") / (span + since + 30.0)).alias("donations_per_day"),
        F.coalesce("age", F.lit(0.0)).alias("age"), F.col("age").isNull().cast("double").alias("age_unknown"),
        F.coalesce("men", F.lit(0.5)).alias("men"), F.coalesce("voluntary", F.lit(0.5)).alias("voluntary"))


ATTRIBUTES = ["log_donations", "log_days_since_last", "years_since_last", "years_as_donor", "donations_per_day", "age", "age_unknown", "men", "voluntary"]


def fit_return_model(histories: DataFrame) -> dict:
    """Weights of the attributes, fitted on the donors that are not held out."""
    known = histories.where("not held_out").select(F.col("returned").cast("double").alias("label"), *ATTRIBUTES)
    stats = known.agg(F.count("*").alias("n"), F.sum("label").alias("back"), *[F.stddev_pop(a).alias(a) for a in ATTRIBUTES]).first()
    # Without both outcomes there is nothing to tell apart; every donor gets about the common share.
    share = ((stats["back"] or 0) + 0.5) / (stats["n"] + 1)
    if not 0 < (stats["back"] or 0) < stats["n"]:
        return {"weights": [0.0] * len(ATTRIBUTES), "share": share, "intercept": None, "spread": [0.0] * len(ATTRIBUTES)}
    model = LogisticRegression(regParam=0.0005, maxIter=100).fit(known.select("label", array_to_vector(F.array(*ATTRIBUTES)).alias("features")))
    return {"weights": model.coefficients.tolist(), "intercept": model.intercept, "share": share, "spread": [stats[a] or 0.0 for a in ATTRIBUTES]}


def return_probabilities(histories: DataFrame, model: dict) -> DataFrame:
    """Every donor with the probability of giving again within a year of the cutoff."""
    score = sum((F.col(a) * F.lit(w) for a, w in zip(ATTRIBUTES, model["weights"])), F.lit(model["intercept"] or 0.0))
    probability = F.lit(model["share"]) if model["intercept"] is None else 1 / (1 + F.exp(-score))
    return histories.select("donor_id", "past_donations", "last_donation_date", "returned", "held_out", probability.alias("return_probability"))


def attribute_strengths(histories: DataFrame, model: dict) -> DataFrame:
    """How strongly each attribute goes with returning: the change in log odds for one standard deviation."""
    rows = [(a, w * s) for a, w, s in zip(ATTRIBUTES, model["weights"], model["spread"])]
    return histories.sparkSession.createDataFrame(sorted(rows, key=lambda r: -abs(r[1])), "attribute string, strength double")
