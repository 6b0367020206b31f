"""Column expressions shared by the operators.

Everything here builds a ``Column`` from built-in functions, so it runs
inside whole-stage code generation; nothing calls back into Python.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Answers that count as a yes in the loose reading of a flag (any case).
LOOSE_YES = ["oui", "yes", "1", "true"]


def col_(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_oui(c) -> Column:
    """True exactly when the answer is the text 'Oui' (null gives false)."""
    return col_(c).eqNullSafe(F.lit("Oui"))


def is_oui_loose(c) -> Column:
    """True when the lower-cased answer is oui, yes, 1 or true."""
    return F.coalesce(F.lower(col_(c)).isin(LOOSE_YES), F.lit(False))


def is_lower_oui(c) -> Column:
    """True when the lower-cased answer is exactly 'oui'."""
    return F.lower(col_(c)).eqNullSafe(F.lit("oui"))


def as_int(cond: Column) -> Column:
    return F.coalesce(cond, F.lit(False)).cast("int")


def as_of_lit(as_of) -> Column:
    """The reference date as a column: a date, ISO text, or a per-row date column."""
    if isinstance(as_of, Column):
        return as_of
    if isinstance(as_of, str):
        as_of = dt.date.fromisoformat(as_of)
    return F.lit(as_of).cast("date")


def bmi(weight="weight", height="height") -> Column:
    """weight / (height/100)^2; null when either is null or height is 0."""
    h = col_(height) / F.lit(100.0)
    return F.when(col_(height) != 0, col_(weight) / (h * h))


def round_half_even(x: Column, digits: int = 1) -> Column:
    """Round the binary value half-to-even at ``digits`` decimals."""
    scale = float(10 ** digits)
    return F.rint(x * F.lit(scale)) / F.lit(scale)


def pct(numerator: Column, denominator: Column) -> Column:
    """100 * numerator / denominator; null when the denominator is 0 or null."""
    return F.try_divide(numerator.cast("double") * F.lit(100.0), denominator.cast("double"))


def canonical_gender(c="gender") -> Column:
    """'Homme' or 'Femme' from any casing or surrounding blanks, else null."""
    folded = F.lower(F.trim(col_(c)))
    return (F.when(folded == "homme", F.lit("Homme"))
            .when(folded == "femme", F.lit("Femme")))


# Age and BMI interval specs: (label, low, high, low_closed, high_closed).
DONOR_AGE_BINS = [("18-25", 18, 25, True, True), ("26-35", 25, 35, False, True),
                  ("36-45", 35, 45, False, True), ("46-59", 45, 60, False, True)]
POPULATION_AGE_BINS = [("18-25", 18, 25, True, False), ("26-35", 25, 35, True, False),
                       ("36-45", 35, 45, True, False), ("46-55", 45, 55, True, False),
                       ("56+", 55, 100, True, False)]
MODEL_AGE_BINS = [("Young", 0, 25, False, True), ("Young Adult", 25, 35, False, True),
                  ("Middle Age", 35, 45, False, True), ("Senior Adult", 45, 55, False, True),
                  ("Elderly", 55, None, False, False)]
BMI_CATEGORIES = [("Underweight", 0, 18.5, False, True), ("Normal", 18.5, 25, False, True),
                  ("Overweight", 25, 30, False, True), ("Obese", 30, None, False, False)]


def bucketize(value: Column, spec) -> Column:
    """Label a value by the first interval of ``spec`` holding it, else null."""
    expr = None
    for label, low, high, low_closed, high_closed in spec:
        cond = (value >= low) if low_closed else (value > low)
        if high is not None:
            cond = cond & ((value <= high) if high_closed else (value < high))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def spec_labels(spec) -> list[str]:
    return [label for label, *_ in spec]
