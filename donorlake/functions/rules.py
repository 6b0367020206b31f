"""The screening rule table, compiled to Spark column expressions.

Each rule is data: the answer flag or measure it reads, its topic,
severity, type, its position among the gating rules and its waiting time.
The operators turn the table into ``array(when(...))`` expressions, so a
whole table of candidates is screened in one projection with no Python on
the executors.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from donorlake.functions.columns import as_of_lit, bmi, is_oui, is_oui_loose


@dataclass(frozen=True)
class Rule:
    name: str
    topic: str                    # what the rule is about, for texts
    severity: int
    type: str
    flag: str | None = None       # answer column, when the rule reads a flag
    loose: bool = False           # also fires on oui/yes/1/true in any case
    female_only: bool = False
    gate: int | None = None       # position among the gating rules
    wait_days: int | None = None  # days to wait; None for permanent rules


# Rule table: name, topic, severity, type, flag, loose answers,
# women only, gate position, days to wait.  Listed in tie order.
RULES = [
    Rule("hiv_hbs_hcv", "HIV or hepatitis", 5, "Permanent", "total_ineligible_hiv_hbs_hcv", gate=1),
    Rule("sickle_cell", "sickle cell disease", 5, "Permanent", "total_ineligible_sickle_cell", gate=2),
    Rule("diabetes", "diabetes", 5, "Permanent", "total_ineligible_diabetes", gate=3),
    Rule("hypertension", "hypertension", 5, "Permanent", "total_ineligible_hypertension", gate=4),
    Rule("asthma", "asthma", 5, "Permanent", "total_ineligible_asthma", gate=5),
    Rule("heart_disease", "heart disease", 5, "Permanent", "total_ineligible_heart_disease", gate=6),
    Rule("tattoo", "tattoo", 4, "Temporary", "total_ineligible_tattoo", gate=8, wait_days=120),
    Rule("scarification", "scarification", 4, "Temporary", "total_ineligible_scarification", gate=9,
         wait_days=30),
    Rule("surgery", "surgery", 4, "Temporary", "total_ineligible_surgery", loose=True, gate=7,
         wait_days=180),
    Rule("transfusion_history", "blood transfusion", 4, "Temporary",
         "total_ineligible_transfusion_history", loose=True, gate=10, wait_days=30),
    Rule("antibiotics", "antibiotics", 3, "Temporary", "ineligible_antibiotics",
         loose=True, gate=11, wait_days=14),
    Rule("recent_sti", "sexually transmitted infection", 3, "Temporary", "ineligible_recent_sti", loose=True, gate=12,
         wait_days=30),
    Rule("low_hemoglobin", "hemoglobin", 3, "Temporary", gate=18, wait_days=60),
    Rule("recent_donation", "last donation", 3, "Temporary", gate=19, wait_days=90),
    Rule("menstrual", "menstruation", 3, "Temporary", "female_ineligible_menstrual",
         female_only=True, gate=13, wait_days=30),
    Rule("breastfeeding", "breastfeeding", 4, "Temporary", "female_ineligible_breastfeeding",
         female_only=True, gate=14, wait_days=90),
    Rule("postpartum", "childbirth", 4, "Temporary", "female_ineligible_postpartum",
         female_only=True, gate=15, wait_days=180),
    Rule("miscarriage", "loss or end of a pregnancy", 4, "Temporary",
         "female_ineligible_miscarriage", female_only=True, gate=16, wait_days=180),
    Rule("pregnant", "pregnancy", 5, "Temporary", "female_ineligible_pregnant", loose=True,
         female_only=True, gate=17, wait_days=30),
    Rule("underweight", "weight", 2, "Temporary", gate=20, wait_days=30),
    Rule("obese", "weight", 1, "Warning", wait_days=30),
    Rule("age_range", "age", 1, "Warning", wait_days=30),
]
RULE_BY_NAME = {r.name: r for r in RULES}
# Rules sorted for display: severity descending, ties in table order.
RULES_BY_SEVERITY = sorted(RULES, key=lambda r: -r.severity)
GATE_ORDER = sorted((r for r in RULES if r.gate is not None), key=lambda r: r.gate)
PERMANENT_GATES = [r for r in GATE_ORDER if r.type == "Permanent"]
TEMPORARY_GATES = [r for r in GATE_ORDER if r.type == "Temporary"]

# Fixed class probabilities a gate assigns: permanent, eligible, temporary.
PERMANENT_PROBABILITY = [0.9, 0.05, 0.05]
TEMPORARY_PROBABILITY = [0.1, 0.2, 0.7]

REASON_STRUCT = "struct<rule:string,reason:string,severity:int,type:string>"


def days_since_donation(as_of) -> Column:
    return F.datediff(as_of_lit(as_of), F.col("last_donation_date"))


def _bmi_text(value: Column) -> Column:
    return F.regexp_replace(F.format_number(value, 1), ",", "")


def rule_fires(rule: Rule, as_of, strict: bool) -> Column:
    """Condition under which ``rule`` fires on a clean-candidate row.

    ``strict`` reads every flag as exactly 'Oui' (the gating reading);
    otherwise flags marked loose also accept oui, yes, 1 or true in any case.
    A null input never fires.
    """
    gender = F.col("gender")
    if rule.flag is not None:
        cond = is_oui(rule.flag) if (strict or not rule.loose) else is_oui_loose(rule.flag)
    elif rule.name == "low_hemoglobin":
        hb = F.col("hemoglobin_level")
        cond = (((gender == "Femme") & (hb < 12.5)) | ((gender == "Homme") & (hb < 13.0)))
    elif rule.name == "recent_donation":
        cond = is_oui("has_donated_before") & (days_since_donation(as_of) < 90)
    elif rule.name == "underweight":
        cond = bmi() < 18.5
    elif rule.name == "obese":
        cond = bmi() >= 30
    elif rule.name == "age_range":
        cond = (F.col("age") < 18) | (F.col("age") > 65)
    else:
        raise ValueError(rule.name)
    if rule.female_only:
        cond = (gender == "Femme") & cond
    return F.coalesce(cond, F.lit(False))


def reason_text(rule: Rule, as_of) -> Column:
    if rule.name == "low_hemoglobin":
        return (F.when(F.col("gender") == "Femme", F.lit("Hemoglobin is under 12.5"))
                .otherwise(F.lit("Hemoglobin is under 13.0")))
    if rule.name == "recent_donation":
        return F.format_string("Donated %d days ago (<90 days)", days_since_donation(as_of))
    if rule.name == "underweight":
        return F.concat(F.lit("BMI "), _bmi_text(bmi()), F.lit(" is under 18.5"))
    if rule.name == "obese":
        return F.concat(F.lit("BMI "), _bmi_text(bmi()), F.lit(" is 30 or more"))
    if rule.name == "age_range":
        return F.format_string("Age %d is not from 18 to 65", F.col("age"))
    return F.lit(f"Answered yes: {rule.topic}")


def reason_struct(rule: Rule, as_of) -> Column:
    return F.struct(F.lit(rule.name).alias("rule"), reason_text(rule, as_of).alias("reason"),
                    F.lit(rule.severity).alias("severity"), F.lit(rule.type).alias("type"))


def reasons_column(as_of) -> Column:
    """Every firing rule as (rule, reason, severity, type), most severe first."""
    return F.array_compact(F.array(*[
        F.when(rule_fires(r, as_of, strict=False), reason_struct(r, as_of)) for r in RULES_BY_SEVERITY
    ]))


def fired_names(rules, as_of, strict: bool) -> Column:
    return F.array_compact(F.array(*[F.when(rule_fires(r, as_of, strict), F.lit(r.name)) for r in rules]))
