"""The stored model reloads and scores identically; plans stay JVM-side."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F
from donorlake.plans import analytics, jobs, models
from donorlake.schema import CLASS_ORDER


@pytest.fixture(scope="module")
def saved(spark, small_dir):
    return models.saved_model(spark, small_dir)


def test_probabilities_are_a_distribution(spark, small_dir, saved):
    scores = models.model_score(spark, small_dir)
    bad = scores.where((F.abs(F.aggregate("probability", F.lit(0.0), lambda a, x: a + x) - 1) > 1e-6)
                       | F.exists("probability", lambda x: x < 0))
    assert scores.count() > 0 and bad.count() == 0


def test_training_report_chooses_one_family_per_feature_set(spark, small_dir, saved):
    report = models.train_eligibility_model(spark, small_dir).collect()
    for fs in ("all", "no_reason_flags"):
        rows = [r for r in report if r["feature_set"] == fs]
        assert len(rows) == 3 and sum(r["chosen"] for r in rows) == 1
        assert all(0 <= r["cv_macro_f1"] <= 1 for r in rows)


def test_evaluation_rows(spark, small_dir, saved):
    rows = {r["class_label"]: r for r in models.evaluate_eligibility_model(spark, small_dir).collect()}
    assert set(rows) == {"Eligible", "Temporairement Non-eligible", "Definitivement Non-eligible", "macro"}
    assert rows["macro"]["support"] == sum(rows[c]["support"] for c in rows if c != "macro")


def test_batch_screening_never_lets_the_model_override_a_permanent_rule(spark, small_dir, saved):
    screened = models.screen_candidates_batch(spark, small_dir)
    verdicts = jobs.rule_verdict(spark, small_dir).where(F.col("verdict") == "Definitivement Non-eligible")
    joined = screened.join(verdicts.select("candidate_id"), "candidate_id")
    assert joined.where(F.col("prediction") != "Definitivement Non-eligible").count() == 0


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [jobs.rule_verdict, jobs.ineligibility_reasons, jobs.value_counts,
                                 jobs.district_deferral_summary, analytics.peer_match_rates,
                                 analytics.histograms, analytics.kde_curves])
def test_no_python_udf_and_no_cartesian_product(spark, small_dir, job):
    plan = _plan(job(spark, small_dir))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def _pushed_filters(df) -> str:
    leaves = df._jdf.queryExecution().sparkPlan().collectLeaves()
    found = []
    for i in range(leaves.size()):
        meta = leaves.apply(i).metadata()
        if meta.contains("PushedFilters"):
            found.append(meta.get("PushedFilters").get())
    return " ".join(found)


def test_cohort_filter_reaches_the_scan(spark, small_dir):
    pushed = _pushed_filters(jobs.filter_cohort(spark, small_dir, gender="Femme", age_min=20))
    assert "EqualTo(gender,Femme)" in pushed
    assert "GreaterThanOrEqual(age,20)" in pushed


def test_report_scan_reads_only_needed_columns(spark, small_dir):
    df = jobs.age_demographics(spark, small_dir)
    leaves = df._jdf.queryExecution().sparkPlan().collectLeaves()
    schemas = [leaves.apply(i).metadata().get("ReadSchema").get() for i in range(leaves.size())
               if leaves.apply(i).metadata().contains("ReadSchema")]
    assert schemas and all("hemoglobin_level" not in s and "profession" not in s for s in schemas)


def test_comparison_scores_both_models_on_the_same_rows(spark, small_dir, saved):
    rows = {(r["training_set"], r["class_label"]): r for r in models.compare_balanced_training(spark, small_dir).collect()}
    assert len(rows) == 8
    for label in [*CLASS_ORDER, "macro"]:
        assert rows["original", label]["support"] == rows["rebalanced", label]["support"]
    assert len({rows["rebalanced", label]["training_rows"] for label in CLASS_ORDER}) == 1
