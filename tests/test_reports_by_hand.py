"""Reports against figures worked out row by row in plain Python."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import Counter

import pytest
from pyspark.sql import functions as F
from donorlake.plans import analytics, jobs, models
from donorlake.schema import CLASS_ORDER
from donorlake.sources.upload import as_type


@pytest.fixture(scope="module")
def people(spark, small_dir):
    return jobs.candidates(spark, small_dir).collect()


def bmi(r) -> float | None:
    return r.weight / (r.height / 100) ** 2 if r.weight is not None and r.height else None


def share(rows: list, of=lambda r: True) -> float:
    rows = [r for r in rows if of(r)]
    return sum(r.eligibility == "Eligible" for r in rows) / len(rows) if rows else 0.0


def test_risk_labels(spark, small_dir, people):
    labelled = [r for r in people if r.eligibility is not None]
    rate = lambda of: share(labelled, of)
    aged = lambda low, high: lambda r: r.age is not None and low <= r.age <= high
    weighed = lambda low, high: lambda r: bmi(r) is not None and low <= bmi(r) < high
    women, men = (share(people, lambda r, g=g: r.gender == g) for g in ("Femme", "Homme"))
    normal = rate(weighed(18.5, 25)) > max(rate(weighed(0, 18.5)), rate(weighed(30, 1e9)))
    expected = (">60" if rate(aged(61, 999)) < 0.5 else ">50", "25-45" if rate(aged(25, 45)) > 0.6 else "18-35",
                "Female" if women < men else "Male", "Male" if men > women else "Female",
                *(("<18.5 or >30", "18.5-25") if normal else ("Extreme ranges", "Normal range")))
    assert tuple(jobs.demographics_impact(spark, small_dir).first()) == expected
    stats = {(r.section, r["item"]): r for r in jobs.eligibility_stats(spark, small_dir).collect()}
    assert [stats["impact", c].label for c in jobs.demographics_impact(spark, small_dir).columns] == list(expected)
    counts = Counter(r.eligibility for r in labelled)
    for label in CLASS_ORDER:
        assert stats["distribution", label].value == pytest.approx(100 * counts[label] / len(labelled))
    assert sorted(r.rank for (section, _), r in stats.items() if section == "top_reason") == [1, 2, 3, 4, 5]


def test_population_report_shares(spark, small_dir, people):
    rows = {(r.section, r.category): r for r in jobs.population_demographics(spark, small_dir).collect()}
    known = [r for r in people if r.gender is not None]
    for gender in {r.gender for r in known}:
        own = [r for r in known if r.gender == gender]
        assert rows["gender", gender].share_pct == pytest.approx(100 * len(own) / len(known))
        assert rows["gender", gender].eligible_pct == pytest.approx(100 * share(own))
    assert sum(r.share_pct for (s, _), r in rows.items() if s == "age") == pytest.approx(100)
    assert len([1 for s, _ in rows if s == "condition"]) == 4


def test_sketched_quartiles_are_near_the_exact_ranks(spark, small_dir, people):
    for r in analytics.approx_describe_numeric(spark, small_dir).collect():
        row = r.asDict()
        name, quartiles = row[[c for c in row if isinstance(row[c], str)][0]], [v for c, v in row.items() if "25" in c or "50" in c or "75" in c]
        values = sorted(p[name] for p in people if p[name] is not None) if name in people[0].asDict() else []
        for q, value in zip((0.25, 0.5, 0.75), quartiles if values else []):
            assert bisect_left(values, value) - 2 <= q * len(values) <= bisect_right(values, value) + 2


def test_similar_donors_summarize_their_cluster(spark, small_dir, people):
    clusters = {r.candidate_id: r for r in analytics.peer_clusters(spark, small_dir).collect()}
    label = {r.candidate_id: r.eligibility for r in people}
    sizes, eligible = Counter(r.cluster_id for r in clusters.values()), Counter()
    for i, r in clusters.items():
        eligible[r.cluster_id] += label[i] == "Eligible"
    factors = {r.candidate_id: r.common_factors for r in analytics.peer_match_rates(spark, small_dir).collect()}
    rows = analytics.similar_donors(spark, small_dir).collect()
    assert len(rows) == len(people)
    for r in rows:
        assert r.cluster_id == clusters[r.candidate_id].cluster_id and r.similar_count == sizes[r.cluster_id]
        assert abs(r.eligibility_rate - 100 * eligible[r.cluster_id] / sizes[r.cluster_id]) <= 0.05 + 1e-9
        assert r.common_factors == factors[r.candidate_id]


def test_ideal_profile_describes_the_largest_segment(spark, small_dir, people):
    largest = max(analytics.dominant_segment(spark, small_dir).collect(), key=lambda r: r["size"])
    own = {r.candidate_id for r in analytics.segment_donors(spark, small_dir).where(F.col("cluster_id") == largest.cluster_id).collect()}
    members = [r for r in people if r.candidate_id in own]
    profile = analytics.ideal_donor_profile(spark, small_dir).first()
    assert profile.cluster_size == len(members) == largest["size"]
    assert profile.mean_age == round(sum(r.age for r in members) / len(members))
    genders = Counter(r.gender for r in members if r.gender is not None)
    assert profile.gender == min(genders, key=lambda g: (-genders[g], g))
    ages = [a for a, _ in sorted(Counter(r.age for r in members).items(), key=lambda x: (-x[1], x[0]))[:5]]
    assert profile.age_range == f"{min(ages)}-{max(ages)}"


def test_probabilities_and_attributions_of_the_stored_model(spark, small_dir):
    scores = {r.candidate_id: r.probability for r in models.model_score(spark, small_dir).collect()}
    rows = models.probability_breakdown(spark, small_dir).collect()
    assert len(rows) == 3 * len(scores)
    assert all(abs(r.pct - 100 * scores[r.candidate_id][CLASS_ORDER.index(r.class_label)]) <= 0.05 + 1e-9 for r in rows)
    model = models.saved_model(spark, small_dir)
    held = model.prep.transform(model.frame(models.ml.held_out(models.grouped(spark, small_dir)))).select("features").collect()
    found = {(r.class_label, r.feature): r.mean_abs for r in models.feature_attribution(spark, small_dir).collect()}
    for c, label in enumerate(CLASS_ORDER):
        for j in (0, 5, len(model.feature_names) - 1):
            mean = sum(abs(r.features[j] - model.train_means[j]) for r in held) / len(held)
            assert found[label, model.feature_names[j]] == pytest.approx(abs(model.logistic.coefficientMatrix[c, j]) * mean)


def test_dates_ignore_any_time_after_them(spark):
    from pyspark.sql.types import DateType
    cells = ["3/4/2023", "3/4/2023 2:05 PM", "2023-03-04T02:05:00Z", "2023-03-04 noon", "2023-03-041", "13/4/2023 1:00", "hier"]
    days = spark.createDataFrame([(c,) for c in cells], "c string").select(as_type(F.col("c"), DateType()).cast("string")).collect()
    assert [r[0] for r in days] == ["2023-03-04"] * 4 + [None] * 3
