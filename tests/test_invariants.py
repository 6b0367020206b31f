"""Laws the results must obey, checked against brute-force computations.

Small inputs here are invented for the tests; they include nulls, repeated
values and values on the band edges.
"""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from donorlake.operators import campaigns, geo, stats
from donorlake.plans import analytics, jobs


def test_kde_matches_numpy(spark):
    values = [12.0, 12.5, 12.5, 13.1, 14.0, 15.2, 16.8]
    rows = spark.createDataFrame([(i, v, "Homme") for i, v in enumerate(values)],
                                 "candidate_id long, hemoglobin_level double, gender string")
    got = {r["point_index"]: r for r in stats.kde_curves(rows).where(F.col("grp") == "All").collect()}
    x = np.array(values)
    h = x.std(ddof=1) * len(x) ** (-0.2)
    grid = np.linspace(x.min(), x.max(), 100)
    dens = np.exp(-((grid[:, None] - x[None, :]) ** 2) / (2 * h * h)).sum(axis=1) / (len(x) * h * math.sqrt(2 * math.pi))
    assert len(got) == 100
    for i in range(100):
        assert got[i]["x"] == pytest.approx(grid[i], abs=1e-9)
        assert got[i]["density"] == pytest.approx(dens[i], rel=1e-9)


def test_quartiles_interpolate(spark):
    rows = spark.createDataFrame([(i, float(v)) for i, v in enumerate([1, 2, 3, 10])], "candidate_id long, age double")
    r = stats.describe_numeric(rows, ["age"]).first()
    assert (r["q25"], r["q50"], r["q75"]) == (1.75, 2.5, 4.75)


def test_centroid_counts_the_closing_vertex(spark):
    rows = spark.createDataFrame(
        [(0, ("Square", "district"), ("Polygon", "[[[0,0],[2,0],[2,2],[0,2],[0,0]]]")),
         (1, ("Multi", "neighborhood"), ("MultiPolygon", "[[[[0,0],[2,0],[2,2],[0,2],[0,0]]],[[[9,9],[9,9]]]]")),
         (2, ("Nothing", "district"), None)],
        "feature_index int, properties struct<shapeName:string,shapeLevel:string>, "
        "geometry struct<type:string,coordinates:string>")
    got = {r["feature_index"]: r for r in geo.boundary_centroids(rows).collect()}
    for i in (0, 1):
        assert (got[i]["centroid_lon"], got[i]["centroid_lat"], got[i]["vertex_count"]) == (0.8, 0.8, 5)
    assert got[2]["geometry_type"] is None and got[2]["centroid_lon"] is None


def test_channel_conversion_example(spark):
    # Made-up campaign reports for the test.
    rows = spark.createDataFrame([(1, "SMS", 15000, 450, 10.0), (2, "radio ", 8000, 380, 0.0), (3, "Radio", 0, 0, None)],
                                 "stat_id long, channel string, impressions long, conversions long, cost double")
    got = {r["channel"]: r["conversion_pct"] for r in campaigns.channel_conversion(rows).collect()}
    assert got["SMS"] == pytest.approx(3.0)
    assert got["Radio"] == pytest.approx(4.75)


def test_shares_sum_to_100(spark, small_dir):
    for r in jobs.value_counts(spark, small_dir).groupBy("column_name").agg(F.sum("share_pct").alias("s")).collect():
        assert r["s"] == pytest.approx(100.0)
    assert sum(r["share_pct"] for r in jobs.gender_demographics(spark, small_dir).collect()) == pytest.approx(100.0)
    assert sum(r["pct"] for r in jobs.eligibility_distribution(spark, small_dir).collect()) == pytest.approx(100.0)
    for r in jobs.gender_eligibility_crosstab(spark, small_dir).groupBy("gender").agg(F.sum("pct").alias("s")).collect():
        assert r["s"] == pytest.approx(100.0)


def test_density_integrates_to_one(spark, small_dir):
    for r in analytics.density_histogram(spark, small_dir).groupBy("grp").agg(F.sum("density").alias("s")).collect():
        assert r["s"] * 0.5 == pytest.approx(1.0)


def test_histograms_keep_every_value(spark, small_dir):
    hist = analytics.histograms(spark, small_dir)
    per = {(r["spec"], r["grp"]): r["n"] for r in hist.groupBy("spec", "grp").agg(F.sum("count").alias("n")).collect()}
    cands = jobs.candidates(spark, small_dir)
    assert per[("weight", "All")] == cands.where(F.col("weight").isNotNull()).count()
    bins = {r["spec"]: r["b"] for r in hist.groupBy("spec", "grp").agg(F.count("*").alias("b")).collect()}
    assert bins["weight"] == 50 and bins["hemoglobin_by_gender"] == 30


def test_peer_clusters_obey_kmeans_laws(spark, small_dir):
    rows = analytics.peer_clusters(spark, small_dir).join(
        jobs.candidates(spark, small_dir).select("candidate_id", "age", "height", "weight", "hemoglobin_level"),
        "candidate_id").collect()
    feats = ["age", "height", "weight", "hemoglobin_level"]
    centres = {}
    for r in rows:
        centres[r["cluster_id"]] = (r["centre_age"], r["centre_height"], r["centre_weight"], r["centre_hemoglobin"])
    members = {}
    for r in rows:
        x = tuple(float(r[f] or 0.0) for f in feats)
        members.setdefault(r["cluster_id"], []).append(x)
        own = sum((a - b) ** 2 for a, b in zip(x, centres[r["cluster_id"]]))
        assert all(own <= sum((a - b) ** 2 for a, b in zip(x, c)) + 1e-9 for c in centres.values())
    for cid, xs in members.items():
        mean = np.array(xs).mean(axis=0)
        assert np.allclose(mean, centres[cid], rtol=1e-9, atol=1e-9)
    sizes = [len(members[c]) for c in sorted(members)]
    assert sizes == sorted(sizes, reverse=True)


def test_segments_cover_every_eligible_row(spark, small_dir):
    seg = analytics.segment_donors(spark, small_dir)
    assert seg.count() == seg.select("candidate_id").distinct().count()
    dom = analytics.dominant_segment(spark, small_dir).collect()
    assert sum(r["size"] for r in dom) == seg.count()
    assert sum(1 for r in dom if r["dominant"]) == 1


def test_label_codes_follow_sorted_order_with_null_last(spark):
    from donorlake.operators.segments import label_encode
    # Made-up categories for the test, including a null and an accented value.
    rows = spark.createDataFrame(
        [(1, "Universitaire", "Homme", "Marié", "Etudes"), (2, "Aucun", "Femme", None, "Autres"),
         (3, None, "Homme", "Célibataire", "Etudes"), (4, "Primaire", None, "Marié", "Commerce")],
        "candidate_id long, education_level string, gender string, marital_status string, profession_group string")
    got = {r["candidate_id"]: r for r in label_encode(rows).collect()}
    assert [got[i]["education_code"] for i in (1, 2, 3, 4)] == [2, 0, 3, 1]
    assert [got[i]["gender_code"] for i in (1, 2, 3, 4)] == [1, 0, 1, 2]
    assert [got[i]["marital_code"] for i in (1, 2, 3, 4)] == [1, 2, 0, 1]
    assert [got[i]["profession_group_code"] for i in (1, 2, 3, 4)] == [2, 0, 2, 1]
