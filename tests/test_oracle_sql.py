"""Every query with reference SQL returns exactly the rows DuckDB computes.

The SQL lives beside the operators; it is run over the same parquet tables
and the two results are compared as multisets (floats to 6 decimals).
"""

from __future__ import annotations

import pytest

from donorlake.operators import reports_sql, screening_sql
from donorlake.plans import analytics, jobs, models
from tests.helpers import duckdb_rows, sorted_rows

CASES = {
    "ingest_screening_forms": (jobs.ingest_screening_forms, reports_sql.INGEST_SCREENING_FORMS_SQL),
    "ingest_donation_records": (jobs.ingest_donation_records, reports_sql.INGEST_DONATION_RECORDS_SQL),
    "filter_bounds": (jobs.filter_bounds, reports_sql.FILTER_BOUNDS_SQL),
    "filter_cohort": (jobs.filter_cohort, reports_sql.FILTER_COHORT_SQL),
    "district_counts": (jobs.district_counts, reports_sql.DISTRICT_COUNTS_SQL),
    "top_neighborhoods": (jobs.top_neighborhoods, reports_sql.TOP_NEIGHBORHOODS_SQL),
    "rejection_reason_counts": (jobs.rejection_reason_counts, reports_sql.REJECTION_REASON_COUNTS_SQL),
    "condition_prevalence": (jobs.condition_prevalence, reports_sql.CONDITION_PREVALENCE_SQL),
    "top_rejection_reasons": (jobs.top_rejection_reasons, reports_sql.TOP_REJECTION_REASONS_SQL),
    "eligibility_by_condition": (jobs.eligibility_by_condition, reports_sql.ELIGIBILITY_BY_CONDITION_SQL),
    "age_demographics": (jobs.age_demographics, reports_sql.AGE_DEMOGRAPHICS_SQL),
    "gender_demographics": (jobs.gender_demographics, reports_sql.GENDER_DEMOGRAPHICS_SQL),
    "eligibility_distribution": (jobs.eligibility_distribution, reports_sql.ELIGIBILITY_DISTRIBUTION_SQL),
    "gender_eligibility_crosstab": (jobs.gender_eligibility_crosstab, reports_sql.GENDER_ELIGIBILITY_CROSSTAB_SQL),
    "repeat_donation_rate": (jobs.repeat_donation_rate, reports_sql.REPEAT_DONATION_RATE_SQL),
    "named_subset_sizes": (jobs.named_subset_sizes, reports_sql.NAMED_SUBSET_SIZES_SQL),
    "candidate_bins": (jobs.candidate_bins, reports_sql.CANDIDATE_BINS_SQL),
    "distinct_values": (jobs.distinct_values, reports_sql.DISTINCT_VALUES_SQL),
    "dashboard_overview": (jobs.dashboard_overview, reports_sql.DASHBOARD_OVERVIEW_SQL),
    "preview_rows": (jobs.preview_rows, reports_sql.PREVIEW_ROWS_SQL),
    "daily_donations": (jobs.daily_donations, reports_sql.DAILY_DONATIONS_SQL),
    "value_counts": (jobs.value_counts, reports_sql.VALUE_COUNTS_SQL),
    "menstrual_flag": (jobs.menstrual_flag, reports_sql.MENSTRUAL_FLAG_SQL),
    "channel_conversion": (analytics.channel_conversion, reports_sql.CHANNEL_CONVERSION_SQL),
    "campaign_roi": (analytics.campaign_roi, reports_sql.CAMPAIGN_ROI_SQL),
    "weight_hemoglobin_grid": (analytics.weight_hemoglobin_grid, reports_sql.WEIGHT_HEMOGLOBIN_GRID_SQL),
    "hemoglobin_edges": (models.hemoglobin_edges, reports_sql.HEMOGLOBIN_EDGES_SQL),
    "describe_numeric": (analytics.describe_numeric, reports_sql.DESCRIBE_NUMERIC_SQL),
    "density_histogram": (analytics.density_histogram, reports_sql.DENSITY_HISTOGRAM_SQL),
    "donation_trends": (analytics.donation_trends, reports_sql.DONATION_TRENDS_SQL),
    "retention_cohorts": (analytics.retention_cohorts, reports_sql.RETENTION_COHORTS_SQL),
    "group_professions": (analytics.group_professions, reports_sql.GROUP_PROFESSIONS_SQL),
    "standardize_features": (analytics.standardize_features, reports_sql.STANDARDIZE_FEATURES_SQL),
    "histograms": (analytics.histograms, reports_sql.HISTOGRAMS_SQL),
    "correlation_matrix": (analytics.correlation_matrix, reports_sql.CORRELATION_MATRIX_SQL),
    "kde_curves": (analytics.kde_curves, reports_sql.KDE_CURVES_SQL),
    "ineligibility_reasons": (jobs.ineligibility_reasons, screening_sql.INELIGIBILITY_REASONS_SQL),
    "rule_verdict": (jobs.rule_verdict, screening_sql.RULE_VERDICT_SQL),
    "district_deferral_summary": (jobs.district_deferral_summary, screening_sql.DISTRICT_DEFERRAL_SUMMARY_SQL),
    "screening_drift": (jobs.screening_drift, screening_sql.SCREENING_DRIFT_SQL),
    "screening_features": (jobs.screening_features, screening_sql.SCREENING_FEATURES_SQL),
    "screening_warnings": (jobs.screening_warnings, screening_sql.SCREENING_WARNINGS_SQL),
    "donor_profile": (jobs.donor_profile, screening_sql.DONOR_PROFILE_SQL),
    "eligibility_timeline": (jobs.eligibility_timeline, screening_sql.ELIGIBILITY_TIMELINE_SQL),
    "select_profile_columns": (jobs.select_profile_columns, screening_sql.SELECT_PROFILE_COLUMNS_SQL),
    "column_profile": (analytics.column_profile, screening_sql.COLUMN_PROFILE_SQL),
    "box_stats": (analytics.box_stats, screening_sql.BOX_STATS_SQL),
    "modal_ranges": (analytics.modal_ranges, screening_sql.MODAL_RANGES_SQL),
    "boundary_centroids": (analytics.boundary_centroids, screening_sql.BOUNDARY_CENTROIDS_SQL),
    "participation_by_area": (analytics.participation_by_area, screening_sql.PARTICIPATION_BY_AREA_SQL),
    "boundary_map_layers": (analytics.boundary_map_layers, screening_sql.BOUNDARY_MAP_LAYERS_SQL),
    "map_center": (analytics.map_center, screening_sql.MAP_CENTER_SQL),
    "word_frequencies": (analytics.word_frequencies, screening_sql.WORD_FREQUENCIES_SQL),
    "peer_match_rates": (analytics.peer_match_rates, screening_sql.PEER_MATCH_RATES_SQL),
    "hemoglobin_quartile_bins": (models.hemoglobin_quartile_bins, screening_sql.HEMOGLOBIN_QUARTILE_BINS_SQL),
    "validate_screening_requests": (jobs.validate_screening_requests, screening_sql.VALIDATE_SCREENING_REQUESTS_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, small_dir, name):
    job, sql = CASES[name]
    got = sorted_rows(job(spark, small_dir).collect())
    expected = sorted_rows(duckdb_rows(small_dir, sql))
    assert got == expected


@pytest.mark.parametrize("name", ["ingest_screening_forms", "ingest_donation_records", "rule_verdict",
                                  "ineligibility_reasons", "screening_features", "value_counts",
                                  "eligibility_timeline", "channel_conversion", "peer_match_rates",
                                  "retention_cohorts", "distinct_values", "box_stats",
                                  "validate_screening_requests", "screening_drift", "histograms",
                                  "kde_curves", "correlation_matrix"])
def test_matches_reference_sql_on_odd_rows(spark, odd_dir, name):
    job, sql = CASES[name]
    assert sorted_rows(job(spark, odd_dir).collect()) == sorted_rows(duckdb_rows(odd_dir, sql))
