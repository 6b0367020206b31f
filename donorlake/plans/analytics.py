"""Jobs for statistics, geography, feedback text, campaigns, history and segments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from donorlake.operators import (area_names, campaigns, donations as history, donor_return, geo, peers, reports, segments,
                                 stats, text, trends)
from donorlake.plans.jobs import candidates, donations
from donorlake.plans.store import fit_or_load, materialize
from donorlake.sources.tables import read_table, table_path


# --- statistics -------------------------------------------------------------------------------

def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, deviation, extremes and quartiles of the candidate measures."""
    return stats.describe_numeric(candidates(spark, data_dir))


def approx_describe_numeric(spark, data_dir):
    """Summary statistics with sketch-based quartiles."""
    return stats.approx_describe_numeric(candidates(spark, data_dir))


def column_profile(spark, data_dir):
    """Type, present and missing counts of every candidate column."""
    return stats.column_profile(candidates(spark, data_dir))


def histograms(spark, data_dir):
    """Equal-width histograms behind the dashboard charts."""
    return stats.histograms(candidates(spark, data_dir))


def density_histogram(spark, data_dir):
    """Hemoglobin density in half-unit bins, overall and by gender."""
    return stats.density_histogram(candidates(spark, data_dir))


def kde_curves(spark, data_dir):
    """Gaussian kernel density curves of hemoglobin."""
    return stats.kde_curves(candidates(spark, data_dir))


def box_stats(spark, data_dir):
    """Quartiles, whiskers and outlier counts for the box plots."""
    return stats.box_stats(candidates(spark, data_dir))


def correlation_matrix(spark, data_dir, drop=("candidate_id",), min_fill=0.5):
    """Correlations among the columns worth profiling, plus BMI."""
    cands = candidates(spark, data_dir)
    chosen = reports.select_profile_columns(cands, drop, min_fill)
    # Six rows at most: the considered numeric columns.
    kept = [r["column_name"] for r in chosen.where(F.col("kept")).select("column_name").collect()]
    order = [c for c in reports.PROFILE_CANDIDATE_COLUMNS if c in kept]
    return stats.correlation_matrix(cands, order)


def weight_hemoglobin_grid(spark, data_dir, weight_width=5.0, hemoglobin_width=0.5):
    """Weight by hemoglobin cell counts for the scatter view."""
    return stats.weight_hemoglobin_grid(candidates(spark, data_dir), weight_width, hemoglobin_width)


def modal_ranges(spark, data_dir):
    """Span of the five most frequent ages, weights and hemoglobin levels."""
    return stats.modal_ranges(candidates(spark, data_dir))


# --- geography --------------------------------------------------------------------------------

def boundaries(spark, data_dir):
    """The boundary features with their declared schema."""
    return read_table(spark, data_dir, "boundaries")


def _names(cands: DataFrame, column: str) -> DataFrame:
    return cands.where(F.col(column).isNotNull()).select(F.col(column).alias("name")).distinct()


def boundary_centroids(spark, data_dir):
    """Outer ring and vertex centroid of every boundary feature."""
    return geo.boundary_centroids(boundaries(spark, data_dir))


def boundary_map_layers(spark, data_dir):
    """District and neighborhood map layers named by the candidates."""
    cands = candidates(spark, data_dir)
    return geo.boundary_map_layers(boundaries(spark, data_dir), _names(cands, "residence_district"),
                                   _names(cands, "residence_neighborhood"))


def map_center(spark, data_dir):
    """Mean of all outer-ring points of the map layers."""
    cands = candidates(spark, data_dir)
    layers = geo.map_layers(boundaries(spark, data_dir), _names(cands, "residence_district"),
                            _names(cands, "residence_neighborhood"))
    return geo.map_center(layers)


def match_area_names(spark, data_dir):
    """The mapped area that each typed district or neighborhood name means."""
    return area_names.match_area_names(candidates(spark, data_dir), boundaries(spark, data_dir))


def monthly_summaries(spark, data_dir):
    """Counts and quantile sketches by month, district and measure, written once per version of the forms."""
    return materialize(spark, "monthly_summaries", [table_path(data_dir, "screenings")],
                       lambda: trends.monthly_summaries(candidates(spark, data_dir)))


def measure_trends(spark, data_dir):
    """Quartiles of hemoglobin, weight and age by district and month, and over longer spans."""
    return trends.measure_trends(monthly_summaries(spark, data_dir))


def participation_by_area(spark, data_dir):
    """Candidates per boundary feature with its centroid."""
    return geo.participation_by_area(candidates(spark, data_dir), boundaries(spark, data_dir))


# --- feedback text ----------------------------------------------------------------------------

def sentiment_scores(spark, data_dir):
    """Compound lexicon sentiment of every feedback text."""
    return text.sentiment_scores(candidates(spark, data_dir), read_table(spark, data_dir, "lexicon"))


def feedback_sentiment_report(spark, data_dir):
    """Positive, Neutral and Negative feedback counts and shares."""
    return text.sentiment_distribution(sentiment_scores(spark, data_dir))


def word_frequencies(spark, data_dir):
    """The most frequent feedback terms for the word cloud."""
    return text.word_frequencies(candidates(spark, data_dir))


# --- campaigns and donation history ---------------------------------------------------------

def channel_conversion(spark, data_dir):
    """Conversion rate of each recruitment channel."""
    return campaigns.channel_conversion(read_table(spark, data_dir, "campaign_stats"))


def campaign_roi(spark, data_dir, value=25.0):
    """Cost per conversion and return on spend per channel."""
    return campaigns.campaign_roi(read_table(spark, data_dir, "campaign_stats"), value)


def donation_trends(spark, data_dir):
    """Monthly donations per gender and donation type, peaks ranked."""
    return history.donation_trends(donations(spark, data_dir))


def retention_cohorts(spark, data_dir):
    """Donor retention by first-donation month."""
    return history.retention_cohorts(donations(spark, data_dir))


def donation_safety_audit(spark, data_dir):
    """Donations that the medical rules should have stopped, and donors with conflicting blood groups."""
    return history.donation_safety_audit(read_table(spark, data_dir, "donations"), read_table(spark, data_dir, "donation_entries"))


def _return_model(spark, data_dir, cutoff, seed):
    histories = donor_return.donor_histories(read_table(spark, data_dir, "donations"), cutoff, seed)
    return histories, fit_or_load(spark, f"donor_return_{cutoff}_{seed}", [table_path(data_dir, "donations")],
                                  lambda: donor_return.fit_return_model(histories))


def predict_donor_return(spark, data_dir, cutoff=donor_return.CUTOFF, seed=donor_return.SEED):
    """Each donor's probability of giving again within a year of the cutoff, by a stored model."""
    return donor_return.return_probabilities(*_return_model(spark, data_dir, cutoff, seed))


def donor_return_attributes(spark, data_dir, cutoff=donor_return.CUTOFF, seed=donor_return.SEED):
    """How strongly each attribute of a donor goes with coming back."""
    return donor_return.attribute_strengths(*_return_model(spark, data_dir, cutoff, seed))


# --- peers and segments -----------------------------------------------------------------------

def peer_match_rates(spark, data_dir):
    """Population shares matching each candidate's age band, gender, BMI band and education."""
    cands = candidates(spark, data_dir)
    return peers.peer_match_rates(cands, cands)


def peer_centres(spark, data_dir, k=4, seed=42):
    """Peer-cluster centres, fitted once per version of the screenings table."""
    return fit_or_load(spark, f"peer_centres_k{k}_s{seed}", [table_path(data_dir, "screenings")],
                       lambda: peers.fit_peer_centres(candidates(spark, data_dir), k, seed))


def peer_clusters(spark, data_dir):
    """Peer cluster and centre of every candidate."""
    return peers.peer_clusters(candidates(spark, data_dir), peer_centres(spark, data_dir))


def similar_donors(spark, data_dir):
    """Peer cluster summary and common factors per candidate."""
    cands = candidates(spark, data_dir)
    return peers.similar_donors(cands, cands, peer_centres(spark, data_dir))


def grouped_candidates(spark, data_dir):
    """Clean candidates with their profession group."""
    return segments.group_professions(candidates(spark, data_dir),
                                      read_table(spark, data_dir, "profession_groups"))


def group_professions(spark, data_dir):
    """Profession group of every candidate."""
    return grouped_candidates(spark, data_dir).select("candidate_id", "profession", "profession_group")


def label_encode(spark, data_dir):
    """Sorted-order codes of the segmentation categories."""
    coded = segments.label_encode(grouped_candidates(spark, data_dir))
    return coded.select("candidate_id", *[o for _, o in segments.ENCODED])


def standardize_features(spark, data_dir):
    """Population z-scores of age, weight and hemoglobin."""
    return segments.standardize_features(candidates(spark, data_dir))


def _segments(spark, data_dir, k=4, seed=42, starts=10):
    """Segment rows with cluster ids; the centres are fitted once per input version."""
    rows = segments.segment_rows(grouped_candidates(spark, data_dir))
    inputs = [table_path(data_dir, "screenings"), table_path(data_dir, "profession_groups")]
    centres = fit_or_load(spark, f"segment_centres_k{k}_s{seed}_n{starts}", inputs,
                          lambda: segments.segment_donors(rows, k, seed, starts)[1])
    return segments.assign_segments(rows, centres), centres


def segment_donors(spark, data_dir):
    """Donor segment of every eligible candidate with the three measures."""
    assigned, _ = _segments(spark, data_dir)
    return assigned.select("candidate_id", "cluster_id")


def dominant_segment(spark, data_dir):
    """Size and share of each donor segment, the largest marked."""
    assigned, _ = _segments(spark, data_dir)
    return segments.dominant_segment(assigned)


def ideal_donor_profile(spark, data_dir):
    """Profile of the largest donor segment."""
    assigned, _ = _segments(spark, data_dir)
    # Exactly one segment is marked dominant, so this side is a single row.
    dominant = F.broadcast(segments.dominant_segment(assigned).where(F.col("dominant")).select("cluster_id"))
    return segments.ideal_donor_profile(assigned.join(dominant, "cluster_id", "left_semi"))
