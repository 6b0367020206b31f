"""Jobs around the eligibility model: train, score, evaluate, explain, screen."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from donorlake.functions.columns import round_half_even
from donorlake.functions.rules import reasons_column
from donorlake.operators import eligibility, model as ml, peers, tree_explanations as trees
from donorlake.operators.segments import group_professions as attach_groups
from donorlake.plans.analytics import peer_centres
from donorlake.plans.jobs import candidates
from donorlake.plans.store import materialize, store_path
from donorlake.schema import CLASS_ORDER, DEFAULT_AS_OF, LABEL_ELIGIBLE, LABEL_TEMPORARY
from donorlake.sources.tables import read_table, table_path

MODEL_INPUTS = ["screenings", "profession_groups"]


def grouped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean candidates with their profession group."""
    return attach_groups(candidates(spark, data_dir), read_table(spark, data_dir, "profession_groups"))


def model_path(spark: SparkSession, data_dir: str) -> str:
    return store_path(spark, "models", "eligibility", [table_path(data_dir, t) for t in MODEL_INPUTS])


# Models already loaded in this process, by stored path.
_LOADED: dict[str, ml.EligibilityModel] = {}


def saved_model(spark: SparkSession, data_dir: str) -> ml.EligibilityModel:
    """The stored model for these inputs; trained and saved on first use."""
    path = model_path(spark, data_dir)
    if path not in _LOADED:
        if not ml.EligibilityModel.exists(spark, path):
            model, _ = ml.train(grouped(spark, data_dir), DEFAULT_AS_OF)
            model.save(spark, path)
        _LOADED[path] = ml.EligibilityModel.load(spark, path)
    return _LOADED[path]


def train_eligibility_model(spark, data_dir):
    """Cross-validated macro F1 of each family per feature set, and the chosen family."""
    model = saved_model(spark, data_dir)
    rows = [(r["feature_set"], r["model_family"], r["cv_macro_f1"], r["chosen"]) for r in model.cv_results]
    return spark.createDataFrame(rows, "feature_set string, model_family string, cv_macro_f1 double, chosen boolean")


def scorable(rows: DataFrame) -> DataFrame:
    """Rows with the inputs the model needs: age, gender, weight and hemoglobin."""
    return rows.where(F.col("age").isNotNull() & F.col("gender").isNotNull() & F.col("weight").isNotNull()
                      & F.col("hemoglobin_level").isNotNull())


def model_score(spark, data_dir):
    """Predicted label and class probabilities of every scorable candidate."""
    scored = saved_model(spark, data_dir).score(scorable(grouped(spark, data_dir)))
    return scored.select("candidate_id", F.col("model_prediction").alias("prediction"),
                         F.col("probability_array").alias("probability"))


def probability_breakdown(spark, data_dir):
    """Class probabilities as percentage rows for display."""
    scores = model_score(spark, data_dir)
    labels = F.array(*[F.lit(c) for c in CLASS_ORDER])
    exploded = scores.select("candidate_id", F.posexplode("probability").alias("i", "p"))
    return exploded.select("candidate_id", labels[F.col("i")].alias("class_label"),
                           round_half_even(F.col("p") * F.lit(100.0), 1).alias("pct"))


def evaluate_eligibility_model(spark, data_dir):
    """Held-out precision, recall, F1, ROC-AUC and accuracy of the stored model."""
    return ml.evaluate(saved_model(spark, data_dir), ml.held_out(grouped(spark, data_dir)))


def feature_attribution(spark, data_dir):
    """Mean absolute linear contribution of each feature to each class."""
    return ml.feature_attribution(saved_model(spark, data_dir), ml.held_out(grouped(spark, data_dir)))


def tree_model(spark: SparkSession, data_dir: str) -> tuple[ml.EligibilityModel, str]:
    """The better of the two tree families, with its place; fitted and stored beside the model in use if that is another."""
    chosen, path = saved_model(spark, data_dir), model_path(spark, data_dir)
    scores = {r["model_family"]: r for r in chosen.cv_results if r["feature_set"] == "all"}
    best = max(trees.TREE_FAMILIES, key=lambda family: scores[family]["cv_macro_f1"])
    if best == chosen.family:
        return chosen, path
    path = f"{path}-{best}"
    if not ml.EligibilityModel.exists(spark, path):
        replace(chosen, family=best, params=scores[best]["params"]).refitted(ml.split(grouped(spark, data_dir))[0]).save(spark, path)
    return ml.EligibilityModel.load(spark, path), path


def explain_tree_model(spark, data_dir):
    """How much each feature moved each held-out candidate's score for each class, by the better tree model."""
    model, path = tree_model(spark, data_dir)
    return trees.explain(model, trees.stored_leaves(spark, path, model), ml.held_out(grouped(spark, data_dir)))


def tree_feature_attribution(spark, data_dir):
    """Mean absolute contribution of each feature to each class of the better tree model."""
    return trees.mean_contributions(explain_tree_model(spark, data_dir))


def hemoglobin_edges(spark, data_dir):
    """Minimum, quartiles and maximum of labelled hemoglobin levels."""
    return ml.hemoglobin_edges(candidates(spark, data_dir))


def hemoglobin_quartile_bins(spark, data_dir):
    """Hemoglobin quartile bin of every candidate."""
    cands = candidates(spark, data_dir)
    edges = ml.edge_values(cands)
    return cands.select("candidate_id", "hemoglobin_level",
                        ml.hemoglobin_bin(F.col("hemoglobin_level"), edges).alias("hemoglobin_bin"))


def screen(rows: DataFrame, population: DataFrame, model: ml.EligibilityModel, centres, as_of=DEFAULT_AS_OF):
    """The hybrid verdict with reasons, profile, timeline, tips and a peer summary.

    Gate rules decide first and a permanent rule always wins; the model
    decides only rows no rule decided and that carry its required inputs.
    Everything is computed on the rows themselves; the only joins are to
    small aggregates (peer band counts, cluster summaries).
    """
    verdict = eligibility.verdict_columns(as_of)
    ruled = rows.select("*", verdict["verdict"].alias("_verdict"), verdict["probability"].alias("_rule_p"),
                        verdict["rules"].alias("_rules"), reasons_column(as_of).alias("_reasons"))
    with_rates = peers.peer_match_rates(ruled, population, keep=ruled.columns)
    carried = ["_verdict", "_rule_p", "_rules", "_reasons", "age", "gender", "height", "weight",
               "hemoglobin_level", "last_donation_date", "common_factors"]
    staged = model.score(with_rates, keep=carried, as_of=as_of)
    can_score = (F.col("hemoglobin_level").isNotNull() & F.col("age").isNotNull() & F.col("gender").isNotNull()
                 & F.col("weight").isNotNull())
    prediction = F.coalesce(F.col("_verdict"), F.when(can_score, F.col("model_prediction")))
    probability = F.coalesce(F.col("_rule_p"), F.when(can_score, F.col("probability_array")))
    empty_reasons = F.array().cast(f"array<{eligibility.RULE_REASON_STRUCT}>")
    reasons = (F.when(F.col("_verdict").isNotNull(), eligibility.gate_reasons(F.col("_reasons"), F.col("_rules")))
               .when(can_score & (F.col("model_prediction") != LABEL_ELIGIBLE), F.col("_reasons"))
               .otherwise(empty_reasons))
    features = {c: F.col(c) for c in ("bmi", "health_risks_count", "days_since_last_donation", "has_donated_before")}
    temporary = F.col("prediction").eqNullSafe(F.lit(LABEL_TEMPORARY))
    decided = staged.select(
        "candidate_id", prediction.alias("prediction"), probability.alias("probability"),
        reasons.alias("ineligibility_reasons"),
        eligibility.donor_profile_columns(F.col("age"), F.col("hemoglobin_level"), features).alias("donor_profile"),
        "last_donation_date", "age", "height", "weight", "hemoglobin_level", "common_factors")
    with_plans = decided.select(
        "*", F.when(temporary, eligibility.timeline_column(F.col("ineligibility_reasons"), as_of))
        .otherwise(F.array().cast(f"array<{eligibility.TIMELINE_STRUCT}>")).alias("eligibility_timeline"),
        F.when(temporary, eligibility.tips_column(F.col("ineligibility_reasons")))
        .otherwise(F.array().cast(f"array<{eligibility.TIP_STRUCT}>")).alias("improvement_tips"))
    summary = peers.cluster_summary(population, centres)
    clustered = peers.assign_clusters(with_plans, centres).join(summary, "cluster_id", "left")
    return clustered.select(
        "candidate_id", "prediction", "probability", "ineligibility_reasons", "donor_profile",
        "eligibility_timeline", "improvement_tips",
        F.struct(F.coalesce(F.col("similar_count"), F.lit(0)).cast("bigint").alias("similar_count"),
                 F.col("eligibility_rate").alias("eligibility_rate"), F.col("common_factors").alias("common_factors"),
                 F.col("cluster_id").alias("cluster_id")).alias("similar_donors"))


def screen_candidates_batch(spark, data_dir, as_of=DEFAULT_AS_OF):
    """The hybrid screen of every clean candidate."""
    rows = grouped(spark, data_dir)
    return screen(rows, candidates(spark, data_dir), saved_model(spark, data_dir), peer_centres(spark, data_dir),
                  as_of)


def rebalance_training_set(spark, data_dir):
    """The training split with classes of equal size, written once per version of the inputs."""
    return materialize(spark, "balanced_training", [table_path(data_dir, t) for t in MODEL_INPUTS],
                       lambda: ml.rebalance(ml.split(grouped(spark, data_dir))[0]))


def compare_balanced_training(spark, data_dir):
    """Held-out quality per class of the stored model and of the same model fitted on the rebalanced rows.

    The second model is stored beside the first.
    """
    labelled = grouped(spark, data_dir)
    original, holdout = ml.split(labelled)
    balanced = rebalance_training_set(spark, data_dir)
    path = f"{model_path(spark, data_dir)}-balanced"
    if not ml.EligibilityModel.exists(spark, path):
        saved_model(spark, data_dir).refitted(balanced).save(spark, path)
    out = None
    for name, model, rows in (("original", saved_model(spark, data_dir), original),
                              ("rebalanced", ml.EligibilityModel.load(spark, path), balanced)):
        sizes = ml.label_sizes(rows)
        sizes = {label: sizes.get(label, 0) for label in CLASS_ORDER} | {"macro": sum(sizes.values())}
        used = F.create_map(*[F.lit(x) for pair in sizes.items() for x in pair])[F.col("class_label")]
        scores = ml.evaluate(model, holdout).select(
            F.lit(name).alias("training_set"), "class_label", used.cast("bigint").alias("training_rows"), "support",
            "precision", "recall", "f1", "roc_auc")
        out = scores if out is None else out.unionByName(scores)
    return out
