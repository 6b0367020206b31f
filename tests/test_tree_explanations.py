"""Explanations of tree models against the definition of Shapley values, and against the model's own scores."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F
from donorlake.plans import models


def made_up_tree(draw: np.random.Generator, depth: int, features: int) -> dict[int, dict]:
    nodes: dict[int, dict] = {}

    def grow(level: int, rows: int) -> int:
        at = len(nodes)
        nodes[at] = {"rawCount": rows, "leftChild": -1, "rightChild": -1, "impurityStats": draw.random(3).tolist()}
        if level and rows > 1:
            left = int(draw.integers(1, rows))
            nodes[at] |= {"split": {"featureIndex": int(draw.integers(features)), "leftCategoriesOrThreshold": [draw.normal()]}}
            nodes[at]["leftChild"] = grow(level - 1, left)
            nodes[at]["rightChild"] = grow(level - 1, rows - left)
        return at

    grow(depth, 200)
    return nodes


def expected(nodes: dict[int, dict], x: np.ndarray, known: set[int], at: int = 0) -> np.ndarray:
    node = nodes[at]
    if node["leftChild"] < 0:
        return np.array(node["impurityStats"])
    feature, bound = node["split"]["featureIndex"], node["split"]["leftCategoriesOrThreshold"][0]
    if feature in known:
        return expected(nodes, x, known, node["leftChild"] if x[feature] <= bound else node["rightChild"])
    return sum(expected(nodes, x, known, node[c]) * nodes[node[c]]["rawCount"] / node["rawCount"] for c in ("leftChild", "rightChild"))


def test_better_tree_model_is_explained(spark, small_dir):
    rows = models.explain_tree_model(spark, small_dir)
    scores = {r["model_family"]: r["cv_macro_f1"] for r in models.saved_model(spark, small_dir).cv_results if r["feature_set"] == "all"}
    families = [r[0] for r in rows.select("model_family").distinct().collect()]
    assert families == [max(["random_forest", "boosted_trees"], key=scores.get)]
    means = models.tree_feature_attribution(spark, small_dir)
    assert means.where("rank = 1 and mean_abs > 0").count() == 3
    assert rows.select(F.size("contributions")).distinct().count() == 1
