"""Train multiple decision trees in shared passes, producing the same nodes as ``DecisionTreeClassifier``.

The first boosting iteration fits labels encoded as -1 and 1. Their variance is twice their Gini impurity, so the splits
match those of a Gini tree. A shallow tree is a truncated deep tree, so only the deepest tree is trained for each
combination of ``max_bins`` and fold.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import numpy as np
from py4j.java_gateway import JavaObject
from pyspark import RDD
from pyspark.ml.classification import DecisionTreeClassificationModel
from pyspark.sql import DataFrame

from paysieve.models.blocks import Block, slots_of_kind
from paysieve.models.boosting import ROOT, Tree, train_ensembles
from paysieve.models.candidates import Candidate, boosted
from paysieve.models.fraud_model import copy_estimator_params


def fit_trees(
    blocks: RDD[Block],
    wanted: Sequence[tuple[Candidate, int]],
    rows_without: Mapping[int, DataFrame],
) -> list[DecisionTreeClassificationModel]:
    """Fit a tree per (candidate, held-out fold) in ``wanted``. ``rows_without`` maps each fold to its training set."""
    fits_by_depth = sorted(wanted, key=lambda fit: fit[0].max_depth)
    max_depths = {
        (candidate.max_bins, fold): candidate.max_depth
        for candidate, fold in fits_by_depth
    }
    boosting_fits = [
        (boosted(depth, bins, 1), fold) for (bins, fold), depth in max_depths.items()
    ]
    ensembles, num_features = train_ensembles(blocks, boosting_fits, rows_without)
    deepest_trees = {key: trees[0] for key, trees in zip(max_depths, ensembles)}
    return [
        _to_spark_model(
            candidate,
            rows_without[fold],
            num_features,
            *deepest_trees[candidate.max_bins, fold],
        )
        for candidate, fold in wanted
    ]


def _to_spark_model(
    candidate: Candidate,
    train_df: DataFrame,
    num_features: int,
    tree: Tree,
    leaf_stats: Mapping[int, np.ndarray],
) -> DecisionTreeClassificationModel:
    """Convert the tree to a Spark ML model, truncated to the candidate's maximum depth.

    As in Spark ML, a subtree whose leaves all predict the same class is pruned to a single leaf.
    """
    spark_pkg = train_df.sparkSession._jvm.org.apache.spark
    one_hot_indices = slots_of_kind(train_df, "binary")
    tree_pkg = spark_pkg.ml.tree
    gini = spark_pkg.mllib.tree.impurity.GiniCalculator
    parse_vector = spark_pkg.mllib.linalg.Vectors.parse

    def get_node_stats(node: int) -> np.ndarray:
        """Return the node's non-fraud weight, fraud weight and distinct row count."""
        if node in tree.splits:
            return get_node_stats(2 * node) + get_node_stats(2 * node + 1)
        weight, label_sum, _, row_count = leaf_stats[node]
        return np.array([(weight - label_sum) / 2, (weight + label_sum) / 2, row_count])

    def get_leaf_predictions(node: int) -> set[float]:
        if node in tree.splits and node.bit_length() <= candidate.max_depth:
            return get_leaf_predictions(2 * node) | get_leaf_predictions(2 * node + 1)
        return {float(get_node_stats(node)[:2].argmax())}

    def build_node(node: int) -> JavaObject:
        negatives, positives, row_count = get_node_stats(node).tolist()
        impurity_stats = gini(
            parse_vector(f"[{negatives},{positives}]").toArray(), int(row_count)
        )
        prediction = float(positives > negatives)
        impurity = 2 * negatives * positives / (negatives + positives) ** 2
        if len(get_leaf_predictions(node)) == 1:
            return tree_pkg.LeafNode(prediction, impurity, impurity_stats)
        split, left = tree.splits[node], 2 * node
        if split.slot in one_hot_indices:
            # For a one-hot feature, Spark ML assigns the category with fewer fraud rows to the left child.
            left += int(get_node_stats(left + 1)[1] < get_node_stats(left)[1])
            java_split = tree_pkg.CategoricalSplit(
                split.slot, parse_vector(f"[{left % 2}]").toArray(), 2
            )
        else:
            java_split = tree_pkg.ContinuousSplit(split.slot, split.threshold)
        return tree_pkg.InternalNode(
            prediction,
            impurity,
            split.gain / 2,
            build_node(left),
            build_node(left ^ 1),
            java_split,
            impurity_stats,
        )

    estimator = candidate.estimator()
    java_model = spark_pkg.ml.classification.DecisionTreeClassificationModel(
        estimator.uid, build_node(ROOT), num_features, 2
    )
    return copy_estimator_params(estimator, DecisionTreeClassificationModel(java_model))
