"""Inspect fitted tree models: decision tree rules, and the loss curve and feature importance of boosted models."""

from __future__ import annotations

import math
from bisect import bisect_right
from collections.abc import Iterator
from dataclasses import asdict, dataclass

from py4j.java_gateway import JavaObject
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paysieve.functions.columns import quoted
from paysieve.functions.copies import count_rows
from paysieve.functions.long_form import COLUMN_NAME
from paysieve.layout import KEY, LABEL
from paysieve.models.fraud_model import FraudModel
from paysieve.models.training import design_matrix
from paysieve.operators.levels import LEVEL
from paysieve.sources.inputs import create_small_dataframe

ROOT = 1


@dataclass(frozen=True)
class SplitRule:
    """The split at internal node n. Rows above the threshold, or equal to the level, go to 2n+1 and the rest to 2n."""

    column_name: str
    threshold: float | None = None
    level_value: str | None = None

    def is_met(self) -> Column:
        """Return the predicate that routes a row to the right child, 2n+1."""
        column = F.col(quoted(self.column_name))
        return (
            column == self.level_value
            if self.threshold is None
            else column > self.threshold
        )


def _is_leaf(node: JavaObject) -> bool:
    return node.getClass().getSimpleName() == "LeafNode"


def _iter_internal_nodes(node: JavaObject) -> Iterator[JavaObject]:
    if not _is_leaf(node):
        yield node
        yield from _iter_internal_nodes(node.leftChild())
        yield from _iter_internal_nodes(node.rightChild())


def extract_tree_rules(model: FraudModel) -> dict[int, SplitRule]:
    """Return a decision tree's split rules in terms of the raw columns, keyed by node number."""
    if model.classifier is None:
        return {}
    root = model.classifier._java_obj.rootNode()
    numeric_columns = model.encoder.features.numeric
    used_slots = [node.split().featureIndex() for node in _iter_internal_nodes(root)]
    levels_df = model.encoder.level_slots().filter(F.col("slot").isin(used_slots))
    level_rules = {
        row.slot: SplitRule(row[COLUMN_NAME], level_value=row[LEVEL])
        for row in levels_df.collect()
    }

    rules, stack = {}, [(ROOT, root)]
    while stack:
        node_no, node = stack.pop()
        if _is_leaf(node):
            continue
        split = node.split()
        false_child = node.leftChild()
        true_child = node.rightChild()
        slot = split.featureIndex()
        if slot < len(numeric_columns):
            rules[node_no] = SplitRule(
                numeric_columns[slot], threshold=split.threshold()
            )
        else:
            rules[node_no] = level_rules[slot]
            if 1.0 in list(split.leftCategories()):
                false_child, true_child = true_child, false_child
        stack += [(2 * node_no, false_child), (2 * node_no + 1, true_child)]
    return rules


def summarise_tree_nodes(
    model: FraudModel, df: DataFrame, label: str = LABEL
) -> DataFrame:
    """Return the split rule, row count and fraud count of each node reached by at least one row of ``df``."""
    rules = extract_tree_rules(model)

    def route_to_leaf(node_no: int) -> Column:
        if node_no not in rules:
            return F.lit(node_no)
        return F.when(
            rules[node_no].is_met(), route_to_leaf(2 * node_no + 1)
        ).otherwise(route_to_leaf(2 * node_no))

    leaves_df = df.groupBy(route_to_leaf(ROOT).alias("leaf")).agg(
        count_rows(df).alias("row_count"),
        count_rows(df, F.col(label) == 1).alias("fraud_count"),
    )
    path_to_root = F.expr(
        "transform(sequence(0, length(bin(leaf)) - 1), steps -> shiftright(leaf, steps))"
    )
    nodes_df = (
        leaves_df.withColumn("node_no", F.explode(path_to_root))
        .groupBy("node_no")
        .agg(
            F.sum("row_count").alias("row_count"),
            F.sum("fraud_count").alias("fraud_count"),
        )
    )
    rules_df = create_small_dataframe(
        df.sparkSession,
        ({"node_no": node_no, **asdict(rule)} for node_no, rule in rules.items()),
        f"node_no int, {COLUMN_NAME} string, threshold double, {LEVEL} string",
    )
    return nodes_df.join(rules_df, "node_no", "left").select(
        *rules_df.columns, "row_count", "fraud_count"
    )


def log_loss_by_iteration(
    model: FraudModel, df: DataFrame, key: str = KEY, label: str = LABEL
) -> list[float | None]:
    """Return the mean log loss after each boosting iteration. All values are None without a classifier or rows."""
    if model.classifier is None or df.isEmpty():
        return [None] * model.candidate.max_iter
    # Spark's logistic loss for boosting is twice the negative log-likelihood.
    return [
        loss / 2
        for loss in model.classifier.evaluateEachIteration(
            design_matrix(df, model.encoder, key, label)
        )
    ]


def column_importance(model: FraudModel) -> list[dict]:
    """Return the split count, normalised gain and importance rank of each feature column of a boosted model.

    A split's gain is its impurity decrease times its row count. Categorical columns sum the gains of all their levels.
    """
    columns = model.encoder.features.terms
    slot_offsets = [
        *range(len(model.encoder.features.numeric)),
        *model.encoder.first_slots.values(),
    ]
    gains = {name: [] for name in columns}
    for tree in model.classifier._java_obj.trees():
        for node in _iter_internal_nodes(tree.rootNode()):
            name = columns[bisect_right(slot_offsets, node.split().featureIndex()) - 1]
            gains[name].append(max(node.gain(), 0) * node.impurityStats().count())
    total_gain = math.fsum(map(math.fsum, gains.values())) or 1
    importances = {
        name: math.fsum(column_gains) / total_gain
        for name, column_gains in gains.items()
    }
    return [
        {COLUMN_NAME: name, "splits": len(gains[name]), "importance": importance}
        | {
            "importance_rank": 1
            + sum(other > importance for other in importances.values())
        }
        for name, importance in importances.items()
    ]
