"""Evaluate continuous scores: ROC and precision-recall curves, AUC, and decision thresholds.

All groups, such as models, folds or products, are evaluated in one job. Equal scores are aggregated before the shuffle,
and each group's distinct scores are distributed across many tasks. Rows with a null score are excluded.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paysieve.functions import rates
from paysieve.functions.columns import literal_array
from paysieve.functions.copies import COPIES, copies_column, count_rows
from paysieve.layout import LABEL, PROBABILITY
from paysieve.operators.confusion import with_metrics
from paysieve.operators.running import running_totals, with_bucket_index
from paysieve.operators.skew import salted_join
from paysieve.sources.workspace import checkpoint_dataframe

# Broadcast the bin edges (4 KB per group) for up to this many groups. Above that, use a salted shuffle join.
MAX_BROADCAST_GROUPS = 2000


def threshold_counts(
    scored_df: DataFrame,
    by: Sequence[str] = (),
    score: str = PROBABILITY,
    label: str = LABEL,
) -> DataFrame:
    """Return one row per group and distinct score, with the score as ``threshold``.

    ``fraud`` and ``honest`` count the positive and negative rows at the threshold, and ``point`` is always 1. Each also
    has a ``_so_far`` column (cumulative sum at or above the threshold) and a ``_total`` column (group total).
    """
    positives, negatives = (
        count_rows(scored_df, F.col(label) == value) for value in (1, 0)
    )
    counts_df = (
        scored_df.filter(F.col(score).isNotNull())
        .groupBy(*by, F.col(score).alias("threshold"))
        .agg(positives.alias("fraud"), negatives.alias("honest"))
        .withColumn("point", F.lit(1))
    )
    return running_totals(
        counts_df, by, [-F.col("threshold")], ["fraud", "honest", "point"]
    )


def _count_above_threshold(count: str) -> Column:
    """Return the count strictly above the threshold, which equals the previous point's cumulative count."""
    return F.col(f"{count}_so_far") - F.col(count)


def _predicted_positives() -> Column:
    return F.col("fraud_so_far") + F.col("honest_so_far")


def _precision() -> Column:
    return F.try_divide("fraud_so_far", _predicted_positives())


def _cumulative_rate(count: str) -> Column:
    return F.try_divide(f"{count}_so_far", f"{count}_total")


def _filter_groups_with_both_classes(counts_df: DataFrame) -> DataFrame:
    return counts_df.filter((F.col("fraud_total") > 0) & (F.col("honest_total") > 0))


def _auc_aggregates() -> list[Column]:
    positives, negatives = (
        F.coalesce(F.sum(count), F.lit(0)) for count in ("fraud", "honest")
    )
    # Count pairs as doubles, since the count can overflow a 64-bit integer.
    concordant_pairs = F.sum(
        F.col("honest") * (_count_above_threshold("fraud") + F.col("fraud") / 2)
    )
    previous_precision = F.coalesce(
        F.try_divide(
            _count_above_threshold("fraud"),
            _count_above_threshold("fraud") + _count_above_threshold("honest"),
        ),
        _precision(),
    )
    trapezoid_sum = F.sum(F.col("fraud") * (_precision() + previous_precision) / 2)
    has_both_classes = (positives > 0) & (negatives > 0)
    return [
        positives.alias("positives"),
        negatives.alias("negatives"),
        F.count("*").alias("points"),
        F.when(
            has_both_classes, concordant_pairs / (positives.cast("double") * negatives)
        ).alias("roc_auc"),
        F.when(has_both_classes, trapezoid_sum / positives).alias("pr_auc"),
    ]


def compute_auc_metrics(
    scored_df: DataFrame,
    by: Sequence[str] = (),
    score: str = PROBABILITY,
    label: str = LABEL,
) -> DataFrame:
    """Compute ``positives``, ``negatives``, ``points`` (distinct scores), ``roc_auc`` and ``pr_auc`` per group.

    Both AUCs are exact, use the trapezoidal rule, and are null if either class is absent. The precision-recall curve
    starts at recall 0 with the precision of its first point.
    """
    return (
        threshold_counts(scored_df, by, score, label)
        .groupBy(*by)
        .agg(*_auc_aggregates())
    )


def scorecard(
    scored_df: DataFrame,
    by: Sequence[str] = (),
    score: str = PROBABILITY,
    label: str = LABEL,
    cutoff: float = rates.FRAUD_THRESHOLD,
) -> DataFrame:
    """Return the ``compute_auc_metrics`` columns plus the confusion counts and metrics at ``cutoff``, in one scan."""
    prediction = rates.predicted_class(F.col("threshold"), cutoff)
    confusion_aggs = [
        F.coalesce(
            F.sum(
                F.when(prediction == predicted, F.col("fraud" if actual else "honest"))
            ),
            F.lit(0),
        ).alias(cell)
        for (actual, predicted), cell in rates.CONFUSION_CELLS.items()
    ]
    return with_metrics(
        threshold_counts(scored_df, by, score, label)
        .groupBy(*by)
        .agg(*_auc_aggregates(), *confusion_aggs)
    )


def _roc_points(
    counts_df: DataFrame,
    by: Sequence[str],
    point_no: Column,
    extra_columns: Mapping[str, str] | None = None,
) -> DataFrame:
    """Convert threshold counts to ROC points numbered from 1, prepending the origin as point 0.

    ``extra_columns`` maps output names to the count columns to pass through.
    """
    metrics = {"fpr": _cumulative_rate("honest"), "tpr": _cumulative_rate("fraud")}
    metrics |= {name: F.col(source) for name, source in (extra_columns or {}).items()}
    point = F.struct(
        "point_no",
        "threshold",
        *(metric.alias(name) for name, metric in metrics.items()),
    )
    zeros = (F.lit(0).alias(name) for name in metrics)
    origin = F.struct(
        F.lit(0).alias("point_no"), F.lit(None).alias("threshold"), *zeros
    )
    points = F.when(F.col("point_no") == 1, F.array(origin, point)).otherwise(
        F.array(point)
    )
    return counts_df.withColumn("point_no", point_no).select(*by, F.inline(points))


def roc_curve(
    scored_df: DataFrame,
    by: Sequence[str] = (),
    score: str = PROBABILITY,
    label: str = LABEL,
) -> DataFrame:
    """Return every ``(fpr, tpr)`` point from (0, 0) to (1, 1) for each group with both classes."""
    return _roc_points(
        _filter_groups_with_both_classes(threshold_counts(scored_df, by, score, label)),
        by,
        F.col("point_so_far"),
    )


def roc_curve_with_counts(
    scored_df: DataFrame, score: str = PROBABILITY, label: str = LABEL
) -> DataFrame:
    """Return the overall ``roc_curve`` with ``tp`` and ``fp``: positives and negatives at or above each threshold."""
    counts_df = _filter_groups_with_both_classes(
        threshold_counts(scored_df, (), score, label)
    )
    return _roc_points(
        counts_df,
        (),
        F.col("point_so_far"),
        {"tp": "fraud_so_far", "fp": "honest_so_far"},
    )


def thinned_roc_curve(
    scored_df: DataFrame,
    by: Sequence[str] = (),
    score: str = PROBABILITY,
    label: str = LABEL,
    max_points: int = 1000,
) -> DataFrame:
    """Downsample ``roc_curve`` for plotting, keeping the origin and at most ``max_points`` exact points.

    ``fpr + tpr`` rises from 0 to 2 along the curve, and the first point to reach each multiple of ``2 / max_points`` is
    kept. Every dropped point is therefore within that distance of a retained point on both axes.
    """

    def bucket_index(tp: Column, fp: Column) -> Column:
        return F.floor(
            (F.try_divide(tp, "fraud_total") + F.try_divide(fp, "honest_total"))
            * max_points
            / 2
        )

    counts_df = _filter_groups_with_both_classes(
        threshold_counts(scored_df, by, score, label)
    )
    current_bucket = bucket_index(F.col("fraud_so_far"), F.col("honest_so_far"))
    sampled_df = counts_df.filter(
        current_bucket
        > bucket_index(
            _count_above_threshold("fraud"), _count_above_threshold("honest")
        )
    )
    return _roc_points(
        sampled_df,
        by,
        F.row_number().over(Window.partitionBy(*by).orderBy("point_so_far")),
    )


def pr_curve(
    scored_df: DataFrame,
    by: Sequence[str] = (),
    score: str = PROBABILITY,
    label: str = LABEL,
) -> DataFrame:
    """Return precision and recall with each distinct score as an inclusive threshold, for groups with both classes."""
    return _filter_groups_with_both_classes(
        threshold_counts(scored_df, by, score, label)
    ).select(
        *by,
        F.col("point_so_far").alias("point_no"),
        "threshold",
        _predicted_positives().alias("flagged"),
        _precision().alias("fraud_precision"),
        _cumulative_rate("fraud").alias("fraud_recall"),
    )


def cutoffs_for_recall(
    scored_df: DataFrame,
    target_percents: Sequence[int],
    by: Sequence[str] = (),
    score: str = PROBABILITY,
    label: str = LABEL,
) -> DataFrame:
    """Find the highest threshold that meets each target recall, for each group that contains fraud.

    Each row also reports the flagged row count, recall and precision at that threshold.
    """
    scaled_target_tp = F.col("target_percent") * F.col("fraud_total")
    return (
        threshold_counts(scored_df, by, score, label)
        .filter(F.col("fraud") > 0)
        .withColumn("target_percent", F.explode(literal_array(target_percents, "int")))
        .filter(
            (_count_above_threshold("fraud") * 100 < scaled_target_tp)
            & (scaled_target_tp <= F.col("fraud_so_far") * 100)
        )
        .select(
            *by,
            "target_percent",
            "threshold",
            _predicted_positives().alias("flagged"),
            _cumulative_rate("fraud").alias("fraud_recall"),
            _precision().alias("fraud_precision"),
        )
    )


def approx_curve_areas(
    scored_df: DataFrame,
    by: Sequence[str],
    score: str = PROBABILITY,
    label: str = LABEL,
    bins: int = 1000,
) -> DataFrame:
    """Approximate ``compute_auc_metrics`` by grouping scores into about ``bins`` bins, to avoid shuffling raw scores.

    The edges are quantiles of each group's fraud scores. Each edge gets its own bin, so a heavily tied score is never
    merged with others, and a bin between two edges holds only about ``2 / bins`` of the fraud rows, regardless of the
    score distribution.
    """
    edge_count = bins // 2 + 1
    passthrough_columns = [label, *copies_column(scored_df)]
    df = scored_df.filter(F.col(score).isNotNull()).select(
        F.struct(*by).alias("_group"), score, *passthrough_columns
    )
    quantiles = literal_array(
        (edge / (edge_count - 1) for edge in range(edge_count)), "double"
    )
    edges_df = checkpoint_dataframe(
        df.filter(F.col(label) == 1)
        .groupBy("_group")
        .agg(F.percentile_approx(score, quantiles).alias("_edges"))
    )
    if edges_df.count() <= MAX_BROADCAST_GROUPS:
        joined_df = df.join(F.broadcast(edges_df), "_group", "left")
    else:
        counts_df = df.groupBy("_group", score, label).agg(count_rows(df).alias(COPIES))
        joined_df = salted_join(counts_df, edges_df, "_group", [score], "left")

    joined_df = with_bucket_index(
        joined_df, F.col("_edges"), edge_count, F.col(score), "_below"
    )
    edges_below = F.col("_below")
    score_bin = 2 * edges_below + F.when(
        F.get("_edges", edges_below) == F.col(score), 1
    ).otherwise(0)
    binned_df = joined_df.select(
        "_group.*", score_bin.alias("_bin"), label, *copies_column(joined_df)
    )
    return compute_auc_metrics(binned_df, by, "_bin", label)
