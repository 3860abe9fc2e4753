"""Test metrics and curves against their definitions, known values and Spark ML's evaluator."""

import random

import numpy as np
import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from paysieve.operators import confusion, curves
from paysieve.operators.running import running_totals
from paysieve.plans import evaluation, evaluation_sql
from tests.support import (
    assert_rows,
    get_executed_plan,
    create_df,
    pairwise_auc,
    recorded_plans,
    run_job,
    run_sql,
    scale_dir,
)

SCORES_SCHEMA = "model string, probability double, isfraud int"

# Maps confusion counts (tp, fp, fn, tn) to the expected ROC AUC, PR AUC, accuracy, precision and recall.
KNOWN_METRICS = {
    (814, 140, 2316, 36711): (
        0.6281324074853549,
        0.5665381879629106,
        0.9385708211400415,
        0.8532494758909853,
        0.2600638977635783,
    ),
    (1720, 278, 1410, 36573): (
        0.7709884368993762,
        0.6845942664565936,
        0.9577799454741002,
        0.8608608608608609,
        0.549520766773163,
    ),
    (0, 0, 8, 92): (0.5, 0.08, 0.92, 0.0, 0.0),
    (8, 92, 0, 0): (0.5, 0.08, 0.08, 0.08, 1.0),
    (0, 3, 0, 7): (None, None, 0.7, 0.0, None),
}


@pytest.fixture(scope="module")
def scores():
    """Return scored rows for three models: distinct scores, nearly identical scores and heavily tied scores."""
    rng = random.Random(2)
    samples = [
        (rng.gauss(label, 1), label)
        for label in (int(rng.random() < 0.4) for _ in range(4000))
    ]
    transforms = {
        "smooth": lambda x: x,
        "narrow": lambda x: 0.08 + x * 1e-10,
        None: lambda x: float(round(x)),
    }
    return [
        (model, transform(score), label)
        for model, transform in transforms.items()
        for score, label in samples
    ]


@pytest.mark.parametrize("counts", KNOWN_METRICS)
def test_confusion_metrics_match_known_values(spark, counts):
    cells = [
        (*classes, count)
        for classes, count in zip([(1, 1), (0, 1), (1, 0), (0, 0)], counts)
        if count
    ]
    predictions_df = create_df(
        spark, "isfraud int, prediction int, _copies bigint", cells
    )
    metrics_df = confusion.with_metrics(confusion.confusion_counts(predictions_df))
    actual = metrics_df.select(
        "roc_auc_hard", "pr_auc_hard", "accuracy", "fraud_precision", "fraud_recall"
    ).first()
    assert tuple(actual) == pytest.approx(KNOWN_METRICS[counts], abs=1e-12)


def test_running_totals_accumulate_across_partitions(spark, many_tasks):
    rng = random.Random(3)
    rows = [
        (rng.choice(["hot"] * 6 + [None, "a", "b"]), rng.randrange(150), i % 7)
        for i in range(400)
    ]
    df = create_df(spark, "name string, at int, n int", rows)
    expected = [
        (
            name,
            at,
            n,
            sum(r[2] for r in rows if r[0] == name and r[1] >= at),
            sum(r[2] for r in rows if r[0] == name),
        )
        for name, at, n in rows
    ]
    assert_rows(running_totals(df, ["name"], [-F.col("at")], ["n"]), expected)


def test_single_model_curve_is_evenly_partitioned(spark, many_tasks):
    df = spark.range(8000).selectExpr(
        "'hot' AS model", "id / 8000 AS probability", "int(id % 2) AS isfraud"
    )
    sizes = [
        size
        for _, size in curves.pr_curve(df, ["model"])
        .groupBy(F.spark_partition_id())
        .count()
        .collect()
    ]
    assert len(sizes) == 8 and max(sizes) < 1500


def test_aggregated_scores_are_shuffled_once(spark, many_tasks):
    df = spark.range(8000).selectExpr(
        "id / 8000 AS probability", "int(id % 2) AS isfraud"
    )
    with recorded_plans(spark) as plans:
        curves.pr_curve(df).collect()
    assert not any("rangepartitioning" in plan for plan in plans)
    assert (
        get_executed_plan(curves.pr_curve(df))
        .lower()
        .count("exchange shufflepartitionidpassthrough")
        == 1
    )


def test_recall_cutoffs_match_known_values(spark):
    rows = [
        (0.9, 1),
        (0.8, 0),
        (0.7, 1),
        (0.7, 1),
        (0.7, 0),
        (0.1, 1),
        (0.05, 0),
        (None, 1),
    ]
    cutoffs_df = curves.cutoffs_for_recall(
        create_df(spark, "probability double, isfraud int", rows), [25, 26, 75, 76]
    )
    tied_cutoff = (0.7, 5, 0.75, 0.6)
    assert_rows(
        cutoffs_df,
        [
            (25, 0.9, 1, 0.25, 1.0),
            (26, *tied_cutoff),
            (75, *tied_cutoff),
            (76, 0.1, 6, 1.0, 4 / 6),
        ],
    )


def test_auc_matches_pairwise_definition_and_spark_evaluator(spark, many_tasks, scores):
    scored_df = create_df(spark, SCORES_SCHEMA, scores)
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="probability",
        labelCol="isfraud",
        metricName="areaUnderPR",
        numBins=0,
    )
    for auc in curves.compute_auc_metrics(scored_df, ["model"]).collect():
        assert auc.roc_auc == pytest.approx(
            pairwise_auc(*zip(*(row[1:] for row in scores if row[0] == auc.model)))
        )
        assert auc.pr_auc == pytest.approx(
            evaluator.evaluate(scored_df.where(F.col("model").eqNullSafe(auc.model)))
        )


def test_auc_does_not_overflow_when_pair_count_exceeds_64_bits(spark):
    rows = [(0.9, 1, 3 * 10**11), (0.5, 1, 10**11), (0.5, 0, 10**12)]
    auc = curves.compute_auc_metrics(
        create_df(spark, "probability double, isfraud int, _copies bigint", rows)
    ).first()
    assert auc.roc_auc == pytest.approx(0.875)


@pytest.mark.parametrize("broadcast_groups", [0, curves.MAX_BROADCAST_GROUPS])
def test_approx_auc_is_close_to_exact_across_score_distributions(
    spark, scores, monkeypatch, broadcast_groups
):
    monkeypatch.setattr(curves, "MAX_BROADCAST_GROUPS", broadcast_groups)
    scored_df = create_df(spark, SCORES_SCHEMA, [*scores, ("honest", 0.3, 0)])
    exact_by_model = {
        row.model: row
        for row in curves.compute_auc_metrics(scored_df, ["model"]).collect()
    }
    for row in curves.approx_curve_areas(scored_df, ["model"]).collect():
        expected = exact_by_model.pop(row.model)
        assert row.points <= 1003
        assert (row.positives, row.negatives) == (
            expected.positives,
            expected.negatives,
        )
        assert (row.roc_auc, row.pr_auc) == pytest.approx(
            (expected.roc_auc, expected.pr_auc), abs=0.002
        )
    assert not exact_by_model


def test_approx_auc_is_close_to_exact_on_stored_scores(spark):
    data_dir = scale_dir("sf0.1")
    exact = (
        run_sql(data_dir, evaluation_sql.MODEL_SCORECARD)
        .to_pandas()
        .sort_values("model_name")
    )
    binned = (
        run_job(evaluation.approx_curve_areas, spark, data_dir)
        .toArrow()
        .to_pandas()
        .sort_values("model_name")
    )
    np.testing.assert_allclose(binned.approx_roc_auc, exact.roc_auc, atol=0.001)
    np.testing.assert_allclose(binned.approx_pr_auc, exact.pr_auc, atol=0.005)


def test_downsampled_roc_curve_is_subset_of_exact_curve_within_tolerance(spark):
    data_dir = scale_dir("sf0.1")
    downsampled = (
        run_job(evaluation.thinned_roc_curve, spark, data_dir).toArrow().to_pandas()
    )
    for model, exact in (
        run_sql(data_dir, evaluation_sql.ROC_POINTS).to_pandas().groupby("model_name")
    ):
        model_curve = downsampled[downsampled.model_name == model].sort_values(
            "point_no"
        )
        points = model_curve[["fpr", "tpr"]].to_numpy()
        assert (
            list(model_curve.point_no) == list(range(len(model_curve)))
            and len(model_curve) <= 1001
        )
        assert points[[0, -1]].tolist() == [[0, 0], [1, 1]]
        assert len(model_curve.merge(exact, on=["threshold", "fpr", "tpr"])) == len(
            model_curve
        )
        assert (
            np.abs(exact[["fpr", "tpr"]].to_numpy()[:, None] - points)
            .max(axis=2)
            .min(axis=1)
            .max()
            <= 0.002
        )
