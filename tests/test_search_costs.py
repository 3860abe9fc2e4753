"""Test the number of data passes and Spark tasks used by grid search."""

from dataclasses import replace

import numpy as np
import pytest

from paysieve.models import training
from paysieve.models.candidates import boosted, logistic, tree
from paysieve.models.search import fit_folds
from paysieve.sources.workspace import checkpoint_dataframe
from tests.support import counted_jobs


def get_task_counts(spark, job_ids):
    tracker = spark.sparkContext.statusTracker()
    stages = map(
        tracker.getStageInfo,
        {stage for job_id in job_ids for stage in tracker.getJobInfo(job_id).stageIds},
    )
    return [stage.numCompletedTasks for stage in stages if stage]


@pytest.fixture(scope="module")
def scattered_payments(spark, random_payments):
    """Return `random_payments` repartitioned into five partitions per core."""
    matrix = random_payments.matrix.repartition(
        5 * spark.sparkContext.defaultParallelism
    )
    return replace(random_payments, matrix=checkpoint_dataframe(matrix))


def test_searches_on_same_training_set_build_blocks_once(random_payments, monkeypatch):
    calls = []
    original_as_blocks = training.as_blocks
    payments = replace(random_payments)
    monkeypatch.setattr(training, "MIN_ROWS_FOR_BLOCKS", 1)
    monkeypatch.setattr(
        training,
        "as_blocks",
        lambda *args: calls.append(args) or original_as_blocks(*args),
    )
    for candidate in (logistic(0.01, 0, 1), boosted(1, 4, 1)):
        assert all(
            model for (model,) in fit_folds(payments, [candidate], folds=2).classifiers
        )
    assert len(calls) == 1


def test_regression_refit_uses_at_most_one_task_per_core(
    spark, random_payments, scattered_payments
):
    with counted_jobs(spark) as job_ids:
        actual = scattered_payments.fit(logistic(0.01, 0.5, 3)).classifier
    assert max(get_task_counts(spark, job_ids)) <= spark.sparkContext.defaultParallelism
    expected = random_payments.fit(logistic(0.01, 0.5, 3)).classifier
    np.testing.assert_allclose(
        actual.coefficients.toArray(), expected.coefficients.toArray(), atol=1e-9
    )


def test_validation_uses_at_most_one_task_per_core_per_fold(
    spark, random_payments, scattered_payments
):
    fits = fit_folds(random_payments, [logistic(0.01, 0, 1)], folds=2)
    with counted_jobs(spark) as job_ids:
        actual = replace(fits, matrix=scattered_payments.with_folds(2)).validate()
    assert (
        max(get_task_counts(spark, job_ids))
        <= 2 * spark.sparkContext.defaultParallelism
    )
    assert actual == fits.validate()


def test_shared_pass_decision_trees_match_spark_ml(spark, random_payments, monkeypatch):
    grid = [tree(depth, 12) for depth in (1, 3, 5)]
    expected = fit_folds(random_payments, grid, folds=2)
    monkeypatch.setattr(training, "MIN_ROWS_FOR_BLOCKS", 1)
    monkeypatch.delattr("paysieve.models.search.fit_classifier")
    actual = fit_folds(random_payments, grid, folds=2)
    actual_nodes, expected_nodes = (
        [
            line
            for trees in fits.classifiers
            for model in trees
            for line in model.toDebugString.splitlines()[1:]
        ]
        for fits in (actual, expected)
    )
    assert actual_nodes == expected_nodes and any(
        " in {" in line for line in actual_nodes
    )
    assert sorted(actual.leaf_counts().collect()) == sorted(
        expected.leaf_counts().collect()
    )
    assert actual.validate() == expected.validate()
