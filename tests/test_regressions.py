"""Test that logistic regressions fitted in shared data passes match Spark ML's coefficients using far fewer jobs."""

import pickle
from itertools import chain

import numpy as np

from paysieve.models import regressions, training
from paysieve.models.blocks import Block
from paysieve.models.candidates import logistic
from paysieve.models.search import fit_folds
from tests.support import counted_jobs


def test_shared_pass_regressions_match_spark_ml_with_fewer_jobs(
    spark, random_payments, monkeypatch
):
    grid = [
        logistic(penalty, l1, max_iter)
        for penalty in (0.01, 0.5)
        for l1 in (0, 0.5, 1)
        for max_iter in (2, 5)
    ]
    with counted_jobs(spark) as baseline_jobs:
        expected = fit_folds(random_payments, grid, folds=2).classifiers
    monkeypatch.setattr(training, "MIN_ROWS_FOR_BLOCKS", 1)
    with counted_jobs(spark) as shared_pass_jobs:
        actual = fit_folds(random_payments, grid, folds=2).classifiers
    for actual_model, expected_model in zip(
        chain(*actual), chain(*expected), strict=True
    ):
        params = (
            [*model.coefficients.toArray(), model.intercept]
            for model in (actual_model, expected_model)
        )
        np.testing.assert_allclose(*params, atol=1e-9)
    assert len(shared_pass_jobs) < len(baseline_jobs) / 4


def test_gradient_pass_uses_bit_packed_flags_and_skips_held_out_fold():
    rng = np.random.default_rng(4)
    row_ids = np.arange(3000)
    flags = rng.integers(2, size=(200, len(row_ids)), dtype=np.uint8)
    columns = [
        rng.normal(size=len(row_ids)),
        *flags,
        (row_ids % 7).astype(np.uint8),
        (row_ids / 8).astype(np.float32),
    ]
    block = Block(
        (row_ids % 2).astype(np.int8), 1.0 + row_ids % 5, row_ids % 3, columns
    )
    packed_blocks = list(regressions._PackedFoldBlock.of_folds(block))
    features = np.array(columns, float)
    params = rng.normal(size=(2, len(columns) + 1)) / 99
    held_out_folds = np.array([0, 2])
    residuals = (
        1 / (1 + np.exp(-params[:, :-1] @ features - params[:, -1:])) - block.labels
    )
    expected = (
        residuals * block.weights * (block.folds != held_out_folds[:, None])
    ) @ features.T
    actual = sum(
        regressions._sum_gradients_and_losses(params, held_out_folds, packed)
        for packed in packed_blocks
    )
    np.testing.assert_allclose(actual[:, :-2], expected)
    assert len(pickle.dumps(packed_blocks)) < flags.nbytes / 3
