"""Block-based boosting with shared data passes produces the same models as Spark ML in far fewer Spark jobs."""

import pickle

import numpy as np
import pytest

from paysieve.models import bins, blocks, boosting, training
from paysieve.models.candidates import boosted
from paysieve.models.fraud_model import FraudModel, apply_classifier
from paysieve.models.inspection import column_importance
from paysieve.models.search import cross_validate
from paysieve.operators.selection import select_features
from tests.support import counted_jobs, create_df


def test_block_cross_validation_matches_spark_ml_auc_with_fewer_jobs(
    spark, random_payments, monkeypatch
):
    grid = [
        boosted(depth, 12, num_trees) for depth in (1, 2, 3) for num_trees in (2, 4)
    ]
    with counted_jobs(spark) as spark_ml_jobs:
        expected = cross_validate(random_payments, grid)
    monkeypatch.setattr(training, "MIN_ROWS_FOR_BLOCKS", 1)
    monkeypatch.setattr(boosting, "TREES_PER_REFRESH", 2)
    with counted_jobs(spark) as block_jobs:
        actual = cross_validate(random_payments, grid)
    np.testing.assert_allclose(actual.areas, expected.areas, atol=1e-9)
    assert len(block_jobs) < len(spark_ml_jobs) / 2


@pytest.mark.parametrize("label", [0, 1])
def test_single_class_produces_trees_without_splits(spark, monkeypatch, label):
    monkeypatch.setattr(training, "MIN_ROWS_FOR_BLOCKS", 1)
    df = create_df(
        spark,
        "transactionid long, isfraud int, amount double",
        [(n, label, n / 3) for n in range(30)],
    )
    model = training.train(df, select_features(df.schema), boosted(2, 4, 2))
    assert model.classifier.totalNumNodes == 2
    assert {row.prediction for row in model.score(df).collect()} == {label}


def test_block_conversion_is_lossless(random_payments):
    data_blocks = blocks.as_blocks(
        random_payments.matrix, random_payments.row_count
    ).collect()
    actual = np.vstack(
        [
            np.column_stack([block.labels, block.weights, *block.columns])
            for block in data_blocks
        ]
    )
    expected = [
        [row.label, row["_copies"], *row.features.toArray()]
        for row in random_payments.matrix.collect()
    ]
    assert sorted(actual.tolist()) == sorted(expected)


@pytest.fixture(scope="module")
def fitted_both_ways(random_payments):
    """Return one model fitted by Spark ML and one fitted using only the block-based trainer."""
    spark_ml_model = random_payments.fit(boosted(4, 16, 3))
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(training, "MIN_ROWS_FOR_BLOCKS", 1)
        patch.delattr(training, "fit_classifier")
        return spark_ml_model, random_payments.fit(boosted(4, 16, 3))


def predict_probabilities(model, payments):
    return (
        apply_classifier(model.classifier, payments.matrix)
        .select("probability")
        .toArrow()["probability"]
    )


def test_block_model_probabilities_match_spark_ml(fitted_both_ways, random_payments):
    np.testing.assert_allclose(
        *(predict_probabilities(model, random_payments) for model in fitted_both_ways),
        atol=1e-12
    )


def test_block_model_feature_importances_match_spark_ml(fitted_both_ways):
    expected, actual = map(column_importance, fitted_both_ways)
    assert actual == [pytest.approx(column) for column in expected]


def test_block_model_probabilities_are_unchanged_after_reload(
    spark, fitted_both_ways, random_payments, tmp_path
):
    _, model = fitted_both_ways
    model.save(str(tmp_path))
    reloaded = FraudModel.load(spark, str(tmp_path))
    np.testing.assert_array_equal(
        predict_probabilities(reloaded, random_payments),
        predict_probabilities(model, random_payments),
    )


def test_root_histograms_for_multiple_fits_share_one_block_sort(monkeypatch):
    monkeypatch.setattr(bins, "_STRIPS_PER_SORT", 3000)
    rng = np.random.default_rng(3)
    row_ids = np.arange(5000)
    columns = [
        np.zeros(len(row_ids)),
        *(rng.poisson(mean, len(row_ids)) for mean in np.linspace(0.1, 4, 30)),
    ]
    thresholds_per_fit = [[np.arange(0.5, 6, step)] * len(columns) for step in (1, 2)]
    merged_thresholds = bins.merge_thresholds(thresholds_per_fit)
    block = bins.BinnedBlock.of(
        blocks.Block(row_ids % 2, np.ones(len(row_ids)), row_ids % 4, columns),
        merged_thresholds,
    )
    weights_per_fit = rng.normal(size=(len(thresholds_per_fit), len(row_ids)))
    for thresholds, weights, sums in zip(
        thresholds_per_fit,
        weights_per_fit,
        block.cell_sums(weights_per_fit),
        strict=True,
    ):
        layout = bins.Bins(thresholds, merged_thresholds)
        expected = [
            np.bincount(np.searchsorted(*feature), weights, len(feature[0]) + 1)
            for feature in zip(thresholds, columns)
        ]
        np.testing.assert_allclose(
            block.coarsened(layout, sums)[:-2], np.concatenate(expected), atol=1e-9
        )


def test_serialized_block_bit_packs_binary_columns():
    row_ids = np.arange(5001)
    flags = np.random.default_rng(5).integers(
        2, size=(200, len(row_ids)), dtype=np.uint8
    )
    block = blocks.Block(
        flags[0],
        np.ones(len(row_ids)),
        flags[1],
        [row_ids / 3, *flags, row_ids.astype(np.uint8)],
    )
    serialized = pickle.dumps(block)
    np.testing.assert_array_equal(pickle.loads(serialized).columns, block.columns)
    assert len(serialized) < flags.nbytes / 3
