"""Test model training, grid search and persistence against Spark ML's built-in tools."""

import random

import numpy as np
import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import SQLTransformer
from pyspark.ml.tuning import CrossValidator

from paysieve.models.candidates import BOOSTED_GRID, MIXED_GRID, boosted, logistic, tree
from paysieve.models.fraud_model import FraudModel, apply_classifier
from paysieve.models.inspection import SplitRule, column_importance, extract_tree_rules
from paysieve.models.search import GridSearchResult, cross_validate, truncate_ensemble
from paysieve.models.stages import EmptyTrainingSetError, build_fraud_pipeline
from paysieve.models.training import train, training_set
from paysieve.operators import splits
from paysieve.operators.cleaning import clean
from paysieve.operators.merge import Payments
from paysieve.operators.selection import select_features
from paysieve.operators.tracking import to_tracking_rows, best_and_worst
from tests.support import assert_rows, create_df

SCHEMA = "transactionid bigint, isfraud int, amount double, shop string"


@pytest.fixture(scope="module")
def rows(spark):
    rng = random.Random(1)
    labels = [int(rng.random() < 0.3) for _ in range(300)]
    payments = [
        (key, label, rng.gauss(label, 1), rng.choice("abc"[label:]))
        for key, label in enumerate(labels)
    ]
    return create_df(spark, SCHEMA, payments)


def test_grids_vary_last_parameter_fastest():
    assert MIXED_GRID[:3] == (
        logistic(0.01, 0, 10),
        logistic(0.01, 0, 15),
        logistic(0.01, 0.5, 10),
    )
    assert MIXED_GRID[11:] == (logistic(0.5, 1, 15), tree(3, 135), tree(5, 135))
    assert BOOSTED_GRID[1:3] == (boosted(3, 150, 20), boosted(3, 200, 10))


def test_search_breaks_ties_by_candidate_order_and_skips_folds_without_auc():
    search = GridSearchResult(
        MIXED_GRID[:5],
        [1, 1],
        [[None, None], [0.1, 0.7], [0.4, None], [0.2, 0.2], [0.1, 0.3]],
    )
    assert (search.best, search.worst) == (1, 3)


@pytest.mark.parametrize(
    ("rank_by", "column"), [("probability", "probability"), ("margin", "rawPrediction")]
)
def test_search_matches_cross_validator(rows, rank_by, column):
    with training_set(rows, select_features(rows.schema)) as training:
        search = cross_validate(training, [tree(3, 16)], rank_by=rank_by)
        validator = CrossValidator(
            estimator=tree(3, 16).estimator(),
            estimatorParamMaps=[{}],
            evaluator=BinaryClassificationEvaluator(rawPredictionCol=column, numBins=0),
            numFolds=4,
            foldCol="fold",
        )
        expected = validator.fit(training.matrix.select("*", splits.fold())).avgMetrics
    assert list(search.mean_areas.values()) == pytest.approx(expected)


def test_truncated_ensemble_matches_model_trained_with_fewer_trees(rows):
    with training_set(rows, select_features(rows.schema)) as training:
        small, large = (
            training.fit(boosted(2, 16, num_trees)).classifier for num_trees in (2, 4)
        )
        expected, actual = (
            apply_classifier(model, training.matrix)
            for model in (small, truncate_ensemble(large, 2))
        )
        assert_rows(
            actual.select("transactionid", "probability"),
            expected.select("transactionid", "probability").collect(),
        )


def test_save_overwrites_model_and_incomplete_rows_are_not_scored(
    spark, rows, tmp_path
):
    for candidate in (tree(2, 8), logistic(0.01, 0, 5)):
        train(rows, select_features(rows.schema), candidate).save(str(tmp_path))
    model = FraudModel.load(spark, str(tmp_path))
    assert model.candidate == logistic(0.01, 0, 5)

    df = create_df(
        spark,
        "amount double, shop string",
        [(1.0, "new"), (None, "a"), (float("nan"), "a"), (1.0, None)],
    )
    scored = model.score(df).collect()
    assert [row.scorable for row in scored] == [True, False, False, False]
    assert scored[0].margin == pytest.approx(
        model.classifier.intercept + model.classifier.coefficients[0]
    )
    assert {(row.probability, row.prediction) for row in scored[1:]} == {(None, None)}


def test_supports_arbitrary_column_names(spark, rows):
    df = rows.toDF("Id", "Chargeback", "amount.usd", "shop name.text")
    payments = Payments(
        df.drop("shop name.text"),
        df.select("Id", "`shop name.text`"),
        "Id",
        "Chargeback",
    )
    merged_df = clean(payments).rows()
    features = select_features(merged_df.schema, key="Id", label="Chargeback")
    scored_df = train(merged_df, features, tree(2, 8), "Id", "Chargeback").score(
        merged_df
    )
    expected = train(rows, select_features(rows.schema), tree(2, 8)).score(rows)
    assert_rows(
        scored_df.select("Id", "probability"),
        expected.select("transactionid", "probability").collect(),
    )


@pytest.mark.parametrize("label", [0, 1])
def test_model_trained_on_single_class_predicts_that_class(rows, label):
    with training_set(
        rows.filter(f"isfraud = {label}"), select_features(rows.schema)
    ) as training:
        for candidate in (logistic(0.01, 0, 5), tree(2, 8), boosted(2, 8, 2)):
            scored_df = apply_classifier(
                training.fit(candidate).classifier, training.matrix
            ).select("probability")
            assert set(np.round(scored_df.toArrow()["probability"])) == {label}


def test_trains_on_single_weighted_row(spark):
    df = create_df(spark, f"{SCHEMA}, _copies bigint", [(1, 1, 2.5, "a", 10**9)])
    with training_set(df, select_features(df.schema)) as training:
        for candidate in (logistic(0.01, 0, 5), tree(2, 8), boosted(2, 8, 2)):
            assert training.fit(candidate).score(df).first().prediction == 1


@pytest.mark.parametrize("fraud_at_b", [0, 1])
def test_categorical_split_rule_reports_level_in_either_direction(spark, fraud_at_b):
    payments = [
        (key, fraud_at_b if shop == "b" else 1 - fraud_at_b, 1.0, shop)
        for key, shop in enumerate("abc" * 9)
    ]
    df = create_df(spark, SCHEMA, payments)
    assert extract_tree_rules(train(df, select_features(df.schema), tree(3, 8))) == {
        1: SplitRule("shop", level_value="b")
    }


def test_search_reports_best_candidate_despite_single_class_fold(spark):
    fold_aucs = [
        [0.6, 0.6, 0.6, None],
        [0.9, 0.8, 0.7, None],
        [0.8, 0.8, 0.8 + 1e-11, None],
    ]
    search = GridSearchResult(MIXED_GRID[:3], [1] * 4, fold_aucs)
    assert_rows(search.best_and_worst(spark, "run"), [("run", 1, 0.8, 0, 0.6)])
    flags_df = search.summary(spark, "run").select(
        "candidate_no", "is_best", "is_worst"
    )
    assert_rows(flags_df, [(0, False, True), (1, True, False), (2, False, False)])


def test_identifies_best_and_worst_candidates_in_logged_runs(spark):
    rows = [
        (1, 0, 3, 0.99),
        (1, 1, 4, 0.7),
        (1, 2, 4, 0.7),
        (1, 3, 4, 0.2),
        (2, 0, 1, 0.5),
        (3, 0, 0, None),
    ]
    summary_df = create_df(
        spark, "run_id bigint, candidate_no int, folds int, mean_metric double", rows
    )
    assert_rows(best_and_worst(summary_df), [(1, 3, 1, 0.7, 3, 0.2)])
    flagged_df = (
        to_tracking_rows(summary_df)
        .filter("is_best OR is_worst")
        .drop("folds", "mean_metric")
    )
    assert_rows(
        flagged_df, [("1", 1, True, False), ("1", 3, False, True), ("2", 0, True, True)]
    )


def test_reloaded_pipeline_matches_fraud_model_on_raw_rows(spark, rows, tmp_path):
    incomplete_df = create_df(
        spark,
        SCHEMA,
        [(900, 1, None, "a"), (901, 0, float("nan"), "only here"), (902, 1, 1.0, None)],
    )
    raw_df = rows.union(incomplete_df).selectExpr(
        "*", "if(transactionid < 9, 1D, NULL) AS sparse"
    )
    sql_stage = SQLTransformer(
        statement="SELECT *, probability * amount AS at_risk FROM __THIS__"
    )
    Pipeline(
        stages=[*build_fraud_pipeline(logistic(0.01, 0, 15)).getStages(), sql_stage]
    ).save(f"{tmp_path}/unfitted")
    Pipeline.load(f"{tmp_path}/unfitted").fit(raw_df).save(f"{tmp_path}/fitted")

    scored_df = PipelineModel.load(f"{tmp_path}/fitted").transform(
        raw_df.drop("isfraud")
    )
    expected = train(rows, select_features(rows.schema), logistic(0.01, 0, 15)).score(
        raw_df
    )
    assert "sparse" not in scored_df.columns and "at_risk" in scored_df.columns
    actual = scored_df.selectExpr(
        "transactionid", "features IS NOT NULL", "probability", "prediction"
    )
    assert_rows(
        actual,
        expected.select(
            "transactionid", "scorable", "probability", "prediction"
        ).collect(),
    )
    with pytest.raises(EmptyTrainingSetError):
        build_fraud_pipeline(tree(2, 8)).fit(
            incomplete_df.filter("transactionid = 901")
        )


def test_column_importance_aggregates_categorical_levels(spark):
    df = create_df(
        spark,
        SCHEMA,
        [(key, int(shop in "bd"), 1.0, shop) for key, shop in enumerate("abcd" * 9)],
    )
    amount, shop = column_importance(
        train(df, select_features(df.schema), boosted(2, 8, 1))
    )
    assert list(amount.values()) == ["amount", 0, 0.0, 2] and list(shop.values()) == [
        "shop",
        2,
        1.0,
        1,
    ]
