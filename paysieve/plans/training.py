"""Jobs that train individual classifiers on the clean table, score payments and inspect the fitted models."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.ml import PipelineModel
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysieve.functions.columns import union_all
from paysieve.functions.copies import COPIES, copies_column, count_rows, expand_copies
from paysieve.functions.vectors import nonzero_indices, nonzero_values
from paysieve.layout import KEY, LABEL, PREDICTION, PROBABILITY, PROVIDER_FEATURES, TIME
from paysieve.models import inspection
from paysieve.models.backtest import backtest
from paysieve.models.candidates import TREE_BINS, Candidate, boosted, logistic, tree
from paysieve.models.fraud_model import MARGIN, SCORABLE, FraudModel
from paysieve.models.odds import odds_ratios
from paysieve.models.stages import EmptyTrainingSetError, build_fraud_pipeline
from paysieve.models.training import train, training_set
from paysieve.operators import splits
from paysieve.operators.confusion import misclassified
from paysieve.operators.curves import scorecard
from paysieve.operators.encoding import FEATURES
from paysieve.operators.selection import select_features
from paysieve.plans.stages import (
    clean_payments,
    materialise_clean_payments,
    merged_payments,
    unlabelled_payments,
)
from paysieve.session import run_concurrently
from paysieve.sources.inputs import create_small_dataframe
from paysieve.sources.outputs import write_table
from paysieve.sources.versions import current_version, new_version
from paysieve.sources.workspace import checkpoint_dataframe, resolve_output_dir, landed

STANDARD_TREE = tree(max_depth=5, max_bins=TREE_BINS)
STANDARD_LOGISTIC = logistic(reg_param=0.01, elastic_net=0.5, max_iter=15)
STANDARD_BOOSTED = boosted(max_depth=5, max_bins=150, max_iter=20)

# The model that scores unlabelled payments.
SCORING_MODEL = logistic(reg_param=0.01, elastic_net=0.0, max_iter=15)

# The cheapest candidate to train in each model family.
SMALL_MODELS = (
    logistic(reg_param=0.01, elastic_net=0.0, max_iter=10),
    tree(max_depth=3, max_bins=TREE_BINS),
    boosted(max_depth=3, max_bins=150, max_iter=10),
)

RIDGE_PENALTY = 0.01

RETRAINING_SECONDS = 30 * 86_400


def fit_on_training_split(
    rows: DataFrame, candidate: Candidate, without: Collection[str] = ()
) -> FraudModel:
    """Fit the vocabularies and classifier on the training split only, to avoid leaking holdout data."""
    return train(
        rows.filter(splits.is_training()),
        select_features(rows.schema, without),
        candidate,
    )


def score_train_and_holdout(
    model: FraudModel, rows: DataFrame, *extra_columns: str
) -> DataFrame:
    """Score each row and return its key, label, split, probability, prediction and any ``extra_columns``."""
    return model.score(rows).select(
        KEY,
        LABEL,
        splits.side(),
        PROBABILITY,
        PREDICTION,
        *extra_columns,
        *copies_column(rows),
    )


def misclassified_holdout(model: FraudModel, rows: DataFrame) -> DataFrame:
    """Return the misclassified holdout rows with all input columns, the probability and the prediction."""
    return expand_copies(
        misclassified(model.score(rows.filter(~splits.is_training()))).drop(
            SCORABLE, MARGIN
        )
    )


def save_scoring_model(spark: SparkSession, data_dir: str, model_folder: str) -> None:
    """Fit ``SCORING_MODEL`` on all clean payments and save it."""
    clean_df = materialise_clean_payments(spark, data_dir)
    train(clean_df, select_features(clean_df.schema), SCORING_MODEL).save(model_folder)


def _fit_and_score(
    rows: DataFrame, candidate: Candidate, *extra_columns: str
) -> DataFrame:
    return expand_copies(
        score_train_and_holdout(
            fit_on_training_split(rows, candidate), rows, *extra_columns
        )
    )


def fit_decision_tree(
    spark: SparkSession, data_dir: str, column_choice: str | None = None
) -> DataFrame:
    """Fit a decision tree of depth 5 and score the training and holdout splits."""
    return _fit_and_score(
        materialise_clean_payments(spark, data_dir, column_choice), STANDARD_TREE
    )


def fit_logistic(
    spark: SparkSession, data_dir: str, column_choice: str | None = None
) -> DataFrame:
    """Fit an elastic-net logistic regression and score the training and holdout splits; ``margin`` is the log-odds."""
    return _fit_and_score(
        materialise_clean_payments(spark, data_dir, column_choice),
        STANDARD_LOGISTIC,
        MARGIN,
    )


def fit_boosted_trees(
    spark: SparkSession, data_dir: str, column_choice: str | None = None
) -> DataFrame:
    """Fit 20 boosted trees and score the training and holdout splits; ``margin`` is the weighted sum of tree outputs."""
    return _fit_and_score(
        materialise_clean_payments(spark, data_dir, column_choice),
        STANDARD_BOOSTED,
        MARGIN,
    )


def reduced_tree_review(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Evaluate a decision tree trained without the provider's v features and flag misclassified payments.

    Writes the ``model``, its ``holdout_metrics`` and the ``misclassified`` holdout rows with all their columns.
    """
    folder = resolve_output_dir(spark, "reduced_tree_review", output_dir)
    clean_df = materialise_clean_payments(spark, data_dir)
    model = fit_on_training_split(clean_df, STANDARD_TREE, without=PROVIDER_FEATURES)
    model.save(f"{folder}/model")
    scored_df = checkpoint_dataframe(score_train_and_holdout(model, clean_df))
    write_table(
        scorecard(scored_df.filter(F.col(splits.SPLIT) == splits.HOLDOUT)),
        f"{folder}/holdout_metrics",
    )
    write_table(misclassified_holdout(model, clean_df), f"{folder}/misclassified")
    return expand_copies(
        scored_df.withColumn("misclassified", F.col(PREDICTION) != F.col(LABEL))
    )


def score_unlabelled(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save a logistic ``model`` fitted on all clean payments and write predictions for unlabelled ones to ``scored``.

    Scoring depends only on the saved model. Payments with a missing feature value are kept with a null score.
    """
    folder = resolve_output_dir(spark, "score_unlabelled", output_dir)
    save_scoring_model(spark, data_dir, f"{folder}/model")
    model = FraudModel.load(spark, f"{folder}/model")
    unlabelled_df = (
        unlabelled_payments(spark, data_dir)
        .with_columns(model.encoder.features.terms)
        .counted()
    )
    scored_df = model.score(unlabelled_df).select(
        KEY, SCORABLE, PROBABILITY, PREDICTION, *copies_column(unlabelled_df)
    )
    return write_table(expand_copies(scored_df), f"{folder}/scored")


def model_save_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save one model per family under ``models`` and score the clean payments with the original and reloaded models."""
    folder = resolve_output_dir(spark, "model_save_load", output_dir)
    clean_df = materialise_clean_payments(spark, data_dir)

    def round_trip_and_score(model: FraudModel) -> DataFrame:
        family = model.candidate.model_family
        model.save(f"{folder}/models/{family}")
        reloaded_model = FraudModel.load(spark, f"{folder}/models/{family}")
        return reloaded_model.score(
            model.score(clean_df).withColumnRenamed(PROBABILITY, "_before")
        ).select(
            KEY,
            LABEL,
            F.lit(family).alias("model_family"),
            F.col("_before").alias(PROBABILITY),
            F.col(PROBABILITY).alias("reloaded_probability"),
            *copies_column(clean_df),
        )

    with training_set(clean_df, select_features(clean_df.schema)) as training:
        scored_dfs = run_concurrently(
            spark,
            lambda candidate: round_trip_and_score(training.fit(candidate)),
            SMALL_MODELS,
        )
    return expand_copies(union_all(scored_dfs))


def logistic_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each numeric feature's fraud odds ratio per standard deviation, from a converged ridge logistic model."""
    payments = clean_payments(spark, data_dir)
    numeric_columns = select_features(payments.schema).numeric
    return odds_ratios(
        landed(payments.with_columns(numeric_columns).counted()),
        numeric_columns,
        RIDGE_PENALTY,
    )


def boosting_loss_by_round(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training and holdout loss after each of 20 boosting rounds, to help choose the number of trees."""
    clean_df = materialise_clean_payments(spark, data_dir)
    model = fit_on_training_split(clean_df, STANDARD_BOOSTED)
    clean_row_count = clean_df.agg(count_rows(clean_df)).first()[0]
    losses = zip(
        *run_concurrently(
            spark,
            lambda df: inspection.log_loss_by_iteration(model, df),
            splits.split(clean_df),
        )
    )
    loss_history = (
        {
            "round_no": round_no,
            "kept_rows": clean_row_count,
            "train_loss": train_loss,
            "holdout_loss": holdout_loss,
        }
        for round_no, (train_loss, holdout_loss) in enumerate(losses, start=1)
    )
    return create_small_dataframe(
        spark,
        loss_history,
        "round_no int, kept_rows bigint, train_loss double, holdout_loss double",
    )


def decision_tree_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a decision tree on all clean payments and return readable rules with payment and fraud counts per node."""
    clean_df = materialise_clean_payments(spark, data_dir)
    return inspection.summarise_tree_nodes(
        train(clean_df, select_features(clean_df.schema), STANDARD_TREE), clean_df
    )


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the source columns by importance in a 20-tree boosted model, for interpretation or feature selection."""
    clean_df = materialise_clean_payments(spark, data_dir)
    importances = []
    if clean_df.select(LABEL).distinct().count() == 2:
        importances = inspection.column_importance(
            train(clean_df, select_features(clean_df.schema), STANDARD_BOOSTED)
        )
    return create_small_dataframe(
        spark,
        importances,
        "column_name string, splits int, importance double, importance_rank int",
    )


def backtest_over_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain the scoring model every 30 days on prior data only and evaluate it on the next 30 days."""
    merged_df = merged_payments(spark, data_dir).counted()
    return backtest(
        merged_df, F.expr(f"{TIME} div {RETRAINING_SECONDS}"), SCORING_MODEL
    )


def reusable_model_stages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save the scoring model as a Spark ML pipeline in ``chain``, reload it and score the unlabelled payments.

    The current version of ``chain`` can be loaded with ``PipelineModel.load``. Payments with a missing feature value
    get a null vector and probability. If there are no clean payments, nothing is saved and both are null in all rows.
    """
    pipeline_dir = (
        f"{resolve_output_dir(spark, 'reusable_model_stages', output_dir)}/chain"
    )
    unlabelled_df = unlabelled_payments(spark, data_dir).counted()
    try:
        pipeline_model = build_fraud_pipeline(SCORING_MODEL).fit(
            landed(merged_payments(spark, data_dir).counted())
        )
    except EmptyTrainingSetError:
        scored_df = unlabelled_df.withColumns(
            {
                FEATURES: F.lit(None).cast(VectorUDT()),
                PROBABILITY: F.lit(None).cast("double"),
            }
        )
    else:
        with new_version(spark, pipeline_dir) as path:
            pipeline_model.write().session(spark).save(path)
        scored_df = PipelineModel.load(current_version(spark, pipeline_dir)).transform(
            unlabelled_df
        )
    expanded_df = expand_copies(scored_df.select(KEY, FEATURES, PROBABILITY, COPIES))
    vector = F.col(FEATURES)
    indices = nonzero_indices(vector).alias("slots")
    values = nonzero_values(vector).alias("slot_values")
    return expanded_df.select(KEY, indices, values, PROBABILITY)
