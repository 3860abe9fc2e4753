"""A fitted classifier bundled with the feature encoder needed to score raw rows."""

from __future__ import annotations

from dataclasses import asdict, dataclass

from pyspark.ml.classification import (
    ProbabilisticClassificationModel,
    ProbabilisticClassifier,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paysieve.functions.columns import is_missing_sql
from paysieve.functions.rates import predicted_class
from paysieve.layout import PREDICTION, PROBABILITY
from paysieve.models.candidates import FITTED_CLASSES, Candidate
from paysieve.operators.encoding import FEATURES, FeatureEncoder
from paysieve.sources import filesystem
from paysieve.sources.versions import current_version, find_latest_version, new_version

SCORABLE = "scorable"

# The classifier's raw score: the log-odds for logistic regression, half the log-odds for boosted trees, or the number
# of fraudulent training rows in the leaf for a decision tree.
MARGIN = "margin"

# Intermediate columns for the classifier's per-class output vectors.
_VECTOR_COLUMNS = {PROBABILITY: "_probabilities", MARGIN: "_margins"}


def set_output_columns(
    stage: ProbabilisticClassifier | ProbabilisticClassificationModel,
) -> None:
    """Configure an estimator or fitted classifier to output only the columns that ``apply_classifier`` reads."""
    stage.setProbabilityCol(_VECTOR_COLUMNS[PROBABILITY]).setRawPredictionCol(
        _VECTOR_COLUMNS[MARGIN]
    ).setPredictionCol("")


def copy_estimator_params(
    estimator: ProbabilisticClassifier, model: ProbabilisticClassificationModel
) -> ProbabilisticClassificationModel:
    """Set the output columns on ``estimator``, then copy its params to a manually constructed model."""
    set_output_columns(estimator)
    estimator._copyValues(model._resetUid(estimator.uid))._transfer_params_to_java()
    return model


def apply_classifier(
    classifier: ProbabilisticClassificationModel | None, matrix: DataFrame
) -> DataFrame:
    """Add the fraud ``probability`` and ``margin`` columns. Without a classifier, the probability is 0."""
    if classifier is None:
        return matrix.withColumns(
            {PROBABILITY: F.lit(0.0), MARGIN: F.lit(float("-inf"))}
        )
    fraud_scores = {
        name: vector_to_array(F.col(vector_col))[1]
        for name, vector_col in _VECTOR_COLUMNS.items()
    }
    return (
        classifier.transform(matrix)
        .withColumns(fraud_scores)
        .drop(*_VECTOR_COLUMNS.values())
    )


def is_scorable(df: DataFrame, encoder: FeatureEncoder) -> Column:
    """Return a boolean column that is true where no feature column is null or NaN."""
    schema = df.schema
    missing_checks = ", ".join(
        ["false", *(is_missing_sql(schema[name]) for name in encoder.features.terms)]
    )
    return F.expr(f"NOT array_contains(array({missing_checks}), true)")


def with_scores(
    classifier: ProbabilisticClassificationModel | None,
    matrix: DataFrame,
    scorable: Column,
) -> DataFrame:
    """Add ``probability``, ``margin`` and ``prediction``, which are null for rows that are not ``scorable``."""
    scored_df = apply_classifier(classifier, matrix)
    scored_df = scored_df.withColumns(
        {name: F.when(scorable, F.col(name)) for name in (PROBABILITY, MARGIN)}
    )
    return scored_df.withColumn(PREDICTION, predicted_class(F.col(PROBABILITY)))


@dataclass(frozen=True)
class FraudModel:
    """A feature encoder, hyperparameters and classifier. ``classifier`` is None if the training set was empty."""

    encoder: FeatureEncoder
    candidate: Candidate
    classifier: ProbabilisticClassificationModel | None

    def score(self, df: DataFrame) -> DataFrame:
        """Add ``scorable``, ``probability``, ``margin`` and ``prediction`` to unencoded rows.

        No rows are dropped. Rows with a null or NaN feature are not scorable and get null scores; rows with
        out-of-vocabulary values are still scored.
        """
        encoded_df = self.encoder.with_scoring_features(
            df.withColumn(SCORABLE, is_scorable(df, self.encoder))
        )
        return with_scores(self.classifier, encoded_df, F.col(SCORABLE)).drop(FEATURES)

    def save(self, model_dir: str) -> None:
        """Save a new model version in ``model_dir``. The previous version stays current until the write completes."""
        spark = self.encoder.vocabulary.table.sparkSession
        with new_version(spark, model_dir) as path:
            self.encoder.save(f"{path}/encoder")
            if self.classifier is not None:
                self.classifier.write().session(spark).save(f"{path}/classifier")
            metadata = {
                "candidate": asdict(self.candidate),
                "fitted": self.classifier is not None,
            }
            filesystem.write_json(spark, f"{path}/model.json", metadata)

    @staticmethod
    def is_fitted_in(spark: SparkSession, model_dir: str) -> bool:
        """Return whether ``model_dir`` contains a model with a fitted classifier."""
        path = find_latest_version(spark, model_dir)
        return (
            path is not None
            and filesystem.read_json(spark, f"{path}/model.json")["fitted"]
        )

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> FraudModel:
        """Load the latest model version from ``model_dir``."""
        path = current_version(spark, model_dir)
        metadata = filesystem.read_json(spark, f"{path}/model.json")
        candidate = Candidate(**metadata["candidate"])
        classifier = None
        if metadata["fitted"]:
            classifier = (
                FITTED_CLASSES[candidate.model_family]
                .read()
                .session(spark)
                .load(f"{path}/classifier")
            )
        return cls(FeatureEncoder.load(spark, f"{path}/encoder"), candidate, classifier)
