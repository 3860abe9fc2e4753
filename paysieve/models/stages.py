"""Spark ML stages for column selection, feature encoding and classification, usable in any ``Pipeline``.

Fitted stages accept raw input and never drop rows. Load a saved pipeline with ``PipelineModel.load``.
"""

from __future__ import annotations

from abc import abstractmethod
from dataclasses import asdict
from typing import Self

from pyspark.ml import Estimator, Model, Pipeline
from pyspark.ml.classification import ProbabilisticClassificationModel
from pyspark.ml.functions import array_to_vector
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasLabelCol
from pyspark.ml.util import (
    DefaultParamsReadable,
    DefaultParamsReader,
    DefaultParamsWritable,
    DefaultParamsWriter,
)
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysieve.functions.copies import copies_column
from paysieve.layout import KEY, LABEL
from paysieve.models.candidates import FITTED_CLASSES, Candidate
from paysieve.models.fraud_model import is_scorable, with_scores
from paysieve.models.training import (
    TARGET,
    fit_candidate,
    held_for_fitting,
    binary_label_column,
)
from paysieve.operators.cleaning import (
    ColumnSelection,
    select_dense_columns,
    drop_incomplete_rows,
)
from paysieve.operators.completeness import MIN_NON_NULL_RATIO, profile_completeness
from paysieve.operators.encoding import FEATURES, FeatureEncoder
from paysieve.operators.selection import select_features


class EmptyTrainingSetError(ValueError):
    """Raised when there are no complete training rows, so no classifier can be fitted or saved."""


class _HasKeyAndLabel(HasLabelCol, DefaultParamsReadable, DefaultParamsWritable):
    keyCol = Param(
        Params._dummy(),
        "keyCol",
        "the column that names a row",
        TypeConverters.toString,
    )

    def __init__(self, **params: object) -> None:
        super().__init__()
        self._setDefault(keyCol=KEY, labelCol=LABEL)._set(**params)


class _StatefulStage(_HasKeyAndLabel):
    """A fitted stage that persists learned state in addition to its params."""

    @abstractmethod
    def save_state(self, spark: SparkSession, folder: str) -> None:
        """Save the fitted state to ``folder``."""

    @abstractmethod
    def load_state(self, spark: SparkSession, folder: str) -> None:
        """Load the state written by ``save_state``."""

    def write(self) -> DefaultParamsWriter:
        return _StateWriter(self)

    @classmethod
    def read(cls) -> DefaultParamsReader[Self]:
        return _StateReader(cls)


class _StateWriter(DefaultParamsWriter):
    def saveImpl(self, path: str) -> None:
        self.instance.save_state(self.sparkSession, f"{path}/state")
        super().saveImpl(path)


class _StateReader(DefaultParamsReader):
    def load(self, path: str) -> _StatefulStage:
        stage = super().load(path)
        stage.load_state(self.sparkSession, f"{path}/state")
        return stage


class DenseColumnsModel(_StatefulStage, Model):
    """Keeps the columns selected during fitting. The label column is optional."""

    choice: ColumnSelection

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return self.choice.apply(
            dataset, optional=[self.getOrDefault(self.keyCol), self.getLabelCol()]
        )

    def save_state(self, spark: SparkSession, folder: str) -> None:
        self.choice.save(spark, folder)

    def load_state(self, spark: SparkSession, folder: str) -> None:
        self.choice = ColumnSelection.load(spark, folder)


class DenseColumns(_HasKeyAndLabel, Estimator):
    """Selects the key, the label, and the columns whose rounded non-null ratio is at least ``minShare``."""

    minShare = Param(
        Params._dummy(),
        "minShare",
        "the least filled share of a kept column",
        TypeConverters.toFloat,
    )

    def __init__(self, **params: object) -> None:
        super().__init__(**params)
        self._setDefault(minShare=MIN_NON_NULL_RATIO)

    def _fit(self, dataset: DataFrame) -> DenseColumnsModel:
        dense_columns = select_dense_columns(
            profile_completeness(dataset), self.getOrDefault(self.minShare)
        ).columns
        selected_columns = {
            self.getOrDefault(self.keyCol),
            self.getLabelCol(),
            *dense_columns,
        }
        model = self._copyValues(DenseColumnsModel())
        model.choice = ColumnSelection(
            tuple(name for name in dataset.columns if name in selected_columns)
        )
        return model


class EncoderModel(_StatefulStage, Model):
    """Adds ``features``, which is null where a feature column is null or NaN."""

    encoder: FeatureEncoder

    def _transform(self, dataset: DataFrame) -> DataFrame:
        is_complete = is_scorable(dataset, self.encoder)
        return self.encoder.with_features(dataset).withColumn(
            FEATURES, F.when(is_complete, F.col(FEATURES))
        )

    def save_state(self, spark: SparkSession, folder: str) -> None:
        self.encoder.save(folder)

    def load_state(self, spark: SparkSession, folder: str) -> None:
        self.encoder = FeatureEncoder.load(spark, folder)


class Encoder(_HasKeyAndLabel, Estimator):
    """Fits a feature encoder on the complete rows, using all numeric and string columns except the key and label."""

    def _fit(self, dataset: DataFrame) -> EncoderModel:
        features = select_features(
            dataset.schema, key=self.getOrDefault(self.keyCol), label=self.getLabelCol()
        )
        model = self._copyValues(EncoderModel())
        model.encoder = FeatureEncoder.fit(
            drop_incomplete_rows(dataset, features.terms), features
        )
        return model


class _HasCandidate(Params):
    candidate = Param(
        Params._dummy(),
        "candidate",
        "the family of the classifier and its parameters, by name",
    )


class FraudClassifierModel(_StatefulStage, _HasCandidate, Model):
    """Adds ``probability``, ``margin`` and ``prediction``, which are null where ``features`` is null."""

    classifier: ProbabilisticClassificationModel

    def _transform(self, dataset: DataFrame) -> DataFrame:
        # Spark's classifiers fail on null features, so substitute a zero vector while scoring.
        zero_vector = array_to_vector(
            F.array_repeat(F.lit(0.0), self.classifier.numFeatures)
        )
        filled_df = dataset.withColumns(
            {"_given": F.col(FEATURES), FEATURES: F.coalesce(FEATURES, zero_vector)}
        )
        scored_df = with_scores(self.classifier, filled_df, F.col("_given").isNotNull())
        return scored_df.withColumn(FEATURES, F.col("_given")).drop("_given")

    def save_state(self, spark: SparkSession, folder: str) -> None:
        self.classifier.write().session(spark).save(folder)

    def load_state(self, spark: SparkSession, folder: str) -> None:
        family = self.getOrDefault(self.candidate)["model_family"]
        self.classifier = FITTED_CLASSES[family].read().session(spark).load(folder)


class FraudClassifier(_HasKeyAndLabel, _HasCandidate, Estimator):
    """Fits ``candidate`` on rows with ``features`` and a label. Raises ``EmptyTrainingSetError`` if there are none."""

    def _fit(self, dataset: DataFrame) -> FraudClassifierModel:
        candidate = Candidate(**self.getOrDefault(self.candidate))
        # Drop nulls with explode: a filter would be pushed down below the encoder and assemble every vector twice.
        non_null_features = F.explode(F.array_compact(F.array(FEATURES))).alias(
            FEATURES
        )
        df = dataset.select(
            binary_label_column(self.getLabelCol()),
            non_null_features,
            *copies_column(dataset),
        )
        train_df = df.withMetadata(FEATURES, dataset.schema[FEATURES].metadata).filter(
            F.col(TARGET).isNotNull()
        )
        model = self._copyValues(FraudClassifierModel())
        with held_for_fitting(train_df) as (matrix, row_count):
            if not row_count:
                raise EmptyTrainingSetError("No row has both features and a label.")
            model.classifier = fit_candidate(candidate, matrix, row_count)
        return model


def build_fraud_pipeline(
    candidate: Candidate, key: str = KEY, label: str = LABEL
) -> Pipeline:
    """Build the column selection, encoding and classification pipeline, to be fitted on raw labelled rows."""
    column_params = {"keyCol": key, "labelCol": label}
    classifier = FraudClassifier(candidate=asdict(candidate), **column_params)
    return Pipeline(
        stages=[DenseColumns(**column_params), Encoder(**column_params), classifier]
    )
