"""Encode labelled rows once, and fit any number of classifiers to them."""

from __future__ import annotations

import logging
import math
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark import RDD
from pyspark.ml.classification import (
    LogisticRegression,
    ProbabilisticClassificationModel,
    ProbabilisticClassifier,
)
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paysieve.functions.columns import quoted
from paysieve.functions.copies import COPIES, copies_column
from paysieve.layout import KEY, LABEL
from paysieve.models.blocks import (
    NO_FOLD,
    TARGET,
    Block,
    as_blocks,
    matrix_width,
    slots_of_kind,
    balanced_task_count,
)
from paysieve.models.boosting import fit_boosted
from paysieve.models.candidates import BOOSTED, Candidate
from paysieve.models.fraud_model import FraudModel, set_output_columns
from paysieve.operators import splits
from paysieve.operators.encoding import FEATURES, FeatureEncoder, nominal_metadata
from paysieve.operators.selection import Features
from paysieve.session import WIDE_SCAN_SETTINGS, configured, get_shuffle_partitions
from paysieve.sources.workspace import landed

# A fit makes dozens of passes. Below this many rows, task startup overhead exceeds the work the task does.
MIN_ROWS_PER_TASK = 4000

# Each task returns a result on every pass, so regressions use few tasks. Spark ML caches a task's rows as one block.
MAX_ROWS_PER_GRADIENT = 250_000

# Approximate maximum fan-in when tree-aggregating gradients. Determines the aggregation depth.
GRADIENTS_PER_MERGE = 100

# Block-based passes have more startup overhead than Spark ML's but cost far less per row. This is the break-even size.
MIN_ROWS_FOR_BLOCKS = 50_000
# A single fit cannot share that overhead with other fits, so it needs this many times the rows to break even.
SINGLE_FIT_FACTOR = 10
# Blocks use dense storage. Wider vectors are sparse and fall back to Spark ML.
MAX_SLOTS_FOR_BLOCKS = 4096

log = logging.getLogger(__name__)


def binary_label_column(label: str = LABEL) -> Column:
    """Cast the 0/1 label to double for Spark ML, with metadata declaring two classes even if only one is present."""
    return F.col(label).cast("double").alias(TARGET, metadata=nominal_metadata(2))


def design_matrix(
    rows: DataFrame, encoder: FeatureEncoder, key: str = KEY, label: str = LABEL
) -> DataFrame:
    """Return the key, ``label`` and encoded ``features`` of ``rows``, which must have no missing values."""
    return encoder.with_features(rows).select(
        key, binary_label_column(label), FEATURES, *copies_column(rows)
    )


def coalesce_small_partitions(
    matrix: DataFrame, row_count: int, parallel_fits: int = 1
) -> DataFrame:
    """Coalesce small partitions to reduce task overhead. Concurrent fits each need fewer tasks."""
    return matrix.coalesce(max(1, row_count // (MIN_ROWS_PER_TASK * parallel_fits)))


@contextmanager
def held_for_fitting(matrix: DataFrame) -> Iterator[tuple[DataFrame, int]]:
    """Cache the matrix for the duration of the context, and yield it with its distinct row count.

    Duplicates are collapsed into counts, and rows are repartitioned and sorted by a content hash. Tree bins come
    from a sample, so this makes the model independent of the input partitioning. Partitions recomputed after executor
    loss also keep their row order, which boosting needs to align rows with their residuals.
    """
    if not copies_column(matrix):
        matrix = matrix.groupBy(*map(quoted, matrix.columns)).agg(
            F.count("*").alias(COPIES)
        )
    with configured(matrix.sparkSession, WIDE_SCAN_SETTINGS):
        materialised_df = landed(matrix)
    row_count = materialised_df.count()
    num_partitions = max(
        1,
        min(
            row_count // MIN_ROWS_PER_TASK, get_shuffle_partitions(matrix.sparkSession)
        ),
    )
    row_hash = F.xxhash64(*map(quoted, materialised_df.columns))
    cached_df = (
        materialised_df.repartition(num_partitions, row_hash)
        .sortWithinPartitions(row_hash)
        .persist()
    )
    try:
        cached_df.count()
        yield cached_df, row_count
    finally:
        cached_df.unpersist()


def fit_classifier(
    estimator: ProbabilisticClassifier, matrix: DataFrame, row_count: int
) -> ProbabilisticClassificationModel:
    """Fit the estimator on a non-empty design matrix of ``row_count`` rows, using duplicate counts as weights."""
    set_output_columns(estimator)
    if copies_column(matrix):
        estimator.setWeightCol(COPIES)
    if isinstance(estimator, LogisticRegression):
        matrix = matrix.coalesce(
            balanced_task_count(matrix.sparkSession, row_count, MAX_ROWS_PER_GRADIENT)
        )
        depth = math.ceil(
            math.log(max(matrix.rdd.getNumPartitions(), 1), GRADIENTS_PER_MERGE)
        )
        estimator.setAggregationDepth(max(depth, 2))
        # With two-class metadata, LogisticRegression treats any constant label as fraud, so let it infer the classes.
        matrix = matrix.withMetadata(TARGET, {"ml_attr": {"type": "numeric"}})
    elif row_count == 1:
        # Trees cap bins at the row count, but one-hot features need two. Duplicating the row preserves class ratios.
        matrix = matrix.union(matrix)
    return estimator.fit(matrix)


def should_train_on_blocks(matrix: DataFrame, row_count: int) -> bool:
    """Return whether block-based training fits the same models faster. It needs numeric or one-hot features."""
    if row_count < MIN_ROWS_FOR_BLOCKS or slots_of_kind(matrix, "nominal"):
        return False
    return 0 < matrix_width(matrix) <= MAX_SLOTS_FOR_BLOCKS


def fit_candidate(
    candidate: Candidate, matrix: DataFrame, row_count: int
) -> ProbabilisticClassificationModel:
    """Fit one candidate on a non-empty design matrix of ``row_count`` rows."""
    if candidate.model_family == BOOSTED and should_train_on_blocks(
        matrix, row_count // SINGLE_FIT_FACTOR
    ):
        return fit_boosted(
            as_blocks(matrix, row_count), [(candidate, NO_FOLD)], {NO_FOLD: matrix}
        )[0]
    return fit_classifier(candidate.estimator(), matrix, row_count)


@dataclass(frozen=True)
class TrainingSet:
    """A cached design matrix and the encoder that produced it."""

    encoder: FeatureEncoder
    matrix: DataFrame
    row_count: int
    key: str
    _blocks: dict[int, RDD[Block]] = field(
        default_factory=dict, init=False, repr=False, compare=False
    )

    def with_folds(self, folds: int) -> DataFrame:
        """Return the matrix with a fold assignment column."""
        return self.matrix.withColumn(splits.FOLD, splits.fold(self.key, folds))

    def blocks(self, folds: int) -> RDD[Block]:
        """Return ``with_folds`` as blocks, packed and partitioned once for reuse across model families and searches."""
        if folds not in self._blocks:
            self._blocks[folds] = as_blocks(self.with_folds(folds), self.row_count)
        return self._blocks[folds]

    def fit(self, candidate: Candidate) -> FraudModel:
        """Fit the candidate on the full training set."""
        if not self.row_count:
            log.warning(
                "There are no rows to train on; the model will give every payment probability 0."
            )
            return FraudModel(self.encoder, candidate, None)
        return FraudModel(
            self.encoder,
            candidate,
            fit_candidate(candidate, self.matrix, self.row_count),
        )


@contextmanager
def training_set(
    rows: DataFrame, features: Features, key: str = KEY, label: str = LABEL
) -> Iterator[TrainingSet]:
    """Fit the encoder on ``rows`` only, and cache their design matrix for the duration of the context."""
    encoder = FeatureEncoder.fit(rows, features)
    with held_for_fitting(design_matrix(rows, encoder, key, label)) as (
        matrix,
        row_count,
    ):
        yield TrainingSet(encoder, matrix, row_count, key)


def train(
    rows: DataFrame,
    features: Features,
    candidate: Candidate,
    key: str = KEY,
    label: str = LABEL,
) -> FraudModel:
    """Fit one candidate on labelled rows that have no missing values."""
    with training_set(rows, features, key, label) as training:
        return training.fit(candidate)
