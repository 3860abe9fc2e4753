"""Fit many logistic regressions in shared passes over the data, matching the coefficients of ``LogisticRegression``.

Each pass computes the loss and gradient for every candidate and held-out fold, so the number of passes, tasks
and results sent to the driver does not depend on the size of the grid.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial, reduce
from itertools import chain, starmap
from operator import add

import numpy as np
from pyspark import RDD
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.common import _py2java
from pyspark.ml.linalg import Vectors
from pyspark.sql import SparkSession

from paysieve.models.blocks import Block, cached, is_binary_column
from paysieve.models.candidates import Candidate
from paysieve.models.descent import Asking, ElasticNetOptimizer
from paysieve.models.fraud_model import copy_estimator_params

# Number of rows unpacked to doubles at a time, sized to fit in the CPU cache.
_ROWS_PER_BATCH = 256


@dataclass(frozen=True)
class _Moments:
    """Weighted summary statistics. ``scatter`` is each feature's sum of squared deviations from its mean."""

    weight: float
    squared_weight: float
    fraud: float
    mean: np.ndarray
    scatter: np.ndarray

    def __add__(self, other: _Moments) -> _Moments:
        weight = self.weight + other.weight
        delta = other.mean - self.mean
        scatter = (
            self.scatter
            + other.scatter
            + delta**2 * (self.weight * other.weight / weight)
        )
        mean = self.mean + delta * (other.weight / weight)
        return _Moments(
            weight,
            self.squared_weight + other.squared_weight,
            self.fraud + other.fraud,
            mean,
            scatter,
        )

    @property
    def scale(self) -> np.ndarray:
        """The inverse standard deviation of each feature, or 0 for constant features."""
        stddev = np.sqrt(
            self.scatter / (self.weight - self.squared_weight / self.weight)
        )
        return np.divide(1, stddev, out=np.zeros_like(stddev), where=stddev > 0)

    def raw_point(self, standardised: np.ndarray) -> np.ndarray:
        """Convert standardised coefficients to the original feature scale. The intercept is the last element."""
        coefficients = standardised[:-1] * self.scale
        return np.append(coefficients, standardised[-1] - coefficients @ self.mean)

    def standardised_loss(self, sums: np.ndarray) -> tuple[float, np.ndarray]:
        """Return the mean loss and its gradient in standardised space, from a row of ``_sum_gradients_and_losses``."""
        feature_grad, intercept_grad, loss = (
            sums[:-2] / self.weight,
            *sums[-2:] / self.weight,
        )
        return loss, np.append(
            (feature_grad - intercept_grad * self.mean) * self.scale, intercept_grad
        )


@dataclass(frozen=True)
class _PackedFoldBlock:
    """The rows of one fold of a block, laid out for fast unpacking in small batches.

    Binary features are packed into ``bits``, and the rest are stored in ``tables``, one array per dtype. All arrays
    are row-major. ``slots`` lists the original feature indices in storage order.
    """

    fold: int
    labels: np.ndarray
    weights: np.ndarray
    slots: np.ndarray
    bits: np.ndarray
    tables: list[np.ndarray]

    @classmethod
    def of_folds(cls, block: Block) -> Iterator[_PackedFoldBlock]:
        """Yield one packed block for each fold present in ``block``."""
        slots_by_type = {"bits": []}
        for slot, column in enumerate(block.columns):
            slots_by_type.setdefault(
                "bits" if is_binary_column(column) else column.dtype.name, []
            ).append(slot)
        binary, *numeric = (
            np.array([block.columns[slot] for slot in group])
            for group in slots_by_type.values()
        )
        tables = [
            np.packbits(
                binary.astype(np.uint8, copy=False).reshape(-1, len(block.labels)),
                axis=0,
            ),
            *numeric,
        ]
        slots = np.array(list(chain(*slots_by_type.values())))
        for fold in np.unique(block.folds).tolist():
            row_indices = np.flatnonzero(block.folds == fold)
            bits, *fold_tables = (
                table.take(row_indices, axis=1).T.copy() for table in tables
            )
            yield cls(
                fold,
                block.labels[row_indices],
                block.weights[row_indices],
                slots,
                bits,
                fold_tables,
            )

    def pieces(self) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield batches of ``(values, labels, weights)``, with values unpacked to doubles in ``slots`` order."""
        num_bits = len(self.slots) - sum(table.shape[1] for table in self.tables)
        for start in range(0, len(self.labels), _ROWS_PER_BATCH):
            batch = slice(start, start + _ROWS_PER_BATCH)
            tables = [
                np.unpackbits(self.bits[batch], axis=1, count=num_bits),
                *(table[batch] for table in self.tables),
            ]
            yield np.hstack(tables, dtype=float), self.labels[batch], self.weights[
                batch
            ]


def fit_logistic_regressions(
    spark: SparkSession, blocks: RDD[Block], fits: Sequence[tuple[Candidate, int]]
) -> dict[tuple[Candidate, int], LogisticRegressionModel]:
    """Fit a model for each (candidate, held-out fold) pair, skipping pairs whose training data has only one class."""
    with cached(blocks.flatMap(_PackedFoldBlock.of_folds)) as packed_blocks:
        fold_moments = sorted(
            packed_blocks.map(_compute_fold_moments).reduceByKey(add).collect()
        )
        moments = {
            fold: reduce(add, (stats for other, stats in fold_moments if other != fold))
            for _, fold in fits
        }
        fits = [
            (candidate, fold)
            for candidate, fold in fits
            if 0 < moments[fold].fraud < moments[fold].weight
        ]
        # A shorter run is a prefix of a longer one, so sort by max_iter and keep only the longest run per key.
        optimizers = {
            (replace(candidate, max_iter=None), fold): _start_optimizer(
                candidate, moments[fold]
            )
            for candidate, fold in sorted(fits, key=lambda fit: fit[0].max_iter)
        }
        paths = _run_optimizers(packed_blocks, optimizers, moments)
    models = {}
    for candidate, fold in fits:
        final_point = paths[replace(candidate, max_iter=None), fold][
            : candidate.max_iter + 1
        ][-1]
        models[candidate, fold] = _to_spark_model(
            spark, candidate, moments[fold].raw_point(final_point)
        )
    return models


def _compute_fold_moments(panel: _PackedFoldBlock) -> tuple[int, _Moments]:
    moments = reduce(add, starmap(_compute_moments, panel.pieces()))
    slot_order = np.argsort(panel.slots)
    return panel.fold, replace(
        moments, mean=moments.mean[slot_order], scatter=moments.scatter[slot_order]
    )


def _compute_moments(
    values: np.ndarray, labels: np.ndarray, weights: np.ndarray
) -> _Moments:
    # Shift by the first row so that a constant feature has a scatter of exactly 0.
    mean = values[0] + weights @ (values - values[0]) / weights.sum()
    return _Moments(
        weights.sum(),
        weights @ weights,
        weights @ labels,
        mean,
        weights @ (values - mean) ** 2,
    )


def _start_optimizer(
    candidate: Candidate, moments: _Moments
) -> Asking[list[np.ndarray]]:
    penalty = np.append(np.full(len(moments.mean), candidate.reg_param), 0.0)
    initial_point = np.append(
        np.zeros(len(moments.mean)),
        np.log(moments.fraud / (moments.weight - moments.fraud)),
    )
    optimizer = ElasticNetOptimizer(
        l1=candidate.elastic_net * penalty, l2=(1 - candidate.elastic_net) * penalty
    )
    return optimizer.path(initial_point, candidate.max_iter)


def _run_optimizers(
    packed_blocks: RDD[_PackedFoldBlock], optimizers: dict, moments: dict[int, _Moments]
) -> dict:
    """Return each optimizer's path. A single pass evaluates the next loss and gradient for all active optimizers."""
    pending_points = dict.fromkeys(optimizers)
    paths = {}
    evaluations = [None] * len(pending_points)
    while True:
        for fit_key, evaluation in zip(list(pending_points), evaluations):
            try:
                pending_points[fit_key] = optimizers[fit_key].send(evaluation)
            except StopIteration as stop:
                paths[fit_key] = stop.value
                del pending_points[fit_key]
        if not pending_points:
            return paths
        folds = [fold for _, fold in pending_points]
        points = np.array(
            [
                moments[fold].raw_point(point)
                for fold, point in zip(folds, pending_points.values())
            ]
        )
        sums = packed_blocks.map(
            partial(_sum_gradients_and_losses, points, np.array(folds))
        ).treeReduce(add)
        evaluations = [
            moments[fold].standardised_loss(fit_sums)
            for fold, fit_sums in zip(folds, sums)
        ]


def _sum_gradients_and_losses(
    points: np.ndarray, left_out: np.ndarray, panel: _PackedFoldBlock
) -> np.ndarray:
    """Return one row of weighted sums per point: the feature gradients, the intercept gradient and the loss."""
    active_fits = np.flatnonzero(left_out != panel.fold)
    num_features = len(panel.slots)
    coefficients = points[np.ix_(active_fits, panel.slots)]
    intercepts = points[active_fits, -1:]
    active_sums = np.zeros((len(active_fits), num_features + 2))
    sums = np.zeros((len(points), num_features + 2))
    for values, labels, weights in panel.pieces():
        margins = coefficients @ values.T + intercepts
        odds = np.exp(-np.abs(margins))
        errors = weights * (np.where(margins > 0, 1, odds) / (1 + odds) - labels)
        losses = np.maximum(margins, 0) - labels * margins + np.log1p(odds)
        active_sums += np.column_stack(
            [errors @ values, errors.sum(axis=1), losses @ weights]
        )
    sums[np.ix_(active_fits, [*panel.slots, num_features, num_features + 1])] = (
        active_sums
    )
    return sums


def _to_spark_model(
    spark: SparkSession, candidate: Candidate, point: np.ndarray
) -> LogisticRegressionModel:
    """Build a Spark ML model from ``point``. Only the JVM class has a constructor that takes coefficients."""
    estimator = candidate.estimator()
    coefficients = _py2java(spark.sparkContext, Vectors.dense(point[:-1]))
    constructor = spark._jvm.org.apache.spark.ml.classification.LogisticRegressionModel
    return copy_estimator_params(
        estimator,
        LogisticRegressionModel(
            constructor(estimator.uid, coefficients, float(point[-1]))
        ),
    )
