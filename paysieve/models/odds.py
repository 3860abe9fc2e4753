"""Estimate fraud odds ratios for numeric features from a ridge logistic regression fitted to convergence."""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.mllib.linalg.distributed import RowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysieve.functions.columns import quoted
from paysieve.functions.copies import COPIES, row_weight, count_rows
from paysieve.functions.long_form import COLUMN_NAME
from paysieve.layout import LABEL, PROBABILITY
from paysieve.models.fraud_model import apply_classifier
from paysieve.models.training import (
    TARGET,
    fit_classifier,
    held_for_fitting,
    binary_label_column,
)
from paysieve.operators.describe import describe_numbers
from paysieve.operators.encoding import FEATURES
from paysieve.sources.inputs import create_small_dataframe

_CONVERGENCE_PARAMS = {"tol": 1e-10, "maxIter": 1000}

# Prevents division by zero when a predicted probability rounds to 0 or 1.
_MIN_VARIANCE = 1e-12


def _refine_coefficients(
    model: LogisticRegressionModel, matrix: DataFrame, row_count: int
) -> np.ndarray:
    """Return the intercept and coefficients after one Newton step, which improves on the precision of Spark's solver.

    A single Gram matrix, aggregated on the executors, holds the Hessian and, in its last column, the gradient.
    """
    prob = F.col(PROBABILITY)
    variance = F.greatest(prob * (1 - prob), F.lit(_MIN_VARIANCE))
    terms = F.concat(
        F.array(F.lit(1.0)),
        vector_to_array(FEATURES),
        F.array((prob - F.col(TARGET)) / variance),
    )
    weighted_df = (
        apply_classifier(model, matrix)
        .select(
            terms.alias("terms"),
            F.sqrt(variance * row_weight(matrix) / row_count).alias("scale"),
        )
        .select(
            array_to_vector(
                F.expr(
                    "zip_with(terms, array_repeat(scale, size(terms)), (x, s) -> x * s)"
                )
            )
        )
        .toDF("row")
    )
    gram = (
        RowMatrix(MLUtils.convertVectorColumnsFromML(weighted_df))
        .computeGramianMatrix()
        .toArray()
    )

    weights = np.r_[model.intercept, model.coefficients.toArray()]
    penalties = np.r_[0.0, np.full(model.numFeatures, model.getRegParam())]
    return weights - np.linalg.solve(
        gram[:-1, :-1] + np.diag(penalties), gram[:-1, -1] + penalties * weights
    )


def odds_ratios(
    df: DataFrame, columns: Sequence[str], reg_param: float, label: str = LABEL
) -> DataFrame:
    """Return the fraud odds ratio for an increase of one standard deviation in each numeric column.

    ``intercept`` gives the baseline odds with every column at its mean. Constant columns get a ratio of 1. The result
    is empty unless both classes are present. ``reg_param`` must be positive so that the solution is unique.
    """
    stats = {
        row[COLUMN_NAME]: row
        for row in describe_numbers(df, [label, *columns]).collect()
    }
    coefficients = {}
    if stats[label].stddev:
        varying_columns = [name for name in columns if stats[name].stddev]
        z_scores = [
            f"({quoted(name)} - {stats[name].mean!r}D) / {stats[name].stddev!r}D"
            for name in varying_columns
        ]
        features = array_to_vector(
            F.expr(f"array({', '.join(z_scores or ['0D'])})")
        ).alias(FEATURES)
        ridge = LogisticRegression(
            regParam=reg_param, standardization=False, **_CONVERGENCE_PARAMS
        )
        distinct_df = df.groupBy(binary_label_column(label), features).agg(
            count_rows(df).alias(COPIES)
        )
        with held_for_fitting(distinct_df) as (matrix, row_count):
            weights = _refine_coefficients(
                fit_classifier(ridge, matrix, row_count),
                matrix,
                stats[label].value_count,
            )
        coefficients = dict.fromkeys(columns, 0.0) | dict(
            zip(["intercept", *varying_columns], weights)
        )
    ratios = (
        {"term": term, "odds_ratio": math.exp(value)}
        for term, value in coefficients.items()
    )
    return create_small_dataframe(
        df.sparkSession, ratios, "term string, odds_ratio double"
    )
