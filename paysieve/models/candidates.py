"""The three classifier families and their hyperparameter search grids."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import product, starmap

from pyspark.ml.classification import (
    DecisionTreeClassificationModel,
    DecisionTreeClassifier,
    GBTClassificationModel,
    GBTClassifier,
    LogisticRegression,
    LogisticRegressionModel,
    ProbabilisticClassifier,
)

from paysieve.operators.splits import SEED

LOGISTIC = "logistic"
TREE = "tree"
BOOSTED = "boosted"

FITTED_CLASSES = {
    LOGISTIC: LogisticRegressionModel,
    TREE: DecisionTreeClassificationModel,
    BOOSTED: GBTClassificationModel,
}

# Floating-point error can give a tiny positive gain to a split that does not reduce impurity.
MIN_INFO_GAIN = 1e-15


@dataclass(frozen=True)
class Candidate:
    """A model family and its hyperparameters. Those that do not apply to the family are None."""

    model_family: str
    reg_param: float | None = None
    elastic_net: float | None = None
    max_iter: int | None = None
    max_depth: int | None = None
    max_bins: int | None = None

    def estimator(self) -> ProbabilisticClassifier:
        """Build the Spark ML estimator for these hyperparameters."""
        if self.model_family == LOGISTIC:
            return LogisticRegression(
                regParam=self.reg_param,
                elasticNetParam=self.elastic_net,
                maxIter=self.max_iter,
            )
        if self.model_family == TREE:
            return DecisionTreeClassifier(
                maxDepth=self.max_depth,
                maxBins=self.max_bins,
                minInfoGain=MIN_INFO_GAIN,
                seed=SEED,
            )
        if self.model_family == BOOSTED:
            return GBTClassifier(
                maxDepth=self.max_depth,
                maxBins=self.max_bins,
                maxIter=self.max_iter,
                seed=SEED,
            )
        raise ValueError(
            f"Unknown model family {self.model_family!r}; choose from {list(FITTED_CLASSES)}."
        )


def logistic(reg_param: float, elastic_net: float, max_iter: int) -> Candidate:
    """Configure logistic regression with an intercept and standardised features. ``elastic_net`` is the L1 ratio."""
    return Candidate(
        LOGISTIC, reg_param=reg_param, elastic_net=elastic_net, max_iter=max_iter
    )


def tree(max_depth: int, max_bins: int) -> Candidate:
    """Configure a decision tree with Gini impurity. Its predicted probability is the leaf's fraud rate."""
    return Candidate(TREE, max_depth=max_depth, max_bins=max_bins)


def boosted(max_depth: int, max_bins: int, max_iter: int) -> Candidate:
    """Configure ``max_iter`` gradient-boosted trees with logistic loss, step size 0.1 and no subsampling."""
    return Candidate(BOOSTED, max_depth=max_depth, max_bins=max_bins, max_iter=max_iter)


# Default search grids. In each, the last parameter varies fastest.
TREE_BINS = 135
LOGISTIC_GRID = tuple(
    starmap(logistic, product((0.01, 0.5), (0.0, 0.5, 1.0), (10, 15)))
)
TREE_GRID = tuple(starmap(tree, product((3, 5), (TREE_BINS,))))
BOOSTED_GRID = tuple(starmap(boosted, product((3, 5), (150, 200), (10, 20))))
MIXED_GRID = LOGISTIC_GRID + TREE_GRID
