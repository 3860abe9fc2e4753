"""Cross-validate a grid of candidates.

Spark's ``CrossValidator`` is not used because it reports no per-fold metrics, scores a single-class fold as 0 or 1,
and fits boosted candidates separately even when they differ only in the number of trees.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace

from pyspark.ml.classification import (
    GBTClassificationModel,
    ProbabilisticClassificationModel,
)
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysieve.functions.columns import union_all
from paysieve.functions.copies import copies_column, count_rows
from paysieve.layout import PROBABILITY
from paysieve.models.blocks import balanced_task_count
from paysieve.models.boosting import fit_boosted
from paysieve.models.candidates import BOOSTED, LOGISTIC, TREE, Candidate
from paysieve.models.fraud_model import MARGIN, apply_classifier, set_output_columns
from paysieve.models.regressions import fit_logistic_regressions
from paysieve.models.training import (
    TARGET,
    TrainingSet,
    fit_classifier,
    coalesce_small_partitions,
    should_train_on_blocks,
)
from paysieve.models.trees import fit_trees
from paysieve.operators.curves import compute_auc_metrics
from paysieve.operators.splits import FOLD, FOLDS
from paysieve.operators.tracking import (
    CANDIDATE,
    RUN,
    TIE_DIGITS,
    to_tracking_rows,
    summarise_fits,
)
from paysieve.session import get_shuffle_partitions, run_concurrently
from paysieve.sources.inputs import create_small_dataframe

# A single fit leaves the cluster idle between passes, so several run concurrently.
MIN_PARALLEL_FITS = 2
MAX_PARALLEL_FITS = 8

# Round mean AUCs well above floating-point summation error so that equivalent candidates tie exactly.
_MEAN_AUC_DIGITS = 12

_LEAF_TYPE = f"struct<{CANDIDATE} int, {FOLD} int, leaf_no int>"
_FOLD_TABLE_SCHEMA = """
    candidate_no int, fold int, model_family string, reg_param double, elastic_net double, max_iter int,
    max_depth int, max_bins int, fold_rows bigint, fold_auc double, mean_auc double, is_best boolean
"""


@dataclass(frozen=True)
class GridSearchResult:
    """The ROC AUC of each candidate on each fold, as ``areas[candidate_no][fold]``; None if a class is absent."""

    candidates: Sequence[Candidate]
    fold_rows: Sequence[int]
    areas: Sequence[Sequence[float | None]]

    @property
    def mean_areas(self) -> dict[int, float]:
        """The unweighted mean AUC of each candidate that has an AUC on at least one fold."""
        valid_aucs = ([auc for auc in aucs if auc is not None] for aucs in self.areas)
        return {
            i: round(math.fsum(aucs) / len(aucs), _MEAN_AUC_DIGITS)
            for i, aucs in enumerate(valid_aucs)
            if aucs
        }

    @property
    def best(self) -> int:
        """The index of the first candidate with the highest mean AUC, or 0 if no candidate has an AUC."""
        return max(self.mean_areas, key=self._rank, default=0)

    @property
    def worst(self) -> int:
        """The index of the first candidate with the lowest mean AUC."""
        return min(self.mean_areas, key=self._rank, default=0)

    def _rank(self, candidate_no: int) -> float:
        return round(self.mean_areas[candidate_no], TIE_DIGITS)

    def best_and_worst(self, spark: SparkSession, run_name: str) -> DataFrame:
        """Return one row with the ``best`` and ``worst`` candidates and their mean AUCs, where available."""
        row = {RUN: run_name}
        for prefix, candidate_no in (("best", self.best), ("worst", self.worst)):
            row |= {
                f"{prefix}_candidate": candidate_no,
                f"{prefix}_metric": self.mean_areas.get(candidate_no),
            }
        schema = f"{RUN} string, best_candidate int, best_metric double, worst_candidate int, worst_metric double"
        return create_small_dataframe(spark, [row], schema)

    def fold_table(self, spark: SparkSession) -> DataFrame:
        """Return one row of parameters and metrics per candidate and fold."""
        mean_aucs, best = self.mean_areas, self.best
        rows = (
            asdict(candidate)
            | {
                CANDIDATE: candidate_no,
                FOLD: fold,
                "fold_rows": row_count,
                "fold_auc": self.areas[candidate_no][fold],
            }
            | {
                "mean_auc": mean_aucs.get(candidate_no),
                "is_best": candidate_no == best and candidate_no in mean_aucs,
            }
            for candidate_no, candidate in enumerate(self.candidates)
            for fold, row_count in enumerate(self.fold_rows)
        )
        return create_small_dataframe(spark, rows, _FOLD_TABLE_SCHEMA)

    def summary(self, spark: SparkSession, run_name: str) -> DataFrame:
        """Return one row per candidate, using the tracking table schema."""
        tracking_columns = {
            RUN: F.lit(run_name),
            "entry_id": F.col(FOLD),
            "metric": F.col("fold_auc"),
        }
        return to_tracking_rows(
            summarise_fits(self.fold_table(spark).withColumns(tracking_columns))
        )


def truncate_ensemble(
    model: GBTClassificationModel, num_trees: int
) -> GBTClassificationModel:
    """Return a model with only the first ``num_trees`` trees. Only the JVM class has a constructor that takes trees."""
    gbt = model._java_obj
    constructor = getattr(SparkSession.active()._jvm, gbt.getClass().getName())
    truncated = GBTClassificationModel(
        constructor(gbt.uid(), gbt.trees()[:num_trees], gbt.treeWeights()[:num_trees])
    )
    set_output_columns(truncated)
    return truncated


def _find_max_iter_candidate(
    candidate: Candidate, grid: Sequence[Candidate]
) -> Candidate:
    """Return the candidate whose fit this one can reuse. A shorter boosting run is a prefix of a longer one."""
    if candidate.model_family != BOOSTED:
        return candidate
    variants = (
        other
        for other in grid
        if replace(other, max_iter=candidate.max_iter) == candidate
    )
    return max(variants, key=lambda other: other.max_iter)


def _choose_fit_parallelism(matrix: DataFrame) -> int:
    """Choose enough concurrent fits for four tasks per core. Each caches its own matrix copy, so more would spill."""
    cores = matrix.sparkSession.sparkContext.defaultParallelism
    return min(
        max(4 * cores // max(matrix.rdd.getNumPartitions(), 1), MIN_PARALLEL_FITS),
        MAX_PARALLEL_FITS,
    )


def _score_validation_fold(
    validation_df: DataFrame,
    classifiers: Sequence[ProbabilisticClassificationModel | None],
    rank_by: str,
) -> DataFrame:
    """Score the fold in a single scan, returning one row per validation row and classifier."""
    score_columns = [
        f"_score_{candidate_no}" for candidate_no in range(len(classifiers))
    ]
    for name, classifier in zip(score_columns, classifiers):
        validation_df = apply_classifier(classifier, validation_df).withColumnRenamed(
            rank_by, name
        )
    candidate_scores = F.posexplode(F.array(*score_columns)).alias(CANDIDATE, "score")
    return validation_df.select(
        FOLD, TARGET, *copies_column(validation_df), candidate_scores
    )


@dataclass(frozen=True)
class FoldModels:
    """The models for each held-out fold, as ``classifiers[fold][candidate_no]``; None without training rows."""

    candidates: Sequence[Candidate]
    matrix: DataFrame
    fold_rows: Sequence[int]
    classifiers: Sequence[Sequence[ProbabilisticClassificationModel | None]]

    def validate(self, rank_by: str = PROBABILITY) -> GridSearchResult:
        """Compute the exact ROC AUC of every classifier on its held-out fold in a single job."""
        if rank_by not in (PROBABILITY, MARGIN):
            raise ValueError(
                f"Rows can be ranked by {PROBABILITY} or by {MARGIN}, but not by {rank_by}."
            )
        spark, folds, aucs = self.matrix.sparkSession, range(len(self.fold_rows)), {}

        def score_fold(fold: int) -> DataFrame:
            num_tasks = balanced_task_count(
                spark, self.fold_rows[fold] * len(self.candidates)
            )
            fold_df = self.matrix.filter(F.col(FOLD) == fold).coalesce(
                min(num_tasks, get_shuffle_partitions(spark))
            )
            return _score_validation_fold(fold_df, self.classifiers[fold], rank_by)

        if scored_dfs := run_concurrently(
            spark, score_fold, (fold for fold in folds if self.fold_rows[fold])
        ):
            metrics_df = compute_auc_metrics(
                union_all(scored_dfs), [CANDIDATE, FOLD], "score", TARGET
            )
            aucs = {
                (row[CANDIDATE], row[FOLD]): row.roc_auc for row in metrics_df.collect()
            }
        aucs_by_candidate = [
            [aucs.get((i, fold)) for fold in folds] for i in range(len(self.candidates))
        ]
        return GridSearchResult(self.candidates, self.fold_rows, aucs_by_candidate)

    def leaf_counts(self) -> DataFrame:
        """Return row and fraud counts per decision tree leaf, for both the training folds and the held-out fold."""
        df = self.matrix.withColumnRenamed(FOLD, "_own_fold")
        leaves = []
        for fold, trees in enumerate(self.classifiers):
            for candidate_no, tree in enumerate(filter(None, trees)):
                leaf_column = f"_leaf_{candidate_no}_{fold}"
                df = apply_classifier(tree.copy({tree.leafCol: leaf_column}), df)
                leaves.append(
                    F.struct(F.lit(candidate_no), F.lit(fold), leaf_column).cast(
                        _LEAF_TYPE
                    )
                )
        assignments_df = df.select(
            "*", F.inline(F.array(*leaves).cast(f"array<{_LEAF_TYPE}>"))
        )
        held_out = F.col("_own_fold") == F.col(FOLD)
        is_fraud = F.col(TARGET) == 1
        filters = {
            "fit_rows": ~held_out,
            "fit_fraud": ~held_out & is_fraud,
            "fold_rows": held_out,
            "fold_fraud": held_out & is_fraud,
        }
        return assignments_df.groupBy(CANDIDATE, FOLD, "leaf_no").agg(
            *(
                count_rows(assignments_df, condition).alias(name)
                for name, condition in filters.items()
            )
        )


def fit_folds(
    training: TrainingSet,
    grid: Sequence[Candidate],
    folds: int = FOLDS,
    parallel_fits: int | None = None,
) -> FoldModels:
    """Fit every candidate once per held-out fold. All candidates share the folds and the cached matrix.

    On a large matrix, fits of the same model family also share their passes over the data.
    """
    parallel_fits = parallel_fits or _choose_fit_parallelism(training.matrix)
    matrix = training.with_folds(folds)
    fold_rows = [0] * folds
    train_counts = [training.row_count] * folds
    for fold, weighted_count, distinct_count in (
        matrix.groupBy(FOLD).agg(count_rows(matrix), F.count("*")).collect()
    ):
        fold_rows[fold], train_counts[fold] = (
            weighted_count,
            training.row_count - distinct_count,
        )
    coalesced_df = coalesce_small_partitions(matrix, training.row_count, parallel_fits)
    train_dfs = [coalesced_df.filter(F.col(FOLD) != fold) for fold in range(folds)]
    max_iter_candidates = {
        candidate: _find_max_iter_candidate(candidate, grid) for candidate in grid
    }

    def fit_fold(
        task: tuple[Candidate, int],
    ) -> ProbabilisticClassificationModel | None:
        candidate, fold = task
        return (
            fit_classifier(candidate.estimator(), train_dfs[fold], train_counts[fold])
            if train_counts[fold]
            else None
        )

    # Schedule the deepest trees first because they take the longest to fit.
    deepest_first = sorted(
        dict.fromkeys(max_iter_candidates.values()), key=lambda c: -(c.max_depth or 0)
    )
    tasks = [(candidate, fold) for candidate in deepest_first for fold in range(folds)]
    models = {}
    if should_train_on_blocks(matrix, training.row_count):
        trainable_tasks = [
            (candidate, fold) for candidate, fold in tasks if train_counts[fold]
        ]
        for family, fit_batch in ((BOOSTED, fit_boosted), (TREE, fit_trees)):
            if family_tasks := [
                task for task in trainable_tasks if task[0].model_family == family
            ]:
                models |= zip(
                    family_tasks,
                    fit_batch(
                        training.blocks(folds), family_tasks, dict(enumerate(train_dfs))
                    ),
                )
        if family_tasks := [
            task for task in trainable_tasks if task[0].model_family == LOGISTIC
        ]:
            models |= fit_logistic_regressions(
                matrix.sparkSession, training.blocks(folds), family_tasks
            )
    tasks = [task for task in tasks if task not in models]
    models |= zip(
        tasks, run_concurrently(matrix.sparkSession, fit_fold, tasks, parallel_fits)
    )

    def get_classifier(
        candidate: Candidate, fold: int
    ) -> ProbabilisticClassificationModel | None:
        model = models[max_iter_candidates[candidate], fold]
        if model is None or max_iter_candidates[candidate] == candidate:
            return model
        return truncate_ensemble(model, candidate.max_iter)

    classifiers = [
        [get_classifier(candidate, fold) for candidate in grid] for fold in range(folds)
    ]
    return FoldModels(tuple(grid), matrix, fold_rows, classifiers)


def cross_validate(
    training: TrainingSet,
    grid: Sequence[Candidate],
    folds: int = FOLDS,
    rank_by: str = PROBABILITY,
    parallel_fits: int | None = None,
) -> GridSearchResult:
    """Run k-fold cross-validation and return the exact ROC AUC of every candidate on each held-out fold.

    ``rank_by="margin"`` matches the default ranking of Spark's evaluator, which understates the AUC of decision trees
    because it orders leaves by fraud count instead of fraud rate.
    """
    return fit_folds(training, grid, folds, parallel_fits).validate(rank_by)
