"""Hyperparameter tuning and model selection by cross-validation, with run tracking.

Each search is recorded in the ``tracking`` table of its output directory, which these jobs can share. A run name is
generated unless ``run_name`` is set; reusing a name overwrites only that run. With ``rank_by="margin"``, AUC is
computed from raw scores instead of probabilities.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from contextlib import AbstractContextManager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysieve.functions.copies import expand_copies
from paysieve.layout import PROBABILITY
from paysieve.models.candidates import (
    BOOSTED_GRID,
    LOGISTIC_GRID,
    MIXED_GRID,
    TREE_GRID,
    Candidate,
)
from paysieve.models.fraud_model import MARGIN, FraudModel, apply_classifier
from paysieve.models.search import GridSearchResult, cross_validate, fit_folds
from paysieve.models.training import TARGET, TrainingSet, training_set
from paysieve.operators import confusion, curves, splits, tracking
from paysieve.operators.selection import select_features
from paysieve.plans.stages import materialise_clean_payments
from paysieve.plans.training import score_train_and_holdout
from paysieve.session import run_concurrently
from paysieve.sources.inputs import read_input
from paysieve.sources.outputs import read_table, write_table
from paysieve.sources.workspace import checkpoint_dataframe, resolve_output_dir

STANDARD_SEARCHES = {"mixed": MIXED_GRID, "boosted": BOOSTED_GRID}


def prepare_training_set(rows: DataFrame) -> AbstractContextManager[TrainingSet]:
    """Return a context manager that prepares the training split of the clean rows for fitting, using all features."""
    return training_set(rows.filter(splits.is_training()), select_features(rows.schema))


def run_tracked_search(
    training: TrainingSet,
    grid: Sequence[Candidate],
    run_name: str,
    folder: str,
    rank_by: str = PROBABILITY,
) -> GridSearchResult:
    """Cross-validate the grid and record every candidate in the ``tracking`` table under ``folder``."""
    result = cross_validate(training, grid, rank_by=rank_by)
    tracking.record_runs(
        result.summary(training.matrix.sparkSession, run_name), f"{folder}/tracking"
    )
    return result


@dataclass(frozen=True)
class _SearchRun:
    """Grid search settings: the output directory, run name and score column used for ranking."""

    folder: str
    name: str
    rank_by: str

    @classmethod
    def of(
        cls,
        spark: SparkSession,
        job: str,
        output_dir: str | None,
        name: str | None,
        rank_by: str,
    ) -> _SearchRun:
        return cls(
            resolve_output_dir(spark, job, output_dir),
            name or tracking.generate_run_name(job),
            rank_by,
        )

    def search(
        self, training: TrainingSet, grid: Sequence[Candidate]
    ) -> GridSearchResult:
        return run_tracked_search(training, grid, self.name, self.folder, self.rank_by)


def _tune(
    spark: SparkSession, data_dir: str, run: _SearchRun, grid: Sequence[Candidate]
) -> DataFrame:
    with prepare_training_set(materialise_clean_payments(spark, data_dir)) as training:
        return run.search(training, grid).fold_table(spark)


def tune_decision_tree(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_name: str | None = None,
    rank_by: str = PROBABILITY,
) -> DataFrame:
    """Cross-validate trees of depth 3 and 5 on four folds; return per-fold and mean ROC AUC and flag the best tree."""
    run = _SearchRun.of(spark, "tune_decision_tree", output_dir, run_name, rank_by)
    return _tune(spark, data_dir, run, TREE_GRID).drop(
        "model_family", "reg_param", "elastic_net", "max_iter"
    )


def tune_logistic(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_name: str | None = None,
    rank_by: str = PROBABILITY,
) -> DataFrame:
    """Cross-validate twelve logistic regressions that differ in regularisation strength, L1 ratio and max iterations."""
    run = _SearchRun.of(spark, "tune_logistic", output_dir, run_name, rank_by)
    return _tune(spark, data_dir, run, LOGISTIC_GRID).drop(
        "model_family", "max_depth", "max_bins"
    )


def tune_boosted_trees(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_name: str | None = None,
    rank_by: str = PROBABILITY,
) -> DataFrame:
    """Cross-validate eight boosted models that differ in depth, bins and number of trees."""
    folds_df = _tune(
        spark,
        data_dir,
        _SearchRun.of(spark, "tune_boosted_trees", output_dir, run_name, rank_by),
        BOOSTED_GRID,
    )
    param_columns = ("max_depth", "max_bins", "max_iter")
    return folds_df.select(
        tracking.CANDIDATE,
        splits.FOLD,
        *param_columns,
        "fold_rows",
        "fold_auc",
        "mean_auc",
        "is_best",
    )


def tune_across_families(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_name: str | None = None,
    rank_by: str = PROBABILITY,
) -> DataFrame:
    """Cross-validate the logistic regression and decision tree candidates in one search, on the same folds."""
    return _tune(
        spark,
        data_dir,
        _SearchRun.of(spark, "tune_across_families", output_dir, run_name, rank_by),
        MIXED_GRID,
    )


def tune_by_raw_score(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_name: str | None = None,
) -> DataFrame:
    """Compare tree search results ranked by raw score (leaf fraud count) and by probability (leaf fraud rate).

    Returns one row per leaf. Both rankings use the same fitted trees and are recorded as ``<run>/raw`` and
    ``<run>/probability``.
    """
    run = _SearchRun.of(spark, "tune_by_raw_score", output_dir, run_name, MARGIN)
    join_keys = [tracking.CANDIDATE, splits.FOLD]
    with prepare_training_set(materialise_clean_payments(spark, data_dir)) as training:
        fold_models = fit_folds(training, TREE_GRID)
        leaf_counts_df = checkpoint_dataframe(fold_models.leaf_counts())
        results = {
            "raw": fold_models.validate(MARGIN),
            "probability": fold_models.validate(PROBABILITY),
        }
    comparison_df = leaf_counts_df.join(
        results["raw"].fold_table(spark).select(*join_keys, "max_depth"), join_keys
    )
    alias_templates = {
        "fold_auc": "{}_auc",
        "mean_auc": "mean_{}_auc",
        "is_best": "best_by_{}",
    }
    for score_type, result in results.items():
        tracking.record_runs(
            result.summary(spark, f"{run.name}/{score_type}"), f"{run.folder}/tracking"
        )
        aliased_columns = (
            F.col(name).alias(template.format(score_type))
            for name, template in alias_templates.items()
        )
        comparison_df = comparison_df.join(
            result.fold_table(spark).select(*join_keys, *aliased_columns), join_keys
        )
    metric_columns = (
        template.format(score_type)
        for template in alias_templates.values()
        for score_type in results
    )
    return comparison_df.select(
        *join_keys,
        "leaf_no",
        "max_depth",
        "fit_rows",
        "fit_fraud",
        "fold_rows",
        "fold_fraud",
        *metric_columns,
    )


def _select_best_model(
    spark: SparkSession, data_dir: str, run: _SearchRun, grid: Sequence[Candidate]
) -> DataFrame:
    clean_df = materialise_clean_payments(spark, data_dir)
    with prepare_training_set(clean_df) as training:
        result = run.search(training, grid)
        training.fit(grid[result.best]).save(f"{run.folder}/model")

    scored_df = checkpoint_dataframe(
        score_train_and_holdout(FraudModel.load(spark, f"{run.folder}/model"), clean_df)
    )
    counts_df = checkpoint_dataframe(
        confusion.confusion_counts(
            scored_df.filter(F.col(splits.SPLIT) == splits.HOLDOUT)
        )
    )
    reports = {
        "best_and_worst": result.best_and_worst(spark, run.name),
        "holdout_metrics": confusion.with_metrics(counts_df),
        "holdout_confusion": confusion.confusion_matrix(counts_df),
        "training_roc_curve": curves.roc_curve(
            scored_df.filter(F.col(splits.SPLIT) == splits.TRAIN)
        ),
    }
    run_concurrently(
        spark, lambda name: write_table(reports[name], f"{run.folder}/{name}"), reports
    )
    return expand_copies(scored_df.withColumn("winner", F.lit(result.best)))


def select_best_classifier(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_name: str | None = None,
    rank_by: str = PROBABILITY,
) -> DataFrame:
    """Select the best logistic or tree candidate, refit and save it, and score both splits with the saved ``model``.

    Also writes ``tracking``, ``best_and_worst``, ``holdout_metrics``, ``holdout_confusion`` and ``training_roc_curve``.
    """
    run = _SearchRun.of(spark, "select_best_classifier", output_dir, run_name, rank_by)
    return _select_best_model(spark, data_dir, run, MIXED_GRID)


def select_boosted_classifier(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_name: str | None = None,
    rank_by: str = PROBABILITY,
) -> DataFrame:
    """Select the best boosted candidate, then refit, save, apply and evaluate it as in ``select_best_classifier``."""
    run = _SearchRun.of(
        spark, "select_boosted_classifier", output_dir, run_name, rank_by
    )
    return _select_best_model(spark, data_dir, run, BOOSTED_GRID)


def training_roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit the best logistic or tree candidate and return its full ROC curve on the training split."""
    clean_df = materialise_clean_payments(spark, data_dir)
    with prepare_training_set(clean_df) as training:
        best_index = cross_validate(training, MIXED_GRID).best
        scored_df = apply_classifier(
            training.fit(MIXED_GRID[best_index]).classifier, training.matrix
        )
        roc_df = curves.roc_curve_with_counts(scored_df, label=TARGET)
    return roc_df.select(
        "point_no",
        F.lit(best_index).alias("winner"),
        "threshold",
        "tp",
        "fp",
        "tpr",
        "fpr",
    )


def cv_results_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Aggregate the tuning log to one row per run and candidate, and merge the result into the ``tracking`` table."""
    summary_df = checkpoint_dataframe(
        tracking.summarise_fits(read_input(spark, data_dir, "tuning_log"))
    )
    tracking.record_runs(
        tracking.to_tracking_rows(summary_df),
        f"{resolve_output_dir(spark, 'cv_results_table', output_dir)}/tracking",
    )
    return summary_df


def search_history(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    searches: Mapping[str, Sequence[Candidate]] = STANDARD_SEARCHES,
) -> DataFrame:
    """Import the tuning log, run the named ``searches``, recording each on completion, and return the run history."""
    folder = resolve_output_dir(spark, "search_history", output_dir)
    cv_results_table(spark, data_dir, folder)
    with prepare_training_set(materialise_clean_payments(spark, data_dir)) as training:
        for run_name, grid in searches.items():
            run_tracked_search(training, grid, run_name, folder)
    return (
        read_table(spark, f"{folder}/tracking")
        .withColumnRenamed(tracking.RUN, "run_name")
        .drop("stddev_metric")
    )


def best_worst_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best and worst completed candidates for each run in the tuning log."""
    return tracking.best_and_worst(
        tracking.summarise_fits(read_input(spark, data_dir, "tuning_log"))
    )
