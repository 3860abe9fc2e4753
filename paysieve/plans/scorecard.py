"""End-to-end pipeline that trains three fraud models from CSV files and builds their holdout scorecard."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysieve.functions.columns import union_all
from paysieve.functions.rates import CONFUSION_CELLS
from paysieve.layout import (
    CARD_COMPANY,
    IDENTITY_SCHEMA,
    MODEL,
    PRODUCT,
    PROVIDER_FEATURES,
    TRANSACTION_SCHEMA,
)
from paysieve.models.candidates import BOOSTED_GRID, MIXED_GRID
from paysieve.models.fraud_model import MARGIN, SCORABLE, FraudModel
from paysieve.operators import splits
from paysieve.operators.cleaning import clean, select_dense_columns
from paysieve.operators.completeness import profile_completeness, with_non_null_ratio
from paysieve.operators.confusion import misclassified
from paysieve.operators.curves import scorecard
from paysieve.operators.fraud_counts import fraud_overview
from paysieve.plans.stages import CSV_SOURCE_SCHEMAS, join_csv_sources, read_csv_source
from paysieve.plans.training import STANDARD_TREE, fit_on_training_split
from paysieve.plans.tuning import run_tracked_search, prepare_training_set
from paysieve.session import run_concurrently
from paysieve.sources.csv_checkpoint import read_csv_checkpoint, write_csv_checkpoint
from paysieve.sources.inputs import read_input, create_small_dataframe
from paysieve.sources.line_archive import write_files_incrementally
from paysieve.sources.outputs import write_table
from paysieve.sources.versions import has_finished_version
from paysieve.sources.workspace import checkpoint_dataframe, resolve_output_dir, landed

# Each model is named after the standalone job that trains it.
MODEL_GRIDS = {
    "select_best_classifier": MIXED_GRID,
    "select_boosted_classifier": BOOSTED_GRID,
}
REDUCED_MODEL = "reduced_tree_review"
MODEL_NAMES = (*MODEL_GRIDS, REDUCED_MODEL)


def _write_reports_and_checkpoint(
    spark: SparkSession, transaction_files: str, identity_files: str, folder: str
) -> None:
    """Write the reports, then the checkpoint, so a completed checkpoint implies that the reports are complete."""
    # Stage the records as Parquet so later scans benefit from column pruning and skip CSV parsing.
    payments = join_csv_sources(
        write_table(
            read_csv_source(spark, transaction_files, TRANSACTION_SCHEMA).rows,
            f"{folder}/transactions",
        ),
        write_table(
            read_csv_source(spark, identity_files, IDENTITY_SCHEMA).rows,
            f"{folder}/identities",
        ),
    )
    category_columns = [PRODUCT, CARD_COMPANY]
    write_table(
        fraud_overview(
            payments.with_columns(category_columns).counted(), category_columns
        ),
        f"{folder}/fraud_report",
    )
    profile_df = write_table(
        with_non_null_ratio(profile_completeness(payments)), f"{folder}/completeness"
    )
    write_csv_checkpoint(
        clean(payments, select_dense_columns(profile_df)).rows(), f"{folder}/clean"
    )


def _train_missing_models(rows: DataFrame, folder: str) -> None:
    missing_models = [
        name
        for name in MODEL_NAMES
        if not has_finished_version(rows.sparkSession, f"{folder}/models/{name}")
    ]
    searches = {
        name: grid for name, grid in MODEL_GRIDS.items() if name in missing_models
    }
    if searches:
        with prepare_training_set(rows) as training:
            for name, grid in searches.items():
                training.fit(
                    grid[run_tracked_search(training, grid, name, folder).best]
                ).save(f"{folder}/models/{name}")
    if REDUCED_MODEL in missing_models:
        fit_on_training_split(rows, STANDARD_TREE, without=PROVIDER_FEATURES).save(
            f"{folder}/models/{REDUCED_MODEL}"
        )


def _evaluate_models(rows: DataFrame, folder: str) -> DataFrame:
    spark = rows.sparkSession
    holdout_df = rows.filter(~splits.is_training())

    def score_holdout(name: str) -> DataFrame:
        scored_df = FraudModel.load(spark, f"{folder}/models/{name}").score(holdout_df)
        return scored_df.drop(SCORABLE, MARGIN).withColumn(MODEL, F.lit(name))

    scored_df = checkpoint_dataframe(
        union_all(run_concurrently(spark, score_holdout, MODEL_NAMES))
    )
    write_table(misclassified(scored_df), f"{folder}/misclassified")

    clean_row_count = rows.count()
    models_df = create_small_dataframe(
        spark,
        ({MODEL: name, "clean_rows": clean_row_count} for name in MODEL_NAMES),
        f"{MODEL} string, clean_rows bigint",
    )
    metrics_df = scorecard(scored_df, [MODEL]).select(
        MODEL,
        *CONFUSION_CELLS.values(),
        "accuracy",
        "fraud_precision",
        "fraud_recall",
        "roc_auc",
        "pr_auc",
    )
    # Left join so every model has a row even if the holdout set is empty.
    scorecard_df = models_df.join(metrics_df, MODEL, "left").fillna(
        0, [*CONFUSION_CELLS.values(), "fraud_precision"]
    )
    return write_table(scorecard_df, f"{folder}/scorecard")


def analyse_csv_folders(
    spark: SparkSession, transaction_files: str, identity_files: str, output_dir: str
) -> DataFrame:
    """Profile and clean the transaction and identity CSV files, train three models and return their holdout scorecard.

    Writes the typed ``transactions`` and ``identities``, ``fraud_report``, ``completeness``, the CSV checkpoint
    ``clean``, ``tracking``, ``models``, ``misclassified`` and ``scorecard``. Rerunning with the same ``output_dir``
    resumes from the completed checkpoint and saved models.
    """
    if not has_finished_version(spark, f"{output_dir}/clean"):
        _write_reports_and_checkpoint(
            spark, transaction_files, identity_files, output_dir
        )
    clean_df = landed(read_csv_checkpoint(spark, f"{output_dir}/clean"))
    _train_missing_models(clean_df, output_dir)
    return _evaluate_models(clean_df, output_dir)


def csv_to_scorecard(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Restore the archived CSV files, train three models and return their holdout scorecard."""
    folder = resolve_output_dir(spark, "csv_to_scorecard", output_dir)
    for table in CSV_SOURCE_SCHEMAS:
        write_files_incrementally(
            read_input(spark, data_dir, table), f"{folder}/{table}"
        )
    return analyse_csv_folders(
        spark, f"{folder}/transaction_csv", f"{folder}/identity_csv", folder
    )
