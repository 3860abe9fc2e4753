"""Track grid searches in a table with one row per run and candidate."""

from __future__ import annotations

import secrets
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysieve.operators.skew import salted_join
from paysieve.operators.splits import FOLD, FOLDS
from paysieve.sources.outputs import upsert_table

RUN = "run_id"
CANDIDATE = "candidate_no"
PARAMETERS = (
    "model_family",
    "reg_param",
    "elastic_net",
    "max_iter",
    "max_depth",
    "max_bins",
)

# Mean metrics are compared at this many decimals, so that floating-point summation order never breaks a tie.
TIE_DIGITS = 9


def summarise_fits(log_df: DataFrame) -> DataFrame:
    """Aggregate a fit log to one row per run and candidate, with its parameters and metric statistics across folds.

    Only the latest entry (highest ``entry_id``) for each fold is used, even if that fit failed and has no metric.
    """
    entry = F.struct("entry_id", "metric", F.struct(*PARAMETERS).alias("parameters"))
    latest_df = log_df.groupBy(RUN, CANDIDATE, FOLD).agg(
        F.max_by(entry, "entry_id").alias("entry")
    )
    summary_df = latest_df.groupBy(RUN, CANDIDATE).agg(
        F.max_by("entry.parameters", "entry.entry_id").alias("parameters"),
        F.count("entry.metric").cast("int").alias("folds"),
        F.avg("entry.metric").alias("mean_metric"),
        F.stddev_pop("entry.metric").alias("stddev_metric"),
    )
    return summary_df.select(
        RUN, CANDIDATE, "parameters.*", "folds", "mean_metric", "stddev_metric"
    )


def to_tracking_rows(summary_df: DataFrame) -> DataFrame:
    """Convert a summary to the tracking table schema: cast the run ID to string and add ``is_best`` and ``is_worst``.

    The flags mark the highest and lowest mean metric among a run's candidates that completed the most folds (at least
    one). Ties are broken by the lowest candidate number.
    """
    mean = F.round("mean_metric", TIE_DIGITS)
    sort_keys = {"best": -mean, "worst": mean}
    extremes_df = (
        summary_df.filter(F.col("folds") > 0)
        .groupBy(RUN)
        .agg(
            *(
                F.min(F.struct(-F.col("folds"), sort_key, CANDIDATE)).alias(name)
                for name, sort_key in sort_keys.items()
            )
        )
    )
    flags = {
        f"is_{name}": F.col(name)[CANDIDATE].eqNullSafe(F.col(CANDIDATE))
        for name in sort_keys
    }
    flagged_df = (
        salted_join(summary_df, extremes_df, RUN, [CANDIDATE], "left")
        .withColumns(flags)
        .drop(*sort_keys)
    )
    return flagged_df.withColumn(RUN, F.col(RUN).cast("string"))


def generate_run_name(job_name: str) -> str:
    """Generate a unique run name that sorts chronologically among the job's runs."""
    return f"{job_name}-{datetime.now(UTC):%Y%m%dT%H%M%S}-{secrets.token_hex(3)}"


def record_runs(summary_df: DataFrame, table_path: str) -> None:
    """Upsert runs into the tracking table. Recording a run again replaces all of its existing rows.

    Rows whose columns or types do not match the table schema are rejected.
    """
    upsert_table(summary_df, table_path, [RUN])


def best_and_worst(summary_df: DataFrame, num_folds: int = FOLDS) -> DataFrame:
    """Return each run's best and worst candidates that completed all folds. Ties go to the lowest candidate number."""
    mean = F.round("mean_metric", TIE_DIGITS)
    extremes_df = (
        summary_df.filter(F.col("folds") == num_folds)
        .groupBy(RUN)
        .agg(
            F.count("*").cast("int").alias("finished_candidates"),
            F.min(F.struct((-mean).alias("rank"), CANDIDATE, "mean_metric")).alias(
                "best"
            ),
            F.min(F.struct(mean.alias("rank"), CANDIDATE, "mean_metric")).alias(
                "worst"
            ),
        )
    )
    return extremes_df.select(
        RUN,
        "finished_candidates",
        F.col("best")[CANDIDATE].alias("best_candidate"),
        F.col("best.mean_metric").alias("best_metric"),
        F.col("worst")[CANDIDATE].alias("worst_candidate"),
        F.col("worst.mean_metric").alias("worst_metric"),
    )
