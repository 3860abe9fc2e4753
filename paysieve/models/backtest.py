"""Walk-forward backtesting: simulate periodic retraining and evaluate each model on out-of-time payments."""

from __future__ import annotations

from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paysieve.functions.columns import quoted
from paysieve.functions.copies import COPIES, row_weight, count_rows
from paysieve.functions.long_form import COLUMN_NO, VALUE, column_name, melt
from paysieve.layout import KEY, LABEL
from paysieve.models.candidates import Candidate
from paysieve.models.training import train
from paysieve.operators.cleaning import (
    ColumnSelection,
    select_dense_columns,
    drop_incomplete_rows,
)
from paysieve.operators.curves import scorecard
from paysieve.operators.selection import select_features
from paysieve.session import run_concurrently
from paysieve.sources.inputs import create_small_dataframe
from paysieve.sources.workspace import checkpoint_dataframe, landed

PERIOD = "period_no"
MAX_CONCURRENT_PERIODS = 4

_SCHEMA = f"""
    {PERIOD} bigint, kept_columns int, train_rows bigint, period_rows bigint, scorable_rows bigint,
    scorable_fraud bigint, roc_auc double, fraud_recall double
"""


def backtest(
    df: DataFrame,
    period: Column,
    candidate: Candidate,
    key: str = KEY,
    label: str = LABEL,
) -> DataFrame:
    """Evaluate ``candidate`` on each period after the first, using an expanding training window.

    Column selection, category levels and the model are fitted on all earlier periods. ``roc_auc`` and ``fraud_recall``
    are computed over the period's rows with no missing values in the selected columns. Both are null unless those rows
    and the training rows each contain both classes.
    """
    columns = [name for name in df.columns if name != COPIES]
    # Sort by period before writing so that each fit can skip the row groups of later periods.
    staged_df = landed(
        df.withColumns({PERIOD: period, COPIES: row_weight(df)}).sortWithinPartitions(
            PERIOD
        )
    )
    profiles = checkpoint_dataframe(_cumulative_profiles(staged_df, columns))
    sizes = dict(
        profiles.filter(F.col(COLUMN_NO) == 1).select(PERIOD, "period_rows").collect()
    )

    def evaluate(periods: tuple[int, int]) -> dict:
        previous, current = periods
        dense_cols = select_dense_columns(
            profiles.filter(F.col(PERIOD) == previous)
        ).columns
        clean_df = ColumnSelection((key, label, *dense_cols, PERIOD)).apply(
            drop_incomplete_rows(staged_df, dense_cols)
        )
        is_train = F.col(PERIOD) < current
        is_test = F.col(PERIOD) == current
        is_fraud = F.col(label) == 1
        counts = (
            count_rows(clean_df, cond)
            for cond in (is_train, is_train & is_fraud, is_test, is_test & is_fraud)
        )
        train_rows, train_fraud, scorable_rows, scorable_fraud = (
            clean_df.filter(is_train | is_test).agg(*counts).first()
        )
        result = {
            PERIOD: current,
            "kept_columns": len(dense_cols),
            "train_rows": train_rows,
            "period_rows": sizes[current],
        }
        result |= {"scorable_rows": scorable_rows, "scorable_fraud": scorable_fraud}
        if 0 < train_fraud < train_rows and 0 < scorable_fraud < scorable_rows:
            features = select_features(clean_df.schema, [PERIOD], key, label)
            scored = train(
                clean_df.filter(is_train), features, candidate, key, label
            ).score(clean_df.filter(is_test))
            result |= (
                scorecard(scored, label=label)
                .select("roc_auc", "fraud_recall")
                .first()
                .asDict()
            )
        return result

    spark = df.sparkSession
    return create_small_dataframe(
        spark,
        run_concurrently(
            spark, evaluate, pairwise(sorted(sizes)), MAX_CONCURRENT_PERIODS
        ),
        _SCHEMA,
    )


def _cumulative_profiles(df: DataFrame, columns: list[str]) -> DataFrame:
    """Compute the completeness profile of all rows up to and including each period, in a single scan."""
    flags = df.selectExpr(
        PERIOD,
        COPIES,
        *(f"{quoted(name)} IS NOT NULL AS {quoted(name)}" for name in columns),
    )
    long_df = melt(
        flags.filter(F.col(PERIOD).isNotNull()), columns, "boolean", keep=[PERIOD]
    )
    window = Window.partitionBy(COLUMN_NO).orderBy(PERIOD)
    return (
        long_df.groupBy(PERIOD, COLUMN_NO)
        .agg(
            count_rows(long_df).alias("period_rows"),
            count_rows(long_df, F.col(VALUE)).alias("filled"),
        )
        .withColumns(
            {
                "row_count": F.sum("period_rows").over(window),
                "not_null_count": F.sum("filled").over(window),
            }
        )
        .select("*", column_name(columns))
    )
