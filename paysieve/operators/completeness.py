"""Profile column completeness. NaN and empty strings count as non-null."""

from __future__ import annotations

from itertools import batched

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from paysieve.functions.columns import literal_array, quoted
from paysieve.functions.copies import COPIES, row_weight, copies_column
from paysieve.functions.long_form import (
    COLUMN_NAME,
    COLUMN_NO,
    VALUE,
    column_name,
    melt,
    join_column_names,
)
from paysieve.functions.rates import rounded_ratio
from paysieve.operators.merge import IDENTITY_SUMMARY, TRANSACTION_SUMMARY, Payments

# A column is dense if its non-null ratio, rounded to RATIO_DIGITS, is at least MIN_NON_NULL_RATIO, so 94.5% qualifies.
MIN_NON_NULL_RATIO = 0.95
RATIO_DIGITS = 2

ROW_COUNT = "_row_count"

# Columns per null bitmask. A mask has at most 65,536 distinct values, which bounds each task's shuffle output.
_WORD_BITS = 16


def non_null_counts(df: DataFrame) -> DataFrame:
    """Return one row with each column's non-null count under its own name, plus ``_row_count``. Supports streaming."""

    def count_sql(expr: str) -> str:
        return (
            f"nvl(sum(nvl2({expr}, {COPIES}, 0)), 0)"
            if copies_column(df)
            else f"count({expr})"
        )

    count_exprs = [
        f"{count_sql(quoted(name))} AS {quoted(name)}"
        for name in df.columns
        if name != COPIES
    ]
    return df.selectExpr(*count_exprs, f"{count_sql('1')} AS {ROW_COUNT}")


def profile_completeness(table: DataFrame | Payments) -> DataFrame:
    """Return ``column_no``, ``column_name``, ``row_count`` and ``not_null_count`` for each column of a table."""
    if isinstance(table, Payments):
        return _profile_merged_completeness(table)
    columns = [name for name in table.columns if name != COPIES]
    if columns and not table.isStreaming:
        # Counting null bitmasks is several times cheaper than hundreds of sums per row. It is batch-only because
        # a streaming query allows just one aggregation.
        null_masks = F.expr(
            _null_flags_sql([field for field in table.schema if field.name != COPIES])
        )
        return _profile_null_flags(
            table,
            null_masks,
            [*batched(range(1, len(columns) + 1), _WORD_BITS)],
            columns,
        )
    return melt(non_null_counts(table), columns, "bigint", keep=[ROW_COUNT]).select(
        COLUMN_NO,
        column_name(columns),
        F.col(ROW_COUNT).alias("row_count"),
        F.col(VALUE).alias("not_null_count"),
    )


def _null_flags_sql(fields: list[StructField]) -> str:
    mask_exprs = (
        " | ".join(
            f"if({quoted(field.name)} IS NULL, {1 << bit}, 0)"
            for bit, field in enumerate(batch)
        )
        for batch in batched(fields, _WORD_BITS)
    )
    return f"CAST(array({', '.join(mask_exprs)}) AS array<int>)"


def _profile_merged_completeness(payments: Payments) -> DataFrame:
    """Profile the merged tables by joining null bitmasks instead of full column values."""
    positions = {
        name: position for position, name in enumerate(payments.columns, start=1)
    }
    transaction_positions = [
        positions[name] for name in payments.transactions.columns if name in positions
    ]
    # Both tables have a null flag for the join key; count it only on the transaction side.
    identity_positions = [
        None if name == payments.key else positions[name]
        for name in payments.identities.columns
        if name in positions
    ]
    positions_by_mask = [
        *batched(transaction_positions, _WORD_BITS),
        *batched(identity_positions, _WORD_BITS),
    ]
    null_masks = F.concat(TRANSACTION_SUMMARY, IDENTITY_SUMMARY)
    return _profile_null_flags(
        payments.summarised(_null_flags_sql),
        null_masks,
        positions_by_mask,
        payments.columns,
    )


def _profile_null_flags(
    df: DataFrame,
    null_masks: Column,
    positions_by_mask: list[tuple],
    columns: list[str],
) -> DataFrame:
    """Count the rows per distinct null bitmask, then unpack the bits into per-column counts."""
    mask_counts_df = (
        df.select(
            row_weight(df).alias(COPIES),
            F.posexplode(null_masks).alias("word_no", "word"),
        )
        .groupBy("word_no", "word")
        .agg(F.sum(COPIES).alias(COPIES))
    )
    bit_positions = F.posexplode(
        F.get(literal_array(positions_by_mask, "array<int>"), "word_no")
    ).alias("bit", COLUMN_NO)
    counts_df = (
        mask_counts_df.select(COPIES, "word", bit_positions)
        .groupBy(COLUMN_NO)
        .agg(
            F.sum(COPIES).alias("row_count"),
            F.sum(F.col(COPIES) * (1 - F.getbit("word", "bit"))).alias(
                "not_null_count"
            ),
        )
    )
    return join_column_names(counts_df, columns).fillna(0)


def non_null_ratio(digits: int | None = RATIO_DIGITS) -> Column:
    """Return an expression for a profiled column's non-null ratio, which is null if the table is empty."""
    return rounded_ratio(F.col("not_null_count"), F.col("row_count"), digits)


def with_non_null_ratio(
    profile: DataFrame, digits: int | None = RATIO_DIGITS
) -> DataFrame:
    """Add ``non_null_ratio`` to a profile as ``not_null_proportion``."""
    return profile.withColumn("not_null_proportion", non_null_ratio(digits))


def is_dense(
    min_ratio: float = MIN_NON_NULL_RATIO, digits: int | None = RATIO_DIGITS
) -> Column:
    """Test whether a profiled column's rounded non-null ratio is at least ``min_ratio``. False for an empty table."""
    return F.coalesce(non_null_ratio(digits) >= min_ratio, F.lit(False))


def complete_columns(
    profile: DataFrame, digits: int | None = RATIO_DIGITS
) -> DataFrame:
    """Return the columns whose non-null ratio rounds to 1, each with its exact ``null_count``."""
    null_count = F.col("row_count") - F.col("not_null_count")
    return profile.filter(is_dense(1.0, digits)).select(
        COLUMN_NAME, null_count.alias("null_count")
    )


def compare_profiles(train_profile: DataFrame, test_profile: DataFrame) -> DataFrame:
    """For each column in both profiles, return its unrounded non-null ratios and the datasets in which it is dense."""
    train_df, test_df = (
        profile.select(
            COLUMN_NAME,
            non_null_ratio(None).alias(f"{split}_share"),
            is_dense().alias(f"{split}_dense"),
        )
        for split, profile in (("train", train_profile), ("test", test_profile))
    )
    dense_in = (
        F.when(F.col("train_dense") & F.col("test_dense"), "both")
        .when(F.col("train_dense"), "train_only")
        .when(F.col("test_dense"), "test_only")
        .otherwise("neither")
    )
    return train_df.join(test_df, COLUMN_NAME).select(
        COLUMN_NAME, "train_share", "test_share", dense_in.alias("dense_in")
    )
