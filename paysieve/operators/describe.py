"""Compute summary statistics for a wide table, returning one typed row per column."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import FractionalType

from paysieve.functions.columns import literal_array, numeric_columns, string_columns
from paysieve.functions.copies import COPIES, row_weight, count_rows
from paysieve.functions.long_form import (
    COLUMN_NAME,
    COLUMN_NO,
    VALUE,
    column_name,
    melt,
    join_column_names,
)
from paysieve.functions.numbers import parse_finite_number

STATISTICS = ("value_count", "mean", "stddev", "min_value", "max_value")


def _variance_shift(value: Column) -> Column:
    """Return the value rounded to about ten significant bits if its magnitude is large, and 0 otherwise."""
    unit = F.pow(2.0, F.rint(F.log2(F.abs(value))) - 10)
    return F.when(
        F.abs(value).between(2.0**20, 2.0**1000), F.rint(value / unit) * unit
    ).otherwise(0.0)


def _summarise(
    long_df: DataFrame, numeric_value: Column, by: Sequence[str]
) -> DataFrame:
    """Compute count, min and max of ``value``, and mean and sample stddev of ``numeric_value``, per column and ``by``.

    Spark's variance does not support weights and loses precision on values that are large relative to their spread,
    such as IDs and timestamps. Values are therefore shifted by a nearby constant, the variance is computed per shift
    and row weight, and those few partial aggregates are then pooled.
    """
    group_keys = [COLUMN_NO, *by]
    shifted_value = F.col("number") - F.col("anchor")
    partial_stats_df = (
        long_df.select(
            *group_keys,
            VALUE,
            row_weight(long_df).alias(COPIES),
            numeric_value.alias("number"),
        )
        .withColumn("anchor", _variance_shift(F.col("number")))
        .groupBy(*group_keys, COPIES, "anchor")
        .agg(
            (F.count(VALUE) * F.col(COPIES)).alias("values"),
            (F.count("number") * F.col(COPIES)).alias("numbers"),
            F.avg(shifted_value).alias("mean_distance"),
            F.var_pop(shifted_value).alias("variance"),
            F.min(VALUE).alias("least"),
            F.max(VALUE).alias("greatest"),
        )
    )
    window = Window.partitionBy(*group_keys)
    count = F.col("numbers")
    shift = F.col("anchor")
    shifted_mean = F.col("mean_distance")
    mean = F.try_divide(
        F.sum(count * (shift + shifted_mean)).over(window), F.sum(count).over(window)
    )
    sum_squares = F.sum(
        count * (F.col("variance") + (shift - F.col("pooled_mean") + shifted_mean) ** 2)
    )
    is_constant = (F.min("least") == F.max("greatest")) & ~F.isnan(sum_squares)
    stddev = F.when(
        F.sum(count) > 1,
        F.when(is_constant, 0.0).otherwise(F.sqrt(sum_squares / (F.sum(count) - 1))),
    )
    return (
        partial_stats_df.withColumn("pooled_mean", mean)
        .groupBy(*group_keys)
        .agg(
            F.sum("values").alias("value_count"),
            F.any_value("pooled_mean").alias("mean"),
            stddev.alias("stddev"),
            F.min("least").alias("min_value"),
            F.max("greatest").alias("max_value"),
        )
    )


def _describe(
    df: DataFrame, columns: Sequence[str], value_type: str, numeric_value: Column
) -> DataFrame:
    long_df = melt(df, columns, value_type).filter(F.col(VALUE).isNotNull())
    stats_df = join_column_names(_summarise(long_df, numeric_value, by=[]), columns)
    return stats_df.fillna({"value_count": 0}).select(COLUMN_NAME, *STATISTICS)


def describe_numbers(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute ``STATISTICS`` for numeric columns. Nulls are skipped; NaN sorts last and makes mean and stddev NaN."""
    return _describe(df, columns, "double", F.col(VALUE))


def describe_text(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute ``STATISTICS`` for string columns.

    Min and max use code point order. Mean and stddev cover only the values that parse as finite numbers.
    """
    return _describe(df, columns, "string", parse_finite_number(F.col(VALUE)))


def describe_table(df: DataFrame) -> DataFrame:
    """Compute ``STATISTICS`` for all numeric and string columns, with min and max cast to string."""
    schema = df.drop(COPIES).schema
    string_bounds = {
        bound: F.col(bound).cast("string") for bound in ("min_value", "max_value")
    }
    numeric_stats_df = describe_numbers(df, numeric_columns(schema)).withColumns(
        string_bounds
    )
    return numeric_stats_df.unionByName(describe_text(df, string_columns(schema)))


def describe_by_group(df: DataFrame, columns: Sequence[str], by: str) -> DataFrame:
    """Compute ``STATISTICS`` for numeric columns, grouped by the observed values of ``by``."""
    long_df = melt(df, columns, "double", keep=[by])
    return _summarise(long_df, F.col(VALUE), [by]).select(
        column_name(columns), by, *STATISTICS
    )


def control_totals(df: DataFrame) -> DataFrame:
    """Compute control totals for reconciling a copy of a table with its source.

    Return each column's position, type, ``value_count``, exact ``distinct_values`` and ``total``, which is the sum of
    the values for a numeric column and the sum of their string lengths otherwise.
    """
    schema = df.drop(COPIES).schema
    numeric_names = set(numeric_columns(schema))
    fractional_names = [
        field.name for field in schema if isinstance(field.dataType, FractionalType)
    ]
    # Distinct large integers can collide when cast to double, so compare them as strings.
    other_names = [name for name in schema.names if name not in set(fractional_names)]

    def count_values(columns: list[str], value_type: str) -> DataFrame:
        long_df = melt(df, columns, value_type).filter(F.col(VALUE).isNotNull())
        is_numeric = F.element_at(
            literal_array((name in numeric_names for name in columns), "boolean"),
            F.col(COLUMN_NO),
        )
        position = F.element_at(
            literal_array((schema.names.index(name) + 1 for name in columns), "int"),
            F.col(COLUMN_NO),
        )
        value_or_length = F.when(is_numeric, F.col(VALUE).cast("double")).otherwise(
            F.length(VALUE)
        )
        counts_df = long_df.groupBy(COLUMN_NO, VALUE).agg(
            count_rows(long_df).alias("row_count")
        )
        return counts_df.select(
            position.alias(COLUMN_NO), value_or_length.alias("size"), "row_count"
        )

    value_counts_df = count_values(fractional_names, "double").unionByName(
        count_values(other_names, "string")
    )
    totals_df = value_counts_df.groupBy(COLUMN_NO).agg(
        F.sum("row_count").alias("value_count"),
        F.count("*").alias("distinct_values"),
        F.sum(F.col("size") * F.col("row_count")).alias("total"),
    )
    types = literal_array((field.dataType.simpleString() for field in schema), "string")
    data_type = F.element_at(types, F.col(COLUMN_NO))
    return (
        join_column_names(totals_df, schema.names)
        .fillna(0)
        .select(
            COLUMN_NAME,
            COLUMN_NO,
            data_type.alias("data_type"),
            "value_count",
            "distinct_values",
            "total",
        )
    )


def table_shape(
    stage: str, df: DataFrame, columns: Sequence[str] | None = None
) -> DataFrame:
    """Return one row with a table's row count, column count and column names.

    If ``columns`` is given, ``df`` may be a narrower projection of the table.
    """
    columns = df.drop(COPIES).columns if columns is None else columns
    return df.agg(count_rows(df).alias("row_count")).select(
        F.lit(stage).alias("stage"),
        "row_count",
        F.lit(len(columns)).alias("column_count"),
        F.lit(",".join(columns)).alias("column_names"),
    )
