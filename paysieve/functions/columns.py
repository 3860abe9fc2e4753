"""Helpers for wide DataFrames with hundreds of columns.

Per-column expressions are built as SQL strings: the whole list is passed to Spark in one call, whereas every
``Column`` object costs several JVM round trips.
"""

from __future__ import annotations

import json
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType,
    FloatType,
    NumericType,
    StringType,
    StructField,
)


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier so dots, spaces and backticks are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def select_columns(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Select the named columns in order, ignoring duplicate names."""
    return df.selectExpr(*map(quoted, dict.fromkeys(names)))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames that have the same columns, matching them by name."""
    return reduce(DataFrame.unionByName, dfs)


def numeric_columns(fields: Iterable[StructField]) -> list[str]:
    """Return the names of the numeric fields. Numeric codes are treated as continuous values."""
    return [field.name for field in fields if isinstance(field.dataType, NumericType)]


def string_columns(fields: Iterable[StructField]) -> list[str]:
    """Return the names of the string fields, which are treated as categorical."""
    return [field.name for field in fields if isinstance(field.dataType, StringType)]


def _can_be_nan(field: StructField) -> bool:
    return isinstance(field.dataType, (DoubleType, FloatType))


def is_missing_sql(field: StructField) -> str:
    """Return a SQL predicate that is true where the field is null or NaN. Empty strings do not count as missing."""
    name = quoted(field.name)
    return (
        f"({name} IS NULL OR isnan({name}))"
        if _can_be_nan(field)
        else f"({name} IS NULL)"
    )


def has_no_missing_values(fields: Iterable[StructField]) -> Column:
    """Return a predicate that is true where none of the fields is null or NaN.

    This deliberately uses one condition per column. ``dropna`` builds a single condition over all columns, and if they
    are cast or renamed, the optimizer infers a constraint for every subset of them and runs out of memory.
    """
    conditions = (
        (
            f"nanvl({quoted(field.name)}, NULL) IS NOT NULL"
            if _can_be_nan(field)
            else f"{quoted(field.name)} IS NOT NULL"
        )
        for field in fields
    )
    return F.expr(" AND ".join(["true", *conditions]))


def literal_array(values: Iterable[object], element_type: str) -> Column:
    """Build a constant array that is passed to Spark as a single literal, regardless of its length."""
    return F.from_json(
        F.lit(json.dumps(list(values))), f"array<{element_type}>", {"mode": "FAILFAST"}
    )


def count_non_null_fields(names: Iterable[str]) -> Column:
    """Count the non-null values across the named columns for each row."""
    null_flags = ", ".join(f"{quoted(name)} IS NULL" for name in names)
    return F.expr(f"size(array_remove(array({null_flags}), true))").alias(
        "filled_fields"
    )
