"""Strict validation and parsing of numeric strings.

Spark's casts also accept padded strings, ``12d``, ``Inf`` and hexadecimal notation. In input files these indicate
corrupt data, so strings are validated against these patterns before casting.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType,
    FractionalType,
    IntegralType,
    StringType,
    StructType,
)

from paysieve.functions.columns import quoted

INTEGER_PATTERN = r"[+-]?+[0-9]++"
DECIMAL_PATTERN = r"[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+"
DECIMAL_OR_NAN_PATTERN = rf"{DECIMAL_PATTERN}|NaN"

# Candidate types for schema inference, ordered from narrowest to widest.
INFERRED_TYPES = ("int", "bigint", "double", "string")


def _matches(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A(?:{pattern})\z")


def _all_match(names: Sequence[str], pattern: str) -> Column:
    """Check that all non-null named fields match, using one regex evaluation per record instead of one per field."""
    joined_fields = F.expr(f"concat_ws({', '.join(['chr(10)', *map(quoted, names)])})")
    return _matches(joined_fields, rf"(?:(?:{pattern})(?:\n|\z))*+")


def fields_match_schema(schema: StructType) -> Column:
    """Return a predicate that is true where every non-null string field is valid for its type in ``schema``."""
    integral_cols = [
        field.name for field in schema if isinstance(field.dataType, IntegralType)
    ]
    fractional_cols = [
        field.name for field in schema if isinstance(field.dataType, FractionalType)
    ]
    cast_checks = [
        f"isnull({quoted(field.name)}) = isnull(try_cast({quoted(field.name)} AS {field.dataType.simpleString()}))"
        for field in schema
        if not isinstance(field.dataType, (DoubleType, StringType))
    ]
    in_range = F.expr(" AND ".join(["true", *cast_checks]))
    return (
        _all_match(integral_cols, INTEGER_PATTERN)
        & _all_match(fractional_cols, DECIMAL_OR_NAN_PATTERN)
        & in_range
    )


def infer_type_index(text: Column) -> Column:
    """Return the index of the narrowest type in ``INFERRED_TYPES`` that fits the string, or null for null input."""
    fits_int = text.try_cast("bigint").between(-(2**31), 2**31 - 1)
    integer_type_index = (
        F.when(fits_int, INFERRED_TYPES.index("int"))
        .when(~fits_int, INFERRED_TYPES.index("bigint"))
        .otherwise(INFERRED_TYPES.index("double"))
    )
    return (
        F.when(_matches(text, INTEGER_PATTERN), integer_type_index)
        .when(_matches(text, DECIMAL_OR_NAN_PATTERN), INFERRED_TYPES.index("double"))
        .when(text.isNotNull(), INFERRED_TYPES.index("string"))
    )


def parse_finite_number(text: Column) -> Column:
    """Parse a decimal string as a double, ignoring surrounding spaces. Return null if it is invalid or not finite."""
    number = F.when(
        _matches(text, rf" *+{DECIMAL_PATTERN} *+"), text.try_cast("double")
    )
    return F.when(F.abs(number) < float("inf"), number)
