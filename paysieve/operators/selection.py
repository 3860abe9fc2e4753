"""Select columns by name, type or role, and preview rows."""

from __future__ import annotations

from collections.abc import Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from paysieve.functions.columns import (
    numeric_columns,
    quoted,
    select_columns,
    string_columns,
)
from paysieve.functions.copies import COPIES, row_weight
from paysieve.layout import KEY, LABEL


@dataclass(frozen=True)
class Features:
    """The feature columns used to train a model."""

    numeric: tuple[str, ...]
    categorical: tuple[str, ...]

    @property
    def terms(self) -> tuple[str, ...]:
        """All feature names, in feature vector order."""
        return self.numeric + self.categorical


def select_features(
    fields: Iterable[StructField],
    without: Collection[str] = (),
    key: str = KEY,
    label: str = LABEL,
) -> Features:
    """Select the numeric and string columns in table order, excluding the key, label, ``_copies`` and ``without``."""
    excluded = {key, label, COPIES, *without}
    feature_fields = [field for field in fields if field.name not in excluded]
    return Features(
        tuple(numeric_columns(feature_fields)), tuple(string_columns(feature_fields))
    )


def select_categorical(df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Select the ``keep`` columns followed by all string columns."""
    return select_columns(df, [*keep, *string_columns(df.schema)])


def project_columns(
    df: DataFrame,
    keep: Sequence[str] | None = None,
    drop: Collection[str] = (),
    rename: Mapping[str, str] | None = None,
) -> DataFrame:
    """Select ``keep`` (all columns by default), exclude ``drop`` and apply ``rename`` in a single projection."""
    dropped, new_names = set(drop), rename or {}
    names = [
        name for name in (df.columns if keep is None else keep) if name not in dropped
    ]
    return df.selectExpr(
        *(f"{quoted(name)} AS {quoted(new_names.get(name, name))}" for name in names)
    )


def preview(df: DataFrame, order_by: str = KEY, limit: int = 25) -> DataFrame:
    """Return the first ``limit`` rows by ``order_by``, numbered in ``row_no``. Duplicates count as separate rows."""
    head_df = df.orderBy(order_by).limit(limit)
    duplicate_index = F.explode(
        F.sequence(F.lit(1), F.least(row_weight(df), F.lit(limit)))
    )
    row_no = F.row_number().over(Window.orderBy(order_by)).alias("row_no")
    numbered_df = head_df.withColumn("_repeat", duplicate_index).select(row_no, "*")
    return numbered_df.filter(F.col("row_no") <= limit).drop(COPIES, "_repeat")
