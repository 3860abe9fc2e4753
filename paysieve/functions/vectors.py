"""Column expressions for reading ML vectors without converting sparse vectors to dense."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def vector_size(vector: Column) -> Column:
    """Return the length of the vector."""
    unwrapped = F.unwrap_udt(vector)
    return F.coalesce(unwrapped["size"], F.size(unwrapped["values"]))


def nonzero_indices(vector: Column) -> Column:
    """Return the 0-based indices of the non-zero entries in ascending order."""
    unwrapped = F.unwrap_udt(vector)
    indices = F.coalesce(
        unwrapped["indices"], F.transform(unwrapped["values"], lambda _, index: index)
    )
    return F.array_compact(
        F.zip_with(
            indices, unwrapped["values"], lambda index, value: F.when(value != 0, index)
        )
    )


def nonzero_values(vector: Column) -> Column:
    """Return the non-zero values in index order."""
    return F.array_remove(F.unwrap_udt(vector)["values"], 0.0)


def one_hot_index(one_hot: Column) -> Column:
    """Return the active index of a sparse one-hot vector, or null if it is all zeros."""
    return F.get(F.unwrap_udt(one_hot)["indices"], 0)
