"""Inner-join transactions to identities, deferring the join so that projections and filters are applied first."""

from __future__ import annotations

import copy
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from paysieve.functions.columns import (
    has_no_missing_values,
    numeric_columns,
    quoted,
    select_columns,
)
from paysieve.functions.copies import COPIES, expand_copies
from paysieve.layout import KEY, LABEL

# Maximum number of numeric columns to hash-aggregate individually. Wider rows and strings require a sort by key.
MAX_HASHED_COLUMNS = 32

TRANSACTION_SUMMARY = "_transaction_summary"
IDENTITY_SUMMARY = "_identity_summary"


def count_copies(df: DataFrame, key: str, repeats_are_copies: bool = True) -> DataFrame:
    """Deduplicate rows and store each row's count in ``_copies``. Counts are partially aggregated before the shuffle.

    If rows with the same key are known to be identical (``repeats_are_copies``), group by the key alone. This leaves
    the result partitioned for a join on that key.
    """
    deduped_df, unpack_exprs = _count_packed(df, key, repeats_are_copies, "_row")
    return deduped_df.selectExpr(quoted(key), *unpack_exprs, COPIES)


def _count_packed(
    df: DataFrame, key: str, repeats_are_copies: bool, struct_name: str
) -> tuple[DataFrame, list[str]]:
    """Deduplicate like ``count_copies``, but leave wide rows packed in a struct and also return SQL to unpack them."""
    value_columns = [quoted(column) for column in df.columns if column != key]
    count = F.count("*").alias(COPIES)
    can_hash_aggregate = (
        len(numeric_columns(df.drop(key).schema))
        == len(value_columns)
        <= MAX_HASHED_COLUMNS
    )
    if not value_columns or (repeats_are_copies and can_hash_aggregate):
        return (
            df.groupBy(key).agg(
                *(F.expr(f"any_value({c}) AS {c}") for c in value_columns), count
            ),
            value_columns,
        )
    packed_df = df.selectExpr(
        quoted(key), f"struct({', '.join(value_columns)}) AS {struct_name}"
    )
    if repeats_are_copies:
        return packed_df.groupBy(key).agg(
            F.any_value(struct_name).alias(struct_name), count
        ), [f"{struct_name}.*"]
    return packed_df.groupBy(key, struct_name).agg(count), [f"{struct_name}.*"]


class Payments:
    """Transactions inner-joined to their identities. Duplicate join keys fan out.

    The join is deferred until the required columns and rows are known, so each table is pruned and filtered before
    the shuffle. ``rows`` and ``counted`` return the same multiset, expanded and deduplicated respectively. Both
    include the join key and, if the transactions have one, the label.
    """

    def __init__(
        self,
        transactions: DataFrame,
        identities: DataFrame,
        key: str = KEY,
        label: str = LABEL,
        repeats_are_copies: bool = True,
    ) -> None:
        shared_columns = set(transactions.columns) & set(identities.columns)
        if shared_columns != {key}:
            raise ValueError(
                f"The two tables must share the column {key} and no other, but share {sorted(shared_columns)}."
            )
        self.transactions = transactions
        self.identities = identities
        self.key = key
        self.label = label
        self.repeats_are_copies = repeats_are_copies
        self._fields = [
            *transactions.schema,
            *(field for field in identities.schema if field.name != key),
        ]
        self._chosen = frozenset(field.name for field in self._fields)
        self._required: frozenset[str] = frozenset()

    @property
    def schema(self) -> StructType:
        """The schema of the selected columns: transaction columns, then identity columns without the join key."""
        return StructType(
            [field for field in self._fields if field.name in self._chosen]
        )

    @property
    def columns(self) -> list[str]:
        """The names of the selected columns."""
        return self.schema.names

    def with_columns(self, names: Iterable[str]) -> Payments:
        """Return a copy with the same rows and the given columns of either table selected, in table order."""
        projected = copy.copy(self)
        projected._chosen = frozenset(names)
        unknown_columns = projected._chosen - {field.name for field in self._fields}
        if unknown_columns:
            raise ValueError(
                f"Neither table has the columns {sorted(unknown_columns)}."
            )
        return projected

    def without_gaps(self) -> Payments:
        """Return a copy that drops rows with a null or NaN in any currently selected column."""
        filtered = copy.copy(self)
        filtered._required = self._required | self._chosen
        return filtered

    def counted(self) -> DataFrame:
        """Return the distinct joined rows with their counts in ``_copies``. Use this for aggregation and training."""
        return self._join_counted(*self._sides(), "inner")

    def rows(self) -> DataFrame:
        """Return one row per joined pair. Rows for a hot key are distributed across many tasks."""
        joined_df, unpack_exprs = self._join_packed(*self._sides(), "inner")
        return expand_copies(joined_df).selectExpr(*unpack_exprs)

    def summarised(
        self,
        summary_sql: Callable[[list[StructField]], str],
        keep: Iterable[str] = (),
        how: str = "inner",
    ) -> DataFrame:
        """Join like ``counted``, but reduce each table's selected columns to one value per row before the shuffle.

        ``summary_sql`` builds the SQL expression for that value from a table's fields. The result has
        ``_transaction_summary`` and ``_identity_summary`` in addition to the ``keep`` columns.
        """
        passthrough_columns = {self.key, self.label, *keep}
        join_inputs = [
            self._complete_rows(df).selectExpr(
                *(quoted(name) for name in df.columns if name in passthrough_columns),
                f"{summary_sql([field for field in df.schema if field.name in self._chosen])} AS {summary_col}",
            )
            for df, summary_col in (
                (self.transactions, TRANSACTION_SUMMARY),
                (self.identities, IDENTITY_SUMMARY),
            )
        ]
        return self._join_counted(*join_inputs, how)

    def _complete_rows(self, df: DataFrame) -> DataFrame:
        return df.filter(
            has_no_missing_values(
                field for field in df.schema if field.name in self._required
            )
        )

    def _sides(self) -> list[DataFrame]:
        output_columns = self._chosen | {self.key, self.label}
        return [
            select_columns(
                self._complete_rows(df),
                (name for name in df.columns if name in output_columns),
            )
            for df in (self.transactions, self.identities)
        ]

    def _join_counted(
        self, transactions: DataFrame, identities: DataFrame, how: str
    ) -> DataFrame:
        joined_df, unpack_exprs = self._join_packed(transactions, identities, how)
        return joined_df.selectExpr(*unpack_exprs, COPIES)

    def _join_packed(
        self, transactions: DataFrame, identities: DataFrame, how: str
    ) -> tuple[DataFrame, list[str]]:
        """Return the deduplicated join and the SQL to unpack it. Packing avoids codegen for hundreds of columns."""
        left_df, left_exprs = _count_packed(
            transactions, self.key, self.repeats_are_copies, "_transaction"
        )
        right_df, right_exprs = _count_packed(
            identities, self.key, self.repeats_are_copies, "_identity"
        )
        # Never broadcast: both tables grow with the data, and file sizes greatly underestimate their in-memory size.
        joined_df = left_df.join(
            right_df.withColumnRenamed(COPIES, "_identity_copies").hint("merge"),
            self.key,
            how,
        )
        pair_count = F.col(COPIES) * F.coalesce("_identity_copies", F.lit(1))
        return joined_df.withColumn(COPIES, pair_count), [
            quoted(self.key),
            *left_exprs,
            *right_exprs,
        ]
