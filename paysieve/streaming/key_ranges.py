"""Range-partition integer keys so a micro-batch reads and rewrites only the partitions containing its keys.

When keys increase over time, the cost of a batch is independent of the table's history, and a very late row adds
only one more partition.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paysieve.functions.columns import quoted
from paysieve.sources.outputs import KEY_RANGE

# Range IDs wrap around at this limit, which bounds a table's partition count and the rows collected per batch.
MAX_RANGES = 2**16

# Maximum number of key intervals in a filter on a table that is not partitioned by key range.
MAX_INTERVALS = 64


@dataclass(frozen=True)
class KeyRanges:
    """Range partitioning on the ``key`` column, with ``width`` consecutive values per range."""

    key: str
    width: int = 2**18

    def mark(self, df: DataFrame) -> DataFrame:
        """Add the key range column used to partition output tables."""
        return df.withColumn(
            KEY_RANGE,
            F.expr(f"nvl(pmod({quoted(self.key)} div {self.width}, {MAX_RANGES}), 0)"),
        )

    def touched_by(
        self, batch_df: DataFrame
    ) -> dict[int, tuple[int | None, int | None]]:
        """Map each range ID in the batch to the batch's minimum and maximum key in that range."""
        bounds_df = (
            self.mark(batch_df).groupBy(KEY_RANGE).agg(F.min(self.key), F.max(self.key))
        )
        return {
            range_id: (min_key, max_key)
            for range_id, min_key, max_key in bounds_df.collect()
        }

    def near(self, range_bounds: dict[int, tuple[int | None, int | None]]) -> Column:
        """Build a Parquet pushdown predicate that covers all batch keys and excludes the widest gaps between ranges."""
        intervals = sorted(
            bounds for bounds in range_bounds.values() if bounds[0] is not None
        )
        if not intervals:
            return F.lit(False)
        gaps, upper_bound = [], intervals[0][1]
        for min_key, max_key in intervals[1:]:
            gaps.append((upper_bound, min_key))
            upper_bound = max(upper_bound, max_key)
        key_col = F.col(quoted(self.key))
        condition = key_col.between(intervals[0][0], upper_bound)
        for gap_start, gap_end in sorted(gaps, key=lambda gap: gap[0] - gap[1])[
            : MAX_INTERVALS - 1
        ]:
            condition &= (key_col <= gap_start) | (key_col >= gap_end)
        return condition
