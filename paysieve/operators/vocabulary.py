"""Index the levels of categorical columns by descending frequency, and encode values with those indexes.

Unlike Spark's ``StringIndexer``, this stores the vocabulary as a table, so it supports columns of any cardinality.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType

from paysieve.functions.columns import literal_array, quoted
from paysieve.functions.long_form import COLUMN_NAME, COLUMN_NO, column_name
from paysieve.operators.levels import LEVEL, level_frequencies
from paysieve.operators.running import with_position
from paysieve.sources import filesystem
from paysieve.sources.workspace import checkpoint_dataframe

LEVEL_INDEX = "level_index"

# A column's most frequent levels are inlined in the query plan as literals, up to this count and size per level.
COMMON_LEVELS = 256
COMMON_LEVEL_BYTES = 4096

# The remaining levels are looked up with a broadcast join if the vocabulary is no larger than this.
MAX_BROADCAST_BYTES = 32 * 2**20
_BYTES_PER_ENTRY = 48

# For a larger vocabulary, the lookup results for this many hot keys are broadcast, keyed by a digest of the value.
HOT_VALUES = 4096

_TABLE_SCHEMA = (
    f"{COLUMN_NAME} string, {LEVEL} string, {LEVEL_INDEX} int, row_count bigint"
)


def index_column(name: str) -> str:
    """Return the name of the index column for a categorical column."""
    return f"{name}_index"


@dataclass(frozen=True)
class Vocabulary:
    """A mapping from level to index for a set of categorical columns.

    ``table`` has ``column_name``, ``level_value``, ``level_index`` and ``row_count``. ``sizes`` holds each column's
    cardinality, and ``common`` lists its most frequent levels in index order, with None for any that is too long.
    """

    table: DataFrame
    sizes: dict[str, int]
    common: dict[str, list[str | None]]

    @classmethod
    def fit(
        cls, df: DataFrame, columns: Sequence[str], common_levels: int = COMMON_LEVELS
    ) -> Vocabulary:
        """Index each column's k non-null levels from 0 to k-1 by descending frequency, breaking ties by code point."""
        frequencies_df = level_frequencies(df, columns).filter(F.col(LEVEL).isNotNull())
        ranked_df = with_position(
            frequencies_df, [COLUMN_NO], [-F.col("row_count"), F.col(LEVEL)]
        )
        index = (F.col("position") - 1).cast("int").alias(LEVEL_INDEX)
        levels_df = checkpoint_dataframe(
            ranked_df.select(
                column_name(columns), LEVEL, index, "row_count", "group_size"
            )
        )

        short_level = F.when(F.octet_length(LEVEL) <= COMMON_LEVEL_BYTES, F.col(LEVEL))
        top_df = levels_df.filter(F.col(LEVEL_INDEX) < common_levels)
        sizes = dict.fromkeys(columns, 0)
        common: dict[str, list[str | None]] = {name: [] for name in columns}
        for name, _, size, level in sorted(
            top_df.select(COLUMN_NAME, LEVEL_INDEX, "group_size", short_level).collect()
        ):
            sizes[name] = size
            common[name].append(level)
        return cls(levels_df.drop("group_size"), sizes, common)

    def with_indexes(self, df: DataFrame) -> DataFrame:
        """Add ``<column>_index`` for every column. Null and unseen values map to k, one past the last index."""
        indexed_df = df.withColumns(
            {index_column(name): self._common_index(name) for name in self.sizes}
        )
        for name, size in self.sizes.items():
            if size > len(self.common[name]) or None in self.common[name]:
                indexed_df = self._look_up_rare(indexed_df, name, df)
        return indexed_df

    def _common_index(self, name: str) -> Column:
        position = F.array_position(
            literal_array(self.common[name], "string"), F.col(quoted(name))
        )
        # array_position is 1-based and returns 0 when the value is not found, which pmod maps to k.
        return F.pmod(
            F.coalesce(position, F.lit(0)) - 1, F.lit(self.sizes[name] + 1)
        ).cast("int")

    @cached_property
    def _table_bytes(self) -> int:
        return (
            self.table.agg(F.sum(F.octet_length(LEVEL) + _BYTES_PER_ENTRY)).first()[0]
            or 0
        )

    def _look_up_rare(
        self, indexed_df: DataFrame, name: str, source_df: DataFrame
    ) -> DataFrame:
        """Look up values not in ``common``, using a broadcast join for a small table and a shuffle join otherwise."""
        index = F.col(quoted(index_column(name)))
        value = F.col(quoted(name))
        levels_df = self.table.filter(F.col(COLUMN_NAME) == name).select(
            F.concat(F.lit("="), LEVEL).alias("_lookup"),
            F.col(LEVEL_INDEX).alias("_found"),
        )
        join_key = F.when(index == self.sizes[name], F.concat(F.lit("="), value)).alias(
            "_lookup"
        )
        indexed_df = indexed_df.select("*", join_key)
        if self._table_bytes <= MAX_BROADCAST_BYTES:
            joined_df = indexed_df.join(F.broadcast(levels_df), "_lookup", "left")
        else:
            keys_df = source_df.withColumn(
                index_column(name), self._common_index(name)
            ).select(join_key)
            joined_df = _skew_aware_join(indexed_df, levels_df, keys_df)
        return joined_df.withColumn(
            index_column(name), F.coalesce("_found", index)
        ).drop("_lookup", "_found")

    def write(self, path: str) -> None:
        """Write the vocabulary to a new directory."""
        self.table.write.parquet(f"{path}/levels")
        metadata = {"sizes": self.sizes, "common": self.common}
        filesystem.write_json(self.table.sparkSession, f"{path}/common.json", metadata)

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> Vocabulary:
        """Load a vocabulary saved by ``write``."""
        levels_df = spark.read.schema(_TABLE_SCHEMA).parquet(f"{path}/levels")
        return cls(levels_df, **filesystem.read_json(spark, f"{path}/common.json"))


def _skew_aware_join(
    df: DataFrame, levels_df: DataFrame, keys_df: DataFrame
) -> DataFrame:
    """Left-join ``df`` to ``levels_df`` on ``_lookup``. ``keys_df`` holds just the join key column of ``df``.

    Hot keys, whether known or unseen, are resolved by a broadcast join before the shuffle. Rows that no longer need a
    lookup get a non-matching key that varies by row, so neither hot keys nor nulls skew a partition.
    """
    digest = F.sha2("_lookup", 256).alias("_digest")
    hot_keys_df = (
        keys_df.dropna()
        .groupBy("_lookup")
        .count()
        .orderBy(F.desc("count"), "_lookup")
        .limit(HOT_VALUES)
    )
    hot_lookup_df = hot_keys_df.join(levels_df, "_lookup", "left").select(
        digest, F.struct("_found").alias("_early")
    )
    hashable_columns = (
        field.name for field in df.schema if isinstance(field.dataType, AtomicType)
    )
    dummy_key = F.expr(
        f"string(xxhash64(spark_partition_id(), {', '.join(map(quoted, hashable_columns))}))"
    )
    return (
        df.select("*", digest)
        .join(F.broadcast(hot_lookup_df), "_digest", "left")
        .withColumn(
            "_lookup",
            F.coalesce(F.when(F.col("_early").isNull(), F.col("_lookup")), dummy_key),
        )
        .join(levels_df, "_lookup", "left")
        .withColumn("_found", F.coalesce("_early._found", "_found"))
        .drop("_digest", "_early")
    )
