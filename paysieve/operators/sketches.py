"""Approximate statistics for all columns of a wide table in a single scan. Only fixed-size sketches are shuffled."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysieve.functions.columns import literal_array, quoted
from paysieve.functions.copies import COPIES, row_weight, copies_column
from paysieve.functions.long_form import COLUMN_NO, column_name, join_column_names
from paysieve.sources.inputs import create_small_dataframe

# 2^14 registers give a standard error of 0.8% in 8 KB.
DISTINCT_SKETCH_BITS = 14

# KLL sketches of this size keep the rank error within 0.07% of the row count.
QUANTILE_SKETCH_SIZE = 4096

# Sketches are merged in two stages, so that no single task has to merge the output of every other task.
TASKS_PER_MERGE = 256


def _build_partial_sketches(
    df: DataFrame,
    columns: Sequence[str],
    build_agg_sql: Callable[[str], str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Build a partial ``sketch`` per ``column_no``, task group and ``by`` value. ``by`` should have low cardinality.

    Sketches are built in wide format because unpivoting and grouping by column would make Spark sort every value.
    """
    sketches = F.expr(
        f"array({', '.join(build_agg_sql(quoted(name)) for name in columns)})"
    )
    task_group = F.floor(F.spark_partition_id() / TASKS_PER_MERGE)
    return (
        df.withColumn("_task_group", task_group)
        .groupBy("_task_group", *by)
        .agg(sketches.alias("sketches"))
        .select(*by, F.posexplode_outer("sketches").alias("position", "sketch"))
        .select(*by, (F.col("position") + 1).alias(COLUMN_NO), "sketch")
    )


def approx_distinct_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the exact ``value_count`` and the HyperLogLog estimate ``approx_distinct`` for columns of any type."""

    def build_agg_sql(column: str) -> str:
        count_sql = (
            f"sum(nvl2({column}, {COPIES}, 0))"
            if copies_column(df)
            else f"count({column})"
        )
        sketch_sql = f"hll_sketch_agg(if({column} IS NULL, NULL, xxhash64({column})), {DISTINCT_SKETCH_BITS})"
        return f"struct({count_sql} AS value_count, {sketch_sql} AS registers)"

    estimates_df = (
        _build_partial_sketches(df, columns, build_agg_sql)
        .groupBy(COLUMN_NO)
        .agg(
            F.sum("sketch.value_count").alias("value_count"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch.registers")).alias(
                "approx_distinct"
            ),
        )
    )
    return join_column_names(estimates_df, columns).fillna(0).drop(COLUMN_NO)


def compute_quantile_cuts(
    df: DataFrame, columns: Sequence[str], bins: int
) -> DataFrame:
    """Return equal-frequency bin boundaries per numeric column, as ``cut_no`` (1 to ``bins - 1``) and ``cut_value``.

    The columns must have no missing values. KLL sketches do not support weights, so one is built for each bit of the
    row weight. They are merged starting from the most significant bit, doubling the accumulator at each step.
    """

    def build_agg_sql(column: str) -> str:
        return f"kll_sketch_agg_double(double({column}), {QUANTILE_SKETCH_SIZE})"

    def double_and_merge(acc: Column, bit: Column) -> Column:
        doubled = F.kll_sketch_merge_double(acc, acc)
        bit_sketch = F.col("sketches")[bit]
        return F.coalesce(
            F.kll_sketch_merge_double(doubled, bit_sketch), doubled, bit_sketch
        )

    if not columns:
        return create_small_dataframe(
            df.sparkSession, [], "column_name string, cut_no int, cut_value double"
        )
    bit_positions = F.sequence(F.lit(0), F.length(F.bin(row_weight(df))) - 1)
    bits_df = df.withColumn(
        "_bit",
        F.explode(
            F.filter(bit_positions, lambda bit: F.getbit(row_weight(df), bit) == 1)
        ),
    )
    weighted_sketch = F.aggregate(
        F.sequence("top_bit", F.lit(0)), F.lit(None).cast("binary"), double_and_merge
    )
    ranks = literal_array((cut_no / bins for cut_no in range(1, bins)), "double")
    return (
        _build_partial_sketches(bits_df, columns, build_agg_sql, by=["_bit"])
        .groupBy(COLUMN_NO, "_bit")
        .agg(F.kll_merge_agg_double("sketch", QUANTILE_SKETCH_SIZE).alias("sketch"))
        .groupBy(COLUMN_NO)
        .agg(
            F.map_from_entries(F.collect_list(F.struct("_bit", "sketch"))).alias(
                "sketches"
            )
        )
        .withColumn("top_bit", F.array_max(F.map_keys("sketches")))
        .select(
            COLUMN_NO,
            F.posexplode(
                F.kll_sketch_get_quantile_double(weighted_sketch, ranks)
            ).alias("place", "cut_value"),
        )
        .select(column_name(columns), (F.col("place") + 1).alias("cut_no"), "cut_value")
    )
