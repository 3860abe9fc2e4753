"""Reference SQL for the expected output of the profiling jobs."""

from paysieve.plans.stages_sql import (
    CLEAN_CTES,
    DECIMAL_PATTERN,
    MERGED_CTES,
    UNLABELLED_CTES,
    build_profile_ctes,
)

_NUMERIC_AGGREGATES = """
    count(number) AS value_count, avg(number) AS mean,
    CASE WHEN count(number) > 1 AND isnan(max(number)) THEN max(number)
         ELSE stddev_samp(CASE WHEN NOT isnan(number) THEN number - least_number END) END AS stddev,
    min(number) AS min_value, max(number) AS max_value"""


def _with_column_min_sql(cells_table: str) -> str:
    """Build a subquery that adds each column's minimum.

    The minimum is subtracted before computing the standard deviation to avoid precision loss on large values.
    """
    return f"(SELECT *, min(number) OVER (PARTITION BY column_name) AS least_number FROM {cells_table})"


def _table_shape_sql(
    stage: str, data_table: str, columns_table: str, order_by: str
) -> str:
    return f"""
SELECT '{stage}' AS stage, (SELECT count(*) FROM {data_table}) AS row_count, count(*)::INT AS column_count,
       coalesce(string_agg(column_name, ',' ORDER BY {order_by}), '') AS column_names
FROM {columns_table}"""


STAGE_SHAPES = f"""
WITH {CLEAN_CTES}, {build_profile_ctes("payments", "train_transaction")}, {build_profile_ctes("identities", "train_identity")}
{_table_shape_sql("transaction", "payments", "payments_columns", "column_no")}
UNION ALL {_table_shape_sql("identity", "identities", "identities_columns", "column_no")}
UNION ALL {_table_shape_sql("merged", "merged", "merged_columns", "column_no")}
UNION ALL {_table_shape_sql("pruned", "merged", "kept", "place")}
UNION ALL {_table_shape_sql("clean", "clean", "kept", "place")}
"""

NUMERIC_STATISTICS = f"""
WITH {MERGED_CTES}
SELECT column_name, {_NUMERIC_AGGREGATES}
FROM merged_columns LEFT JOIN {_with_column_min_sql("merged_cells")} USING (column_name, data_type)
WHERE data_type <> 'string' GROUP BY ALL
"""

TEXT_STATISTICS = f"""
WITH {MERGED_CTES},
texts AS (
    SELECT column_name, cell, TRY_CAST(cell AS DOUBLE) AS parsed,
           CASE WHEN regexp_full_match(cell, ' *{DECIMAL_PATTERN} *') AND isfinite(parsed) THEN parsed END AS finite
    FROM merged_columns LEFT JOIN merged_cells USING (column_name, data_type) WHERE data_type = 'string')
SELECT column_name, count(cell) AS value_count, avg(finite) AS mean, stddev_samp(finite) AS stddev,
       min(cell) AS min_value, max(cell) AS max_value
FROM texts GROUP BY ALL
"""

STATISTICS_BY_CLASS = f"""
WITH {CLEAN_CTES}
SELECT column_name, isfraud, {_NUMERIC_AGGREGATES}
FROM {_with_column_min_sql("clean_cells")} SEMI JOIN numeric_features USING (column_name) GROUP BY ALL
"""

TRANSACTION_VALUE_COUNTS = "SELECT count(COLUMNS(*)) FROM train_transaction"

NON_NULL_RATIOS = f"""
WITH {MERGED_CTES}
SELECT column_name AS variable, not_null_count, filled_percent / 100 AS not_null_proportion FROM merged_profile
"""

COMPLETE_COLUMNS = f"""
WITH {MERGED_CTES}
SELECT column_name AS variable, row_count - not_null_count AS null_count FROM merged_profile WHERE filled_percent = 100
"""

NON_NULL_RATIOS_BY_SPLIT = f"""
WITH {MERGED_CTES}, {UNLABELLED_CTES}
SELECT column_name, train.not_null_count / nullif(train.row_count, 0) AS train_share,
       test.not_null_count / nullif(test.row_count, 0) AS test_share,
       CASE WHEN train.filled_percent >= 95 AND test.filled_percent >= 95 THEN 'both'
            WHEN train.filled_percent >= 95 THEN 'train_only'
            WHEN test.filled_percent >= 95 THEN 'test_only' ELSE 'neither' END AS dense_in
FROM merged_profile train JOIN unlabelled_profile test USING (column_name)
"""

LEVELS_BY_STAGE = f"""
WITH {CLEAN_CTES},
levels AS (SELECT DISTINCT column_name, cell, true AS occurs FROM merged_cells WHERE data_type = 'string')
SELECT column_name, count(occurs) AS merged_levels, any_value(clean_levels.levels) AS clean_levels
FROM merged_columns LEFT JOIN levels USING (column_name) LEFT JOIN clean_levels USING (column_name)
WHERE data_type = 'string' GROUP BY ALL
"""

HIGH_CARDINALITY_COLUMNS = (
    f"WITH {CLEAN_CTES} SELECT column_name, levels FROM clean_levels WHERE levels >= 32"
)

AUC_BY_FEATURE = f"""
WITH {CLEAN_CTES},
ranked AS (
    SELECT column_name, isfraud, number, (rank() OVER rising + count(*) OVER rising) / 2 AS mid_rank
    FROM clean_cells WINDOW rising AS (PARTITION BY column_name ORDER BY number)),
sums AS (
    SELECT column_name, count(DISTINCT number) AS distinct_values, sum(mid_rank) FILTER (isfraud = 1) AS rank_sum,
           count(*) FILTER (isfraud = 1) AS fraud, count(*) FILTER (isfraud = 0) AS honest
    FROM numeric_features LEFT JOIN ranked USING (column_name) GROUP BY ALL)
SELECT column_name, distinct_values, (rank_sum - fraud * (fraud + 1) / 2) / nullif(fraud * honest, 0) AS roc_auc
FROM sums
"""
