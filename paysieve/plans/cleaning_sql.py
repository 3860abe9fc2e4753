"""DuckDB reference queries for the expected output of the join and cleaning jobs."""

from paysieve.plans.stages_sql import CLEAN_CTES, CORE_COLUMNS_SQL, MERGED_CTES

MERGED_ROWS = (
    "SELECT * FROM train_transaction JOIN train_identity USING (transactionid)"
)

PAYMENTS_WITHOUT_PROVIDER_FEATURES = """
SELECT COLUMNS(lambda name: NOT regexp_full_match(name, 'v[0-9]+'))
FROM (SELECT * RENAME (isfraud AS label) FROM train_transaction)
"""

PRUNING_OUTCOMES = f"""
WITH {CLEAN_CTES}
SELECT column_name, column_no::INT AS column_no, place IS NOT NULL AS kept, place::INT AS new_column_no
FROM merged_columns LEFT JOIN kept USING (column_name)
"""

CLEAN_ROWS = f"WITH {CLEAN_CTES} SELECT {CORE_COLUMNS_SQL} FROM clean"

CLEAN_ROWS_PREVIEW = f"""
WITH {CLEAN_CTES}
SELECT (row_number() OVER (ORDER BY transactionid))::INT AS row_no, {CORE_COLUMNS_SQL} FROM clean QUALIFY row_no <= 25
"""

LOW_CARDINALITY_COLUMNS = f"""
WITH {CLEAN_CTES}
SELECT column_name, (row_number() OVER (ORDER BY place))::INT AS column_no, levels
FROM kept LEFT JOIN clean_levels USING (column_name) WHERE coalesce(levels, 0) <= 32
"""

COLUMN_ROLES = f"""
WITH {CLEAN_CTES},
roles AS (
    SELECT *, column_name NOT IN ('transactionid', 'isfraud') AS in_full,
           in_full AND NOT regexp_full_match(column_name, 'v[0-9]+') AS in_reduced
    FROM kept)
SELECT column_name,
       CASE WHEN column_name = 'transactionid' THEN 'key' WHEN column_name = 'isfraud' THEN 'label'
            WHEN data_type = 'string' THEN 'categorical' ELSE 'numeric' END AS column_role,
       (CASE WHEN in_full THEN count(*) FILTER (in_full) OVER terms END)::INT AS term_no,
       (CASE WHEN in_reduced THEN count(*) FILTER (in_reduced) OVER terms END)::INT AS reduced_term_no
FROM roles WINDOW terms AS (ORDER BY data_type = 'string', place)
"""

CLEAN_CONTROL_TOTALS = f"""
WITH {CLEAN_CTES}
SELECT column_name, place::INT AS column_no, kept.data_type, count(cell) AS value_count,
       if(kept.data_type = 'double', count(DISTINCT number), count(DISTINCT cell)) AS distinct_values,
       coalesce(sum(coalesce(number, length(cell))), 0) AS total
FROM kept LEFT JOIN clean_cells USING (column_name) GROUP BY column_name, place, kept.data_type
"""

RETENTION_BY_THRESHOLD = f"""
WITH {MERGED_CTES},
thresholds AS (SELECT unnest([50, 60, 70, 80, 90, 95, 99, 100]) AS min_percent),
kept AS (SELECT min_percent, column_name FROM thresholds JOIN merged_profile ON filled_percent >= min_percent),
lost AS (
    SELECT DISTINCT min_percent, row_id, isfraud
    FROM kept JOIN merged_cells USING (column_name) JOIN merged USING (row_id) WHERE is_gap)
SELECT min_percent, (SELECT count(*)::INT FROM kept WHERE kept.min_percent = thresholds.min_percent) AS columns_kept,
       (SELECT count(*) FROM merged) - count(row_id) AS rows_kept,
       (SELECT count(*) FROM merged WHERE merged.isfraud = 1) - count(*) FILTER (isfraud = 1) AS fraud_kept
FROM thresholds LEFT JOIN lost USING (min_percent) GROUP BY thresholds.min_percent
"""

DROPPED_ROWS_BY_COLUMN = f"""
WITH {CLEAN_CTES},
marked AS (SELECT gaps.*, isfraud, count(*) OVER (PARTITION BY row_id) = 1 AS sole FROM gaps JOIN merged USING (row_id))
SELECT column_name, count(row_id) AS gap_rows, count(*) FILTER (sole) AS sole_gap_rows,
       count(*) FILTER (sole AND isfraud = 1) AS sole_gap_fraud
FROM kept LEFT JOIN marked USING (column_name) GROUP BY ALL
"""
