"""SQL CTEs for the shared stages. Column selection depends on the data, so they operate on unpivoted values."""

from __future__ import annotations

DECIMAL_PATTERN = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
CORE_COLUMNS_SQL = "transactionid, isfraud, transactiondt, transactionamt, productcd"


def build_profile_ctes(name: str, relation: str) -> str:
    """Build the CTEs ``name`` (``relation`` with row IDs), ``<name>_columns``, ``<name>_cells`` and ``<name>_profile``."""
    return f"""
{name} AS MATERIALIZED (SELECT row_number() OVER () AS row_id, * FROM {relation}),
{name}_columns AS (
    SELECT column_name, row_number() OVER () AS column_no,
           CASE column_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int' ELSE lower(column_type) END data_type
    FROM (DESCRIBE SELECT * FROM {relation})),
{name}_cells AS (
    SELECT row_id, column_name, column_no, data_type, cell,
           CASE WHEN data_type <> 'string' THEN TRY_CAST(cell AS DOUBLE) END AS number,
           cell IS NULL OR (data_type = 'double' AND cell LIKE '%nan') AS is_gap
    FROM (SELECT row_id, CAST(COLUMNS(* EXCLUDE (row_id)) AS VARCHAR) FROM {name})
         UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (row_id))))
    JOIN {name}_columns USING (column_name)),
{name}_profile AS (
    SELECT c.column_name, c.column_no, c.data_type, count(row_id) AS row_count, count(cell) AS not_null_count,
           (200 * count(cell) + count(row_id)) // nullif(2 * count(row_id), 0) AS filled_percent
    FROM {name}_columns c LEFT JOIN {name}_cells USING (column_name)
    GROUP BY ALL)"""


MERGED_CTES = build_profile_ctes(
    "merged", "train_transaction JOIN train_identity USING (transactionid)"
)
UNLABELLED_CTES = build_profile_ctes(
    "unlabelled", "test_transaction JOIN test_identity USING (transactionid)"
)

CLEAN_CTES = f"""{MERGED_CTES},
kept AS (
    SELECT column_name, data_type, row_number() OVER (ORDER BY merged_profile.column_no) AS place
    FROM merged_profile WHERE filled_percent >= 95),
numeric_features AS (
    SELECT * FROM kept WHERE data_type <> 'string' AND column_name NOT IN ('transactionid', 'isfraud')),
gaps AS (SELECT row_id, column_name FROM merged_cells SEMI JOIN kept USING (column_name) WHERE is_gap),
clean AS (SELECT * FROM merged ANTI JOIN gaps USING (row_id)),
clean_cells AS (
    SELECT merged_cells.*, transactionid, isfraud
    FROM merged_cells JOIN clean USING (row_id) SEMI JOIN kept USING (column_name)),
clean_levels AS (
    SELECT column_name, count(DISTINCT cell) AS levels
    FROM kept LEFT JOIN clean_cells USING (column_name) WHERE kept.data_type = 'string' GROUP BY ALL)"""
