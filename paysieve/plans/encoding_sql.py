"""Reference SQL for the expected output of the encoding jobs."""

from paysieve.plans.stages_sql import CLEAN_CTES, UNLABELLED_CTES

_ENCODING_CTES = f"""{CLEAN_CTES},
vocabulary AS (
    SELECT column_name, column_no, cell, count(*) AS row_count, (count(*) OVER (PARTITION BY column_name))::INT AS k,
           (row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, cell) - 1)::INT AS level_index
    FROM clean_cells WHERE data_type = 'string' GROUP BY column_name, column_no, cell),
slots AS (
    SELECT column_name, level_value, (row_number() OVER (ORDER BY kind, place, level_index) - 1)::INT AS slot
    FROM (SELECT 1 AS kind, place, 0 AS level_index, column_name, NULL::VARCHAR AS level_value FROM numeric_features
          UNION ALL SELECT 2, column_no, level_index, column_name, cell FROM vocabulary WHERE level_index < k - 1)),
entries AS (
    SELECT row_id, slot, coalesce(number, 1) AS entry
    FROM clean_cells c JOIN slots s
      ON c.column_name = s.column_name AND s.level_value IS NOT DISTINCT FROM if(data_type = 'string', cell, NULL)
    WHERE coalesce(number, 1) <> 0)"""

VOCABULARIES = f"WITH {_ENCODING_CTES} SELECT column_name, cell AS level_value, level_index, row_count FROM vocabulary"

ONE_HOT_CELLS = f"""
WITH {_ENCODING_CTES}
SELECT transactionid, column_name, cell AS level_value, k - 1 AS width, nullif(level_index, k - 1) AS hot_slot
FROM clean_cells JOIN vocabulary USING (column_name, cell)
"""

UNLABELLED_ONE_HOT_CELLS = f"""
WITH {_ENCODING_CTES}, {UNLABELLED_CTES}
SELECT transactionid, column_name, coalesce(vocabulary.level_index, levels)::INT AS level_index, levels::INT AS width,
       vocabulary.level_index AS hot_slot
FROM unlabelled_cells JOIN unlabelled USING (row_id) JOIN clean_levels USING (column_name)
LEFT JOIN vocabulary USING (column_name, cell)
"""

UNSEEN_LEVELS = f"""
WITH {_ENCODING_CTES}, {UNLABELLED_CTES}
SELECT column_name, cell AS level_value, count(*) AS row_count, min(transactiondt) AS first_dt
FROM unlabelled_cells JOIN unlabelled USING (row_id) JOIN clean_levels USING (column_name)
ANTI JOIN vocabulary USING (column_name, cell)
WHERE cell IS NOT NULL GROUP BY ALL
"""

SLOT_USAGE = f"""
WITH {_ENCODING_CTES}
SELECT slot, column_name, level_value, count(row_id) AS nonzero_rows
FROM slots LEFT JOIN entries USING (slot) GROUP BY ALL
"""

DESIGN_MATRIX = f"""
WITH {_ENCODING_CTES},
vectors AS (SELECT row_id, list(slot ORDER BY slot) used, list(entry ORDER BY slot) held FROM entries GROUP BY row_id)
SELECT transactionid, isfraud::DOUBLE AS label, (SELECT count(*)::INT FROM slots) AS width,
       coalesce(used, []) AS slots, coalesce(held, []) AS slot_values
FROM clean LEFT JOIN vectors USING (row_id)
"""

LEVEL_INDEXES_BY_ROW = f"""
WITH {_ENCODING_CTES},
indexed AS (
    SELECT row_id, list(level_index ORDER BY vocabulary.column_no) AS found
    FROM clean_cells JOIN vocabulary USING (column_name, cell) GROUP BY row_id)
SELECT transactionid, isfraud, coalesce(found, []) AS level_indexes FROM clean LEFT JOIN indexed USING (row_id)
"""
