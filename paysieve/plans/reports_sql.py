"""Reference SQL for the expected output of the fraud reports."""

from paysieve.plans.stages_sql import CLEAN_CTES, CORE_COLUMNS_SQL, MERGED_CTES

_JOINED = "train_transaction JOIN train_identity USING (transactionid)"


def _groups_with_fraud_sql(column: str) -> str:
    return f"""
SELECT {column}, count_fraud, count
FROM (SELECT {column}, count(*) AS count_fraud FROM {_JOINED} WHERE isfraud = 1 GROUP BY ALL)
JOIN (SELECT {column}, count(*) AS count FROM {_JOINED} GROUP BY ALL) USING ({column})
"""


FRAUD_BY_PRODUCT = _groups_with_fraud_sql("productcd")
FRAUD_BY_CARD_COMPANY = _groups_with_fraud_sql("card4")
FRAUD_BY_CARD = _groups_with_fraud_sql("card1")

CLASS_BALANCE = f"""
SELECT isfraud, count(*) AS count, count(*) / sum(count(*)) OVER () AS share FROM {_JOINED} GROUP BY isfraud
"""

FRAUD_ROWS = f"SELECT {CORE_COLUMNS_SQL}, card1, card4, devicetype, deviceinfo FROM {_JOINED} WHERE isfraud = 1"

FRAUD_RATES_BY_LEVEL = f"""
WITH {MERGED_CTES}
SELECT column_name, cell AS level_value, count(*) FILTER (isfraud = 1) AS count_fraud, count(*) AS count,
       avg(isfraud) AS fraud_rate, sum(isfraud) / nullif((SELECT sum(isfraud) FROM merged), 0) AS fraud_share
FROM merged_cells JOIN merged USING (row_id) WHERE data_type = 'string' GROUP BY column_name, cell
"""

RETENTION_BY_STAGE = f"""
WITH {CLEAN_CTES},
reached AS (
    SELECT productcd, isfraud, unnest(['transaction', 'merged', 'clean']) AS stage,
           unnest([true, is_merged, is_clean]) AS reaches
    FROM (SELECT DISTINCT transactionid, productcd, isfraud,
                 transactionid IN (SELECT transactionid FROM merged) AS is_merged,
                 transactionid IN (SELECT transactionid FROM clean) AS is_clean
          FROM train_transaction))
SELECT productcd, stage, count(*) FILTER (reaches) AS payments,
       count(*) FILTER (reaches AND isfraud = 1) AS fraud_payments,
       avg(isfraud) FILTER (reaches) AS fraud_rate, avg(reaches::INT) AS retained_share
FROM reached GROUP BY ALL
"""
