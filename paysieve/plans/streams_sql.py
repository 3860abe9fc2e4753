"""Reference SQL for the output of the streaming jobs after all input has been processed."""

from paysieve.plans.evaluation_sql import CONFUSION_AGGREGATES, SCORED
from paysieve.plans.ingest_sql import VALID_TRANSACTIONS_WITH_FILE
from paysieve.plans.stages_sql import CORE_COLUMNS_SQL, build_profile_ctes

TOTALS_BY_FILE = f"""
SELECT file_id, count(*) AS kept, count(*) FILTER (isfraud = 1) AS count_fraud, sum(transactionamt) AS amount
FROM ({VALID_TRANSACTIONS_WITH_FILE}) GROUP BY file_id
"""

DISTINCT_MERGED_PAYMENTS = f"""
SELECT DISTINCT {CORE_COLUMNS_SQL}, card1, id_31, devicetype, deviceinfo
FROM train_transaction JOIN train_identity USING (transactionid)
"""

DAILY_FRAUD = """
SELECT transactiondt // 86400 AS day_no, productcd, count(*) FILTER (isfraud = 1) AS count_fraud, count(*) AS count,
       avg(isfraud) AS fraud_rate
FROM train_transaction GROUP BY ALL
"""

TRANSACTION_COMPLETENESS = f"""
WITH {build_profile_ctes("payments", "train_transaction")}
SELECT column_name AS variable, row_count, not_null_count, filled_percent / 100 AS not_null_proportion,
       filled_percent >= 95 AS dense
FROM payments_profile WHERE row_count > 0
"""

DAILY_CONFUSION = f"""
SELECT model_name, transactiondt // 86400 AS day_no, {CONFUSION_AGGREGATES},
       avg(prediction) FILTER (isfraud = 1) AS fraud_recall
FROM {SCORED} GROUP BY ALL
"""

ALERTS_BY_CARD = """
SELECT model_name, card1, count(*) AS alerts, sum(transactionamt) AS amount,
       min(transactiondt) AS first_dt, max(transactiondt) AS last_dt
FROM (SELECT DISTINCT * FROM model_scores WHERE probability > 0.5 AND card1 IS NOT NULL) GROUP BY ALL
"""
