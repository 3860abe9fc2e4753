"""Reference SQL for the expected output of the CSV jobs, computed from the archived raw lines."""

from __future__ import annotations

from pyspark.sql.types import StructType

from paysieve.layout import CORE_COLUMNS, IDENTITY_SCHEMA, TRANSACTION_SCHEMA
from paysieve.plans.stages_sql import DECIMAL_PATTERN


def _is_integer_sql(data_type: str) -> str:
    return f"(regexp_full_match(field, '[+-]?[0-9]+') AND TRY_CAST(field AS {data_type}) IS NOT NULL)"


def _classify_lines_sql(table: str, schema: StructType) -> str:
    def column_positions_sql(data_type: str) -> str:
        return str(
            [
                pos
                for pos, field in enumerate(schema, start=1)
                if field.dataType.simpleString() == data_type
            ]
        )

    return f"""(
    SELECT *, CASE
        WHEN line_no = 1 THEN 'header'
        WHEN line_text = '' THEN 'blank'
        WHEN len(fields) < {len(schema)} THEN 'too_few_fields'
        WHEN len(fields) > {len(schema)} THEN 'too_many_fields'
        WHEN len(list_filter(fields, lambda field, place: field IS NOT NULL AND NOT CASE
            WHEN list_contains({column_positions_sql("string")}, place) THEN true
            WHEN list_contains({column_positions_sql("int")}, place) THEN {_is_integer_sql("INTEGER")}
            WHEN list_contains({column_positions_sql("bigint")}, place) THEN {_is_integer_sql("BIGINT")}
            ELSE regexp_full_match(field, '{DECIMAL_PATTERN}|NaN') END)) > 0 THEN 'bad_number'
        ELSE 'kept' END AS outcome
    FROM (
        SELECT '{table}' AS table_name, *, list_transform(
            regexp_extract_all(line_text || ',', '("[^"]*"|[^,]*),', 1), lambda field: nullif(trim(field, '"'), '')
        ) AS fields
        FROM {table}))"""


def _cast_fields_sql(schema: StructType, *column_names: str) -> str:
    return ", ".join(
        f"TRY_CAST(fields[{schema.names.index(name) + 1}] AS {schema[name].dataType.simpleString()}) AS {name}"
        for name in column_names
    )


_TRANSACTION_LINES = _classify_lines_sql("transaction_csv", TRANSACTION_SCHEMA)
_IDENTITY_LINES = _classify_lines_sql("identity_csv", IDENTITY_SCHEMA)
_ALL_LINES = f"(FROM {_TRANSACTION_LINES} UNION ALL FROM {_IDENTITY_LINES})"

VALID_TRANSACTIONS_WITH_FILE = f"""
SELECT file_id, {_cast_fields_sql(TRANSACTION_SCHEMA, *CORE_COLUMNS, "card4")}, list_count(fields)::INT AS filled_fields
FROM {_TRANSACTION_LINES} WHERE outcome = 'kept'
"""

VALID_TRANSACTIONS = f"SELECT * EXCLUDE (file_id) FROM ({VALID_TRANSACTIONS_WITH_FILE})"

VALID_IDENTITIES = f"""
SELECT {_cast_fields_sql(IDENTITY_SCHEMA, *IDENTITY_SCHEMA.names)} FROM {_IDENTITY_LINES} WHERE outcome = 'kept'
"""

MERGED_RECORDS = f"""
SELECT transactionid, isfraud, transactionamt, productcd, card4, id_31, deviceinfo,
       (t.filled + i.filled - 1)::INT AS filled_fields
FROM (SELECT {_cast_fields_sql(TRANSACTION_SCHEMA, *CORE_COLUMNS, "card4")}, list_count(fields) AS filled
      FROM {_TRANSACTION_LINES} WHERE outcome IN ('kept', 'bad_number')) t
JOIN (SELECT {_cast_fields_sql(IDENTITY_SCHEMA, "transactionid", "id_31", "deviceinfo")}, list_count(fields) AS filled
      FROM {_IDENTITY_LINES} WHERE outcome IN ('kept', 'bad_number')) i USING (transactionid)
"""

FRAUD_OVERVIEW = f"""
SELECT report, group_value, count(*) FILTER (fraud) AS count_fraud, count(*) AS count
FROM (SELECT isfraud = 1 AS fraud, unnest(['isfraud', 'productcd', 'card4']) AS report,
             unnest([isfraud::VARCHAR, productcd, card4]) AS group_value
      FROM ({MERGED_RECORDS}))
GROUP BY report, group_value
HAVING report = 'isfraud' OR (group_value IS NOT NULL AND count_fraud > 0)
"""

INFERRED_COLUMNS = f"""
WITH cells AS (SELECT table_name, outcome, unnest(fields) field, generate_subscripts(fields, 1) place FROM {_ALL_LINES})
SELECT table_name, place::INT AS column_no, column_name, count(field) AS value_count,
       CASE WHEN count(field) = 0 THEN 'string'
            WHEN bool_and({_is_integer_sql("INTEGER")}) THEN 'int'
            WHEN bool_and({_is_integer_sql("BIGINT")}) THEN 'bigint'
            WHEN bool_and(regexp_full_match(field, '{DECIMAL_PATTERN}|NaN')) THEN 'double'
            ELSE 'string' END AS data_type
FROM (SELECT DISTINCT table_name, place, field AS column_name FROM cells WHERE outcome = 'header')
LEFT JOIN (FROM cells WHERE outcome IN ('kept', 'bad_number') AND field IS NOT NULL) USING (table_name, place)
GROUP BY table_name, place, column_name
"""

LINES_BY_OUTCOME = f"""
SELECT table_name, file_id,
       count(*) FILTER (outcome = 'blank') AS blank_lines,
       count(*) FILTER (outcome NOT IN ('header', 'blank')) AS records,
       count(*) FILTER (outcome = 'too_few_fields') AS too_few_fields,
       count(*) FILTER (outcome = 'too_many_fields') AS too_many_fields,
       count(*) FILTER (outcome = 'bad_number') AS bad_number,
       count(*) FILTER (outcome = 'kept') AS kept
FROM {_ALL_LINES} GROUP BY ALL
"""

UNCHANGED_IDENTITIES = "SELECT * FROM train_identity"
