"""Read directories of CSV files with an explicit or inferred schema, dropping malformed records.

Files are UTF-8 and start with a header. Fields containing commas are double-quoted, empty fields are null, whitespace
is not trimmed, and blank lines are skipped. The same records are dropped regardless of which columns a downstream
query selects.
"""

from __future__ import annotations

from collections.abc import Collection
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from paysieve.functions.columns import literal_array, quoted
from paysieve.functions.long_form import COLUMN_NO, VALUE, melt, join_column_names
from paysieve.functions.numbers import (
    INFERRED_TYPES,
    fields_match_schema,
    infer_type_index,
)
from paysieve.sources.inputs import BYTES_PER_BATCH, NO_FILE_AGE_LIMIT_OPTIONS

CSV_DIALECT = {"quote": '"', "escape": '"'}

_READ_OPTIONS = {
    **CSV_DIALECT,
    "header": "true",
    "mode": "DROPMALFORMED",
    # Fail on a header that does not match the schema instead of loading data into the wrong columns.
    "enforceSchema": "false",
    # With column pruning enabled, the parser does not validate a record's field count.
    "columnPruning": "false",
}


class InferredTable(NamedTuple):
    """A typed DataFrame and its row count, computed during schema inference."""

    rows: DataFrame
    row_count: int


def to_string_schema(schema: StructType) -> StructType:
    """Return a schema with the same column names and every type set to string."""
    return StructType([StructField(field.name, StringType()) for field in schema])


def _cast_columns(raw_df: DataFrame, types: dict[str, str]) -> DataFrame:
    return raw_df.selectExpr(
        *(
            (
                f"try_cast({quoted(name)} AS {types[name]}) AS {quoted(name)}"
                if name in types
                else quoted(name)
            )
            for name in raw_df.columns
        )
    )


def _parse_valid_records(raw_df: DataFrame, schema: StructType) -> DataFrame:
    return _cast_columns(
        raw_df.filter(fields_match_schema(schema)),
        {field.name: field.dataType.simpleString() for field in schema},
    )


def read_as_strings(
    spark: SparkSession, folder: str, schema: StructType | None = None
) -> DataFrame:
    """Read records whose field count matches the header, as strings. An empty directory yields no columns."""
    reader = spark.read.options(**_READ_OPTIONS, recursiveFileLookup="true")
    if schema is not None:
        return reader.schema(to_string_schema(schema)).csv(folder)
    lines_df = spark.read.text(folder, recursiveFileLookup=True)
    return reader.csv(folder) if not lines_df.isEmpty() else lines_df.select()


def read_with_schema(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """Read the records whose field count and field types match ``schema``."""
    return _parse_valid_records(read_as_strings(spark, folder, schema), schema)


def stream_with_schema(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    bytes_per_batch: int = BYTES_PER_BATCH,
) -> DataFrame:
    """Stream the same records as ``read_with_schema``, adding the source file's path as ``file_path``."""
    raw_df = (
        spark.readStream.options(
            **_READ_OPTIONS,
            recursiveFileLookup="true",
            maxBytesPerTrigger=bytes_per_batch,
        )
        .options(**NO_FILE_AGE_LIMIT_OPTIONS)
        .schema(to_string_schema(schema))
        .csv(folder)
    )
    return _parse_valid_records(raw_df.select("*", "_metadata.file_path"), schema)


def infer_types(raw_df: DataFrame) -> DataFrame:
    """Return ``row_count``, ``value_count`` and the narrowest compatible ``data_type`` for each string column.

    Inference scans every record. A column with even one unparseable value, or with only nulls, falls back to string.
    """
    stats_df = (
        melt(raw_df, raw_df.columns, "string")
        .groupBy(COLUMN_NO)
        .agg(
            F.count("*").alias("row_count"),
            F.count(VALUE).alias("value_count"),
            F.max(infer_type_index(F.col(VALUE))).alias("data_type"),
        )
    )
    types_df = stats_df.withColumn(
        "data_type", F.get(literal_array(INFERRED_TYPES, "string"), "data_type")
    )
    return join_column_names(types_df, raw_df.columns).fillna(
        {"row_count": 0, "value_count": 0, "data_type": "string"}
    )


def read_with_inferred_schema(
    spark: SparkSession, folder: str, keep_as_text: Collection[str] = ()
) -> InferredTable:
    """Read records whose field count matches the header and cast them to the types from ``infer_types``.

    Columns in ``keep_as_text`` hold names or codes, and remain strings even if every value looks numeric.
    """
    raw_df = read_as_strings(spark, folder)
    column_stats = infer_types(raw_df).collect()
    text_cols = {name.lower() for name in keep_as_text}
    types = {
        row.column_name: row.data_type
        for row in column_stats
        if row.column_name.lower() not in text_cols
    }
    return InferredTable(
        _cast_columns(raw_df, types), column_stats[0].row_count if column_stats else 0
    )
