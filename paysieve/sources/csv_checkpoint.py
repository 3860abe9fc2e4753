"""Checkpoint a DataFrame as CSV files with headers, with a lossless round trip.

Nulls are written as empty fields and empty strings as ``""``, so neither needs a reserved token. Whitespace is preserved
and the schema is stored with the files, so ``007`` stays a string and an all-null column keeps its type.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from paysieve.functions.columns import quoted, string_columns
from paysieve.sources import filesystem
from paysieve.sources.csv_files import CSV_DIALECT
from paysieve.sources.versions import current_version, new_version

SCHEMA_FILE = "_schema.json"

_OPTIONS = {
    **CSV_DIALECT,
    "header": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# The reader parses any match for nullValue as null, even if quoted. A newline is safe: stored values never contain one.
_NULL_SENTINEL = "\n"


def _reject_line_breaks_sql(name: str) -> str:
    column = quoted(name)
    error_expr = (
        "raise_error('Text with a line break cannot be kept in a CSV checkpoint.')"
    )
    return f"if(contains({column}, chr(10)) OR contains({column}, chr(13)), {error_expr}, {column}) AS {column}"


def write_csv_checkpoint(df: DataFrame, checkpoint_dir: str) -> None:
    """Write ``df`` as a new checkpoint version in ``checkpoint_dir``.

    Each record is a single line so the files stay splittable. Strings containing a line break raise an error.
    """
    string_cols = set(string_columns(df.schema))
    validated_df = df.selectExpr(
        *(
            _reject_line_breaks_sql(name) if name in string_cols else quoted(name)
            for name in df.columns
        )
    )
    with new_version(df.sparkSession, checkpoint_dir) as path:
        validated_df.write.options(**_OPTIONS).csv(path)
        filesystem.write_json(
            df.sparkSession, f"{path}/{SCHEMA_FILE}", df.schema.jsonValue()
        )


def read_csv_checkpoint(spark: SparkSession, checkpoint_dir: str) -> DataFrame:
    """Read the latest completed checkpoint in ``checkpoint_dir``. Malformed records raise an error."""
    path = current_version(spark, checkpoint_dir)
    schema = StructType.fromJson(filesystem.read_json(spark, f"{path}/{SCHEMA_FILE}"))
    return (
        spark.read.options(**_OPTIONS, nullValue=_NULL_SENTINEL, mode="FAILFAST")
        .schema(schema)
        .csv(path)
    )
