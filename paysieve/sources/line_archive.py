"""Rebuild and validate CSV files archived as ``(file_id, line_no, line_text)`` rows, with the header at line 1."""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from paysieve.functions.numbers import fields_match_schema
from paysieve.sources.csv_files import CSV_DIALECT, to_string_schema
from paysieve.sources.outputs import append_table, create_table, read_table

# Source files can be arbitrarily large, so split them into parts to avoid writing a whole file in one task.
LINES_PER_PART = 100_000

DROP_REASONS = ("too_few_fields", "too_many_fields", "bad_number")

_LINE_KEY = ["file_id", "line_no"]


def write_files(
    lines_df: DataFrame, folder: str, lines_per_part: int = LINES_PER_PART
) -> None:
    """Write the archived lines as CSV files under ``<folder>/file_id=<id>/part=<n>``, with a header in each part."""
    _write_parts(
        lines_df.withColumn("part", _line_range_start(lines_per_part)),
        _select_headers(lines_df),
        folder,
    )


def write_files_incrementally(
    lines_df: DataFrame, folder: str, lines_per_part: int = LINES_PER_PART
) -> None:
    """Like ``write_files``, but write only the lines missing from ``folder``, even if they were archived out of order.

    New lines are appended as additional parts, and are deferred until their file has a header. Each line's part is
    recorded in a registry table before the write, so the next call can resume an interrupted one.
    """
    spark = lines_df.sparkSession
    registry_path = f"{folder}/_register"
    headers_df = _select_headers(lines_df)
    create_table(
        spark,
        registry_path,
        StructType.fromDDL("file_id bigint, line_no bigint, part bigint"),
    )
    line_keys_df = lines_df.selectExpr(
        "bigint(file_id) AS file_id", "bigint(line_no) AS line_no"
    )
    new_keys_df = line_keys_df.join(
        read_table(spark, registry_path), _LINE_KEY, "left_anti"
    ).withColumn("stretch", _line_range_start(lines_per_part))
    parts_df = (
        new_keys_df.groupBy("file_id", "stretch")
        .agg(F.min("line_no").alias("part"))
        .join(headers_df, "file_id", "left_semi")
    )
    append_table(
        new_keys_df.join(parts_df, ["file_id", "stretch"]).select(*_LINE_KEY, "part"),
        registry_path,
    )

    pending_df = read_table(spark, registry_path)
    existing_df = spark.read.format("binaryFile").load(folder)
    if "part" in existing_df.columns:
        pending_df = pending_df.join(
            existing_df.select("file_id", "part"), ["file_id", "part"], "left_anti"
        )
    _write_parts(lines_df.join(pending_df, _LINE_KEY), headers_df, folder)


def _line_range_start(lines_per_part: int) -> Column:
    """Return the first line number of the ``lines_per_part``-line range that contains each line."""
    return F.col("line_no") - (F.col("line_no") - 1) % lines_per_part


def _select_headers(lines_df: DataFrame) -> DataFrame:
    return lines_df.filter(F.col("line_no") == 1).select(*_LINE_KEY, "line_text")


def _write_parts(lines_df: DataFrame, headers_df: DataFrame, folder: str) -> None:
    """Write each part with a header. Parts are numbered by their first line, so only part 1 already has one."""
    headerless_parts_df = (
        lines_df.filter(F.col("part") > 1).select("file_id", "part").distinct()
    )
    (
        lines_df.select(*_LINE_KEY, "part", "line_text")
        .unionByName(headerless_parts_df.join(headers_df, "file_id"))
        .repartition("file_id", "part")
        .sortWithinPartitions("file_id", "part", "line_no")
        .drop("line_no")
        .write.mode("append")
        # Use a random attempt ID to avoid committing files left by a failed write to the same directory.
        .option("mapreduce.job.application.attempt.id", secrets.randbelow(2**31))
        .partitionBy("file_id", "part")
        .text(folder)
    )


def extract_file_id(path: Column) -> Column:
    """Extract the source file ID from a path written by ``write_files_incrementally``; null for any other path."""
    return F.regexp_extract(path, r"/file_id=(-?[0-9]+)/[^/]+/[^/]+\z", 1).try_cast(
        "bigint"
    )


def _field_count(line: Column) -> Column:
    unquoted = F.regexp_replace(line, r'"[^"]*+"?', "")
    return (
        F.octet_length(unquoted) - F.octet_length(F.replace(unquoted, F.lit(","))) + 1
    )


def _is_record() -> Column:
    return (F.col("line_no") > 1) & (F.col("line_text") != "")


def find_malformed_lines(lines_df: DataFrame, schema: StructType) -> DataFrame:
    """Return the records a load with ``schema`` would drop, each with the first matching reason in ``DROP_REASONS``."""
    parsed_df = lines_df.filter(_is_record()).select(
        F.struct("file_id", "line_no", "line_text").alias("_line"),
        _field_count(F.col("line_text")).alias("_field_count"),
        F.from_csv("line_text", to_string_schema(schema).toDDL(), CSV_DIALECT).alias(
            "_fields"
        ),
    )
    reason = (
        F.when(F.col("_field_count") < len(schema), "too_few_fields")
        .when(F.col("_field_count") > len(schema), "too_many_fields")
        .when(~fields_match_schema(schema), "bad_number")
    )
    # Drop null reasons with explode: a filter would be pushed below the parser and reparse the line once per field.
    non_null_reason = F.explode(F.array_compact(F.array("_reason"))).alias("reason")
    classified_df = parsed_df.select("_line", "_field_count", "_fields.*").select(
        "_line", reason.alias("_reason")
    )
    return classified_df.select("_line.*", non_null_reason)


def count_lines_by_outcome(lines_df: DataFrame, malformed_df: DataFrame) -> DataFrame:
    """Count each file's blank lines, total records, dropped records by reason, and retained records."""
    totals_df = lines_df.groupBy("file_id").agg(
        F.count_if(F.col("line_text") == "").alias("blank_lines"),
        F.count_if(_is_record()).alias("records"),
    )
    drop_counts_df = malformed_df.groupBy("file_id").agg(
        *(
            F.count_if(F.col("reason") == reason).alias(reason)
            for reason in DROP_REASONS
        )
    )
    counts_df = totals_df.join(drop_counts_df, "file_id", "left").fillna(
        0, list(DROP_REASONS)
    )
    return counts_df.withColumn(
        "kept", F.col("records") - sum(map(F.col, DROP_REASONS))
    )
