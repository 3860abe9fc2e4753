"""Versioned Parquet tables with atomic overwrite, append and upsert.

Each commit writes only its own rows as a new version, along with a manifest of the versions that make up the table.
Concurrent writers are not supported.
"""

from __future__ import annotations

import posixpath
from collections import Counter
from collections.abc import Collection, Sequence
from dataclasses import asdict, dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from paysieve.sources import filesystem
from paysieve.sources.versions import (
    VERSION,
    current_version,
    has_finished_version,
    new_version,
)

MANIFEST_FILE = "_table.json"

# A micro-batch with this column is partitioned by it, so each key range can be read or overwritten independently.
KEY_RANGE = "key_range"

# Compact the table or key range when a commit would make readers merge more versions than this.
MAX_UPSERT_VERSIONS = 32
MAX_RANGE_VERSIONS = 8


@dataclass(frozen=True)
class _Manifest:
    """Table metadata: schema, active versions, upsert keys and the last committed batch ID."""

    schema: dict
    versions: list[str] = field(default_factory=list)
    keys: list[str] = field(default_factory=list)
    batch_id: int = -1


def _read_manifest(spark: SparkSession, folder: str) -> _Manifest:
    return _Manifest(
        **filesystem.read_json(
            spark, f"{current_version(spark, folder)}/{MANIFEST_FILE}"
        )
    )


def _read_manifest_and_check_schema(rows: DataFrame, folder: str) -> _Manifest:
    """Return the manifest, creating the table if needed. Raise on a schema mismatch so the table stays readable."""
    schema = rows.drop(KEY_RANGE).schema
    create_table(rows.sparkSession, folder, schema)
    manifest = _read_manifest(rows.sparkSession, folder)
    table_schema = StructType.fromJson(manifest.schema).simpleString()
    incoming_schema = schema.simpleString()
    if table_schema != incoming_schema:
        raise ValueError(
            f"The table {folder} holds {table_schema}, and cannot take rows of {incoming_schema}."
        )
    return manifest


def _add_version(
    rows: DataFrame,
    folder: str,
    prior_versions: Sequence[str] = (),
    keys: Sequence[str] = (),
    batch_id: int = -1,
) -> None:
    spark = rows.sparkSession
    with new_version(spark, folder) as path:
        new_versions = [posixpath.basename(path)]
        if batch_id >= 0 and KEY_RANGE in rows.columns:
            rows.hint("rebalance", KEY_RANGE).write.partitionBy(KEY_RANGE).parquet(path)
            new_versions = [
                f"{new_versions[0]}/{name}"
                for name in filesystem.list_names_descending(
                    spark, f"{path}/{KEY_RANGE}=*"
                )
            ]
            rows = rows.drop(KEY_RANGE)
        else:
            rows.write.parquet(path)
        manifest = _Manifest(
            rows.schema.jsonValue(),
            [*prior_versions, *new_versions],
            list(keys),
            batch_id,
        )
        filesystem.write_json(spark, f"{path}/{MANIFEST_FILE}", asdict(manifest))


def _parse_key_range(version: str) -> int | None:
    _, separator, range_id = version.partition(f"/{KEY_RANGE}=")
    return int(range_id) if separator else None


def _is_replay(manifest: _Manifest, batch_id: int) -> bool:
    if batch_id < manifest.batch_id:
        raise ValueError(
            f"Batch {batch_id} comes after batch {manifest.batch_id}: the stream has lost its progress."
        )
    return batch_id == manifest.batch_id


def read_table(
    spark: SparkSession, folder: str, key_ranges: Collection[int] | None = None
) -> DataFrame:
    """Read the current table snapshot, optionally pruned to ``key_ranges``. Pruned partitions are never listed."""
    manifest = _read_manifest(spark, folder)
    schema = StructType.fromJson(manifest.schema)
    paths = [
        f"{folder}/{name}"
        for name in manifest.versions
        if key_ranges is None or _parse_key_range(name) in key_ranges
    ]
    if not manifest.keys or len(paths) < 2:
        return spark.read.schema(schema).parquet(*paths, recursiveFileLookup=True)
    df = spark.read.schema(schema).option("basePath", folder).parquet(*paths)
    keyed_df = df.withColumn("_key", F.struct(*manifest.keys))
    latest_versions_df = keyed_df.groupBy("_key").agg(F.max(VERSION).alias(VERSION))
    return keyed_df.join(latest_versions_df, ["_key", VERSION], "left_semi").drop(
        "_key", VERSION
    )


def write_table(rows: DataFrame, folder: str) -> DataFrame:
    """Overwrite the table with ``rows`` and return a DataFrame that reads from it."""
    _add_version(rows, folder)
    return read_table(rows.sparkSession, folder)


def create_table(spark: SparkSession, folder: str, schema: StructType) -> None:
    """Create an empty table if one does not already exist."""
    if not has_finished_version(spark, folder):
        with new_version(spark, folder) as path:
            filesystem.write_json(
                spark, f"{path}/{MANIFEST_FILE}", asdict(_Manifest(schema.jsonValue()))
            )


def append_table(rows: DataFrame, folder: str) -> None:
    """Append rows to a table."""
    _add_version(rows, folder, _read_manifest_and_check_schema(rows, folder).versions)


def append_batch(rows: DataFrame, folder: str, batch_id: int) -> None:
    """Append a micro-batch idempotently. Replaying a batch after a restart is a no-op."""
    manifest = _read_manifest_and_check_schema(rows, folder)
    if _is_replay(manifest, batch_id):
        return
    version_counts = Counter(map(_parse_key_range, manifest.versions))
    to_compact = {
        name
        for name in manifest.versions
        if version_counts[_parse_key_range(name)] >= MAX_RANGE_VERSIONS
    }
    if to_compact and KEY_RANGE in rows.columns:
        reader = rows.sparkSession.read.schema(rows.schema).option("basePath", folder)
        rows = rows.unionByName(
            reader.parquet(*(f"{folder}/{name}" for name in to_compact)).drop(VERSION)
        )
        _add_version(
            rows,
            folder,
            [name for name in manifest.versions if name not in to_compact],
            batch_id=batch_id,
        )
    else:
        _add_version(rows, folder, manifest.versions, batch_id=batch_id)


def replace_ranges(
    rows: DataFrame, folder: str, key_ranges: Collection[int], batch_id: int
) -> None:
    """Overwrite the given key range partitions with a micro-batch. Replaying a batch is a no-op."""
    manifest = _read_manifest_and_check_schema(rows, folder)
    if not _is_replay(manifest, batch_id):
        retained_versions = [
            name
            for name in manifest.versions
            if _parse_key_range(name) not in key_ranges
        ]
        _add_version(rows, folder, retained_versions, batch_id=batch_id)


def upsert_table(rows: DataFrame, folder: str, keys: Sequence[str]) -> None:
    """Upsert ``rows``, replacing all existing rows with matching ``keys`` and leaving the rest unchanged."""
    prior_versions = _read_manifest_and_check_schema(rows, folder).versions
    _add_version(rows, folder, prior_versions, keys)
    if len(prior_versions) >= MAX_UPSERT_VERSIONS:
        _add_version(read_table(rows.sparkSession, folder), folder, keys=keys)
