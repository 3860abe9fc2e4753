"""Manage the shared checkpoint directory, where jobs store data that must survive executor loss."""

from __future__ import annotations

import io
import logging
import re
import tempfile
import uuid
import zipfile
from collections.abc import Mapping
from contextlib import AbstractContextManager
from pathlib import Path
from weakref import WeakSet

from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession

from paysieve.sources import filesystem

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

log = logging.getLogger(__name__)

_shipped_contexts: WeakSet[SparkContext] = WeakSet()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that the session names in ``spark.checkpoint.dir``.

    Only a session on a single machine may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach."
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="paysieve-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def resolve_output_dir(
    spark: SparkSession, job_name: str, output_dir: str | None
) -> str:
    """Return ``output_dir``, defaulting to a unique path under the checkpoint directory."""
    path = (
        output_dir.rstrip("/")
        if output_dir
        else f"{get_checkpoint_dir(spark)}/paysieve/{job_name}-{uuid.uuid4().hex}"
    )
    log.info("%s writes to %s", job_name, path)
    return path


def checkpoint_dataframe(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to shared storage so downstream steps and retried tasks read the same rows."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def scratch_dir(spark: SparkSession) -> AbstractContextManager[str]:
    """Return a context manager for a temporary checkpoint subdirectory. Tables written there are deleted on exit."""
    return filesystem.temporary_folder(spark, f"{get_checkpoint_dir(spark)}/paysieve")


def landed(
    df: DataFrame,
    parent_dir: str | None = None,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Materialise ``df`` as a new Parquet table in shared storage and return a DataFrame that reads from it.

    Unlike a checkpoint, Parquet allows column pruning in downstream reads.
    """
    spark = df.sparkSession
    path = f"{parent_dir or get_checkpoint_dir(spark) + '/paysieve'}/table-{uuid.uuid4().hex}"
    df.write.options(**(options or {})).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def ship_package_to_executors(spark: SparkSession) -> None:
    """Ship this package to the executors once per application, so it does not need to be installed on them."""
    package_dir = Path(__file__).resolve().parents[1]
    if spark.sparkContext in _shipped_contexts or not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
        for module_path in package_dir.rglob("*.py"):
            archive.write(module_path, module_path.relative_to(package_dir.parent))
    zip_path = f"{get_checkpoint_dir(spark)}/paysieve/code-{uuid.uuid4().hex}.zip"
    filesystem.write_bytes(spark, zip_path, buffer.getvalue())
    spark.sparkContext.addPyFile(filesystem.qualify_path(spark, zip_path))
    _shipped_contexts.add(spark.sparkContext)
