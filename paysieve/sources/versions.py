"""Replace outputs atomically using versioned directories.

Each write goes to a new numbered subdirectory and is committed with a marker file. Readers use the latest committed
version, so partial writes are never visible. Existing versions are never overwritten or deleted.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import lru_cache

from pyspark.sql import SparkSession

from paysieve.sources import filesystem

VERSION = "output_version"
FINISHED_MARKER = "_FINISHED"


@dataclass
class _CachedVersion:
    """The latest version number this process has seen for a directory."""

    number: int = 0


@lru_cache(maxsize=1024)
def _get_cached_version(folder: str) -> _CachedVersion:
    return _CachedVersion()


def _version_path(folder: str, version: int) -> str:
    return f"{folder}/{VERSION}={version:09d}"


def _get_latest_version_number(spark: SparkSession, folder: str) -> int:
    """Return the highest version number, or 0. Streams create many versions, so use a cache to avoid relisting them."""
    cached = _get_cached_version(folder)
    version = cached.number
    if not version or not filesystem.exists(spark, _version_path(folder, version)):
        dir_name = next(
            filesystem.list_names_descending(spark, f"{folder}/{VERSION}=*"),
            f"{VERSION}=0",
        )
        version = int(dir_name.split("=")[1])
    while filesystem.exists(spark, _version_path(folder, version + 1)):
        version += 1
    cached.number = version
    return version


@contextmanager
def new_version(spark: SparkSession, folder: str) -> Iterator[str]:
    """Yield a new version path under ``folder`` and commit it if the block exits without an error."""
    path = _version_path(folder, _get_latest_version_number(spark, folder) + 1)
    yield path
    filesystem.write_text(spark, f"{path}/{FINISHED_MARKER}", "")


def find_latest_version(spark: SparkSession, folder: str) -> str | None:
    """Return the path of the latest committed version, or ``None``."""
    paths = (
        _version_path(folder, version)
        for version in range(_get_latest_version_number(spark, folder), 0, -1)
    )
    return next(
        (
            path
            for path in paths
            if filesystem.exists(spark, f"{path}/{FINISHED_MARKER}")
        ),
        None,
    )


def has_finished_version(spark: SparkSession, folder: str) -> bool:
    """Return whether ``folder`` has a committed version."""
    return find_latest_version(spark, folder) is not None


def current_version(spark: SparkSession, folder: str) -> str:
    """Return the path of the latest committed version, or raise ``FileNotFoundError``."""
    path = find_latest_version(spark, folder)
    if path is None:
        raise FileNotFoundError(f"No finished output in {folder}")
    return path
