"""Shared test helpers: DataFrame builders, result assertions, and reference metric implementations."""

from __future__ import annotations

import inspect
import math
import os
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tests.result_columns import PASSTHROUGH_JOBS, RESULT_COLUMNS


def scale_dir(scale: str) -> str:
    """Return the test data directory for the given scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            returncode=1,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


class ConcurrentJobRunner:
    """Runs all jobs concurrently when the first result is requested, since query planning dominates small jobs."""

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        jobs: Iterable[Callable],
        output_root: Path,
    ) -> None:
        self.spark = spark
        self.data_dir = data_dir
        self.jobs = list(jobs)
        self.output_root = output_root
        self._pool = ThreadPoolExecutor(4)
        self._runs: dict[Callable, Future] = {}

    def folder(self, job: Callable) -> str:
        """Return the job's output directory."""
        return str(self.output_root / job.__name__)

    def result(self, job: Callable) -> pa.Table:
        """Wait for the job and return its result as an Arrow table."""
        if not self._runs:
            self._runs = {
                job_fn: self._pool.submit(self._run, job_fn)
                for job_fn in dict.fromkeys([job, *self.jobs])
            }
        return self._runs[job].result()

    def close(self) -> None:
        self._pool.shutdown(cancel_futures=True)

    def _run(self, job: Callable) -> pa.Table:
        output_args = (
            [self.folder(job)]
            if "output_dir" in inspect.signature(job).parameters
            else []
        )
        return run_job(job, self.spark, self.data_dir, *output_args).toArrow()


def run_job(job: Callable, *args: object) -> DataFrame:
    """Run a job and return its result, validating the output schema if the job is listed in RESULT_COLUMNS."""
    result = job(*args)
    if job.__name__ in RESULT_COLUMNS:
        expected_dtypes = [
            tuple(column.split()) for column in RESULT_COLUMNS[job.__name__].split(", ")
        ]
        if job.__name__ in PASSTHROUGH_JOBS:
            expected_dtypes = [
                column for column in expected_dtypes if column[0] in result.columns
            ]
        assert result.dtypes == expected_dtypes, result.dtypes
    return result


@contextmanager
def counted_jobs(spark: SparkSession) -> Iterator[list[int]]:
    """Yield a list that is populated on exit with the ids of the Spark jobs run inside the block."""
    sc = spark.sparkContext
    group_id = uuid.uuid4().hex
    job_ids = []
    sc.setLocalProperty("spark.jobGroup.id", group_id)
    try:
        yield job_ids
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    job_ids += sc.statusTracker().getJobIdsForGroup(group_id)


def create_df(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame from a DDL schema string and row tuples."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query with each Parquet table in data_dir registered as a view."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
            )
        return connection.sql(sql).to_arrow_table()


def _sort_key(value: object) -> str:
    if isinstance(value, (tuple, list)):
        return "|".join(map(_sort_key, value))
    return f"{value + 0.0:.6g}" if isinstance(value, float) else repr(value)


def _same(left: object, right: object) -> bool:
    if isinstance(left, (tuple, list)) and isinstance(right, (tuple, list)):
        return len(left) == len(right) and all(map(_same, left, right))
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right


def assert_rows(
    actual: DataFrame | Iterable[Sequence], expected: Iterable[Sequence]
) -> None:
    """Assert that rows match in any order, counting duplicates and comparing floats with a tolerance."""
    rows = actual.collect() if isinstance(actual, DataFrame) else actual
    actual_rows, expected_rows = (
        sorted(map(tuple, side), key=_sort_key) for side in (rows, expected)
    )
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows in place of {len(expected_rows)}: {actual_rows[:3]} and {expected_rows[:3]}"
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert _same(
            actual_row, expected_row
        ), f"{actual_row} in place of {expected_row}"


def assert_matches_sql(result: pa.Table, data_dir: str, sql: str) -> None:
    """Assert that the result has the same column names and rows as the reference SQL query."""
    expected = run_sql(data_dir, sql)
    assert (
        result.column_names == expected.column_names
    ), f"{result.column_names} and {expected.column_names}"
    assert_rows(
        *(
            zip(*(column.to_pylist() for column in table.columns))
            for table in (result, expected)
        )
    )


def expected_merged_table(data_dir: str, prefix: str = "train") -> pa.Table:
    """Join transactions to identities in DuckDB, independently of Spark."""
    return run_sql(
        data_dir,
        f"FROM {prefix}_transaction JOIN {prefix}_identity USING (transactionid)",
    )


def expected_clean_table(data_dir: str) -> pd.DataFrame:
    """Drop sparse columns and then incomplete rows from the merged table, independently of Spark."""
    merged = expected_merged_table(data_dir)
    dense_columns = [
        name
        for name in merged.column_names
        if merged[name].null_count * 1000 <= 55 * merged.num_rows
    ]
    return merged.select(dense_columns).to_pandas().dropna()


def pairwise_auc(scores: Sequence[float], labels: Sequence[int]) -> float:
    """Compute ROC AUC from its definition by comparing every fraud row with every non-fraud row."""
    scores = np.asarray(scores)
    labels = np.asarray(labels)
    return float(
        (np.sign(scores[labels == 1][:, None] - scores[labels == 0]).mean() + 1) / 2
    )


def get_executed_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@contextmanager
def recorded_plans(spark: SparkSession) -> Iterator[list[str]]:
    """Yield a list that is populated on exit with the physical plans of the queries run inside the block."""

    def get_recent_executions() -> dict:
        spark._jsc.sc().listenerBus().waitUntilEmpty()
        latest = (
            spark._jsparkSession.sharedState()
            .statusStore()
            .executionsList()
            .takeRight(100)
        )
        return {
            entry.executionId(): entry
            for entry in map(latest.apply, range(latest.size()))
        }

    plans = []
    baseline_id = max(get_recent_executions(), default=-1)
    yield plans
    plans += [
        entry.physicalPlanDescription()
        for exec_id, entry in get_recent_executions().items()
        if exec_id > baseline_id
    ]
