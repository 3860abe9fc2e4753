"""Test that jobs return the same rows when tasks fail after doing work and are retried."""

import multiprocessing
from concurrent.futures import ProcessPoolExecutor

from pyspark import TaskContext

from paysieve.llm import batches
from paysieve.llm.__main__ import JOBS
from paysieve.llm.jobs import document_licenses
from paysieve.session import build_session, run_concurrently
from tests.support import assert_rows, scale_dir

PYTHON_JOBS = [job for job in JOBS if job is not document_licenses]


def results(spark, data_dir):
    return run_concurrently(
        spark, lambda job: list(map(tuple, job(spark, data_dir).collect())), PYTHON_JOBS
    )


def results_despite_failures(data_dir, folder):
    """Run the jobs, failing each Python task's first attempt once it has a result. Retries need a separate session."""
    original_factory = batches._make_table_builder

    def make_failing_table_builder(spark, schema):
        build_table = original_factory(spark, schema)

        def fail_first_attempt(columns):
            if (task_context := TaskContext.get()).attemptNumber() == 0:
                (folder / f"lost-{task_context.taskAttemptId()}").touch()
                raise OSError("This loss of a task is made up for the test.")
            return build_table(columns)

        return fail_first_attempt

    batches._make_table_builder = make_failing_table_builder
    spark_conf = {
        "spark.sql.shuffle.partitions": "3",
        "spark.checkpoint.dir": str(folder / "shared"),
    }
    with build_session("local[4,2]", spark_conf) as spark:
        spark.sparkContext.setLogLevel("OFF")
        return results(spark, data_dir)


def test_task_retries_do_not_change_results(spark, tmp_path):
    data_dir = scale_dir("sf0.001")
    with ProcessPoolExecutor(1, multiprocessing.get_context("spawn")) as pool:
        retry_future = pool.submit(results_despite_failures, data_dir, tmp_path)
        for expected, actual in zip(
            results(spark, data_dir), retry_future.result(), strict=True
        ):
            assert_rows(actual, expected)
    assert len(list(tmp_path.glob("lost-*"))) > 2 * len(PYTHON_JOBS)
