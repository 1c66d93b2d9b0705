"""Test that every job returns the same rows when each Python task fails once mid-execution and is retried."""

from concurrent.futures import ProcessPoolExecutor
from multiprocessing import get_context
from unittest.mock import patch

import pytest
from pyspark import TaskContext

from tests.support import collect_tuples
from tillwise.llm import tasks
from tillwise.llm.__main__ import JOBS
from tillwise.session import build_session, run_concurrently


def fail_first_attempt(batch_maker):
    """Wrap `batch_maker` so that a task's first attempt fails just before it emits rows."""

    def failing_batch_maker(spark, columns):
        make_batch = batch_maker(spark, columns)

        def make_batch_or_fail(values):
            if TaskContext.get().attemptNumber() == 0:
                raise ConnectionError("This loss is made up for the test")
            return make_batch(values)

        return make_batch_or_fail

    return failing_batch_maker


def run_jobs(spark, folder):
    results = run_concurrently(
        spark, lambda job: sorted(collect_tuples(job(spark, folder)), key=repr), JOBS
    )
    return {job.__name__: rows for job, rows in zip(JOBS, results)}


def run_jobs_with_losses(folder, scratch):
    settings = {
        "spark.checkpoint.dir": scratch,
        "spark.driver.memory": "3g",
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    }
    spark = build_session("local[4,2]", settings)
    spark.sparkContext.setLogLevel("OFF")
    with spark, patch.object(
        tasks, "_batch_maker", fail_first_attempt(tasks._batch_maker)
    ):
        return run_jobs(spark, folder)


@pytest.fixture(scope="module")
def both_runs(spark, data_root, tmp_path_factory):
    # Local mode only retries tasks if configured at session startup, so the retry run needs a separate process.
    folder = str(data_root / "sf0.001")
    with ProcessPoolExecutor(1, get_context("spawn")) as pool:
        retry_future = pool.submit(
            run_jobs_with_losses, folder, str(tmp_path_factory.mktemp("retries"))
        )
        return run_jobs(spark, folder), retry_future.result()


@pytest.mark.parametrize("name", [job.__name__ for job in JOBS])
def test_task_retries_do_not_change_results(both_runs, name):
    baseline, with_retries = both_runs
    assert baseline[name] and with_retries[name] == baseline[name]
