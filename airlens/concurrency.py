"""Concurrent submission of independent Spark jobs."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


def run_concurrently(*jobs: Callable[[], object]) -> list:
    """Run jobs concurrently, so that one job's straggler tasks do not leave the cluster idle.

    Returns their results in order. If one fails, the others finish before its error is raised.
    """
    spark = SparkSession.active()
    with ThreadPoolExecutor(len(jobs)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(job))
            for job in jobs
        ]
    return [future.result() for future in futures]
