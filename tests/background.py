"""Run queries concurrently, since a single query on small data leaves most cores idle."""

from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import SparkSession


@contextmanager
def started(
    queries: Iterable[Callable], snapshot: str
) -> Iterator[Callable[[Callable], pa.Table]]:
    """Submit the queries to a thread pool and yield a function that blocks on a query's result."""
    spark = SparkSession.active()
    pool = ThreadPoolExecutor(6)
    futures = {
        q: pool.submit(lambda query: query(spark, snapshot).toArrow(), q)
        for q in queries
    }
    try:
        yield lambda query: futures[query].result()
    finally:
        pool.shutdown(cancel_futures=True)
