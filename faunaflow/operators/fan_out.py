"""Caching and concurrency helpers for producing several outputs from one computation."""

from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor, wait
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Cache `frame` within the context. Lineage is kept, so lost partitions are recomputed."""
    frame.persist()
    try:
        yield frame
    finally:
        frame.unpersist()


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], object], first_alone: bool = False
) -> list:
    """Run independent actions concurrently, so that a small one does not leave the cluster idle.

    Returns their results in order. All actions finish before the first error, if any, is raised.
    If they share a cold cache, set `first_alone` so the first action populates it before the rest
    start. Otherwise their tasks compute the same partitions on different executors.
    """
    futures = []
    with ThreadPoolExecutor(len(actions)) as pool:
        for action in actions:
            futures.append(pool.submit(inheritable_thread_target(spark)(action)))
            if first_alone:
                wait(futures[:1])
    return [future.result() for future in futures]
