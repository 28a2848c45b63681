"""Run independent Spark actions concurrently to improve cluster utilization."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

MAX_CONCURRENT_ACTIONS = 4


def run_concurrently(spark: SparkSession, *actions: Callable) -> list:
    """Run the actions and return their results in order. Jobs inherit the caller's group, pool and tags."""
    if len(actions) <= 1:
        return [action() for action in actions]
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]
