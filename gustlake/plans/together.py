"""Run independent Spark jobs concurrently so that small jobs do not leave the cluster idle."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run the steps concurrently and return their results in order.

    All steps finish before any error is raised, so a retry cannot race with an active writer.
    """
    with ThreadPoolExecutor(max(len(steps), 1)) as pool:
        # Each thread needs its own copy of the caller's job group and other local properties.
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]
