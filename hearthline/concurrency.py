"""Helpers for submitting independent Spark jobs concurrently."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from functools import partial
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

from hearthline.schema import DATASETS, Dataset

MAX_CONCURRENT_JOBS = 6

Result = TypeVar("Result")


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run actions concurrently so that one job's straggler tasks do not leave the cluster idle.

    Results are returned in input order. Errors are raised only after all actions have finished.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return [future.result() for future in futures]


def for_each_dataset(
    spark: SparkSession, step: Callable[[Dataset], Result]
) -> dict[Dataset, Result]:
    """Run ``step`` concurrently for the sales and listings datasets."""
    return dict(
        zip(
            DATASETS,
            run_concurrently(spark, [partial(step, dataset) for dataset in DATASETS]),
        )
    )
