"""Helpers for submitting independent Spark jobs concurrently."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from functools import wraps
from threading import Lock
from typing import Any, TypeVar, cast

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_THREADS = 8


def map_concurrently(
    spark: SparkSession, func: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply ``func`` to each item in a thread pool and return the results in input order.

    Fitting a model runs a long sequence of short Spark jobs, so a single fit leaves most of a cluster idle.
    Threads inherit the caller's scratch directory, job group and tags, so their jobs are cancelled with the caller's.
    """
    with ThreadPoolExecutor(MAX_THREADS) as pool:
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(func), item
            )
            for item in items
        ]
        return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps concurrently and return their results in input order."""
    return map_concurrently(spark, lambda step: step(), steps)


def computed_once(method: Callable[[Any], Result]) -> Result:
    """Thread-safe variant of ``functools.cached_property``: concurrent callers share a single computation."""
    name = method.__name__

    @wraps(method)
    def getter(instance: Any) -> Result:
        cache = vars(instance)
        with cache.setdefault(f"_{name}_lock", Lock()):
            if name not in cache:
                cache[name] = method(instance)
        return cache[name]

    return cast(Result, property(getter))
