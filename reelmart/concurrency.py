"""Helpers for running independent Spark actions concurrently."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from concurrent.futures import Future, ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Key = TypeVar("Key")
Result = TypeVar("Result")

MAX_CONCURRENT_ACTIONS = 16


def run_concurrently(
    spark: SparkSession, action: Callable[[Key], Result], keys: Iterable[Key]
) -> dict[Key, Result]:
    """Run ``action`` for each key concurrently, so small jobs use cores left idle by large ones.

    Waits for all actions to finish before raising the first failure.
    """
    keys = list(keys)
    if len(keys) < 2:
        return {key: action(key) for key in keys}
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), key) for key in keys
        ]
    return {key: future.result() for key, future in zip(keys, futures)}


def once_per_key(action: Callable[[Key], Result]) -> Callable[[Key], Result]:
    """Memoize ``action`` across threads: the first caller for a key runs it while others block."""
    cache: dict[Key, Future[Result]] = {}

    def get_or_compute(key: Key) -> Result:
        future: Future[Result] = Future()
        if cache.setdefault(key, future) is future:
            try:
                future.set_result(action(key))
            except BaseException as error:
                future.set_exception(error)
        return cache[key].result()

    return get_or_compute
