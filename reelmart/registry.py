"""Query registry: every public function in each package's ``queries`` module, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from reelmart.analytics import queries as analytics
from reelmart.plans import queries as plans
from reelmart.quality import queries as quality
from reelmart.streaming import queries as streaming
from reelmart.updates import queries as updates
from reelmart.warehouse import queries as warehouse

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: query
    for module in (warehouse, quality, analytics, plans, updates, streaming)
    for name, query in inspect.getmembers(module, inspect.isfunction)
    if query.__module__ == module.__name__ and not name.startswith("_")
}
