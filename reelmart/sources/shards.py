"""Key-based table sharding, so that key lookups avoid a full table scan.

Rows are hash-partitioned by key and sorted by key within each shard. Lookups of a few keys benefit
from partition pruning, while lookups of many keys in a narrow range, such as the latest IDs, skip
the Parquet pages outside that range.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, isnull, lit, pmod, xxhash64

SHARD_COLUMN = "shard_no"
NUM_SHARDS = 16


def _shard_id(key: str) -> Column:
    return pmod(xxhash64(key), lit(NUM_SHARDS)).cast("int")


def repartition_by_shard(df: DataFrame, key: str) -> DataFrame:
    """Rebalance and sort for a write partitioned by :data:`SHARD_COLUMN`, splitting large shards."""
    sharded_df = df.withColumn(SHARD_COLUMN, _shard_id(key)).hint(
        "rebalance", SHARD_COLUMN
    )
    return sharded_df.sortWithinPartitions(SHARD_COLUMN, key)


def key_bounds_aggregates(key: str) -> list[Column]:
    """Return aggregates for the min key (``first``), max key (``last``) and distinct ``shards``."""
    shards = collect_set(_shard_id(key))
    return [F.min(key).alias("first"), F.max(key).alias("last"), shards.alias("shards")]


def build_pruning_filter(lookup: DataFrame | Observation, key: str) -> Column:
    """Build a pushdown filter for a sharded table that matches at least the keys in ``lookup``.

    If :func:`key_bounds_aggregates` was observed while the keys were written, pass the
    ``Observation`` to avoid scanning them again.
    """
    bounds = (
        lookup.get
        if isinstance(lookup, Observation)
        else lookup.agg(*key_bounds_aggregates(key)).first()
    )
    in_range = col(key).between(lit(bounds["first"]), lit(bounds["last"])) | isnull(key)
    return col(SHARD_COLUMN).isin(bounds["shards"]) & in_range
