"""Join helpers that keep tasks balanced when join keys are skewed."""

from __future__ import annotations

from collections.abc import Sequence
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from reelmart.operators.frames import shuffle_partitions
from reelmart.sources import storage
from reelmart.sources.scratch import materialize

# Spark's default broadcast join threshold.
SMALL_TABLE_BYTES = 10 * 2**20

# Approximate row threshold for a hot key. Tables that fit in one input split are not sampled.
HOT_KEY_ROWS = 2_000_000
HOT_TABLE_BYTES = 128 * 2**20
_MAX_SALTED_KEYS = 1_000

# Broadcasting this many key hashes uses about 0.5 GB per executor.
MAX_BROADCAST_HASHES = 10_000_000

_hot_keys_cache: WeakKeyDictionary[DataFrame, dict[str, list]] = WeakKeyDictionary()


def get_hot_keys(rows: DataFrame, column: str) -> list:
    """Return the most frequent hot keys in a stored table's column, for :func:`join_lookup` to salt.

    Keys are estimated from a sample, so errors can affect a join's balance but not its result.
    Results are cached per DataFrame and column.
    """
    cached_keys = _hot_keys_cache.setdefault(rows, {})
    if column not in cached_keys:
        cached_keys[column] = _sample_hot_keys(rows, column)
    return cached_keys[column]


def _sample_hot_keys(rows: DataFrame, column: str) -> list:
    if not storage.input_size_exceeds(rows, HOT_TABLE_BYTES):
        return []
    min_sample_count = 100
    counts = (
        rows.select(column)
        .sample(min_sample_count / HOT_KEY_ROWS, seed=0)
        .groupBy(column)
        .count()
    )
    hot_keys = counts.filter(f"count >= {min_sample_count}").orderBy(desc("count"))
    return [value for value, _ in hot_keys.take(_MAX_SALTED_KEYS)]


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    hot: Sequence = (),
    is_sorted_table: bool = False,
    row_key: str | None = None,
) -> DataFrame:
    """Join a possibly skewed DataFrame to a lookup table with one row per key.

    Adaptive query execution (AQE) splits skewed partitions only if both sides come directly from
    a shuffle and the next operator does not rely on their partitioning. Wrapping the join keys in
    ``greatest(key, key)`` hides the partitioning of the lookup and the result from the planner.

    AQE also measures skew in compressed bytes, so it misses keys whose rows are mostly duplicates.
    In that case, pass the ``hot`` values of the first key to salt their rows by partition id.
    A stored table sorted by the key would have them all in one partition, so ``is_sorted_table``
    salts by row position instead, which is equally stable across task retries. If a unique
    ``row_key`` is given, its hash is the salt, regardless of any skew left by an earlier join.
    """
    wrapped_keys = {key: expr(f"greatest({key}, {key})") for key in keys}
    if not hot:
        return rows.join(lookup.withColumns(wrapped_keys), list(keys), how).withColumns(
            wrapped_keys
        )
    num_salts = when(col(keys[0]).isin(*hot), shuffle_partitions(rows)).otherwise(1)
    salt_source = (
        monotonically_increasing_id() if is_sorted_table else spark_partition_id()
    )
    if row_key:
        salt_source = pmod(xxhash64(row_key), num_salts)
    salted = rows.withColumn("_salt", salt_source % num_salts)
    replicated_lookup = lookup.withColumn(
        "_salt", explode(sequence(lit(0), num_salts - 1))
    )
    return join_lookup(salted, replicated_lookup, [*keys, "_salt"], how).drop("_salt")


def prefilter_by_lookup(rows: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """Drop a large table's unmatched rows before any shuffle, using a broadcast semi join.

    Key hashes can be broadcast even when the full lookup is far too large. If the lookup has too
    many rows even for that, return the input unchanged and leave the filtering to the join.
    """
    if (
        not storage.input_size_exceeds(rows, HOT_TABLE_BYTES)
        or lookup.count() > MAX_BROADCAST_HASHES
    ):
        return rows
    key_hashes = broadcast(lookup.select(xxhash64(key).alias("_wanted")))
    return rows.join(key_hashes, xxhash64(key) == col("_wanted"), "left_semi")


def with_size_stats(filtered_df: DataFrame) -> DataFrame:
    """Give a small filtered DataFrame usable size statistics before a join with a large table.

    The planner estimates a filtered table at its unfiltered size, and would shuffle the other side
    before runtime statistics are available. If the source table is large, the filtered rows are
    materialized first so that the planner can tell whether to broadcast them.
    """
    is_large = storage.input_size_exceeds(filtered_df, SMALL_TABLE_BYTES)
    return materialize(filtered_df) if is_large else filtered_df


def broadcast_if_small(rows: DataFrame, max_rows: int) -> DataFrame:
    """Count the rows and add a broadcast hint if there are at most ``max_rows``."""
    return broadcast(rows) if rows.count() <= max_rows else rows
