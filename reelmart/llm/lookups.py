"""Join large DataFrames with narrow, materialized lookup tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from reelmart.operators.joins import get_hot_keys, join_lookup

BROADCAST_ROWS_SETTING = "spark.reelmart.llm.broadcastRows"
DEFAULT_BROADCAST_ROWS = 500_000


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether a narrow table is within the broadcast row limit. Triggers a count."""
    max_rows = df.sparkSession.conf.get(
        BROADCAST_ROWS_SETTING, str(DEFAULT_BROADCAST_ROWS)
    )
    return df.count() <= int(max_rows)


def look_up(
    df: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a possibly skewed DataFrame with a materialized table that has one narrow row per key.

    A lookup table within the row limit is broadcast to avoid shuffling ``df``. Otherwise both
    sides are shuffled and hot keys are salted.
    """
    if fits_broadcast(lookup_df):
        return df.join(broadcast(lookup_df), list(join_keys), how)
    return join_lookup(df, lookup_df, join_keys, how, get_hot_keys(df, join_keys[0]))
