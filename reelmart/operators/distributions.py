"""Exact quantiles and histograms of integers, computed from frequency tables.

A frequency table has one row per distinct value with its count. For counts and spans it stays
small regardless of the input size, so window functions over it are safe.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr


def with_running_counts(
    frequencies: DataFrame,
    group_columns: Sequence[str],
    value_column: str,
    count_column: str,
) -> DataFrame:
    """Add the cumulative and total counts per group that :func:`quantile` requires."""
    window = Window.partitionBy(*group_columns)
    return frequencies.withColumns(
        {
            "_reached": F.sum(count_column).over(window.orderBy(value_column)),
            "_total": F.sum(count_column).over(window),
        }
    )


def quantile(value_column: str, fraction: float) -> Column:
    """Build an aggregate for the linearly interpolated value at position ``fraction * (n - 1)``."""
    position = f"{fraction}D * (_total - 1)"
    lower = f"min({value_column}) FILTER (WHERE _reached > floor({position}))"
    upper = f"min({value_column}) FILTER (WHERE _reached > ceil({position}))"
    return expr(f"{lower} + ({upper} - {lower}) * max({position} % 1)")


def histogram(
    frequencies: DataFrame, value_column: str, count_column: str, bins: int
) -> DataFrame:
    """Compute an equal-width histogram from the minimum to the maximum, including empty bins.

    Each bin includes its lower edge, and the last also its upper edge. A single distinct value is
    centred in a range of width 1. Edges are doubled so that binning needs only integer arithmetic.
    """
    min_value = f"min({value_column}) OVER ()"
    max_value = f"max({value_column}) OVER ()"
    with_range = frequencies.selectExpr(
        f"2L * {value_column} AS doubled",
        count_column,
        f"2L * {min_value} - int({min_value} = {max_value}) AS low",
        f"greatest(2L * ({max_value} - {min_value}), 2) AS width",
    )
    binned = with_range.selectExpr(
        "*",
        f"least((doubled - low) * {bins} div width + 1, {bins}) AS own_bin",
        f"explode(sequence(1, {bins})) AS bin_no",
    )
    return binned.groupBy("bin_no").agg(
        expr(f"max(low * {bins} + (bin_no - 1) * width) / {2 * bins} AS lower_edge"),
        expr(f"max(low * {bins} + bin_no * width) / {2 * bins} AS upper_edge"),
        expr(f"sum(if(own_bin = bin_no, {count_column}, 0)) AS {count_column}"),
    )
