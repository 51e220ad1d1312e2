"""Fixed-point arithmetic for ratings.

Ratings have one decimal place, so they are summed as integer tenths. This keeps results independent
of partition merge order, makes equal means compare equal, and keeps rounding ties exact.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    floor,
    rint,
    shiftright,
    sqrt,
    try_divide,
    when,
)

_WIDE_DECIMAL_TYPE = "decimal(38,0)"


def to_tenths(rating_col: str) -> Column:
    """Convert a rating with one decimal place to integer tenths."""
    return rint(col(rating_col).cast("double") * 10).cast("int")


def mean_rating(tenths_col: str, weight_col: str | None = None) -> Column:
    """Aggregate tenths to a mean on the original rating scale, or null if there are no values."""
    if weight_col is None:
        return try_divide(F.sum(tenths_col), F.count(tenths_col) * 10)
    return try_divide(F.sum(col(tenths_col) * col(weight_col)), F.sum(weight_col) * 10)


def quotient(dividend: Column, divisor: Column) -> Column:
    """Perform integer division, truncating toward zero."""
    return call_function("div", dividend, divisor)


def rounded_quotient(total: Column, count: Column) -> Column:
    """Round ``total / count`` to an integer, ties away from zero; null unless ``count > 0``."""
    rounding_offset = when(total < 0, -count).otherwise(count)
    return when(count > 0, quotient(total * 2 + rounding_offset, count * 2))


def rounded_ratio(total: Column, count: Column, decimals: int) -> Column:
    """Round the ratio of two integers to ``decimals`` places, with ties away from zero."""
    scale = 10**decimals
    return rounded_quotient(total * scale, count) / scale


def stddev_hundredths(count: Column, total: Column, sum_of_squares: Column) -> Column:
    """Compute the sample standard deviation in hundredths, rounded half up, from sums of tenths.

    Uses ``floor(2 * stddev) = isqrt(floor(4 * variance))`` to avoid floating-point error near
    rounding ties.
    """
    decimal_count = count.cast(_WIDE_DECIMAL_TYPE)
    decimal_total = total.cast(_WIDE_DECIMAL_TYPE)
    numerator = decimal_count * sum_of_squares - decimal_total * decimal_total
    twice_stddev = floor(sqrt(quotient(numerator * 400, decimal_count * (count - 1))))
    return when(count > 1, shiftright(twice_stddev + 1, 1))
