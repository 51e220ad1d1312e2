"""Labeled bands for binning years, season counts and episode counts."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, pmod, when

# Each label maps to its inclusive upper bound; the last band is unbounded.
TV_ERAS = {
    "Classic Era": 1979,
    "Cable Era": 1999,
    "Quality Era": 2012,
    "Streaming Era": None,
}
PERIODS = {"Before 2000": 1999, "2000-2009": 2009, "2010-2019": 2019, "2020+": None}
LONGEVITIES = {"mini": 1, "short": 3, "medium": 6, "long": None}
SEASON_LENGTHS = {"very short": 5, "short": 10, "medium": 19, "long": None}


def band(column: str, bands: Mapping[str, int | None]) -> Column:
    """Return the label of the first matching band, or null if the value is null."""
    value = col(column)
    labels = [
        when(value.isNotNull() if upper_bound is None else value <= upper_bound, label)
        for label, upper_bound in bands.items()
    ]
    return coalesce(*labels)


def decade(year_col: str) -> Column:
    """Round the year down to the start of its decade."""
    return col(year_col) - pmod(year_col, lit(10))
