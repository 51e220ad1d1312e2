"""CSV exports for spreadsheets and other tools, using RFC 4180 quoting."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_FORMAT = {"header": True, "escape": '"', "encoding": "UTF-8"}

# Spark reads both quoted and unquoted empty fields as null unless nullValue is overridden.
_UNUSED_NULL_TOKEN = chr(0xFFFF)


def read_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read a CSV export, distinguishing nulls from empty strings."""
    return spark.read.csv(
        path, schema, multiLine=True, nullValue=_UNUSED_NULL_TOKEN, **_FORMAT
    )


def write_csv(df: DataFrame, output_dir: str, name: str) -> DataFrame:
    """Overwrite ``<name>.csv`` in ``output_dir`` and return the data read back from it.

    Each partition is written as a file with a header; file name order preserves the sort order.
    Leading and trailing whitespace, which Spark's writer trims by default, is preserved.
    """
    path = f"{output_dir}/{name}.csv"
    df.write.csv(
        path,
        mode="overwrite",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        **_FORMAT,
    )
    return read_csv(df.sparkSession, path, df.schema)
