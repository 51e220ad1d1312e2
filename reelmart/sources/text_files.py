"""The catalog's export format: UTF-8 TSV with a header, no quoting, and ``\\N`` for null.

Files are read as plain text and parsed here. Spark's CSV reader would silently drop blank lines,
read empty strings as null and accept numbers such as ``+1`` or ``7.25``, altering the results.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    asc_nulls_first,
    coalesce,
    col,
    explode,
    expr,
    regexp_extract,
    split,
    when,
)

from reelmart.operators.frames import create_literal_df, union_all
from reelmart.operators.joins import broadcast_if_small
from reelmart.sources import storage
from reelmart.sources.schemas import FEED_SCHEMAS, SOURCE_TABLES, SourceTable
from reelmart.sources.scratch import materialize

NULL_TOKEN = r"\N"
LINES_PER_FILE = 1_000_000

_NUMBER_FORMATS = {
    "int": r"\A-?[0-9]+\z",
    "decimal(3,1)": r"\A-?[0-9]{1,2}(\.[0-9])?\z",
}
_SOURCE_NAME_PATTERN = re.compile(r"(?:source_name=)?([a-z]+)[._]([a-z]+)\b")
_FILE_NAME_INDEX = "index.parquet"
_MAX_BROADCAST_SPLITS = 1_000_000


def filter_data_lines(lines: DataFrame) -> DataFrame:
    """Return the lines from known sources, excluding headers."""
    return lines.filter(col("source_name").isin(*SOURCE_TABLES)).filter("line_no != 1")


def with_fields(lines: DataFrame) -> DataFrame:
    """Add the ``fields`` array column required by the other expressions in this module."""
    # Without explode, the optimizer would inline the split at every reference in a later filter.
    return lines.withColumn("fields", explode(array(split("line_text", "\t"))))


def _raw_field_sql(table: SourceTable, column: str) -> str:
    return f"nullif(get(fields, {list(table.columns).index(column)}), r'{NULL_TOKEN}')"


def typed_field(table: SourceTable, column: str) -> Column:
    """Extract a column from a well-formed line and cast it to its declared type."""
    return expr(f"try_cast({_raw_field_sql(table, column)} AS {table.columns[column]})")


def is_well_formed(table: SourceTable) -> Column:
    """Check that a line has the expected field count and each number is valid for its type."""
    conditions = [f"size(fields) <=> {len(table.columns)}"]
    for column, dtype in table.columns.items():
        if dtype in _NUMBER_FORMATS:
            field = _raw_field_sql(table, column)
            check_sql = f"{field} RLIKE r'{_NUMBER_FORMATS[dtype]}' AND try_cast({field} AS {dtype})"
            conditions.append(f"({field} IS NULL OR {check_sql} IS NOT NULL)")
    return expr(" AND ".join(conditions))


def write_files(
    lines: DataFrame, root: str, lines_per_file: int = LINES_PER_FILE
) -> None:
    """Write a DataFrame of lines as text files in a new directory, partitioned by source.

    Large files are split into parts that are written in parallel, each with its own header.
    File names come from the data and may not be valid in a path, so each file's directory is named
    after a hash of the name. A small index under ``root`` maps the hashes back to the names.
    """
    partition_columns = ["source_name", "file", "part"]
    data_lines = filter_data_lines(lines).selectExpr(
        "*", "md5(file_name) AS file", f"line_no div {lines_per_file} AS part"
    )
    body = data_lines.select(*partition_columns, "line_no", "line_text")
    header = coalesce(
        *[
            when(col("source_name") == name, "\t".join(table.columns))
            for name, table in SOURCE_TABLES.items()
        ]
    )
    headers = body.select(*partition_columns).distinct().withColumn("line_text", header)
    (
        body.unionByName(headers, allowMissingColumns=True)
        .repartition(*partition_columns)
        .sortWithinPartitions(*partition_columns, asc_nulls_first("line_no"))
        .drop("line_no")
        .write.partitionBy(*partition_columns)
        .text(root, lineSep="\n")
    )
    index_df = (
        lines.select("file_name")
        .distinct()
        .selectExpr("md5(file_name) AS file", "file_name")
    )
    index_df.write.parquet(f"{root}/{_FILE_NAME_INDEX}")


def _find_source_paths(spark: SparkSession, root: str) -> dict[str, list[str]]:
    paths: dict[str, list[str]] = {}
    for entry in storage.list_names(spark, root):
        match = _SOURCE_NAME_PATTERN.match(entry)
        if match and (source := "_".join(match.groups())) in SOURCE_TABLES:
            paths.setdefault(source, []).append(f"{root}/{entry}")
    return paths


def _with_file_name(splits: DataFrame, root: str) -> DataFrame:
    """Add ``file_name`` from the :func:`write_files` index, or from ``path`` if there is none."""
    spark = splits.sparkSession
    index_path = f"{root}/{_FILE_NAME_INDEX}"
    if not storage.exists(spark, index_path):
        basename_sql = "url_decode(replace(substring_index(path, '/', -1), '+', '%2B'))"
        return splits.selectExpr("*", f"{basename_sql} AS file_name")
    keyed_splits = splits.withColumn(
        "file", regexp_extract("path", "/file=([0-9a-f]+)/part=", 1)
    )
    index_df = spark.read.schema("file string, file_name string").parquet(index_path)
    return keyed_splits.join(index_df, "file", "left")


def read_files(spark: SparkSession, root: str, line_sep: str = "\n") -> DataFrame:
    """Read the export files under ``root`` as a DataFrame of lines, numbered by path and offset.

    Files and directories are matched to a source by name, such as ``title_basics/`` or
    ``title.basics.tsv.gz``. Large files are read in splits. Line counts, aggregated to one row per
    split, are then used to derive each line's per-file ``line_no`` and global ``line_id``.
    """
    source_dfs = [
        spark.read.text(paths, lineSep=line_sep, recursiveFileLookup=True).selectExpr(
            f"'{source}' AS source_name",
            "_metadata.file_path AS path",
            "_metadata.file_block_start AS start",
            "xxhash64(_metadata.file_path, _metadata.file_block_start) AS split",
            "monotonically_increasing_id() AS slot",
            "value AS line_text",
        )
        for source, paths in _find_source_paths(spark, root).items()
    ]
    if not source_dfs:
        return create_literal_df(spark, [], FEED_SCHEMAS["dump_lines"])
    lines = materialize(union_all(source_dfs), partition_by="source_name")
    offset_template = "sum(count(*)) OVER ({}) - count(*) - min(slot) + 1"
    splits = lines.groupBy("path", "start", "split").agg(
        expr(offset_template.format("ORDER BY path, start")).alias("id_shift"),
        expr(offset_template.format("PARTITION BY path ORDER BY start")).alias(
            "no_shift"
        ),
    )
    split_lookup = materialize(
        _with_file_name(splits, root).drop("path", "start", "file")
    )
    return lines.join(
        broadcast_if_small(split_lookup, _MAX_BROADCAST_SPLITS), "split"
    ).selectExpr(
        "slot + id_shift AS line_id",
        "source_name",
        "file_name",
        "slot + no_shift AS line_no",
        "line_text",
    )


def open_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read raw lines from a Parquet table or a directory of export files.

    A directory with no export files raises an error, because loading it would empty every table.
    """
    if path.rstrip("/").endswith(".parquet"):
        return spark.read.schema(FEED_SCHEMAS["dump_lines"]).parquet(path)
    if not _find_source_paths(spark, path):
        raise FileNotFoundError(f"no export files in {path}")
    return read_files(spark, path)
