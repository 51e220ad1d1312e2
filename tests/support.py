"""Helpers that write small catalogs and compare Spark's results with expected rows."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Mapping, Sequence
from decimal import Decimal
from pathlib import Path
from uuid import uuid4

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from reelmart import statements
from reelmart.sources.schemas import CATALOG_SCHEMAS, SOURCE_TABLES

_ZERO = Decimal("0.0")
_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    "decimal(3,1)": pa.decimal128(3, 1),
}
_PYTHON_TYPES = {
    "string": str,
    "int": int,
    "decimal(3,1)": lambda text: Decimal(text) + _ZERO,
}
_SPARK_TYPES = {"varchar": "string", "integer": "int"}


def write_catalog(catalog_dir: Path, tables: Mapping[str, Sequence[tuple]]) -> str:
    """Write each catalog table as Parquet; tables missing from `tables` are written empty."""
    catalog_dir.mkdir(parents=True, exist_ok=True)
    for name, ddl in CATALOG_SCHEMAS.items():
        columns = [column.split(" ") for column in ddl.split(", ")]
        schema = pa.schema([(column, _ARROW_TYPES[dtype]) for column, dtype in columns])
        rows = [
            dict(zip(schema.names, row, strict=True)) for row in tables.get(name, [])
        ]
        pq.write_table(
            pa.Table.from_pylist(rows, schema), catalog_dir / f"{name}.parquet"
        )
    return str(catalog_dir)


def run_reference_sql(name: str, catalog_dir: str) -> duckdb.DuckDBPyRelation:
    """Run the named reference query in DuckDB against a catalog directory."""
    connection = duckdb.default_connection()
    for table in CATALOG_SCHEMAS:
        path = Path(catalog_dir, f"{table}.parquet")
        if path.exists():
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(table)
    return connection.sql(statements.compose_query(name))


def get_reference_columns(name: str, catalog_dir: str) -> list[tuple[str, str]]:
    """Return the reference query's schema as (column name, Spark type name) pairs."""
    result = run_reference_sql(name, catalog_dir)
    types = [str(dtype).lower() for dtype in result.types]
    return [
        (col, _SPARK_TYPES.get(dtype, dtype))
        for col, dtype in zip(result.columns, types)
    ]


def get_accepted_rows(catalog_dir: str) -> dict[str, list[tuple]]:
    """Parse the raw lines that pass load validation into typed rows, keyed by source table."""
    rejected = {
        row[0]
        for row in run_reference_sql("load_checked_sources", catalog_dir).fetchall()
    }
    tables = {name: [] for name in SOURCE_TABLES}
    for line in pq.read_table(Path(catalog_dir, "dump_lines.parquet")).to_pylist():
        name = line["source_name"]
        if name in tables and line["line_no"] > 1 and line["line_id"] not in rejected:
            fields = zip(
                line["line_text"].split("\t"), SOURCE_TABLES[name].columns.values()
            )
            row = [
                None if text == "\\N" else _PYTHON_TYPES[dtype](text)
                for text, dtype in fields
            ]
            tables[name].append(tuple(row))
    return tables


def plan_of(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def count_spark_jobs(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run an action and return the number of Spark jobs it triggers."""
    sc, job_group = spark.sparkContext, uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    return len(sc.statusTracker().getJobIdsForGroup(job_group))


def max_partition_share(df: DataFrame) -> float:
    """Return the fraction of rows in the largest output partition."""
    partition_counts_df = (
        df.selectExpr("spark_partition_id() AS task").groupBy("task").count()
    )
    counts = [row_count for _, row_count in partition_counts_df.collect()]
    return max(counts) / sum(counts)


def _sort_key(row: Sequence) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [value for value in row if isinstance(value, float)]


def _values_match(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-12)
    return actual == expected


def assert_rows(
    actual: DataFrame | Iterable[Sequence], expected: Iterable[Sequence]
) -> None:
    """Assert that rows match in any order, including duplicates, with a tolerance for floats."""
    rows = sorted(
        actual.collect() if isinstance(actual, DataFrame) else actual, key=_sort_key
    )
    expected_rows = sorted(expected, key=_sort_key)
    for left, right in zip(rows, expected_rows):
        assert len(left) == len(right) and all(
            map(_values_match, left, right)
        ), f"{left} != {right}"
    assert len(rows) == len(
        expected_rows
    ), f"{len(rows)} rows instead of {len(expected_rows)}"


def assert_matches_sql(df: DataFrame, name: str, catalog_dir: str) -> None:
    """Assert that the DataFrame's columns, types and rows match the named reference query."""
    assert df.dtypes == get_reference_columns(name, catalog_dir), df.dtypes
    assert_rows(df, run_reference_sql(name, catalog_dir).fetchall())
