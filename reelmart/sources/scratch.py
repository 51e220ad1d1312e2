"""Working space in the shared folder that the cluster names in ``spark.checkpoint.dir``.

Intermediate results are written there as Parquet. They outlive any executor, and the planner
sees their real size when it decides whether a join side is small enough to broadcast.
"""

from __future__ import annotations

import re
import tempfile
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from reelmart.sources import storage

SCRATCH_DIR_SETTING = "spark.checkpoint.dir"

_application_dirs: dict[tuple[str, str], str] = {}
_scoped_scratch_dir: ContextVar[str | None] = ContextVar(
    "short_lived_folder", default=None
)


def get_scratch_root(spark: SparkSession) -> str:
    """Return the shared scratch directory. Only local mode falls back to a temporary directory."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get(SCRATCH_DIR_SETTING, None) or sc.getCheckpointDir()
    if configured_dir:
        return configured_dir.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            f"set {SCRATCH_DIR_SETTING} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="reelmart-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique scratch path for a job that has no configured output location."""
    return f"{get_scratch_root(spark)}/reelmart-{purpose}-{uuid4().hex}"


def _get_intermediates_dir(spark: SparkSession) -> str:
    if scoped_dir := _scoped_scratch_dir.get():
        return scoped_dir
    scratch_root = get_scratch_root(spark)
    cache_key = (spark.sparkContext.applicationId, scratch_root)
    if cache_key not in _application_dirs:
        _application_dirs[cache_key] = storage.create_application_dir(
            spark, scratch_root
        )
    return _application_dirs[cache_key]


def _write_and_reload(
    folder: str, df: DataFrame, partition_by: str | None = None
) -> DataFrame:
    path = f"{folder}/{uuid4().hex}"
    df.write.parquet(path, partitionBy=partition_by)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def short_lived_intermediates(
    spark: SparkSession,
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """On exit, delete the intermediates that this thread materialized inside the block.

    Yields a function for materializing results that must outlive the block.
    """
    materialize_in_outer_scope = partial(
        _write_and_reload, _get_intermediates_dir(spark)
    )
    with storage.temporary_folder(spark, get_scratch_root(spark)) as scoped_dir:
        token = _scoped_scratch_dir.set(scoped_dir)
        try:
            yield materialize_in_outer_scope
        finally:
            _scoped_scratch_dir.reset(token)


def materialize(df: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Compute the DataFrame once and truncate its lineage.

    The files are kept until the application or enclosing :func:`short_lived_intermediates` exits.
    """
    return _write_and_reload(_get_intermediates_dir(df.sparkSession), df, partition_by)


def materialize_bucketed(
    df: DataFrame, keys: Sequence[str], num_buckets: int
) -> DataFrame:
    """Like :func:`materialize`, but bucket the DataFrame for repeated joins on ``keys``.

    Those joins then shuffle only the other side. Spark supports bucketing only for tables, so an
    external table is registered temporarily; dropping it leaves the data files in place.
    """
    spark = df.sparkSession
    table = f"reelmart_{uuid4().hex}"
    writer = (
        df.repartition(num_buckets, *keys)
        .write.bucketBy(num_buckets, *keys)
        .sortBy(*keys)
    )
    try:
        writer.saveAsTable(
            table, "parquet", path=f"{_get_intermediates_dir(spark)}/{table}"
        )
        return spark.table(table)
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table}")
