"""A directory of named Parquet tables: the catalog, or the bronze, silver or gold layer."""

from __future__ import annotations

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from reelmart.session import apply_defaults
from reelmart.sources import storage
from reelmart.sources.schemas import CATALOG_SCHEMAS

_log = logging.getLogger(__name__)


class IncompleteTableError(RuntimeError):
    """A table is needed whose write has not finished."""


class TableFolder:
    """Tables stored as ``<root>/<name>.parquet``.

    Each table's file listing is cached, so all reads through one instance see the same rows.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schemas: Mapping[str, str] | None = None,
        finished_only: bool = True,
    ) -> None:
        self.spark = apply_defaults(spark)
        self.root = root.rstrip("/")
        self._schemas = dict(schemas or {})
        self._finished_only = finished_only
        self._opened: dict[str, DataFrame] = {}

    def path(self, name: str) -> str:
        """Return the table's storage path."""
        return f"{self.root}/{name}.parquet"

    def has_files(self, name: str) -> bool:
        """Return whether the table has any files, committed or not."""
        return self.is_finished(name) or bool(
            storage.list_names(self.spark, self.path(name))
        )

    def is_finished(self, name: str) -> bool:
        """Return whether the table is a directory with a ``_SUCCESS`` marker, or a single file."""
        path = self.path(name)
        return storage.exists(self.spark, f"{path}/_SUCCESS") or storage.is_file(
            self.spark, path
        )

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._opened:
            if self._finished_only and not self.is_finished(name):
                raise IncompleteTableError(
                    f"{self.path(name)} is missing or half-written"
                )
            reader = self.spark.read
            if name in self._schemas:
                reader = reader.schema(self._schemas[name])
            self._opened[name] = reader.parquet(self.path(name))
        return self._opened[name]

    def write(self, name: str, rows: DataFrame) -> DataFrame:
        """Overwrite the table with ``rows`` and return a DataFrame over the written files."""
        writer = rows.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
        )
        writer.parquet(self.path(name), mode="overwrite", compression="snappy")
        _log.info("Wrote %s", self.path(name))
        self._opened[name] = self.spark.read.schema(rows.schema).parquet(
            self.path(name)
        )
        return self._opened[name]


def open_catalog(spark: SparkSession, root: str) -> TableFolder:
    """Open the source tables and feeds under ``root`` with their declared schemas.

    They are written by external tools, so Spark's ``_SUCCESS`` marker is not required.
    """
    return TableFolder(spark, root, CATALOG_SCHEMAS, finished_only=False)
