"""Directory listing and marker file utilities for any Hadoop-compatible file system."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

_MAX_FILES_TO_MEASURE = 64


def _resolve_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including the file system scheme."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether the path exists and is a file."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.isFile(hadoop_path)


def input_size_exceeds(df: DataFrame, max_bytes: int) -> bool:
    """Return whether the input files exceed ``max_bytes`` in total or are too many to measure."""
    files = df.inputFiles()
    if len(files) > _MAX_FILES_TO_MEASURE:
        return True
    resolved = (_resolve_path(df.sparkSession, unquote(file)) for file in files)
    return (
        sum(fs.getFileStatus(hadoop_path).getLen() for fs, hadoop_path in resolved)
        > max_bytes
    )


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def write_marker(spark: SparkSession, path: str) -> None:
    """Create a marker file. It is empty, so readers can never see a partial write."""
    fs, hadoop_path = _resolve_path(spark, path)
    fs.create(hadoop_path).close()


def move_file(spark: SparkSession, source: str, destination: str) -> None:
    """Move a file to an unused path on the same file system."""
    fs, source_path = _resolve_path(spark, source)
    if not fs.rename(source_path, _resolve_path(spark, destination)[1]):
        raise OSError(f"could not move {source} to {destination}")


def _create_unique_dir(spark: SparkSession, parent: str):
    fs, dir_path = _resolve_path(
        spark, f"{parent}/reelmart-intermediates-{uuid4().hex}"
    )
    fs.mkdirs(dir_path)
    return fs, dir_path


def create_application_dir(spark: SparkSession, parent: str) -> str:
    """Create a uniquely named directory that is deleted when the application exits."""
    fs, dir_path = _create_unique_dir(spark, parent)
    fs.deleteOnExit(dir_path)
    return dir_path.toString()


@contextmanager
def temporary_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Create a uniquely named directory that is deleted when the block exits."""
    fs, dir_path = _create_unique_dir(spark, parent)
    try:
        yield dir_path.toString()
    finally:
        fs.delete(dir_path, True)


def fingerprint_files(spark: SparkSession, paths: Sequence[str]) -> str:
    """Hash the path, size and modification time of every file under ``paths`` without opening it."""
    if not paths:
        return "0"
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(list(paths))
    )
    digest_sql = "hex(coalesce(bit_xor(xxhash64(path, length, modificationTime)), 0))"
    return files.selectExpr(digest_sql).first()[0]
