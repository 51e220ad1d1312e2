"""Targets for publishing tables: a Spark catalog database or a JDBC database."""

from __future__ import annotations

import json
from abc import ABC, abstractmethod
from collections.abc import Iterator, Mapping, Sequence
from contextlib import closing, contextmanager
from dataclasses import dataclass, field
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, monotonically_increasing_id

from reelmart.sources import storage
from reelmart.sources.scratch import materialize

BATCH_SIZE = 25_000


class Target(ABC):
    """A collection of named tables, uniquely identified by ``address``."""

    spark: SparkSession
    address: str

    @abstractmethod
    def table_names(self) -> list[str]:
        """Return the sorted names of the existing tables."""

    @abstractmethod
    def read(self, table: str) -> DataFrame:
        """Return the table's current rows."""

    @abstractmethod
    def row_count(self, table: str) -> int:
        """Return the table's current row count."""

    @abstractmethod
    def replace(self, table: str, df: DataFrame) -> None:
        """Overwrite the table with ``df``, creating the table if necessary."""

    @abstractmethod
    def append(self, table: str, df: DataFrame, load_id: str | None = None) -> None:
        """Append ``df`` to an existing table, matching columns by name."""

    @abstractmethod
    def finish_append(self, table: str, load_id: str) -> None:
        """Recover an interrupted append so that the table has either all of its rows or none."""

    def __contains__(self, table: str) -> bool:
        return table in self.table_names()


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


class CatalogTarget(Target):
    """Parquet tables in a Spark catalog database, which is created if it does not exist.

    Each table has an explicit path, because Spark would refuse to create a managed table over
    files left behind by an interrupted write.
    """

    def __init__(
        self, spark: SparkSession, database: str, location: str | None = None
    ) -> None:
        self.spark = spark
        self._database = _quote_identifier(database)
        ddl = f"CREATE DATABASE IF NOT EXISTS {self._database}"
        if location is None:
            spark.sql(ddl)
        else:
            spark.sql(
                ddl + " LOCATION {folder}", folder=storage.qualify_path(spark, location)
            )
        self.address = unquote(spark.catalog.getDatabase(self._database).locationUri)
        if spark.conf.get("spark.sql.catalogImplementation") == "in-memory":
            self._register_stored_tables()

    def _register_stored_tables(self) -> None:
        """Register tables from earlier applications, as an in-memory catalog is not persisted."""
        for table in set(storage.list_names(self.spark, self.address)) - set(
            self.table_names()
        ):
            if storage.exists(self.spark, f"{self.address}/{table}/_SUCCESS"):
                path = f"{self.address}/{table}"
                self.spark.catalog.createTable(self._qualified(table), path, "parquet")

    def _qualified(self, table: str) -> str:
        return f"{self._database}.{_quote_identifier(table)}"

    def __contains__(self, table: str) -> bool:
        return self.spark.catalog.tableExists(self._qualified(table))

    def table_names(self) -> list[str]:
        tables = self.spark.sql(f"SHOW TABLES IN {self._database}").collect()
        return sorted(table.tableName for table in tables if not table.isTemporary)

    def read(self, table: str) -> DataFrame:
        return self.spark.table(self._qualified(table))

    def row_count(self, table: str) -> int:
        return self.read(table).count()

    def replace(self, table: str, df: DataFrame) -> None:
        path = f"{self.address}/{table}"
        df.write.saveAsTable(self._qualified(table), "parquet", "overwrite", path=path)

    def _plain_folder(self, table: str) -> str | None:
        """Return the table's location if it is unpartitioned, unbucketed Parquet, else ``None``."""
        describe_df = self.spark.sql(
            f"DESCRIBE TABLE EXTENDED {self._qualified(table)} AS JSON"
        )
        metadata = json.loads(describe_df.first()[0])
        layout_columns = metadata.get("partition_columns") or metadata.get(
            "bucket_columns"
        )
        is_plain_parquet = metadata.get("provider") == "parquet" and not layout_columns
        return metadata["location"] if is_plain_parquet else None

    def _staging(self, load_id: str) -> str:
        return f"{self.address}/_appends/{load_id}"

    def append(self, table: str, df: DataFrame, load_id: str | None = None) -> None:
        """Append ``df``, staging the files first if given a ``load_id`` and a plain Parquet table."""
        if load_id is None or self._plain_folder(table) is None:
            df.write.saveAsTable(self._qualified(table), "parquet", "append")
        else:
            writer = df.to(self.read(table).schema).write
            writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True)
            writer.parquet(self._staging(load_id))
            self.finish_append(table, load_id)

    def finish_append(self, table: str, load_id: str) -> None:
        staging_dir = self._staging(load_id)
        file_names = storage.list_names(self.spark, staging_dir)
        if "_SUCCESS" in file_names:
            table_dir = self._plain_folder(table)
            for name in file_names:
                if name.endswith(".parquet"):
                    storage.move_file(
                        self.spark, f"{staging_dir}/{name}", f"{table_dir}/{name}"
                    )
            self.spark.catalog.refreshTable(self._qualified(table))


@dataclass(frozen=True)
class Declaration:
    """Column definitions and primary key used to create a database table.

    ``columns`` maps column names to DDL such as ``NUMERIC(3,1) NOT NULL``; unlisted columns use
    Spark's default type mapping for the database. ``key`` lists the primary key columns.
    """

    columns: Mapping[str, str] = field(default_factory=dict)
    key: Sequence[str] = ()


class JdbcTarget(Target):
    """Tables in one schema of a relational database such as PostgreSQL or MySQL.

    The caller supplies the URL and connection ``properties``. Executors insert in batches of
    ``batch_size`` rows, using at most ``max_connections`` connections per table. New tables are
    created from their entry in ``declarations``. An existing table with the same columns keeps its
    types, keys and grants: its rows are replaced in a single transaction.
    """

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        properties: Mapping[str, str] | None = None,
        schema: str = "public",
        batch_size: int = BATCH_SIZE,
        max_connections: int = 8,
        declarations: Mapping[str, Declaration] | None = None,
    ) -> None:
        self.spark = spark
        self.address = f"{url} {schema}"
        self._url = url
        self._properties = dict(properties or {})
        self._schema = schema
        self._write_options = {
            "batchsize": str(batch_size),
            "numPartitions": str(max_connections),
        }
        self._declarations = dict(declarations or {})
        self._dialect = spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(url)
        self._quote = self._dialect.quoteIdentifier

    def _qualified(self, table: str) -> str:
        return f"{self._quote(self._schema)}.{self._quote(table)}"

    def _select(self, relation: str) -> DataFrame:
        return self.spark.read.jdbc(self._url, relation, properties=self._properties)

    def _execute(self, *statements: str) -> None:
        """Execute the statements in a single transaction."""
        java = self.spark._jvm.java
        properties = java.util.Properties()
        for name, value in self._properties.items():
            properties.setProperty(name, value)
        with closing(
            java.sql.DriverManager.getConnection(self._url, properties)
        ) as connection:
            connection.setAutoCommit(False)
            try:
                for statement in statements:
                    connection.createStatement().executeUpdate(statement)
            except BaseException:
                connection.rollback()
                raise
            connection.commit()

    def _creation(self, table: str, df: DataFrame) -> str:
        table_def = self._declarations.get(table, Declaration())
        if missing_columns := {*table_def.columns, *table_def.key} - set(df.columns):
            raise ValueError(
                f"{table} has no column {', '.join(sorted(missing_columns))}"
            )
        jdbc_utils = (
            self.spark._jvm.org.apache.spark.sql.execution.datasources.jdbc.JdbcUtils
        )
        default_types = {
            column.name(): jdbc_utils.getJdbcType(column.dataType(), self._dialect)
            for column in df._jdf.schema().fields()
        }
        clauses = [
            f"{self._quote(name)} {table_def.columns.get(name) or dtype.databaseTypeDefinition()}"
            for name, dtype in default_types.items()
        ]
        if table_def.key:
            clauses.append(
                f"PRIMARY KEY ({', '.join(map(self._quote, table_def.key))})"
            )
        return f"CREATE TABLE {self._qualified(table)} ({', '.join(clauses)})"

    def table_names(self) -> list[str]:
        tables = self._select("information_schema.tables")
        schema_tables = tables.filter(col("table_schema") == self._schema).select(
            "table_name"
        )
        return sorted(name for (name,) in schema_tables.collect())

    def read(self, table: str) -> DataFrame:
        return self._select(self._qualified(table))

    def row_count(self, table: str) -> int:
        count_query = (
            f"(SELECT COUNT(*) AS row_count FROM {self._qualified(table)}) counted"
        )
        return int(self._select(count_query).first()[0])

    @contextmanager
    def _staged(self, table: str, df: DataFrame) -> Iterator[str]:
        """Load ``df`` into a new staging table and yield the INSERT that copies it into ``table``.

        Tasks commit independently, so a task retried after losing its executor can insert its rows
        twice. Each row is therefore assigned a unique ID first. The INSERT deduplicates only if
        the row counts differ, which avoids the cost of DISTINCT in the normal case.
        """
        staging_name = f"staging_{uuid4().hex}"
        staging = self._qualified(staging_name)
        indexed_df = materialize(
            df.withColumn("staged_row_id", monotonically_increasing_id())
        )
        columns = ", ".join(map(self._quote, df.columns))
        try:
            indexed_df.write.jdbc(
                self._url, staging, "error", self._properties | self._write_options
            )
            counts_match = self.row_count(staging_name) == indexed_df.count()
            source = (
                staging
                if counts_match
                else f"(SELECT DISTINCT * FROM {staging}) staged"
            )
            yield f"INSERT INTO {self._qualified(table)} ({columns}) SELECT {columns} FROM {source}"
        finally:
            self._execute(f"DROP TABLE IF EXISTS {staging}")

    def replace(self, table: str, df: DataFrame) -> None:
        qualified_name = self._qualified(table)
        if table in self and set(self.read(table).columns) == set(df.columns):
            setup_statements = [f"DELETE FROM {qualified_name}"]
        else:
            setup_statements = [
                f"DROP TABLE IF EXISTS {qualified_name}",
                self._creation(table, df),
            ]
        with self._staged(table, df) as insert_sql:
            self._execute(*setup_statements, insert_sql)

    def append(self, table: str, df: DataFrame, load_id: str | None = None) -> None:
        with self._staged(table, df) as insert_sql:
            self._execute(insert_sql)

    def finish_append(self, table: str, load_id: str) -> None:
        """Do nothing: each append is a single transaction, so no recovery is needed."""
