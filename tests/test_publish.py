"""Test publishing to a target and the end-to-end load from raw files, including crash recovery."""

from __future__ import annotations

from types import SimpleNamespace
from uuid import uuid4

import duckdb
import pytest
from pyspark.sql import DataFrameWriter

from reelmart.operators.frames import create_literal_df
from reelmart.plans import end_to_end
from reelmart.plans.publish import (
    PublishError,
    get_table_row_counts,
    publish,
    write_table,
)
from reelmart.sources import storage
from reelmart.sources.tables import IncompleteTableError, TableFolder
from reelmart.sources.targets import CatalogTarget, Declaration, JdbcTarget
from reelmart.warehouse.star import STAR_TABLES
from tests.support import (
    get_accepted_rows,
    assert_matches_sql,
    assert_rows,
    write_catalog,
)

ROWS = [(1, "a"), (1, "a"), (None, None)]
SCHEMA = "no int, name string"
MANIFEST = {"first.parquet": "First_Table", "second": "second", "absent": "absent"}


class SimulatedCrash(Exception):
    """Raised to simulate an application crash partway through a job."""


@pytest.fixture
def target(spark, tmp_path) -> CatalogTarget:
    return CatalogTarget(spark, f"test_{uuid4().hex}", str(tmp_path / "target"))


@pytest.fixture
def silver(spark, tmp_path) -> str:
    folder = TableFolder(spark, str(tmp_path / "silver"))
    for name in ("first", "second"):
        folder.write(name, create_literal_df(spark, ROWS, SCHEMA))
    return folder.root


def crash_on_second_table(patch, target, rows_written):
    """Patch writes to the second table to crash after writing `rows_written` rows."""

    def inject_crash(write):
        def write_or_crash(table, rows, *load_id):
            if table != "second":
                return write(table, rows, *load_id)
            if rows_written:
                write(table, rows.limit(rows_written))
            raise SimulatedCrash

        return write_or_crash

    patch.setattr(target, "append", inject_crash(target.append))
    patch.setattr(target, "replace", inject_crash(target.replace))


def test_missing_entries_are_reported_and_completed_loads_append_again(silver, target):
    publish(silver, target, MANIFEST)
    assert_rows(
        publish(silver, target, MANIFEST),
        [
            ("first_table", "loaded", 3, 6),
            ("second", "loaded", 3, 6),
            ("absent", "missing", None, None),
        ],
    )
    publish(silver, target, MANIFEST, mode="replace")
    assert_rows(get_table_row_counts(target), [("first_table", 3), ("second", 3)])


@pytest.mark.parametrize(
    ("earlier_loads", "rows_written"), [(0, 0), (0, 1), (0, 3), (1, 0), (1, 3)]
)
def test_restart_appends_no_duplicates(
    silver, target, monkeypatch, earlier_loads, rows_written
):
    for _ in range(earlier_loads):
        publish(silver, target, MANIFEST)
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        crash_on_second_table(patch, target, rows_written)
        publish(silver, target, MANIFEST)
    publish(silver, target, MANIFEST)
    for table in ("first_table", "second"):
        assert_rows(target.read(table), ROWS * (earlier_loads + 1))


def test_restart_after_source_fix_does_not_reload_other_tables(
    spark, silver, target, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        crash_on_second_table(patch, target, 0)
        publish(silver, target, MANIFEST)
    TableFolder(spark, silver).write(
        "second", create_literal_df(spark, ROWS[:2], SCHEMA)
    )
    publish(silver, target, MANIFEST)
    assert_rows(get_table_row_counts(target), [("first_table", 3), ("second", 2)])


def test_source_changed_after_append_is_reported_as_outdated(
    spark, silver, target, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        crash_on_second_table(patch, target, 0)
        publish(silver, target, MANIFEST)
    TableFolder(spark, silver).write(
        "first", create_literal_df(spark, ROWS[:2], SCHEMA)
    )
    assert ("first_table", "outdated", 3, 3) in publish(
        silver, target, MANIFEST
    ).collect()


def test_interrupted_append_blocks_conflicting_manifest(
    spark, silver, target, monkeypatch
):
    TableFolder(spark, silver).write(
        "third", create_literal_df(spark, [(3, "c")] * 10, SCHEMA)
    )
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        crash_on_second_table(patch, target, 0)
        publish(silver, target, MANIFEST)
    for mode in ("append", "replace"):
        with pytest.raises(PublishError):
            publish(silver, target, {"third": "first_table"}, mode)
    publish(silver, target, MANIFEST)
    report_df = publish(silver, target, {"third": "first_table"})
    assert_rows(report_df, [("first_table", "loaded", 10, 13)])
    assert_rows(get_table_row_counts(target), [("first_table", 13), ("second", 3)])


def test_restart_resumes_append_interrupted_between_file_moves(
    spark, silver, target, monkeypatch
):
    def move_then_crash(*args, move=storage.move_file):
        move(*args)
        raise SimulatedCrash

    TableFolder(spark, silver).write("numbers", spark.range(0, 40, 1, 4))
    publish(silver, target, {"numbers": "numbers"})
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(storage, "move_file", move_then_crash)
        publish(silver, target, {"numbers": "numbers"})
    assert 40 < spark.read.parquet(f"{target.address}/numbers").count() < 80
    assert_rows(
        publish(silver, target, {"numbers": "numbers"}), [("numbers", "loaded", 40, 80)]
    )
    assert_rows(target.read("numbers"), zip([*range(40)] * 2))


def test_restart_raises_on_unexpected_target_row_count(silver, target, monkeypatch):
    publish(silver, target, MANIFEST)
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        crash_on_second_table(patch, target, 1)
        publish(silver, target, MANIFEST)
    with pytest.raises(PublishError):
        publish(silver, target, MANIFEST)
    assert target.row_count("second") == 4


def test_new_application_finds_existing_tables_and_overwrites_partial_ones(
    spark, silver, tmp_path
):
    location = tmp_path / "two words"
    (location / "second" / "_temporary").mkdir(parents=True)
    for _ in range(2):
        target = CatalogTarget(spark, f"test_{uuid4().hex}", str(location))
        publish(silver, target, MANIFEST)
    assert_rows(get_table_row_counts(target), [("first_table", 6), ("second", 6)])
    assert spark.read.parquet(str(location / "second")).count() == 6


def test_incomplete_source_table_fails_the_job(silver, target, tmp_path):
    (tmp_path / "silver" / "absent.parquet" / "_temporary").mkdir(parents=True)
    with pytest.raises(IncompleteTableError):
        publish(silver, target, MANIFEST)


def test_append_matches_columns_by_name_and_rejects_schema_mismatch(spark, target):
    df = create_literal_df(spark, ROWS, SCHEMA)
    assert write_table(target, df, "Mixed_Case", "fail")
    assert write_table(target, df.select("name", "no"), "MIXED_CASE", "append")
    assert not write_table(target, df.toDF("no", "other"), "mixed_case", "append")
    assert_rows(target.read("mixed_case"), ROWS * 2)


def make_fake_jdbc_target(spark, monkeypatch, commits_per_task, **target_kwargs):
    """Return a JDBC target and its in-process DuckDB backend, which records options and SQL."""
    backend = SimpleNamespace(database=duckdb.connect(), options=[], statements=[])

    def insert(writer, url, relation, mode, options):
        backend.options.append(options)
        backend.database.register("sent", writer._df.toArrow())
        union_sql = " UNION ALL ".join(["FROM sent"] * commits_per_task)
        backend.database.execute(f"CREATE TABLE {relation} AS {union_sql}")
        backend.database.unregister("sent")

    def execute(*statements):
        backend.statements += statements
        with backend.database.cursor() as cursor:
            cursor.execute(";".join(["BEGIN", *statements, "COMMIT"]))

    def select(relation):
        return spark.createDataFrame(
            backend.database.sql(f"FROM {relation}").to_arrow_table()
        )

    # The URL and user are dummy values.
    url = "jdbc:postgresql://example.invalid/db"
    target = JdbcTarget(spark, url, {"user": "loader"}, "main", **target_kwargs)
    monkeypatch.setattr(DataFrameWriter, "jdbc", insert)
    monkeypatch.setattr(target, "_execute", execute)
    monkeypatch.setattr(target, "_select", select)
    return target, backend


@pytest.mark.parametrize("commits_per_task", [1, 2])
def test_jdbc_writes_are_batched_and_idempotent_under_task_retries(
    spark, monkeypatch, commits_per_task
):
    target, backend = make_fake_jdbc_target(spark, monkeypatch, commits_per_task)
    df = create_literal_df(spark, ROWS, SCHEMA)
    target.replace("people", df.toDF("old", "columns"))
    target.replace("people", df)
    target.append("people", df.select("name", "no"))

    assert_rows(backend.database.sql("FROM people").fetchall(), ROWS * 2)
    assert target.table_names() == ["people"]
    assert backend.options[0] == {
        "user": "loader",
        "batchsize": "25000",
        "numPartitions": "8",
    }
    assert any("DISTINCT" in sql for sql in backend.statements) == (
        commits_per_task > 1
    )


def test_replace_preserves_and_enforces_declared_types_and_keys(spark, monkeypatch):
    definitions = {"people": Declaration({"no": "SMALLINT NOT NULL"}, key=["no"])}
    target, backend = make_fake_jdbc_target(
        spark, monkeypatch, 1, declarations=definitions
    )
    target.replace("people", create_literal_df(spark, [(1, "a")], SCHEMA))
    target.replace("people", create_literal_df(spark, [(2, "b")], SCHEMA))
    with pytest.raises(duckdb.ConstraintException):
        target.replace("people", create_literal_df(spark, [(3, "c"), (3, "d")], SCHEMA))
    assert backend.database.sql("SELECT *, typeof(no) FROM people").fetchall() == [
        (2, "b", "SMALLINT")
    ]


def test_end_to_end_restart_skips_completed_stages(
    awkward, target, tmp_path, monkeypatch
):
    def crash(*_):
        raise SimulatedCrash

    raw_path = f"{awkward}/dump_lines.parquet"
    work_dir = tmp_path / "work"
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(end_to_end, "validate", crash)
        end_to_end.load_warehouse(raw_path, str(work_dir), target)
    assert target.table_names() == []

    monkeypatch.setattr(end_to_end, "load_checked", crash)
    monkeypatch.setattr(end_to_end, "build_silver", crash)
    end_to_end.load_warehouse(raw_path, str(work_dir), target)
    accepted_dir = write_catalog(tmp_path / "accepted", get_accepted_rows(awkward))
    for table in STAR_TABLES:
        assert_matches_sql(target.read(table), table, accepted_dir)
    checks_df = TableFolder(target.spark, str(work_dir / "validation"))["key_checks"]
    assert_matches_sql(checks_df, "validate_warehouse", accepted_dir)
