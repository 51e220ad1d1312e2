"""Silver to the warehouse: load stored tables and individual DataFrames into a target."""

from __future__ import annotations

import hashlib
import logging
from collections.abc import Mapping, Sequence
from itertools import count
from uuid import uuid4

from pyspark.sql import DataFrame

from reelmart.concurrency import run_concurrently
from reelmart.operators.frames import create_literal_df, row_counts
from reelmart.plans.build import get_completed_build_id
from reelmart.sources import storage
from reelmart.sources.journal import Journal, get_last_run, get_completed_steps
from reelmart.sources.targets import Target
from reelmart.warehouse.star import STAR_TABLES, open_silver

WRITE_MODES = ("replace", "append", "fail")

# A manifest maps the name of a table in the silver directory to its name in the target.
FULL_MANIFEST = {name: name for name in STAR_TABLES}

_NO_TABLE = "none"

_log = logging.getLogger(__name__)


class PublishError(RuntimeError):
    """Raised when a load cannot continue without losing or duplicating rows."""


def write_table(
    target: Target,
    df: DataFrame,
    table: str,
    mode: str = "append",
    limit: int | None = None,
    order_by: Sequence[str] = (),
) -> bool:
    """Write ``df`` under the lower-cased table name and return whether the write was accepted.

    The write is rejected, leaving the table unchanged, if the table exists in ``fail`` mode or has
    different columns in ``append`` mode. With a ``limit``, only the first rows by ``order_by`` are
    written. Errors during an accepted write are propagated.
    """
    if mode not in WRITE_MODES:
        raise ValueError(f"mode must be one of {', '.join(WRITE_MODES)}, not {mode!r}")
    table = table.lower()
    if limit is not None:
        df = df.orderBy(*order_by or df.columns).limit(limit)
    if mode == "replace" or table not in target:
        target.replace(table, df)
    elif mode == "append" and set(df.columns) == set(target.read(table).columns):
        target.append(table, df)
    else:
        _log.warning(
            "Refused to write to the existing table %s in mode %s", table, mode
        )
        return False
    return True


def _compute_digest(value: object) -> str:
    return hashlib.sha256(str(value).encode()).hexdigest()[:16]


def _load_table_idempotently(
    target: Target,
    journal: Journal,
    table: str,
    df: DataFrame,
    source_count: int,
    fingerprint: str,
    mode: str,
) -> tuple[str, int, int]:
    """Load one table idempotently; return its status, loaded row count and final row count.

    The journal records the initial row count, then each attempt with its ``source_count`` and file
    ``fingerprint``. On restart, the target completes any partial append, after which the row count
    shows whether the last attempt was committed. A new or replaced table is simply rewritten.
    """
    start_step = f"{table}.rows_before"
    end_step = f"{table}.rows_after"
    if start_step not in journal:
        is_append = mode == "append" and table in target
        journal.record(
            start_step, str(target.row_count(table)) if is_append else _NO_TABLE
        )
    is_new = journal.note(start_step) == _NO_TABLE
    rows_before = 0 if is_new else int(journal.note(start_step))
    attempt_count = next(i for i in count() if f"{table}.attempt{i}" not in journal)
    attempt_id = (
        journal.note(f"{table}.attempt{attempt_count - 1}") if attempt_count else ""
    )
    if end_step not in journal:
        if attempt_id and not is_new:
            target.finish_append(table, attempt_id)
        if is_new or not attempt_id or target.row_count(table) == rows_before:
            attempt_id = f"{source_count}-{fingerprint}-{uuid4().hex}"
            journal.record(f"{table}.attempt{attempt_count}", attempt_id)
            if is_new:
                target.replace(table, df)
            else:
                target.append(table, df, attempt_id)
        actual_count = target.row_count(table)
        expected_count = rows_before + int(attempt_id.partition("-")[0])
        if actual_count != expected_count:
            raise PublishError(
                f"{table} holds {actual_count} rows after its load, not {expected_count}"
            )
        journal.record(end_step, str(actual_count))
        _log.info("Loaded %d rows into %s", actual_count - rows_before, table)
    rows_after = int(journal.note(end_step))
    return (
        "loaded" if attempt_id.split("-")[1] == fingerprint else "outdated",
        rows_after - rows_before,
        rows_after,
    )


def _open_journal(
    silver_dir: str,
    target: Target,
    tables: Mapping[str, str],
    mode: str,
    fingerprint: str,
) -> Journal:
    """Open the journal for this load, raising if that would abandon an interrupted append."""
    journal_dir = f"{silver_dir}/_loads/{_compute_digest(target.address)}"
    # A replace starts over if the files have changed. An append must not: it would duplicate rows.
    load_id = f"{mode}-{_compute_digest((sorted(tables.items()), mode == 'replace' and fingerprint))}"
    run_id, is_complete = get_last_run(target.spark, journal_dir) or ("", True)
    interrupted_load_id = "" if is_complete else run_id.partition("-")[2]
    if interrupted_load_id.startswith("append") and interrupted_load_id != load_id:
        started_tables = {
            step.rpartition(".")[0]
            for step in get_completed_steps(target.spark, journal_dir, run_id)
        }
        if (
            at_risk_tables := started_tables
            - {""}
            - (set(tables.values()) if mode == "replace" else set())
        ):
            raise PublishError(
                f"an append to {', '.join(sorted(at_risk_tables))} has stopped; publish its manifest again"
                " or replace these tables before any other load"
            )
    return Journal(target.spark, journal_dir, load_id)


def publish(
    silver_dir: str,
    target: Target,
    manifest: Mapping[str, str] = FULL_MANIFEST,
    mode: str = "append",
) -> DataFrame:
    """Append to or replace each manifest entry's target table; return one report row per entry.

    An entry without files is skipped and reported as ``missing``. A failed write fails the job,
    and the next call with the same manifest resumes with the pending entries. If an entry was
    appended before the interruption and its files have changed since, it is reported as
    ``outdated`` instead of ``loaded``. Until an interrupted append completes, other loads from the
    same directory to the target are rejected unless they replace every table it affected.
    """
    if mode not in ("append", "replace"):
        raise ValueError(f"mode must be append or replace, not {mode!r}")
    tables = {
        entry.removesuffix(".parquet"): table.lower()
        for entry, table in manifest.items()
    }
    if len(set(tables.values())) < len(manifest):
        raise ValueError("each manifest entry needs a file and a table of its own")
    spark = target.spark
    silver = open_silver(spark, silver_dir)
    available_entries = [entry for entry in tables if silver.has_files(entry)]
    get_completed_build_id(spark, silver_dir, available_entries)
    for entry in sorted(tables.keys() - available_entries):
        _log.warning("Skipped %s, which has no files", silver.path(entry))
    source_counts = row_counts({entry: silver[entry] for entry in available_entries})
    fingerprints = run_concurrently(
        spark,
        lambda name: storage.fingerprint_files(spark, [silver.path(name)]),
        available_entries,
    )

    with _open_journal(
        silver.root, target, tables, mode, str(sorted(fingerprints.items()))
    ) as journal:

        def load_entry(entry: str) -> tuple[str, int, int]:
            source_args = silver[entry], source_counts[entry], fingerprints[entry]
            return _load_table_idempotently(
                target, journal, tables[entry], *source_args, mode
            )

        results = run_concurrently(spark, load_entry, available_entries)

    report = [
        (name, *results.get(entry, ("missing", None, None)))
        for entry, name in tables.items()
    ]
    return create_literal_df(
        spark,
        report,
        "table_name string, status string, source_rows bigint, target_rows bigint",
    )


def get_table_row_counts(target: Target) -> DataFrame:
    """Return the row count of each table in the target."""
    counts = run_concurrently(target.spark, target.row_count, target.table_names())
    return create_literal_df(
        target.spark, counts.items(), "table_name string, row_count bigint"
    )
