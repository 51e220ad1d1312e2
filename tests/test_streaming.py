"""Test streaming jobs with out-of-order and duplicate input, and batch replay after a crash."""

from __future__ import annotations

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import Observation

from reelmart.cli import STREAMS
from reelmart.operators.frames import create_literal_df
from reelmart.sources.schemas import CATALOG_SCHEMAS
from reelmart.sources.scratch import materialize
from reelmart.sources.shards import key_bounds_aggregates
from reelmart.sources.tables import open_catalog
from reelmart.streaming.credits import CollaborationCounts, CreditLoader
from reelmart.streaming.inbox import Inbox, backfill
from reelmart.streaming.ratings import MonthlySnapshot
from reelmart.updates.deliveries import split_round_robin
from tests.awkward import generate_edge_case_tables
from tests.support import (
    assert_matches_sql,
    assert_rows,
    count_spark_jobs,
    write_catalog,
)


def remove_last_batch_commit(root: Path) -> None:
    """Delete the last checkpoint commit to simulate a crash between a batch's write and commit."""
    commits_dir = root / "progress" / "commits"
    last_batch_id = max(int(file.name) for file in commits_dir.glob("[0-9]*"))
    for file in [
        *commits_dir.glob(f"{last_batch_id}*"),
        *commits_dir.glob(f".{last_batch_id}.*"),
    ]:
        file.unlink()


@pytest.mark.parametrize(
    ("stream", "source", "statement", "takes_repeats"),
    [
        ("credits", "title_principals", "stream_load_credits", True),
        ("collaborations", "title_principals", "stream_collaborations", True),
        ("ratings", "title_ratings", "stream_fact_ratings", False),
        ("months", "rating_updates", "stream_monthly_snapshot", True),
    ],
)
def test_stream_output_is_correct_after_each_batch_and_replay(
    spark, awkward, tmp_path, stream, source, statement, takes_repeats
):
    job_dir = tmp_path / "job"
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    job = STREAMS[stream](open_catalog(spark, awkward), str(job_dir))
    file_per_batch_source = Inbox(str(input_dir), batch_bytes=1)
    rows = pq.read_table(f"{awkward}/{source}.parquet")
    chunk_size = len(rows) // 3

    pq.write_table(rows[:chunk_size], input_dir / "a.parquet")
    job.start(file_per_batch_source).awaitTermination()
    tables = generate_edge_case_tables()
    partial_catalog = write_catalog(
        tmp_path / "so_far", tables | {source: tables[source][:chunk_size]}
    )
    assert_matches_sql(job.read(), statement, partial_catalog)

    remove_last_batch_commit(job_dir)
    pq.write_table(rows[2 * chunk_size :], input_dir / "b.parquet")
    pq.write_table(
        rows[0 if takes_repeats else chunk_size : 2 * chunk_size],
        input_dir / "c.parquet",
    )
    restarted_query = job.start(file_per_batch_source)
    restarted_query.awaitTermination()
    assert [progress.batchId for progress in restarted_query.recentProgress] == [
        0,
        1,
        2,
    ]
    assert_matches_sql(job.read(), statement, awkward)


@pytest.mark.parametrize(
    ("job_type", "last_table", "source", "statement"),
    [
        (CollaborationCounts, "pairs", "title_principals", "stream_collaborations"),
        (MonthlySnapshot, "snapshot", "rating_updates", "stream_monthly_snapshot"),
    ],
)
def test_batch_replay_recovers_from_crash_between_table_writes(
    spark, awkward, tmp_path, monkeypatch, job_type, last_table, source, statement
):
    catalog = open_catalog(spark, awkward)
    job = job_type(catalog, str(tmp_path))
    with monkeypatch.context() as patch:
        patch.setattr(getattr(job, last_table), "commit", lambda label, rows: None)
        job.apply(catalog[source], 0)
    assert job.read().isEmpty()
    job.apply(catalog[source], 0)
    assert_matches_sql(job.read(), statement, awkward)


def test_small_batch_prunes_stored_credit_files(spark, awkward, tmp_path):
    credits_df = open_catalog(spark, awkward)["title_principals"]
    job = CreditLoader(spark, str(tmp_path))
    job.apply(credits_df, 0)
    title = credits_df.first().tconst
    pruned_df = job.table.read(near=credits_df.filter(credits_df.tconst == title))
    assert set(pruned_df.collect()) == set(
        credits_df.filter(credits_df.tconst == title).collect()
    )
    scan = pruned_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numFiles").value() == 1 < len(job.read().inputFiles())


def test_pruning_by_observed_key_bounds_does_not_rescan_batch(spark, awkward, tmp_path):
    credits_df = open_catalog(spark, awkward)["title_principals"]
    job = CreditLoader(spark, str(tmp_path))
    job.apply(credits_df, 0)
    batch_df = credits_df.filter(credits_df.tconst == credits_df.first().tconst)
    observation = Observation()
    materialize(batch_df.observe(observation, *key_bounds_aggregates("tconst")))
    assert count_spark_jobs(spark, lambda: job.table.read(near=observation)) == 0
    assert_rows(
        job.table.read(near=observation), job.table.read(near=batch_df).collect()
    )


@pytest.mark.parametrize("broadcast_limit", [-1, "10m"])
def test_handles_null_keys_duplicates_and_empty_batches(
    spark, tmp_path, settings, broadcast_limit
):
    settings({"spark.sql.autoBroadcastJoinThreshold": broadcast_limit})
    keys = [
        (None, None),
        (None, 0),
        ("", None),
        ("", 0),
        ("t1", None),
        ("t1", 1),
        ("t2", 1),
    ]
    rows = [(*key, None, "actor", None, "") for key in keys]
    job = CreditLoader(spark, str(tmp_path / "job"))
    source = Inbox(str(tmp_path / "inbox"))
    batches = [[], rows[:-1] * 2, [], rows[:2], rows * 2]
    schema = CATALOG_SCHEMAS["title_principals"]
    backfill(
        [create_literal_df(spark, batch, schema) for batch in batches],
        source,
        job.start,
    )
    assert_rows(job.read(), rows)


def test_backfill_delivers_some_duplicates_in_later_batches(spark, awkward):
    first_batch, *later_batches = split_round_robin(
        open_catalog(spark, awkward)["title_principals"]
    )
    assert any(
        set(first_batch.collect()) & set(batch.collect()) for batch in later_batches
    )
