"""Test session configuration, the shared scratch directory and concurrent actions."""

from __future__ import annotations

from types import SimpleNamespace

import pytest

from reelmart.concurrency import run_concurrently
from reelmart.session import apply_defaults
from reelmart.sources import storage
from reelmart.sources.scratch import (
    materialize,
    get_scratch_root,
    short_lived_intermediates,
)


def test_defaults_do_not_override_user_config(spark, settings):
    config_key = "spark.sql.adaptive.forceOptimizeSkewedJoin"
    settings({config_key: "false"})
    assert apply_defaults(spark).conf.get(config_key) == "false"


def test_intermediates_are_written_to_checkpoint_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )


def test_only_short_lived_intermediates_are_deleted(spark):
    outer_df = materialize(spark.range(3))
    with short_lived_intermediates(spark) as retain:
        retained_df = retain(materialize(spark.range(2)))
        temp_files = materialize(spark.range(3)).inputFiles()
    assert temp_files and not any(storage.exists(spark, file) for file in temp_files)
    assert (outer_df.count(), retained_df.count()) == (3, 2)


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_root(SimpleNamespace(conf={}, sparkContext=context))


def test_run_concurrently_waits_for_all_actions_before_raising(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda divisor: results.append(6 // divisor), [0, 2, 3])
    assert sorted(results) == [2, 3]
