"""Resumable end-to-end pipeline from raw lines to published tables."""

from __future__ import annotations

from reelmart.plans.build import build_silver
from reelmart.plans.ingest import load_checked
from reelmart.plans.publish import publish
from reelmart.quality.warehouse import validate
from reelmart.sources import storage
from reelmart.sources.journal import Journal
from reelmart.sources.scratch import short_lived_intermediates
from reelmart.sources.targets import Target
from reelmart.sources.text_files import open_lines


def load_warehouse(raw_path: str, work_dir: str, target: Target) -> None:
    """Ingest, build, validate and publish, replacing the target's existing tables.

    ``raw_path`` is a directory of export files or a Parquet table of their lines. Output is written
    to ``bronze``, ``silver`` and ``validation`` under ``work_dir``. After an interruption, a rerun
    with the same input resumes from the first incomplete stage.
    """
    spark = target.spark
    bronze_dir = f"{work_dir}/bronze"
    silver_dir = f"{work_dir}/silver"
    stages = {
        "bronze": lambda: load_checked(open_lines(spark, raw_path), bronze_dir),
        "silver": lambda: build_silver(spark, bronze_dir, silver_dir),
        "validation": lambda: validate(spark, silver_dir, f"{work_dir}/validation"),
    }
    with Journal(
        spark, f"{work_dir}/_runs", storage.fingerprint_files(spark, [raw_path])
    ) as journal:
        for name, run_stage in stages.items():
            if name not in journal:
                with short_lived_intermediates(spark):
                    run_stage()
                journal.record(name)
        publish(silver_dir, target, mode="replace")
