"""Track the progress of a multi-step job so it can resume after an interruption."""

from __future__ import annotations

import logging
from urllib.parse import quote, unquote

from pyspark.sql import SparkSession

from reelmart.sources import storage

_CLOSED_MARKER = "_closed"

_log = logging.getLogger(__name__)


def get_last_run(spark: SparkSession, folder: str) -> tuple[str, bool] | None:
    """Return the latest run's ID and whether it completed, or None if there are no runs."""
    run_ids = storage.list_names(spark, folder)
    if not run_ids:
        return None
    return run_ids[-1], storage.exists(
        spark, f"{folder}/{run_ids[-1]}/{_CLOSED_MARKER}"
    )


def get_completed_steps(
    spark: SparkSession, folder: str, run_id: str
) -> dict[str, str]:
    """Return a mapping of the run's completed steps to their notes."""
    markers = (
        name.partition("=") for name in storage.list_names(spark, f"{folder}/{run_id}")
    )
    return {unquote(step): note for step, _, note in markers}


class Journal:
    """The state of one job run, stored as a directory with an empty marker file per completed step.

    Opening a journal resumes the last run if it is incomplete and has the same ``input_digest``
    (any short digest of the inputs). Otherwise a new run starts and all steps run again.
    """

    def __init__(self, spark: SparkSession, folder: str, input_digest: str) -> None:
        run_id, is_complete = get_last_run(spark, folder) or ("0-", True)
        run_no, _, previous_digest = run_id.partition("-")
        if is_complete or previous_digest != input_digest:
            run_id = f"{int(run_no) + 1:08d}-{input_digest}"
        self._spark = spark
        self._folder = f"{folder}/{run_id}"
        self._notes = get_completed_steps(spark, folder, run_id)

    def __contains__(self, step: str) -> bool:
        return step in self._notes

    def note(self, step: str) -> str:
        """Return the note recorded for a step."""
        return self._notes[step]

    def record(self, step: str, note: str = "done") -> None:
        """Mark a step as completed."""
        storage.write_marker(
            self._spark, f"{self._folder}/{quote(step, safe='')}={note}"
        )
        self._notes[step] = note

    def __enter__(self) -> Journal:
        if "opened" in self:
            _log.info("Resuming the run %s", self._folder)
        else:
            self.record("opened")
        return self

    def __exit__(self, exc_type, exc_value, traceback) -> None:
        if exc_value is None:
            storage.write_marker(self._spark, f"{self._folder}/{_CLOSED_MARKER}")
