"""Test line deduplication against a brute-force reference, and the sorted run lifecycle."""

from __future__ import annotations

from collections import defaultdict
from random import Random

import pyarrow.parquet as pq
import pytest

from reelmart.llm.line_runs import LINE_HASH_COLUMNS, LineRuns
from reelmart.llm.lines import dedup_batch, dedup_lines
from reelmart.llm.lookups import BROADCAST_ROWS_SETTING
from tests.llm.corpus import PYTHON_PLAN_NODES, make_documents, lower_ascii
from tests.support import assert_rows, plan_of

NOTICE = "Subscribe to our newsletter today"
SUMMARY = ("document.doc_id", "document.text", "n_lines", "n_dropped")


def brute_force(rows):
    def normalize(line):
        return lower_ascii(line.strip(" \t\n\x0b\x0c\r"))

    doc_ids_by_line = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            doc_ids_by_line[normalize(line)].add(doc_id)

    def should_keep(doc_id, line):
        ids = doc_ids_by_line[normalize(line)]
        return len(normalize(line)) < 20 or len(ids) < 3 or doc_id == max(ids - {None})

    for doc_id, text in rows:
        lines = (text or "").split("\n")
        kept_lines = [line for line in lines if should_keep(doc_id, line)]
        yield doc_id, text and "\n".join(kept_lines), len(lines), len(lines) - len(
            kept_lines
        )


def make_edge_case_rows():
    rng = Random(3)
    pool = [f"Shared line number {i:03d}" for i in range(120)]
    pool += ["", "short line", "😀" * 19, "😀" * 20, "É" * 20, "é" * 20, f" {NOTICE}"]
    pool += [NOTICE, f" \t{NOTICE.upper()}\r\x0c"] * 10
    rows = [(i - 5, "\n".join(rng.choices(pool, k=5))) for i in range(70)]
    long_text = "\n".join(f"{NOTICE}\nOwn line {i:020d}" for i in range(20_000))
    return [
        *rows,
        *rows[:3],
        (10, f"Another text of the same id\n{NOTICE}"),
        (None, f"{NOTICE}\nOnly rows without ids say this"),
        (None, "Only rows without ids say this"),
        (-9, long_text),
        (-8, NOTICE),
        (2**63 - 1, f"{NOTICE}\n{NOTICE}\n"),
        (100, None),
        (101, ""),
    ]


@pytest.mark.parametrize(("batches", "broadcast_rows"), [(1, 1000), (5, -1)])
def test_matches_brute_force_for_any_batch_count(
    spark, settings, batches, broadcast_rows
):
    settings({BROADCAST_ROWS_SETTING: broadcast_rows})
    docs = make_documents(spark, make_edge_case_rows())
    result = dedup_lines(docs, batches=batches)
    assert_rows(result.select(*SUMMARY), brute_force(make_edge_case_rows()))
    assert result.select("document.*").columns == docs.columns
    assert not PYTHON_PLAN_NODES.search(plan_of(result))


def test_duplicate_threshold_counts_documents_not_occurrences(spark):
    rare_line = "This line is in two documents"
    texts = [NOTICE, rare_line, rare_line], [rare_line, NOTICE], [NOTICE, NOTICE]
    rows = list(enumerate(map("\n".join, texts), start=1))
    assert_rows(
        dedup_lines(make_documents(spark, rows), batches=2).select(*SUMMARY),
        [
            (1, f"{rare_line}\n{rare_line}", 3, 1),
            (2, rare_line, 2, 1),
            (3, rows[2][1], 2, 0),
        ],
    )


def test_empty_input_returns_no_rows(spark):
    assert dedup_lines(make_documents(spark, [])).collect() == []


def test_incremental_dedup_compacts_runs_and_is_idempotent(spark, tmp_path):
    def ingest_batch(batch_id):
        unique_line = f"A line that only batch {batch_id} has"
        docs = make_documents(spark, [(batch_id, f"{NOTICE}\n{unique_line}")])
        reopened = LineRuns(
            spark, str(tmp_path / "two words"), fan_in=2, buckets=2 + batch_id
        )
        (deduped_text,) = (
            dedup_batch(docs, reopened, batch_id).select("document.text").first()
        )
        assert deduped_text == (unique_line if batch_id else f"{NOTICE}\n{unique_line}")
        return reopened

    (tmp_path / "two words" / "batches-0-0-buckets-9-torn" / "_temporary").mkdir(
        parents=True
    )
    for batch_id in (0, 1, 1, 2, 0):
        runs = ingest_batch(batch_id)
    assert [run[:3] for run in runs.live()] == [(0, 1, 2), (2, 2, 2)]
    for file in tmp_path.glob("*/batches-*/*.parquet"):
        hashes = pq.read_table(file)["hash_high"].to_pylist()
        assert hashes == sorted(hashes)
    older, newer = map(runs.read, runs.live())
    assert "Exchange" not in plan_of(
        newer.join(older.hint("merge"), LINE_HASH_COLUMNS, "left_anti")
    )
    assert not [
        table for table in spark.catalog.listTables() if "line_run" in table.name
    ]
    with pytest.raises(ValueError):
        ingest_batch(4)
