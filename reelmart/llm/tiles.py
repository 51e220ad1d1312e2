"""Skew-resistant pairwise comparison of bucket members, for buckets of any size.

Some members of a bucket are *probes*, which are compared with every other member. Probes and
non-probes are hashed into separate blocks, and a *tile* is a pair of blocks. A hot bucket is thus
split into many tiles of bounded size that run in different tasks, and each emits only its results.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, explode, greatest, lit, pmod, sequence, when
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reelmart.llm.batches import ColumnArrays, as_rows
from reelmart.operators.frames import repartition_for_fanout

BLOCK_ROWS = 1_000
TILE_KEY = ["bucket", "left_block", "right_block"]

BlockComparator = Callable[[ColumnArrays, ColumnArrays], Sequence[np.ndarray]]


def assign_tiles(
    memberships: DataFrame,
    is_probe: Column,
    n_probes: Column,
    n_others: Column,
    block_rows: Column | int,
) -> DataFrame:
    """Replicate each (``bucket``, ``node``) row to its tiles.

    ``n_probes`` and ``n_others`` are the probe and non-probe counts of the row's bucket.
    """
    n_probe_blocks, n_other_blocks = (
        ceil(n / block_rows).cast("int") for n in (n_probes, n_others)
    )
    node_hash = F.hash("node")
    block = when(is_probe, pmod(node_hash, n_probe_blocks))
    block = block.otherwise(
        n_probe_blocks + pmod(node_hash, greatest(n_other_blocks, lit(1)))
    )
    n_paired_blocks = n_probe_blocks + when(is_probe, n_other_blocks).otherwise(0)
    replicated = memberships.select(
        "*",
        block.alias("block"),
        explode(sequence(lit(0), n_paired_blocks - 1)).alias("partner"),
    )
    tile_key_exprs = (
        "least(block, partner) AS left_block",
        "greatest(block, partner) AS right_block",
    )
    return replicated.selectExpr("*", *tile_key_exprs).drop("partner")


def _rebatch_by_tile(
    batches: Iterator[ColumnArrays],
) -> Iterator[tuple[ColumnArrays, list[int]]]:
    """Rebatch sorted rows so that no tile is split, yielding each batch with its tile boundaries."""
    carryover: ColumnArrays = {}
    for rows in batches:
        if carryover:
            rows = {
                name: np.concatenate([carryover[name], rows[name]]) for name in rows
            }
        key_changed = np.any(
            [rows[key][1:] != rows[key][:-1] for key in TILE_KEY], axis=0
        )
        tile_starts = [0, *(np.flatnonzero(key_changed) + 1).tolist()]
        carryover = {name: values[tile_starts[-1] :] for name, values in rows.items()}
        yield rows, tile_starts
    if carryover:
        yield carryover, [0, len(carryover["block"])]


def map_tiles(
    tiled: DataFrame,
    compare: BlockComparator,
    output_schema: str,
    read_batch: Callable[[pa.RecordBatch], ColumnArrays] = as_rows,
) -> DataFrame:
    """Apply ``compare(left, right)`` to each tile's two blocks to produce ``output_schema`` columns.

    When a block is compared with itself, the same object is passed as both arguments.
    """
    schema = StructType.fromDDL(output_schema)
    arrow_schema = to_arrow_schema(schema)

    def compare_tiles(
        rows: ColumnArrays, bounds: list[int]
    ) -> Iterator[Sequence[np.ndarray]]:
        left_cumsum = np.append(0, np.cumsum(rows["block"] == rows["left_block"]))
        for start, stop in pairwise(bounds):
            split = start + left_cumsum[stop] - left_cumsum[start]
            left = {name: values[start:split] for name, values in rows.items()}
            if rows["left_block"][start] == rows["right_block"][start]:
                if stop - start > 1:
                    yield compare(left, left)
            elif start < split < stop:
                yield compare(
                    left, {name: values[split:stop] for name, values in rows.items()}
                )

    def to_record_batch(results: list[Sequence[np.ndarray]]) -> pa.RecordBatch:
        columns = [np.concatenate(chunks) for chunks in zip(*results)]
        return pa.record_batch(columns, names=arrow_schema.names).cast(arrow_schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer, n_buffered_rows = [], 0
        for rows, bounds in _rebatch_by_tile(map(read_batch, batches)):
            for result in compare_tiles(rows, bounds):
                if len(result[0]):
                    buffer.append(result)
                    n_buffered_rows += len(result[0])
                if n_buffered_rows >= 10_000:
                    yield to_record_batch(buffer)
                    buffer, n_buffered_rows = [], 0
        if buffer:
            yield to_record_batch(buffer)

    return (
        repartition_for_fanout(tiled, *TILE_KEY)
        .sortWithinPartitions(*TILE_KEY, "block")
        .mapInArrow(process_partition, schema)
    )


def get_pair_indices(
    pair_mask: np.ndarray, left: ColumnArrays, right: ColumnArrays
) -> tuple[np.ndarray, np.ndarray]:
    """Return the left and right row indices of the pairs set in ``pair_mask``, without duplicates."""
    left_idx, right_idx = np.nonzero(pair_mask)
    return (
        (left_idx[left_idx < right_idx], right_idx[left_idx < right_idx])
        if left is right
        else (left_idx, right_idx)
    )


def select_paired_rows(
    left: ColumnArrays,
    right: ColumnArrays,
    left_idx: np.ndarray,
    right_idx: np.ndarray,
    columns: Sequence[str],
) -> list[np.ndarray]:
    """Return ``columns`` for the rows that appear in any pair, including each row only once."""
    left_idx, right_idx = np.unique(left_idx), np.unique(right_idx)
    if left is right:
        left_idx, right_idx = np.union1d(left_idx, right_idx), right_idx[:0]
    return [
        np.concatenate([left[name][left_idx], right[name][right_idx]])
        for name in columns
    ]
