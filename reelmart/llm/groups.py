"""Build duplicate groups as connected components of links between distinct contents (*nodes*)."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce

from reelmart.llm.lookups import look_up
from reelmart.operators.graph import connected_components
from reelmart.sources.scratch import materialize

LINKS_PER_TASK = 1_000_000

# The high and low halves of the 128-bit content hash.
FINGERPRINT_COLUMNS = ["print_high", "print_low"]


def find_roots(num_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """For each node in ``range(num_nodes)``, return the smallest node in its component."""
    parent = np.arange(num_nodes)
    while (is_unmerged := src != dst).any():
        src, dst = src[is_unmerged], dst[is_unmerged]
        np.minimum.at(parent, np.maximum(src, dst), np.minimum(src, dst))
        while ((grandparent := parent[parent]) != parent).any():
            parent = grandparent
        src, dst = parent[src], parent[dst]
    return parent


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    chunks = [
        np.stack([column.to_numpy() for column in batch.columns]) for batch in batches
    ]
    if chunks:
        nodes, endpoints = np.unique(np.hstack(chunks), return_inverse=True)
        labels = nodes[find_roots(len(nodes), *endpoints.reshape(2, -1))]
        yield pa.record_batch({"node": nodes, "component": labels})


def label_components(links: DataFrame, per_task: int = LINKS_PER_TASK) -> DataFrame:
    """Return a materialized mapping from each linked ``node`` to its connected ``component``.

    A component is identified by one of its nodes. Each task contracts about ``per_task`` links
    into star graphs. If there are multiple tasks, the stars are then merged by the distributed
    :func:`connected_components`.
    """
    edges = materialize(links)
    tasks = max(math.ceil(edges.count() / per_task), 1)
    partitioned = edges.repartition(tasks)
    stars = materialize(
        partitioned.mapInArrow(_contract_edges, "node long, component long")
    )
    return (
        stars
        if tasks == 1
        else materialize(connected_components(stars, "node", "component"))
    )


def with_representatives(nodes: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the nodes that have links or multiple ``copies``, with their group's representative.

    The representative, in the ``leader`` column, is the minimum ``first`` value in the group.
    """
    labelled = look_up(nodes, labels, ["node"], "left").filter(
        "copies > 1 OR component IS NOT NULL"
    )
    members = materialize(
        labelled.withColumn("component", coalesce("component", "node"))
    )
    representatives = materialize(
        members.groupBy("component").agg(F.min("first").alias("leader"))
    )
    return look_up(members, representatives, ["component"]).drop(
        "component", "node", "first"
    )
