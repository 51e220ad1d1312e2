"""Link distinct vectors (*nodes*): retrieve candidates by binary code, then verify by exact cosine.

The Hamming tables hold only code prefixes, and a full vector is shuffled only to tiles where it has
a candidate match. Each pair is assigned to the first table in which it collides, so links are
counted locally and the full edge list is never materialized.

Vectors within half the threshold angle of a common anchor are all linked to each other. Oversized
buckets are checked for such *cliques*, whose link counts follow from their size, so the cost of a
large group of near-duplicates is linear in its size.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    explode,
    expr,
    lit,
    substring,
)

from reelmart.llm.batches import ColumnArrays, matrix_to_binary_array, to_numpy
from reelmart.llm.binary_codes import HEAD_BITS, HammingIndex
from reelmart.llm.groups import find_roots
from reelmart.llm.lookups import look_up
from reelmart.llm.tiles import (
    TILE_KEY,
    assign_tiles,
    select_paired_rows,
    map_tiles,
    get_pair_indices,
)
from reelmart.llm.vectors import map_vectors, rescale_vectors, unit
from reelmart.operators.joins import get_hot_keys, join_lookup
from reelmart.sources.scratch import materialize

_ASSIGNMENT_COLUMNS = [*TILE_KEY, "block", "node", "clique"]
_ASSIGNMENT_SCHEMA = (
    "bucket long, left_block int, right_block int, block int, node long, clique long"
)


@dataclass(frozen=True)
class CosineSearch:
    """Executor-side index search for pairs whose cosine similarity meets a threshold."""

    index: HammingIndex
    threshold: float

    def encode(self, embeddings: pa.Array) -> list[pa.Array]:
        """Return each vector's binary code and its bucket in each table."""
        codes = self.index.encode(to_numpy(embeddings))
        buckets = self.index.buckets(codes).ravel()
        return [
            matrix_to_binary_array(codes),
            pa.FixedSizeListArray.from_arrays(buckets, self.index.tables),
        ]

    def within_half_angle(self, pairs: pa.Array) -> list[np.ndarray]:
        """Check whether each concatenated vector pair is within half the threshold angle.

        A small margin guards against floating-point error.
        """
        left, right = map(unit, np.hsplit(to_numpy(pairs), 2))
        return [
            (left * right).sum(axis=1) >= math.sqrt((1 + self.threshold) / 2) + 1e-9
        ]

    def _candidates(
        self, left: ColumnArrays, right: ColumnArrays
    ) -> tuple[np.ndarray, np.ndarray]:
        is_close = self.index.within_radius(left["code"], right["code"])
        is_cross_clique = left["clique"][:, None] != right["clique"]
        src, dst = get_pair_indices(is_close & is_cross_clique, left, right)
        if len(src):
            table = left["bucket"][0] >> self.index.key_bits
            earlier_buckets = (
                self.index.buckets(side["code"]).T[:table] for side in (left, right)
            )
            for left_buckets, right_buckets in zip(*earlier_buckets):
                is_new = left_buckets[src] != right_buckets[dst]
                src, dst = src[is_new], dst[is_new]
        return src, dst

    def retrieve(self, left: ColumnArrays, right: ColumnArrays) -> list[np.ndarray]:
        """Return the tile assignments of nodes that have a candidate match.

        A candidate pair is within the Hamming radius, spans two cliques and has not collided in an
        earlier table.
        """
        return select_paired_rows(
            left, right, *self._candidates(left, right), _ASSIGNMENT_COLUMNS
        )

    def rerank(self, left: ColumnArrays, right: ColumnArrays) -> list[np.ndarray]:
        """Verify candidates by exact cosine, returning linked nodes, link counts and root nodes."""
        src, dst = self._candidates(left, right)
        left_vecs, right_vecs = (
            rescale_vectors(side["embedding"]) for side in (left, right)
        )
        norms = (
            np.linalg.norm(left_vecs, axis=1)[src]
            * np.linalg.norm(right_vecs, axis=1)[dst]
        )
        is_link = (left_vecs @ right_vecs.T)[src, dst] / norms >= self.threshold
        src = src[is_link]
        dst = dst[is_link] + (0 if left is right else len(left_vecs))
        nodes, copies = (
            np.append(left[name], right[name]) for name in ("node", "copies")
        )
        degrees = np.zeros(len(nodes), np.int64)
        np.add.at(degrees, src, copies[dst])
        np.add.at(degrees, dst, copies[src])
        linked = np.flatnonzero(degrees)
        return [
            nodes[linked],
            degrees[linked],
            nodes[find_roots(len(nodes), src, dst)[linked]],
        ]


def _assign_cliques(
    hot_entries: DataFrame, nodes: DataFrame, search: CosineSearch
) -> DataFrame:
    """Return a materialized mapping from ``node`` to ``clique``.

    The clique id is the smallest of the node's bucket anchors within half the threshold angle.
    Nodes with no such anchor are omitted.
    """
    candidates = materialize(hot_entries.select("node", "anchor").distinct())
    anchors = nodes.selectExpr("node AS anchor", "embedding AS centre")
    anchors = anchors.join(
        candidates.select("anchor").distinct(), "anchor", "left_semi"
    )
    members = candidates.join(nodes, "node")
    joined = join_lookup(
        members, anchors, ["anchor"], hot=get_hot_keys(candidates, "anchor")
    )
    pairs = joined.withColumn("embedding", concat("embedding", "centre"))
    passthrough = ["node", "copies", "anchor"]
    near = map_vectors(
        pairs, passthrough, search.within_half_angle, "near boolean"
    ).filter("near")
    return materialize(
        near.groupBy("node", "copies").agg(F.min("anchor").alias("clique"))
    )


def _count_intra_clique_links(cliques: DataFrame) -> DataFrame:
    sizes = materialize(cliques.groupBy("clique").agg(F.sum("copies").alias("size")))
    return look_up(cliques, sizes, ["clique"]).selectExpr(
        "node", "size - copies", "clique"
    )


def find_links(nodes: DataFrame, search: CosineSearch, block_rows: int) -> DataFrame:
    """Return materialized partial ``links`` counts per ``node``, each with a connected ``root``."""
    code_schema = "code binary, buckets array<long>"
    codes = materialize(map_vectors(nodes, ["node"], search.encode, code_schema))
    code_prefix = substring("code", 1, HEAD_BITS // 8).alias("code")
    entries = codes.select("node", code_prefix, explode("buckets").alias("bucket"))

    def search_tiles(tiled: DataFrame) -> DataFrame:
        candidates = map_tiles(
            tiled.select(*_ASSIGNMENT_COLUMNS, "code"),
            search.retrieve,
            _ASSIGNMENT_SCHEMA,
        )
        node_data = nodes.select("node", "copies", "embedding").join(
            codes.drop("buckets"), "node"
        )
        enriched = candidates.join(node_data, "node")
        return map_tiles(enriched, search.rerank, "node long, links long, root long")

    sizes = entries.groupBy("bucket").agg(
        count("*").alias("size"), F.min("node").alias("anchor")
    )
    hot_buckets = materialize(sizes.filter(col("size") > block_rows))
    singleton_id = -1 - col("node")
    if hot_buckets.isEmpty():
        singletons = entries.withColumn("clique", singleton_id)
        return materialize(
            search_tiles(assign_tiles(singletons, lit(True), lit(1), lit(0), 1))
        )

    cliques = _assign_cliques(look_up(entries, hot_buckets, ["bucket"]), nodes, search)
    entries = look_up(entries, cliques.drop("copies"), ["node"], "left")
    entries = entries.withColumn("clique", coalesce("clique", singleton_id))
    counts = (
        look_up(entries, hot_buckets, ["bucket"])
        .groupBy("bucket", "size", "clique")
        .count()
    )
    bucket_stats = counts.groupBy("bucket", "size").agg(
        F.max("count").alias("settled"),
        expr("max(struct(count, clique)).clique AS largest"),
    )
    with_stats = look_up(entries, materialize(bucket_stats), ["bucket"], "left")
    with_stats = with_stats.fillna({"size": 1, "settled": 0}).filter("size > settled")
    sides = (
        expr("clique IS DISTINCT FROM largest"),
        expr("size - settled"),
        col("settled"),
    )
    cross_clique_links = search_tiles(assign_tiles(with_stats, *sides, block_rows))
    return materialize(cross_clique_links.union(_count_intra_clique_links(cliques)))
