"""Nearest neighbour search using randomly rotated one-bit codes (RaBitQ, Gao and Long 2024).

Each vector is centred, randomly rotated and quantised to its sign bits, with two correction
scalars: its norm and its alignment with the sign vector. These give an unbiased estimate of the
inner product with a query, with a known error. A vector is reranked by exact distance only if its
error bound allows it to be among the nearest.

Query blocks are cogrouped with index shards, both of bounded size, and each block-shard pair returns
only its top rows. Every query is estimated against every code, so recall does not depend on the
vectors forming clusters, and the cost is the number of queries times the number of rows.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, row_number

from reelmart.llm import vectors
from reelmart.llm.batches import matrix_to_binary_array, to_numpy
from reelmart.operators.frames import create_literal_df, repartition_for_fanout
from reelmart.sources.scratch import materialize

# Short vectors are padded to this many dimensions before rotation to reduce the estimation error.
MIN_CODE_BITS = 256
QUERY_BITS = 4

# Target number of vector components per shard or block. Shards may be smaller for parallelism.
BLOCK_VALUES = 2**22
MIN_SHARD_ROWS = 1_000

_RESULT_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)


@dataclass(frozen=True)
class Quantiser:
    """One-bit quantiser defined by a centre and the first rows of a random rotation matrix."""

    centre: np.ndarray
    rotation: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, seed: int) -> Quantiser:
        """Fit a quantiser to a sample of vectors. Only the centre is learned from the sample."""
        dimension = sample.shape[1]
        code_bits = max(64 * math.ceil(dimension / 64), MIN_CODE_BITS)
        rotation = vectors.random_rotation(code_bits, np.random.default_rng(seed))
        return cls(np.median(sample, axis=0), rotation[:dimension])

    def rotate(self, embeddings: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the rotated unit direction and the norm of each centred vector."""
        residuals = embeddings - self.centre
        return vectors.unit(residuals) @ self.rotation, np.linalg.norm(
            residuals, axis=1
        )

    def encode(self, embeddings: pa.Array) -> list[pa.Array]:
        """Encode each vector as packed sign bits, distance from the centre and sign alignment."""
        directions, norms = self.rotate(to_numpy(embeddings))
        alignments = np.abs(directions).sum(axis=1) / math.sqrt(directions.shape[1])
        codes = np.packbits(directions > 0, axis=1)
        return [
            matrix_to_binary_array(codes),
            norms,
            np.where(alignments > 0, np.minimum(alignments, 1), 1),
        ]


class Shard:
    """A subset of the index rows, laid out for in-memory search within a task."""

    def __init__(self, quantiser: Quantiser, rows: pa.Table) -> None:
        self._quantiser = quantiser
        self.ids, self._originals, self._norms, alignments = (
            to_numpy(rows[name])
            for name in ("vec_id", "embedding", "norm", "alignment")
        )
        self._words = to_numpy(rows["code"]).view(np.uint64).T.copy()
        code_bits = 64 * len(self._words)
        self._ones = np.bitwise_count(self._words).sum(axis=0, dtype=np.int32)
        self._scales = 1 / (alignments * math.sqrt(code_bits))
        self._code_errors = np.sqrt((1 - alignments**2) / (code_bits - 1)) / alignments
        self._step_errors = 1 / (alignments * math.sqrt(12))

    def estimate(self, query: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's squared distance, estimated from its code, and the standard error."""
        (direction,), (norm,) = self._quantiser.rotate(query[None])
        min_value = direction.min()
        step = (direction.max() - min_value) / (2**QUERY_BITS - 1) or 1.0
        levels = np.rint((direction - min_value) / step).astype(np.uint8)
        dot_products = np.zeros(len(self.ids), np.int32)
        for bit in range(QUERY_BITS):
            bit_plane = np.packbits(levels & (1 << bit)).view(np.uint64)
            dot_products += (
                np.bitwise_count(self._words & bit_plane[:, None]).sum(0, np.int32)
                << bit
            )
        query_sum = min_value * len(levels) + step * int(levels.sum())
        cosines = (
            2 * (min_value * self._ones + step * dot_products) - query_sum
        ) * self._scales
        cross_term_scale = 2 * norm * self._norms
        errors = np.hypot(self._code_errors, step * self._step_errors)
        return (
            norm**2 + self._norms**2 - cross_term_scale * cosines,
            cross_term_scale * errors,
        )

    def distances(self, query: np.ndarray, indices: np.ndarray) -> np.ndarray:
        """Return the exact Euclidean distances from the query to the rows at ``indices``."""
        return np.sqrt(np.square(self._originals[indices] - query).sum(axis=1))

    def contenders(
        self, query_id: int, query: np.ndarray, k: int, margin: float
    ) -> np.ndarray:
        """Return the indices of the candidates to rerank, excluding the query's own id.

        Candidates are the top ``k`` rows by estimate, plus every row whose lower bound does not
        exceed the largest exact distance among those ``k``.
        """
        other_indices = np.flatnonzero(self.ids != query_id)
        if len(other_indices) <= k:
            return other_indices
        estimates, errors = (values[other_indices] for values in self.estimate(query))
        top_k = np.argpartition(estimates, k)[:k]
        threshold = self.distances(query, other_indices[top_k]).max() ** 2
        is_candidate = estimates - margin * errors <= threshold * (1 + 1e-9)
        is_candidate[top_k] = True
        return other_indices[is_candidate]


@dataclass(frozen=True)
class OneBitIndex:
    """A quantiser and its encoded, materialized ``rows``. Both are None if no vector is valid."""

    quantiser: Quantiser | None = None
    rows: DataFrame | None = None


def _prepare_embeddings(embeddings: DataFrame, dimension: int) -> DataFrame:
    with_ids = embeddings.select(col("vec_id").cast("long"), "embedding").filter(
        "vec_id IS NOT NULL"
    )
    valid = with_ids.filter(vectors.is_usable(dimension))
    return valid.groupBy("vec_id").agg(F.max("embedding").alias("embedding"))


def build_index(
    embeddings: DataFrame, sample_rows: int = vectors.SAMPLE_ROWS, seed: int = 0
) -> OneBitIndex:
    """Build a one-bit index of all rows, estimating the centre from at most ``sample_rows``.

    A row is dropped if its id is null, or if its vector is null, empty or zero, has a null or
    non-finite component, or does not have the most common dimension. Rows are deduplicated by id,
    including exact duplicates, keeping the greatest vector.
    """
    with_ids = embeddings.select("vec_id", "embedding").filter("vec_id IS NOT NULL")
    dimension = vectors.most_common_dimension(with_ids)
    if not dimension:
        return OneBitIndex()
    sample = vectors.sample_vectors(
        with_ids.filter(vectors.is_usable(dimension)), sample_rows
    )
    quantiser = Quantiser.fit(sample, seed)
    prepared = _prepare_embeddings(with_ids, dimension)
    code_schema = "code binary, norm double, alignment double"
    encoded = vectors.map_vectors(
        prepared, prepared.columns, quantiser.encode, code_schema
    )
    return OneBitIndex(quantiser, materialize(encoded))


def nearest_neighbours(
    index: OneBitIndex,
    queries: DataFrame,
    k: int = 10,
    margin: float = 3.5,
    block_values: int = BLOCK_VALUES,
) -> DataFrame:
    """Find the ``k`` nearest rows to each query (``vec_id``, ``embedding``), excluding its own id.

    Returns ``query_id``, a 1-based ``rank``, ``vec_id`` and ``score``, the exact Euclidean distance
    in double precision. Ties go to the smaller id, and a query gets all rows if there are fewer than
    ``k``. A neighbour is missed only if its estimate is off by over ``margin`` standard errors.
    Queries are filtered and deduplicated as in :func:`build_index`. The result is empty if either
    input is empty.
    """
    spark = queries.sparkSession
    quantiser = index.quantiser
    if quantiser is None:
        return create_literal_df(
            spark, [], "query_id long, rank int, vec_id long, score double"
        )
    valid_queries = materialize(_prepare_embeddings(queries, len(quantiser.centre)))
    n_rows = index.rows.count()
    block_rows = max(block_values // len(quantiser.centre), 1)
    n_blocks = max(math.ceil(valid_queries.count() / block_rows), 1)
    shards_for_parallelism = min(
        spark.sparkContext.defaultParallelism // n_blocks, n_rows // MIN_SHARD_ROWS
    )
    partition_counts = {
        "block": n_blocks,
        "shard": max(math.ceil(n_rows / block_rows), shards_for_parallelism),
    }

    def replicate_and_group(df: DataFrame, hash_key: str, replica_key: str):
        replicated = df.selectExpr(
            "*",
            f"int(pmod(xxhash64(vec_id), {partition_counts[hash_key]})) AS {hash_key}",
            f"explode(sequence(0, {partition_counts[replica_key] - 1})) AS {replica_key}",
        )
        return repartition_for_fanout(replicated, *partition_counts).groupBy(
            *partition_counts
        )

    def search_shard(query_block: pa.Table, shard_rows: pa.Table) -> pa.Table:
        if not len(query_block) or not len(shard_rows):
            return _RESULT_SCHEMA.empty_table()
        shard, results = Shard(quantiser, shard_rows), []
        for query_id, query in zip(
            to_numpy(query_block["vec_id"]), to_numpy(query_block["embedding"])
        ):
            indices = shard.contenders(query_id, query.astype(float), k, margin)
            ids = shard.ids[indices]
            scores = shard.distances(query.astype(float), indices)
            top_k = np.lexsort((ids, scores))[:k]
            results.append((np.full(len(top_k), query_id), ids[top_k], scores[top_k]))
        return pa.table(list(map(np.concatenate, zip(*results))), _RESULT_SCHEMA)

    cogrouped = replicate_and_group(valid_queries, "block", "shard").cogroup(
        replicate_and_group(index.rows, "shard", "block")
    )
    candidates = cogrouped.applyInArrow(
        search_shard, "query_id long, vec_id long, score double"
    )
    rank = row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )
