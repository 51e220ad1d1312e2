"""Group near-duplicate texts using min-max hash LSH, verified by exact Jaccard similarity.

The first pass sketches every text and collapses texts with identical shingle sets into one *node*.
The second pass fetches the texts of nodes that share a band with another node, and ``text_links``
determines which of them are linked. All other steps use only sketches and ids.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    isnotnull,
    isnull,
    lit,
    monotonically_increasing_id,
    struct,
    xxhash64,
)

from reelmart.llm.batches import map_values
from reelmart.llm.columns import sanitize_text
from reelmart.llm.groups import FINGERPRINT_COLUMNS, with_representatives
from reelmart.llm.lookups import look_up
from reelmart.llm.min_max_hash import MinMaxHash
from reelmart.llm.text_links import assign_band_buckets, link_nodes
from reelmart.sources.scratch import materialize, short_lived_intermediates

# Key for joining back to the input rows: a hash of the id and text, plus the id (0 if null).
_ROW_KEY = ["row_hash", "row_id"]


def _with_row_key(docs: DataFrame, *columns: str | Column) -> DataFrame:
    row_id = coalesce(col("doc_id").cast("long"), lit(0)).alias("row_id")
    return docs.select(xxhash64("doc_id", "text").alias("row_hash"), row_id, *columns)


def _deduplicate_by_row_key(df: DataFrame, may_be_duplicate: Column) -> DataFrame:
    """Deduplicate by row key, shuffling only the rows that may have duplicates."""
    return df.filter(~may_be_duplicate).unionByName(
        df.filter(may_be_duplicate).dropDuplicates(_ROW_KEY)
    )


def _get_node_texts(
    docs: DataFrame, nodes: DataFrame, bucket_members: DataFrame
) -> DataFrame:
    candidate_nodes = nodes.join(
        bucket_members.select("node").distinct(), "node", "left_semi"
    )
    candidate_keys = candidate_nodes.select(
        "node", "copies", *(f"first.{name}" for name in _ROW_KEY)
    )
    texts = look_up(_with_row_key(docs, "text"), materialize(candidate_keys), _ROW_KEY)
    return _deduplicate_by_row_key(materialize(texts), col("copies") > 1)


def _assign_representatives(docs: DataFrame, hasher: MinMaxHash) -> DataFrame:
    """Return each row's sketch with its keys (``own``) and its representative's (``leader``)."""
    sketch_schema = "n_shingles long, print_high long, print_low long, signature binary, summary binary"
    keyed_docs = _with_row_key(docs, "doc_id", "text")
    passthrough_columns = ["doc_id", *_ROW_KEY]
    sketches = materialize(
        map_values(
            keyed_docs,
            passthrough_columns,
            sanitize_text(),
            hasher.sketch,
            sketch_schema,
        )
    )
    rows = sketches.withColumn(
        "own", struct(isnull("doc_id").alias("is_nameless"), *passthrough_columns)
    )
    by_shingle_set = rows.filter("n_shingles > 0").groupBy(
        *FINGERPRINT_COLUMNS, "n_shingles", "signature", "summary"
    )
    distinct_sets = by_shingle_set.agg(
        F.min("own").alias("first"), count("*").alias("copies")
    )
    with short_lived_intermediates(docs.sparkSession) as materialize_result:
        nodes = materialize(
            distinct_sets.withColumn("node", monotonically_increasing_id())
        )
        bucket_members = assign_band_buckets(nodes, hasher)
        labels = link_nodes(
            bucket_members, _get_node_texts(docs, nodes, bucket_members), hasher
        )
        representatives = materialize_result(
            with_representatives(
                nodes.select("node", "first", "copies", *FINGERPRINT_COLUMNS), labels
            )
        )
    joined = look_up(rows, representatives, FINGERPRINT_COLUMNS, "left")
    return joined.withColumn("leader", coalesce("leader", "own"))


def group_near_duplicates(
    docs: DataFrame, hasher: MinMaxHash = MinMaxHash()
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` flag.

    ``component_id`` is the smallest id in the row's connected component, and a row is kept if that
    equals its own id. Long texts are not truncated, and texts without words, including nulls, are
    never linked. Each input row produces one output row and is evaluated on its own text, even if
    it is a duplicate or shares its id. Null ids sort last. Empty input produces empty output.
    """
    return _assign_representatives(docs, hasher).selectExpr(
        "doc_id",
        "n_shingles",
        "leader.doc_id AS component_id",
        "doc_id <=> leader.doc_id AS kept",
    )


def drop_near_duplicates(
    docs: DataFrame, hasher: MinMaxHash = MinMaxHash()
) -> DataFrame:
    """Keep the row with the smallest id, unchanged, from each :func:`group_near_duplicates` group.

    Ties between texts with that id are broken by a hash of the text, and exact duplicate rows are
    reduced to one. Rows without words belong to no group and are all kept.
    """
    nonempty_rows = _assign_representatives(docs, hasher).filter("n_shingles > 0")
    representative_counts = nonempty_rows.groupBy(*_ROW_KEY).agg(
        expr("count_if(own <=> leader) AS leading_rows")
    )
    duplicate_keys = materialize(representative_counts.filter("leading_rows != 1"))
    keyed_docs = _with_row_key(docs, struct("*").alias("document"))
    rows = look_up(keyed_docs, duplicate_keys, _ROW_KEY, "left").filter(
        "leading_rows IS DISTINCT FROM 0"
    )
    if not duplicate_keys.filter("leading_rows > 1").isEmpty():
        rows = _deduplicate_by_row_key(rows, isnotnull("leading_rows"))
    return rows.select("document.*")
