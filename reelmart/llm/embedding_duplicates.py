"""Near-duplicate detection for embeddings.

Identical vectors are deduplicated into a single *node*. A sample of the nodes is used to fit the
``binary_codes`` index, which ``embedding_links`` then uses to find links between all nodes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    lit,
    monotonically_increasing_id,
    when,
    xxhash64,
)

from reelmart.llm import vectors
from reelmart.llm.binary_codes import fit_index
from reelmart.llm.embedding_links import CosineSearch, find_links
from reelmart.llm.groups import (
    FINGERPRINT_COLUMNS,
    label_components,
    with_representatives,
)
from reelmart.llm.lookups import look_up
from reelmart.llm.tiles import BLOCK_ROWS
from reelmart.sources.scratch import materialize, short_lived_intermediates


def group_embeddings(
    embeddings: DataFrame,
    threshold: float = 0.9,
    recall: float = 0.995,
    sample_rows: int = vectors.SAMPLE_ROWS,
    seed: int = 0,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Group near-duplicates, returning ``vec_id``, ``n_links``, ``component_id`` and ``kept``.

    Rows are linked if their cosine similarity, in double precision, is at least ``threshold``. The
    index is fitted on at most ``sample_rows`` vectors but covers all vectors. Recall is about
    ``recall`` for pairs exactly at the threshold and higher for more similar pairs. Identical
    vectors are always found. ``component_id`` is the smallest id in the row's connected component,
    and ``kept`` is true if it equals the row's own id.

    A vector is never linked if it is null, empty or zero, has a null or non-finite element, or does
    not have the most common dimension. Every input row produces one output row and counts as a
    vector, including duplicate rows and ids. Null ids sort last. Empty input produces empty output.
    """
    if not (0 < threshold <= 1 and 0 < recall < 1):
        raise ValueError(
            "the threshold must be above 0 and at most 1, the recall between 0 and 1"
        )
    df = embeddings.select("vec_id", "embedding")
    dim = vectors.most_common_dimension(df)
    if not dim:
        return df.selectExpr("vec_id", "0L n_links", "vec_id component_id", "true kept")
    hashes = {
        name: xxhash64(lit(i), "embedding")
        for i, name in enumerate(FINGERPRINT_COLUMNS)
    }
    grouped = df.filter(vectors.is_usable(dim)).groupBy("embedding")
    distinct = grouped.agg(F.min("vec_id").alias("first"), count("*").alias("copies"))
    with_node_ids = distinct.withColumns(
        hashes | {"node": monotonically_increasing_id()}
    )
    with short_lived_intermediates(df.sparkSession) as retain:
        nodes = materialize(with_node_ids)
        sample = vectors.sample_vectors(nodes, sample_rows)
        index = fit_index(sample, nodes.count(), threshold, recall, seed)
        links = find_links(nodes, CosineSearch(index, threshold), block_rows)
        labels = label_components(links.filter("node != root").select("node", "root"))
        degrees = links.groupBy("node").agg(F.sum("links").alias("links"))
        linked_nodes = materialize(labels.join(degrees, "node"))
        representatives = retain(
            with_representatives(nodes.drop("embedding"), linked_nodes)
        )
    hashed = df.select(
        "vec_id", *(when(vectors.is_usable(dim), x) for x in hashes.values())
    )
    return look_up(
        hashed.toDF("vec_id", *FINGERPRINT_COLUMNS),
        representatives,
        FINGERPRINT_COLUMNS,
        "left",
    ).selectExpr(
        "vec_id",
        "coalesce(copies - 1, 0) + coalesce(links, 0) AS n_links",
        "coalesce(leader, vec_id) AS component_id",
        "vec_id <=> coalesce(leader, vec_id) AS kept",
    )
