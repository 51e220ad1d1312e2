"""Graph analyses of the collaboration network: connected components, PageRank and communities."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from reelmart.analytics.collaboration import genre_casts, shared_series
from reelmart.operators.graph import (
    detect_communities,
    connected_components,
    weighted_page_rank,
)
from reelmart.operators.joins import get_hot_keys, join_lookup
from reelmart.sources.scratch import materialize, short_lived_intermediates
from reelmart.warehouse.views import Views


def _add_group_id_and_size(
    people: DataFrame, group_cols: Sequence[str], prefix: str
) -> DataFrame:
    """Add each group's ID (minimum ``sk_person``) and size. Expects a materialized input."""
    group_stats = people.groupBy(*group_cols).agg(
        F.min("sk_person").alias(f"{prefix}_id"), count("*").alias(f"{prefix}_size")
    )
    return join_lookup(
        people, group_stats, group_cols, hot=get_hot_keys(people, group_cols[0])
    )


def collaboration_clusters(views: Views, min_shared: int = 2) -> DataFrame:
    """Find connected components of people linked by at least ``min_shared`` shared series."""
    cooccurrences = shared_series(views)
    with short_lived_intermediates(
        cooccurrences.members.sparkSession
    ) as persist_result:
        edges, degrees = cooccurrences.network(min_shared)
        labels = connected_components(edges, "member1", "member2").toDF(
            "sk_person", "component"
        )
        people = persist_result(
            labels.join(degrees.toDF("sk_person", "link_count"), "sk_person")
        )
    return _add_group_id_and_size(people, ["component"], "cluster").select(
        "sk_person", "cluster_id", "cluster_size", "link_count"
    )


def collaboration_influence(
    views: Views, iterations: int = 10, damping: float = 0.85
) -> DataFrame:
    """Compute each person's PageRank, with edges weighted by shared series. Scores sum to 1."""
    cooccurrences = shared_series(views)
    with short_lived_intermediates(
        cooccurrences.members.sparkSession
    ) as persist_result:
        scores = persist_result(
            weighted_page_rank(cooccurrences.members, iterations, damping)
        )
    return scores.join(cooccurrences.member_totals(), "member").selectExpr(
        "member AS sk_person", "pairs AS partners", "strength", "score"
    )


def collaboration_communities(views: Views) -> DataFrame:
    """Detect communities, returning one row per genre and person with a collaborator in it.

    The community ID is its minimum ``sk_person``. ``series_count`` is the person's number of
    shared series in the genre, and ``loyalty`` is the fraction made by their own community:
    1 for someone who works only within it, and near 0 for someone who works across many.
    """
    casts = genre_casts(views).selectExpr(
        "genre", "sk_title AS group_id", "sk_person AS member"
    )
    with short_lived_intermediates(casts.sparkSession) as persist_result:
        communities = detect_communities(materialize(casts), ["genre"])
        people = persist_result(communities.withColumnRenamed("member", "sk_person"))
    return _add_group_id_and_size(people, ["label", "genre"], "community").selectExpr(
        "genre",
        "sk_person",
        "community_id",
        "community_size",
        "groups AS series_count",
        "votes / groups AS loyalty",
    )
