"""Graph algorithms implemented with joins and aggregations.

Centrality and community detection take memberships (``group_id``, ``member``), where each group
represents a clique of its members. Their cost is linear in the number of memberships, regardless
of group size. Iterations are materialized, so losing an executor only recomputes the latest steps.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_union, expr, lit

from reelmart.operators.frames import shuffle_partitions, union_all
from reelmart.operators.joins import get_hot_keys, join_lookup
from reelmart.sources.scratch import materialize, materialize_bucketed

LINKS_PER_TASK = 1_000_000
_BUCKETS_PER_FULL_TASK = 10

# Optimizing a longer query plan costs more than materializing its result.
_ITERATIONS_PER_PLAN = 4


def connected_components(edges: DataFrame, source: str, target: str) -> DataFrame:
    """Return each ``node`` in the edge list with the label of its connected ``component``.

    Uses Borůvka's contraction. Each node points to its neighbour with the lowest hash, reseeded
    every pass. Following the pointers quickly reaches a two-node cycle, and nodes that reach the
    same cycle are merged. Each pass shrinks the graph by a constant factor, so the number of passes
    is logarithmic even for a long chain. High-degree nodes and the nodes they point to are salted.
    """

    def join_mapping(
        df: DataFrame, key: str, mapping: DataFrame, output_column: str
    ) -> DataFrame:
        return join_lookup(df, mapping.toDF(key, output_column), [key], hot=hot_nodes)

    current_edges = edges.selectExpr(f"{source} AS one", f"{target} AS other")
    contractions: list[DataFrame] = []
    for seed in count():
        adjacency = current_edges.selectExpr(
            "stack(2, one, other, other, one) AS (node, neighbour)"
        )
        first_neighbour = expr(
            f"min(struct(xxhash64({seed}, neighbour), neighbour)).neighbour AS first"
        )
        parents = materialize(adjacency.groupBy("node").agg(first_neighbour))
        hot_nodes = get_hot_keys(adjacency, "node")
        if hot_nodes:
            hot_nodes = [
                *hot_nodes,
                *(
                    parent
                    for _, parent in parents.filter(
                        parents.node.isin(hot_nodes)
                    ).collect()
                ),
            ]
        ancestors = join_mapping(
            join_mapping(parents, "first", parents, "second"),
            "second",
            parents,
            "third",
        )
        contraction = materialize(
            ancestors.selectExpr("node", "least(second, third) AS component")
        )
        contractions.append(contraction)
        cross_edges = join_mapping(
            join_mapping(current_edges, "one", contraction, "a"),
            "other",
            contraction,
            "b",
        ).filter("a != b")
        canonical_edges = cross_edges.selectExpr(
            "least(a, b) AS one", "greatest(a, b) AS other"
        )
        current_edges = materialize(canonical_edges.distinct())
        if current_edges.isEmpty():
            break
    labels = contractions.pop()
    for previous_contraction in reversed(contractions):
        final_labels = labels.selectExpr("node AS component", "component AS final")
        hot_components = get_hot_keys(previous_contraction, "component")
        labels = join_lookup(
            previous_contraction, final_labels, ["component"], "left", hot_components
        ).selectExpr("node", "coalesce(final, component) AS component")
    return labels


def _add_key_and_salt_count(
    vertices: DataFrame, endpoint: str, degree_column: str, per_task: int
) -> DataFrame:
    """Add an integer key for each vertex and the number of salts needed for its edges."""
    return vertices.selectExpr(
        "*",
        f"monotonically_increasing_id() AS {endpoint}",
        f"int(ceil({degree_column} / {per_task})) AS {endpoint}_parts",
    )


def _join_values_to_edges(
    values: DataFrame, edges: DataFrame, endpoint: str
) -> DataFrame:
    """Join each endpoint's ``value`` to its edges, replicating it once per salt."""
    replicated = values.selectExpr(
        endpoint,
        "value",
        f"explode(sequence(0, {endpoint}_parts - 1)) AS {endpoint}_part",
    )
    return edges.join(replicated, [endpoint, f"{endpoint}_part"])


def weighted_page_rank(
    memberships: DataFrame,
    iterations: int,
    damping: float,
    per_task: int = LINKS_PER_TASK,
) -> DataFrame:
    """Compute each non-isolated ``member``'s PageRank ``score``, weighting edges by shared groups.

    A member (*node*) sends score / strength (weighted degree) to each group (*hub*) and receives
    each group's total minus its own contribution. The subtraction is modelled as an extra hub per
    member with a negative ``weight``, so an iteration reads the previous scores only once. Edges of
    high-degree members and large groups are salted into chunks of about ``per_task``, and all edges
    are materialized in buckets by each endpoint so that no iteration shuffles them.
    """
    group_sizes = (
        memberships.groupBy("group_id")
        .agg(F.count("*").alias("size"))
        .filter("size > 1")
    )
    hubs = materialize(_add_key_and_salt_count(group_sizes, "hub", "size", per_task))
    with_hubs = join_lookup(
        memberships, hubs, ["group_id"], hot=get_hot_keys(memberships, "group_id")
    )
    degrees = with_hubs.groupBy("member").agg(
        expr("sum(size - 1) AS strength"), expr("count(*) AS groups")
    )
    nodes = materialize(_add_key_and_salt_count(degrees, "node", "groups", per_task))
    node_columns = ["node", "node_parts", "strength"]
    with_nodes = join_lookup(
        with_hubs, nodes, ["member"], hot=get_hot_keys(memberships, "member")
    )
    group_edges = with_nodes.selectExpr(
        *node_columns, "hub", "hub_parts", "1L AS weight"
    )
    self_edges = nodes.selectExpr(
        *node_columns, "-1 - node AS hub", "1 AS hub_parts", "-groups AS weight"
    )
    salts = (
        "pmod(hash(hub), node_parts) AS node_part",
        "pmod(hash(node), hub_parts) AS hub_part",
    )
    edges = materialize(group_edges.unionByName(self_edges).selectExpr("*", *salts))
    num_buckets = min(
        1 + edges.count() * _BUCKETS_PER_FULL_TASK // per_task,
        shuffle_partitions(edges),
    )
    edges_by_node, edges_by_hub = (
        materialize_bucketed(edges, [endpoint, f"{endpoint}_part"], num_buckets)
        for endpoint in ("node", "hub")
    )

    uniform_score = 1 / max(nodes.count(), 1)
    updated_score = (
        expr("sum(weight * value)") * damping + (1 - damping) * uniform_score
    )
    scores = nodes.select(*node_columns, lit(uniform_score).alias("score"))
    for iteration in range(iterations):
        if iteration and iteration % _ITERATIONS_PER_PLAN == 0:
            scores = materialize(scores)
        contributions = _join_values_to_edges(
            scores.selectExpr("*", "score / strength AS value"), edges_by_node, "node"
        )
        hub_totals = contributions.groupBy("hub", "hub_parts").agg(
            F.sum("value").alias("value")
        )
        scores = (
            _join_values_to_edges(hub_totals, edges_by_hub, "hub")
            .groupBy(*node_columns)
            .agg(updated_score.alias("score"))
        )
    return scores.join(nodes, "node").select("member", "score")


def _most_frequent_label(votes: DataFrame, keys: list[str]) -> DataFrame:
    """Return the most frequent ``label`` per key (smallest on ties) and its count as ``votes``."""
    label_counts = votes.groupBy(*keys, "label").count()
    return label_counts.groupBy(*keys).agg(
        expr("min(struct(-count, label)).label AS label"), F.max("count").alias("votes")
    )


class _LabelPropagation:
    """Label propagation steps over a membership table, using salted joins for hot keys."""

    def __init__(self, memberships: DataFrame, scope: Sequence[str]) -> None:
        self.person = ["member", *scope]
        self.group = ["group_id", *scope]
        self._busy = get_hot_keys(memberships, "member")
        self._crowded = get_hot_keys(memberships, "group_id")

    def by_person(self, memberships: DataFrame, lookup: DataFrame) -> DataFrame:
        return join_lookup(memberships, lookup, self.person, hot=self._busy)

    def by_group(
        self, memberships: DataFrame, lookup: DataFrame, how: str = "inner"
    ) -> DataFrame:
        return join_lookup(memberships, lookup, self.group, how, self._crowded)

    def labelled(
        self, memberships: DataFrame, group_labels: DataFrame | None
    ) -> DataFrame:
        """Add the group's ``label`` (initially its id) and label history (``tried``) to each row."""
        if group_labels is None:
            return memberships.selectExpr(
                "*", "group_id AS label", "array(group_id) AS tried"
            )
        return self.by_group(memberships, group_labels, "left").selectExpr(
            *memberships.columns, "coalesce(label, group_id) AS label", "tried"
        )

    def move(self, memberships: DataFrame, group_labels: DataFrame | None) -> DataFrame:
        """Run one voting round; return each group's previous label (``held``) and new ``label``."""
        memberships = self.labelled(memberships, group_labels)
        member_votes = self.by_person(
            memberships.withColumnRenamed("label", "held"),
            _most_frequent_label(memberships, self.person),
        )
        # Ignore votes for a label that the member got only from this group (self-reinforcement).
        vote_counts = member_votes.groupBy(*self.group, "held", "tried", "label").agg(
            expr("count_if(has_say AND (label != held OR votes > 1)) AS backers")
        )
        is_eligible = (
            "backers >= 2 AND (label <= held OR NOT array_contains(tried, label))"
        )
        best_label = f"coalesce((min(struct(-backers, label)) FILTER (WHERE {is_eligible})).label, held)"
        updated_labels = vote_counts.groupBy(*self.group, "held", "tried").agg(
            expr(best_label).alias("label")
        )
        return updated_labels.withColumn("tried", array_union("tried", array("label")))


def detect_communities(
    memberships: DataFrame, scope: Sequence[str] = (), max_degree_ratio: float = 8.0
) -> DataFrame:
    """Detect densely connected communities within each scope using label propagation.

    Each group starts with a unique label. In every iteration, each member adopts the most common
    label of their groups, then each group adopts the most common label that its members got from
    other groups. Two rules keep high-degree members from merging communities: changing a group's
    label requires two votes, and a member cannot vote in a group if their degree (number of groups)
    exceeds ``max_degree_ratio`` times the geometric mean degree of that group's members.

    To prevent oscillation, a group can only revert to an earlier label that is smaller than its
    current one. Each scope iterates until none of its group labels change, and its communities
    are independent of all other scopes.

    Returns each non-isolated ``member`` with their ``label``, their number of ``groups``,
    and how many of those groups have that label (``votes``).
    """
    if not scope:
        return detect_communities(
            memberships.withColumn("_all", lit(0)), ["_all"], max_degree_ratio
        ).drop("_all")
    propagation, scope = _LabelPropagation(memberships, scope), list(scope)
    member_keys = propagation.person
    group_keys = propagation.group
    group_sizes = memberships.groupBy(*group_keys).count().filter("count > 1")
    shared_memberships = materialize(
        propagation.by_group(memberships, group_sizes, "left_semi")
    )
    degrees = materialize(
        shared_memberships.groupBy(*member_keys).agg(F.count("*").alias("groups"))
    )
    with_degrees = propagation.by_person(shared_memberships, degrees)
    mean_degrees = with_degrees.groupBy(*group_keys).agg(
        expr("exp(avg(log(groups))) AS typical")
    )
    # Members of only one group cannot propagate labels, so exclude them from the iterations.
    voters = materialize(
        propagation.by_group(
            with_degrees.filter("groups > 1"), mean_degrees
        ).selectExpr(
            *group_keys,
            "member",
            f"groups <= round({max_degree_ratio} * typical, 6) AS has_say",
        )
    )
    group_labels, converged_labels = materialize(propagation.move(voters, None)), []
    while not group_labels.filter("label != held").isEmpty():
        active_scopes = materialize(
            group_labels.filter("label != held").select(*scope).distinct()
        )
        converged_labels.append(group_labels.join(active_scopes, scope, "left_anti"))
        active_voters, active_labels = (
            df.join(active_scopes, scope, "left_semi") for df in (voters, group_labels)
        )
        group_labels = materialize(propagation.move(active_voters, active_labels))
    labelled = propagation.labelled(
        shared_memberships, union_all([group_labels, *converged_labels])
    )
    return _most_frequent_label(labelled, member_keys).join(degrees, member_keys)
