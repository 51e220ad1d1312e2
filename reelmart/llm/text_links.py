"""Link near-duplicates among distinct texts (*nodes*) that share a signature band (an LSH *bucket*).

Bucket sizes are not capped, and no link within a bucket is missed. Three steps keep the cost near
linear:

1. A bucket's members are compared with its most central member, the *anchor*. This links any number
   of near-duplicates with one comparison each.
2. If a bucket still has several connected components, members outside the largest are compared with
   all other members.
3. If there are many such members, as when texts share only a long passage, the members are
   rebucketed by their rarest shingles. Linked texts must share one of those (prefix filtering, Xiao
   et al. 2008), and texts that share only the passage do not.

Comparisons run in tiles of bounded size. Compact summaries first identify the candidates in each
tile. Only their texts are shuffled, and a tile emits one link per member instead of every pair.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, desc, expr, lit, row_number

from reelmart.llm.batches import map_values
from reelmart.llm.columns import sanitize_text
from reelmart.llm.groups import label_components
from reelmart.llm.lookups import look_up
from reelmart.llm.min_max_hash import MinMaxHash
from reelmart.llm.tiles import TILE_KEY, assign_tiles, map_tiles
from reelmart.sources.scratch import materialize

# Approximate maximum number of shingles per block, so blocks of long texts have fewer rows.
BLOCK_SHINGLES = 400_000

# A bucket is treated as hot if its probes fill more than this many blocks.
CROWDED_BLOCKS = 4

# Node columns carried on each bucket membership row. "reach" is the total size of the node's buckets.
_NODE_COLUMNS = ["node", "component", "n_shingles", "summary", "reach"]


def assign_band_buckets(nodes: DataFrame, hasher: MinMaxHash) -> DataFrame:
    """Materialize one row per node and LSH ``bucket``, excluding singleton buckets."""
    band_width = 2 * hasher.permutations_per_band
    bands = nodes.selectExpr("*", f"explode(sequence(0, {hasher.bands - 1})) AS band")
    bucket_expr = f"xxhash64(band, substring(signature, band * {band_width} + 1, {band_width})) AS bucket"
    memberships = bands.selectExpr(bucket_expr, "node")
    buckets = memberships.groupBy("bucket").agg(
        count("*").alias("members"),
        F.min("node").alias("low"),
        F.max("node").alias("high"),
    )
    # Deduplicate two-node buckets across bands, since the same pair only needs comparing once.
    equivalent_buckets = buckets.filter("members > 1").groupBy(
        "members", "low", "high", expr("if(members > 2, bucket, NULL)")
    )
    shared_buckets = materialize(
        equivalent_buckets.agg(F.min("bucket").alias("bucket")).select(
            "bucket", "members"
        )
    )
    shared_memberships = look_up(memberships, shared_buckets, ["bucket"]).selectExpr(
        "bucket",
        "node",
        "sum(members) OVER (PARTITION BY node) AS reach",
        "true AS is_front",
    )
    return materialize(
        shared_memberships.join(nodes.select("node", "n_shingles", "summary"), "node")
    )


def _assign_rare_shingle_buckets(
    members: DataFrame, texts: DataFrame, hasher: MinMaxHash
) -> DataFrame:
    """Assign each member to a bucket for each of its rarest shingles, and materialize the result.

    The overlap of two sets is limited to their rarest shared shingle and the more frequent ones. For
    a link at threshold ``t``, these must cover a fraction ``t`` of each set and ``2t / (1 + t)`` of
    the smaller one. Rows that also meet the second bound are marked ``is_front``, and a link needs
    at least one such row.
    """
    numerator, denominator = hasher.ratio
    member_texts = texts.join(members, "node", "left_semi")
    shingle_sets = map_values(
        member_texts, ["node"], sanitize_text(), hasher.shingles, "shingles array<long>"
    )
    node_shingles = materialize(shingle_sets).selectExpr(
        "node", "explode(shingles) AS bucket"
    )
    shingle_counts = materialize(
        node_shingles.groupBy("bucket").count().filter("count > 1")
    )
    frequency_window = Window.partitionBy("node").orderBy(desc("count"), "bucket")
    max_overlap = row_number().over(frequency_window).cast("long").alias("room")
    memberships = (
        look_up(node_shingles, shingle_counts, ["bucket"])
        .select("bucket", "node", max_overlap)
        .join(members, "node")
    )
    is_front = (
        f"room * {denominator + numerator} >= n_shingles * {2 * numerator} AS is_front"
    )
    prefix_memberships = memberships.filter(
        f"room * {denominator} >= n_shingles * {numerator}"
    )
    return materialize(
        prefix_memberships.selectExpr("bucket", *_NODE_COLUMNS, is_front)
    )


def _find_candidate_buckets(memberships: DataFrame) -> DataFrame:
    """Materialize the buckets that may contain a link between two components.

    Such a link has an endpoint outside the ``largest`` component and an endpoint marked
    ``is_front``. The smaller of these two sets of members is used as the ``probes``.
    """
    component_stats = memberships.groupBy("bucket", "component").agg(
        expr("count(*) AS heads"),
        expr("count_if(is_front) AS fronts"),
        expr("sum(n_shingles) AS load"),
        expr("max(struct(reach, node)) AS centre"),
    )
    bucket_stats = component_stats.groupBy("bucket").agg(
        expr("sum(heads) AS members"),
        expr("sum(load) AS load"),
        expr("max(centre).node AS anchor"),
        expr("max(struct(heads, component)).component AS largest"),
        expr("least(sum(fronts), sum(heads) - max(heads)) AS probes"),
        expr("sum(fronts) < sum(heads) - max(heads) AS fronts_probe"),
    )
    return materialize(bucket_stats.filter("probes > 0"))


def _comparisons(buckets: DataFrame) -> float:
    return buckets.selectExpr("coalesce(sum(double(probes) * members), 0)").first()[0]


def _build_tiles(
    memberships: DataFrame,
    buckets: DataFrame,
    hasher: MinMaxHash,
    is_probe: str = "if(fronts_probe, is_front, component != largest)",
) -> DataFrame:
    block_rows = expr(
        f"least(ceil({BLOCK_SHINGLES} * members / load), {hasher.block_rows})"
    )
    probe_args = expr(is_probe), col("probes"), expr("members - probes")
    tiled = assign_tiles(
        look_up(memberships, buckets, ["bucket"]), *probe_args, block_rows
    )
    return tiled.select(*TILE_KEY, "block", "anchor", *_NODE_COLUMNS).drop("reach")


def _build_remaining_tiles(
    memberships: DataFrame, texts: DataFrame, hasher: MinMaxHash
) -> DataFrame:
    """Build tiles covering each bucket's cross-component links, using prefix filtering if cheaper."""
    buckets = _find_candidate_buckets(memberships)
    is_hot = col("probes") > CROWDED_BLOCKS * hasher.block_rows
    if band_comparisons := _comparisons(buckets.filter(is_hot)):
        hot_memberships = look_up(
            memberships, buckets.filter(is_hot), ["bucket"], "left_semi"
        )
        members = materialize(hot_memberships.select(*_NODE_COLUMNS).distinct())
        prefix_memberships = _assign_rare_shingle_buckets(members, texts, hasher)
        prefix_buckets = _find_candidate_buckets(prefix_memberships)
        if _comparisons(prefix_buckets) < band_comparisons:
            band_tiles = _build_tiles(memberships, buckets.filter(~is_hot), hasher)
            return band_tiles.unionByName(
                _build_tiles(prefix_memberships, prefix_buckets, hasher)
            )
    return _build_tiles(memberships, buckets, hasher)


def _find_verified_links(
    tiled: DataFrame, texts: DataFrame, hasher: MinMaxHash
) -> DataFrame:
    """Screen the tiles for candidates and return the links verified against their texts.

    Buckets with the same anchor have mostly the same members, so their tiles are merged after
    screening to shuffle each text only once.
    """
    candidate_schema = (
        "bucket long, left_block int, right_block int, block int, node long"
    )
    candidates = map_tiles(tiled, hasher.screen, candidate_schema).distinct()
    candidate_texts = texts.join(candidates, "node").select(
        *candidates.columns, sanitize_text().alias("text")
    )
    return map_tiles(
        candidate_texts, hasher.confirm, "one long, other long", hasher.read_sets
    )


def link_nodes(
    memberships: DataFrame, texts: DataFrame, hasher: MinMaxHash
) -> DataFrame:
    """Return each linked ``node``'s ``component``, given :func:`assign_band_buckets` rows and texts."""
    singletons = memberships.withColumn("component", col("node"))
    anchor_buckets = _find_candidate_buckets(singletons).withColumn("probes", lit(1))
    anchor_tiles = _build_tiles(
        singletons, anchor_buckets, hasher, is_probe="node = anchor"
    )
    labels = label_components(_find_verified_links(anchor_tiles, texts, hasher))
    labelled = look_up(memberships, labels, ["node"], "left")
    with_components = labelled.withColumn("component", coalesce("component", "node"))
    remaining_links = _find_verified_links(
        _build_remaining_tiles(with_components, texts, hasher), texts, hasher
    )
    return label_components(remaining_links.union(labels))
