"""Exact co-occurrence statistics for members of the same groups, such as people in the same cast.

A group of *n* members has n(n-1)/2 pairs, so a single skewed group can dominate the workload.
Group sizes are therefore computed first. A group of at most ``block_size`` members is expanded
within one task. Larger groups are counted analytically where possible; when the pairs themselves
are needed, they are generated in bounded-size tiles across the cluster. No group is truncated.

For analytical counting, members that belong to exactly the same large groups form an equivalence
class (the ``crowd`` column). All pairs between two classes share the same number of large groups,
however many such pairs there are.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    desc,
    explode,
    expr,
    greatest,
    lit,
    struct,
)

from reelmart.operators.frames import required_partitions, repartition_for_fanout
from reelmart.operators.joins import get_hot_keys, join_lookup
from reelmart.operators.ranking import top_n_per_group
from reelmart.sources.scratch import materialize

BLOCK_SIZE = 512
MEETINGS_PER_TASK = 400_000

_PAIR_ID_COLUMNS = ("member1.id AS member1", "member2.id AS member2")


def _find_large_groups(
    members_df: DataFrame, keys: list[str], block_size: int
) -> tuple[DataFrame | None, int]:
    """Return the keys and ``size`` of groups larger than ``block_size``, or None if there are none.

    Also returns the total number of co-occurrences across all groups, computed in the same pass.
    """
    sizes_df = members_df.groupBy(*keys).agg(count("*").alias("size"))
    is_large = col("size") > block_size
    cooccurrence_sum = expr("coalesce(sum(size * (size - 1) div 2), 0)")
    large_count, cooccurrence_count = sizes_df.agg(
        count_if(is_large), cooccurrence_sum
    ).first()
    return (
        materialize(sizes_df.filter(is_large)) if large_count else None
    ), cooccurrence_count


def _generate_small_group_pairs(members_df: DataFrame, keys: list[str]) -> DataFrame:
    """Generate all member pairs for groups that are known to be small."""
    sorted_members = expr("sort_array(collect_list(member)) AS members")
    groups_df = (
        repartition_for_fanout(members_df, *keys).groupBy(*keys).agg(sorted_members)
    )
    exploded_df = groups_df.selectExpr("*", "posexplode(members) AS (place, member1)")
    second_member = expr("explode(slice(members, place + 2, size(members))) AS member2")
    return exploded_df.select(*keys, "member1", second_member)


def _generate_tiled_pairs(
    members_df: DataFrame, keys: list[str], block_size: int, is_new: str
) -> DataFrame:
    """Generate the large-group pairs in which at least one member satisfies ``is_new``.

    Members are hashed into blocks, with blocks of new members numbered first. A tile pairs a block
    of new members with itself or with a later block, and each tile has its own join key.
    """
    block_counts_df = members_df.groupBy(*keys).agg(
        expr(f"ceil(count_if({is_new}) / {block_size}) AS new_blocks"),
        expr(f"ceil(count_if(NOT {is_new}) / {block_size}) AS old_blocks"),
    )
    assigned_df = members_df.join(
        materialize(block_counts_df.filter("new_blocks > 0")), keys
    ).selectExpr(
        "*",
        f"if({is_new}, pmod(xxhash64(member), new_blocks),"
        " new_blocks + pmod(xxhash64(member), old_blocks)) AS block",
    )
    blocks_df = repartition_for_fanout(assigned_df, *keys, "block")
    tile_rows_df = blocks_df.filter("block < new_blocks").selectExpr(
        *keys,
        "member AS one",
        "block AS tile_row",
        "explode(sequence(block, new_blocks + old_blocks - 1)) AS tile_column",
    )
    tile_columns_df = blocks_df.selectExpr(
        *keys,
        "member AS other",
        "explode(sequence(0L, least(block, new_blocks - 1))) AS tile_row",
        "block AS tile_column",
    )
    tile_keys = [*keys, "tile_row", "tile_column"]
    return (
        repartition_for_fanout(tile_rows_df, *tile_keys)
        .hint("merge")
        .join(repartition_for_fanout(tile_columns_df, *tile_keys), tile_keys)
        .filter("tile_row < tile_column OR one < other")
        .selectExpr(
            *keys, "least(one, other) AS member1", "greatest(one, other) AS member2"
        )
    )


def _expand_pairs(
    members_df: DataFrame,
    keys: list[str],
    large_groups_df: DataFrame | None,
    block_size: int,
    is_new: str = "true",
) -> DataFrame:
    """Return one row per group and pair: the group ``keys`` and ``member1`` < ``member2``."""
    if large_groups_df is None:
        return _generate_small_group_pairs(members_df, keys)
    small_pairs_df = _generate_small_group_pairs(
        members_df.join(large_groups_df, keys, "left_anti"), keys
    )
    tiled_pairs_df = _generate_tiled_pairs(
        members_df.join(large_groups_df, keys, "left_semi"), keys, block_size, is_new
    )
    return small_pairs_df.unionByName(tiled_pairs_df)


def _generate_pairs(
    members_df: DataFrame, keys: list[str], block_size: int, is_new: str = "true"
) -> DataFrame:
    large_groups_df, _ = _find_large_groups(members_df, keys, block_size)
    return _expand_pairs(members_df, keys, large_groups_df, block_size, is_new)


def generate_incremental_pairs(
    new_df: DataFrame,
    existing_df: DataFrame,
    keys: Sequence[str],
    member_col: str,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Return the pairs ``member1`` < ``member2`` created by adding ``new_df`` to ``existing_df``.

    ``keys`` identifies a group. Each member of a group must appear only once across both inputs.
    """
    keys = list(keys)

    def with_new_flag(df: DataFrame, is_new: bool) -> DataFrame:
        return df.selectExpr(
            *keys, f"struct({member_col} AS id, {is_new} AS is_new) AS member"
        )

    affected_df = join_lookup(
        existing_df, new_df.select(*keys).distinct(), keys, "left_semi"
    )
    members_df = materialize(
        with_new_flag(new_df, True).unionByName(with_new_flag(affected_df, False))
    )
    pairs_df = _generate_pairs(members_df, keys, block_size, "member.is_new")
    return pairs_df.filter("member1.is_new OR member2.is_new").selectExpr(
        *keys, *_PAIR_ID_COLUMNS
    )


class ExplicitPairCounts:
    """The summaries of :class:`CooccurrenceCounts`, computed from fully enumerated pair counts."""

    def __init__(self, pairs: DataFrame, scope: Sequence[str] = ()) -> None:
        self.pairs = pairs
        self.scope = list(scope)

    def strongest(self, limit: int) -> DataFrame:
        """Return the top pairs per scope by ``shared``, with ``rank_no``; ties go to lower ids."""
        order_by = [desc("shared"), "member1", "member2"]
        return top_n_per_group(self.pairs, self.scope, order_by, limit)

    def frequencies(self) -> DataFrame:
        """Count the ``pairs`` for each scope and observed value of ``shared``."""
        return self.pairs.groupBy(*self.scope, "shared").agg(count("*").alias("pairs"))

    def member_totals(self) -> DataFrame:
        """Return the number of ``pairs`` and total ``strength`` per ``member`` across all scopes."""
        endpoints_df = self.pairs.selectExpr(
            "explode(array(member1, member2)) AS member", "shared"
        )
        by_member = endpoints_df.groupBy("member")
        return by_member.agg(
            count("*").alias("pairs"), F.sum("shared").alias("strength")
        )


class _LargeGroupSummary(NamedTuple):
    """Large-group contributions by equivalence class. A class id is its smallest member id."""

    # Each ``member`` of a large group with its equivalence class (``crowd``).
    members: DataFrame
    # Class pairs ``crowd1`` <= ``crowd2``, of sizes ``heads1`` and ``heads2``, whose member pairs
    # have at least two large groups in common; ``shared`` is that count.
    overlaps: DataFrame
    # Pairs that co-occur in a small group: total groups ``shared``, and how many are ``large``.
    pairs: DataFrame


class CooccurrenceCounts:
    """Count the groups shared by each pair of members, per value of the ``scope`` columns.

    ``members_df`` must have one row per group and member, and no nulls. Its ``details`` columns are
    group attributes that are passed through. Results identify a pair as ``member1`` <
    ``member2`` and give its number of common groups as ``shared``.
    """

    def __init__(
        self,
        members_df: DataFrame,
        group: str,
        member: str,
        scope: Sequence[str] = (),
        details: Sequence[str] = (),
        block_size: int = BLOCK_SIZE,
    ) -> None:
        self.scope = list(scope)
        self.members = materialize(
            members_df.selectExpr(
                *scope, f"{group} AS group_id", *details, f"{member} AS member"
            )
        )
        # Joins would infer these filters on only some plan branches, preventing shuffle reuse.
        for column in self.members.columns:
            self.members = self.members.filter(f"{column} IS NOT NULL")
        self._group = ["group_id", *details]
        self._keys = [*scope, *self._group]
        self._pair = [*scope, "member1", "member2"]
        self._block_size = block_size
        self._large, self._meeting_count = _find_large_groups(
            self.members, self._keys, block_size
        )

    def _counted(self, cooccurrences_df: DataFrame) -> DataFrame:
        return cooccurrences_df.groupBy(*self._pair).agg(count("*").alias("shared"))

    @cached_property
    def meetings(self) -> DataFrame:
        """Co-occurrences: one row per pair and shared ``group_id``. Quadratic in group size."""
        return _expand_pairs(self.members, self._keys, self._large, self._block_size)

    def meetings_that_matter(self, minor: str = "true") -> DataFrame:
        """Return :attr:`meetings`, pruning some pairs whose only common group is a large one.

        Only groups matching the SQL predicate ``minor`` can be skipped. Each member's largest such
        group is excluded from pair generation, which avoids expanding a heavily skewed group. Pairs
        with several common groups are still generated, and at most one common group is missed: the
        smaller of their two excluded groups. A lookup restores it if the other member belongs to it.
        """
        if self._large is None:
            return self.meetings
        member_keys = ["member", *self.scope]
        prunable_df = self.members.join(self._large.filter(minor), self._keys)
        excluded_df = prunable_df.groupBy(*member_keys).agg(
            F.max(struct("size", *self._group)).alias("aside")
        )
        retained_df = materialize(
            join_lookup(
                self.members,
                excluded_df,
                member_keys,
                "left",
                get_hot_keys(self.members, "member"),
            )
            .filter("aside IS NULL OR aside.group_id != group_id")
            .selectExpr(*self._keys, "struct(member AS id, aside) AS member")
        )
        cooccurrences_df = _generate_pairs(retained_df, self._keys, self._block_size)
        first_is_smaller = "member1.aside <= member2.aside"
        restored_df = (
            cooccurrences_df.filter(
                "member1.aside IS NOT NULL AND member2.aside IS NOT NULL"
            )
            .select(*self._pair)
            .distinct()
            .selectExpr(
                "*",
                f"if({first_is_smaller}, member1, member2).aside AS smaller",
                f"if({first_is_smaller}, member2, member1).id AS member",
            )
            .select(*self._pair, "member", "smaller.*")
            .join(prunable_df, [*self._keys, "member"], "left_semi")
        )
        return cooccurrences_df.union(
            restored_df.select(*cooccurrences_df.columns)
        ).selectExpr(*self._keys, *_PAIR_ID_COLUMNS)

    @cached_property
    def pairs(self) -> DataFrame:
        """One row per pair with its co-occurrence count. Quadratic in group size."""
        return self._counted(self.meetings)

    def pairs_by_label(self, labels_col: str) -> DataFrame:
        """Return one row per pair with ``counts``: the number of ``shared`` groups per ``label``.

        ``labels_col`` is the detail column listing a group's labels. Unlike a scope, labels do not
        multiply the co-occurrence rows, which are shuffled only once. The output is sorted by pair
        so that member attributes compress well downstream.
        """
        num_partitions = required_partitions(
            self.members, self._meeting_count, MEETINGS_PER_TASK
        )
        return (
            self.meetings.select(labels_col, *self._pair)
            .repartitionByRange(num_partitions, *self._pair)
            .select(*self._pair, explode(labels_col).alias("label"))
            .groupBy(*self._pair, "label")
            .agg(count("*").alias("shared"))
            .groupBy(*self._pair)
            .agg(expr("collect_list(struct(label, shared)) AS counts"))
            .sortWithinPartitions(*self._pair)
        )

    def _of_both(
        self, pairs: DataFrame, lookup_df: DataFrame, key: str, how: str
    ) -> DataFrame:
        """Join the lookup to both sides of each pair, suffixing its columns with 1 and 2."""
        hot_keys = get_hot_keys(self.members, "member")
        for suffix in "12":
            suffixed_df = lookup_df.toDF(
                *(c if c in self.scope else c + suffix for c in lookup_df.columns)
            )
            pairs = join_lookup(
                pairs, suffixed_df, [key + suffix, *self.scope], how, hot_keys
            )
        return pairs

    @cached_property
    def _crowds(self) -> _LargeGroupSummary | None:
        """The large-group summary, or None if :attr:`pairs` is cheap enough for every query."""
        if self._large is None:
            return None
        large_members_df = self.members.join(self._large, self._keys, "left_semi")
        sorted_groups = expr("sort_array(collect_list(group_id)) AS groups")
        signatures_df = materialize(
            large_members_df.groupBy(*self.scope, "member").agg(sorted_groups)
        )
        signature_keys = ["groups", *self.scope]
        classes_df = materialize(
            signatures_df.groupBy(*signature_keys).agg(
                F.min("member").alias("crowd"), count("*").alias("heads")
            )
        )
        members_df = materialize(
            join_lookup(signatures_df, classes_df, signature_keys).selectExpr(
                *self.scope, "member", "crowd", "size(groups) AS reach"
            )
        )
        class_groups_df = classes_df.select(
            *self.scope, "crowd", explode("groups").alias("group_id")
        )
        small_members_df = self.members.join(self._large, self._keys, "left_anti")
        small_counts_df = self._counted(
            _generate_small_group_pairs(small_members_df, self._keys)
        )
        pairs_df = materialize(
            self._of_both(small_counts_df, members_df, "member", "left")
        )
        return _LargeGroupSummary(
            members_df,
            self._overlaps(classes_df, class_groups_df),
            self._with_large(pairs_df, class_groups_df),
        )

    def _overlaps(self, classes_df: DataFrame, class_groups_df: DataFrame) -> DataFrame:
        class_counts = CooccurrenceCounts(
            class_groups_df,
            "group_id",
            "crowd",
            self.scope,
            block_size=self._block_size,
        )
        class_pairs_df = class_counts._counted(
            class_counts.meetings_that_matter()
        ).filter("shared > 1")
        class_sizes_df = classes_df.selectExpr(*self.scope, "crowd AS member", "heads")
        inter_class_df = self._of_both(
            class_pairs_df, class_sizes_df, "member", "inner"
        ).selectExpr(
            *self.scope,
            "member1 AS crowd1",
            "member2 AS crowd2",
            "heads1",
            "heads2",
            "shared",
        )
        intra_class_df = classes_df.filter("heads > 1 AND size(groups) > 1").selectExpr(
            *self.scope, "crowd", "crowd", "heads", "heads", "size(groups)"
        )
        return materialize(inter_class_df.union(intra_class_df))

    def _with_large(self, pairs: DataFrame, class_groups_df: DataFrame) -> DataFrame:
        """Add shared large groups to the pair counts, probing from the class with fewer groups."""
        class_pair_keys = [*self.scope, "crowd1", "crowd2"]
        first_has_fewer = "reach1 <= reach2"
        probe_df = pairs.dropna(subset=class_pair_keys).selectExpr(
            *class_pair_keys,
            f"if({first_has_fewer}, crowd1, crowd2) AS crowd",
            f"if({first_has_fewer}, crowd2, crowd1) AS other",
        )
        common_groups_df = (
            probe_df.distinct()
            .join(class_groups_df, [*self.scope, "crowd"])
            .selectExpr(*class_pair_keys, "group_id", "other AS crowd")
            .join(class_groups_df, class_groups_df.columns, "left_semi")
        )
        counts_df = join_lookup(
            pairs,
            common_groups_df.groupBy(*class_pair_keys).count(),
            class_pair_keys,
            "left",
        ).fillna(0, "count")
        return counts_df.selectExpr(
            *self._pair, "shared + count AS shared", "count AS large"
        )

    def _sizes(self) -> DataFrame:
        return self.members.groupBy(*self._keys).agg(count("*").alias("size"))

    def _spelt_out(self, overlaps_df: DataFrame, members_df: DataFrame) -> DataFrame:
        """Expand class overlaps into pairs of the given members, counting only large groups."""
        lookup_df = members_df.select(*self.scope, "crowd", "member")
        pairs_df = self._of_both(overlaps_df, lookup_df, "crowd", "inner")
        return pairs_df.filter("crowd1 != crowd2 OR member1 < member2").selectExpr(
            *self.scope,
            "least(member1, member2)",
            "greatest(member1, member2)",
            "shared",
        )

    def _with_exact(self, *lower_bounds: DataFrame) -> DataFrame:
        """Merge lower bounds with the exact counts of small-group pairs, which take precedence."""
        pairs_df = self._crowds.pairs.drop("large")
        for lower_bound_df in lower_bounds:
            pairs_df = pairs_df.union(lower_bound_df)
        return pairs_df.groupBy(*self._pair).agg(F.max("shared").alias("shared"))

    def _summed_over_partners(self, weight_fn: Callable[[Column], Column]) -> DataFrame:
        """Return partial sums (``part``) that add up to the total pair weight of each ``member``.

        ``weight_fn`` maps a shared-group count to a weight. If there are large groups, it must
        return 0 for counts below two.
        """
        endpoints = explode(array("member1", "member2")).alias("member")
        summary = self._crowds
        if summary is None:
            return self.pairs.select(endpoints, weight_fn(col("shared")).alias("part"))
        weight_delta = weight_fn(col("shared")) - weight_fn(col("large"))
        # Within a single class, the second row only subtracts the member's self-pair.
        unpivot_expr = (
            "stack(2, crowd1, heads2, crowd2, if(crowd1 = crowd2, -1L, heads1))"
        )
        sides_df = summary.overlaps.selectExpr(
            "*", f"{unpivot_expr} AS (crowd, partners)"
        )
        class_keys = ["crowd", *self.scope]
        class_weights_df = sides_df.groupBy(*class_keys).agg(
            F.sum(weight_fn(sides_df.shared) * sides_df.partners).alias("part")
        )
        member_weights_df = join_lookup(
            summary.members, class_weights_df, class_keys
        ).select("member", "part")
        return member_weights_df.union(summary.pairs.select(endpoints, weight_delta))

    def repeated(self, min_shared: int = 2) -> DataFrame:
        """Return pairs sharing at least ``min_shared`` groups; quadratic if large groups overlap."""
        counts_df = (
            self._counted(self.meetings_that_matter()) if min_shared > 1 else self.pairs
        )
        return counts_df.filter(col("shared") >= min_shared)

    def network(self, min_shared: int = 2) -> tuple[DataFrame, DataFrame]:
        """Return edges with the same connectivity as :meth:`repeated`, and degrees (``partners``).

        Members of an equivalence class are connected only through its smallest member, which
        avoids a quadratic number of edges.
        """
        summary = self._crowds if min_shared > 1 else None
        if summary is None:
            edges_df = materialize(self.repeated(min_shared))
            partials_df = edges_df.selectExpr(
                "explode(array(member1, member2)) AS member", "1L AS part"
            )
        else:
            overlaps_df = summary.overlaps.filter(col("shared") >= min_shared)
            linked_classes_df = overlaps_df.selectExpr(
                *self.scope, "explode(array(crowd1, crowd2)) AS crowd"
            )
            linked_members_df = summary.members.join(
                linked_classes_df.distinct(), linked_classes_df.columns, "left_semi"
            )
            edges_df = materialize(
                summary.pairs.filter(col("shared") >= min_shared)
                .select(*self._pair)
                .union(overlaps_df.select(*self.scope, "crowd1", "crowd2"))
                .union(linked_members_df.select(*self.scope, "crowd", "member"))
                .filter("member1 != member2")
            )
            partials_df = self._summed_over_partners(
                lambda shared: (shared >= min_shared).cast("long")
            )
        degrees_df = partials_df.groupBy("member").agg(F.sum("part").alias("partners"))
        return edges_df.select(*self._pair), degrees_df.filter("partners > 0")

    def strongest(self, limit: int) -> DataFrame:
        """Return the top pairs per scope by ``shared``, with ``rank_no``; ties go to lower ids."""
        if self._crowds is None:
            candidates_df = self.pairs
        else:
            # Pairs within a large group, or between two classes, are ranked by id unless they
            # share additional groups, so only the first limit + 1 members can reach the top N.
            members_df, overlaps_df, _ = self._crowds
            large_members_df = self.members.join(self._large, self._keys, "left_semi")
            top_group_members_df = top_n_per_group(
                large_members_df, self._keys, ["member"], limit + 1
            )
            baseline_pairs_df = _generate_small_group_pairs(
                top_group_members_df, self._keys
            ).selectExpr(*self._pair, "1L")
            flagged_df = overlaps_df.withColumn("is_within", expr("crowd1 = crowd2"))
            order_by = [desc("shared"), "crowd1", "crowd2"]
            top_overlaps_df = top_n_per_group(
                flagged_df, [*self.scope, "is_within"], order_by, limit
            )
            top_class_members_df = top_n_per_group(
                members_df, [*self.scope, "crowd"], ["member"], limit + 1
            )
            candidates_df = self._with_exact(
                baseline_pairs_df,
                self._spelt_out(top_overlaps_df, top_class_members_df),
            )
        return ExplicitPairCounts(candidates_df, self.scope).strongest(limit)

    def frequencies(self) -> DataFrame:
        """Count the ``pairs`` for each scope and observed value of ``shared``."""
        if self._crowds is None:
            return ExplicitPairCounts(self.pairs, self.scope).frequencies()
        _, overlaps_df, pairs_df = self._crowds
        pair_count_expr = (
            "if(crowd1 = crowd2, heads1 * (heads1 - 1) div 2, heads1 * heads2)"
        )
        corrections_df = pairs_df.selectExpr(
            *self.scope, "stack(2, shared, 1L, large, -1L) AS (shared, pairs)"
        )
        overlap_counts_df = overlaps_df.selectExpr(
            *self.scope, "shared", pair_count_expr
        )
        multi_group_df = corrections_df.union(overlap_counts_df).filter("shared > 1")
        # Subtracting these co-occurrences from the n(n-1)/2 totals leaves the single-group pairs.
        deltas_df = multi_group_df.selectExpr(
            *self.scope,
            "stack(2, shared, pairs, 1L, -shared * pairs) AS (shared, pairs)",
        )
        group_totals_df = self._sizes().selectExpr(
            *self.scope, "1L", "size * (size - 1) div 2"
        )
        by_shared = deltas_df.union(group_totals_df).groupBy(*self.scope, "shared")
        return by_shared.agg(F.sum("pairs").alias("pairs")).filter("pairs > 0")

    def member_totals(self) -> DataFrame:
        """Return the number of ``pairs`` and total ``strength`` per ``member`` across all scopes."""
        if self._crowds is None:
            return ExplicitPairCounts(self.pairs, self.scope).member_totals()
        memberships_df = join_lookup(
            self.members, self._sizes().filter("size > 1"), self._keys
        )
        overcounts_df = self._summed_over_partners(
            lambda shared: greatest(shared - 1, lit(0))
        )
        partials_df = memberships_df.selectExpr(
            "member", "size - 1 AS pairs", "size - 1 AS strength"
        ).union(overcounts_df.selectExpr("member", "-part", "0L"))
        return partials_df.groupBy("member").agg(
            *(F.sum(c).alias(c) for c in ("pairs", "strength"))
        )
