"""Group verified near duplicates from LSH band buckets, using only DataFrame operations.

Two nodes are candidates if they share a bucket and the rest of their signatures does not rule them out. The groups
are identical to those from verifying every candidate pair, without enumerating all pairs in a bucket:

1. Compare each member of a bucket with the member that has the highest centrality. This connects a group of near
   duplicates of any size with about one comparison per member.
2. Skip members that are now in the same group. In buckets that still contain several groups, compare the members
   outside the largest group with those of the other groups, in slices distributed across the cluster.
3. Before comparing any text, use `overlap_bounds` to prune members of large buckets that cannot match a member of
   another group, and to filter out most non-matching pairs by their bitmaps.
"""

import math
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, expr

from ratehouse.llm.frames import StagingTables
from ratehouse.llm.overlap_bounds import bitmap_filter_sql, with_size_bounds
from ratehouse.llm.union_find import find_roots, with_roots
from ratehouse.operators.joins import lookup

SLICE_MEMBERS = 128

# At or above this bucket size, filtering the pairs would cost more than counting the members' elements.
CROWDED_MEMBERS = 4096

# A sketch is an array of longs that packs the lowest four bits of each signature component.
COMPONENTS_PER_LONG = 16

# Reject a pair if its sketch mismatches exceed the expected count at the threshold by this many standard deviations.
# The false negative rate for pairs at the threshold is below 1 in 10,000.
SKETCH_DEVIATIONS = 4.2


class Comparison(NamedTuple):
    """Node comparison settings: prefilter on sketches of size `components`, then apply `verify`.

    `verify` filters rows of `node`, `other`, `text` and `other_text` by `threshold`. `elements` is a SQL expression for
    the multiset derived from a node's `text`; it may be null if the similarity measure is not based on multisets.
    """

    threshold: float
    components: int
    verify: Callable[[DataFrame], DataFrame]
    elements: str = "CAST(NULL AS array<bigint>)"


def find_colliding_nodes(signatures_df: DataFrame) -> DataFrame:
    """Return the nodes that share a bucket, keeping only their shared `buckets`. Input nodes must be distinct.

    `centrality` is the total size of a node's shared buckets. It is highest for the text that others were copied from.
    """
    # A plain `explode` would push a filter below the caller's shuffle, preventing Spark from reusing the exchange.
    members_df = signatures_df.selectExpr("node", "explode_outer(buckets) AS bucket")
    shared_buckets_df = members_df.groupBy("bucket").count().where("count > 1")
    collisions_df = members_df.join(
        shared_buckets_df.selectExpr("explode(array(bucket)) AS bucket", "count"),
        "bucket",
    )
    return collisions_df.groupBy("node").agg(
        collect_list("bucket").alias("buckets"), F.sum("count").alias("centrality")
    )


def find_similar_groups(
    nodes_df: DataFrame, comparison: Comparison, staging: StagingTables
) -> DataFrame:
    """Return (`node`, `root`) for nodes connected to a smaller node by verified edges; valid for the life of `staging`.

    `nodes_df` is the materialised output of `find_colliding_nodes` plus `sketch`, `bitmap`, `length` and `text`. All but
    `text` may be null for a node whose buckets have two members each; its pairs are then verified without prefiltering.
    """

    def verify_pairs(pairs_df: DataFrame, prefilter_sql: str = "true") -> DataFrame:
        texts_df = nodes_df.select("node", "text", "bitmap", "length")
        other_texts_df = texts_df.toDF(
            "other", "other_text", "other_bitmap", "other_length"
        )
        text_pairs_df = lookup(
            lookup(pairs_df, other_texts_df, ["other"]), texts_df, ["node"]
        ).where(prefilter_sql)
        return staging.hold(comparison.verify(text_pairs_df).select("node", "other"))

    centre_pairs_df = staging.hold(_pair_with_centres(nodes_df, comparison))
    candidates_df = (
        centre_pairs_df.where("is_candidate").select("node", "other").distinct()
    )
    roots_df = find_roots(
        verify_pairs(
            candidates_df, f"({bitmap_filter_sql(comparison.threshold)}) IS NOT FALSE"
        ),
        staging,
    )

    elements_sql = f"if(array_max(places.members) >= {CROWDED_MEMBERS}, {comparison.elements}, NULL) AS elements"
    unresolved_nodes_df = _find_unresolved_nodes(centre_pairs_df, roots_df).join(
        nodes_df, "node"
    )
    unresolved_df = staging.hold(
        unresolved_nodes_df.selectExpr(
            "node", "root", "places", "sketch", "bitmap", "length", elements_sql
        )
    )
    if unresolved_df.isEmpty():
        return roots_df
    edges_df = verify_pairs(_cross_group_candidate_pairs(unresolved_df, comparison))
    return (
        roots_df
        if edges_df.isEmpty()
        else find_roots(roots_df.union(edges_df), staging)
    )


def _sketch_filter_sql(comparison: Comparison) -> str:
    num_longs = math.ceil(comparison.components / COMPONENTS_PER_LONG)
    xor_exprs = (f"(sketch[{i}] ^ other_sketch[{i}])" for i in range(num_longs))
    mismatch_counts = (
        f"bit_count(({x} | ({x} >> 1) | ({x} >> 2) | ({x} >> 3)) & {0x1111111111111111}L)"
        for x in xor_exprs
    )
    mismatch_prob = (1 - comparison.threshold) * 15 / 16
    expected = comparison.components * mismatch_prob
    return f"{' + '.join(mismatch_counts)} <= {math.floor(expected + SKETCH_DEVIATIONS * math.sqrt(expected * (1 - mismatch_prob)))}"


def _pair_with_centres(nodes_df: DataFrame, comparison: Comparison) -> DataFrame:
    """Pair each bucket's highest-centrality node, as `other`, with every remaining member of the bucket."""
    members_df = nodes_df.selectExpr(
        "node", "sketch", "centrality", "explode(buckets) AS bucket"
    )
    centres_df = members_df.groupBy("bucket").agg(
        expr("max(struct(centrality, node, sketch)) AS centre")
    )
    centre_lookup_df = centres_df.selectExpr(
        "bucket", "centre.node AS other", "centre.sketch AS other_sketch"
    )
    pairs_df = lookup(members_df, centre_lookup_df, ["bucket"]).where("node != other")
    return pairs_df.selectExpr(
        "bucket",
        "node",
        "other",
        f"({_sketch_filter_sql(comparison)}) IS NOT FALSE AS is_candidate",
    )


def _find_unresolved_nodes(
    centre_pairs_df: DataFrame, roots_df: DataFrame
) -> DataFrame:
    """Return each node that shares a bucket with another group, with its `root` and those memberships as `places`."""
    members_df = with_roots(centre_pairs_df.select("node", "bucket"), roots_df)
    bucket_stats_df = (
        members_df.groupBy("bucket", "root")
        .count()
        .groupBy("bucket")
        .agg(
            expr("count(*) AS groups"),
            expr("sum(count) AS members"),
            expr("max(struct(count, root)).root AS largest"),
        )
    )
    memberships = expr(
        "collect_list(struct(bucket, members, root = largest AS in_largest)) AS places"
    )
    return (
        lookup(members_df, bucket_stats_df.where("groups > 1"), ["bucket"])
        .groupBy("node", "root")
        .agg(memberships)
    )


def _find_prunable_nodes(nodes_df: DataFrame, threshold: float) -> DataFrame:
    """Return the members of large buckets that cannot meet the threshold even with the smallest possible match there."""
    size_bounds_df = with_size_bounds(
        nodes_df.select("node", "root", "places", "elements"), threshold
    )
    members_df = size_bounds_df.selectExpr(
        "node", "size", "reach", "inline(places)"
    ).where(f"members >= {CROWDED_MEMBERS}")
    with_min_size_df = lookup(
        members_df,
        members_df.groupBy("bucket").agg(F.min("size").alias("least_size")),
        ["bucket"],
    )
    return with_min_size_df.where(
        f"reach < greatest(least_size, size * {threshold}D)"
    ).select("bucket", "node")


def _cross_group_candidate_pairs(
    unresolved_df: DataFrame, comparison: Comparison
) -> DataFrame:
    """Return candidate pairs from different groups. Each pair is emitted only for its lowest shared bucket ID."""
    node_cols = ["root", "sketch", "bitmap", "length", "buckets"]
    num_slices_sql = f"ceil(members / {SLICE_MEMBERS})"
    members_df = unresolved_df.selectExpr(
        "*", "places.bucket AS buckets", "inline(places)"
    )
    small_group_members_df = members_df.where("NOT in_largest")
    large_bucket_nodes_df = unresolved_df.where("elements IS NOT NULL")
    if not large_bucket_nodes_df.isEmpty():
        small_group_members_df = small_group_members_df.join(
            _find_prunable_nodes(large_bucket_nodes_df, comparison.threshold),
            ["bucket", "node"],
            "left_anti",
        )
    replicated_df = small_group_members_df.selectExpr(
        "bucket",
        f"explode(sequence(0, {num_slices_sql} - 1)) AS slice",
        "node",
        *node_cols,
    )
    salted_df = members_df.selectExpr(
        "bucket",
        f"pmod(hash(node), {num_slices_sql}) AS slice",
        "node AS other",
        *(f"{name} AS other_{name}" for name in (*node_cols, "in_largest")),
    )
    pairs_df = replicated_df.join(salted_df, ["bucket", "slice"]).where(f"""
        (other_in_largest OR root < other_root)
        AND {_sketch_filter_sql(comparison)}
        AND NOT exists(buckets, earlier -> earlier < bucket AND array_contains(other_buckets, earlier))
        AND {bitmap_filter_sql(comparison.threshold)}""")
    return pairs_df.select("node", "other")
