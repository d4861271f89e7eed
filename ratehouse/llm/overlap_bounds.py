"""Exact bounds on multiset (bag) overlap that prune candidate pairs with no false negatives.

All bounds are DataFrame operations. A set is treated as a bag with no duplicates.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from ratehouse.operators.joins import lookup

# Number of longs per bitmap. Each element of a bag sets or flips one bit.
BITMAP_LONGS = 64

ROUNDING_TOLERANCE = 1e-6


def bitmap_filter_sql(threshold: float) -> str:
    """Build a SQL predicate that filters node pairs by `bitmap` and `length` (an upper bound on the element count).

    The Hamming distance between two bitmaps is a lower bound on the size of the bags' symmetric difference. The sum
    uses `aggregate` because unrolling it would generate a method too large for the JVM to compile.
    """
    hamming_distance = "aggregate(zip_with(bitmap, other_bitmap, (a, b) -> bit_count(a ^ b)), 0, (total, n) -> total + n)"
    return f"{hamming_distance} <= (length + other_length) * {(1 - threshold) / (1 + threshold)}D + {ROUNDING_TOLERANCE}D"


def with_size_bounds(nodes: DataFrame, threshold: float) -> DataFrame:
    """Replace each node's 64-bit `elements` with `size` and `reach` columns, both null if `elements` is null.

    `reach` is the maximum size of a similar node with a different `root`. Only elements that also occur in another
    group can contribute to such a match, so texts that share a template but little else are pruned.
    """
    exploded = nodes.selectExpr(
        "node", "xxhash64(root) AS holder", "explode(elements) AS element"
    )
    shared_elements = (
        exploded.groupBy("element")
        .agg(expr("min(holder) < max(holder) AS is_spread"))
        .where("is_spread")
    )
    shared_counts = (
        lookup(exploded, shared_elements, ["element"], "left_semi")
        .groupBy("node")
        .count()
    )
    return nodes.join(shared_counts, "node", "left").selectExpr(
        "* EXCEPT (elements, count)",
        "array_size(elements) AS size",
        f"coalesce(count, 0) * {(1 + threshold) / threshold}D - array_size(elements) + {ROUNDING_TOLERANCE}D AS reach",
    )
