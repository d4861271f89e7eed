"""Distributed union-find (connected components) using only DataFrame operations.

Edges are rewritten until they form a forest of depth one, where every node points to the minimum node of its component.
The algorithm alternates small-star and large-star steps (Kiveris et al., 2014): a union of each node's parents, then
path compression. In practice, even a chain converges in a logarithmic number of iterations. Each step is a min
aggregation with a map-side combine, plus a join that adaptive query execution can split, so components can be any size.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr

from ratehouse.llm.frames import StagingTables
from ratehouse.operators.joins import lookup


def find_roots(edges_df: DataFrame, staging: StagingTables) -> DataFrame:
    """Return (`node`, `root`) for every non-root node, where the root is the minimum node of its component.

    `edges_df` must have two columns of the same orderable type and should be cheap to read twice. The result is valid
    only as long as `edges_df` and `staging` are.
    """
    pairs_df = edges_df.toDF("one", "other").where("one != other")
    forest_df = pairs_df.selectExpr(
        "greatest(one, other) AS node", "least(one, other) AS parent"
    )
    while not _is_flat(forest_df):
        forest_df = staging.hold(_compress_paths(_union_parents(forest_df)).distinct())
    return forest_df.withColumnRenamed("parent", "root")


def with_roots(df: DataFrame, roots_df: DataFrame) -> DataFrame:
    """Add the `root` of each row's `node`. An isolated node is its own root."""
    return lookup(df, roots_df, ["node"], "left").withColumn(
        "root", coalesce("root", "node")
    )


def _with_min_parent(forest_df: DataFrame, join_key: str) -> DataFrame:
    min_parent_df = forest_df.groupBy(col("node").alias(join_key)).agg(
        F.min("parent").alias("least")
    )
    return lookup(forest_df, min_parent_df, [join_key], "left")


def _union_parents(forest_df: DataFrame) -> DataFrame:
    """Keep each node's minimum parent and attach its other parents to that one."""
    return _with_min_parent(forest_df, "node").selectExpr(
        "if(parent = least, node, parent) AS node", "least AS parent"
    )


def _compress_paths(forest_df: DataFrame) -> DataFrame:
    """Repoint each edge to its parent's minimum parent, if there is one."""
    return _with_min_parent(forest_df, "parent").selectExpr(
        "node", "coalesce(least, parent) AS parent"
    )


def _is_flat(forest_df: DataFrame) -> bool:
    """Check for convergence: no node has multiple parents, or both a parent and a child."""
    roles_df = forest_df.selectExpr(
        "stack(2, node, true, parent, false) AS (node, is_child)"
    )
    node_status_df = roles_df.groupBy("node").agg(
        expr("bool_or(is_child) AND count(*) > 1 AS is_tangled")
    )
    return node_status_df.where("is_tangled").count() == 0
