"""Find blocs of currencies that are pegged to each other, directly or transitively."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from ratehouse.operators import series
from ratehouse.operators.joins import lookup
from ratehouse.operators.series import SERIES_KEY
from ratehouse.scratch import ScratchTables, materialize_as_table
from ratehouse.star import StarSchema


def find_pegs(
    star: StarSchema, min_points: int = 20, max_ratio: float = 1.002
) -> DataFrame:
    """Return (`source`, `target`) for series with at least `min_points` points and max/min rate within `max_ratio`."""
    peg_flags = (
        series.get_points(star)
        .groupBy(*SERIES_KEY)
        .agg(
            expr(
                f"count(*) >= {min_points} AND max(rate) <= {max_ratio}D * min(rate) AS is_fixed"
            )
        )
    )
    pegs = star.with_codes(peg_flags.where("is_fixed")).where(
        "base_currency != currency_code"
    )
    return pegs.selectExpr("base_currency AS source", "currency_code AS target")


def find_pegged_blocs(
    star: StarSchema, min_points: int = 20, max_ratio: float = 1.002
) -> DataFrame:
    """Return each pegged currency with its `bloc`, labelled by the smallest member code, and the `bloc_size`."""
    members = components(find_pegs(star, min_points, max_ratio))
    blocs = members.groupBy("component").agg(
        expr("min(node) AS bloc"), expr("count(*) AS bloc_size")
    )
    return lookup(members, blocs, ["component"]).selectExpr(
        "node AS currency_code", "bloc", "bloc_size"
    )


def components(edges: DataFrame) -> DataFrame:
    """Return an undirected graph's connected components as (`node`, `component`), labelled by an arbitrary member.

    Uses randomised contraction (Boegeholz, Brand and Todor, 2020). Each pass merges every node into its neighbour
    with the lowest hash, itself included. On average this removes a constant fraction of the nodes in any graph,
    so even a long chain needs only O(log n) passes.
    """
    with ScratchTables(edges.sparkSession) as scratch:
        edges, contractions = scratch.hold(edges), []
        while not contractions or not edges.isEmpty():
            neighbours = edges.selectExpr(
                "stack(4, source, source, source, target, target, source, target, target)"
            )
            representative = expr(
                f"min_by(near, struct(xxhash64(near, {len(contractions)}), near)) AS component"
            )
            contractions.append(
                scratch.hold(
                    neighbours.toDF("node", "near").groupBy("node").agg(representative)
                )
            )
            for endpoint in ("source", "target"):
                merged = lookup(
                    edges, contractions[-1].toDF(endpoint, "component"), [endpoint]
                )
                edges = merged.drop(endpoint).withColumnRenamed("component", endpoint)
            edges = scratch.hold(edges.where("source != target").distinct())
        members = contractions.pop()
        for contraction in reversed(contractions):
            resolved = lookup(
                contraction, members.toDF("component", "final"), ["component"], "left"
            )
            members = resolved.selectExpr(
                "node", "coalesce(final, component) AS component"
            )
        return materialize_as_table(members)
