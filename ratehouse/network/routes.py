"""Derive cross rates from an anchor currency to all others by chaining quotes."""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from ratehouse.network.days import DayGraph, run_daily_search
from ratehouse.network.graphs import (
    NODE_KEY,
    Graph,
    both_ways,
    cached_graph,
    build_rate_edges,
)
from ratehouse.operators.shapes import union_by_name
from ratehouse.scratch import materialize_as_table
from ratehouse.star import StarSchema


def derive_rates(star: StarSchema, anchor: str = "USD") -> DataFrame:
    """Derive a daily `rate` from the anchor to each connected currency along the shortest undirected path of quotes.

    `via` is the smallest neighbouring code one hop closer to the anchor; its direct quote is preferred to the reverse.
    `hops`, `via` and `rate` are null for currencies that are unreachable from the anchor that day.
    """
    local_search = partial(_derive_day, anchor=anchor)
    distributed_search = partial(_derive_distributed, anchor=anchor)
    return run_daily_search(
        star,
        local_search,
        distributed_search,
        "currency_code string, hops int, via string, rate double",
    )


def _derive_day(day: DayGraph, anchor: str) -> pa.Table:
    graph, num_nodes = day.both_ways(), len(day.codes)
    hops = day.is_code(anchor).astype(np.int32) - 1
    via = np.zeros(num_nodes, int)
    rate = np.ones(num_nodes)
    for depth, hop in enumerate(graph.walk(anchor), start=1):
        hops[hop.target], via[hop.target], source_rate = (
            depth,
            hop.source,
            rate[hop.source],
        )
        rate[hop.target] = np.where(
            hop.is_reverse, source_rate / hop.weight, source_rate * hop.weight
        )
    columns = {
        "currency_code": day.codes,
        "hops": pa.array(hops, mask=hops < 0),
        "via": day.codes.take(pa.array(via, mask=hops <= 0)),
        "rate": pa.array(rate, mask=hops < 0),
    }
    return pa.table(columns).filter(np.bincount(graph.source, minlength=num_nodes) > 0)


def _derive_distributed(edges: DataFrame, anchor: str) -> DataFrame:
    with cached_graph(both_ways(edges)) as graph:
        return materialize_as_table(
            graph.nodes.join(walk(graph, anchor), NODE_KEY, "left").select(
                *NODE_KEY, "hops", "via", "rate"
            )
        )


def walk(graph: Graph, anchor: str) -> DataFrame:
    """Return the reachable nodes of a bidirectional graph, using breadth-first search with one join per hop."""
    start_nodes = graph.nodes.where(col("currency_code") == anchor)
    layers = [
        start_nodes.selectExpr("*", "0 AS hops", "string(NULL) AS via", "1D AS rate")
    ]
    while not layers[-1].isEmpty():
        out_edges = graph.leaving(
            layers[-1].selectExpr(
                *NODE_KEY, "degree", "currency_code AS via", "rate AS held"
            )
        )
        neighbours = out_edges.groupBy("date", expr("target AS currency_code")).agg(
            expr(f"{len(layers)} AS hops"),
            expr("min(via) AS via"),
            expr(
                "min_by(if(is_reverse, held / rate, held * rate), struct(via, is_reverse)) AS rate"
            ),
        )
        # Edges are bidirectional, so any previously visited neighbour is in one of the last two layers.
        layers.append(
            graph.scratch.hold(
                neighbours.join(union_by_name(layers[-2:]), NODE_KEY, "left_anti").join(
                    graph.nodes, NODE_KEY
                )
            )
        )
    return union_by_name(layers)


def find_best_rates(
    star: StarSchema, anchor: str = "USD", max_exchanges: int = 4
) -> DataFrame:
    """Return the best daily rate from the anchor to each currency within `max_exchanges` hops, and the direct rate.

    Only each currency's best rate is propagated to the next hop, so paths are never enumerated.
    """
    is_anchor = col("currency_code") == anchor
    with cached_graph(build_rate_edges(star).where("source != target")) as graph:
        best_rates = direct_rates = graph.edges.where(is_anchor).selectExpr(
            "date",
            "target AS currency_code",
            "rate AS best_rate",
            "rate AS direct_rate",
        )
        for _ in range(max_exchanges - 1):
            out_edges = graph.leaving(best_rates.join(graph.nodes, NODE_KEY))
            candidate_rates = out_edges.selectExpr(
                "date", "target", "best_rate * rate", "NULL"
            )
            best_rates = (
                direct_rates.union(candidate_rates)
                .groupBy(*NODE_KEY)
                .agg(
                    expr("max(best_rate) AS best_rate"),
                    expr("max(direct_rate) AS direct_rate"),
                )
            )
        return materialize_as_table(best_rates.where(~is_anchor))
