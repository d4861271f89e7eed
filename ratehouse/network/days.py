"""Partition graph searches by date, since each day's graph is independent.

A join-based search scans all edges on every iteration, and larger graphs need more iterations. Days that fit in one
task are searched in memory after a single shuffle. Larger days fall back to joins, which give the same result.
"""

import math
from collections.abc import Callable, Iterator
from itertools import accumulate
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from ratehouse.network.graphs import build_rate_edges
from ratehouse.operators import series
from ratehouse.operators.joins import broadcast_calendar
from ratehouse.scratch import materialize_as_table
from ratehouse.star import StarSchema

# Days with more facts than this are never processed in a single task.
MAX_FACTS_PER_DAY = 4_000_000

# Consecutive days are grouped into buckets of about this many facts, one bucket per task.
FACTS_PER_BUCKET = 1_000_000

DAY_BUCKET_SCHEMA = pa.schema({"date": pa.date32(), "share": pa.int32()})


class DayGraph(NamedTuple):
    """One day's edge list, sorted by `source`. Nodes are indices into `codes`, which is sorted bytewise."""

    codes: pa.Array
    source: np.ndarray
    target: np.ndarray
    weight: np.ndarray
    is_reverse: np.ndarray

    def take(self, edges: np.ndarray) -> Self:
        return DayGraph(self.codes, *(column[edges] for column in self[1:]))

    def is_code(self, code: str) -> np.ndarray:
        return pc.equal(self.codes, code).to_numpy(zero_copy_only=False)

    def both_ways(self) -> Self:
        """Drop self-loops and add the reverse of every edge. Each node's original edges sort first."""
        codes, source, target, weight, is_reverse = self.take(
            self.source != self.target
        )
        column_pairs = (
            (source, target),
            (target, source),
            (weight, weight),
            (is_reverse, ~is_reverse),
        )
        graph = DayGraph(codes, *map(np.concatenate, column_pairs))
        return graph.take(np.argsort(graph.source, stable=True))

    def walk(self, anchor: str) -> Iterator[Self]:
        """Run a breadth-first search, yielding for each hop the first edge to each newly visited node."""
        is_visited = self.is_code(anchor)
        frontier = np.flatnonzero(is_visited)
        while len(frontier):
            edges = leaving(self.source, frontier)
            edges = edges[~is_visited[self.target[edges]]]
            frontier, first_indices = np.unique(self.target[edges], return_index=True)
            is_visited[frontier] = True
            yield self.take(edges[first_indices])


def leaving(source: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    """Return the outgoing edge indices for each of `nodes`, in order. `source` must be sorted."""
    starts = np.searchsorted(source, nodes)
    ends = np.searchsorted(source, nodes, "right")
    counts = ends - starts
    return np.repeat(ends - counts.cumsum(), counts) + np.arange(counts.sum())


def run_daily_search(
    star: StarSchema,
    local_search: Callable[[DayGraph], pa.Table],
    distributed_search: Callable[[DataFrame], DataFrame],
    result_schema: str,
    weight_sql: str = "rate",
) -> DataFrame:
    """Run `local_search` on each day that fits in one task and `distributed_search` on the rest.

    Returns `date` plus the columns in `result_schema`. `weight_sql` is an expression over a quote's `rate` that
    defines the `DayGraph` edge weights. `distributed_search` receives edges from `build_rate_edges`.
    """
    fact_counts = dict(star.dated_facts().groupBy("date").count().collect())
    local_days = sorted(
        day
        for day, num_facts in fact_counts.items()
        if day is not None and num_facts <= MAX_FACTS_PER_DAY
    )
    *offsets, total_facts = accumulate(map(fact_counts.get, local_days), initial=0)
    spark = star.facts.sparkSession
    num_partitions = max(
        math.ceil(total_facts / FACTS_PER_BUCKET), spark.sparkContext.defaultParallelism
    )
    day_buckets = pa.table(
        [local_days, [offset * num_partitions // total_facts for offset in offsets]],
        schema=DAY_BUCKET_SCHEMA,
    )
    calendar = broadcast_calendar(spark.createDataFrame(day_buckets))

    def search_day(edges: pa.Table) -> pa.Table:
        result = local_search(_build_day_graph(edges))
        return result.add_column(
            0, "date", pa.repeat(edges["date"][0], result.num_rows)
        )

    quotes = (
        star.with_codes(series.get_usable_facts(star))
        .where("currency_code IS NOT NULL")
        .join(calendar, "date")
    )
    edges = (
        quotes.repartitionById(num_partitions, "share")
        .groupBy("share", "date", "base_currency", "currency_code")
        .agg(expr(f"min_by({weight_sql}, fact_id) AS weight"))
    )
    local_results = materialize_as_table(
        edges.groupBy("share", "date").applyInArrow(
            search_day, f"date date, {result_schema}"
        )
    )
    if len(local_days) == len(fact_counts):
        return local_results
    return local_results.unionByName(
        distributed_search(build_rate_edges(star).join(calendar, "date", "left_anti"))
    )


def _build_day_graph(edges: pa.Table) -> DayGraph:
    endpoints = pa.concat_arrays(
        [*edges["base_currency"].chunks, *edges["currency_code"].chunks]
    ).dictionary_encode()
    order = pc.sort_indices(endpoints.dictionary).to_numpy()
    source, target = np.argsort(order)[endpoints.indices.to_numpy()].reshape(2, -1)
    graph = DayGraph(
        endpoints.dictionary.take(order),
        source,
        target,
        edges["weight"].to_numpy(),
        np.zeros(len(source), bool),
    )
    return graph.take(np.argsort(source * len(order) + target))
