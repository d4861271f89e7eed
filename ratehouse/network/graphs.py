"""Distributed graphs of daily quotes. All days are searched at once using join-based message passing."""

from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from ratehouse.operators import series
from ratehouse.operators.joins import broadcast_calendar, lookup
from ratehouse.scratch import ScratchTables
from ratehouse.star import StarSchema

NODE_KEY = ["date", "currency_code"]

# A currency's outgoing edges for one day are split into shards of about this size to spread them across tasks.
EDGES_PER_SHARD = 50_000


def build_rate_edges(star: StarSchema) -> DataFrame:
    """Return (`date`, `source`, `target`, `rate`) edges, where one unit of `source` buys `rate` units of `target`."""
    return series.get_points_with_codes(star).toDF("date", "source", "target", "rate")


def both_ways(edges: DataFrame) -> DataFrame:
    """Drop self-loops and add the reverse of every edge, with the same rate and `is_reverse` set."""
    return edges.where("source != target").selectExpr(
        "date",
        "rate",
        "stack(2, source, target, false, target, source, true) AS (source, target, is_reverse)",
    )


class Graph:
    """A graph whose edges are partitioned and sorted once, so each search pass only shuffles nodes.

    `nodes` holds every currency with outgoing edges, with its out-degree as `degree`. The edge cache is backed by a
    stored table, from which partitions are recomputed if an executor is lost.
    """

    def __init__(self, edges: DataFrame, scratch: ScratchTables):
        self.spark = edges.sparkSession
        self.scratch = scratch
        stored_edges = scratch.hold(edges.withColumnRenamed("source", "currency_code"))
        self.nodes = scratch.hold(
            stored_edges.groupBy(*NODE_KEY).agg(expr("count(*) AS degree"))
        )
        sharded_edges = lookup(stored_edges, self.nodes, NODE_KEY).withColumn(
            "shard", expr(f"pmod(hash(target), {_shard_count_sql()})")
        )
        self.edges = sharded_edges.drop("degree").repartition(
            self._partitions(), *NODE_KEY, "shard"
        )
        self.edges = self.edges.sortWithinPartitions(*NODE_KEY, "shard").persist()
        self.edges.count()

    def leaving(self, nodes: DataFrame) -> DataFrame:
        """Join `nodes` to their outgoing edges. `nodes` must include the `degree` column."""
        replicated = nodes.selectExpr(
            "*", f"explode(sequence(0, {_shard_count_sql()} - 1)) AS shard"
        )
        return self.edges.join(replicated, [*NODE_KEY, "shard"])

    def per_day(self, daily_values: pa.Table) -> DataFrame:
        """Convert an Arrow table with at most one row per `date` to a DataFrame for a broadcast join."""
        return broadcast_calendar(self.spark.createDataFrame(daily_values))

    def _partitions(self) -> int:
        num_edges = self.nodes.agg(F.sum("degree")).first()[0] or 0
        return min(
            num_edges // EDGES_PER_SHARD + 1,
            int(self.spark.conf.get("spark.sql.shuffle.partitions")),
        )


@contextmanager
def cached_graph(edges: DataFrame) -> Iterator[Graph]:
    """Yield a cached graph, then unpersist it and release its `scratch` tables on exit."""
    with ScratchTables(edges.sparkSession) as scratch:
        graph = Graph(edges, scratch)
        try:
            yield graph
        finally:
            graph.edges.unpersist()


def _shard_count_sql() -> str:
    return f"ceil(degree / {EDGES_PER_SHARD})"
