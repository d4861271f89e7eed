"""Detect arbitrage cycles, which can only occur when quotes are inconsistent.

The search runs Bellman-Ford on log rates: every currency starts with a gain of 0 and propagates each improvement to
the currencies it quotes. Either the gains converge, or an improvement revisits a node. As in Brent's cycle detection,
each improvement tracks its `origin`, the node it was at when the current round began, and each round has twice as
many passes as the last. Nodes store only their predecessor, `via`; cycles are rebuilt by backtracking through the passes.
"""

import math
from datetime import date
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from ratehouse.network.days import DayGraph, leaving, run_daily_search
from ratehouse.network.graphs import NODE_KEY, Graph, cached_graph
from ratehouse.scratch import ScratchTables, materialize_as_table
from ratehouse.star import StarSchema

CYCLES_SCHEMA = pa.schema(
    {
        "date": pa.date32(),
        "cycle_codes": pa.list_(pa.string()),
        "log_gain": pa.float64(),
    }
)

# Log-gain improvements below this threshold are treated as floating-point noise.
GAIN_TOLERANCE = 1e-12

INITIAL_PASSES = 4


def find_arbitrage_cycles(star: StarSchema, fee: float = 0.005) -> DataFrame:
    """Report whether each day has a cycle of any length that is profitable after a `fee` per exchange, with an example.

    The search stops for a day as soon as it finds a cycle or no gain improves.
    """
    local_search, distributed_search = (
        partial(search, log_kept=math.log1p(-fee))
        for search in (_find_cycle_for_day, _find_cycles_by_joins)
    )
    daily_cycles = run_daily_search(
        star,
        local_search,
        distributed_search,
        "cycle_codes array<string>, log_gain double",
        "ln(rate)",
    )
    return daily_cycles.selectExpr(
        "date",
        "log_gain IS NOT NULL AS has_cycle",
        "cycle_codes",
        "exp(log_gain) AS gain",
    )


def _find_cycle_for_day(day: DayGraph, log_kept: float) -> pa.Table:
    return pa.Table.from_pylist(
        [_search_day(day, log_kept)], CYCLES_SCHEMA
    ).drop_columns("date")


def _search_day(day: DayGraph, log_kept: float) -> dict:
    """Run the `_search` algorithm in memory for one day. Both break ties by the greatest currency code."""
    num_nodes = len(day.codes)
    source_nodes = np.unique(day.source)
    _, source, target, log_rate, _ = day.take(
        (day.source != day.target) & np.isin(day.target, source_nodes)
    )
    gain, improved = np.zeros(num_nodes), source_nodes
    for round_index in count():
        origin = np.arange(num_nodes)
        passes = [(improved, gain[improved], improved)]
        for _ in range(INITIAL_PASSES << round_index):
            edges = leaving(source, improved)
            sender, receiver = source[edges], target[edges]
            candidate_gain = gain[sender] + log_rate[edges] + log_kept
            best_gain = np.full(num_nodes, -np.inf)
            via = np.zeros(num_nodes, int)
            np.maximum.at(best_gain, receiver, candidate_gain)
            np.maximum.at(
                via,
                receiver,
                np.where(candidate_gain == best_gain[receiver], sender, 0),
            )
            improved = np.flatnonzero(best_gain > gain + GAIN_TOLERANCE)
            if not len(improved):
                return {}
            gain[improved], origin[improved] = (
                best_gain[improved],
                origin[via[improved]],
            )
            passes.append((improved, gain[improved], via[improved]))
            cycle_nodes = improved[origin[improved] == improved]
            if len(cycle_nodes) or len(source_nodes) < len(passes):
                return _backtrack_day_cycle(
                    day, passes, cycle_nodes[0] if len(cycle_nodes) else improved[0]
                )


def _backtrack_day_cycle(
    day: DayGraph, passes: list[tuple[np.ndarray, ...]], node: int
) -> dict:
    visited_gains = {}
    for improved, gains, via in reversed(passes):
        index = np.searchsorted(improved, node)
        if node in visited_gains:
            break
        visited_gains[node], node = gains[index], via[index]
    path = list(visited_gains)[::-1]
    codes = day.codes.take(path[: path.index(node) + 1]).to_pylist()
    return {"cycle_codes": codes, "log_gain": visited_gains[node] - gains[index]}


def _find_cycles_by_joins(edges: DataFrame, log_kept: float) -> DataFrame:
    with cached_graph(edges) as graph:
        cycles = graph.per_day(
            pa.Table.from_pylist(_search(graph, log_kept), CYCLES_SCHEMA)
        )
        return materialize_as_table(
            graph.nodes.select("date").distinct().join(cycles, "date", "left")
        )


def _search(graph: Graph, log_kept: float) -> list[dict]:
    state = graph.nodes.selectExpr("*", "0D AS gain", "currency_code AS via")
    cycles = []
    with ScratchTables(graph.spark) as state_tables:
        for round_index in count():
            state = state.withColumn("origin", col("currency_code"))
            passes = [(state, {})]
            for _ in range(INITIAL_PASSES << round_index):
                state = state_tables.hold(_relax_edges(graph, state, log_kept))
                # A path with more steps than the day has nodes must also contain a cycle, regardless of its origin.
                daily_status = state.groupBy("date").agg(
                    expr(
                        "min(currency_code) FILTER (WHERE via IS NOT NULL) AS improved"
                    ),
                    expr(
                        "min(currency_code) FILTER (WHERE origin = currency_code) AS returned"
                    ),
                    expr(f"count(*) <= {len(passes)} AS is_exhausted"),
                )
                improved_days = daily_status.dropna(subset="improved")
                end_nodes = dict(
                    improved_days.selectExpr(
                        "date", "coalesce(returned, if(is_exhausted, improved, NULL))"
                    ).collect()
                )
                passes.append(
                    (
                        state,
                        {
                            day: code
                            for day, code in end_nodes.items()
                            if code is not None
                        },
                    )
                )
                active_days = [day for day, code in end_nodes.items() if code is None]
                if not active_days:
                    return cycles + _backtrack_cycles(graph, passes)
                state = state.join(
                    graph.per_day(pa.table({"date": active_days})), "date", "left_semi"
                )
            cycles += _backtrack_cycles(graph, passes)
            state_tables.release(keep=1)


def _relax_edges(graph: Graph, state: DataFrame, log_kept: float) -> DataFrame:
    """Return the state after one relaxation pass. `via` and `origin` are null for nodes that did not improve."""
    out_edges = graph.leaving(state.where("via IS NOT NULL")).where(
        "target != currency_code"
    )
    candidate_sql = f"struct(gain + ln(rate) + {log_kept}D AS gain, currency_code AS via, origin) AS offer"
    candidates = out_edges.selectExpr("date", "target AS currency_code", candidate_sql)
    combined = state.select(*NODE_KEY, "degree", "gain").unionByName(
        candidates, allowMissingColumns=True
    )
    best = combined.groupBy(*NODE_KEY).agg(
        *(F.max(name).alias(name) for name in ("degree", "gain", "offer"))
    )
    relaxed = best.withColumn(
        "offer", expr(f"if(offer.gain > gain + {GAIN_TOLERANCE}D, offer, NULL)")
    )
    # Nodes without outgoing edges have a null degree and cannot be part of a cycle.
    return relaxed.where("degree IS NOT NULL").selectExpr(
        *NODE_KEY,
        "degree",
        "coalesce(offer.gain, gain) AS gain",
        "offer.via",
        "offer.origin",
    )


def _backtrack_cycles(
    graph: Graph, passes: list[tuple[DataFrame, dict[date, str]]]
) -> list[dict]:
    """Backtrack from where each day's cycle was detected until a node repeats, collecting one row per day per pass."""
    current_nodes, gains_by_day, cycles = {}, {}, []
    for state, end_nodes in reversed(passes):
        current_nodes |= end_nodes
        if not current_nodes:
            continue
        node_states = state.join(
            graph.per_day(
                pa.table([list(current_nodes), list(current_nodes.values())], NODE_KEY)
            ),
            NODE_KEY,
        )
        for day, code, gain, via in node_states.select(
            *NODE_KEY, "gain", "via"
        ).collect():
            visited_gains = gains_by_day.setdefault(day, {})
            if code in visited_gains:
                codes = list(visited_gains)[::-1]
                cycles.append(
                    dict(
                        zip(
                            CYCLES_SCHEMA.names,
                            (
                                day,
                                codes[: codes.index(code) + 1],
                                visited_gains[code] - gain,
                            ),
                        )
                    )
                )
                del current_nodes[day]
            else:
                visited_gains[code], current_nodes[day] = gain, via
    return cycles
