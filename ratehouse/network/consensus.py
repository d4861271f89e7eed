"""Fit one consistent rate per currency and day by least squares over all of the day's quotes.

With `level` as a currency's log rate from the anchor, each quote gives level(target) - level(source) = ln(rate).
The optimal levels solve a linear system in the graph Laplacian. The solver uses conjugate gradients, preconditioned
by node degree, which requires only sums over edges. It is initialised with rates from a breadth-first search from
the anchor, which are already correct wherever the quotes agree. Long chains of quotes converge slowly, so the
in-memory solver first eliminates low-degree nodes exactly.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from ratehouse.network.days import DayGraph, leaving, run_daily_search
from ratehouse.network.graphs import NODE_KEY, Graph, both_ways, cached_graph
from ratehouse.network.routes import walk
from ratehouse.operators.shapes import union_by_name
from ratehouse.scratch import ScratchTables, materialize_as_table
from ratehouse.star import StarSchema

# A day has converged when the mean of its squared residuals, each divided by node degree, falls below this.
CONVERGENCE_TOLERANCE = 1e-26

# Eliminating a node connects all of its neighbours (fill-in), so it is only worthwhile up to this degree.
LOW_DEGREE_THRESHOLD = 5


def fit_consensus_rates(star: StarSchema, anchor: str = "USD") -> DataFrame:
    """Fit a daily `rate` from the anchor to every other currency connected to it, weighting all quotes equally."""
    local_search = partial(_fit_day, anchor=anchor)
    distributed_search = partial(_fit_distributed, anchor=anchor)
    levels = run_daily_search(
        star,
        local_search,
        distributed_search,
        "currency_code string, level double",
        "ln(rate)",
    )
    return levels.selectExpr(*NODE_KEY, "exp(level) AS rate")


def _fit_day(day: DayGraph, anchor: str) -> pa.Table:
    graph, num_nodes = day.both_ways(), len(day.codes)
    graph = graph._replace(
        weight=np.where(graph.is_reverse, -graph.weight, graph.weight)
    )
    level = np.zeros(num_nodes)
    is_free = np.zeros(num_nodes, bool)
    for hop in graph.walk(anchor):
        level[hop.target], is_free[hop.target] = level[hop.source] + hop.weight, True
    _, source, target, log_rate, _ = graph.take(is_free[graph.source])
    residual = _sum_by_index(
        source, level[target] - level[source] - log_rate, num_nodes
    )
    is_target_free = is_free[target]
    anchor_weight = np.where(
        is_free, _sum_by_index(source, ~is_target_free, num_nodes), 1
    )
    level += _solve_corrections(
        source[is_target_free], target[is_target_free], anchor_weight, residual
    )
    return pa.table({"currency_code": day.codes, "level": level}).filter(is_free)


def _solve_corrections(
    source: np.ndarray,
    target: np.ndarray,
    anchor_weight: np.ndarray,
    residual: np.ndarray,
) -> np.ndarray:
    """Solve for the level corrections that cancel the residuals.

    `anchor_weight` is the weight of each node's edges to the anchor. A node's correction is its own term plus a
    weighted mean of its neighbours' corrections, so it can be eliminated and recovered by back substitution.
    Non-adjacent nodes are eliminated in the same pass.
    """
    num_nodes = len(residual)
    weight = np.ones(len(source))
    eliminations = []
    rng = np.random.default_rng(0)
    while True:
        edge_keys, inverse_indices = np.unique(
            source * num_nodes + target, return_inverse=True
        )
        (source, target), weight = np.divmod(edge_keys, num_nodes), _sum_by_index(
            inverse_indices, weight, len(edge_keys)
        )
        neighbour_counts = np.bincount(source, minlength=num_nodes)
        degree = anchor_weight + _sum_by_index(source, weight, num_nodes)
        is_pivot = (neighbour_counts > 0) & (neighbour_counts <= LOW_DEGREE_THRESHOLD)
        rank = neighbour_counts + rng.random(num_nodes)
        is_pivot[source[rank[target] <= rank[source]]] = False
        if 200 * is_pivot.sum() <= np.count_nonzero(neighbour_counts):
            break
        pivot_edges = np.flatnonzero(is_pivot[source])
        pivots = source[pivot_edges]
        neighbours = target[pivot_edges]
        multiplier = weight[pivot_edges] / degree[source[pivot_edges]]
        eliminations.append((pivots, neighbours, multiplier))
        residual = residual + _sum_by_index(
            neighbours, multiplier * residual[pivots], num_nodes
        )
        anchor_weight = np.where(
            is_pivot,
            degree,
            anchor_weight
            + _sum_by_index(neighbours, multiplier * anchor_weight[pivots], num_nodes),
        )
        left_edges = np.repeat(pivot_edges, neighbour_counts[pivots])
        right_edges = leaving(source, pivots)
        is_retained = ~is_pivot[source] & ~is_pivot[target]
        left_edges, right_edges = (
            left_edges[left_edges != right_edges],
            right_edges[left_edges != right_edges],
        )
        weight = np.append(
            weight[is_retained],
            weight[left_edges] * weight[right_edges] / degree[source[left_edges]],
        )
        source = np.append(source[is_retained], target[left_edges])
        target = np.append(target[is_retained], target[right_edges])
    correction = residual / degree
    is_remaining = neighbour_counts > 0
    reduced_index = np.cumsum(neighbour_counts > 0) - 1
    correction[is_remaining] = _solve_conjugate_gradient(
        reduced_index[source],
        reduced_index[target],
        weight,
        degree[is_remaining],
        residual[is_remaining],
    )
    for pivots, neighbours, multiplier in reversed(eliminations):
        correction += _sum_by_index(
            pivots, multiplier * correction[neighbours], num_nodes
        )
    return correction


def _solve_conjugate_gradient(
    source: np.ndarray,
    target: np.ndarray,
    weight: np.ndarray,
    degree: np.ndarray,
    residual: np.ndarray,
) -> np.ndarray:
    correction = np.zeros(len(degree))
    direction = residual / degree
    misfit = residual @ direction
    while misfit > CONVERGENCE_TOLERANCE * len(degree):
        laplacian_product = degree * direction - _sum_by_index(
            target, weight * direction[source], len(degree)
        )
        step = misfit / (direction @ laplacian_product)
        correction = correction + step * direction
        residual = residual - step * laplacian_product
        previous_misfit = misfit
        misfit = residual @ (residual / degree)
        direction = residual / degree + misfit / previous_misfit * direction
    return correction


def _sum_by_index(indices: np.ndarray, values: np.ndarray, size: int) -> np.ndarray:
    return np.bincount(indices, values, size).astype(float, copy=False)


def _fit_distributed(edges: DataFrame, anchor: str) -> DataFrame:
    """Run conjugate gradients using joins, with a separate step size for each day.

    Converged days stop sending messages and are removed from the loop whenever they make up at least half of its nodes.
    """
    with cached_graph(both_ways(edges)) as graph, ScratchTables(
        graph.spark
    ) as state_tables:
        nodes, converged_states = (
            state_tables.hold(_init_solver_state(graph, anchor)),
            [],
        )
        while True:
            inflows = _with_inflow(
                graph, nodes, nodes.where("direction != 0"), "direction"
            )
            state = state_tables.advance(
                inflows.withColumn("effect", expr("degree * direction - inflow")).drop(
                    "inflow"
                )
            )
            daily_steps = _compute_step_sizes(state)
            active_days = daily_steps.filter(pc.field("step") != 0)
            if not active_days.num_rows:
                return materialize_as_table(
                    union_by_name([*converged_states, state]).select(*NODE_KEY, "level")
                )
            if (
                2 * pc.sum(active_days["codes"]).as_py()
                <= pc.sum(daily_steps["codes"]).as_py()
            ):
                converged_states.append(
                    graph.scratch.hold(
                        state.join(graph.per_day(active_days), "date", "left_anti")
                    )
                )
                daily_steps = active_days
            nodes = state.join(graph.per_day(daily_steps), "date").selectExpr(
                *NODE_KEY,
                "degree",
                "level + step * direction AS level",
                "residual - step * effect AS residual",
                "if(step = 0, 0, (residual - step * effect) / degree + carry * direction) AS direction",
            )


def _init_solver_state(graph: Graph, anchor: str) -> DataFrame:
    reachable = walk(graph, anchor).selectExpr(*NODE_KEY, "degree", "ln(rate) AS level")
    inflows = _with_inflow(
        graph, reachable, reachable, "level + if(is_reverse, -ln(rate), ln(rate))"
    )
    return inflows.where(col("currency_code") != anchor).selectExpr(
        *NODE_KEY,
        "degree",
        "level",
        "inflow - degree * level AS residual",
        "residual / degree AS direction",
    )


def _with_inflow(
    graph: Graph, nodes: DataFrame, senders: DataFrame, message_sql: str
) -> DataFrame:
    """Add an `inflow` column that sums `message_sql` over each node's incoming edges from `senders`."""
    messages = graph.leaving(senders).selectExpr(
        "date", "target AS currency_code", f"{message_sql} AS inflow"
    )
    node_aggs = (F.max(name).alias(name) for name in nodes.drop(*NODE_KEY).columns)
    combined = nodes.unionByName(messages, allowMissingColumns=True)
    return (
        combined.groupBy(*NODE_KEY)
        .agg(*node_aggs, expr("coalesce(sum(inflow), 0) AS inflow"))
        .where("degree IS NOT NULL")
    )


def _compute_step_sizes(state: DataFrame) -> pa.Table:
    """Return one row of conjugate gradient coefficients per day, with a `step` of 0 for converged days.

    The misfit after the step is expanded into sums over the current state, which avoids a second scan.
    """
    sums = state.groupBy("date").agg(
        expr("count(*) AS codes"),
        expr("sum(residual * residual / degree) AS misfit"),
        expr("sum(residual * effect / degree) AS overlap"),
        expr("sum(effect * effect / degree) AS reach"),
        expr("sum(direction * effect) AS curvature"),
    )
    return sums.selectExpr(
        "date",
        "codes",
        f"if(misfit > {CONVERGENCE_TOLERANCE}D * codes AND curvature > 0, misfit / curvature, 0) AS step",
        "if(step = 0, 0, greatest(1 + step * (step * reach - 2 * overlap) / misfit, 0)) AS carry",
    ).toArrow()
