"""Exchange rate risk metrics: volatility, drawdown, value at risk and correlation."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from ratehouse.operators import series
from ratehouse.operators.joins import lookup
from ratehouse.operators.keys import with_group_row_number
from ratehouse.operators.series import (
    PRECEDING_WINDOW,
    SERIES_WINDOW_SPEC,
    SERIES_KEY,
    CUMULATIVE_WINDOW,
)
from ratehouse.schemas import Table, ddl
from ratehouse.scratch import materialize
from ratehouse.star import StarSchema

# Minimum number of returns needed for meaningful statistics on a series.
MIN_RETURNS = 20

# Rates are quoted on every calendar day.
DAYS_PER_YEAR = 365

# A quantile's rank error is at most the number of returns divided by this value.
QUANTILE_ACCURACY = 2000

BREACH_SHARES = Table(
    "breach_shares",
    {"base_currency": "string", "tested_days": "bigint", "breach_share": "double"},
    key=("base_currency",),
)


def yearly_volatility(star: StarSchema, min_returns: int = MIN_RETURNS) -> DataFrame:
    """Compute annualised volatility of daily returns per series and year, and its rank (`place`) within the base.

    Series may be skewed towards one base, so ranking uses a distributed sort instead of a window function.
    """
    yearly_stats = (
        series.compute_log_returns(series.get_points(star))
        .groupBy(*SERIES_KEY, expr("year(date) AS year"))
        .agg(
            expr("count(*) AS return_count"),
            expr(f"stddev_samp(log_return) * sqrt({DAYS_PER_YEAR}) AS volatility"),
        )
    )
    eligible = materialize(yearly_stats.where(f"return_count >= {min_returns}"))
    sort_order = [F.round("volatility", 9).desc(), "currency_id"]
    ranked = with_group_row_number(
        eligible, ["base_currency", "year"], sort_order, "place"
    )
    return ranked.selectExpr(
        *SERIES_KEY, "year", "return_count", "volatility", "int(place) AS place"
    )


def max_drawdown(star: StarSchema) -> DataFrame:
    """Compute each series' maximum drawdown as a fraction of the prior peak. Ties go to the earliest dates."""
    peaks = series.get_points(star).selectExpr(
        "*", f"min(struct(-rate AS depth, date)) {CUMULATIVE_WINDOW} AS peak"
    )
    drawdowns = peaks.selectExpr(
        *SERIES_KEY,
        """struct(1 - rate / -peak.depth AS drawdown, peak.date AS peak_date, -peak.depth AS peak_rate,
                  date AS trough_date, rate AS trough_rate) AS fall""",
    )
    max_drawdowns = drawdowns.groupBy(*SERIES_KEY).agg(
        expr("min_by(fall, struct(-fall.drawdown, fall.trough_date)) AS fall")
    )
    return max_drawdowns.select(*SERIES_KEY, "fall.*")


def ewma_volatility(star: StarSchema, decay: float = 0.94) -> DataFrame:
    """Compute EWMA volatility at each return, with variance = decay * previous variance + (1 - decay) * return^2.

    The recurrence expands to a sum of squared returns weighted by `decay`^age, computed as a running sum of terms
    divided by `decay`^step and then rescaled. The step counter resets in each block to keep the powers within the
    range of a double. Each block carries over the previous block's final value; older blocks are ignored because
    their weight has decayed below 1e-100.
    """
    block_size = math.ceil(-100 / math.log10(decay))
    indexed = series.compute_log_returns(series.get_points(star)).selectExpr(
        "*", f"row_number() OVER ({SERIES_WINDOW_SPEC}) - 1 AS n"
    )
    terms = indexed.selectExpr(
        *SERIES_KEY,
        "date",
        f"n DIV {block_size} AS block",
        f"n - n DIV {block_size} * {block_size} + 1 AS step",
        f"pow({decay}D, step) AS weight",
        f"if(n = 0, 1, 1 - {decay}D) * log_return * log_return AS term",
    )
    block_window = "OVER (PARTITION BY base_currency, currency_id, block ORDER BY date ROWS UNBOUNDED PRECEDING)"
    block_sums = terms.selectExpr(
        "*", f"weight * sum(term / weight) {block_window} AS own"
    )
    carryover = f"coalesce(last(if(step = {block_size}, own, NULL), true) {PRECEDING_WINDOW}, 0)"
    return block_sums.selectExpr(
        *SERIES_KEY, "date", f"sqrt(own + weight * {carryover}) AS volatility"
    )


def return_quantiles(star: StarSchema) -> DataFrame:
    """Compute the approximate 1st, 50th and 99th percentiles of returns per base and year."""
    yearly_stats = (
        series.compute_log_returns(series.get_points(star))
        .groupBy("base_currency", expr("year(date) AS year"))
        .agg(
            expr("count(*) AS return_count"),
            expr(
                f"percentile_approx(log_return, array(0.01, 0.5, 0.99), {QUANTILE_ACCURACY}) AS q"
            ),
        )
    )
    return yearly_stats.selectExpr(
        "base_currency",
        "year",
        "return_count",
        "q[0] AS p01",
        "q[1] AS p50",
        "q[2] AS p99",
    )


def value_at_risk(
    star: StarSchema,
    history: int = 250,
    min_history: int = MIN_RETURNS,
    tail_percent: int = 1,
) -> DataFrame:
    """Backtest each day's `loss` from holding a currency against the historical VaR of the prior `history` losses.

    Let k be `tail_percent` percent of the available history, rounded up. `value_at_risk` is the k-th largest loss and
    `expected_shortfall` is the mean of the k largest. Series are streamed in date order, without sorting each window.
    """
    losses = series.compute_log_returns(series.get_points(star)).selectExpr(
        *SERIES_KEY,
        "date",
        "1 - previous_rate / rate AS loss",
        f"row_number() OVER ({SERIES_WINDOW_SPEC}) - 1 AS earlier",
    )
    ordered_losses = losses.selectExpr(
        "*", f"least(earlier, {history}) AS history_days"
    ).sortWithinPartitions(*SERIES_KEY, "date")

    def add_risk_metrics(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        loss_buffer = np.empty(0)
        for batch in batches:
            loss_buffer = np.append(loss_buffer[-history:], batch["loss"])
            window_sizes = batch["history_days"].to_numpy()
            k = np.ceil(window_sizes * tail_percent / 100).astype(int).clip(1)
            top_losses = _rolling_top_k(loss_buffer, window_sizes, k.max(initial=1))
            tail_losses = np.where(
                np.arange(top_losses.shape[1], 0, -1) <= k[:, None], top_losses, 0
            )
            batch_with_var = batch.append_column(
                "value_at_risk", pa.array(top_losses[np.arange(len(k)), -k])
            )
            yield batch_with_var.append_column(
                "expected_shortfall", pa.array(tail_losses.sum(axis=1) / k)
            )

    risk_metrics = ordered_losses.mapInArrow(
        add_risk_metrics,
        f"{ddl(dict(ordered_losses.dtypes))}, value_at_risk double, expected_shortfall double",
    )
    eligible = risk_metrics.where(f"earlier >= {min_history}").drop("earlier")
    return eligible.selectExpr("*", "loss > value_at_risk AS is_breach")


def _rolling_top_k(values: np.ndarray, window_sizes: np.ndarray, k: int) -> np.ndarray:
    """Return the `k` largest values in the window preceding each of the last `len(window_sizes)` values.

    Each result row is ascending and padded with -inf. Uses binary lifting: the top k of each span of 1, 2, 4, ...
    values is merged from its two halves, and a window combines one span per set bit of its size.
    """

    def merge_top_k(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return np.sort(np.hstack([left, right]))[:, k:]

    span_top_k = np.pad(values[:, None], ((0, 0), (k - 1, 0)), constant_values=-np.inf)
    top_k = np.full((len(window_sizes), k), -np.inf)
    end_indices = np.arange(len(values) - len(window_sizes), len(values)) - 1
    for width in 1 << np.arange(int(window_sizes.max(initial=0)).bit_length()):
        rows = np.flatnonzero(window_sizes & width)
        top_k[rows] = merge_top_k(top_k[rows], span_top_k[end_indices[rows]])
        end_indices[rows] -= width
        span_top_k[width:] = merge_top_k(span_top_k[width:], span_top_k[:-width])
    return top_k


def compute_breach_shares(backtest: DataFrame) -> DataFrame:
    """Compute the fraction of losses that exceeded `value_at_risk` per base, in the `BREACH_SHARES` schema."""
    return backtest.groupBy("base_currency").agg(
        expr("count(*) AS tested_days"),
        expr("count_if(is_breach) / count(*) AS breach_share"),
    )


def correlation_with(
    star: StarSchema, code: str = "EUR", min_returns: int = MIN_RETURNS
) -> DataFrame:
    """Compute the correlation and beta of each series' returns against benchmark currency `code` in the same base."""
    benchmark = series.compute_log_returns(
        series.get_points_for_codes(star, [code])
    ).selectExpr(
        "base_currency",
        "date",
        "currency_id AS leader_id",
        "log_return AS leader_return",
    )
    paired = lookup(
        series.compute_log_returns(series.get_points(star)),
        benchmark,
        ["base_currency", "date"],
    )
    moments = (
        paired.where("currency_id != leader_id")
        .groupBy(*SERIES_KEY)
        .agg(
            expr("count(*) AS shared_days"),
            expr("covar_pop(log_return, leader_return) AS covariance"),
            _variance("log_return").alias("own_variance"),
            _variance("leader_return").alias("leader_variance"),
        )
    )
    return moments.where(f"shared_days >= {min_returns}").selectExpr(
        *SERIES_KEY,
        "shared_days",
        "try_divide(covariance, sqrt(own_variance * leader_variance)) AS correlation",
        "try_divide(covariance, leader_variance) AS beta",
    )


def _variance(col_name: str) -> Column:
    """Return the population variance, forcing 0 for a constant column since merging partial aggregates is inexact."""
    return expr(f"if(min({col_name}) = max({col_name}), 0, var_pop({col_name}))")
