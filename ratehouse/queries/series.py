"""Trend, risk and anomaly queries over exchange rate time series."""

import logging

from pyspark.sql import DataFrame, SparkSession

from ratehouse.analytics import anomalies, risk, trends
from ratehouse.queries.dataset import create_scratch_store
from ratehouse.scratch import materialize_as_table
from ratehouse.sources.tables import read_star

log = logging.getLogger(__name__)


def latest_rate_per_currency(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest valid rate and its age for each currency pair."""
    return trends.latest_rate_per_currency(read_star(spark, folder))


def daily_rate_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each rate's change since the previous quote."""
    return trends.daily_changes(read_star(spark, folder))


def monthly_rate_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the monthly open, high, low, close and mean rates."""
    return trends.monthly_summary(read_star(spark, folder))


def rolling_rate_statistics(
    spark: SparkSession, folder: str, window_days: int = 30
) -> DataFrame:
    """Compute the rolling mean, range and dispersion of each series."""
    return trends.rolling_statistics(read_star(spark, folder), window_days)


def fill_calendar_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Forward-fill the last valid rate so that every calendar day has a value."""
    return trends.forward_fill_rates(read_star(spark, folder))


def top_daily_movers(spark: SparkSession, folder: str, top: int = 5) -> DataFrame:
    """Return the currencies with the largest moves for each base currency and day."""
    return trends.top_movers(read_star(spark, folder), top)


def base_strength_index(spark: SparkSession, folder: str) -> DataFrame:
    """Compute a chained index of each base currency's value against all its quote currencies."""
    return trends.strength_index(read_star(spark, folder))


def yearly_volatility_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Rank currencies by daily return volatility within each base currency and year."""
    return risk.yearly_volatility(read_star(spark, folder))


def max_drawdown(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the maximum peak-to-trough drawdown of each series."""
    return risk.max_drawdown(read_star(spark, folder))


def ewma_volatility(spark: SparkSession, folder: str, decay: float = 0.94) -> DataFrame:
    """Compute the exponentially weighted daily volatility of each series."""
    return risk.ewma_volatility(read_star(spark, folder), decay)


def approx_return_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the median and tail quantiles of daily returns per base currency and year."""
    return risk.return_quantiles(read_star(spark, folder))


def backtest_value_at_risk(spark: SparkSession, folder: str) -> DataFrame:
    """Return each currency's daily 99% value at risk and realised loss, and save the breach rate per base currency."""
    backtest = materialize_as_table(risk.value_at_risk(read_star(spark, folder)))
    store = create_scratch_store(spark)
    with store.change() as txn:
        txn.replace(risk.BREACH_SHARES, risk.compute_breach_shares(backtest))
    log.info(
        "The table %s in %s has each base's share of breaches.",
        risk.BREACH_SHARES.name,
        store.location,
    )
    return backtest


def correlation_with_eur(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the correlation between each currency's daily returns and those of EUR."""
    return risk.correlation_with(read_star(spark, folder), "EUR")


def stale_rate_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Find runs of consecutive unchanged rates."""
    return anomalies.find_stale_runs(read_star(spark, folder))


def rate_spikes(spark: SparkSession, folder: str) -> DataFrame:
    """Detect rates that are outliers relative to the surrounding days, such as decimal point errors."""
    return anomalies.detect_spikes(read_star(spark, folder))


def detect_redenominations(spark: SparkSession, folder: str) -> DataFrame:
    """Find the dates of currency redenominations, which distort rate ranges and returns."""
    return anomalies.redenominations(read_star(spark, folder))
