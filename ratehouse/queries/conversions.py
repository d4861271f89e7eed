"""Queries for cross rates, rate consistency checks and currency conversion."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from ratehouse.analytics import anomalies, conversion, cross_rates
from ratehouse.network import arbitrage, blocs, consensus, routes
from ratehouse.queries.dataset import AS_OF
from ratehouse.schemas import DIM_CURRENCY, SNAPSHOT_RESPONSES
from ratehouse.sources.tables import read_star, read_table, table_path


def cross_rate_from_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the daily EUR/GBP cross rate directly from the raw snapshot responses."""
    responses = read_table(spark, folder, SNAPSHOT_RESPONSES)
    currencies = read_table(spark, folder, DIM_CURRENCY)
    return cross_rates.from_snapshots(responses, currencies, AS_OF)


def rebase_rates(spark: SparkSession, folder: str, new_base: str = "EUR") -> DataFrame:
    """Rebase every stored snapshot to `new_base`."""
    return cross_rates.rebase(read_star(spark, folder), new_base)


def cross_rate_matrix(
    spark: SparkSession,
    folder: str,
    codes: Sequence[str] = cross_rates.MAJOR_CURRENCIES,
) -> DataFrame:
    """Compute the implied daily cross rates between the given currencies for each base currency."""
    return cross_rates.matrix(read_star(spark, folder), codes)


def inverse_rate_check(spark: SparkSession, folder: str) -> DataFrame:
    """Check that base currencies quoting each other on the same day have reciprocal rates."""
    return anomalies.check_inverse_rates(read_star(spark, folder))


def triangular_rate_check(spark: SparkSession, folder: str) -> DataFrame:
    """Find direct quotes that deviate from the cross rate via USD."""
    return anomalies.find_triangular_mismatches(read_star(spark, folder), "USD")


def derive_usd_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Derive a daily USD rate for each currency, via other base currencies when there is no direct quote."""
    return routes.derive_rates(read_star(spark, folder), "USD").withColumnRenamed(
        "rate", "usd_rate"
    )


def best_conversion_rate(
    spark: SparkSession, folder: str, max_hops: int = 4
) -> DataFrame:
    """Find the best daily rate from USD to each currency using at most `max_hops` conversions."""
    return routes.find_best_rates(read_star(spark, folder), "USD", max_hops)


def consensus_usd_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile quotes from all base currencies into one USD rate per currency and day."""
    return consensus.fit_consensus_rates(
        read_star(spark, folder), "USD"
    ).withColumnRenamed("rate", "usd_rate")


def arbitrage_cycles(spark: SparkSession, folder: str) -> DataFrame:
    """Find an arbitrage cycle for each day, if one exists."""
    return arbitrage.find_arbitrage_cycles(read_star(spark, folder))


def pegged_currency_blocs(spark: SparkSession, folder: str) -> DataFrame:
    """Find groups of currencies connected by pegged exchange rates."""
    return blocs.find_pegged_blocs(read_star(spark, folder))


def convert_orders_asof(spark: SparkSession, folder: str) -> DataFrame:
    """Convert each order to the reporting currencies using the rate as of its order date."""
    return conversion.convert_orders(
        spark.read.parquet(table_path(folder, "orders")), read_star(spark, folder)
    )


def revalue_open_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the unrealised FX gain or loss on unshipped order lines at each month end."""
    orders, line_items = (
        spark.read.parquet(table_path(folder, name)) for name in ("orders", "lineitem")
    )
    return conversion.revalue_open_lines(orders, line_items, read_star(spark, folder))


def translate_monthly_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Translate monthly USD revenue into each quoted currency at current-year and prior-year average rates."""
    return conversion.translate_revenue(
        spark.read.parquet(table_path(folder, "lineitem")), read_star(spark, folder)
    )


def format_converted_amounts(spark: SparkSession, folder: str) -> DataFrame:
    """Convert 1000 base currency units at each stored rate and apply the target currency's display format."""
    return conversion.display_amounts(read_star(spark, folder))
