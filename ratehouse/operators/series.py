"""Clean daily time series built from the fact table, used as the input to all analysis.

A series is keyed by base and quote currency. Its data point for a day is the first stored fact with a usable rate.
Each series therefore has at most one point per calendar day, so window partitions are bounded regardless of key skew.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, when

from ratehouse.functions.rates import is_usable
from ratehouse.operators.joins import lookup
from ratehouse.star import StarSchema

SERIES_KEY = ["base_currency", "currency_id"]

# Window spec for an OVER clause. Ordering by date means range frames are measured in calendar days.
SERIES_WINDOW_SPEC = "PARTITION BY base_currency, currency_id ORDER BY date"
CUMULATIVE_WINDOW = f"OVER ({SERIES_WINDOW_SPEC} ROWS UNBOUNDED PRECEDING)"
PRECEDING_WINDOW = (
    f"OVER ({SERIES_WINDOW_SPEC} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
)


def get_usable_facts(star: StarSchema) -> DataFrame:
    """Return facts with a non-null base currency and a usable rate, joined to their dates."""
    return star.dated_facts().where("base_currency IS NOT NULL").where(is_usable())


def to_points(facts: DataFrame) -> DataFrame:
    """Deduplicate usable facts to one (`base_currency`, `currency_id`, `date`, `rate`, `fact_id`) per series and day."""
    return facts.groupBy(*SERIES_KEY, "date").agg(
        expr("min_by(rate, fact_id) AS rate"), expr("min(fact_id) AS fact_id")
    )


def get_points(star: StarSchema, base: str | None = None) -> DataFrame:
    """Return series points, optionally filtered by `base`. Duplicates are partially aggregated before the shuffle."""
    facts = get_usable_facts(star)
    return to_points(
        facts if base is None else facts.where(col("base_currency") == base)
    )


def get_points_for_codes(star: StarSchema, codes: Sequence[str]) -> DataFrame:
    """Return the points for a small set of currencies, with their `currency_code`.

    The currency ids, one per code, are collected first. This avoids a join on the most heavily skewed keys and
    lets the scan skip other currencies' facts.
    """
    selected_currencies = star.currencies.where(col("short_code").isin(list(codes)))
    code_by_id = dict(selected_currencies.select("currency_id", "short_code").collect())
    facts = get_usable_facts(star).where(col("currency_id").isin(list(code_by_id)))
    code_exprs = (
        when(expr(f"currency_id = {currency_id}"), code)
        for currency_id, code in code_by_id.items()
    )
    return to_points(facts).withColumn(
        "currency_code", coalesce(*code_exprs, expr("string(NULL)"))
    )


def get_points_with_codes(star: StarSchema) -> DataFrame:
    """Return (`date`, `base_currency`, `currency_code`, `rate`) points for every currency with a non-null code."""
    points = star.with_codes(to_points(get_usable_facts(star))).where(
        "currency_code IS NOT NULL"
    )
    return points.select("date", "base_currency", "currency_code", "rate")


def get_latest_points(star: StarSchema) -> DataFrame:
    """Return the latest point of each series, using a single aggregation that shuffles one row per series."""
    return (
        get_usable_facts(star)
        .groupBy(*SERIES_KEY)
        .agg(
            expr("max(date) AS date"),
            expr("min_by(rate, struct(-unix_date(date), fact_id)) AS rate"),
        )
    )


def with_previous_point(series_points: DataFrame) -> DataFrame:
    """Add `previous_date` and `previous_rate` from the preceding point in the series, regardless of date gaps."""
    return series_points.selectExpr(
        "*",
        f"lag(date) OVER ({SERIES_WINDOW_SPEC}) AS previous_date",
        f"lag(rate) OVER ({SERIES_WINDOW_SPEC}) AS previous_rate",
    )


def compute_log_returns(series_points: DataFrame) -> DataFrame:
    """Add `previous_rate` and `log_return`, keeping only rows whose series has a point on the previous calendar day."""
    consecutive = (
        with_previous_point(series_points)
        .where("datediff(date, previous_date) = 1")
        .drop("previous_date")
    )
    # The log of the ratio is more precise, but the ratio of extreme rates can overflow or underflow a double.
    log_ratio = "ln(rate / previous_rate)"
    log_return = (
        f"if({log_ratio} < double('inf'), {log_ratio}, ln(rate) - ln(previous_rate))"
    )
    return consecutive.selectExpr("*", f"{log_return} AS log_return")


def drop_self_quotes(df: DataFrame, star: StarSchema) -> DataFrame:
    """Drop series whose base and quote currency are the same."""
    self_pairs = star.currencies.selectExpr(
        "short_code AS base_currency", "currency_id"
    )
    return lookup(df, self_pairs, SERIES_KEY, "left_anti")
