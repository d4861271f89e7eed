"""Anomaly detection for stored rates: stale values, outliers, and inconsistencies across base currencies."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from ratehouse.operators import series
from ratehouse.operators.joins import lookup
from ratehouse.operators.series import SERIES_WINDOW_SPEC, SERIES_KEY, CUMULATIVE_WINDOW
from ratehouse.star import StarSchema

# Maximum relative difference at which two derivations of the same rate are considered consistent.
TOLERANCE = 0.005


def find_stale_runs(star: StarSchema, min_points: int = 5) -> DataFrame:
    """Find runs of consecutive points with an identical rate, which suggest a stale feed or a currency peg."""
    lagged = series.with_previous_point(series.get_points(star))
    with_run_ids = lagged.selectExpr(
        "*", f"count_if(rate != previous_rate) {CUMULATIVE_WINDOW} AS run"
    )
    runs = with_run_ids.groupBy(*SERIES_KEY, "run").agg(
        expr("min(date) AS run_start"),
        expr("max(date) AS run_end"),
        expr("count(*) AS points"),
        expr("min(rate) AS rate"),
    )
    long_runs = series.drop_self_quotes(runs.where(f"points >= {min_points}"), star)
    return long_runs.select(*SERIES_KEY, "run_start", "run_end", "points", "rate")


def detect_spikes(
    star: StarSchema, days: int = 5, min_points: int = 5, factor: float = 2.0
) -> DataFrame:
    """Find points more than `factor` times above or below the rolling median over `days` days on either side."""
    window_rates = f"sort_array(collect_list(rate) OVER ({SERIES_WINDOW_SPEC} RANGE BETWEEN {days} PRECEDING AND {days} FOLLOWING))"
    windowed = (
        series.get_points(star)
        .selectExpr("*", f"{window_rates} AS nearby")
        .where(f"size(nearby) >= {min_points}")
    )
    median = (
        "nearby[int((size(nearby) - 1) / 2)] / 2 + nearby[int(size(nearby) / 2)] / 2"
    )
    with_median = windowed.selectExpr(
        "fact_id", *SERIES_KEY, "date", "rate", f"{median} AS median_rate"
    )
    return with_median.where(
        f"rate > median_rate * {factor}D OR rate < median_rate / {factor}D"
    )


def redenominations(
    star: StarSchema, window_size: int = 3, log_tolerance: float = 0.1
) -> DataFrame:
    """Find the dates on which a currency permanently dropped `zeros` zeros; negative means the base dropped them.

    The `window_size` rates starting on that date must all be that many powers of ten below the preceding
    `window_size` rates, within `log_tolerance` on a log10 scale. Inflation is too gradual to qualify. Decimal point
    errors eventually revert, so opposite jumps of equal magnitude cancel out, however far apart. At most the net
    number of jumps is reported, with the latest taking priority.
    """
    before_window = f"OVER ({SERIES_WINDOW_SPEC} ROWS BETWEEN {window_size} PRECEDING AND 1 PRECEDING)"
    after_window = f"OVER ({SERIES_WINDOW_SPEC} ROWS BETWEEN CURRENT ROW AND {window_size - 1} FOLLOWING)"
    level_shifts = series.with_previous_point(series.get_points(star)).selectExpr(
        *SERIES_KEY,
        "date",
        "int(rint(log10(previous_rate) - log10(rate))) AS zeros",
        "previous_rate",
        "rate",
        f"count(*) {before_window} + count(*) {after_window} AS points",
        f"log10(min(rate) {before_window}) - log10(max(rate) {after_window}) AS least_fall",
        f"log10(max(rate) {before_window}) - log10(min(rate) {after_window}) AS most_fall",
    )
    is_sustained = f"points = {2 * window_size} AND least_fall >= zeros - {log_tolerance}D AND most_fall <= zeros + {log_tolerance}D"
    jumps = level_shifts.where(
        f"zeros != 0 AND abs(log10(previous_rate) - log10(rate) - zeros) <= {log_tolerance}D"
    )
    with_net_count = jumps.selectExpr(
        "*",
        "sum(zeros) OVER (PARTITION BY base_currency, currency_id, abs(zeros)) / zeros AS left_over",
    )
    ranked = with_net_count.where(is_sustained).selectExpr(
        "*",
        "row_number() OVER (PARTITION BY base_currency, currency_id, zeros ORDER BY date DESC) AS place",
    )
    return ranked.where("place <= left_over").select(
        *SERIES_KEY, "date", "zeros", "previous_rate", "rate"
    )


def check_inverse_rates(star: StarSchema, tolerance: float = TOLERANCE) -> DataFrame:
    """For each date and currency pair quoted in both directions, check that the two rates multiply to about 1."""
    quotes = star.with_codes(series.get_usable_facts(star)).where(
        "base_currency != currency_code"
    )
    pairs = quotes.groupBy(
        "date",
        expr("least(base_currency, currency_code) AS code_a"),
        expr("greatest(base_currency, currency_code) AS code_b"),
    ).agg(
        expr(
            "min_by(rate, fact_id) FILTER (WHERE base_currency < currency_code) AS rate_ab"
        ),
        expr(
            "min_by(rate, fact_id) FILTER (WHERE base_currency > currency_code) AS rate_ba"
        ),
    )
    return pairs.dropna().selectExpr(
        "*",
        "rate_ab * rate_ba AS round_trip",
        f"abs(rate_ab * rate_ba - 1) <= {tolerance}D AS is_consistent",
    )


def find_triangular_mismatches(
    star: StarSchema, hub_code: str = "USD", tolerance: float = TOLERANCE
) -> DataFrame:
    """Find direct quotes that differ from the cross rate implied by same-day quotes with `hub_code` as the base."""
    points = series.to_points(series.get_usable_facts(star))
    legs = star.with_codes(points.where(col("base_currency") == hub_code)).where(
        col("currency_code") != hub_code
    )
    to_currency = legs.selectExpr(
        "date", "currency_id", "currency_code", "rate AS hub_to_currency"
    )
    to_base = legs.selectExpr(
        "date", "currency_code AS base_currency", "rate AS hub_to_base"
    )
    with_legs = lookup(
        lookup(points, to_base, ["date", "base_currency"]),
        to_currency,
        ["date", "currency_id"],
    )
    with_implied_rate = with_legs.where("base_currency != currency_code").selectExpr(
        "date",
        "base_currency",
        "currency_code",
        "rate",
        "hub_to_currency / hub_to_base AS implied_rate",
    )
    return with_implied_rate.where(
        f"implied_rate = 0 OR abs(try_divide(rate, implied_rate) - 1) > {tolerance}D"
    )
