"""Time series trend reports. See `operators.series` for the definitions of series, points and returns."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import datediff, expr

from ratehouse.operators import series
from ratehouse.operators.series import SERIES_WINDOW_SPEC, SERIES_KEY
from ratehouse.star import StarSchema


def latest_rate_per_currency(star: StarSchema) -> DataFrame:
    """Return each series' latest usable rate, however old, with its age in days as of the latest loaded date."""
    latest = star.with_codes(series.get_latest_points(star), "left")
    age = datediff(star.latest_date(), "date")
    return latest.select(
        *SERIES_KEY, "currency_code", "date", "rate", age.alias("age_days")
    )


def daily_changes(star: StarSchema) -> DataFrame:
    """Return each point with the previous point and the relative change between them, regardless of date gaps."""
    lagged = series.with_previous_point(series.get_points(star).drop("fact_id"))
    return lagged.selectExpr("*", "rate / previous_rate - 1 AS relative_change")


def monthly_summary(star: StarSchema, base: str | None = None) -> DataFrame:
    """Compute the open, close, low, high and mean rate per series and month. Missing days are ignored."""
    return (
        series.get_points(star, base)
        .groupBy(*SERIES_KEY, expr("trunc(date, 'month') AS month_start"))
        .agg(
            expr("count(*) AS points"),
            expr("min_by(rate, date) AS open_rate"),
            expr("max_by(rate, date) AS close_rate"),
            expr("min(rate) AS low_rate"),
            expr("max(rate) AS high_rate"),
            expr("avg(rate) AS mean_rate"),
        )
    )


def rolling_statistics(star: StarSchema, days: int = 30) -> DataFrame:
    """Compute count, mean, min, max and sample standard deviation over the `days` calendar days ending at each point."""
    trailing_window = f"OVER ({SERIES_WINDOW_SPEC} RANGE {days - 1} PRECEDING)"
    return series.get_points(star).selectExpr(
        *SERIES_KEY,
        "date",
        f"count(*) {trailing_window} AS points",
        f"avg(rate) {trailing_window} AS mean_rate",
        f"min(rate) {trailing_window} AS low_rate",
        f"max(rate) {trailing_window} AS high_rate",
        f"stddev_samp(rate) {trailing_window} AS stddev_rate",
    )


def forward_fill_rates(star: StarSchema) -> DataFrame:
    """Forward-fill each series to every calendar day from its first point through its last, with no look-ahead."""
    intervals = series.get_points(star).selectExpr(
        *SERIES_KEY,
        "rate",
        "date AS source_date",
        f"coalesce(lead(date) OVER ({SERIES_WINDOW_SPEC}) - 1, date) AS last_day",
    )
    daily_rates = intervals.selectExpr(
        "*", "explode(sequence(source_date, last_day)) AS date"
    )
    return daily_rates.selectExpr(
        *SERIES_KEY, "date", "rate", "source_date", "source_date < date AS is_filled"
    )


def top_movers(star: StarSchema, top: int = 5) -> DataFrame:
    """Return the `top` currencies per base and date, by magnitude of relative change from the previous calendar day.

    Spark applies the per-group limit within each task before the shuffle.
    """
    changes = series.compute_log_returns(series.get_points(star)).selectExpr(
        "*", "rate / previous_rate - 1 AS relative_change"
    )
    return changes.selectExpr(
        "base_currency",
        "date",
        "row_number() OVER (PARTITION BY base_currency, date ORDER BY abs(relative_change) DESC, currency_id) AS place",
        "currency_id",
        "relative_change",
    ).where(f"place <= {top}")


def strength_index(star: StarSchema) -> DataFrame:
    """Compute each base's strength against the other currencies it quotes, compounding mean daily returns from 100."""
    returns = series.drop_self_quotes(
        series.compute_log_returns(series.get_points(star)), star
    )
    mean_returns = returns.groupBy("base_currency", "date").agg(
        expr("count(*) AS currencies"), expr("avg(log_return) AS step")
    )
    return mean_returns.selectExpr(
        "base_currency",
        "date",
        "currencies",
        "100 * exp(sum(step) OVER (PARTITION BY base_currency ORDER BY date ROWS UNBOUNDED PRECEDING)) AS strength",
    )
