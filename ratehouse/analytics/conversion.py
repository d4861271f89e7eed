"""Currency conversion of monetary amounts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    expr,
    inline,
    isnotnull,
    least,
    lit,
    struct,
    to_date,
    when,
)

from ratehouse.analytics import trends
from ratehouse.functions.codes import value_for_code
from ratehouse.functions.rates import is_finite
from ratehouse.operators import series
from ratehouse.operators.joins import broadcast_calendar, lookup
from ratehouse.scratch import materialize
from ratehouse.star import StarSchema

REPORTING_CURRENCIES = ("EUR", "GBP", "JPY")

DEFAULT_PLACES = 2
MAX_PLACES = 8

# Below this rate, the integer part of 1000 * rate fits in a 64-bit integer.
MAX_DISPLAYED_RATE = 1e15


def with_rates_as_of(
    df: DataFrame,
    date_col: str,
    star: StarSchema,
    codes: Sequence[str] = REPORTING_CURRENCIES,
    base: str = "USD",
) -> DataFrame:
    """Return each row once per currency code, adding the `rate` from `base` as of `date_col` and its `rate_date`.

    Rates are forward-filled onto a daily calendar, which turns the as-of join into a broadcast lookup and avoids
    shuffling `df`. Dates after the end of the calendar use its last row.
    """
    points = materialize(
        series.get_points_for_codes(star, codes).where(col("base_currency") == base)
    )
    max_date = points.agg(F.max("date")).scalar()
    valid_to = coalesce(
        expr(f"lead(date) OVER ({series.SERIES_WINDOW_SPEC}) - 1"), max_date
    )
    daily_rates = points.withColumn("until", valid_to).selectExpr(
        "*", "explode(sequence(date, until)) AS _day"
    )
    code_by_column = {f"quote_{i}": code for i, code in enumerate(codes)}
    calendar = daily_rates.groupBy("_day").agg(
        *(
            value_for_code(code, "struct(date AS rate_date, rate)").alias(name)
            for name, code in code_by_column.items()
        )
    )
    join_date = when(isnotnull(date_col), least(to_date(date_col), max_date))
    joined = df.withColumn("_day", join_date).join(
        broadcast_calendar(materialize(calendar)), "_day", "left"
    )
    quote_structs = (
        struct(lit(code).alias("currency_code"), f"{name}.rate_date", f"{name}.rate")
        for name, code in code_by_column.items()
    )
    return joined.select(*df.columns, inline(array(*quote_structs)))


def convert_orders(
    orders: DataFrame, star: StarSchema, codes: Sequence[str] = REPORTING_CURRENCIES
) -> DataFrame:
    """Convert USD order totals to each reporting currency at the latest rate on or before the order date."""
    with_rates = with_rates_as_of(orders, "o_orderdate", star, codes)
    return with_rates.selectExpr(
        "o_orderkey",
        "currency_code",
        "rate_date",
        "rate",
        "o_totalprice * rate AS amount",
    )


def revalue_open_lines(
    orders: DataFrame,
    line_items: DataFrame,
    star: StarSchema,
    codes: Sequence[str] = REPORTING_CURRENCIES,
) -> DataFrame:
    """Value the USD line items ordered but not shipped at each month end, at both order-date and month-end rates.

    Line items with no rate on their order date are counted but excluded from both valuations. They are all
    pre-aggregated by order date and last open month, so the calendar bounds the rows exploded per month and currency.
    """
    valid_items = line_items.where(
        is_finite("l_extendedprice") & is_finite("l_discount")
    )
    order_dates = orders.selectExpr(
        "o_orderkey AS l_orderkey", "to_date(o_orderdate) AS ordered"
    )
    dated_items = lookup(valid_items, order_dates, ["l_orderkey"])
    open_periods = dated_items.groupBy(
        "ordered", expr("trunc(to_date(l_shipdate), 'month') - 1 AS last_close")
    ).agg(
        expr("count(*) AS lines"),
        expr("sum(l_extendedprice * (1 - l_discount)) AS worth"),
    )
    booked = with_rates_as_of(
        open_periods.where("ordered <= last_close"), "ordered", star, codes
    )
    months = booked.selectExpr(
        "*",
        "explode(sequence(trunc(ordered, 'month'), last_close, INTERVAL 1 MONTH)) AS month",
    )
    month_ends = months.selectExpr(
        "lines",
        "worth",
        "currency_code AS booked_in",
        "rate AS booked_rate",
        "last_day(month) AS month_end",
    )
    with_closing_rates = with_rates_as_of(month_ends, "month_end", star, codes).where(
        "currency_code = booked_in"
    )
    return with_closing_rates.groupBy("currency_code", "month_end").agg(
        expr("sum(lines) AS open_lines"),
        expr("sum(if(booked_rate IS NULL, lines, 0)) AS unrated_lines"),
        expr("coalesce(sum(worth * booked_rate), 0) AS booked_value"),
        expr(
            "coalesce(sum(worth * rate) FILTER (WHERE booked_rate IS NOT NULL), 0) AS closing_value"
        ),
        expr("coalesce(sum(worth * (rate - booked_rate)), 0) AS unrealised_gain"),
    )


def translate_revenue(line_items: DataFrame, star: StarSchema) -> DataFrame:
    """Translate monthly USD revenue into every currency quoted against USD, at the monthly average rate.

    `constant_revenue` uses the average rate of the same month in the prior year, which isolates the currency effect.
    """
    valid_items = line_items.where(
        isnotnull("l_shipdate") & is_finite("l_extendedprice") & is_finite("l_discount")
    )
    revenue = valid_items.groupBy(
        expr("trunc(to_date(l_shipdate), 'month') AS month_start")
    ).agg(expr("sum(l_extendedprice * (1 - l_discount)) AS revenue_usd"))
    prior_year_window = """OVER (PARTITION BY currency_id ORDER BY year(month_start) * 12 + month(month_start)
                              RANGE BETWEEN 12 PRECEDING AND 12 PRECEDING)"""
    rates = trends.monthly_summary(star, "USD").selectExpr(
        "month_start",
        "currency_id",
        "mean_rate",
        f"max(mean_rate) {prior_year_window} AS earlier_rate",
    )
    return rates.join(broadcast_calendar(revenue), "month_start").selectExpr(
        "month_start",
        "currency_id",
        "revenue_usd",
        "mean_rate",
        "revenue_usd * mean_rate AS revenue",
        "revenue_usd * earlier_rate AS constant_revenue",
    )


def display_amounts(star: StarSchema) -> DataFrame:
    """Format the value of 1000 base units at each stored rate, using the quote currency's display format.

    The amount is derived from the rate's decimal digits and rounded half up with integer arithmetic, since
    floating-point error would affect the last digit. `display_text` is null if the rate is not a valid price.
    """
    formats = star.currencies.selectExpr(
        "currency_id",
        f"if(precision BETWEEN 0 AND {MAX_PLACES}, precision, {DEFAULT_PLACES}) AS places",
        "bigint(pow(10, places)) AS minor_per_unit",
        "if(symbol_first IS FALSE, '', coalesce(symbol, '')) AS prefix",
        "if(symbol_first IS FALSE, coalesce(symbol, ''), '') AS suffix",
        "if(places = 0, '', coalesce(decimal_mark, '.')) AS mark",
        "coalesce(thousands_separator, '') AS separator",
    )
    prices = lookup(star.facts, formats, ["currency_id"]).selectExpr(
        "*", f"if(rate > 0 AND rate < {MAX_DISPLAYED_RATE}D, rate, NULL) AS price"
    )
    # A double has up to 17 significant digits, and no single decimal type preserves them for both small and large rates.
    small_amount = "CAST(price AS decimal(31, 30)) * 1000"
    large_amount = "CAST(price AS decimal(32, 17)) * 1000"
    amount_parts = prices.selectExpr(
        "*",
        f"if(price < 1, floor({small_amount}, 9), floor({large_amount}, 9)) AS amount",
        "bigint(amount) AS whole",
        "bigint(CAST(amount - whole AS decimal(9, 9)) * 1000000000) AS billionths",
        "(billionths * minor_per_unit + 500000000) DIV 1000000000 AS minor",
    )
    integer_part = (
        "replace(format_number(whole + minor DIV minor_per_unit, 0), ',', separator)"
    )
    fractional_part = "right(string(minor + minor_per_unit), places)"
    display_text = f"concat(prefix, {integer_part}, mark, {fractional_part}, suffix)"
    return amount_parts.selectExpr(
        "fact_id", "currency_id", f"{display_text} AS display_text"
    )
