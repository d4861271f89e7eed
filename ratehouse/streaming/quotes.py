"""Streaming jobs over parsed quotes, which may arrive out of order or duplicated."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr
from pyspark.sql.streaming import StreamingQuery

from ratehouse.functions.rates import cross_ratio, is_usable
from ratehouse.operators import series
from ratehouse.operators.joins import lookup, prune_history
from ratehouse.schemas import STAGED_QUOTES, PeriodPartitioning, Table
from ratehouse.sources.store import Change, Store
from ratehouse.star import StarSchema
from ratehouse.streaming.feed import Feed, record_new

PAIR_COLUMNS = {"base_currency": "string", "currency_code": "string"}
QUOTE_KEY = {"batch_id": "bigint", "pos": "int"}
QUOTE_COLUMNS = {**QUOTE_KEY, **PAIR_COLUMNS, "date": "date", "rate": "double"}

# Event-time ordering of quotes, independent of arrival order.
QUOTE_ORDER = "struct(date, timestamp, batch_id, pos)"
QUOTE_ORDER_TYPE = "struct<date: date, timestamp: bigint, batch_id: bigint, pos: int>"

LATEST_RATES = Table(
    "latest_rates",
    {**PAIR_COLUMNS, "date": "date", "timestamp": "bigint", "rate": "double"},
    key=tuple(PAIR_COLUMNS),
)

# `opened_by` and `closed_by` hold the sort keys of a bar's first and last quotes, so late quotes can be merged in.
WEEKLY_BARS = Table(
    "weekly_bars",
    {
        **PAIR_COLUMNS,
        "week_start": "date",
        "quotes": "bigint",
        **dict.fromkeys(["open_rate", "close_rate", "low_rate", "high_rate"], "double"),
        **dict.fromkeys(["opened_by", "closed_by"], QUOTE_ORDER_TYPE),
    },
    key=("week_start", *PAIR_COLUMNS),
    periods=PeriodPartitioning("week_start", "unix_date({}) DIV 91"),
)
BAR_QUOTES = Table(
    "bar_quotes", {**QUOTE_COLUMNS, "timestamp": "bigint"}, key=tuple(QUOTE_KEY)
)

STORED_RATE_COLUMNS = {"stored_date": "date", "stored_rate": "double"}
ALERT_BASELINES = Table(
    "alert_baselines", {**PAIR_COLUMNS, **STORED_RATE_COLUMNS}, key=tuple(PAIR_COLUMNS)
)
RATE_ALERTS = Table(
    "rate_alerts", {**QUOTE_COLUMNS, **STORED_RATE_COLUMNS}, key=tuple(QUOTE_KEY)
)

CROSS_RATE_LEGS = Table("cross_rate_legs", QUOTE_COLUMNS, key=tuple(QUOTE_KEY))
CROSS_RATES = Table(
    "cross_rates",
    {
        "batch_id": "bigint",
        "pos_1": "int",
        "pos_2": "int",
        "base_currency": "string",
        "date": "date",
        **dict.fromkeys(["rate_1", "rate_2", "exchange_rate_ratio"], "double"),
    },
    key=("batch_id", "pos_1", "pos_2"),
)


def track_latest_rates(feed: Feed, store: Store) -> StreamingQuery:
    """Upsert the latest usable quote per currency pair into `LATEST_RATES`. Late quotes never overwrite newer ones.

    State is bounded at one row per pair, so it is kept in Spark's state store.
    """
    grouped = _read_usable_quotes(feed, store).groupBy(*PAIR_COLUMNS)
    latest_df = grouped.agg(
        expr(f"max_by(struct(date, timestamp, rate), {QUOTE_ORDER}) AS newest")
    )
    rates_df = latest_df.select(*PAIR_COLUMNS, "newest.*")
    return feed.start(
        rates_df,
        store,
        lambda change, batch_df: change.upsert(LATEST_RATES, batch_df),
        mode="update",
    )


def track_weekly_bars(feed: Feed, store: Store) -> StreamingQuery:
    """Maintain `WEEKLY_BARS`: the quote count and OHLC rates per currency pair and Monday-to-Sunday week."""

    def process_batch(change: Change, batch_df: DataFrame) -> None:
        bars_df = record_new(change, BAR_QUOTES, batch_df).selectExpr(
            *PAIR_COLUMNS,
            "date_sub(date, weekday(date)) AS week_start",
            "1L AS quotes",
            *(f"rate AS {name}_rate" for name in ("open", "close", "low", "high")),
            *(f"{QUOTE_ORDER} AS {name}" for name in ("opened_by", "closed_by")),
        )
        change.merge(
            WEEKLY_BARS,
            _merge_bars(bars_df),
            lambda old_df, new_df: _merge_bars(old_df.unionByName(new_df)),
        )

    return feed.start(_read_usable_quotes(feed, store), store, process_batch)


def raise_rate_alerts(
    feed: Feed, store: Store, star: StarSchema, threshold: float = 0.05
) -> StreamingQuery:
    """Append to `RATE_ALERTS` each quote whose relative change from an earlier-dated baseline exceeds `threshold`.

    Baselines are the latest stored rates, saved when the job first starts so that restarts use the same values.
    """
    with store.change() as setup:
        if setup.claim(ALERT_BASELINES.name):
            latest_df = star.with_codes(series.get_latest_points(star)).where(
                "currency_code IS NOT NULL"
            )
            setup.replace(
                ALERT_BASELINES,
                latest_df.withColumnsRenamed(
                    {"date": "stored_date", "rate": "stored_rate"}
                ),
            )

    def process_batch(change: Change, batch_df: DataFrame) -> None:
        joined_df = lookup(batch_df, change.read(ALERT_BASELINES), list(PAIR_COLUMNS))
        alerts_df = joined_df.where(
            f"date > stored_date AND abs(rate / stored_rate - 1) > {threshold}D"
        )
        record_new(change, RATE_ALERTS, alerts_df)

    return feed.start(_read_usable_quotes(feed, store), store, process_batch)


def publish_cross_rates(
    feed: Feed, store: Store, code_1: str = "EUR", code_2: str = "GBP"
) -> StreamingQuery:
    """Append to `CROSS_RATES` once both legs of a source batch have arrived, regardless of the delay between them."""
    join_keys = ["batch_id", "base_currency", "date"]

    def process_batch(change: Change, batch_df: DataFrame) -> None:
        existing_df = change.read(CROSS_RATE_LEGS)
        new_df = record_new(change, CROSS_RATE_LEGS, batch_df)
        recent_df = prune_history(existing_df, new_df, "batch_id")
        legs_df = recent_df.selectExpr("*", "false AS is_new").union(
            new_df.selectExpr("*", "true AS is_new")
        )
        leg1_df, leg2_df = (
            legs_df.where(col("currency_code") == code).selectExpr(
                *join_keys,
                f"pos AS pos_{n}",
                f"rate AS rate_{n}",
                f"is_new AS is_new_{n}",
            )
            for n, code in ((1, code_1), (2, code_2))
        )
        change.append(
            CROSS_RATES,
            leg1_df.join(leg2_df, join_keys)
            .where("is_new_1 OR is_new_2")
            .select("*", cross_ratio()),
        )

    quotes_df = feed.read(store.spark, STAGED_QUOTES).where("base_currency IS NOT NULL")
    return feed.start(
        quotes_df.where(col("currency_code").isin(code_1, code_2)), store, process_batch
    )


def _read_usable_quotes(feed: Feed, store: Store) -> DataFrame:
    return (
        feed.read(store.spark, STAGED_QUOTES)
        .where("base_currency IS NOT NULL")
        .where(is_usable())
    )


def _merge_bars(bars_df: DataFrame) -> DataFrame:
    return bars_df.groupBy(*WEEKLY_BARS.key).agg(
        expr("sum(quotes) AS quotes"),
        expr("min_by(open_rate, opened_by) AS open_rate"),
        expr("max_by(close_rate, closed_by) AS close_rate"),
        expr("min(low_rate) AS low_rate"),
        expr("max(high_rate) AS high_rate"),
        expr("min(opened_by) AS opened_by"),
        expr("max(closed_by) AS closed_by"),
    )
