"""Transform quotes identified by currency code into facts with surrogate keys. Codes are always matched exactly."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, expr

from ratehouse.operators.joins import broadcast_calendar, lookup, matching, not_matching
from ratehouse.operators.keys import with_row_number

# Load granularity: one base currency on one date.
BASE_DATE_KEY = ["base_currency", "date"]

# Columns expected to uniquely identify a fact.
FACT_GRAIN = ["base_currency", "date_id", "currency_id"]


def with_currency_id(
    quotes: DataFrame, currencies: DataFrame, how: str = "inner"
) -> DataFrame:
    """Look up each `currency_code` in the currency dimension; an inner join drops unknown codes."""
    return lookup(
        quotes,
        currencies.selectExpr("short_code AS currency_code", "currency_id"),
        ["currency_code"],
        how,
    )


def filter_known_quotes(quotes: DataFrame, currencies: DataFrame) -> DataFrame:
    """Return quotes whose code exists in the currency dimension."""
    return with_currency_id(quotes, currencies, "left_semi")


def filter_unknown_quotes(quotes: DataFrame, currencies: DataFrame) -> DataFrame:
    """Return quotes whose code is missing from the currency dimension."""
    return with_currency_id(quotes, currencies, "left_anti")


def with_date_id(quotes: DataFrame, dates: DataFrame, how: str = "left") -> DataFrame:
    """Look up each `date` in the date dimension."""
    return quotes.join(broadcast_calendar(dates.select("date", "date_id")), "date", how)


def with_fact_id(quotes: DataFrame, after: int, within_day: str = "pos") -> DataFrame:
    """Assign `fact_id` from `after` + 1, ordered by date, base currency (nulls last) and the `within_day` column."""
    return with_row_number(
        quotes, ["date", asc_nulls_last("base_currency"), within_day], "fact_id", after
    )


def deduplicate_staged_quotes(staged: DataFrame, loaded_days: DataFrame) -> DataFrame:
    """Return one quote per base currency, date and code, excluding (base, date) pairs in `loaded_days`.

    Each pair uses its lowest `batch_id`. A code duplicated in that batch keeps its first position and last value.
    """
    first_batches = not_matching(
        staged.groupBy(*BASE_DATE_KEY).agg(expr("min(batch_id) AS batch_id")),
        loaded_days,
        BASE_DATE_KEY,
    )
    quotes = staged.groupBy(*BASE_DATE_KEY, "batch_id", "currency_code").agg(
        expr("min(pos) AS pos"),
        expr("max_by(rate, pos) AS rate"),
        expr("max_by(timestamp, pos) AS timestamp"),
    )
    return matching(quotes, first_batches, [*BASE_DATE_KEY, "batch_id"]).drop(
        "batch_id"
    )


def get_latest_corrections(
    staged: DataFrame, dates: DataFrame, currencies: DataFrame
) -> DataFrame:
    """Return the latest published quote per base, existing date and known currency, with both dimension keys."""
    dated_quotes = with_date_id(
        staged.where("base_currency IS NOT NULL"), dates, "inner"
    )
    latest = dated_quotes.groupBy(*BASE_DATE_KEY, "date_id", "currency_code").agg(
        expr("max_by(rate, struct(timestamp, batch_id, pos)) AS rate"),
        expr("max(timestamp) AS timestamp"),
    )
    return with_currency_id(latest, currencies).drop("currency_code")


def find_duplicate_quotes(facts: DataFrame) -> DataFrame:
    """Return each duplicated (base, date, currency) key with its row count (`copies`) and lowest id (`first_id`)."""
    groups = facts.where("base_currency IS NOT NULL").groupBy(*FACT_GRAIN)
    return groups.agg(
        expr("count(*) AS copies"), expr("min(fact_id) AS first_id")
    ).where("copies > 1")
