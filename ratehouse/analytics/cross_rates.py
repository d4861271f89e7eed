"""Cross rates between pairs of non-base currencies."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_position, col, expr, get

from ratehouse.clock import Clock
from ratehouse.functions.rates import cross_ratio
from ratehouse.operators import series, snapshots
from ratehouse.operators.joins import lookup
from ratehouse.operators.quotes import BASE_DATE_KEY
from ratehouse.scratch import ScratchTables, materialize
from ratehouse.star import StarSchema

MAJOR_CURRENCIES = ("USD", "EUR", "GBP", "JPY", "CHF")


def rebase(star: StarSchema, new_base: str = "EUR") -> DataFrame:
    """Express each base's daily rates per unit of `new_base`, dropping dates on which the base does not quote it."""
    new_base_rates = series.get_points_for_codes(star, [new_base]).selectExpr(
        *BASE_DATE_KEY, "rate AS unit"
    )
    return lookup(
        series.get_points_with_codes(star), new_base_rates, BASE_DATE_KEY
    ).selectExpr(
        "base_currency AS source_base", "date", "currency_code", "rate / unit AS rate"
    )


def matrix(star: StarSchema, codes: Sequence[str] = MAJOR_CURRENCIES) -> DataFrame:
    """Compute the daily cross rate implied by each base for every ordered pair of distinct `codes`.

    The number of codes bounds the rows per base and date, so pairs are exploded from one row without a self-join.
    """
    daily_quotes = (
        series.get_points_for_codes(star, codes)
        .groupBy(*BASE_DATE_KEY)
        .agg(expr("collect_list(struct(currency_code, rate)) AS quotes"))
    )
    pairs = daily_quotes.selectExpr(
        *BASE_DATE_KEY,
        "inline(quotes) AS (currency_1, rate_1)",
        "inline(quotes) AS (currency_2, rate_2)"
    )
    return pairs.where("currency_1 != currency_2").select(
        *BASE_DATE_KEY, "currency_1", "currency_2", cross_ratio()
    )


def from_snapshots(
    responses: DataFrame,
    currencies: DataFrame,
    clock: Clock,
    code_1: str = "EUR",
    code_2: str = "GBP",
) -> DataFrame:
    """Compute the daily cross rate of two currencies directly from raw documents that would pass load validation."""
    codes = {"quote_1": code_1, "quote_2": code_2}
    quote_cols = {
        name: get("quotes", array_position("quotes.currency_code", code) - 1)
        for name, code in codes.items()
    }
    with ScratchTables(responses.sparkSession) as scratch:
        parsed = (
            snapshots.parse_documents(responses, clock, scratch.hold)
            .withColumns(quote_cols)
            .drop("quotes", "body")
        )
        valid_docs = materialize(
            parsed.where("fault IS NULL AND base_currency IS NOT NULL")
        )
    documents = snapshots.with_rate_faults(valid_docs, currencies)
    known_code_count = (
        currencies.where(col("short_code").isin(code_1, code_2))
        .selectExpr("count(*)")
        .scalar()
    )
    daily_quotes = snapshots.get_first_document_per_day(documents, list(codes)).where(
        known_code_count == len({code_1, code_2})
    )
    rate_pairs = daily_quotes.dropna().selectExpr(
        *BASE_DATE_KEY, "quote_1.rate AS rate_1", "quote_2.rate AS rate_2"
    )
    return rate_pairs.select("*", cross_ratio()).orderBy("date", "base_currency")
