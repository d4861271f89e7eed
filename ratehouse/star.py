"""Storage-independent DataFrame access to the star schema."""

from collections.abc import Callable
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from ratehouse.operators.joins import broadcast_calendar, lookup, prune_history
from ratehouse.schemas import DIM_CURRENCY, DIM_DATE, FACTS, Table


class StarSchema:
    """The fact table and its two dimensions, each loaded lazily through `read`.

    If the facts are partitioned by period, `scan` reads them with the `period` partition column.
    """

    def __init__(
        self,
        read: Callable[[Table], DataFrame],
        scan: Callable[[Table], DataFrame] | None = None,
    ):
        self.read, self._scan = read, scan

    @cached_property
    def currencies(self) -> DataFrame:
        return self.read(DIM_CURRENCY)

    @cached_property
    def dates(self) -> DataFrame:
        return self.read(DIM_DATE)

    @cached_property
    def facts(self) -> DataFrame:
        return self.read(FACTS)

    def facts_of_day(self, date_df: DataFrame) -> DataFrame:
        """Return the facts for the `date_id` in a single-row DataFrame, pruning the partitions of other periods."""
        date_filter = col("date_id") == date_df.select("date_id").scalar()
        if self._scan is None:
            return self.facts.where(date_filter)
        partition_filter = (
            col("period") == date_df.selectExpr(FACTS.periods.of()).scalar()
        )
        return (
            self._scan(FACTS)
            .where(partition_filter & date_filter)
            .select(*FACTS.columns)
        )

    def with_dates(self, df: DataFrame, how: str = "inner") -> DataFrame:
        """Join the date dimension on `date_id` to add `date`, `year`, `month` and `day`."""
        return df.join(broadcast_calendar(self.dates), "date_id", how)

    def with_codes(self, df: DataFrame, how: str = "inner") -> DataFrame:
        """Join the currency dimension on `currency_id` to add its short code as `currency_code`."""
        codes_df = self.currencies.selectExpr(
            "currency_id", "short_code AS currency_code"
        )
        return lookup(df, codes_df, ["currency_id"], how)

    def dated_facts(self) -> DataFrame:
        return self.with_dates(self.facts)

    def stored_days(self, among: DataFrame | None = None) -> DataFrame:
        """Return the distinct (`base_currency`, `date`) pairs with facts, optionally only for the dates in `among`.

        A daily load passes only recent dates, which lets the scan skip all files of older facts.
        """
        facts_df, dates_df = self.facts, self.dates
        if among is not None:
            dates_df = dates_df.join(
                broadcast_calendar(among.select("date").distinct()), "date", "left_semi"
            )
            facts_df = prune_history(facts_df, dates_df, "date_id")
        return (
            facts_df.join(broadcast_calendar(dates_df), "date_id")
            .select("base_currency", "date")
            .distinct()
        )

    def latest_date(self) -> Column:
        """Return the latest loaded date as a scalar subquery, which is null for an empty warehouse."""
        return self.dates.agg(F.max("date")).scalar()

    def currency_id(self, code: str) -> Column:
        """Return the currency id for a short code as a scalar subquery, which Spark pushes down to the fact scan."""
        return (
            self.currencies.where(col("short_code") == code)
            .agg(F.min("currency_id"))
            .scalar()
        )
