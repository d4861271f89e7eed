"""Determine which dates to request from the provider and write its responses to the landing zone."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_except, col, explode, expr, lit

from ratehouse.clock import HISTORY_START, Clock
from ratehouse.functions.dates import day_range, format_iso_date
from ratehouse.operators.catalog import parse_pages
from ratehouse.operators.joins import not_matching
from ratehouse.operators.keys import get_max_key
from ratehouse.operators.shapes import (
    conform_to_schema,
    repartition_for_fanout,
    union_by_name,
)
from ratehouse.operators.snapshots import REQUEST_KEY
from ratehouse.scratch import ScratchTables
from ratehouse.sources.landing import LandingZone
from ratehouse.sources.provider import (
    NOT_FOUND_ERRORS,
    Provider,
    check_access,
    fetch_pages,
    fetch_snapshots,
)
from ratehouse.star import StarSchema

DEFAULT_BASES = ("USD",)

HIGH_WATER_MARK_COLUMNS = {"requested_base": "string", "high_water_mark": "date"}


def get_high_water_marks(star: StarSchema) -> DataFrame:
    """Return the latest fact date per `requested_base`. The warehouse needs no separate checkpoint."""
    by_base = (
        star.with_dates(star.facts, "left")
        .where("base_currency IS NOT NULL")
        .groupBy("base_currency")
    )
    return by_base.agg(F.max("date")).toDF(*HIGH_WATER_MARK_COLUMNS)


def get_known_bases(
    star: StarSchema, responses: DataFrame, bases: Sequence[str] = DEFAULT_BASES
) -> DataFrame:
    """Return the given `bases` and all previously loaded or requested ones, each with its high-water mark, if any."""
    sources = (
        get_high_water_marks(star),
        responses,
        _create_bases_df(responses.sparkSession, bases),
    )
    all_bases = union_by_name(
        conform_to_schema(df, HIGH_WATER_MARK_COLUMNS) for df in sources
    )
    return all_bases.groupBy("requested_base").agg(
        expr("max(high_water_mark) AS high_water_mark")
    )


def with_resume_date(
    high_water_marks: DataFrame, start: date = HISTORY_START
) -> DataFrame:
    """Add `resume_date`: the day after the `high_water_mark`, or `start` for a base currency with no facts."""
    return high_water_marks.selectExpr(
        "*", f"coalesce(date_add(high_water_mark, 1), DATE '{start}') AS resume_date"
    )


def get_earliest_resume_date(
    star: StarSchema, bases: Sequence[str], start: date = HISTORY_START
) -> date:
    """Return the earliest date that a daily run can load across one or more `bases`."""
    high_water_marks = _create_bases_df(star.facts.sparkSession, bases).join(
        get_high_water_marks(star), "requested_base", "left"
    )
    return (
        with_resume_date(high_water_marks, start).agg(F.min("resume_date")).first()[0]
    )


def find_pending_days(
    high_water_marks: DataFrame, clock: Clock, start: date = HISTORY_START
) -> DataFrame:
    """Return incremental requests for each base from its resume date through yesterday, ignoring earlier gaps."""
    requested_date = explode(day_range(col("resume_date"), lit(clock.yesterday)))
    days = with_resume_date(
        repartition_for_fanout(high_water_marks, "requested_base"), start
    ).withColumn("requested_date", requested_date)
    return days.select(
        *REQUEST_KEY,
        format_iso_date("requested_date").alias("request_text"),
        "high_water_mark",
    )


def find_missing_days(
    bases: DataFrame, star: StarSchema, clock: Clock, start: date = HISTORY_START
) -> DataFrame:
    """Return backfill requests for every day from `start` through yesterday on which a base has no facts."""
    loaded_days = _collect_days_by_base(star.stored_days().toDF(*REQUEST_KEY))
    return _generate_days_excluding(
        bases.join(loaded_days, "requested_base", "left"), lit(start), clock
    )


def find_days_without_response(
    responses: DataFrame, star: StarSchema, clock: Clock, start: date = HISTORY_START
) -> DataFrame:
    """Return the pending days that have no recorded response, for each requested base."""
    high_water_marks = _collect_days_by_base(responses).join(
        get_high_water_marks(star), "requested_base", "left"
    )
    return _generate_days_excluding(
        with_resume_date(high_water_marks, start), col("resume_date"), clock
    )


def fetch(
    requests: DataFrame, provider: Provider, landing: LandingZone, clock: Clock
) -> DataFrame:
    """Fetch today's catalogue and the requested days into the landing zone, and read back the new snapshot responses.

    The access key is validated before any task starts. Responses are written one date range at a time, and requests
    that already succeeded today are skipped, so a rerun fetches only what is still missing.
    """
    check_access(provider)
    pages = landing.catalog()
    existing_responses = landing.snapshots()
    if not _has_complete_catalog(pages, clock.today):
        _fetch_catalog(
            provider, landing, clock.today, get_max_key(pages, "response_id")
        )
    succeeded_today = existing_responses.where(
        f"error IS NULL AND fetched_at >= TIMESTAMP '{clock.today} 00:00:00Z'"
    )
    pending_requests = not_matching(
        requests, succeeded_today.select(*REQUEST_KEY).distinct(), REQUEST_KEY
    )
    previous_max_id = get_max_key(existing_responses, "response_id")
    for responses in fetch_snapshots(pending_requests, provider, previous_max_id):
        landing.add_snapshots(responses)
    return landing.snapshots().where(f"response_id > {previous_max_id}")


def _fetch_catalog(
    provider: Provider, landing: LandingZone, fetch_date: date, after_id: int
) -> None:
    """Fetch pages in growing batches until a page is empty, not found or a duplicate, then write them all at once.

    If an entire batch fails, the last page cannot be determined; its errors are written so that the next run retries.
    """
    with ScratchTables(landing.spark) as scratch:
        batches, page_numbers, end_id = [], range(1, 2), None
        while end_id is None:
            batches.append(
                scratch.hold(
                    fetch_pages(
                        landing.spark, provider, fetch_date, page_numbers, after_id
                    )
                )
            )
            end_id = _find_pagination_end_id(union_by_name(batches))
            if (
                "{page}" not in provider.catalog_url
                or parse_pages(batches[-1]).where("fault IS NULL").isEmpty()
            ):
                break
            page_numbers = range(
                page_numbers.stop,
                page_numbers.stop + max(provider.connections, page_numbers.stop // 2),
            )
        landing.add_catalog(
            union_by_name(batches).where(
                "true" if end_id is None else f"response_id < {end_id}"
            )
        )


def _find_pagination_end_id(pages: DataFrame) -> int | None:
    parsed = parse_pages(pages).selectExpr(
        "response_id", "error", "fault", "sha2(body, 256) AS digest"
    )
    ranked = parsed.selectExpr(
        "*", "row_number() OVER (PARTITION BY digest ORDER BY response_id) AS copy"
    )
    is_past_last_page = col("error").isin(*NOT_FOUND_ERRORS) | expr(
        "fault = 'no_records' OR fault IS NULL AND copy > 1"
    )
    return ranked.where(is_past_last_page).agg(F.min("response_id")).first()[0]


def _create_bases_df(spark: SparkSession, bases: Sequence[str]) -> DataFrame:
    return spark.range(1, numPartitions=1).select(
        explode(lit(list(bases))).alias("requested_base")
    )


def _collect_days_by_base(requests: DataFrame) -> DataFrame:
    """Collect each base's distinct dates into `days`, whose size is bounded by the number of calendar days."""
    return requests.groupBy("requested_base").agg(
        expr("collect_set(requested_date) AS days")
    )


def _generate_days_excluding(
    bases: DataFrame, start_date: Column, clock: Clock
) -> DataFrame:
    """Generate each base's dates from `start_date` through yesterday, except its `days`, without shuffling them."""
    missing_days = array_except(
        day_range(start_date, lit(clock.yesterday)), expr("coalesce(days, array())")
    )
    return repartition_for_fanout(bases, "requested_base").select(
        "requested_base", explode(missing_days).alias("requested_date")
    )


def _has_complete_catalog(pages: DataFrame, fetch_date: date) -> bool:
    return bool(
        pages.where(f"fetch_date = DATE '{fetch_date}'")
        .selectExpr("every(error IS NULL)")
        .first()[0]
    )
