"""Jobs that process landing zone responses: the scheduled incremental load, backfills and quarantine of failed days."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from ratehouse.clock import HISTORY_START, Clock
from ratehouse.concurrency import together
from ratehouse.operators.joins import lookup, not_matching
from ratehouse.operators.snapshots import REQUEST_KEY, parse_documents
from ratehouse.plans.currencies import prepare_currencies, require_currencies
from ratehouse.plans.fetching import (
    get_high_water_marks,
    with_resume_date,
    find_days_without_response,
)
from ratehouse.plans.loading import (
    LOADED_SNAPSHOTS,
    append_snapshots,
    rejections,
    unrecorded,
)
from ratehouse.plans.outline import get_summary_star
from ratehouse.schemas import Table
from ratehouse.sources.warehouse import Warehouse

FAILED_DAYS = Table(
    "failed_days",
    {
        "requested_base": "string",
        "requested_date": "date",
        "reason": "string",
        "responses": "bigint",
        "body": "string",
    },
    key=(*REQUEST_KEY, "reason"),
)


def refresh(
    spark: SparkSession,
    responses: DataFrame,
    pages: DataFrame,
    location: str,
    clock: Clock,
    start: date = HISTORY_START,
) -> DataFrame:
    """Incrementally load the warehouse at `location` through yesterday, and read back the new facts.

    Missing tables are created and an empty currency dimension is seeded from the catalogue `pages`, so the same job
    handles both initial and daily loads. Each base currency resumes after its high-water mark.
    """
    warehouse = Warehouse.open(spark, location)
    prepare_currencies(warehouse, pages)
    version = warehouse.version()
    with warehouse.change() as change:
        eligible_responses = responses.where(
            f"requested_date <= DATE '{clock.yesterday}'"
        )
        high_water_marks = change.scratch.hold(
            get_high_water_marks(get_summary_star(change))
        )
        candidates = with_resume_date(
            lookup(eligible_responses, high_water_marks, ["requested_base"], "left"),
            start,
        )
        append_snapshots(
            change, candidates.where("requested_date >= resume_date"), clock
        )
    return warehouse.facts_since(version)


def backfill(
    warehouse: Warehouse, responses: DataFrame, start: date, clock: Clock
) -> DataFrame:
    """Load each base's missing days from `start` through yesterday, including gaps, and return the new facts."""
    require_currencies(warehouse)
    version = warehouse.version()
    with warehouse.change() as change:
        in_range = responses.where(
            f"requested_date BETWEEN DATE '{start}' AND DATE '{clock.yesterday}'"
        )
        loaded_days = (
            get_summary_star(change)
            .stored_days(among=in_range.selectExpr("requested_date AS date"))
            .toDF(*REQUEST_KEY)
        )
        append_snapshots(
            change, not_matching(in_range, loaded_days, REQUEST_KEY), clock
        )
    return warehouse.facts_since(version)


def quarantine(
    warehouse: Warehouse,
    responses: DataFrame,
    clock: Clock,
    start: date = HISTORY_START,
) -> DataFrame:
    """Write to `FAILED_DAYS` every request that a load would reject, by reason, and every pending day with no response.

    No facts are loaded. The table is overwritten so that it shows only current failures, then read back and returned.
    """
    with warehouse.change() as change:
        pending_responses = unrecorded(change, responses, LOADED_SNAPSHOTS)
        star, documents = together(
            change.spark,
            lambda: get_summary_star(change),
            lambda: change.scratch.hold(
                parse_documents(pending_responses, clock, change.scratch.hold).drop(
                    "quotes"
                )
            ),
        )
        rejected = (
            documents.join(rejections(change, documents), "response_id")
            .groupBy(*FAILED_DAYS.key)
            .agg(
                expr("count(*) AS responses"), expr("min_by(body, response_id) AS body")
            )
        )
        missing_responses = find_days_without_response(
            responses, star, clock, start
        ).selectExpr(
            *REQUEST_KEY,
            "'fetch_failed' AS reason",
            "0L AS responses",
            "string(NULL) AS body",
        )
        change.replace(FAILED_DAYS, rejected.unionByName(missing_responses))
    return warehouse.read(FAILED_DAYS)
