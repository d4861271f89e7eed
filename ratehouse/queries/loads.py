"""Queries that load exchange rates into the warehouse."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ratehouse.clock import HISTORY_START, Clock
from ratehouse.operators import snapshots
from ratehouse.plans import currencies, fetching, loading, refresh
from ratehouse.queries.dataset import AS_OF, copy_warehouse, run_load
from ratehouse.schemas import (
    CATALOG_RESPONSES,
    DIM_DATE,
    SNAPSHOT_RESPONSES,
    STAGED_QUOTES,
)
from ratehouse.scratch import new_scratch_path
from ratehouse.sources.landing import LandingZone
from ratehouse.sources.tables import read_star, read_table
from ratehouse.sources.warehouse import Warehouse


def initial_historical_load(
    spark: SparkSession, folder: str, clock: Clock = AS_OF
) -> DataFrame:
    """Build a new warehouse from the catalogue and all snapshots since 1996, and return its facts."""
    return _refresh(spark, folder, new_scratch_path(spark, "warehouse"), clock)


def incremental_refresh(
    spark: SparkSession, folder: str, clock: Clock = AS_OF
) -> DataFrame:
    """Run the daily load for dates after each base currency's high-water mark and return the new facts."""
    return _refresh(spark, folder, copy_warehouse(spark, folder).location, clock)


def backfill_date_range(
    spark: SparkSession,
    folder: str,
    start_date: date = HISTORY_START,
    clock: Clock = AS_OF,
) -> DataFrame:
    """Backfill each base currency's missing dates since `start_date`, including gaps, and return the new facts."""
    warehouse = copy_warehouse(spark, folder)
    responses = read_table(spark, folder, SNAPSHOT_RESPONSES)
    return run_load(
        warehouse, lambda: refresh.backfill(warehouse, responses, start_date, clock)
    )


def quarantine_failed_days(
    spark: SparkSession, folder: str, clock: Clock = AS_OF
) -> DataFrame:
    """Return the requested dates that could not be fetched, parsed or loaded, with the failure reason."""
    return refresh.quarantine(
        copy_warehouse(spark, folder),
        read_table(spark, folder, SNAPSHOT_RESPONSES),
        clock,
    )


def plan_pending_days(
    spark: SparkSession, folder: str, clock: Clock = AS_OF
) -> DataFrame:
    """Return the pending requests for the next run."""
    bases = fetching.get_known_bases(
        read_star(spark, folder), read_table(spark, folder, SNAPSHOT_RESPONSES)
    )
    return fetching.find_pending_days(bases, clock)


def scan_daily_snapshots(
    spark: SparkSession,
    folder: str,
    start_date: date = date(2001, 12, 1),
    end_date: date = AS_OF.yesterday,
) -> DataFrame:
    """Write all responses to a landing zone, then return a document or error per base currency and date in range."""
    landing_zone = LandingZone(spark, new_scratch_path(spark, "landing"))
    landing_zone.add_snapshots(read_table(spark, folder, SNAPSHOT_RESPONSES))
    bases = landing_zone.snapshots().select("requested_base").distinct()
    return snapshots.resolve_daily_responses(
        landing_zone.snapshots(start_date, end_date), bases, start_date, end_date
    )


def transform_snapshots(
    spark: SparkSession, folder: str, clock: Clock = AS_OF
) -> DataFrame:
    """Flatten each valid document into one quote per currency code, with its base currency, date and timestamp."""
    documents = snapshots.parse_documents(
        read_table(spark, folder, SNAPSHOT_RESPONSES), clock
    )
    return snapshots.explode_quotes(documents).drop("is_unreadable")


def load_dim_date(spark: SparkSession, folder: str) -> DataFrame:
    """Insert new dates from the staged quotes into the date dimension and return the full dimension."""
    warehouse = copy_warehouse(spark, folder)
    loading.load_dates(warehouse, read_table(spark, folder, STAGED_QUOTES))
    return warehouse.read(DIM_DATE)


def load_fact_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Load the staged quotes and return the new facts."""
    return loading.load_quotes(
        copy_warehouse(spark, folder), read_table(spark, folder, STAGED_QUOTES)
    )


def load_recovered_quotes(spark: SparkSession, folder: str) -> DataFrame:
    """Load the staged quotes, refresh the currency dimension, and return the facts recovered from unmatched quotes."""
    warehouse = copy_warehouse(spark, folder)
    loading.load_quotes(warehouse, read_table(spark, folder, STAGED_QUOTES))
    currencies.refresh_currencies(
        warehouse, read_table(spark, folder, CATALOG_RESPONSES)
    )
    return loading.load_unmatched(warehouse)


def _refresh(
    spark: SparkSession, folder: str, location: str, clock: Clock
) -> DataFrame:
    responses = read_table(spark, folder, SNAPSHOT_RESPONSES)
    pages = read_table(spark, folder, CATALOG_RESPONSES)
    return run_load(
        Warehouse(spark, location),
        lambda: refresh.refresh(spark, responses, pages, location, clock),
    )
