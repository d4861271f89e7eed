"""Maintenance queries that create, repair, summarise and export warehouse tables."""

from pyspark.sql import DataFrame, SparkSession

from ratehouse.operators.shapes import with_labels, union_by_name
from ratehouse.plans import facts, loading, summaries, upkeep
from ratehouse.queries.dataset import (
    copy_warehouse,
    create_scratch_store,
    create_scratch_warehouse,
)
from ratehouse.schemas import FACTS, STAGED_FACTS, STAGED_QUOTES
from ratehouse.scratch import new_scratch_path
from ratehouse.session import create_isolated_session
from ratehouse.sources.tables import read_star, read_table
from ratehouse.sources.warehouse import Warehouse, run_sql
from ratehouse.star import StarSchema

SERIES_OVERVIEW_SQL = """
    SELECT base_currency, currency_id, count(*) AS fact_count, max(date) AS last_date,
           max(finite_rate) - min(finite_rate) AS rate_variance
    FROM (SELECT *, if(abs(rate) < double('inf'), rate, NULL) AS finite_rate FROM fact_exchange_rate)
    JOIN dim_date USING (date_id)
    JOIN dim_currency USING (currency_id)
    GROUP BY base_currency, currency_id
"""


def create_star_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Import the dataset into a new warehouse, reopen it in a new session and return its SQL column metadata."""
    warehouse = create_scratch_warehouse(spark)
    new_session = create_isolated_session(spark)
    upkeep.import_star(warehouse, read_star(spark, folder))
    Warehouse.open(new_session, warehouse.location)
    return upkeep.describe_columns(
        StarSchema(lambda table: new_session.table(table.name))
    )


def query_warehouse_by_name(
    spark: SparkSession, folder: str, statement: str = SERIES_OVERVIEW_SQL
) -> DataFrame:
    """Query the warehouse tables by name before and after loading the staged quotes, then again in a new session."""
    warehouse = Warehouse.open(
        create_isolated_session(spark), copy_warehouse(spark, folder).location
    )
    results = {"before": warehouse.spark.sql(statement)}
    loading.load_quotes(warehouse, read_table(warehouse.spark, folder, STAGED_QUOTES))
    results["after"] = warehouse.spark.sql(statement)
    results["reopened"] = run_sql(
        create_isolated_session(spark), warehouse.location, statement
    )
    return union_by_name(with_labels(df, stage=stage) for stage, df in results.items())


def append_checked_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Validate each staged batch of facts, append or reject it atomically, and return the counts per batch."""
    return facts.append_batches(
        copy_warehouse(spark, folder), read_table(spark, folder, STAGED_FACTS)
    )


def merge_rate_corrections(spark: SparkSession, folder: str) -> DataFrame:
    """Merge staged quotes for already loaded dates into the fact table and return the full table."""
    warehouse = copy_warehouse(spark, folder)
    facts.merge_corrections(warehouse, read_table(spark, folder, STAGED_QUOTES))
    return warehouse.read(FACTS)


def deduplicate_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate facts by base currency, date and currency, keeping the earliest, and return the remaining rows."""
    warehouse = copy_warehouse(spark, folder)
    facts.remove_duplicate_facts(warehouse)
    return warehouse.read(FACTS)


def export_star_join(spark: SparkSession, folder: str) -> DataFrame:
    """Export all rates with their dates and currency names, partitioned by year, and return the exported rows."""
    return upkeep.export_flat_rates(
        read_star(spark, folder), f"{new_scratch_path(spark, 'export')}/flat_rates"
    )


def refresh_rate_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate rate ranges from the stored facts, then merge in the staged facts without rescanning the history."""
    store = create_scratch_store(spark)
    for table in (FACTS, STAGED_FACTS):
        summaries.merge_rate_ranges(
            store, read_table(spark, folder, table), delivery=table.name
        )
    return store.read(summaries.RATE_RANGES)


def approx_distinct_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct currency pair counts per month, per year and overall from stored monthly sketches."""
    store = create_scratch_store(spark)
    summaries.write_pair_sketches(store, read_star(spark, folder))
    return summaries.estimate_pairs(store)
