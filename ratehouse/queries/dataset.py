"""Shared query helpers: the dataset's as-of time and scratch storage."""

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from ratehouse.clock import Clock
from ratehouse.plans.currencies import NoCurrenciesError
from ratehouse.scratch import new_scratch_path
from ratehouse.sources.store import Store
from ratehouse.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# Default current time for time-dependent queries. Jobs always take their clock as an argument.
AS_OF = Clock.at("2002-01-08T12:00")


def create_scratch_store(spark: SparkSession) -> Store:
    """Create an empty store in the shared scratch directory."""
    return Store(spark, new_scratch_path(spark, "store"))


def create_scratch_warehouse(spark: SparkSession) -> Warehouse:
    """Create an empty warehouse in the shared scratch directory."""
    return Warehouse.open(spark, new_scratch_path(spark, "warehouse"))


def copy_warehouse(spark: SparkSession, folder: str) -> Warehouse:
    """Create a warehouse in the shared scratch directory, seeded with the dataset's three star schema tables."""
    return Warehouse.copy_of(spark, folder, new_scratch_path(spark, "warehouse"))


def run_load(warehouse: Warehouse, load_fn: Callable[[], object]) -> DataFrame:
    """Run a load and return the inserted facts. On `NoCurrenciesError`, log the error and return no rows."""
    start_version = warehouse.version()
    try:
        load_fn()
    except NoCurrenciesError as exc:
        log.error("%s", exc)
    return warehouse.facts_since(start_version)
