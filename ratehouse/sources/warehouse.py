"""Versioned storage for the star schema."""

from pyspark.sql import DataFrame, SparkSession

from ratehouse.schemas import FACTS, STAR_TABLES
from ratehouse.sources.files import Folder
from ratehouse.sources.store import Change, Store
from ratehouse.sources.tables import table_path
from ratehouse.star import StarSchema

# Session config key that records which warehouse backs the session's temp views.
OPEN_WAREHOUSE_SETTING = "ratehouse.warehouse"


class Warehouse(Store):
    """A store for the fact table, its two dimensions and the auxiliary tables that jobs maintain."""

    @classmethod
    def open(cls, spark: SparkSession, location: str) -> "Warehouse":
        """Open the warehouse at `location`, creating any missing tables and leaving existing data unchanged.

        The three tables are registered as temp views, which reflect the session's latest commit to them until it
        opens another warehouse.
        """
        warehouse = cls(spark, location)
        with warehouse.change() as change:
            for table in STAR_TABLES:
                change.create(table)
        spark.conf.set(OPEN_WAREHOUSE_SETTING, warehouse.location)
        warehouse.after_commit()
        return warehouse

    @classmethod
    def copy_of(
        cls, spark: SparkSession, source_location: str, location: str
    ) -> "Warehouse":
        """Create a warehouse as a shallow clone of three plain Parquet tables.

        No data is copied: the new warehouse references the source files. A store never modifies a file, so changes
        to the clone cannot affect the source.
        """
        warehouse = cls(spark, location)
        source = Folder(spark, source_location)
        with warehouse.change() as change:
            for table in STAR_TABLES:
                change.create(table, [table_path(source.path, table.name)])
        return warehouse

    def star(self, version: int | None = None) -> StarSchema:
        """Return the star schema as of `version`, by default the latest."""
        snapshot = Change(self, version)
        return StarSchema(snapshot.read, snapshot.scan)

    def after_commit(self) -> None:
        """Refresh the temp views to the latest commit if this is the session's active warehouse."""
        if self.spark.conf.get(OPEN_WAREHOUSE_SETTING, None) == self.location:
            star = self.star()
            for table in STAR_TABLES:
                star.read(table).createOrReplaceTempView(table.name)

    def facts_since(self, version: int) -> DataFrame:
        """Return the facts written after `version`, joined to their dates, without listing older files."""
        current = Change(self)
        previous = Change(self, version)
        new_facts_df = current.read(
            FACTS, set(current.paths(FACTS)).difference(previous.paths(FACTS))
        )
        dated_df = StarSchema(current.read).with_dates(new_facts_df)
        return dated_df.select(
            "fact_id",
            "date_id",
            "date",
            "currency_id",
            "rate",
            "base_currency",
            "timestamp",
        )


def run_sql(spark: SparkSession, location: str, statement: str) -> DataFrame:
    """Open the warehouse at `location` and run a Spark SQL statement against its three tables."""
    Warehouse.open(spark, location)
    return spark.sql(statement)
