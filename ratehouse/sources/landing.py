"""Landing zone for raw provider responses awaiting ingestion."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ratehouse.schemas import CATALOG_RESPONSES, SNAPSHOT_RESPONSES, Table, ddl
from ratehouse.sources.files import Folder
from ratehouse.sources.tables import create_empty_df

FILE_COLUMNS = "path string, modificationTime timestamp, length bigint, content binary"


class LandingZone:
    """Append-only Parquet storage for responses. Snapshots are partitioned by requested year."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self._folder = Folder(spark, location)

    def path(self, table: Table) -> str:
        return f"{self._folder.path}/{table.name}"

    def add_catalog(self, pages_df: DataFrame) -> None:
        pages_df.select(*CATALOG_RESPONSES.columns).write.parquet(
            self.path(CATALOG_RESPONSES), mode="append"
        )

    def add_snapshots(self, responses_df: DataFrame) -> None:
        """Append responses sorted by date, so that a short date range scan skips most of its year partition."""
        df = responses_df.selectExpr(
            *SNAPSHOT_RESPONSES.columns, "year(requested_date) AS requested_year"
        )
        df.sortWithinPartitions("requested_year", "requested_date").write.parquet(
            self.path(SNAPSHOT_RESPONSES), mode="append", partitionBy="requested_year"
        )

    def catalog(self) -> DataFrame:
        return self._read(CATALOG_RESPONSES)

    def snapshots(self, start: date = date.min, end: date = date.max) -> DataFrame:
        """Read the responses from `start` to `end` inclusive, pruning the partitions of other years."""
        snapshots_df = self._read(SNAPSHOT_RESPONSES, requested_year="int")
        pruned_df = snapshots_df.where(
            f"requested_year BETWEEN {start.year} AND {end.year}"
        )
        return pruned_df.where(
            f"requested_date BETWEEN DATE '{start}' AND DATE '{end}'"
        ).drop("requested_year")

    def _read(self, table: Table, **partition_columns: str) -> DataFrame:
        columns = {**table.columns, **partition_columns}
        if not self._folder.exists(table.name):
            return create_empty_df(self.spark, columns)
        return self.spark.read.schema(ddl(columns)).parquet(self.path(table))


class DocumentFolder:
    """Reader that exposes JSON documents saved by an external tool, one per file, as responses.

    The expected layout is `catalog/fetch_date=2002-01-08/*.json` and
    `snapshots/requested_base=USD/requested_date=2001-12-24/*.json`.
    """

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self._folder = Folder(spark, location)

    def catalog(self) -> DataFrame:
        return self._read(CATALOG_RESPONSES, "catalog", "fetch_date date").drop(
            "arrival"
        )

    def snapshots(self, start: date = date.min, end: date = date.max) -> DataFrame:
        """Read the documents from `start` to `end` inclusive, pruning the partitions of other dates."""
        snapshots_df = self._read(
            SNAPSHOT_RESPONSES,
            "snapshots",
            "requested_base string, requested_date date",
        )
        return snapshots_df.where(
            f"requested_date BETWEEN DATE '{start}' AND DATE '{end}'"
        )

    def _read(self, table: Table, subdir: str, partition_ddl: str) -> DataFrame:
        """Read each file as a response identified by a hash of its path, modification time and size.

        A previously seen file is therefore not opened again until it changes. Arrival order is by modification
        time, then path.
        """
        if not self._folder.exists(subdir):
            return create_empty_df(self.spark, table.columns)
        reader = self.spark.read.schema(f"{FILE_COLUMNS}, {partition_ddl}")
        responses_df = reader.load(
            f"{self._folder.path}/{subdir}", "binaryFile", pathGlobFilter="*.json"
        ).selectExpr(
            "*",
            "xxhash64(path, modificationTime, length) AS response_id",
            "modificationTime AS fetched_at",
            "struct(modificationTime, path) AS arrival",
            "string(content) AS body",
            "string(NULL) AS error",
        )
        return responses_df.select(*table.columns, "arrival")
