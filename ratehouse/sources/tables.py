"""Plain Parquet tables, each stored as a `<name>.parquet` file or directory."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from ratehouse.schemas import Table, quote_identifier
from ratehouse.star import StarSchema


def table_path(folder: str, table_name: str) -> str:
    """Return the path of the named table under `folder`."""
    return f"{folder}/{table_name}.parquet"


def read_table(spark: SparkSession, folder: str, table: Table) -> DataFrame:
    """Read a table with its declared schema to avoid a schema inference job."""
    return spark.read.schema(table.ddl).parquet(table_path(folder, table.name))


def read_star(spark: SparkSession, folder: str) -> StarSchema:
    """Read the star schema from a directory of plain Parquet tables."""
    return StarSchema(partial(read_table, spark, folder))


def create_empty_df(spark: SparkSession, columns: Mapping[str, str]) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so that it can eliminate joins and unions with it."""
    nulls = ", ".join(
        f"CAST(NULL AS {data_type}) AS {quote_identifier(name)}"
        for name, data_type in columns.items()
    )
    return spark.sql(f"SELECT {nulls} WHERE false")
