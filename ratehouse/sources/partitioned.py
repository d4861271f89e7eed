"""Partitioned Parquet writes."""

from pyspark.sql import DataFrame

from ratehouse.session import override_setting

OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"

MAX_OPEN_FILES = 16


def write_partitioned(df: DataFrame, location: str, partition_column: str) -> None:
    """Write Parquet partitioned by `partition_column`, using concurrent file writers to avoid a sort.

    By default, each task buffers and sorts all its rows before writing. Here a task only falls back to sorting its
    remaining rows once it sees more than `MAX_OPEN_FILES` partition values.
    """
    with override_setting(df.sparkSession, OPEN_FILES_SETTING, str(MAX_OPEN_FILES)):
        df.write.parquet(location, partitionBy=partition_column)
