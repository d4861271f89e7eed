"""Intermediate results, stored in the cluster's shared checkpoint directory to survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from ratehouse.sources.files import resolve_hadoop_path

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# A function that materializes a DataFrame and reads it back: `materialize_as_table` or `ScratchTables.hold`.
Materializer = Callable[[DataFrame], DataFrame]


def get_scratch_root(spark: SparkSession) -> str:
    """This application's folder under `spark.checkpoint.dir`.

    Only a local session may leave the setting out; a cluster's machines do not share a temporary folder.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None)
        if checkpoint_dir is None and sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors can reach."
            )
        sc.setCheckpointDir(checkpoint_dir or tempfile.mkdtemp(prefix="ratehouse-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared scratch directory."""
    return f"{get_scratch_root(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame as a reliable checkpoint, preserving its partitioning and row order."""
    get_scratch_root(rows.sparkSession)
    return rows.checkpoint()


def materialize_as_table(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame as Parquet files that remain available to downstream results.

    More expensive to write than a checkpoint, but allows column pruning and gives Spark accurate
    size statistics for choosing broadcast joins.
    """
    return _write_table(rows, new_scratch_path(rows.sparkSession, "table"))


class ScratchTables:
    """Manage temporary materialized tables. Deleting a table invalidates any DataFrame that reads from it.

    When used as a context manager, deletes all its tables on exit.
    """

    def __init__(self, spark: SparkSession, compression: str | None = None):
        self._spark = spark
        self._compression = compression
        self._folders: list[str] = []

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_) -> None:
        self.release()

    def hold(self, rows: DataFrame) -> DataFrame:
        """Materialize a DataFrame as a temporary table, retained until `release` is called."""
        path = new_scratch_path(self._spark, "table")
        self._folders.append(path)
        return _write_table(rows, path, self._compression)

    def advance(self, rows: DataFrame) -> DataFrame:
        """Materialize the next iteration's state and delete all earlier tables."""
        state = self.hold(rows)
        self.release(keep=1)
        return state

    def release(self, keep: int = 0) -> None:
        """Delete the tables written by this instance, except for the `keep` most recent."""
        while len(self._folders) > keep:
            fs, path = resolve_hadoop_path(self._spark, self._folders.pop(0))
            fs.delete(path, True)


def _write_table(
    rows: DataFrame, path: str, compression: str | None = None
) -> DataFrame:
    rows.write.parquet(path, compression=compression)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
