"""Spark helpers shared by the operators: staging tables, document ordering and group sizing."""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import struct

from ratehouse.schemas import quote_identifier
from ratehouse.scratch import ScratchTables
from ratehouse.session import override_setting

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

MAX_DOC_ID = 2**63 - 1

# Sort key for preferring the earlier of two documents: ascending id, nulls last.
DOC_ORDER = f"coalesce(bigint(doc_id), {MAX_DOC_ID}L)"

SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class StagingTables(ScratchTables):
    """Staging tables for an operator's intermediate results.

    Once a step is written to shared storage, its shuffle files, which can be as large as the corpus, are no longer
    needed. They are deleted immediately, so peak disk usage is that of the largest step rather than of all steps.
    """

    def hold(self, df: DataFrame) -> DataFrame:
        with override_setting(df.sparkSession, SHUFFLE_CLEANUP_CONF, "true"):
            return super().hold(df)


def materialize(df: DataFrame, compression: str | None = None) -> DataFrame:
    """Compute `df` once and store it in a table that remains readable after the operator returns."""
    return StagingTables(df.sparkSession, compression).hold(df)


def choose_num_groups(
    spark: SparkSession,
    total_size: int,
    target_group_size: int,
    groups_per_core: int = 4,
) -> int:
    """Return a group count that limits groups to roughly `target_group_size` and keeps every core busy."""
    return max(
        math.ceil(total_size / target_group_size),
        groups_per_core * spark.sparkContext.defaultParallelism,
    )


def sql_let(name: str, value: str, body: str) -> str:
    """Build a SQL expression that binds `value` to `name` in `body`, so it is evaluated only once."""
    return f"transform(array({value}), {name} -> {body})[0]"


def row_struct(df: DataFrame) -> Column:
    """Pack all columns into a struct named `row` to avoid name collisions with an operator's own columns."""
    return struct(*map(quote_identifier, df.columns)).alias("row")
