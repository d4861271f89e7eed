"""Scalable, gap-free row numbering and surrogate key generation."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, monotonically_increasing_id

from ratehouse.functions.dates import date_parts
from ratehouse.operators.joins import lookup
from ratehouse.scratch import materialize

# Number of low bits in which `monotonically_increasing_id` stores a row's index within its partition.
ROW_INDEX_BITS = 33


def highest_key(df: DataFrame, key: str) -> DataFrame:
    """Return a single-row DataFrame with the maximum key as `highest_key`, or 0 for an empty table."""
    return df.selectExpr(f"coalesce(max({key}), 0L) AS highest_key")


def get_max_key(df: DataFrame, key: str) -> int:
    """Return the maximum key as an integer, or 0 for an empty table."""
    return highest_key(df, key).first().highest_key


def with_row_number(
    df: DataFrame, order_by: Sequence[Column | str], output_column: str, after: int = 0
) -> DataFrame:
    """Add `output_column` with consecutive row numbers from `after` + 1. The `order_by` columns must have no ties.

    Rows are sorted globally, then each partition numbers its rows from an offset based on the preceding partitions.
    Only one count per partition is collected, and a skewed leading key is split across several range partitions.
    The sorted data is materialized first so that executor loss cannot move rows after they have been counted.
    """
    sorted_df = materialize(
        df.orderBy(*order_by).withColumn("_slot", monotonically_increasing_id())
    )
    partition_id_expr = f"int(shiftright(_slot, {ROW_INDEX_BITS}))"
    partition_sizes = dict(sorted_df.groupBy(expr(partition_id_expr)).count().collect())
    offsets = accumulate(
        (partition_sizes.get(i, 0) for i in range(max(partition_sizes, default=0))),
        initial=after + 1,
    )
    row_number_expr = f"array({', '.join(f'{offset}L' for offset in offsets)})[{partition_id_expr}] + (_slot & {2**ROW_INDEX_BITS - 1})"
    return sorted_df.withColumn(output_column, expr(row_number_expr)).drop("_slot")


def with_group_row_number(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    output_column: str,
) -> DataFrame:
    """Compute `row_number` over groups that may be too large for one task. The group columns must not be null."""
    numbered = with_row_number(df, [*group_by, *order_by], output_column)
    group_offsets = numbered.groupBy(*group_by).agg(
        F.min(output_column).alias("_start")
    )
    return (
        lookup(numbered, group_offsets, group_by)
        .withColumn(output_column, expr(f"{output_column} - _start + 1"))
        .drop("_start")
    )


def build_new_date_rows(incoming_dates: DataFrame, date_dim: DataFrame) -> DataFrame:
    """Build a row for each `date` missing from the date dimension, with ascending keys after its maximum id.

    Each task first aggregates its rows into a set, so the collected data is bounded by the number of distinct dates.
    """
    all_dates = incoming_dates.selectExpr("date", "bigint(NULL) AS date_id").union(
        date_dim.select("date", "date_id")
    )
    missing_dates = all_dates.selectExpr(
        "sort_array(array_except(collect_set(date), collect_set(date) FILTER (WHERE date_id IS NOT NULL))) AS days",
        "coalesce(max(date_id), 0L) AS highest",
    )
    numbered = missing_dates.selectExpr("highest", "posexplode(days) AS (n, date)")
    return numbered.select(
        expr("highest + n + 1 AS date_id"), "date", *date_parts("date")
    )
