"""Helpers to union and repartition DataFrames and conform them to a schema."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    concat_ws,
    isnotnull,
    isnull,
    lit,
    nullif,
    when,
    xxhash64,
)

from ratehouse.functions.casts import from_text
from ratehouse.schemas import quote_identifier


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by column name."""
    return reduce(lambda acc, df: acc.unionByName(df), dfs)


def with_labels(df: DataFrame, **labels: str) -> DataFrame:
    """Prepend literal string columns that identify each row's source after a union."""
    return df.select(*(lit(value).alias(name) for name, value in labels.items()), "*")


def repartition_for_fanout(df: DataFrame, key: str) -> DataFrame:
    """Repartition by a unique key across all shuffle partitions before a fan-out such as `explode`.

    Adaptive query execution sizes partitions by bytes and would otherwise coalesce the input into a few tasks.
    """
    # Hash the key, or Spark would optimize away the repartition after a join or aggregation on the same key.
    return df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), xxhash64(key)
    )


def ensure_min_parallelism(df: DataFrame, key: str) -> DataFrame:
    """Repartition input that is expensive to process if it has fewer files than there are cores.

    Larger inputs already have enough parallelism and are not shuffled.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism, key)
        if 0 < len(df.inputFiles()) < parallelism
        else df
    )


def conform_to_schema(df: DataFrame, schema: Mapping[str, str]) -> DataFrame:
    """Select the `schema` columns in order, adding missing ones as typed nulls and dropping extra ones."""
    existing_columns = set(df.columns)
    return df.selectExpr(
        *(
            (
                quote_identifier(name)
                if name in existing_columns
                else f"CAST(NULL AS {data_type}) AS {quote_identifier(name)}"
            )
            for name, data_type in schema.items()
        )
    )


def coerce_to_schema(
    df: DataFrame, schema: Mapping[str, str], passthrough_columns: Sequence[str] = ()
) -> DataFrame:
    """Conform a loosely typed DataFrame to `schema` and cast its string columns to the declared types.

    A value that fails to cast becomes null and its column is listed in `bad_columns`, which is null for valid rows.
    The `passthrough_columns`, such as a line number, are preserved and placed first.
    """
    source_types = dict(df.dtypes)
    cast_exprs = {
        name: from_text(quote_identifier(name), data_type)
        for name, data_type in schema.items()
        if source_types.get(name) == "string" and data_type != "string"
    }
    cast_failures = [
        when(isnotnull(quote_identifier(name)) & isnull(value), name)
        for name, value in cast_exprs.items()
    ]
    conformed = conform_to_schema(
        df, {**{name: source_types[name] for name in passthrough_columns}, **schema}
    )
    return conformed.withColumns(
        {**cast_exprs, "bad_columns": nullif(concat_ws(",", *cast_failures), lit(""))}
    )
