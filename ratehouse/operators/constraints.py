"""Table constraint checks that return violations as DataFrames.

Counts are partially aggregated before any shuffle, so even a heavily duplicated key causes no skew.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    explode,
    isnotnull,
    isnull,
    lit,
    when,
)

from ratehouse.operators.joins import not_matching
from ratehouse.operators.shapes import with_labels, union_by_name
from ratehouse.schemas import Table

VIOLATION_COLUMNS = {
    "table_name": "string",
    "rule": "string",
    "column_name": "string",
    "value": "string",
}
MAX_ERROR_EXAMPLES = 5


class IntegrityError(Exception):
    """Raised when a write violates constraints. `violations` holds every violation; the message shows a sample."""

    def __init__(self, violations: DataFrame):
        examples = [
            f"{row.table_name}.{row.column_name} = {row.value} breaks {row.rule}"
            for row in violations.take(MAX_ERROR_EXAMPLES)
        ]
        super().__init__("; ".join(examples))
        self.violations = violations


def find_primary_key_violations(df: DataFrame, key: str) -> DataFrame:
    """Return (`key_value`, `occurrences`) for each null or duplicate key."""
    key_counts = df.groupBy(key).count().toDF("key_value", "occurrences")
    return key_counts.where("occurrences > 1 OR key_value IS NULL")


def find_unique_violations(df: DataFrame, column: str) -> DataFrame:
    """Return (`repeated_value`, `occurrences`) for each duplicate value, ignoring nulls."""
    duplicates = df.where(isnotnull(column)).groupBy(column).count().where("count > 1")
    return duplicates.selectExpr(
        f"string({column}) AS repeated_value", "count AS occurrences"
    )


def find_null_violations(df: DataFrame, required_columns: Sequence[str]) -> DataFrame:
    """Return each row once per null required column, identified by `column_name`."""
    null_columns = array_compact(
        array(*(when(isnull(name), name) for name in required_columns))
    )
    invalid_rows = df.where(" OR ".join(f"{name} IS NULL" for name in required_columns))
    return invalid_rows.withColumn("column_name", explode(null_columns))


def find_foreign_key_violations(
    df: DataFrame, table: Table, read_table: Callable[[Table], DataFrame]
) -> DataFrame:
    """Return each row once per foreign key value (`missing_id`) absent from the parent table, ignoring nulls."""
    return union_by_name(
        with_labels(
            not_matching(df.where(isnotnull(name)), read_table(parent), [name]),
            column_name=name,
        ).selectExpr("*", f"{name} AS missing_id")
        for name, parent in table.foreign_keys.items()
    )


def find_type_violations(df: DataFrame, table: Table) -> DataFrame:
    """Return one violation per column listed in `bad_columns`, with the row's key as `value`."""
    type_errors = df.selectExpr(
        "explode(split(bad_columns, ',')) AS column_name",
        f"string({table.key[0]}) AS value",
    )
    return with_labels(type_errors, table_name=table.name, rule="column_type")


def violations(
    table: Table,
    new_df: DataFrame,
    existing_df: DataFrame | None,
    read_table: Callable[[Table], DataFrame],
) -> DataFrame:
    """Return all constraint violations that would result from appending `new_df` to the existing rows, if any."""
    (key,) = table.key
    combined = union_by_name(
        df.select(key, *table.unique) for df in (existing_df, new_df) if df is not None
    )
    checks = [
        (
            "primary_key",
            "key_value",
            with_labels(find_primary_key_violations(combined, key), column_name=key),
        )
    ]
    for name in table.unique:
        checks.append(
            (
                "unique",
                "repeated_value",
                with_labels(find_unique_violations(combined, name), column_name=name),
            )
        )
    if table.required:
        checks.append(
            ("not_null", "NULL", find_null_violations(new_df, table.required))
        )
    if table.foreign_keys:
        checks.append(
            (
                "foreign_key",
                "missing_id",
                find_foreign_key_violations(new_df, table, read_table),
            )
        )
    return union_by_name(
        with_labels(
            df.selectExpr("column_name", f"string({value_sql}) AS value"),
            table_name=table.name,
            rule=rule,
        )
        for rule, value_sql, df in checks
    )


def raise_on_violations(violations_df: DataFrame) -> None:
    """Raise `IntegrityError` if there is any violation."""
    if violations_df.count():
        raise IntegrityError(violations_df)


def find_key_violations(tables: Sequence[tuple[Table, DataFrame]]) -> DataFrame:
    """Find null keys and duplicates in the key and unique columns of `tables`, using a single shuffle."""
    column_values = union_by_name(
        with_labels(
            df.selectExpr(f"string({name}) AS value"),
            column_name=f"{table.name}.{name}",
        ).where(isnotnull("value") | lit(name in table.key))
        for table, df in tables
        for name in (*table.key, *table.unique)
    )
    return (
        column_values.groupBy("column_name", "value")
        .count()
        .where("count > 1 OR value IS NULL")
    )


def find_key_sequence_violations(
    table: Table, new_df: DataFrame, last_key: int
) -> DataFrame:
    """Return one row if the new keys are not consecutive from `last_key` + 1 or a required column contains nulls.

    Runs in a single pass, using the keys' range, count and sum as a proxy for an exact uniqueness check.
    """
    key_offsets = new_df.selectExpr(
        "*", f"CAST({table.key[0]} - {last_key} AS decimal(28)) AS number"
    )
    is_complete = " AND ".join(
        f"count({name}) = count(*)" for name in (*table.key, *table.required)
    )
    is_consecutive = "min(number) = 1 AND max(number) = count(*) AND 2 * sum(number) = max(number) * (max(number) + 1)"
    return key_offsets.selectExpr(
        f"count(*) = 0 OR {is_complete} AND {is_consecutive} AS is_sound"
    ).where("NOT is_sound")
