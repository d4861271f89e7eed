"""Column expressions for dates."""

from pyspark.sql import Column
from pyspark.sql.functions import dayofmonth, expr, month, sequence, when, year

ISO_DATE = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def parse_iso_date(text: str, fallback: str) -> Column:
    """Parse a yyyy-MM-dd string, returning `fallback` if it is null or empty and null if it is not a valid date."""
    return expr(f"""
        CASE WHEN {text} IS NULL OR {text} = '' THEN {fallback}
             WHEN {text} RLIKE r'{ISO_DATE}' THEN try_cast({text} AS date) END""")


def format_iso_date(date_expr: str) -> Column:
    """Format a date as yyyy-MM-dd."""
    return expr(f"string({date_expr})")


def date_parts(date_col: Column | str) -> list[Column]:
    """Return the `year`, `month` and `day` columns of the date dimension."""
    return [
        year(date_col).alias("year"),
        month(date_col).alias("month"),
        dayofmonth(date_col).alias("day"),
    ]


def day_range(start_date: Column, end_date: Column) -> Column:
    """Return an array of dates from `start_date` to `end_date` inclusive, or null if the start is after the end."""
    return when(start_date <= end_date, sequence(start_date, end_date))


def grain() -> Column:
    """Return the `grain` column: each row's aggregation level in a rollup over `year` and `month`."""
    return expr(
        "CASE WHEN year IS NULL THEN 'all' WHEN month IS NULL THEN 'year' ELSE 'month' END AS grain"
    )
