"""Column expressions for exchange rates."""

from pyspark.sql import Column
from pyspark.sql.functions import expr, try_divide


def is_finite(value: str) -> Column:
    """Check that a value is neither infinite nor NaN. Spark orders NaN above infinity."""
    return expr(f"abs({value}) < double('inf')")


def is_usable(rate: str = "rate") -> Column:
    """Check that a rate is finite and positive, so it is safe to use as a divisor or in a logarithm."""
    return expr(f"{rate} > 0 AND {rate} < double('inf')")


def cross_ratio(numerator: str = "rate_1", denominator: str = "rate_2") -> Column:
    """Divide two rates to get `exchange_rate_ratio`, which is null if either is null or the denominator is zero."""
    return try_divide(numerator, denominator).alias("exchange_rate_ratio")
