"""Estimate currency basket weights with one ridge regression per series, all fitted in a single aggregation."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from ratehouse.functions.codes import value_for_code
from ratehouse.operators import series
from ratehouse.operators.joins import lookup
from ratehouse.operators.quotes import BASE_DATE_KEY
from ratehouse.operators.series import SERIES_KEY
from ratehouse.star import StarSchema

BASKET = ("USD", "EUR", "GBP", "JPY")

# Days with a larger absolute return, in the target series or a basket currency, are dropped as bad quotes.
MAX_RETURN = 0.2


def basket_weights(
    star: StarSchema,
    basket: Sequence[str] = BASKET,
    min_days: int = 20,
    l2_penalty: float = 1e-8,
) -> DataFrame:
    """Regress each non-basket series' returns on the basket's, giving one `<code>_weight` per basket currency.

    Uses only days on which the series and all basket currencies have a return against the same base. No intercept is
    fitted; `l2_penalty` keeps the weight well defined for a currency with all-zero returns, such as the base itself.
    """
    n_features = len(basket)
    is_valid_return = f"abs(log_return) <= {MAX_RETURN}D"
    # Pivot the basket returns into feature columns x0, x1, ...; the target return is the last x column.
    basket_returns_df = series.compute_log_returns(
        series.get_points_for_codes(star, basket)
    ).where(is_valid_return)
    features_df = basket_returns_df.groupBy(*BASE_DATE_KEY).agg(
        expr("collect_list(currency_id) AS member_ids"),
        *(
            value_for_code(code, "log_return").alias(f"x{i}")
            for i, code in enumerate(basket)
        ),
    )
    target_df = (
        series.compute_log_returns(series.get_points(star))
        .where(is_valid_return)
        .withColumnRenamed("log_return", f"x{n_features}")
    )
    joined_df = lookup(target_df, features_df.dropna(), BASE_DATE_KEY).where(
        "NOT array_contains(member_ids, currency_id)"
    )
    equations_df = joined_df.groupBy(*SERIES_KEY).agg(
        expr("count(*) AS shared_days"),
        *(
            expr(
                f"sum(x{row} * x{column}) + {l2_penalty if row == column else 0}D AS a{row}_{column}"
            )
            for row in range(n_features)
            for column in range(row, n_features + 1)
        ),
    )
    solved_df = _solve(equations_df.where(f"shared_days >= {min_days}"), n_features)
    weight_cols = (
        col(f"w{i}").alias(f"{code.lower()}_weight") for i, code in enumerate(basket)
    )
    return solved_df.select(*SERIES_KEY, "shared_days", *weight_cols)


def _solve(equations_df: DataFrame, size: int) -> DataFrame:
    """Solve each row's symmetric positive definite system by Gaussian elimination, adding columns `w0`, `w1`, ...

    The `a<row>_<column>` columns hold the upper triangle of the augmented matrix, with the right-hand side last.
    """
    for pivot in range(size - 1):
        equations_df = equations_df.withColumns(
            {
                f"a{row}_{column}": expr(
                    f"a{row}_{column} - a{pivot}_{row} * a{pivot}_{column} / a{pivot}_{pivot}"
                )
                for row in range(pivot + 1, size)
                for column in range(row, size + 1)
            }
        )
    for row in reversed(range(size)):
        numerator = " - ".join(
            [
                f"a{row}_{size}",
                *(f"a{row}_{column} * w{column}" for column in range(row + 1, size)),
            ]
        )
        equations_df = equations_df.withColumn(
            f"w{row}", expr(f"({numerator}) / a{row}_{row}")
        )
    return equations_df
