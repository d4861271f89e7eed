"""One-day-ahead rate forecasts based on return momentum.

Mispriced quotes spike and then revert, which would mask momentum under ordinary least squares. Returns are
therefore clipped to a multiple of their series' `typical_move`, and volatile series are down-weighted.
"""

import sys

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, expr

from ratehouse.models.history import DEFAULT_MOVE, returns_with_history
from ratehouse.operators.series import SERIES_KEY
from ratehouse.scratch import materialize
from ratehouse.star import StarSchema

CLIP_IN_TYPICAL_MOVES = 4

# Larger returns are treated as bad quotes or redenominations and get zero momentum. Also caps each error in the loss.
JUMP_THRESHOLD = 0.1

# Keeps the sample weight of a constant series finite.
MIN_MOVE = 0.001


def examples(star: StarSchema) -> DataFrame:
    """Build one example per return, with the momentum feature, label, sample weight and rates needed to forecast."""

    def clip(column: str) -> str:
        return f"sign({column}) * least(abs({column}), {CLIP_IN_TYPICAL_MOVES} * typical_move)"

    return returns_with_history(star).selectExpr(
        *SERIES_KEY,
        "date",
        "rate",
        "previous_rate",
        f"if(abs(last_return) > {JUMP_THRESHOLD}D, 0, {clip('last_return')}) AS momentum",
        f"{clip('log_return')} AS label",
        f"1 / (typical_move + {MIN_MOVE}D) AS weight",
    )


def train(train_df: DataFrame) -> LinearRegressionModel:
    """Fit a weighted linear regression of each day's return on the previous day's.

    Examples are aggregated in one pass into momentum bins of one basis point, and the model is fitted on the bins.
    """
    # Add a synthetic rise and fall with zero labels, so that the forecast is "no change" when there is no history.
    prior_df = train_df.sparkSession.range(1, numPartitions=1).selectExpr(
        f"explode(array({DEFAULT_MOVE}D, -{DEFAULT_MOVE}D)) AS momentum",
        "0D AS label",
        f"{1 / DEFAULT_MOVE}D AS weight",
    )
    bins_df = (
        train_df.select(*prior_df.columns)
        .union(prior_df)
        .groupBy(expr("rint(momentum * 1e4) / 1e4 AS momentum"))
        .agg(
            expr("sum(weight * label) / sum(weight) AS label"),
            expr("sum(weight) AS weight"),
        )
    )
    return LinearRegression(
        weightCol="weight", fitIntercept=False, solver="normal"
    ).fit(_with_features(materialize(bins_df)))


def predict(model: LinearRegressionModel, days: DataFrame) -> DataFrame:
    """Return the `actual_rate` and `forecast_rate` for each example."""
    forecast_expr = f"least(previous_rate * exp(prediction), {sys.float_info.max}D)"
    return model.transform(_with_features(days)).selectExpr(
        *SERIES_KEY, "date", "rate AS actual_rate", f"{forecast_expr} AS forecast_rate"
    )


def loss(forecasts: DataFrame) -> float | None:
    """Return the mean absolute log error, with each error capped at `JUMP_THRESHOLD`, or None for empty input."""
    return forecasts.selectExpr(
        f"avg(least(abs(ln(forecast_rate) - ln(actual_rate)), {JUMP_THRESHOLD}D))"
    ).first()[0]


def _with_features(rows: DataFrame) -> DataFrame:
    return rows.withColumn("features", array_to_vector(array("momentum")))
