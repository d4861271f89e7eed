"""Predict the probability of a large next-day move from recent volatility, relying on volatility clustering."""

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, expr, rint

from ratehouse.models.history import MOVE_CAP, MOVE_SPANS, returns_with_history
from ratehouse.operators.series import SERIES_KEY
from ratehouse.scratch import materialize
from ratehouse.star import StarSchema

# Offset that avoids ln(0) for pegged series, whose mean absolute return is 0.
MIN_MOVE = 0.001


def examples(star: StarSchema, threshold: float = 0.01) -> DataFrame:
    """Build one example per return, with the `is_large` label and the series' trailing mean absolute returns."""
    return returns_with_history(star).selectExpr(
        *SERIES_KEY, "date", f"abs(log_return) > {threshold}D AS is_large", *MOVE_SPANS
    )


def train(train_df: DataFrame) -> LogisticRegressionModel:
    """Fit a logistic regression on the log-transformed mean absolute returns.

    Examples are counted in one pass on a grid of at most 41 bins per feature. The optimizer then iterates over
    the bin counts, whose number does not grow with the data.
    """
    # Add one synthetic example per class, so that training succeeds on single-class or empty input.
    prior_df = train_df.sparkSession.range(2, numPartitions=1).selectExpr(
        "id = 1 AS is_large", *(f"id * {MOVE_CAP}D AS {name}" for name in MOVE_SPANS)
    )
    binned_cols = ((rint(_log_move(name) * 10) / 10).alias(name) for name in MOVE_SPANS)
    bins_df = (
        train_df.select(*prior_df.columns)
        .union(prior_df)
        .groupBy(expr("double(is_large) AS label"), *binned_cols)
        .count()
    )
    regression = LogisticRegression(weightCol="count", regParam=1e-4, tol=1e-4)
    # Sort the rows to make training deterministic.
    sorted_df = materialize(bins_df.sortWithinPartitions(*bins_df.columns))
    return regression.fit(
        sorted_df.withColumn("features", array_to_vector(array(*MOVE_SPANS)))
    )


def predict(model: LogisticRegressionModel, days: DataFrame) -> DataFrame:
    """Return the `is_large` label and predicted `probability` for each example."""
    scored_df = model.transform(
        days.withColumn("features", array_to_vector(array(*map(_log_move, MOVE_SPANS))))
    )
    return scored_df.select(
        *SERIES_KEY,
        "date",
        "is_large",
        vector_to_array("probability")[1].alias("probability"),
    )


def area_under_roc(predictions: DataFrame) -> float:
    """Compute the ROC AUC, with probabilities rounded to four decimal places."""
    scores_df = predictions.selectExpr(
        "rint(probability * 1e4) AS score", "double(is_large) AS label"
    )
    counts_df = scores_df.groupBy("score", "label").count()
    return BinaryClassificationEvaluator(
        rawPredictionCol="score", weightCol="count", numBins=0
    ).evaluate(counts_df)


def _log_move(name: str) -> Column:
    return expr(f"ln({name} + {MIN_MOVE}D)")
