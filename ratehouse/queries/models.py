"""Models trained on a dataset's rates. Predictive models are saved, reloaded and evaluated on a holdout period."""

import json
import logging
from datetime import date

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.regression import LinearRegressionModel
from pyspark.sql import DataFrame, SparkSession

from ratehouse.models import (
    baskets,
    behaviours,
    factors,
    forecast,
    large_moves,
    similarity,
)
from ratehouse.queries.dataset import create_scratch_store
from ratehouse.schemas import Table
from ratehouse.scratch import materialize, new_scratch_path
from ratehouse.sources.files import Folder
from ratehouse.sources.tables import read_star

log = logging.getLogger(__name__)

LAST_TRAINING_DAY = date(2001, 11, 30)


def forecast_next_rate(
    spark: SparkSession, folder: str, last_training_day: date = LAST_TRAINING_DAY
) -> DataFrame:
    """Return one-day-ahead forecasts and actual rates for dates after `last_training_day`."""
    train_df, test_df = _train_test_split(
        forecast.examples(read_star(spark, folder)), last_training_day
    )
    model_path = new_scratch_path(spark, "forecast-model")
    forecast.train(train_df).save(model_path)
    forecasts = forecast.predict(LinearRegressionModel.load(model_path), test_df)
    _report_scores(Folder(spark, model_path), held_out_loss=forecast.loss(forecasts))
    return forecasts


def predict_large_moves(
    spark: SparkSession, folder: str, last_training_day: date = LAST_TRAINING_DAY
) -> DataFrame:
    """Predict the probability of a move larger than 1% for each return after `last_training_day`."""
    train_df, test_df = _train_test_split(
        large_moves.examples(read_star(spark, folder)), last_training_day
    )
    model_path = new_scratch_path(spark, "large-move-model")
    large_moves.train(train_df).save(model_path)
    predictions = large_moves.predict(LogisticRegressionModel.load(model_path), test_df)
    _report_scores(
        Folder(spark, model_path),
        held_out_area_under_roc=large_moves.area_under_roc(predictions),
    )
    return predictions


def fit_basket_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the USD, EUR, GBP and JPY basket weights for each remaining currency."""
    return baskets.basket_weights(read_star(spark, folder))


def cluster_rate_series(
    spark: SparkSession, folder: str, num_clusters: int = 5
) -> DataFrame:
    """Cluster the rate series by behaviour, save the cluster centres and return the assignments."""
    clusters = behaviours.cluster_profiles(
        behaviours.build_profiles(read_star(spark, folder)), num_clusters
    )
    _save_table(behaviours.CLUSTER_CENTRES, clusters.centres)
    return clusters.members


def rate_factor_model(spark: SparkSession, folder: str) -> DataFrame:
    """Fit the top three factors of returns against USD, save the currency loadings and return the daily scores."""
    model = factors.fit_factors(read_star(spark, folder))
    _save_table(factors.FACTOR_LOADINGS, model.loadings)
    return model.scores


def approx_similar_currencies(spark: SparkSession, folder: str) -> DataFrame:
    """Find each currency's approximate nearest neighbour per month, by returns against the same base currency."""
    return similarity.most_similar(read_star(spark, folder))


def _train_test_split(
    examples: DataFrame, last_training_day: date
) -> tuple[DataFrame, DataFrame]:
    examples = materialize(examples)
    return examples.where(f"date <= DATE '{last_training_day}'"), examples.where(
        f"date > DATE '{last_training_day}'"
    )


def _report_scores(model_dir: Folder, **scores: float | None) -> None:
    """Log a model's evaluation scores and write them to its directory."""
    log.info("The model in %s scored %s.", model_dir.path, scores)
    model_dir.publish_text("scores.json", json.dumps(scores))


def _save_table(table: Table, df: DataFrame) -> None:
    store = create_scratch_store(df.sparkSession)
    with store.change() as txn:
        txn.replace(table, df)
    log.info("Wrote %s to the store in %s.", table.name, store.location)
