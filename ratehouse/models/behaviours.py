"""K-means clustering of series by behaviour, such as pegged, drifting or volatile."""

from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, expr, lit, stddev_pop

from ratehouse.concurrency import together
from ratehouse.operators import series
from ratehouse.operators.series import SERIES_KEY
from ratehouse.schemas import Table
from ratehouse.scratch import materialize_as_table
from ratehouse.sources.tables import create_empty_df
from ratehouse.star import StarSchema

FEATURES = ["drift", "mean_move", "flat_share"]

# Clip returns to this magnitude so that a single bad quote cannot determine a series' cluster.
MAX_RETURN = 0.1

CLUSTER_CENTRES = Table(
    "cluster_centres",
    {"cluster_id": "int", **dict.fromkeys(FEATURES, "double")},
    key=("cluster_id",),
)


class Clusters(NamedTuple):
    """Clustering result: the profiles with their assigned `cluster_id`, and the rows for `CLUSTER_CENTRES`."""

    members: DataFrame
    centres: DataFrame


def build_profiles(star: StarSchema, min_returns: int = 20) -> DataFrame:
    """Compute each series' mean return (`drift`), mean absolute return (`mean_move`) and zero-return `flat_share`."""
    clipped_return = f"greatest(least(log_return, {MAX_RETURN}D), -{MAX_RETURN}D)"
    stats_df = (
        series.compute_log_returns(series.get_points(star))
        .groupBy(*SERIES_KEY)
        .agg(
            expr("count(*) AS return_count"),
            expr(f"avg({clipped_return}) AS drift"),
            expr(f"avg(abs({clipped_return})) AS mean_move"),
            expr("count_if(log_return = 0) / count(*) AS flat_share"),
        )
    )
    return stats_df.where(f"return_count >= {min_returns}").drop("return_count")


def cluster_profiles(profiles_df: DataFrame, k: int = 5, n_init: int = 3) -> Clusters:
    """Assign each profile a `cluster_id` and return the cluster centres on the original feature scale.

    Features are standardised first. K-means can converge to a poor local optimum, so the lowest-cost model from
    `n_init` runs is kept.
    """
    spark = profiles_df.sparkSession
    profiles_df = materialize_as_table(profiles_df)
    count, means, stddevs = profiles_df.agg(
        F.count("*"), array(*map(avg, FEATURES)), array(*map(stddev_pop, FEATURES))
    ).first()
    if not count:
        return Clusters(
            profiles_df.withColumn("cluster_id", lit(0)),
            create_empty_df(spark, CLUSTER_CENTRES.columns),
        )
    standardised_cols = (
        expr(f"({name} - {mean}D) / {stddev}D" if stddev else "0D")
        for name, mean, stddev in zip(FEATURES, means, stddevs, strict=True)
    )
    features_df = profiles_df.withColumn(
        "features", array_to_vector(array(*standardised_cols))
    )

    def fit(seed: int) -> KMeansModel:
        return KMeans(
            k=k, seed=seed, initSteps=k - 1, maxIter=300, predictionCol="cluster_id"
        ).fit(features_df)

    models = together(spark, *(partial(fit, seed) for seed in range(n_init)))
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    centres = np.array(best_model.clusterCenters()) * stddevs + means
    table = pa.table(
        [np.arange(len(centres), dtype=np.int32), *centres.T],
        names=list(CLUSTER_CENTRES.columns),
    )
    return Clusters(
        best_model.transform(features_df).drop("features"), spark.createDataFrame(table)
    )
