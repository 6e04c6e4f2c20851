"""K-means clustering of machine-hours by their mean sensor values."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millwright.rules import SENSORS
from millwright.session import materialize, run_concurrently

_MEAN_COLUMNS = [f"{sensor}_mean" for sensor in SENSORS]
_ZSCORE_COLUMNS = [f"_{sensor}_z" for sensor in SENSORS]


def behaviour_clusters(
    hourly_df: DataFrame, k: int = 4, n_init: int = 4, seed: int = 7
) -> DataFrame:
    """Add ``cluster_no`` and the ``distance`` to its centroid to rollup rows that have all five means.

    K-means can converge to a poor local optimum, so the best of ``n_init`` runs is used.
    """
    complete_df = materialize(
        hourly_df.select("machine_id", "window_start", *_MEAN_COLUMNS).dropna()
    )
    moments = complete_df.agg(
        *(F.struct(F.avg(m), F.stddev_pop(m)) for m in _MEAN_COLUMNS)
    ).first()
    zscores = {
        z: (F.col(name) - mean) / stddev if stddev else F.lit(0.0)
        for z, name, (mean, stddev) in zip(_ZSCORE_COLUMNS, _MEAN_COLUMNS, moments)
    }
    if not any(stddev for _, stddev in moments):
        return complete_df.withColumns({"cluster_no": F.lit(0), "distance": F.lit(0.0)})

    features_df = complete_df.withColumns(zscores).withColumn(
        "features", array_to_vector(F.array(*zscores))
    )
    # The block solver fails if there are fewer distinct points than clusters.
    estimators = [
        KMeans(
            k=k,
            seed=seed + run,
            maxIter=50,
            tol=1e-3,
            solver="row",
            predictionCol="cluster_no",
        )
        for run in range(n_init)
    ]
    models = run_concurrently(
        *(partial(estimator.fit, features_df) for estimator in estimators)
    )
    clustered = min(models, key=lambda model: model.summary.trainingCost).transform(
        features_df
    )

    centroids = clustered.groupBy("cluster_no").agg(
        *(F.avg(z).alias(f"{z}_centre") for z in zscores)
    )
    distance = F.sqrt(sum((F.col(z) - F.col(f"{z}_centre")) ** 2 for z in zscores))
    return clustered.join(F.broadcast(centroids), "cluster_no").select(
        *complete_df.columns, "cluster_no", distance.alias("distance")
    )


def cluster_profiles(clustered: DataFrame) -> DataFrame:
    """Return each cluster's size and its centroid in sensor units."""
    return clustered.groupBy("cluster_no").agg(
        F.count("*").alias("machine_hours"),
        *(F.avg(name).alias(name) for name in _MEAN_COLUMNS),
    )
