"""Cluster areas by age structure with Spark ML's k-means.

K-means is sensitive to initialisation, and a few areas with doubled shares are extreme outliers.
It is therefore fitted on all areas with several seeds in parallel, keeping the lowest-cost model.
"""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, lit, sqrt

from epilake import schemas
from epilake.concurrency import run_in_parallel
from epilake.operators.age_bands import DEFAULT_YEAR, age_profiles, extract_year_shares
from epilake.operators.joins import broadcast_if_small
from epilake.operators.reshape import filter_not_null
from epilake.sources.scratch import materialize_and_measure, store

SHARE_COLUMNS = tuple(schemas.AGE_BANDS.values())

# A run has converged once no centroid moves by more than this many percentage points.
_TOLERANCE = 0.01
_MAX_ITERATIONS = 100


def cluster_age_profiles(
    raw: DataFrame,
    centroids_folder: str,
    num_clusters: int = 6,
    year: int = DEFAULT_YEAR,
    num_seeds: int = 6,
) -> DataFrame:
    """Assign each area that has all six age bands to a cluster, and save the cluster centroids.

    ``distance`` is the Euclidean distance between the area's percentages and its cluster centroid.
    """
    complete_profiles = filter_not_null(
        age_profiles(extract_year_shares(raw, year)), *SHARE_COLUMNS
    )
    numeric_profiles = complete_profiles.withColumns(
        {name: col(name).cast("double") for name in SHARE_COLUMNS}
    )
    profiles, num_areas = materialize_and_measure(
        numeric_profiles, "profiles", count("*")
    )
    if num_areas:
        assignments = _assign_best_clusters(profiles, num_clusters, num_seeds)
    else:
        assignments = profiles.withColumn("cluster_id", lit(0))

    mean_shares = [avg(name).alias(f"mean_{name}") for name in SHARE_COLUMNS]
    centroids = assignments.groupBy("cluster_id").agg(
        count("*").alias("cluster_size"), *mean_shares
    )
    distance = sqrt(
        sum((col(name) - col(f"mean_{name}")) ** 2 for name in SHARE_COLUMNS)
    )
    return assignments.join(
        broadcast_if_small(store(centroids, centroids_folder)), "cluster_id"
    ).select("area_code", "cluster_id", "cluster_size", distance.alias("distance"))


def _assign_best_clusters(
    profiles: DataFrame, num_clusters: int, num_seeds: int
) -> DataFrame:
    features_df = VectorAssembler(
        inputCols=list(SHARE_COLUMNS), outputCol="features"
    ).transform(profiles)
    k_means = KMeans(
        k=num_clusters,
        predictionCol="cluster_id",
        tol=_TOLERANCE,
        maxIter=_MAX_ITERATIONS,
    )
    fit_tasks = [
        partial(k_means.copy({k_means.seed: seed}).fit, features_df)
        for seed in range(num_seeds)
    ]
    models = run_in_parallel(profiles.sparkSession, fit_tasks)
    return min(models, key=lambda model: model.summary.trainingCost).transform(
        features_df
    )
