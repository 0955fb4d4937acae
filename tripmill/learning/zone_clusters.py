"""K-means clustering of zones by hourly pickup profile."""

from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, lit

from tripmill.session import cut_lineage, run_concurrently

_PARALLEL_RUNS = 4
_MAX_RUNS = 40
_MAX_ITERATIONS = 1000


def hourly_profiles(facts_df: DataFrame, min_trips: int) -> DataFrame:
    """Compute a `profile` of 24 hourly shares for each zone with at least `min_trips` pickups."""
    hourly_shares = ", ".join(
        f"coalesce(in_hour[{hour}], 0) / nb_trips" for hour in range(24)
    )
    return (
        facts_df.groupBy("pickup_zone_key", "pickup_hour")
        .count()
        .groupBy("pickup_zone_key")
        .agg(
            expr("sum(count) AS nb_trips"),
            expr(
                "map_from_entries(collect_list(struct(pickup_hour, count))) AS in_hour"
            ),
        )
        .filter(f"nb_trips >= {min_trips}")
        .selectExpr("pickup_zone_key", "nb_trips", f"array({hourly_shares}) AS profile")
    )


def _fit_best_kmeans(profiles_df: DataFrame, num_clusters: int) -> KMeansModel:
    """Return the lowest-cost model with no empty clusters from several converged k-means runs."""

    def fit(seed: int) -> KMeansModel:
        kmeans = KMeans(
            k=num_clusters, seed=seed, initSteps=4, tol=1e-9, maxIter=_MAX_ITERATIONS
        )
        model = kmeans.fit(profiles_df)
        if model.summary.numIter >= _MAX_ITERATIONS:
            raise RuntimeError(f"k-means did not converge in {_MAX_ITERATIONS} passes")
        return model

    for first_seed in range(0, _MAX_RUNS, _PARALLEL_RUNS):
        seeds = range(first_seed, first_seed + _PARALLEL_RUNS)
        models = run_concurrently(
            profiles_df.sparkSession, *(partial(fit, seed) for seed in seeds)
        )
        for model in sorted(models, key=lambda model: model.summary.trainingCost):
            if all(model.summary.clusterSizes):
                return model
    raise RuntimeError(
        f"found no split into {num_clusters} clusters in {_MAX_RUNS} starts"
    )


def cluster_zones(
    facts_df: DataFrame, num_clusters: int = 4, min_trips: int = 50
) -> DataFrame:
    """Run k-means on zone profiles and return each zone's cluster and distance to its centroid.

    Each cluster is identified by its smallest zone key. The number of clusters is capped at the
    number of distinct profiles.
    """
    if num_clusters < 2:
        raise ValueError(f"at least two clusters are needed, not {num_clusters}")
    profiles_df = cut_lineage(hourly_profiles(facts_df, min_trips))
    num_clusters = min(num_clusters, profiles_df.select("profile").distinct().count())
    if num_clusters <= 1:
        cluster_key = profiles_df.agg(F.min("pickup_zone_key")).scalar()
        return profiles_df.drop("profile").withColumns(
            {"cluster_key": cluster_key, "centre_distance": lit(0.0)}
        )

    profiles_df = profiles_df.withColumn("features", array_to_vector(col("profile")))
    assignments_df = _fit_best_kmeans(profiles_df, num_clusters).transform(profiles_df)
    hourly_means = ", ".join(f"avg(profile[{hour}])" for hour in range(24))
    centroids_df = assignments_df.groupBy("prediction").agg(
        expr("min(pickup_zone_key) AS cluster_key"),
        expr(f"array({hourly_means}) AS centre"),
    )
    squared_diffs = "zip_with(profile, centre, (own, mean) -> pow(own - mean, 2))"
    return assignments_df.join(broadcast(centroids_df), "prediction").selectExpr(
        "pickup_zone_key",
        "nb_trips",
        "cluster_key",
        f"sqrt(aggregate({squared_diffs}, 0D, (total, square) -> total + square)) AS centre_distance",
    )
