"""Nearest-neighbour search, clustering and imputation on feature vectors of the six core stats."""

from collections.abc import Iterable

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from faunaflow.operators.joins import join_lookup
from faunaflow.operators.neighbours import nearest_neighbours
from faunaflow.plans.analysis.holdout import HOLDOUT_MODULUS, is_held_out
from faunaflow.registry import job
from faunaflow.sources.scratch import materialize
from faunaflow.sources.tables import read_table

NUM_CORE_STATS = 6
VALUE_COLUMNS = [f"value_{i}" for i in range(NUM_CORE_STATS)]

# Values more than this many interquartile ranges outside the quartiles are clipped for regression.
_OUTLIER_FENCE_FACTOR = 3


def core_stat_ids(stats: DataFrame) -> list[int | None]:
    """Return the sorted ids of the six most frequent stats, padded with None if there are fewer."""
    stat_counts = stats.groupBy("stat_id").count().orderBy(F.desc("count"), "stat_id")
    ids = sorted(row["stat_id"] for row in stat_counts.take(NUM_CORE_STATS))
    return ids + [None] * (NUM_CORE_STATS - len(ids))


def build_stat_profiles(stats: DataFrame, stat_ids: list[int | None]) -> DataFrame:
    """Pivot to (creature_id, value_0 ... value_5), taking each stat's maximum or null if missing."""
    return stats.groupBy("creature_id").agg(
        *(
            F.max(
                F.when(F.col("stat_id") == F.lit(stat_id), F.col("stat_value"))
            ).alias(col_name)
            for col_name, stat_id in zip(VALUE_COLUMNS, stat_ids)
        )
    )


def _get_complete_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    stats = read_table(spark, data_dir, "creature_stats")
    return build_stat_profiles(stats, core_stat_ids(stats)).dropna()


@job
def nearest_stat_profiles(
    spark: SparkSession, data_dir: str, count: int = 5
) -> DataFrame:
    """Find the approximate nearest neighbours of each creature that has all core stats."""
    vectors = _get_complete_profiles(spark, data_dir).select(
        "creature_id", F.array(*VALUE_COLUMNS)
    )
    neighbours = nearest_neighbours(vectors.toDF("id", "vector"), count)
    return neighbours.withColumnRenamed("id", "creature_id")


@job
def cluster_stat_profiles(
    spark: SparkSession, data_dir: str, builds: int = 6, seed: int = 1
) -> DataFrame:
    """Cluster stat profiles with k-means to separate builds that a summed rating cannot distinguish.

    `distance` is the Euclidean distance to the mean profile of the creature's cluster.
    """
    profiles = materialize(_get_complete_profiles(spark, data_dir))
    centroids = _fit_centroids(profiles, builds, seed)
    clustered = profiles.withColumn("cluster_id", _nearest_centroid_index(centroids))
    means = clustered.groupBy("cluster_id").agg(
        *(F.avg(c).alias(f"mean_{c}") for c in VALUE_COLUMNS)
    )
    return join_lookup(clustered, materialize(means), ["cluster_id"]).select(
        "creature_id",
        "cluster_id",
        F.sqrt(_squared_distance([f"mean_{c}" for c in VALUE_COLUMNS])).alias(
            "distance"
        ),
        F.expr(" + ".join(VALUE_COLUMNS)).alias("stat_total"),
    )


def _fit_centroids(profiles: DataFrame, builds: int, seed: int) -> list[list[float]]:
    """Fit `builds` centroids with no empty clusters, or fewer if too few profiles are distinct."""
    if profiles.isEmpty():
        return [[0.0] * NUM_CORE_STATS]
    features = profiles.select(
        array_to_vector(F.array(*VALUE_COLUMNS)).alias("features")
    )
    model = KMeans(k=builds, seed=seed, tol=0.5).fit(features)
    centroids = [centroid.tolist() for centroid in model.clusterCenters()]
    # K-means can leave a cluster empty, typically when nearly all profiles are identical. Reseed it
    # with the profile farthest from its nearest centroid, which can only reduce the error.
    while True:
        assigned_clusters = (
            profiles.select(_nearest_centroid_index(centroids)).distinct().collect()
        )
        centroids = [centroids[index] for (index,) in sorted(assigned_clusters)]
        if len(centroids) == builds:
            return centroids
        squared_error = F.array_min(_squared_distances(centroids))
        farthest_profile = (
            profiles.filter(squared_error > 0)
            .orderBy(squared_error.desc(), "creature_id")
            .first()
        )
        if farthest_profile is None:
            return centroids
        centroids.append([float(farthest_profile[c]) for c in VALUE_COLUMNS])


def _nearest_centroid_index(centroids: list[list[float]]) -> Column:
    distances = _squared_distances(centroids)
    return F.array_position(distances, F.array_min(distances)).cast("int") - 1


def _squared_distances(centroids: list[list[float]]) -> Column:
    return F.array(
        *(_squared_distance([f"({x!r}d)" for x in centroid]) for centroid in centroids)
    )


def _squared_distance(coordinate_exprs: list[str]) -> Column:
    return F.expr(
        " + ".join(
            f"pow({c} - {x}, 2)" for c, x in zip(VALUE_COLUMNS, coordinate_exprs)
        )
    )


@job
def impute_missing_stats(
    spark: SparkSession, data_dir: str, hold_out_every: int = HOLDOUT_MODULUS
) -> DataFrame:
    """Impute the value for creatures missing exactly one core stat, to avoid understated ratings.

    Each stat is predicted by linear regression on the other five. Held-out creatures have all six
    stats, and one of them is masked, selected by creature id.
    """
    stats = read_table(spark, data_dir, "creature_stats")
    stat_ids = core_stat_ids(stats)
    null_flags = F.array(*map(F.isnull, VALUE_COLUMNS))
    null_count = F.size(F.array_remove(null_flags, False))
    profiles = materialize(
        build_stat_profiles(stats, stat_ids).withColumn(
            "is_held_out", (null_count == 0) & is_held_out(hold_out_every)
        )
    )
    estimates = _build_regression_estimates(
        profiles.filter((null_count == 0) & ~F.col("is_held_out"))
    )
    target_index = F.when(
        F.col("is_held_out"), F.pmod("creature_id", NUM_CORE_STATS)
    ).otherwise(F.array_position(null_flags, True) - 1)
    return profiles.filter(F.col("is_held_out") | (null_count == 1)).select(
        "creature_id",
        F.get(F.lit(stat_ids).cast("array<bigint>"), target_index.cast("int")).alias(
            "stat_id"
        ),
        "is_held_out",
        F.get(F.array(*estimates), target_index.cast("int")).alias("predicted_value"),
    )


def _build_regression_estimates(train_df: DataFrame) -> list[Column]:
    """Return one least-squares expression per core stat, predicting it from the other five.

    All six regressions share one covariance matrix, which avoids scanning the data once per stat.
    If the training set is empty, the estimate falls back to the mean of the other five stats.
    """
    quartiles = train_df.agg(
        *(F.percentile_approx(c, [0.25, 0.75]) for c in VALUE_COLUMNS)
    ).first()
    if quartiles[0] is None:
        return [
            F.expr(f"({' + '.join(_drop_at_index(VALUE_COLUMNS, i))}) / 5")
            for i in range(NUM_CORE_STATS)
        ]
    clipped_cols = [
        _clip_to_iqr_bounds(c, *bounds) for c, bounds in zip(VALUE_COLUMNS, quartiles)
    ]
    means, flat_covariance = (
        train_df.select(*clipped_cols)
        .toDF(*VALUE_COLUMNS)
        .agg(
            F.array(*map(F.avg, VALUE_COLUMNS)),
            F.array(
                *(
                    F.expr(f"covar_pop({a}, {b})")
                    for a in VALUE_COLUMNS
                    for b in VALUE_COLUMNS
                )
            ),
        )
        .first()
    )
    covariance = np.reshape(flat_covariance, (NUM_CORE_STATS, NUM_CORE_STATS))
    estimates = []
    for target in range(NUM_CORE_STATS):
        predictors = _drop_at_index(range(NUM_CORE_STATS), target)
        coefficients = np.linalg.lstsq(
            covariance[np.ix_(predictors, predictors)], covariance[predictors, target]
        )[0]
        terms = (
            (clipped_cols[i] - means[i]) * float(coef)
            for i, coef in zip(predictors, coefficients)
        )
        estimates.append(sum(terms, start=F.lit(means[target])))
    return estimates


def _clip_to_iqr_bounds(value_col: str, q1: int, q3: int) -> Column:
    margin = _OUTLIER_FENCE_FACTOR * (q3 - q1 + 1.0)
    return F.least(F.greatest(value_col, F.lit(q1 - margin)), F.lit(q3 + margin))


def _drop_at_index(items: Iterable, index: int) -> list:
    return [item for i, item in enumerate(items) if i != index]
