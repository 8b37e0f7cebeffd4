"""Cluster measurement sites into climate types by their monthly temperature profiles."""

from __future__ import annotations

import logging

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.analytics.climate import SITE_COLUMNS, get_site_readings
from starwright.datasets import read_raw
from starwright.functions.numbers import zero_if_negligible
from starwright.scratch import resolve_output_folder, materialize
from starwright.sources.literals import literal_table

_log = logging.getLogger(__name__)

MONTHS = range(1, 13)
_SEEDS = range(5)


def build_site_profiles(raw_df: DataFrame) -> DataFrame:
    """Return the twelve monthly means as ``profile`` for each site with a reading in every calendar month."""
    monthly_means = [
        F.avg(F.when(F.month("date") == month, F.col("value"))) for month in MONTHS
    ]
    profiles = (
        get_site_readings(raw_df)
        .groupBy(*SITE_COLUMNS)
        .agg(F.array(monthly_means).alias("profile"))
    )
    return profiles.filter(F.size(F.array_compact("profile")) == len(MONTHS))


def fit(profiles: DataFrame, clusters: int) -> KMeansModel:
    """Fit k-means on at least two distinct profiles, retrying with a new seed if any cluster is empty.

    If every seed produces an empty cluster, log a warning and return the last model.
    """
    for seed in _SEEDS:
        model = KMeans(
            k=clusters, seed=seed, maxIter=50, tol=0.01, predictionCol="cluster"
        ).fit(profiles)
        if all(model.summary.clusterSizes[: len(model.clusterCenters())]):
            return model
    _log.warning(
        "k-means left a cluster empty with all %d seeds; sizes: %s",
        len(_SEEDS),
        model.summary.clusterSizes,
    )
    return model


def city_climate_clusters(
    spark: SparkSession, data_dir: str, output: str | None = None, clusters: int = 6
) -> DataFrame:
    """Return each site's cluster and its coldest and warmest monthly means, and save the cluster centroids."""
    output = resolve_output_folder(spark, output, "climates")
    profiles = materialize(
        build_site_profiles(read_raw(spark, data_dir, "city_temperatures")), "profiles"
    )
    profiles = profiles.withColumn("features", array_to_vector("profile"))
    centroids = [row.profile for row in profiles.select("profile").distinct().take(2)]
    if len(centroids) < 2:
        clustered = profiles.withColumn("cluster", F.lit(0))
    else:
        model = fit(profiles, clusters)
        centroids = [centroid.tolist() for centroid in model.clusterCenters()]
        clustered = model.transform(profiles)

    centroids_df = literal_table(
        spark,
        {"cluster": "int", "profile": "array<double>"},
        list(enumerate(centroids)),
    )
    centroids_df.coalesce(1).write.parquet(f"{output}/profiles", "overwrite")
    return clustered.select(
        *SITE_COLUMNS,
        zero_if_negligible(F.array_min("profile")).alias("coldest_month_temp"),
        zero_if_negligible(F.array_max("profile")).alias("warmest_month_temp"),
        "cluster",
    )
