"""Cluster cells by their daily activity profile."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridflow.functions.bands import BANDS, band_number
from gridflow.operators.filters import filter_active
from gridflow.session import materialize


def band_profiles(readings: DataFrame) -> DataFrame:
    """Return each cell's day band levels, normalized to sum to 1 to remove scale. Cells missing a band are dropped."""
    c2_by_band = {
        band: F.when(F.col("band") == index, F.col("c2"))
        for index, band in enumerate(BANDS)
    }
    # Summing counts near the maximum double would overflow. Scaling all of a cell's counts does not change its shares.
    may_overflow = F.max("c2") > 2.0**900
    levels = [
        F.when(may_overflow, F.avg(c2 / 2.0**100)).otherwise(F.avg(c2)).alias(band)
        for band, c2 in c2_by_band.items()
    ]
    total = sum(F.col(band) for band in BANDS)
    return (
        filter_active(readings)
        .withColumn("band", band_number(F.col("clock_time")))
        .groupBy("grid_id")
        .agg(*levels)
        .dropna()
        .withColumns({band: F.col(band) / total for band in BANDS})
    )


def cluster_cell_profiles(
    readings: DataFrame, n_clusters: int = 4, seed: int = 0
) -> DataFrame:
    """Run k-means on `band_profiles`, adding each cell's `cluster` and Euclidean `distance` to the centroid."""
    profiles = materialize(band_profiles(readings))
    # MLlib requires k to be at least 2 and at most the number of distinct points.
    n_clusters = profiles.select(*BANDS).distinct().limit(n_clusters).count()
    if n_clusters < 2:
        return profiles.withColumns({"cluster": F.lit(0), "distance": F.lit(0.0)})
    training_data = profiles.withColumn("features", array_to_vector(F.array(*BANDS)))
    model = KMeans(k=n_clusters, seed=seed, maxIter=100, predictionCol="cluster").fit(
        training_data
    )
    predictions = model.transform(training_data)
    # Safe to broadcast: one row per cluster.
    centroids = F.broadcast(
        predictions.groupBy("cluster").agg(
            *(F.avg(band).alias(f"mean_{band}") for band in BANDS)
        )
    )
    distance = F.sqrt(sum((F.col(band) - F.col(f"mean_{band}")) ** 2 for band in BANDS))
    return predictions.join(centroids, "cluster").select(
        *profiles.columns, "cluster", distance.alias("distance")
    )
