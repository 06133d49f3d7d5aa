"""Publish the monthly map layers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridflow.plans.spatial.shapes import geojson_feature, build_map_features
from gridflow.session import materialize
from gridflow.sources.sinks import partitioned
from gridflow.sources.tables import Tables


def export_map_layers(spark: SparkSession, tables: str, output: str) -> DataFrame:
    """Write each cell's geometry and monthly level as newline-delimited GeoJSON, partitioned by month."""
    source = Tables(spark, tables)
    features_df = materialize(build_map_features(source.readings, source.grid))
    layers_df = features_df.select("month", geojson_feature().alias("feature")).select(
        "month", "feature.*"
    )
    partitioned(layers_df, "month").json(output, ignoreNullFields=False)
    return features_df
