"""Find cells with similar distributions of visitor countries, regardless of location."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridflow.operators.filters import compute_once
from gridflow.operators.nearest import nearest_by_cosine
from gridflow.plans.countries.presence import cell_country_vectors


def similar_cells(readings: DataFrame, top_k: int = 3) -> DataFrame:
    """For each cell with country data, return the `top_k` nearest cells by cosine similarity of country vectors."""
    l2_norm = F.sqrt(
        F.aggregate("weights", F.lit(0.0), lambda acc, weight: acc + weight * weight)
    )
    unit_vectors = (
        cell_country_vectors(readings)
        .withColumn("length", l2_norm)
        .transform(compute_once, "length")
        .select(
            "id",
            "terms",
            F.transform("weights", lambda weight: weight / F.col("length")).alias(
                "weights"
            ),
        )
    )
    return nearest_by_cosine(unit_vectors, top_k).toDF(
        "grid_id", "rank", "similar_id", "similarity"
    )
