"""Build a stratified sample that covers every cell and month and is small enough to explore on one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridflow.operators.dedupe import top_per_group
from gridflow.operators.filters import filter_active
from gridflow.operators.levels import reading_month


def sample_readings(
    readings: DataFrame, per_stratum: int = 10, seed: int = 0
) -> DataFrame:
    """Sample up to `per_stratum` active readings per cell and month, each weighted by how many readings it represents.

    Rows are selected by a hash of the record ID, so the sample is deterministic across runs, retries and partitionings.
    """
    stratum_keys = ["grid_id", "month"]
    population = filter_active(readings).select(
        "record_id", "grid_id", reading_month(), "clock_time", "c2"
    )
    sample = top_per_group(
        population,
        stratum_keys,
        [F.xxhash64("record_id", F.lit(seed)), "record_id"],
        per_stratum,
    )
    weight = F.col("count") / F.least("count", F.lit(per_stratum))
    return sample.join(population.groupBy(*stratum_keys).count(), stratum_keys).select(
        *population.columns, weight.alias("weight")
    )
