"""Validate raw readings and split them into a typed table and a quarantine table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridflow.functions.values import is_malformed
from gridflow.operators.filters import compute_once
from gridflow.operators.levels import reading_month
from gridflow.sources.sinks import write_table
from gridflow.sources.tables import COUNT_COLUMNS, parse_raw_readings


def validate_readings(raw: DataFrame) -> DataFrame:
    """Return typed readings with the original text in `raw`, the validity flag `sound` and any rejection `reasons`.

    Missing counts, zeros and duplicates are not validation errors.
    """
    typed = parse_raw_readings(raw.withColumn("raw", F.struct(*raw.columns)))
    error_conditions = {
        "no_cell": F.col("grid_id").isNull(),
        "no_time": F.col("clock_time").isNull(),
        "bad_number": F.greatest(
            *(is_malformed(F.col(f"raw.{name}"), F.col(name)) for name in COUNT_COLUMNS)
        ),
        "negative_count": F.least(*COUNT_COLUMNS) < 0,
        "inconsistent_counts": (F.col("c4") > F.col("c2"))
        | (F.col("c2") > F.col("c1")),
    }
    reasons = F.array_compact(
        F.array(
            *(
                F.when(condition, reason)
                for reason, condition in error_conditions.items()
            )
        )
    )
    is_valid = ~F.greatest(*error_conditions.values())
    return compute_once(typed, "clock_time", *COUNT_COLUMNS).withColumns(
        {"sound": is_valid, "reasons": reasons}
    )


def load_validated(raw: DataFrame, folder: str) -> DataFrame:
    """Write valid, typed readings to `<folder>/accepted`, partitioned by month, and the rest to `<folder>/quarantine`.

    Both outputs are overwritten. Returns the quarantined records with their raw text and rejection reasons, after
    verifying that the combined row count of the two tables matches `raw`.
    """
    validated = validate_readings(raw)
    is_valid = F.col("sound")
    typed_columns = [
        "record_id",
        "source_file",
        "grid_id",
        "clock_time",
        *COUNT_COLUMNS,
        "d1",
        reading_month(),
    ]
    accepted = write_table(
        validated.filter(is_valid).select(*typed_columns), f"{folder}/accepted", "month"
    )
    quarantine = write_table(
        validated.filter(~is_valid).select("raw.*", "reasons"), f"{folder}/quarantine"
    )
    output_count = accepted.count() + quarantine.count()
    input_count = raw.count()
    if output_count != input_count:
        raise RuntimeError(
            f"{input_count} records were read but {output_count} are stored in {folder}"
        )
    return quarantine
