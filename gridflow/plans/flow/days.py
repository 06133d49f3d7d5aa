"""Daily flow metrics per cell. Each cell has one row per date, which bounds the input to every window and median."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridflow.functions.aggregates import correlation, has_multiple_values
from gridflow.functions.times import is_weekend
from gridflow.operators.dedupe import first_per_group
from gridflow.operators.dimensions import daily_weather
from gridflow.operators.joins import flag_holidays, lookup
from gridflow.operators.levels import daily_levels
from gridflow.operators.ordered import preceding_rows_window

# The median absolute deviation of a normal distribution, in standard deviations.
NORMAL_MAD = 0.6745


def day_type_uplift(readings: DataFrame, holidays: DataFrame) -> DataFrame:
    """Compute each cell's mean daily level on workdays, weekends and holidays, and its ratio to the workday level."""
    day_type = (
        F.when(F.col("is_public_holiday"), "holiday")
        .when(is_weekend(F.col("reading_date")), "weekend")
        .otherwise("workday")
    )
    workday_level = F.max(
        F.when(F.col("day_type") == "workday", F.col("mean_level"))
    ).over(Window.partitionBy("grid_id"))
    return (
        flag_holidays(daily_levels(readings), holidays)
        .groupBy("grid_id", day_type.alias("day_type"))
        .agg(F.count("*").alias("days"), F.avg("level").alias("mean_level"))
        .withColumn("uplift", F.col("mean_level") / workday_level)
    )


def temperature_sensitivity(
    readings: DataFrame, weather: DataFrame, min_days: int = 10
) -> DataFrame:
    """Fit a least-squares regression of daily level on temperature per cell; null if the temperature is constant."""
    slope = F.when(
        has_multiple_values("temp"),
        F.when(has_multiple_values("level"), F.regr_slope("level", "temp")).otherwise(
            0.0
        ),
    )
    return (
        lookup(
            daily_levels(readings),
            daily_weather(weather).dropna(subset="temp"),
            "reading_date",
            "inner",
        )
        .groupBy("grid_id")
        .agg(
            F.count("*").alias("days"),
            slope.alias("slope"),
            (F.avg("level") - slope * F.avg("temp")).alias("intercept"),
            correlation("level", "temp").alias("correlation"),
        )
        .filter(F.col("days") >= min_days)
    )


def rolling_week_trend(readings: DataFrame) -> DataFrame:
    """Compare each cell's rolling seven-day mean level with the previous seven days, ignoring days without data."""
    cell_window = Window.partitionBy("grid_id").orderBy("day")
    week_window = cell_window.rangeBetween(-6, 0)
    prior_week_window = cell_window.rangeBetween(-13, -7)
    return (
        daily_levels(readings)
        .withColumn("day", F.unix_date("reading_date"))
        .withColumns(
            {
                "week_days": F.count("*").over(week_window),
                "week_level": F.avg("level").over(week_window),
                "prior_level": F.avg("level").over(prior_week_window),
            }
        )
        .withColumn("trend", F.col("week_level") / F.col("prior_level"))
        .drop("day")
    )


def unusual_days(
    readings: DataFrame, min_days: int = 14, z_threshold: float = 3.5
) -> DataFrame:
    """Detect outliers in each cell's daily levels using the modified z-score of Iglewicz and Hoaglin."""
    cell_window = Window.partitionBy("grid_id")
    deviation = F.col("level") - F.col("median_level")
    z_score = F.when(F.col("spread") >= 1e-6, NORMAL_MAD * deviation / F.col("spread"))
    return (
        daily_levels(readings)
        .withColumns(
            {
                "days": F.count("*").over(cell_window),
                "median_level": F.percentile("level", 0.5).over(cell_window),
            }
        )
        .withColumn("spread", F.percentile(F.abs(deviation), 0.5).over(cell_window))
        .withColumn("score", z_score)
        .filter((F.col("days") >= min_days) & (F.abs("score") > z_threshold))
        .drop("days")
    )


def level_shifts(readings: DataFrame, min_days: int = 14) -> DataFrame:
    """Find the change point that best splits each cell's daily levels into two segments of at least `min_days` each.

    Each split's squared error comes from forward and backward running variances, avoiding the catastrophic
    cancellation of sums of squares. Ties within numerical tolerance are broken by the earliest date.
    """
    before_window = preceding_rows_window(["grid_id"], "reading_date")
    after_window = (
        Window.partitionBy("grid_id")
        .orderBy(F.desc("reading_date"))
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    segment_stats = {
        f"{metric}_{segment}": agg_func("level").over(window)
        for segment, window in (("before", before_window), ("after", after_window))
        for metric, agg_func in (
            ("days", F.count),
            ("level", F.avg),
            ("variance", F.var_pop),
        )
    }
    cost = F.col("days_before") * F.col("variance_before") + F.col(
        "days_after"
    ) * F.col("variance_after")
    return (
        daily_levels(readings)
        .withColumns(segment_stats)
        .filter(F.least("days_before", "days_after") >= min_days)
        .withColumns(
            {
                "cost": cost,
                "least_cost": F.min(cost).over(Window.partitionBy("grid_id")),
            }
        )
        .filter(F.col("cost") <= F.col("least_cost") * 1.000000001 + 1e-6)
        .transform(first_per_group, ["grid_id"], "reading_date")
        .select(
            "grid_id",
            (F.col("days_before") + F.col("days_after")).alias("days"),
            F.col("reading_date").alias("shift_date"),
            "level_before",
            "level_after",
        )
    )
