"""Estimate visitor movements between cells and distinct visitors per attraction from aggregate counts.

Readings do not track individual terminals across cells or hours, so all results are estimates. A reading's remaining
and entering terminal counts are assumed to cover the last hour, which makes the estimates independent of a cell's
reporting frequency. Departures cannot be derived after a reporting gap and are imputed; each report shows how much of
its result depends on imputed values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridflow.functions.times import date_of, hour_number, month_of, start_of_hour
from gridflow.operators.dimensions import cell_directory, cell_outlines
from gridflow.operators.filters import filter_active, compute_once, filter_allow_list
from gridflow.plans.spatial.shapes import find_neighbour_pairs
from gridflow.session import materialize, materialize_as_table


def hourly_balance(readings: DataFrame) -> DataFrame:
    """Return `grid_id, hour, present, arrivals, departures` and `follows`, which is true if the prior hour has data.

    Arrivals are based on the share of terminals that entered, falling back to the share that did not remain, or zero
    if both counts are missing. Departures are the previous hour's occupancy minus the remaining terminals. After a
    reporting gap, occupancy is assumed constant, so departures equal arrivals.
    """
    c2, c4, c7 = F.col("c2"), F.col("c4"), F.col("c7")
    entered = F.when(c7 >= 0, F.least(c7, c2)).when(c4.between(0, c2), c2 - c4)
    arrival_share = F.zeroifnull(
        F.sum(entered) / F.sum(F.when(entered.isNotNull(), c2))
    )
    cell_window = Window.partitionBy("grid_id").orderBy("hour")
    prev_present = F.when(
        F.lag("hour").over(cell_window) == F.col("hour") - 1,
        F.lag("present").over(cell_window),
    )
    remaining = F.col("present") - F.col("arrivals")
    return (
        compute_once(filter_active(readings), "c4", "c7")
        .groupBy("grid_id", hour_number(F.col("clock_time")).alias("hour"))
        .agg(F.avg(c2).alias("present"), (F.avg(c2) * arrival_share).alias("arrivals"))
        .withColumn("before", prev_present)
        .select(
            "grid_id",
            "hour",
            "present",
            "arrivals",
            F.greatest(F.coalesce("before", "present") - remaining, F.lit(0.0)).alias(
                "departures"
            ),
            F.col("before").isNotNull().alias("follows"),
        )
    )


def _estimate_movements(balance: DataFrame, neighbours: DataFrame) -> DataFrame:
    """Match each cell's departures to its neighbours' arrivals in the same hour.

    Departures are allocated to neighbours in proportion to their arrivals, and arrivals are attributed to neighbours
    in proportion to their departures. The flow is the smaller of the two, so no cell's outflow or inflow exceeds its
    own counts. The unmatched remainder is attributed to locations that did not report.
    """
    epsilon = 1e-6
    is_imputed = (~F.col("follows")).alias("departures_assumed")
    outflow = balance.filter(F.col("departures") > epsilon).select(
        "grid_id", "hour", "departures", is_imputed
    )
    inflow = balance.filter(F.col("arrivals") > epsilon).select(
        F.col("grid_id").alias("neighbour_id"), "hour", "arrivals"
    )
    total_departures = F.sum("departures").over(
        Window.partitionBy("neighbour_id", "hour")
    )
    total_arrivals = F.sum("arrivals").over(Window.partitionBy("grid_id", "hour"))
    flow = F.col("departures") * (
        F.col("arrivals") / F.greatest(total_departures, total_arrivals)
    )
    return (
        outflow.join(neighbours, "grid_id")
        .join(inflow, ["neighbour_id", "hour"])
        .withColumn("visitors", flow)
        .withColumn(
            "assumed_visitors",
            F.when(F.col("departures_assumed"), F.col("visitors")).otherwise(0.0),
        )
    )


def visitor_movements(readings: DataFrame, grid: DataFrame) -> DataFrame:
    """Estimate hourly visitor flow per directed neighbour pair, with its share of departures and of arrivals.

    `departures_assumed` flags flows whose origin cell has no data for the previous hour.
    """
    return _estimate_movements(
        materialize(hourly_balance(readings)), find_neighbour_pairs(cell_outlines(grid))
    ).select(
        start_of_hour(F.col("hour")).alias("hour_start"),
        F.col("grid_id").alias("from_id"),
        F.col("neighbour_id").alias("to_id"),
        "visitors",
        (F.col("visitors") / F.col("departures")).alias("share_of_departures"),
        (F.col("visitors") / F.col("arrivals")).alias("share_of_arrivals"),
        "departures_assumed",
    )


def town_movements(readings: DataFrame, grid: DataFrame) -> DataFrame:
    """Estimate monthly visitor flow per directed pair of distinct towns, with the busiest border crossing.

    `assumed_visitors` is the portion derived from imputed departures.
    """
    pairs = find_neighbour_pairs(cell_outlines(grid), "town")
    main_crossing = F.max(F.struct("visitors", "grid_id", "neighbour_id"))
    return (
        _estimate_movements(materialize(hourly_balance(readings)), pairs)
        .filter(F.col("town") != F.col("neighbour_town"))
        .withColumn("month", month_of(start_of_hour(F.col("hour"))))
        .groupBy("month", "town", "neighbour_town", "grid_id", "neighbour_id")
        .agg(
            F.sum("visitors").alias("visitors"),
            F.sum("assumed_visitors").alias("assumed_visitors"),
        )
        .groupBy(
            "month",
            F.col("town").alias("from_town"),
            F.col("neighbour_town").alias("to_town"),
        )
        .agg(
            F.sum("visitors").alias("visitors"),
            F.count("*").alias("crossings"),
            main_crossing.grid_id.alias("main_from_id"),
            main_crossing.neighbour_id.alias("main_to_id"),
            F.sum("assumed_visitors").alias("assumed_visitors"),
        )
    )


def distinct_visitor_estimate(
    readings: DataFrame, grid: DataFrame, study_cells: DataFrame
) -> DataFrame:
    """Estimate daily distinct visitors and mean dwell time per attraction (a named place in the study area).

    Visitors are counted on arrival, or if present in the first hour of a date or after a reporting gap. Moves between
    cells of the same attraction are subtracted, with peak hourly occupancy as a lower bound on the result. Mean dwell
    time is visitor-hours per visitor, by Little's law. All metrics cover only `hours_observed`; missing hours are not
    extrapolated. `assumed_moves` is the portion of the subtracted moves derived from imputed departures.
    """
    attraction_keys = ["town", "place"]
    members = (
        cell_directory(grid)
        .join(study_cells, "grid_id", "left_semi")
        .filter(F.col("place").isNotNull())
    )
    members = materialize(members.withColumn("attraction", F.struct(*attraction_keys)))
    # Flows between two member cells depend only on those cells and their direct neighbours.
    pairs = find_neighbour_pairs(cell_outlines(grid)).select("grid_id", "neighbour_id")
    out_edges = materialize(pairs.join(members, "grid_id", "left_semi"))
    neighbours = out_edges.union(out_edges.select("neighbour_id", "grid_id")).distinct()
    required_cells = materialize_as_table(
        members.select("grid_id").union(out_edges.select("neighbour_id")).distinct()
    )
    balance = materialize(
        hourly_balance(filter_allow_list(readings, "grid_id", required_cells))
    )

    internal_moves = (
        _estimate_movements(balance, neighbours)
        .join(members.select("grid_id", "attraction"), "grid_id")
        .groupBy(F.col("neighbour_id").alias("grid_id"), "hour", "attraction")
        .agg(
            F.sum("visitors").alias("moved_inside"),
            F.sum("assumed_visitors").alias("assumed"),
        )
    )
    same_date = F.pmod("hour", F.lit(24)) > 0
    gross_arrivals = F.when(F.col("follows") & same_date, F.col("arrivals")).otherwise(
        F.col("present")
    )
    new_visitors = gross_arrivals - F.zeroifnull(
        F.when(same_date, F.col("moved_inside"))
    )
    imputed = F.zeroifnull(F.when(same_date, F.col("assumed")))
    visitors = F.greatest(F.sum("newcomers"), F.max("present"))
    return (
        balance.join(members, "grid_id")
        .join(internal_moves, ["grid_id", "hour", "attraction"], "left")
        .groupBy(*attraction_keys, "hour")
        .agg(
            F.sum("present").alias("present"),
            F.sum(new_visitors).alias("newcomers"),
            F.sum(imputed).alias("assumed"),
        )
        .groupBy(
            *attraction_keys,
            date_of(start_of_hour(F.col("hour"))).alias("reading_date"),
        )
        .agg(
            F.count("*").alias("hours_observed"),
            F.max("present").alias("peak_present"),
            F.sum("present").alias("visitor_hours"),
            visitors.alias("visitors"),
            (F.sum("present") / visitors).alias("mean_stay_hours"),
            F.sum("assumed").alias("assumed_moves"),
        )
    )
