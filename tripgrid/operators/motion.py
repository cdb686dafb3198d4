"""Motion metrics that path compression loses or distorts: distance, speed, stops and GPS noise."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripgrid.functions.grid import (
    packed_cell_from_coords,
    chebyshev_distance,
    has_cell_changed,
    unpack_cell,
    zone_columns,
)
from tripgrid.functions.literals import alias_columns
from tripgrid.functions.measures import (
    haversine_distance,
    interval_seconds,
    seconds_between,
)
from tripgrid.operators.trips import (
    Fixes,
    endpoint_aggregates,
    is_duplicate_fix,
    with_previous_fix,
)
from tripgrid.sources.storage import materialize


def motion_summary(fixes: Fixes) -> DataFrame:
    """Compute each trip's duration, direct and driven distance, longest signal gap and detour ratio (driven / direct)."""
    trips = (
        with_previous_fix(fixes)
        .rows.groupBy("order_id")
        .agg(
            F.sum("copies").alias("n_fixes"),
            F.coalesce(F.sum(haversine_distance("prev_", "")), F.lit(0.0)).alias(
                "driven_m"
            ),
            F.coalesce(
                F.max(seconds_between(F.col("prev_ts"), F.col("ts"))), F.lit(0.0)
            ).alias("max_gap_s"),
            *endpoint_aggregates(),
        )
        .withColumn("direct_m", haversine_distance("first_", "last_"))
    )
    duration = seconds_between(F.col("first_ts"), F.col("last_ts")).alias("duration_s")
    detour_ratio = F.try_divide("driven_m", "direct_m").alias("detour_ratio")
    return trips.select(
        "order_id",
        "n_fixes",
        duration,
        "direct_m",
        "driven_m",
        "max_gap_s",
        detour_ratio,
    )


def stops(fixes: Fixes, min_seconds: int = 120) -> DataFrame:
    """Find runs of consecutive fixes in one cell that last at least `min_seconds`, numbered in order within each trip."""
    steps = with_previous_fix(fixes).with_running_total("stay", has_cell_changed())
    meets_min_duration = F.col("end_ts") - F.col("start_ts") >= interval_seconds(
        min_seconds
    )
    stays = steps.rows.groupBy(
        *steps.part, "stay", packed_cell_from_coords().alias("cell")
    ).agg(
        F.min("ts").alias("start_ts"),
        F.max("ts").alias("end_ts"),
        F.sum("copies").alias("n_fixes"),
    )
    if steps.is_sliced:
        # A stay can span slice boundaries, so merge its partial aggregates and assign it to its first slice.
        stays = materialize(
            stays.where(meets_min_duration | F.col("slice").isNotNull())
            .groupBy("order_id", "stay", "cell")
            .agg(
                F.min("slice").alias("slice"),
                F.min("start_ts").alias("start_ts"),
                F.max("end_ts").alias("end_ts"),
                F.sum("n_fixes").alias("n_fixes"),
            )
            .where(meets_min_duration)
        )
    numbered_stops = (
        replace(steps, rows=stays, order=("stay",))
        .where(meets_min_duration)
        .with_position("stop_no")
        .rows
    )
    return numbered_stops.select(
        "order_id",
        "stop_no",
        *unpack_cell(F.col("cell")),
        "start_ts",
        "end_ts",
        "n_fixes",
    )


def noise_audit(fixes: Fixes, max_jump_cells: int = 5) -> DataFrame:
    """Measure how much GPS spikes and jitter add to each trip's path. Duplicate fixes count once.

    A spike is a fix more than `max_jump_cells` from both its neighbours while those are within that distance of each
    other. `clean_length` is the path length after removing all spikes in a single pass. `n_returns` counts the path
    cells that equal the cell two positions earlier.
    """

    def exceeds_max_jump(left_col: str, right_col: str) -> Column:
        return chebyshev_distance(F.col(left_col), F.col(right_col)) > max_jump_cells

    steps = (
        with_previous_fix(fixes)
        .where(~is_duplicate_fix())
        .with_columns(
            {
                "cell": packed_cell_from_coords(),
                "before": packed_cell_from_coords("prev_"),
            }
        )
    )
    is_spike = F.coalesce(
        exceeds_max_jump("cell", "before")
        & exceeds_max_jump("cell", "after")
        & ~exceeds_max_jump("before", "after"),
        F.lit(False),
    )
    flagged = (
        steps.with_neighbours({"after": ("cell", 1)})
        .with_columns(
            {"is_spike": is_spike, "entered": F.when(has_cell_changed(), F.col("cell"))}
        )
        .with_columns({"clean": F.when(~F.col("is_spike"), F.col("cell"))})
        .with_neighbours(
            {"clean_before": ("clean", -1), "entered_twice_before": ("entered", -2)}
        )
    )
    return flagged.rows.groupBy("order_id").agg(
        F.count("entered").alias("path_length"),
        F.count_if("is_spike").alias("n_spikes"),
        F.count_if(F.col("clean") != F.col("clean_before")).alias("clean_length"),
        F.count_if(F.col("entered") == F.col("entered_twice_before")).alias(
            "n_returns"
        ),
    )


def zone_speeds(
    fixes: Fixes, min_seconds: int = 1, max_seconds: int = 60, max_mps: float = 50.0
) -> DataFrame:
    """Compute mean speed per zone and hour of day from steps with a plausible duration and speed.

    A step joins two consecutive fixes and takes the zone and hour of the earlier one. Stationary steps are included.
    """
    step_metrics = {
        "seconds": seconds_between(F.col("prev_ts"), F.col("ts")),
        "metres": haversine_distance("prev_", ""),
    }
    return (
        with_previous_fix(fixes)
        .rows.withColumns(step_metrics)
        .where(
            F.col("seconds").between(min_seconds, max_seconds)
            & (F.col("metres") <= max_mps * F.col("seconds"))
        )
        .groupBy(
            *alias_columns(zone_columns("prev_")),
            F.hour("prev_ts").alias("hour_of_day"),
        )
        .agg(
            F.count("*").alias("n_steps"),
            F.count_distinct("order_id").alias("n_trips"),
            F.try_divide(F.sum("metres"), F.sum("seconds")).alias("speed_mps"),
        )
    )
