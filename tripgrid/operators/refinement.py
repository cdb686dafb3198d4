"""Refine template routes by averaging the trips assigned to them.

This is DTW barycentre averaging (Petitjean, Ketterlin and Gancarski, 2011), rounded to whole cells so that the
result is also a valid template.
"""

from dataclasses import replace
from math import inf

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripgrid.functions.grid import AXES, cell_to_degrees
from tripgrid.operators.paths import Paths
from tripgrid.operators.templates import (
    align_to_templates,
    with_pair_paths,
    with_nearest_route,
)
from tripgrid.operators.warping import with_dtw_distances
from tripgrid.sources.storage import materialize


def refine_templates(
    trips: Paths,
    templates: Paths,
    max_offset_cells: float = inf,
    tolerance: float = 0.01,
    max_iterations: int = 20,
) -> DataFrame:
    """Move each template cell to the mean of the trip cells aligned to it, iterating until convergence.

    Each moving trip is assigned to its nearest template. Trips whose RMS offset per trip cell exceeds
    `max_offset_cells` are excluded as outliers, so that they cannot pull a route off its roads. The routes have
    converged when an iteration reduces the total loss by at most `tolerance` times the inlier loss.

    Returns one row per template and `template_pos` with the refined and original cells in degrees, the number of
    inlier trips for the refined route, their mean distance to the original and refined routes, the number of
    `iterations`, and whether the routes converged (`settled`).
    """
    routes = templates
    assignments = _assign_to_templates(trips, templates, max_offset_cells)
    loss, _ = _compute_losses(assignments)
    iterations, converged = 0, False
    while not converged and iterations < max_iterations:
        routes = _update_templates(assignments.where("follows"), trips, routes)
        assignments = _assign_to_templates(trips, routes, max_offset_cells)
        prev_loss, (loss, inlier_loss) = loss, _compute_losses(assignments)
        iterations = iterations + 1
        converged = prev_loss - loss <= tolerance * inlier_loss
    return (
        _template_cells_in_degrees(routes, "refined")
        .join(
            _template_cells_in_degrees(templates, "original"),
            ["template_id", "template_pos"],
        )
        .join(
            _summarize_improvement(assignments.where("follows"), trips, templates),
            "template_id",
            "left",
        )
        .fillna(0, ["n_trips"])
        .withColumns({"iterations": F.lit(iterations), "settled": F.lit(converged)})
    )


def _assign_to_templates(
    trips: Paths, routes: Paths, max_offset_cells: float
) -> DataFrame:
    candidates = routes.moving_trips.select(F.col("path").alias("other"))
    nearest = with_nearest_route(
        trips.moving_trips, candidates, routes.n_paths, trips, routes
    )
    nearest = nearest.withColumns(
        {"order_id": F.col("path.id"), "template_id": F.col("route_id")}
    )
    max_distance = F.col("path.length") * max_offset_cells**2
    is_inlier = (F.col("distance") <= max_distance).alias("follows")
    return materialize(
        nearest.select(
            "order_id",
            "template_id",
            "distance",
            max_distance.alias("limit"),
            is_inlier,
        )
    )


def _compute_losses(assignments: DataFrame) -> tuple[float, float]:
    """Return the total and inlier losses. Distances are capped at `limit` so no iteration can increase the total."""
    sums = assignments.agg(
        F.sum(F.least("distance", "limit")),
        F.sum(F.when(F.col("follows"), F.col("distance"))),
    ).first()
    return sums[0] or 0.0, sums[1] or 0.0


def _explode_positions(routes: Paths) -> DataFrame:
    cells = routes.pieces.select(
        "template_id",
        "piece",
        F.posexplode(F.arrays_zip(*AXES)).alias("offset", "cell"),
    )
    position = (
        (F.col("piece") * routes.piece_cells + F.col("offset"))
        .cast("int")
        .alias("template_pos")
    )
    return cells.select("template_id", "piece", position, "cell.*")


def _update_templates(inliers: DataFrame, trips: Paths, routes: Paths) -> Paths:
    assignments = inliers.select(
        "order_id", "template_id", F.explode(F.lit(list(AXES))).alias("axis")
    )
    means = (
        align_to_templates(assignments, trips, routes)
        .groupBy("template_id", "template_pos")
        .agg(
            *(
                F.avg(F.when(F.col("axis") == axis, F.col("trip_cell"))).alias(
                    f"mean_{axis}"
                )
                for axis in AXES
            )
        )
    )
    updated_coords = [
        F.coalesce(F.round(f"mean_{axis}").cast("int"), axis).alias(axis)
        for axis in AXES
    ]
    paths = (
        _explode_positions(routes)
        .join(means, ["template_id", "template_pos"], "left")
        .groupBy("template_id", "piece")
        .agg(
            F.sort_array(
                F.collect_list(F.struct("template_pos", *updated_coords))
            ).alias("cells")
        )
        .select("template_id", "piece", "cells.lat", "cells.lon")
    )
    return replace(
        routes,
        pieces=materialize(
            routes.pieces.drop(*AXES).join(paths, ["template_id", "piece"])
        ),
    )


def _template_cells_in_degrees(routes: Paths, name: str) -> DataFrame:
    degrees = [cell_to_degrees(F.col(axis)).alias(f"{name}_{axis}") for axis in AXES]
    return _explode_positions(routes).select("template_id", "template_pos", *degrees)


def _summarize_improvement(
    inliers: DataFrame, trips: Paths, original_templates: Paths
) -> DataFrame:
    pairs = with_pair_paths(
        inliers.withColumnRenamed("distance", "refined_distance"),
        trips,
        original_templates,
    )
    return (
        with_dtw_distances(pairs, trips, original_templates)
        .groupBy("template_id")
        .agg(
            F.count("*").alias("n_trips"),
            F.avg("distance").alias("mean_distance_before"),
            F.avg("refined_distance").alias("mean_distance_after"),
        )
    )
