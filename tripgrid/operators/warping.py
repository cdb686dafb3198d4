"""Dynamic time warping (DTW) over DataFrames of path pairs.

A pair is a row with two non-empty path structs from `Paths.trips`: `path`, from `trips`, and `other`, from
`templates`. Most pairs are computed inline, within their row; pairs with a very long path use `tiled_warping`.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripgrid.functions.grid import AXES
from tripgrid.functions.warping import (
    MATCH_FIELDS,
    open_ended_costs,
    warping_costs,
    warping_matches,
)
from tripgrid.operators import tiled_warping
from tripgrid.operators.paths import Paths, axis_column
from tripgrid.sources.storage import materialize

_PAIR_KEY_COLUMNS = ["trip_key", "trip_length", "template_key", "template_length"]


def with_dtw_distances(pairs: DataFrame, trips: Paths, templates: Paths) -> DataFrame:
    """Add the independent per-axis DTW distances `lat_distance` and `lon_distance`, and their sum `distance`."""

    def compute_tiled(rows: DataFrame) -> DataFrame:
        is_self_pair = F.lit(False)
        if trips is templates:
            # DTW cost is symmetric, and the tiled algorithm is fastest with the longer path on the trip side.
            is_self_pair = F.col("trip_key") == F.col("template_key")
            keep_order = F.col("trip_length") >= F.col("template_length")
            swaps = zip(
                _PAIR_KEY_COLUMNS, _PAIR_KEY_COLUMNS[2:] + _PAIR_KEY_COLUMNS[:2]
            )
            rows = rows.withColumns(
                {
                    name: F.when(keep_order, F.col(name)).otherwise(F.col(other))
                    for name, other in swaps
                }
            )
        costs = _compute_tiled_axis_costs(
            rows.where(~is_self_pair), trips, templates
        ).where(F.col("n_cells") == F.col("template_length"))
        return (
            rows.join(costs, _PAIR_KEY_COLUMNS, "left")
            .drop("n_cells")
            .fillna(0, ["lat_distance", "lon_distance"])
        )

    axis_distances = _dispatch_by_path_length(
        pairs, trips, templates, _compute_inline_distances, compute_tiled
    )
    return axis_distances.withColumn("distance", _total_distance())


def with_inline_distances(pairs: DataFrame) -> DataFrame:
    """Add the `with_dtw_distances` columns to pairs known to store their cells inline, such as prefixes."""
    return _compute_inline_distances(pairs).withColumn("distance", _total_distance())


def with_best_prefix_match(
    pairs: DataFrame, trips: Paths, templates: Paths
) -> DataFrame:
    """Add the `distance` and length `n_cells` of the prefix of `other` closest to `path`; shortest on ties."""

    def compute_inline(rows: DataFrame) -> DataFrame:
        lat_costs, lon_costs = (
            open_ended_costs(F.col("path")[axis], F.col("other")[axis]) for axis in AXES
        )
        best_match_cols = {
            "distance": F.array_min("_costs"),
            "n_cells": F.array_position("_costs", F.array_min("_costs")),
        }
        return (
            rows.withColumn(
                "_costs", F.zip_with(lat_costs, lon_costs, lambda a, b: a + b)
            )
            .withColumns(best_match_cols)
            .drop("_costs")
        )

    def compute_tiled(rows: DataFrame) -> DataFrame:
        best_match_agg = F.min(F.struct(_total_distance().alias("distance"), "n_cells"))
        best_matches = (
            _compute_tiled_axis_costs(rows, trips, templates)
            .groupBy(*_PAIR_KEY_COLUMNS)
            .agg(best_match_agg.alias("best"))
        )
        return rows.join(
            best_matches.select(*_PAIR_KEY_COLUMNS, "best.*"), _PAIR_KEY_COLUMNS
        )

    return _dispatch_by_path_length(
        pairs, trips, templates, compute_inline, compute_tiled
    )


def compute_dtw_alignments(
    pairs: DataFrame, trips: Paths, templates: Paths
) -> DataFrame:
    """Explode each pair into the matches (`MATCH_FIELDS`) of its minimum-cost alignment along its `axis`."""

    def compute_inline(rows: DataFrame) -> DataFrame:
        return rows.select(
            "*",
            F.inline(warping_matches(axis_column("path.{}"), axis_column("other.{}"))),
        )

    def compute_tiled(rows: DataFrame) -> DataFrame:
        matches = tiled_warping.compute_alignments(
            rows.select(tiled_warping.PAIR_KEYS).distinct(), trips, templates
        )
        return rows.join(matches, tiled_warping.PAIR_KEYS)

    passthrough_cols = pairs.drop("path", "other").columns
    return _dispatch_by_path_length(
        pairs, trips, templates, compute_inline, compute_tiled
    ).select(*passthrough_cols, *MATCH_FIELDS)


def _total_distance() -> Column:
    return F.col("lat_distance") + F.col("lon_distance")


def _compute_inline_distances(rows: DataFrame) -> DataFrame:
    return rows.withColumn(
        "_costs", warping_costs(F.col("path"), F.col("other"))
    ).select(*rows.columns, "_costs.*")


def _compute_tiled_axis_costs(
    rows: DataFrame, trips: Paths, templates: Paths
) -> DataFrame:
    matrix_keys = (
        rows.select(*_PAIR_KEY_COLUMNS)
        .distinct()
        .withColumn("axis", F.explode(F.lit(list(AXES))))
    )
    axis_aggs = [
        F.max(F.when(F.col("axis") == axis, F.col("cost"))).alias(f"{axis}_distance")
        for axis in AXES
    ]
    return (
        tiled_warping.compute_prefix_costs(matrix_keys, trips, templates)
        .groupBy(*_PAIR_KEY_COLUMNS, "n_cells")
        .agg(*axis_aggs)
    )


def _is_inline(side: str, paths: Paths) -> Column:
    return F.lit(paths.all_inline) | (F.col(f"{side}.length") <= paths.inline_cells)


def _dispatch_by_path_length(
    pairs: DataFrame,
    trips: Paths,
    templates: Paths,
    compute_inline: Callable[[DataFrame], DataFrame],
    compute_tiled: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    if trips.all_inline and templates.all_inline:
        return compute_inline(pairs)
    is_inline = _is_inline("path", trips) & _is_inline("other", templates)
    key_cols = dict(
        zip(
            _PAIR_KEY_COLUMNS,
            map(F.col, ["path.id", "path.length", "other.id", "other.length"]),
        )
    )
    long_pairs = materialize(pairs.where(~is_inline).withColumns(key_cols))
    inline_results = compute_inline(pairs.where(is_inline))
    return (
        inline_results
        if long_pairs.isEmpty()
        else inline_results.unionByName(
            compute_tiled(long_pairs).drop(*_PAIR_KEY_COLUMNS)
        )
    )
