"""Traffic aggregations: origin-destination flows, heat maps and frequent subroutes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripgrid.functions.grid import (
    packed_cell_from_coords,
    cell_text,
    has_cell_changed,
    unpack_cell,
    zone_columns,
)
from tripgrid.operators.trips import trip_endpoints, with_previous_fix

MAP_LEVELS = (10, 100, 1000)


def origin_destination_flows(trips: DataFrame) -> DataFrame:
    """Aggregate `summarize_trips` output into trip count, origin share and median path length per zone pair."""
    origin = zone_columns("first_", "from_")
    destination = zone_columns("last_", "to_")
    pair_keys = [*origin, *destination]
    # Compute the median from a histogram of lengths, which stays small regardless of a pair's trip count.
    length_counts = (
        trips.withColumns({**origin, **destination})
        .groupBy(*pair_keys, "path_length")
        .count()
        .repartition(*origin)
    )
    windows = {
        "rank": Window.partitionBy(*pair_keys).orderBy("path_length"),
        "n_trips": Window.partitionBy(*pair_keys),
        "n_from_origin": Window.partitionBy(*origin),
    }
    return (
        length_counts.withColumns(
            {name: F.sum("count").over(window) for name, window in windows.items()}
        )
        .where(2 * F.col("rank") >= F.col("n_trips"))
        .groupBy(
            *pair_keys,
            "n_trips",
            (F.col("n_trips") / F.col("n_from_origin")).alias("origin_share"),
        )
        .agg(F.min("path_length").alias("median_length"))
    )


def traffic_map(fixes: DataFrame, resolutions: Sequence[int] = MAP_LEVELS) -> DataFrame:
    """Count fixes, distinct trips, trip starts and trip ends per cell at each resolution (cells per degree)."""
    endpoint_events = F.stack(
        F.lit(2),
        F.lit("start"),
        "first_lat",
        "first_lon",
        F.lit("end"),
        "last_lat",
        "last_lon",
    )
    events = fixes.select("order_id", F.lit("fix").alias("kind"), "lat", "lon").union(
        trip_endpoints(fixes).select("order_id", endpoint_events)
    )
    cell_structs = [
        F.struct(
            F.lit(n).alias("cells_per_degree"),
            packed_cell_from_coords("", n).alias("cell"),
        )
        for n in resolutions
    ]
    counts = {
        "n_fixes": F.count_if(F.col("kind") == "fix"),
        "n_trips": F.count_distinct("order_id"),
        "n_starts": F.count_if(F.col("kind") == "start"),
        "n_ends": F.count_if(F.col("kind") == "end"),
    }
    return (
        events.select("order_id", "kind", F.inline(F.array(*cell_structs)))
        .groupBy("cells_per_degree", "cell")
        .agg(*(count.alias(name) for name, count in counts.items()))
        .select("cells_per_degree", *unpack_cell(F.col("cell")), *counts)
    )


def path_ngrams(fixes: DataFrame, n_cells: int) -> DataFrame:
    """Return each packed path cell as `back_0` and its lags as `back_1` onward, null before the start of the path."""
    entries = (
        with_previous_fix(fixes)
        .where(has_cell_changed())
        .with_columns({"back_0": packed_cell_from_coords()})
    )
    lag_specs = {f"back_{offset}": ("back_0", -offset) for offset in range(1, n_cells)}
    if lag_specs:
        entries = entries.with_neighbours(lag_specs)
    return entries.rows.select("order_id", "back_0", *lag_specs)


def find_frequent_subroutes(
    fixes: DataFrame, n_cells: int = 5, k: int = 100
) -> DataFrame:
    """Return the top `k` subroutes of `n_cells` consecutive path cells by trip count, with their rank as `place`."""
    cells = [F.col(f"back_{offset}") for offset in reversed(range(n_cells))]
    subroutes = (
        path_ngrams(fixes, n_cells)
        .where(cells[0].isNotNull())
        .groupBy(*cells)
        .agg(
            F.count_distinct("order_id").alias("n_trips"),
            F.count("*").alias("n_passes"),
        )
        .select(
            F.concat_ws(",", *map(cell_text, cells)).alias("route_text"),
            "n_trips",
            "n_passes",
        )
    )
    sort_keys = [-F.col("n_trips"), -F.col("n_passes"), F.col("route_text")]
    sorted_rows = F.sort_array(
        F.collect_list(F.struct(*sort_keys, F.struct(*subroutes.columns).alias("row")))
    )
    return (
        subroutes.orderBy(*sort_keys)
        .limit(k)
        .select(F.posexplode(sorted_rows).alias("pos", "ranked"))
        .select((F.col("pos") + 1).alias("place"), "ranked.row.*")
    )
