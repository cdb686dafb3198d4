"""Exact nearest-neighbour search over short paths, without an all-pairs comparison.

1. Paths are bucketed by their summary (`outline`) at several resolutions. Each query is compared with a few members
   of its own buckets, which gives an upper bound on the distance to its k-th neighbour.
2. Every alignment matches the two first cells and the two last cells, so a neighbour must start and end within that
   bound. Items are grouped by their endpoints, and a grid index on the first cell finds the groups within range.
3. Candidates whose lower bound exceeds the upper bound are pruned, and exact distances are computed for the rest.

The candidate set is never truncated, so a loose bound affects only run time.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripgrid.functions.bounds import (
    ENDPOINT_FIELDS,
    NO_BOUND,
    PATH_SUMMARY_FIELDS,
    endpoint_costs,
    interior_lower_bound,
)
from tripgrid.functions.grid import AXES
from tripgrid.operators.ranks import top_k_per_group
from tripgrid.operators.spreading import skew_join, shard_large_groups, spread
from tripgrid.sources.storage import materialize

DistanceFunction = Callable[[DataFrame], DataFrame]

# Side lengths of the buckets and grid squares, as base-2 exponents. The last level of each covers the globe.
_GLOBAL_LEVEL = 21
_BUCKET_LEVELS = (0, 1, 2, 4, 6, _GLOBAL_LEVEL)
_GRID_LEVELS = (0, 1, 2, 3, 4, 6, 9, _GLOBAL_LEVEL)
_MAX_RADIUS_CELLS = 2**19


def find_nearest_paths(
    queries: DataFrame,
    items: DataFrame,
    distance_fn: DistanceFunction,
    k: int = 1,
    max_start_gap: int = _MAX_RADIUS_CELLS,
) -> DataFrame:
    """Return the `k` nearest items per query as `query_id`, `item_id`, `distance` and `place`; ties go to the lowest ID.

    Both inputs are read several times and must contain the structs `path` and `outline`. An item is eligible if it
    starts at most `max_start_gap` cells from the query on each axis. `distance_fn` adds the `distance` between the
    structs `path` and `other`, which must be at least their summed DTW cost.
    """
    queries = queries.select("path", "outline")
    endpoints = F.struct(*(f"outline.{name}" for name in ENDPOINT_FIELDS))
    items = items.select("path", "outline", endpoints).toDF(
        "other", "other_outline", "other_ends"
    )
    start_gaps = (
        F.abs(F.col(f"outline.first_{axis}") - F.col(f"other_ends.first_{axis}"))
        for axis in AXES
    )
    within_start_gap = F.greatest(*start_gaps) <= max_start_gap

    def select_k_nearest(pairs: DataFrame) -> DataFrame:
        distances = (
            distance_fn(pairs)
            .select("path.id", "other.id", "distance")
            .toDF("query_id", "item_id", "distance")
        )
        return top_k_per_group(distances, ["query_id"], ["distance", "item_id"], k)

    kth_candidates = select_k_nearest(
        _get_bucket_candidates(queries, items, k, within_start_gap)
    ).where(F.col("place") == k)
    upper_bounds = kth_candidates.select(
        "query_id", F.col("distance").alias("bound"), F.col("item_id").alias("bound_id")
    )
    bounded_queries = queries.join(
        upper_bounds, F.col("path.id") == F.col("query_id"), "left"
    ).drop("query_id")
    bounded_queries = materialize(
        bounded_queries.withColumn("bound", F.coalesce("bound", F.lit(NO_BOUND)))
    )

    sharded_items, endpoint_shards = shard_large_groups(
        items, ["other_ends"], F.col("other.id")
    )
    slack = F.col("bound") - endpoint_costs("outline", "other_ends", "path.length")
    grid_matches = _probe_grid(
        bounded_queries, endpoint_shards, max_start_gap
    ).withColumn("slack", slack)
    pairs_in_range = skew_join(
        grid_matches.where(within_start_gap & (F.col("slack") >= 0)),
        sharded_items,
        ["other_ends", "shard"],
    )
    wins_tie = F.coalesce(F.col("other.id") <= F.col("bound_id"), F.lit(True))
    lower_bound = interior_lower_bound("outline", "other_outline")
    candidates = pairs_in_range.where(
        lower_bound < F.col("slack") + wins_tie.cast("int")
    )
    return select_k_nearest(
        spread(candidates.select("path", "other"), "path.id", "other.id")
    )


def _square_index(cell_expr: str) -> Column:
    """Return the index of a cell's square of side 2^`level`. The offset keeps the globe in one top-level square."""
    return F.expr(f"shiftright({cell_expr} + {2 ** (_GLOBAL_LEVEL - 1)}, level)")


def _get_bucket_candidates(
    queries: DataFrame, items: DataFrame, k: int, is_eligible: Column
) -> DataFrame:
    """Pair each query with the `k` lowest-ID items in each of its buckets, keeping distinct, eligible pairs."""

    def assign_buckets(df: DataFrame, outline_col: str) -> DataFrame:
        by_level = df.withColumn("level", F.explode(F.lit(list(_BUCKET_LEVELS))))
        square_indices = (
            _square_index(f"{outline_col}.{name}") for name in PATH_SUMMARY_FIELDS
        )
        return by_level.withColumn("bucket", F.xxhash64("level", *square_indices)).drop(
            "level"
        )

    members = top_k_per_group(
        assign_buckets(items, "other_outline"), ["bucket"], ["other.id"], k
    )
    pairs = skew_join(assign_buckets(queries, "outline"), members, "bucket").where(
        is_eligible
    )
    keyed_pairs = pairs.select(
        "path",
        "other",
        F.col("path.id").alias("query_id"),
        F.col("other.id").alias("item_id"),
    )
    return (
        spread(keyed_pairs, "query_id")
        .dropDuplicates(["query_id", "item_id"])
        .select("path", "other")
    )


def _probe_grid(
    queries: DataFrame, endpoint_shards: DataFrame, max_start_gap: int
) -> DataFrame:
    """Join each query to the endpoint shards that start in the grid squares (at most four) covering its search radius."""
    radius = F.least(F.floor(F.sqrt("bound")), F.lit(max_start_gap)).cast("int")
    level = F.coalesce(
        *(
            F.expr(f"if(2 * radius <= {2**level}, {level}, NULL)")
            for level in _GRID_LEVELS
        )
    )
    probes = queries.withColumn("radius", radius).withColumn("level", level)
    grid_index = endpoint_shards.withColumn(
        "level", F.explode(F.lit(list(_GRID_LEVELS)))
    )
    for axis in AXES:
        low, high = (
            _square_index(f"outline.first_{axis} {sign} radius") for sign in "-+"
        )
        probes = probes.withColumn(f"{axis}_square", F.explode(F.sequence(low, high)))
        grid_index = grid_index.withColumn(
            f"{axis}_square", _square_index(f"other_ends.first_{axis}")
        )
    return skew_join(probes, grid_index, ["level", "lat_square", "lon_square"])
