"""Verify that no cluster member is a significantly better medoid, or find one that is.

Each cell of one path that lies outside the range of another costs at least its squared distance from that range
(Yi, Jagadish and Faloutsos, 1998). Summed over a cluster, this lower bound needs only histograms of the members' cells
and extrema, so it can be computed for all candidates in linear time. Candidates that survive pruning are evaluated
exactly against successive batches of members, farthest from the medoid first, with the bound covering the rest.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripgrid.functions.grid import AXES
from tripgrid.operators.paths import Paths, axis_column
from tripgrid.operators.spreading import (
    skew_join,
    materialize_lookup_table,
    shard_large_groups,
    spread,
)
from tripgrid.operators.warping import with_dtw_distances
from tripgrid.sources.storage import materialize

_CLUSTER_KEY = "medoid_order_id"

# Each round evaluates the members whose distance to their medoid is at least this multiple of the cluster mean.
_EVALUATION_THRESHOLDS = (8, 2, 0.5, 0.125, 0)


def find_better_medoids(
    members: DataFrame, factor: float, paths: Paths
) -> dict[str, str]:
    """Map each medoid whose total distance exceeds `factor` times its cluster's minimum to the best member.

    `members` contains each trip's `path`, its `medoid_order_id` and the `distance` between them.
    """
    cluster_stats = members.groupBy(_CLUSTER_KEY).agg(
        F.sum("distance").alias("to_beat"), F.avg("distance").alias("mean")
    )
    long_path_id = F.when(F.col("path.lat").isNull(), F.col("path.id"))
    by_cells = members.groupBy(
        _CLUSTER_KEY, "distance", "path.lat", "path.lon", long_path_id
    )
    deduplicated = by_cells.agg(
        F.min("path").alias("path"), F.count("*").alias("copies")
    )
    deduplicated = skew_join(
        deduplicated.select(_CLUSTER_KEY, "distance", "path", "copies"),
        materialize_lookup_table(cluster_stats),
        _CLUSTER_KEY,
    )
    remaining = deduplicated = materialize(deduplicated)
    candidates = deduplicated.select(
        _CLUSTER_KEY, "path", "to_beat", F.lit(0).cast("bigint").alias("total")
    )
    for threshold in _EVALUATION_THRESHOLDS:
        with_histograms = skew_join(
            spread(candidates, "path.id"),
            materialize_lookup_table(_build_cluster_histograms(remaining)),
            _CLUSTER_KEY,
            "left",
        )
        may_improve = factor * (F.col("total") + _total_distance_lower_bound()) < F.col(
            "to_beat"
        )
        candidates = materialize(
            with_histograms.where(may_improve).select(candidates.columns)
        )
        if candidates.isEmpty():
            return {}
        in_batch = F.col("distance") >= threshold * F.col("mean")
        candidates = _accumulate_distances(candidates, remaining.where(in_batch), paths)
        remaining = remaining.where(~in_batch)
    better_candidates = candidates.where(factor * F.col("total") < F.col("to_beat"))
    return dict(
        better_candidates.groupBy(_CLUSTER_KEY)
        .agg(F.min(F.struct("total", "path.id"))["id"])
        .collect()
    )


def _build_cluster_histograms(members: DataFrame) -> DataFrame:
    """Build `counts` per cluster: how often each axis value occurs overall and as a path's minimum or maximum."""
    cells = axis_column("path.{}")
    by_axis = members.withColumn("axis", F.explode(F.lit(list(AXES))))
    extrema = {"low": F.array_min(cells), "high": F.array_max(cells)}
    positions = {
        name: F.array_position(cells, extremum) - 1
        for name, extremum in extrema.items()
    }
    exploded = by_axis.withColumns(positions).select(
        "*", F.posexplode(cells).alias("place", "value")
    )
    extrema_counts = [
        F.sum(F.col("copies") * (F.col("place") == F.col(name)).cast("int")).alias(
            f"n_{name}"
        )
        for name in extrema
    ]
    histogram = exploded.groupBy(_CLUSTER_KEY, "axis", "value").agg(
        F.sum("copies").alias("n_cells"), *extrema_counts
    )
    return histogram.groupBy(_CLUSTER_KEY).agg(
        F.collect_list(F.struct(*histogram.columns[1:])).alias("counts")
    )


def _total_distance_lower_bound() -> Column:
    """Return a lower bound on the total distance from `path` to the paths in `counts`, or 0 if either is missing.

    The path's own cells contribute only against ranges that overlap its own, to avoid counting a match twice.
    """

    def axis_lower_bound(axis: str) -> Column:
        cells = f"path.{axis}"
        low = "span.low"
        high = "span.high"
        own_cells_cost = f"aggregate({cells}, 0D, (sum, x) -> sum + if(x > c.value, c.n_high, c.n_low) * pow(x - c.value, 2))"
        out_of_range_cost = (
            f"c.n_cells * pow(greatest({low} - c.value, c.value - {high}), 2)"
        )
        cost = f"if(c.value >= {low} AND c.value <= {high}, if(c.n_low + c.n_high > 0, {own_cells_cost}, 0D), {out_of_range_cost})"
        total = f"aggregate(filter(counts, c -> c.axis = '{axis}'), 0D, (s, c) -> s + {cost})"
        # Bind the path's range to a lambda argument so it is evaluated once rather than per histogram entry.
        span = f"array(struct(array_min({cells}) AS low, array_max({cells}) AS high))"
        return F.expr(f"coalesce(transform({span}, span -> {total})[0], 0)")

    return sum(map(axis_lower_bound, AXES))


def _accumulate_distances(
    candidates: DataFrame, members: DataFrame, paths: Paths
) -> DataFrame:
    others = members.select(_CLUSTER_KEY, F.col("path").alias("other"), "copies")
    others, shards = shard_large_groups(others, [_CLUSTER_KEY], F.col("other.id"))
    pairs = skew_join(
        skew_join(candidates, shards, _CLUSTER_KEY), others, [_CLUSTER_KEY, "shard"]
    )
    pairs = spread(pairs.select("path", "other", "copies"), "path.id", "other.id")
    by_candidate = with_dtw_distances(pairs, paths, paths).groupBy("path.id")
    increments = by_candidate.agg(
        F.sum(F.col("distance") * F.col("copies")).alias("added")
    )
    joined = candidates.join(increments, F.col("path.id") == F.col("id"), "left")
    return joined.withColumn(
        "total", F.col("total") + F.coalesce("added", F.lit(0))
    ).select(candidates.columns)
