"""Iterative algorithms on directed graphs stored as edge lists with `source` and `target` columns."""

import heapq
from collections import defaultdict
from collections.abc import Sequence
from math import inf

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripgrid.functions.grid import pack_cell, unpack_cell
from tripgrid.functions.measures import floor_div
from tripgrid.operators.spreading import (
    broadcast_if_small,
    is_broadcastable,
    measure_bytes,
    spread,
)
from tripgrid.settings import TILE_CELLS
from tripgrid.sources.storage import materialize

# Number of propagation steps planned as a single job when the graph is broadcast.
STEPS_PER_JOB = 8


def propagate_mass(
    mass: DataFrame, edges: DataFrame, n_steps: int, per: Sequence[str] = ()
) -> DataFrame:
    """Propagate each `node`'s `mass` along its outgoing `edges`, weighted by `share`, for `n_steps` steps.

    Groups defined by the `per` columns propagate independently. If the graph is small enough to broadcast, each group
    stays in its partition and runs several steps without a shuffle. For larger graphs, every step is materialized,
    which lets Spark split the skewed partitions caused by high-degree nodes.
    """
    edges = materialize(edges.select(F.col("source").alias("node"), "target", "share"))
    n_bytes = measure_bytes(edges)
    steps_per_job = (
        STEPS_PER_JOB if is_broadcastable(edges.sparkSession, n_bytes) else 1
    )
    edges = broadcast_if_small(edges, n_bytes)
    target = F.col("target").alias("node")
    inflow = F.sum(F.col("mass") * F.col("share")).alias("mass")
    for completed_steps in range(0, n_steps, steps_per_job):
        if per:
            mass = spread(mass, *per)
        for _ in range(min(steps_per_job, n_steps - completed_steps)):
            mass = mass.join(edges, "node").groupBy(*per, target).agg(inflow)
        mass = materialize(mass)
    return mass


def shortest_path_costs(edges: DataFrame, starts: DataFrame) -> DataFrame:
    """Compute the minimum `cost` of reaching each `cell` over `edges`, given source cells and costs in `starts`.

    Nodes are packed cells and edge costs are non-negative integers. The map is partitioned into slightly overlapping
    tiles, and each iteration runs Dijkstra's algorithm within every tile that has frontier cells. The number of
    iterations therefore scales with the tiles a path crosses rather than its edges, and a task holds at most one
    tile's edges in memory.
    """
    tile_size = TILE_CELLS.get(edges.sparkSession)

    def tile_id(cell_col: str, lat_offset: int = 0, lon_offset: int = 0) -> Column:
        lat, lon = unpack_cell(F.col(cell_col))
        return pack_cell(
            floor_div(lat + lat_offset, tile_size),
            floor_div(lon + lon_offset, tile_size),
        )

    def covering_tiles(cell_col: str) -> Column:
        margins = (-(tile_size // 4), tile_size // 4)
        return F.array_distinct(
            F.array(
                *(
                    tile_id(cell_col, lat_offset, lon_offset)
                    for lat_offset in margins
                    for lon_offset in margins
                )
            )
        )

    def run_dijkstra(
        key: tuple[pa.Scalar, ...], frontier: pa.Table, tile_edges: pa.Table
    ) -> pa.Table:
        adjacency = defaultdict(list)
        for source, target, cost in zip(
            *(tile_edges[name].to_pylist() for name in ("source", "target", "cost"))
        ):
            adjacency[source].append((target, cost))
        min_costs = dict(
            zip(frontier["cell"].to_pylist(), frontier["cost"].to_pylist())
        )
        queue = sorted((cost, cell) for cell, cost in min_costs.items())
        while queue:
            path_cost, cell = heapq.heappop(queue)
            for target, cost in adjacency.pop(cell, ()):
                if path_cost + cost < min_costs.get(target, inf):
                    min_costs[target] = path_cost + cost
                    heapq.heappush(queue, (path_cost + cost, target))
        columns = {
            "square": [key[0].as_py()] * len(min_costs),
            "cell": list(min_costs),
            "cost": list(min_costs.values()),
        }
        return pa.table(
            {name: pa.array(values, pa.int64()) for name, values in columns.items()}
        )

    edges_by_tile = materialize(
        edges.select(
            F.explode(covering_tiles("source")).alias("square"),
            "source",
            "target",
            "cost",
        )
    )
    costs = materialize(
        starts.select(
            "cell", F.col("cost").cast("bigint"), F.lit(True).alias("is_news")
        )
    )
    while not costs.where("is_news").isEmpty():
        frontier = costs.where("is_news").select(
            tile_id("cell").alias("square"), "cell", "cost"
        )
        active_edges = edges_by_tile.join(frontier, "square", "left_semi").groupBy(
            "square"
        )
        reached = (
            frontier.groupBy("square")
            .cogroup(active_edges)
            .applyInArrow(run_dijkstra, "square bigint, cell bigint, cost bigint")
        )
        # A cell joins the frontier (`is_news`) if its cost was lowered by a tile that lacks its outgoing edges.
        candidates = reached.select(
            "cell",
            "cost",
            (~F.array_contains(covering_tiles("cell"), F.col("square"))).alias(
                "is_news"
            ),
        )
        costs_by_cell = (
            costs.withColumn("is_news", F.lit(False))
            .unionByName(candidates)
            .groupBy("cell")
        )
        costs = materialize(
            costs_by_cell.agg(F.min(F.struct("cost", "is_news")).alias("best")).select(
                "cell", "best.*"
            )
        )
    return costs.drop("is_news")
