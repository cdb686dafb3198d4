"""Tests that compare graph queries with pure-Python reference results."""

from collections import Counter
from itertools import pairwise
from math import inf

from tests import naive
from tests.support import assert_rows_equal, create_valid_fixes_df
from tests.town import interpolate_cells, make_fix
from tripgrid.operators import graphs, network
from tripgrid.operators.trips import trip_endpoints
from tripgrid.settings import BROADCAST_BYTES, TILE_CELLS
from tripgrid.sources.storage import materialize
from tripgrid.sources.tables import read_fixes


def expected_ranks(trips, n_iterations):
    edges = [
        (a, b)
        for trip in trips
        for a, b in pairwise(map(naive.cell, trip.fixes))
        if a != b
    ]
    out_degree, in_degree = (Counter(endpoints) for endpoints in zip(*edges))
    nodes = {*out_degree, *in_degree}
    rank = dict.fromkeys(nodes, 1 / len(nodes))
    assert len(out_degree) < len(nodes)
    for _ in range(n_iterations):
        inflow = dict.fromkeys(
            nodes,
            sum(rank[node] for node in nodes if not out_degree[node]) / len(nodes),
        )
        for source, target in edges:
            inflow[target] += rank[source] / out_degree[source]
        rank = {node: 0.15 / len(nodes) + 0.85 * inflow[node] for node in nodes}
    return [(*node, in_degree[node], out_degree[node], rank[node]) for node in nodes]


def test_pagerank_on_graph_too_large_to_broadcast(spark, town, town_trips, configure):
    configure({BROADCAST_BYTES: 1})
    assert_rows_equal(
        network.compute_cell_pagerank(read_fixes(spark, town), n_iterations=3),
        expected_ranks(town_trips, 3),
    )


def test_pagerank_survives_loss_of_shuffle_output_and_cached_blocks(
    spark, town, town_trips, cut_small, monkeypatch
):
    java_context = spark.sparkContext._jsc
    materialized_dfs = []

    def materialize_and_simulate_executor_loss(df):
        materialized_df = materialize(df)
        spark_env = java_context.sc().env()
        spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
        for rdd_id in java_context.getPersistentRDDs():
            spark_env.blockManager().master().removeRdd(rdd_id, True)
        materialized_dfs.append(materialized_df)
        return materialized_df

    for module in (graphs, network):
        monkeypatch.setattr(
            module, "materialize", materialize_and_simulate_executor_loss
        )
    assert_rows_equal(
        network.compute_cell_pagerank(read_fixes(spark, town), n_iterations=9),
        expected_ranks(town_trips, 9),
    )
    assert len(materialized_dfs) > 3


def test_winding_hotspot_is_merged_across_tiles(spark, configure):
    configure({TILE_CELLS: 8})
    hotspot_cells = interpolate_cells([(0, 0), (12, 12), (12, 18), (1, 18)])
    destination_cells = hotspot_cells * 2 + [(0, 9)] * 2 + [(0, 8)]
    trips_df = trip_endpoints(
        create_valid_fixes_df(
            spark,
            [
                make_fix(f"trip-{n}", 0, *cell)
                for n, cell in enumerate(destination_cells)
            ],
        )
    )
    expected = [
        (
            34200 + north,
            108910 + east,
            2,
            34200,
            108910,
            len(hotspot_cells),
            2 * len(hotspot_cells),
        )
        for north, east in hotspot_cells
    ]
    assert_rows_equal(
        network.find_destination_hotspots(trips_df),
        [*expected, (34200, 108919, 2, 34200, 108919, 1, 2)],
    )
