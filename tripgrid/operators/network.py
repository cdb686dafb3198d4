"""Road network analysis from trip data: cell centrality, destination probabilities, travel times and hotspots."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripgrid.functions.grid import (
    ZONES_PER_DEGREE,
    packed_cell_from_coords,
    chebyshev_distance,
    has_cell_changed,
    pack_cell,
    unpack_cell,
)
from tripgrid.functions.measures import micros_between
from tripgrid.operators.graphs import shortest_path_costs, propagate_mass
from tripgrid.operators.ranks import MEDIAN, exact_quantiles
from tripgrid.operators.spreading import skew_join
from tripgrid.operators.trips import with_previous_fix
from tripgrid.sources.storage import materialize

# Node IDs outside the packed cell range: the PageRank teleport node, and the offset for absorbing (trip end) states.
_POOL = 2**62
_ENDED = 2**61


def compute_cell_pagerank(
    fixes: DataFrame, n_iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute each cell's PageRank, weighting edges by the number of moves between their cells."""
    moves = with_previous_fix(fixes).rows.where(has_cell_changed())
    edges = materialize(
        moves.groupBy(
            packed_cell_from_coords("prev_").alias("source"),
            packed_cell_from_coords().alias("target"),
        ).count()
    )
    zero = F.lit(0).cast("bigint")
    endpoint_counts = F.stack(
        F.lit(2), "target", "count", zero, "source", zero, "count"
    ).alias("node", "moves_in", "moves_out")
    weighted_degrees = [F.sum(name).alias(name) for name in ("moves_in", "moves_out")]
    nodes = materialize(
        edges.select(endpoint_counts).groupBy("node").agg(*weighted_degrees)
    )
    uniform_share = F.lit(1 / max(nodes.count(), 1))

    # Rank not propagated along edges is redistributed uniformly. A teleport node collects that share as rank enters
    # each node and redistributes it one step later, so an iteration is a single join with no global aggregation.
    teleport_share = F.when(F.col("moves_out") == 0, 1.0).otherwise(1 - damping)
    edge_transitions = skew_join(
        edges, nodes.withColumnRenamed("node", "source"), "source"
    ).select(
        "source",
        "target",
        (damping * F.col("count") / F.col("moves_out")).alias("share"),
    )
    transitions_to_nodes = edge_transitions.union(
        nodes.select(F.lit(_POOL), "node", uniform_share)
    )
    transitions_to_teleport = (
        skew_join(
            transitions_to_nodes, nodes.withColumnRenamed("node", "target"), "target"
        )
        .groupBy("source")
        .agg(F.lit(_POOL), F.sum(F.col("share") * teleport_share))
    )
    initial_ranks = nodes.select("node", uniform_share.alias("mass")).union(
        nodes.agg(F.lit(_POOL), F.sum(uniform_share * teleport_share))
    )
    ranks = propagate_mass(
        initial_ranks, transitions_to_nodes.union(transitions_to_teleport), n_iterations
    )
    return nodes.join(ranks, "node").select(
        *unpack_cell(F.col("node")),
        "moves_in",
        "moves_out",
        F.col("mass").alias("flow_rank"),
    )


def compute_destination_probabilities(
    fixes: DataFrame, max_moves: int = 30
) -> DataFrame:
    """Compute, per zone pair, the probability that a random walk from one ends in the other within `max_moves`.

    Transition and termination probabilities are the observed frequencies over the trips' zone visits.
    """
    zone = packed_cell_from_coords("", ZONES_PER_DEGREE)
    prev_zone = packed_cell_from_coords("prev_", ZONES_PER_DEGREE)
    outcomes = F.stack(
        F.lit(2),
        has_cell_changed(ZONES_PER_DEGREE),
        prev_zone,
        zone,
        "is_last",
        zone,
        zone + _ENDED,
    )
    transitions = materialize(
        with_previous_fix(fixes)
        .rows.select(outcomes.alias("happened", "source", "target"))
        .where("happened")
        .groupBy("source", "target")
        .count()
        .select(
            "source",
            "target",
            (F.col("count") / F.sum("count").over(Window.partitionBy("source"))).alias(
                "share"
            ),
        )
    )
    zones = transitions.select(F.col("source").alias("start")).distinct()
    absorbing_loops = zones.select(
        F.col("start") + _ENDED, F.col("start") + _ENDED, F.lit(1.0)
    )
    initial_mass = zones.withColumns({"node": F.col("start"), "mass": F.lit(1.0)})
    final_mass = propagate_mass(
        initial_mass, transitions.union(absorbing_loops), max_moves + 1, per=["start"]
    )
    return final_mass.where((F.col("node") > _ENDED // 2) & (F.col("mass") > 0)).select(
        *unpack_cell(F.col("start"), "from_{}_zone"),
        *unpack_cell(F.col("node") - _ENDED, "to_{}_zone"),
        F.col("mass").alias("probability"),
    )


def travel_times_from_hub(fixes: DataFrame, max_hop_cells: int = 2) -> DataFrame:
    """Compute the shortest travel time in microseconds from the most visited cell to every reachable cell.

    A hop joins consecutive path cells at most `max_hop_cells` apart. An edge's cost is the median time of its hops.
    """
    entries = (
        with_previous_fix(fixes)
        .where(has_cell_changed())
        .with_columns({"target": packed_cell_from_coords()})
    )
    entries = entries.with_neighbours(
        {"source": ("target", -1), "left_at": ("ts", -1)}
    ).rows
    hops = materialize(
        entries.select(
            "source",
            "target",
            micros_between(F.col("left_at"), F.col("ts")).alias("us"),
        )
    )
    short_hops = hops.where(
        chebyshev_distance(F.col("source"), F.col("target")) <= max_hop_cells
    )
    edges = exact_quantiles(short_hops, ["source", "target"], "us", {"cost": MEDIAN})
    hub = (
        hops.groupBy(F.col("target").alias("cell"))
        .count()
        .orderBy(F.desc("count"), "cell")
        .limit(1)
    )
    travel_times = shortest_path_costs(edges, hub.withColumn("cost", F.lit(0)))
    return travel_times.select(
        *unpack_cell(F.col("cell")), F.col("cost").alias("travel_us")
    )


def find_destination_hotspots(
    trips: DataFrame, min_ends: int = 2, share_denominator: int = 2000
) -> DataFrame:
    """Group frequent destination cells into hotspots, the connected components of adjacent cells.

    A cell qualifies if at least `min_ends` trips and at least 1 / `share_denominator` of all trips end in it.
    Each hotspot is identified by its minimum cell.
    """
    destination_counts = materialize(
        trips.groupBy(packed_cell_from_coords("last_").alias("cell")).agg(
            F.count("*").alias("n_ends")
        )
    )
    n_trips = destination_counts.agg(F.sum("n_ends")).first()[0] or 0
    frequent_cells = destination_counts.where(
        (F.col("n_ends") >= min_ends) & (F.col("n_ends") * share_denominator >= n_trips)
    )
    lat, lon = unpack_cell(F.col("cell"))
    adjacent_cells = [
        pack_cell(lat + lat_offset, lon + lon_offset)
        for lat_offset in (-1, 0, 1)
        for lon_offset in (-1, 0, 1)
        if lat_offset or lon_offset
    ]
    candidate_edges = frequent_cells.select(
        F.col("cell").alias("source"),
        F.explode(F.array(*adjacent_cells)).alias("target"),
    )
    edges = candidate_edges.join(
        frequent_cells.select(F.col("cell").alias("target")), "target", "left_semi"
    )
    # With zero-cost edges and each cell's ID as its initial cost, every cell gets the minimum ID in its component.
    component_labels = shortest_path_costs(
        edges.withColumn("cost", F.lit(0)),
        frequent_cells.withColumn("cost", F.col("cell")),
    )
    hotspot_window = Window.partitionBy("cost")
    return frequent_cells.join(component_labels, "cell").select(
        *unpack_cell(F.col("cell")),
        "n_ends",
        *unpack_cell(F.col("cost"), "hotspot_{}_cell"),
        F.count("*").over(hotspot_window).alias("hotspot_cells"),
        F.sum("n_ends").over(hotspot_window).alias("hotspot_ends"),
    )
