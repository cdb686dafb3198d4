"""Exact dynamic time warping (DTW) for paths too long to fit in a single row or task.

Each pair's cost matrix is split into tiles, one per combination of trip piece and template piece. A tile depends
only on its two pieces and the edges of the preceding tiles. These edges are propagated in one of two ways:

* Wavefront: each iteration computes one anti-diagonal of tiles and passes its edges to the next. This does no
  redundant work, but the number of iterations is linear in the number of pieces.
* Parallel scan: for a very long trip and a short template, each trip piece independently computes the transition
  costs between all pairs of template positions. Combining these tables pairwise takes O(log n) iterations.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripgrid.functions.measures import floor_div
from tripgrid.functions.warping import (
    entry_edge,
    boundary_edge,
    tile_alignment,
    tile_edges,
    tile_exits,
)
from tripgrid.operators.paths import Paths, axis_column
from tripgrid.operators.spreading import spread, union_all
from tripgrid.settings import RELAY_CHUNKS
from tripgrid.sources.storage import materialize

# Key columns that identify a cost matrix. Both lengths must be positive.
PAIR_KEYS = ["trip_key", "trip_length", "template_key", "template_length", "axis"]
_TILE_KEYS = [*PAIR_KEYS, "trip_piece", "template_piece"]
_EDGE_COLUMNS = ("along_template", "along_trip")

# Maximum template length for the parallel scan, whose transition tables grow quadratically with it.
MAX_CROSSING_CELLS = 512


def compute_prefix_costs(pairs: DataFrame, trips: Paths, templates: Paths) -> DataFrame:
    """Return, per pair, the DTW `cost` of the full trip against each template prefix of length `n_cells`."""
    last_tiles = _compute_input_edges(pairs, trips, templates).where(
        F.col("trip_piece") == _last_piece_index("trip", trips)
    )
    output_edges = tile_edges(
        F.col("trip"), F.col("template"), *map(F.col, _EDGE_COLUMNS)
    )
    costs = _with_tile_cells(last_tiles, trips, templates).select(
        *_TILE_KEYS, F.posexplode(output_edges["along_template"])
    )
    n_cells = F.col("template_piece") * templates.piece_cells + F.col("pos")
    return costs.where(F.col("pos") > 0).select(
        *PAIR_KEYS, n_cells.alias("n_cells"), F.col("col").alias("cost")
    )


def compute_alignments(pairs: DataFrame, trips: Paths, templates: Paths) -> DataFrame:
    """Return one row per match in each pair's minimum-cost alignment."""
    edges = materialize(_compute_input_edges(pairs, trips, templates))
    is_single_piece = _last_piece_index("template", templates) == 0
    tracebacks = [
        _backtrack_by_scan(
            pairs.where(is_single_piece), edges.where(is_single_piece), trips, templates
        )
    ]
    if templates.longest > templates.piece_cells:
        tracebacks += _backtrack_iteratively(
            pairs.where(~is_single_piece), edges, trips, templates
        )
    positions = {
        f"{side}_pos": (
            F.col(f"{side}_piece") * paths.piece_cells + F.col(f"{side}_pos")
        ).cast("int")
        for side, paths in (("trip", trips), ("template", templates))
    }
    matches = union_all(tracebacks).select(*_TILE_KEYS, F.inline("way.matches"))
    return matches.withColumns(positions).drop("trip_piece", "template_piece")


def _backtrack_by_scan(
    pairs: DataFrame, edges: DataFrame, trips: Paths, templates: Paths
) -> DataFrame:
    """Return each tile's traceback (`way`) for single-piece templates, finding start cells by scanning tile exits."""
    tiles = _with_tile_cells(edges, trips, templates)
    trip = F.col("trip")
    template = F.col("template")
    edge = F.col("along_template")
    reverse_step = (_last_piece_index("trip", trips) - F.col("trip_piece")).alias(
        "step"
    )
    backpointers = tiles.select(
        *PAIR_KEYS,
        reverse_step,
        F.posexplode(tile_exits(trip, template, edge)).alias("source", "target"),
    )
    last_cell = pairs.select(
        *PAIR_KEYS, (F.col("template_length") - 1).cast("int").alias("source")
    )
    end_positions = _min_plus_scan(
        materialize(backpointers.withColumn("cost", F.lit(0))), last_cell
    )
    alignment = tile_alignment(
        trip, F.slice(template, 1, F.col("source") + 1), edge, _null_edge()
    ).alias("way")
    return spread(
        tiles.withColumn("step", reverse_step).join(
            end_positions, [*PAIR_KEYS, "step"]
        ),
        *_TILE_KEYS,
    ).select(*_TILE_KEYS, alignment)


def _backtrack_iteratively(
    pairs: DataFrame, edges: DataFrame, trips: Paths, templates: Paths
) -> list[DataFrame]:
    """Return the traceback (`way`) of each tile on an alignment, processing one tile per pair per iteration."""
    piece_sizes = {"trip": trips.piece_cells, "template": templates.piece_cells}
    tracebacks = []
    piece_indices = {
        f"{side}_piece": floor_div(F.col(f"{side}_end"), size)
        for side, size in piece_sizes.items()
    }
    prefix_lengths = {
        side: (F.col(f"{side}_end") % size + 1).cast("int")
        for side, size in piece_sizes.items()
    }
    cells = (F.slice(side, 1, prefix_lengths[side]) for side in piece_sizes)
    alignment = tile_alignment(
        *cells,
        F.col("along_template"),
        F.slice("along_trip", 1, prefix_lengths["trip"] + 1),
    ).alias("way")
    next_end_exprs = [
        f"{side}_piece * {size} + way.{side}_exit AS {side}_end"
        for side, size in piece_sizes.items()
    ]
    end_positions = pairs.selectExpr(
        *PAIR_KEYS, *(f"{side}_length - 1 AS {side}_end" for side in piece_sizes)
    )
    while not end_positions.isEmpty():
        tiles = _with_tile_cells(
            end_positions.withColumns(piece_indices).join(edges, _TILE_KEYS),
            trips,
            templates,
        )
        tracebacks.append(materialize(tiles.select(*_TILE_KEYS, alignment)))
        end_positions = (
            tracebacks[-1]
            .selectExpr(*PAIR_KEYS, *next_end_exprs)
            .where("trip_end >= 0")
        )
    return tracebacks


def _last_piece_index(side: str, paths: Paths) -> Column:
    return floor_div(F.col(f"{side}_length") - 1, paths.piece_cells)


def _null_edge() -> Column:
    return F.lit(None).cast("array<bigint>")


def _with_tile_cells(tiles: DataFrame, trips: Paths, templates: Paths) -> DataFrame:
    """Join each tile to its `trip` and `template` cell arrays."""
    for side, paths in (("template", templates), ("trip", trips)):
        join_keys = [f"{side}_key", f"{side}_piece"]
        pieces = paths.pieces.select(paths.key, "piece", "lat", "lon").toDF(
            *join_keys, "lat", "lon"
        )
        tiles = (
            tiles.join(pieces, join_keys)
            .withColumn(side, axis_column("{}"))
            .drop("lat", "lon")
        )
    return spread(tiles, *_TILE_KEYS)


def _compute_input_edges(pairs: DataFrame, trips: Paths, templates: Paths) -> DataFrame:
    """Return every tile with its input edges, choosing wavefront or scan propagation for each pair."""
    is_short_template = F.col("template_length") <= min(
        MAX_CROSSING_CELLS, templates.piece_cells
    )
    use_scan = is_short_template & (
        _last_piece_index("trip", trips) >= RELAY_CHUNKS.get(pairs.sparkSession)
    )
    n_iterations = F.when(
        ~use_scan,
        _last_piece_index("trip", trips) + _last_piece_index("template", templates),
    )
    max_iterations, has_scan_pairs = pairs.agg(
        F.max(n_iterations), F.bool_or(use_scan)
    ).first()
    wavefront_edges = _propagate_edges_by_wavefront(
        pairs.where(~use_scan), trips, templates, max_iterations or 0
    )
    return (
        wavefront_edges.unionByName(
            _propagate_edges_by_scan(pairs.where(use_scan), trips, templates)
        )
        if has_scan_pairs
        else wavefront_edges
    )


def _propagate_edges_by_wavefront(
    pairs: DataFrame, trips: Paths, templates: Paths, n_iterations: int
) -> DataFrame:
    def build_tile(
        trip_piece: Column, template_piece: Column, *known_edges: str
    ) -> Column:
        edges = [
            (F.col("far")[name] if name in known_edges else _null_edge()).alias(name)
            for name in _EDGE_COLUMNS
        ]
        return F.struct(
            trip_piece.alias("trip_piece"),
            template_piece.alias("template_piece"),
            *edges,
        )

    first_piece = F.lit(0).cast("bigint")
    trip_piece = F.col("trip_piece")
    template_piece = F.col("template_piece")
    next_tiles = F.array(
        build_tile(trip_piece + 1, template_piece, "along_template"),
        build_tile(trip_piece, template_piece + 1, "along_trip"),
    )
    in_bounds = (trip_piece <= _last_piece_index("trip", trips)) & (
        template_piece <= _last_piece_index("template", templates)
    )
    diagonals = [
        pairs.select(
            *PAIR_KEYS, F.inline(F.array(build_tile(first_piece, first_piece)))
        )
    ]
    for _ in range(n_iterations):
        propagated = (
            _with_tile_cells(diagonals[-1], trips, templates)
            .withColumn(
                "far",
                tile_edges(
                    F.col("trip"), F.col("template"), *map(F.col, _EDGE_COLUMNS)
                ),
            )
            .select(*PAIR_KEYS, F.inline(next_tiles))
            .where(in_bounds)
        )
        edges = [F.any_value(name, True).alias(name) for name in _EDGE_COLUMNS]
        diagonals.append(materialize(propagated.groupBy(*_TILE_KEYS).agg(*edges)))
    return union_all(diagonals)


def _propagate_edges_by_scan(
    pairs: DataFrame, trips: Paths, templates: Paths
) -> DataFrame:
    """Compute input edges from transition tables, where `source` and `target` count the template cells consumed."""
    is_first_piece = F.col("trip_piece") == 0
    sources = F.when(is_first_piece, F.array(F.lit(0))).otherwise(
        F.sequence(F.lit(1), F.col("template_length").cast("int"))
    )
    non_final_pieces = F.explode(
        F.sequence(F.lit(0), _last_piece_index("trip", trips) - 1)
    ).alias("trip_piece")
    tiles = pairs.select(
        *PAIR_KEYS,
        non_final_pieces,
        _last_piece_index("template", templates).alias("template_piece"),
    )
    offset = F.greatest(F.col("source") - 1, F.lit(0))
    template_suffix = F.slice("template", offset + 1, F.size("template"))
    output_edges = tile_edges(
        F.col("trip"),
        template_suffix,
        F.when(~is_first_piece, entry_edge(F.size(template_suffix))),
        _null_edge(),
    )
    transitions = (
        _with_tile_cells(tiles, trips, templates)
        .withColumn("source", F.explode(sources))
        .select(
            *PAIR_KEYS,
            F.col("trip_piece").alias("step"),
            "source",
            F.posexplode(output_edges["along_template"]),
        )
        .where(F.col("pos") > 0)
        .select(
            *PAIR_KEYS,
            "step",
            "source",
            (offset + F.col("pos")).alias("target"),
            F.col("col").alias("cost"),
        )
    )
    cumulative_costs = _min_plus_scan(
        materialize(transitions), pairs.select(*PAIR_KEYS, F.lit(0).alias("source"))
    )
    costs = F.sort_array(F.collect_list(F.struct("source", "cost")))["cost"]
    return (
        cumulative_costs.withColumnRenamed("step", "trip_piece")
        .groupBy(
            *PAIR_KEYS,
            "trip_piece",
            _last_piece_index("template", templates).alias("template_piece"),
        )
        .agg(
            F.when(~is_first_piece, boundary_edge(costs)).alias("along_template"),
            _null_edge().alias("along_trip"),
        )
    )


def _min_plus_scan(transitions: DataFrame, initial_state: DataFrame) -> DataFrame:
    """Return, per pair, the minimum `cost` of reaching each `source` before every `step` and after the last one.

    `transitions` holds the cost from `source` to `target` at each zero-based step. `initial_state` holds the
    starting `source`.
    """

    def aggregate_min_cost(paths: DataFrame, *keys: Column | str) -> DataFrame:
        return paths.groupBy(*PAIR_KEYS, *keys).agg(
            F.min(F.col("so_far") + F.col("cost")).alias("cost")
        )

    def scan(transitions: DataFrame, n_steps: int) -> DataFrame:
        if not n_steps:
            return initial_state.withColumns({"step": F.lit(0), "cost": F.lit(0)})
        halved = transitions.withColumns(
            {"is_odd": F.col("step") % 2 == 1, "step": floor_div(F.col("step"), 2)}
        )
        even = halved.where(~F.col("is_odd")).drop("is_odd")
        odd = halved.where("is_odd").drop("is_odd")
        join_keys = [*PAIR_KEYS, "step", "source"]
        first_hops = even.withColumnsRenamed(
            {"source": "origin", "target": "source", "cost": "so_far"}
        )
        composed = aggregate_min_cost(
            first_hops.join(odd, join_keys),
            "step",
            F.col("origin").alias("source"),
            "target",
        )
        even_costs = scan(
            materialize(composed) if n_steps > 1 else composed, n_steps // 2
        )
        candidates = even_costs.withColumnRenamed("cost", "so_far").join(
            even, join_keys
        )
        odd_costs = aggregate_min_cost(
            candidates,
            (2 * F.col("step") + 1).alias("step"),
            F.col("target").alias("source"),
        )
        return materialize(
            even_costs.withColumn("step", 2 * F.col("step")).unionByName(odd_costs)
        )

    return scan(transitions, transitions.agg(F.max("step") + 1).first()[0] or 0)
