"""Exact nearest-neighbor search within peer groups, without generating a row for every pair of peers.

Trips that differ only by consecutive duplicates on an axis have the same shape and are at distance 0, so a group-by
resolves them. The remaining trips are queried against the distinct paths of their group, which are sorted by their
summary (`outline` and `travel` fields) and split into blocks of bounded size. Each query first searches its own block,
which for most groups is the whole group. The resulting distance is an upper bound that prunes the other blocks and the
comparisons within them. Candidate blocks are found by traversing a tree of bounding envelopes. Full distances are
computed only for paths that the summary cannot rule out.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripgrid.functions.block_search import nearest_in_block
from tripgrid.functions.bounds import (
    NO_BOUND,
    PATH_SUMMARY_FIELDS,
    envelope_lower_bound,
)
from tripgrid.functions.grid import AXES, ZONES_PER_DEGREE, packed_cell_from_coords
from tripgrid.functions.literals import alias_columns
from tripgrid.functions.measures import floor_div
from tripgrid.functions.travel import TRAVEL_FIELDS, compute_travel
from tripgrid.operators.ordering import order_rows
from tripgrid.operators.paths import Paths
from tripgrid.operators.ranks import top_k_per_group
from tripgrid.operators.spreading import (
    skew_join,
    materialize_lookup_table,
    spread,
    union_all,
)
from tripgrid.operators.warping import with_dtw_distances
from tripgrid.settings import SHARD_ROWS
from tripgrid.sources.storage import materialize

_PEER_GROUP_KEYS = ["start_date", "from_zone", "to_zone"]
_BRANCHING_FACTOR = 8
_SUMMARY_FIELDS = [*PATH_SUMMARY_FIELDS, *TRAVEL_FIELDS]


def find_most_similar_peers(paths: Paths) -> DataFrame:
    """Return each moving trip's `n_peers` and its nearest peer by DTW distance, breaking ties by lowest id.

    Peers are the other trips with the same start date, start zone and end zone.
    """
    trips = materialize(_with_path_digests(paths))
    ids_by_shape = top_k_per_group(
        trips.select("shape", "order_id"), ["shape"], ["order_id"], 2
    )
    ids_by_shape = ids_by_shape.groupBy("shape").agg(
        F.sort_array(F.collect_list("order_id")).alias("twins")
    )
    distinct_paths = skew_join(
        top_k_per_group(trips, ["cells"], ["order_id"]), ids_by_shape, "shape"
    )
    distinct_paths = distinct_paths.withColumns(
        {"is_query": F.size("twins") == 1, "travel": compute_travel("path")}
    )
    distinct_paths = materialize(
        distinct_paths.select("*", "travel.*").drop("twins", "shape", "place", "travel")
    )

    matches = _search_blocks(
        distinct_paths.where(F.col("path.length") <= paths.inline_cells)
    )
    if not paths.all_inline:
        matches.append(_compute_long_path_distances(distinct_paths, paths))
    nearest_by_path = (
        top_k_per_group(union_all(matches), ["query_id"], ["distance", "item_id"])
        .join(distinct_paths, F.col("query_id") == F.col("order_id"))
        .select("cells", F.struct("distance", "item_id").alias("searched"))
    )
    same_shape_id = F.get(F.array_remove("twins", F.col("order_id")), 0)
    same_shape_match = F.when(
        same_shape_id.isNotNull(),
        F.struct(
            F.lit(0).cast("bigint").alias("distance"), same_shape_id.alias("item_id")
        ),
    )
    peer_counts = trips.groupBy(*_PEER_GROUP_KEYS).agg(
        (F.count("*") - 1).alias("n_peers")
    )
    return (
        skew_join(
            skew_join(
                skew_join(trips, peer_counts, _PEER_GROUP_KEYS), ids_by_shape, "shape"
            ),
            nearest_by_path,
            "cells",
            "left",
        )
        .withColumn("nearest", F.least(same_shape_match, "searched"))
        .select(
            "order_id",
            "n_peers",
            F.col("nearest.item_id").alias("nearest_order_id"),
            "nearest.distance",
        )
    )


def _with_path_digests(paths: Paths) -> DataFrame:
    """Return moving trips with their peer group, path summary, and group-scoped 128-bit `cells` and `shape` digests."""

    def drop_consecutive_duplicates(cells: Column) -> Column:
        return F.filter(cells, lambda cell, i: ~cell.eqNullSafe(F.get(cells, i - 1)))

    def digest(lat: Column, lon: Column) -> Column:
        long_path_id = F.when(F.col("path.lat").isNull(), F.col("order_id"))
        return F.unhex(
            F.md5(
                F.to_json(
                    F.struct(
                        *_PEER_GROUP_KEYS,
                        lat.alias("lat"),
                        lon.alias("lon"),
                        long_path_id.alias("id"),
                    )
                )
            )
        )

    cells = [F.col("path")[axis] for axis in AXES]
    group_columns = (
        F.col("first_ts").cast("date"),
        packed_cell_from_coords("first_", ZONES_PER_DEGREE),
        packed_cell_from_coords("last_", ZONES_PER_DEGREE),
    )
    return (
        paths.moving_trips.withColumns(dict(zip(_PEER_GROUP_KEYS, group_columns)))
        .select("order_id", *_PEER_GROUP_KEYS, "path", "outline.*")
        .withColumns(
            {
                "cells": digest(*cells),
                "shape": digest(*map(drop_consecutive_duplicates, cells)),
            }
        )
    )


def _as_query(path: Column, bound: Column) -> Column:
    return path.withField("bound", bound)


def _envelope_aggregates(name_template: str) -> list[Column]:
    """Build the `low_` and `high_` aggregates of every summary field from the columns named by `name_template`."""
    return [
        agg_func(name_template.format(side=side, name=name)).alias(f"{side}_{name}")
        for name in _SUMMARY_FIELDS
        for side, agg_func in (("low", F.min), ("high", F.max))
    ]


def _search_blocks(distinct_paths: DataFrame) -> list[DataFrame]:
    """Return DataFrames of `query_id`, `item_id` and `distance` that together contain each query's nearest path."""
    indexed_paths = (
        order_rows(distinct_paths, _PEER_GROUP_KEYS, [*_SUMMARY_FIELDS, "order_id"])
        .with_position(total="n_paths")
        .rows
    )
    block_size = SHARD_ROWS.get(distinct_paths.sparkSession)
    block_columns = {
        "block": floor_div(F.col("pos"), block_size),
        "last_block": floor_div(F.col("n_paths") - 1, block_size),
    }
    item = (
        F.col("path")
        .withField("is_query", F.col("is_query"))
        .withField("summary", F.struct(*_SUMMARY_FIELDS))
    )
    blocks = materialize(
        indexed_paths.where(F.col("n_paths") > 1)
        .groupBy(*_PEER_GROUP_KEYS, *alias_columns(block_columns))
        .agg(F.collect_list(item).alias("items"), *_envelope_aggregates("{name}"))
    )
    queries = F.filter("items", lambda item: item["is_query"])
    unbounded_queries = F.transform(
        queries, lambda query: _as_query(query, F.lit(NO_BOUND))
    )
    query_blocks = spread(blocks.where(F.size(queries) > 0), *_PEER_GROUP_KEYS, "block")
    local_matches = materialize(
        query_blocks.select(
            F.inline(nearest_in_block(unbounded_queries, F.col("items")))
        )
    )
    large_group_blocks = blocks.where(F.col("last_block") > 0)
    return (
        [local_matches]
        if large_group_blocks.isEmpty()
        else [local_matches, _search_other_blocks(large_group_blocks, local_matches)]
    )


def _search_other_blocks(blocks: DataFrame, local_matches: DataFrame) -> DataFrame:
    bounds = local_matches.groupBy("query_id").agg(F.min("distance").alias("bound"))
    queries = (
        blocks.select(
            *_PEER_GROUP_KEYS,
            "last_block",
            F.col("block").alias("home"),
            F.explode("items").alias("path"),
        )
        .where("path.is_query")
        .join(bounds, F.col("path.id") == F.col("query_id"), "left")
        .withColumn(
            "query", _as_query(F.col("path"), F.coalesce("bound", F.lit(NO_BOUND)))
        )
    )
    frontier = spread(queries, *_PEER_GROUP_KEYS, "home").select(
        *_PEER_GROUP_KEYS, "home", "query", F.lit(0).cast("bigint").alias("block")
    )
    last_block = blocks.agg(F.max("last_block")).first()[0]
    spans = [1]
    while spans[-1] * _BRANCHING_FACTOR <= last_block:
        spans.append(spans[-1] * _BRANCHING_FACTOR)
    for span in reversed(spans):
        nodes = blocks.groupBy(
            *_PEER_GROUP_KEYS, floor_div(F.col("block"), span).alias("block")
        ).agg(*_envelope_aggregates("{side}_{name}"))
        first_child = F.col("block") * _BRANCHING_FACTOR
        children = frontier.withColumn(
            "block",
            F.explode(F.sequence(first_child, first_child + (_BRANCHING_FACTOR - 1))),
        )
        is_within_bound = envelope_lower_bound(
            "query.summary", "query.length"
        ) <= F.col("query.bound")
        frontier = (
            skew_join(
                children, materialize_lookup_table(nodes), [*_PEER_GROUP_KEYS, "block"]
            )
            .where(is_within_bound)
            .select(frontier.columns)
        )
    query_batches = (
        frontier.where(F.col("block") != F.col("home"))
        .groupBy(*_PEER_GROUP_KEYS, "home", "block")
        .agg(F.collect_list("query").alias("queries"))
    )
    block_pairs = skew_join(
        query_batches,
        blocks.select(*_PEER_GROUP_KEYS, "block", "items"),
        [*_PEER_GROUP_KEYS, "block"],
    )
    return spread(block_pairs, *_PEER_GROUP_KEYS, "home", "block").select(
        F.inline(nearest_in_block(F.col("queries"), F.col("items")))
    )


def _compute_long_path_distances(distinct_paths: DataFrame, paths: Paths) -> DataFrame:
    """Compute DTW distances from the few paths too long for a block to every other distinct path in their group."""
    long_paths = distinct_paths.where(F.col("path.length") > paths.inline_cells).select(
        *_PEER_GROUP_KEYS, F.col("path").alias("other")
    )
    is_canonical_pair = (F.col("path.length") <= paths.inline_cells) | (
        F.col("path.id") < F.col("other.id")
    )
    pairs = skew_join(
        distinct_paths.select(*_PEER_GROUP_KEYS, "path"), long_paths, _PEER_GROUP_KEYS
    ).where(is_canonical_pair)
    symmetric_ids = F.stack(
        F.lit(2), "path.id", "other.id", "other.id", "path.id"
    ).alias("query_id", "item_id")
    return with_dtw_distances(pairs, paths, paths).select(symmetric_ids, "distance")
