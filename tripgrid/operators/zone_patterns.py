"""Sequential pattern mining over the zones that trips visit, with gaps allowed.

Patterns are extended one zone at a time. For each pattern that a trip supports, only the earliest end position of a
match is tracked, and the match is extended from there to the next visit of each zone. MLlib's PrefixSpan uses the
same approach but requires each trip to fit in one row, whereas this implementation splits long trips into blocks.
"""

from fractions import Fraction
from math import ceil

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripgrid.functions.grid import (
    ZONES_PER_DEGREE,
    packed_cell_from_coords,
    cell_text,
    has_cell_changed,
)
from tripgrid.functions.measures import floor_div
from tripgrid.operators.spreading import (
    broadcast_if_small,
    skew_join,
    measure_bytes,
    spread,
    union_all,
)
from tripgrid.operators.trips import is_first_fix, with_previous_fix
from tripgrid.settings import SHARD_ROWS
from tripgrid.sources.storage import materialize


def mine_frequent_zone_sequences(
    fixes: DataFrame,
    max_zones: int = 5,
    min_trips: int = 5,
    min_share: Fraction = Fraction(2, 100),
) -> DataFrame:
    """Return the patterns of 2 to `max_zones` zones supported by at least `min_trips` and `min_share` of all trips."""
    if max_zones < 2:
        raise ValueError(f"a pattern has at least 2 zones, not {max_zones}")
    block_size = SHARD_ROWS.get(fixes.sparkSession)
    blocks = materialize(_build_weighted_sequences(fixes, block_size))
    n_trips = blocks.where(F.col("block") == 0).agg(F.sum("weight")).first()[0] or 0
    min_support = max(min_trips, ceil(min_share * n_trips))
    next_visits = materialize(_build_next_visit_index(blocks, block_size))

    empty_pattern = F.lit(None).cast("string").alias("pattern_text")
    matches = blocks.where(F.col("block") == 0).select(
        "sequence", "weight", empty_pattern, F.lit(-1).alias("end")
    )
    patterns_by_length = []
    for n_zones in range(1, max_zones + 1):
        matches_with_block = matches.withColumn(
            "block", floor_div(F.greatest("end", F.lit(0)), block_size)
        )
        candidates = materialize(
            spread(matches_with_block, "sequence", "block")
            .join(next_visits, ["sequence", "block"])
            .where((F.col("since") <= F.col("end")) & (F.col("end") < F.col("pos")))
            .select(
                "sequence",
                "weight",
                F.concat_ws(",", "pattern_text", "zone_text"),
                "pos",
            )
            .toDF("sequence", "weight", "pattern_text", "end")
        )
        support = candidates.groupBy("pattern_text").agg(
            F.sum("weight").alias("n_trips")
        )
        frequent = materialize(support.where(F.col("n_trips") >= min_support))
        patterns_by_length.append(
            frequent.select("pattern_text", F.lit(n_zones).alias("n_zones"), "n_trips")
        )
        frequent = broadcast_if_small(frequent, measure_bytes(frequent))
        matches = skew_join(candidates, frequent, "pattern_text", "left_semi")
        if n_zones == 1:
            frequent_zones = frequent.select(F.col("pattern_text").alias("zone_text"))
            next_visits = skew_join(
                next_visits, frequent_zones, "zone_text", "left_semi"
            )
    return union_all(patterns_by_length[1:])


def _build_weighted_sequences(fixes: DataFrame, block_size: int) -> DataFrame:
    """Collect each trip's visited `zones` into blocks.

    Identical single-block trips are deduplicated into one `sequence` whose `weight` is their count.
    """
    visits = (
        with_previous_fix(fixes)
        .where(is_first_fix() | has_cell_changed(ZONES_PER_DEGREE))
        .with_position(total="n_visits")
        .rows
    )
    sorted_visits = F.sort_array(
        F.collect_list(
            F.struct("pos", packed_cell_from_coords("", ZONES_PER_DEGREE).alias("zone"))
        )
    )
    return (
        visits.groupBy(
            "order_id", "n_visits", floor_div(F.col("pos"), block_size).alias("block")
        )
        .agg(sorted_visits["zone"].alias("zones"))
        .groupBy(
            F.when(F.col("n_visits") > block_size, F.col("order_id")), "block", "zones"
        )
        .agg(F.min("order_id").alias("sequence"), F.count("*").alias("weight"))
        .select("sequence", "weight", "block", "zones")
    )


def _build_next_visit_index(blocks: DataFrame, block_size: int) -> DataFrame:
    """Build an index that maps a block's positions in [`since`, `pos`) to the zone's next visit at `pos`."""
    visits = blocks.select(
        "sequence", "block", F.posexplode("zones").alias("pos", "zone")
    )
    visits = visits.withColumn("pos", F.col("block") * block_size + F.col("pos"))
    last_seen = F.lag("block", 1, 0).over(
        Window.partitionBy("sequence", "zone").orderBy("block")
    )
    lookahead_visits = (
        visits.where(F.col("block") > 0)
        .groupBy("sequence", "zone", "block")
        .agg(F.min("pos").alias("pos"))
        .withColumn("last_seen", last_seen)
        .withColumn("block", F.explode(F.sequence("last_seen", F.col("block") - 1)))
        .drop("last_seen")
    )
    prev_visit_pos = F.lag("pos", 1, -1).over(
        Window.partitionBy("sequence", "block", "zone").orderBy("pos")
    )
    zone_text = cell_text(F.col("zone")).alias("zone_text")
    return visits.unionByName(lookahead_visits).select(
        "sequence", "block", zone_text, prev_visit_pos.alias("since"), "pos"
    )
