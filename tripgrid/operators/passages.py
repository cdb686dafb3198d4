"""Split trips into passages: runs of consecutive fixes inside an area.

A single fix outside the area ends a passage; a time gap does not. Passages are numbered using bitmaps, where each
word records which of 64 consecutive fixes of a trip are inside an area. The fixes themselves are shuffled only once,
to join them to their bitmap words, regardless of how many areas contain them.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripgrid.functions.grid import Grid
from tripgrid.operators.corridors import find_fixes_in_areas
from tripgrid.operators.coverage import join_fixes_to_grids, is_near_any_grid
from tripgrid.operators.ordering import order_rows
from tripgrid.operators.packing import estimate_partition_count
from tripgrid.operators.validation import FIX_COLUMNS, FIX_SORT_COLUMNS
from tripgrid.sources.storage import materialize

_WORD_SHIFT = 6
_BIT_INDEX_MASK = 2**_WORD_SHIFT - 1


def clip_to_areas(indexed_fixes: DataFrame, areas: Mapping[int, Grid]) -> DataFrame:
    """Return the fixes inside each area, with the area's `grid_id` and a zero-based `passage_no`.

    The input must have a `pos` column. A gap in `pos` shows that the trip left the area, so the fixes outside it are
    never needed.
    """
    return _number_passages(
        indexed_fixes.where(is_near_any_grid(list(areas.values()))),
        join_fixes_to_grids(indexed_fixes, areas),
        "grid_id",
    )


def clip_to_cells(indexed_fixes: DataFrame, cells: DataFrame, key: str) -> DataFrame:
    """Like `clip_to_areas`, for any number of areas of any shape, given as rows of `key`, `lat_cell` and `lon_cell`."""
    return _number_passages(*find_fixes_in_areas(indexed_fixes, cells, key), key)


def summarize_passages(clipped_fixes: DataFrame, key: str = "grid_id") -> DataFrame:
    """Return one row per passage with its `first_pos` in the trip, `n_fixes`, and its `start_*` and `end_*` fixes."""
    aggregators = {"start": F.min_by, "end": F.max_by}
    endpoints = (
        agg_func(name, "pos").alias(f"{prefix}_{name}")
        for prefix, agg_func in aggregators.items()
        for name in FIX_SORT_COLUMNS
    )
    passages = clipped_fixes.groupBy(key, "order_id", "passage_no")
    return passages.agg(
        F.min("pos").alias("first_pos"), F.count("*").alias("n_fixes"), *endpoints
    )


def _number_passages(fixes: DataFrame, area_fixes: DataFrame, key: str) -> DataFrame:
    """Assign a `passage_no` to each fix in each area.

    `area_fixes` has one row per fix and containing area. `fixes` has each of those fixes once, and may include others.
    """
    word_index = F.shiftright("pos", _WORD_SHIFT).alias("word")
    bit_index = F.col("pos").bitwiseAND(_BIT_INDEX_MASK).cast("int")
    bits = F.bit_or(_shift_left(F.lit(1).cast("bigint"), bit_index)).alias("bits")
    bitmaps = materialize(area_fixes.groupBy(key, "order_id", word_index).agg(bits))
    # Scale the partition count with the number of fixes so that sorting does not spill to disk.
    n_partitions = estimate_partition_count(
        fixes.sparkSession, bitmaps.agg(F.sum(F.bit_count("bits"))).first()[0] or 0
    )
    words = _with_passage_starts(bitmaps, key).repartition(
        n_partitions, "order_id", "word"
    )
    passage_no = (
        F.col("n_before")
        + F.bit_count(_shift_left(F.col("starts"), _BIT_INDEX_MASK - bit_index))
        - 1
    )
    return (
        fixes.select(*FIX_COLUMNS, "pos", word_index)
        .repartition(n_partitions, "order_id", "word")
        .join(words.hint("merge"), ["order_id", "word"])
        .where(F.getbit("bits", bit_index) == 1)
        .select(
            key, "order_id", passage_no.alias("passage_no"), "pos", *FIX_SORT_COLUMNS
        )
    )


def _with_passage_starts(words: DataFrame, key: str) -> DataFrame:
    """Add `starts`, a bitmask of passage starts, and `n_before`, the number of passages starting in earlier words."""
    lagged_words = order_rows(
        words, [key, "order_id"], ["word", "bits"]
    ).with_previous()
    bits = F.col("bits")
    carry_bit = F.when(
        F.col("prev_word") + 1 == F.col("word"),
        F.shiftrightunsigned("prev_bits", _BIT_INDEX_MASK),
    )
    prev_inside_mask = F.shiftleft(bits, 1).bitwiseOR(carry_bit.otherwise(0))
    starts = bits.bitwiseAND(F.bitwise_not(prev_inside_mask))
    n_starts = F.bit_count("starts")
    running_counts = (
        lagged_words.with_columns({"starts": starts})
        .with_running_total("n_through", n_starts)
        .rows
    )
    return running_counts.select(
        *words.columns, "starts", (F.col("n_through") - n_starts).alias("n_before")
    )


def _shift_left(bits: Column, n_bits: Column) -> Column:
    return F.call_function("shiftleft", bits, n_bits)
