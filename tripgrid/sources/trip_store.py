"""Incremental store of fixes, paths and trips, backed by three plain Parquet tables.

Each merge appends a `version=<n>` partition to every table and is committed once the trips partition is complete. A
version contains only the new fixes and the paths and trips they affect; the row with the highest version is current.
Existing data is never rewritten, so a merge can be interrupted at any point and safely retried.

Paths are stored by leg, which is one clock hour of one trip. A merge sorts only the legs that receive new fixes, so an
order that has been open for months costs little more than a new one, and retraining models does not sort any fixes.
"""

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripgrid.functions.grid import AXES, pack_cell, unpack_cell
from tripgrid.functions.literals import create_empty_df
from tripgrid.operators.packing import (
    GroupBatch,
    map_groups,
    run_start_mask,
    semi_join_packed,
)
from tripgrid.operators.ranks import top_k_per_group
from tripgrid.operators.spreading import (
    distinct_keys,
    is_broadcastable,
    skew_join,
    materialize_lookup_table,
    measure_bytes,
    narrow_batches,
)
from tripgrid.operators.stretches import split_into_segments
from tripgrid.operators.trips import order_by_trip
from tripgrid.operators.validation import FIX_COLUMNS, FIX_SORT_COLUMNS
from tripgrid.settings import BROADCAST_BYTES, CHUNK_CELLS
from tripgrid.sources.storage import (
    COMPACT_PARQUET_OPTIONS,
    list_committed_versions,
    materialize,
    get_next_version,
    materialize_as_parquet,
    write_table,
)
from tripgrid.sources.tables import FIX_SCHEMA

FIXES = "merged_fixes"
PATHS = "merged_paths"
TRIPS = "merged_trips"

_BYTES_PER_WORD = 32
_LEG = ("order_id", "date", "hour")
_PIECE = (*_LEG, "piece")
_ENDS = (
    "first_ts timestamp_ntz, last_ts timestamp_ntz, last_lat double, last_lon double"
)
_SCHEMAS = {
    FIXES: f"{FIX_SCHEMA}, date date",
    PATHS: f"order_id string, date date, hour int, piece bigint, n_fixes bigint, {_ENDS},"
    " cells array<bigint>, n_cells int, first_cell bigint, last_cell bigint",
    TRIPS: f"order_id string, n_fixes bigint, path_length bigint, {_ENDS}",
}


@dataclass(frozen=True)
class TripStore:
    """A snapshot of the store in `folder`, made up of the given merge `versions`."""

    spark: SparkSession
    folder: str
    versions: tuple[int, ...]

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> "TripStore":
        """Open the latest snapshot. If the store does not exist, return an empty one with no versions."""
        return cls(spark, folder, tuple(list_committed_versions(spark, folder, TRIPS)))

    def fixes(self) -> DataFrame:
        """Return the deduplicated fixes."""
        return self._read(FIXES).select(*FIX_COLUMNS)

    def trips(self) -> DataFrame:
        """Return the latest summary of each trip: `n_fixes`, `path_length`, `first_ts` and last fix."""
        return top_k_per_group(
            self._read(TRIPS), ["order_id"], [F.desc("version")]
        ).drop("version", "place")

    def path_cells(
        self, front: int | None = None, of_trips: DataFrame | None = None
    ) -> DataFrame:
        """Return `pos`, `lat_cell`, `lon_cell` and `path_length` for all cells of each path, or the first `front`.

        Pass `of_trips`, a DataFrame of distinct `order_id`s, to build the paths of those trips only.
        """
        join_keys = [*_PIECE, "version"]
        paths = self._read(PATHS)
        if of_trips is not None:
            paths = skew_join(paths, of_trips, "order_id", "left_semi")
        chunks = _resolve_chunk_offsets(paths).select(
            *join_keys, "start", "n_skipped", "path_length"
        )
        cells = F.col("cells")
        if front is not None:
            chunks = chunks.where(F.col("start") < front)
            cells = F.slice(cells, 1, front + 1)
        pos = (F.col("start") + F.col("offset")).alias("pos")
        exploded = (
            paths.select(*join_keys, cells.alias("cells"))
            .join(chunks, join_keys)
            .select("*", F.posexplode("cells").alias("offset", "cell"))
            .where(F.col("offset") >= F.col("n_skipped"))
            .select("order_id", pos, *unpack_cell(F.col("cell")), "path_length")
        )
        return exploded if front is None else exploded.where(F.col("pos") < front)

    def merge(self, fixes: DataFrame) -> "TripStore":
        """Insert the validated `fixes` not yet stored and return the new snapshot, or this one if none are new."""
        existing_fixes = self.fixes_in_legs_of(fixes)
        with narrow_batches(self.spark):
            existing_fixes = (
                materialize_as_parquet(existing_fixes)
                if self.versions
                else existing_fixes
            )
            new_fixes = _find_new_fixes(fixes, existing_fixes)
            if (
                self.versions
                and (new_fixes := materialize_as_parquet(new_fixes)).isEmpty()
            ):
                return self
            version = get_next_version(self.spark, self.folder, FIXES)
            merged_store = TripStore(self.spark, self.folder, (*self.versions, version))
            inserted_fixes = _with_leg(
                write_table(
                    new_fixes,
                    self.folder,
                    FIXES,
                    ("date",),
                    version,
                    COMPACT_PARQUET_OPTIONS,
                )
            )
            affected_fixes = inserted_fixes
            if self.versions:
                affected_fixes = inserted_fixes.unionByName(
                    _filter_by_legs(existing_fixes, _get_distinct_legs(inserted_fixes))
                )
            chunks = write_table(
                _build_path_chunks(affected_fixes), self.folder, PATHS, version=version
            )
        affected_paths = skew_join(
            merged_store._read(PATHS),
            distinct_keys(chunks, "order_id"),
            "order_id",
            "left_semi",
        )
        write_table(
            _summarize_trips(_resolve_chunk_offsets(affected_paths)),
            self.folder,
            TRIPS,
            version=version,
        )
        return merged_store

    def fixes_in_legs_of(self, fixes: DataFrame) -> DataFrame:
        """Return the stored fixes in the same legs as `fixes`, scanning only the matching date partitions."""
        stored_fixes = _with_leg(self._read(FIXES).drop("version"))
        if not self.versions:
            return stored_fixes
        legs = _get_distinct_legs(_with_leg(fixes))
        # Dynamic partition pruning requires a filter on the other side of the join, even one that is always true.
        dates = materialize_lookup_table(legs.groupBy("date").count()).where(
            F.col("count") > 0
        )
        return _filter_by_legs(stored_fixes.join(dates, "date", "left_semi"), legs)

    def _read(self, name: str) -> DataFrame:
        schema = f"{_SCHEMAS[name]}, version int"
        if not self.versions:
            return create_empty_df(self.spark, schema)
        df = self.spark.read.schema(schema).parquet(f"{self.folder}/{name}")
        return df.where(F.col("version").isin(*self.versions))


def _with_leg(fixes: DataFrame) -> DataFrame:
    """Add the leg's `date` and `hour` columns. An existing `date` is reused to preserve partition pruning."""
    with_date = (
        fixes
        if "date" in fixes.columns
        else fixes.withColumn("date", F.col("ts").cast("date"))
    )
    return with_date.withColumn("hour", F.hour("ts"))


def _get_distinct_legs(fixes: DataFrame) -> DataFrame:
    return materialize(fixes.select(*_LEG).distinct())


def _filter_by_legs(fixes: DataFrame, legs: DataFrame) -> DataFrame:
    """Semi-join `fixes` with `legs`. If `legs` is too large to broadcast, pack the fixes before the shuffle."""
    if is_broadcastable(fixes.sparkSession, measure_bytes(legs)):
        return fixes.join(F.broadcast(legs), list(_LEG), "left_semi")
    return semi_join_packed(
        _prefilter_by_leg_bitmap(fixes, legs), legs.hint("merge"), _LEG
    )


def _prefilter_by_leg_bitmap(fixes: DataFrame, legs: DataFrame) -> DataFrame:
    """Prefilter `fixes` with a bitmap of leg hashes that always fits in a broadcast. False positives are possible.

    This avoids shuffling all of `fixes` in the join when `legs` itself is too large to broadcast.
    """
    leg_hash = F.xxhash64(*_LEG)
    n_words = max(BROADCAST_BYTES.get(fixes.sparkSession) // _BYTES_PER_WORD, 1)
    word_index = F.pmod(F.shiftright(leg_hash, 6), F.lit(n_words))
    bit_index = leg_hash.bitwiseAND(63).cast("int")
    bits = F.bit_or(
        F.call_function("shiftleft", F.lit(1).cast("bigint"), bit_index)
    ).alias("bits")
    bitmap = F.broadcast(legs.groupBy(word_index.alias("word")).agg(bits))
    return fixes.join(
        bitmap,
        (word_index == F.col("word")) & (F.getbit("bits", bit_index) == 1),
        "left_semi",
    )


def _find_new_fixes(fixes: DataFrame, stored_fixes: DataFrame) -> DataFrame:
    """Return the distinct `fixes` that are not in `stored_fixes`, with a `date` column, sorted for writing.

    A single range-partitioned shuffle of packed rows co-locates duplicates, limits the date partitions each task
    writes to, and keeps each trip's fixes contiguous for better compression.
    """

    def deduplicate(batch: GroupBatch) -> pa.RecordBatch:
        *fix_columns, is_new = batch.columns.values()
        # A stored fix sorts before its incoming duplicates, so those are dropped.
        keep_mask = is_new & run_start_mask(batch.group, *fix_columns)
        return batch.rows(
            keep_mask,
            **{
                name: column[keep_mask]
                for name, column in zip(FIX_SORT_COLUMNS, fix_columns)
            },
        )

    incoming = fixes.select(*FIX_COLUMNS, F.lit(True).alias("is_new"))
    legs = order_by_trip(
        _with_leg(incoming.union(stored_fixes.select(*FIX_COLUMNS, F.lit(False)))),
        ("date", "order_id", "hour"),
    )
    new_fixes = map_groups(
        legs,
        deduplicate,
        "ts timestamp_ntz, lat double, lon double",
        ["is_new"],
        by_range=True,
    )
    return new_fixes.select(*FIX_COLUMNS, "date")


def _build_path_chunks(fixes: DataFrame) -> DataFrame:
    """Split the packed cells each leg starts in and enters into chunks of bounded size, numbered in path order."""
    legs = order_by_trip(fixes, _LEG)
    chunk_id = F.col("stretch")
    if legs.is_sliced:
        chunk_id += F.shiftleft(F.coalesce("slice", F.lit(0)), 32)
    summary_columns = (
        "n_fixes",
        "first_ts",
        *(f"last_{name}" for name in FIX_SORT_COLUMNS),
    )
    cell_stats = {
        "n_cells": F.size("cells"),
        "first_cell": F.get("cells", 0),
        "last_cell": F.element_at("cells", -1),
    }
    chunks = split_into_segments(legs, CHUNK_CELLS.get(fixes.sparkSession))
    cells = F.zip_with(*AXES, pack_cell)
    return chunks.select(
        *_LEG, chunk_id.alias("piece"), *summary_columns, cells.alias("cells")
    ).withColumns(cell_stats)


def _resolve_chunk_offsets(pieces: DataFrame) -> DataFrame:
    """Return the latest chunks, without their cells, and the `start` offset of each within its path.

    A leg's latest version supersedes all its earlier chunks. A chunk's first cell is skipped if it is the trip's origin
    or repeats the previous chunk's last cell. A trip has about one chunk per hour, or per slice of a skewed hour, so
    its chunks fit in one window partition.
    """
    trip_window = Window.partitionBy("order_id")
    ordered_window = trip_window.orderBy(*_PIECE[1:])
    n_entered = F.col("n_cells") - F.col("n_skipped")
    return (
        pieces.drop("cells")
        .repartition("order_id")
        .withColumn("newest", F.max("version").over(Window.partitionBy(*_LEG)))
        .where(F.col("version") == F.col("newest"))
        .withColumn(
            "n_skipped",
            F.when(
                F.col("first_cell") != F.lag("last_cell").over(ordered_window), 0
            ).otherwise(1),
        )
        .withColumn("start", F.sum(n_entered).over(ordered_window) - F.col("n_cells"))
        .withColumn("path_length", F.sum(n_entered).over(trip_window))
    )


def _summarize_trips(chunks: DataFrame) -> DataFrame:
    last_fix_aggs = (
        F.max_by(f"last_{name}", F.struct(*_PIECE[1:])).alias(f"last_{name}")
        for name in FIX_SORT_COLUMNS
    )
    totals = F.sum("n_fixes").alias("n_fixes"), F.max("path_length").alias(
        "path_length"
    )
    return chunks.groupBy("order_id").agg(
        *totals, F.min("first_ts").alias("first_ts"), *last_fix_aggs
    )
