"""Stateful trip tracking for out-of-order and arbitrarily late fixes.

A leg is one clock hour of one trip. `track_legs` keeps each leg's distinct fixes in state, because a late fix can fall
between any two of them, and emits a compact summary whenever a leg changes. `track_trips` stores only those summaries.
The fixes of an order that is never closed are therefore distributed across tasks by hour.

The overhead of a Python call far exceeds the cost of processing one trip. Trips are therefore hash-bucketed by ID into
shared state rows, and a micro-batch reads and writes only the rows it has fixes for. All legs in a state row are sorted
and aggregated together.

Trip-level tables are change logs. A row with `change` 1 is valid from its `revision` until it is retracted with -1.
Timestamps in the state and in these tables are microseconds since the Unix epoch.
"""

import struct
import sys
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from itertools import chain, islice, pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import StructType

from tripgrid.functions.grid import AXES
from tripgrid.functions.measures import MICROS_PER_SECOND, epoch
from tripgrid.operators.packing import run_start_mask
from tripgrid.operators.ranks import top_k_per_group
from tripgrid.operators.spreading import PREAGGREGATION_BATCHES
from tripgrid.operators.validation import FIX_SORT_COLUMNS, filter_valid_fixes

cloudpickle.register_pickle_by_value(sys.modules[__name__])

LEG_SECONDS = 3600

# Number of state buckets for one hour's legs, and for all trips. These must not change when resuming from a checkpoint.
LEG_BUCKETS, TRIP_BUCKETS = 64, 8192

# The watermark starts at the Unix epoch and would drop earlier rows, so leg event times are offset well past it.
_LEG_EPOCH_MILLIS = 10**12
_FIX_DTYPE = np.dtype([("ts", "<i8"), ("lat", "<f8"), ("lon", "<f8"), ("place", "<i8")])
_LEG_FIELDS = (
    "leg bigint, n_fixes bigint, n_moves bigint,"
    " first_ts bigint, first_lat double, first_lon double, first_place bigint,"
    " last_ts bigint, last_lat double, last_lon double, last_place bigint"
)
_MOVE_TYPES = {"ts": "bigint", "lat": "double", "lon": "double", "place": "bigint"}

# Binary layouts of `_LEG_FIELDS` and of each stored move. Trips that a batch does not update pass through undecoded.
_LEG_FORMAT = "<qqq qddq qddq"
_MOVE_FORMAT = "<qdd"


class LegSummary(NamedTuple):
    """Summary of a leg's distinct fixes. A move is a fix whose `place` differs from the previous fix's in the leg."""

    leg: int
    n_fixes: int
    n_moves: int
    first_ts: int
    first_lat: float
    first_lon: float
    first_place: int
    last_ts: int
    last_lat: float
    last_lon: float
    last_place: int
    move_ts: Sequence[int] = ()
    move_lat: Sequence[float] = ()
    move_lon: Sequence[float] = ()


def leg_schema(move_fields: Sequence[str] = FIX_SORT_COLUMNS) -> str:
    """Return the DDL schema of a leg table, with a `move_<name>` array for each fix field in `move_fields`."""
    return ", ".join(
        [
            "order_id string",
            _LEG_FIELDS,
            *(f"move_{name} array<{_MOVE_TYPES[name]}>" for name in move_fields),
        ]
    )


LEG_SCHEMA = leg_schema()


def track_legs(
    feed: DataFrame,
    location_id: Column,
    max_moves: int | None = 0,
    leg_seconds: int = LEG_SECONDS,
    move_fields: Sequence[str] = FIX_SORT_COLUMNS,
) -> DataFrame:
    """Emit a `leg_schema(move_fields)` row whenever a leg gets new valid fixes; the row with the most fixes is current.

    `location_id` is an integer that identifies a fix's location, such as its cell. Each row includes the leg's first
    `max_moves` moves, or all of them if None. State takes 32 bytes per fix, so use shorter legs if a single order sends
    millions of fixes per hour.
    """

    def summarize_legs(
        fixes: np.ndarray, _: np.ndarray, bounds: np.ndarray
    ) -> Iterable[tuple]:
        is_move = run_start_mask(fixes["place"])
        is_move[bounds[:-1]] = False
        move_indices = np.flatnonzero(is_move)
        move_bounds = move_indices.searchsorted(bounds)
        endpoint_columns = (
            endpoint[name]
            for endpoint in (fixes.take(bounds[:-1]), fixes.take(bounds[1:] - 1))
            for name in _FIX_DTYPE.names
        )
        columns = [
            column.tolist()
            for column in (np.diff(bounds), np.diff(move_bounds), *endpoint_columns)
        ]
        for values in (fixes[name][move_indices] for name in move_fields):
            columns.append(
                [
                    values[start:end][:max_moves].tolist()
                    for start, end in pairwise(move_bounds.tolist())
                ]
            )
        return zip(*columns)

    return _track_fixes_vectorized(
        feed, leg_seconds, location_id, summarize_legs, leg_schema(move_fields)
    )


def track_fixes(
    feed: DataFrame,
    leg: Column,
    location_id: Column,
    summarize: Callable,
    output_schema: str,
    n_open_legs: int | None = None,
) -> DataFrame:
    """Keep each trip's distinct valid fixes in state by `leg`, and emit a row whenever a leg receives new ones.

    `output_schema` covers `order_id`, `leg`, and the values `summarize` returns given the leg's sorted fixes and a mask
    of the new ones. If `n_open_legs` is set, legs more than that far behind the latest expire and accept no more fixes.
    """

    def summarize_each_leg(
        fixes: np.ndarray, is_new: np.ndarray, bounds: np.ndarray
    ) -> Iterator[tuple]:
        for start, end in pairwise(bounds.tolist()):
            yield (
                summarize(fixes[start:end], is_new[start:end])
                if is_new[start:end].any()
                else ()
            )

    return _track_fixes_vectorized(
        feed, leg, location_id, summarize_each_leg, output_schema, n_open_legs
    )


def track_trips(
    legs: DataFrame,
    summarize: Callable[[list[LegSummary]], Iterable[tuple]],
    fields: str,
) -> DataFrame:
    """Apply `summarize` to each trip's sorted legs and return a change log of its rows, whose schema is `fields`."""

    def update_trip(
        incoming: list[list], stored: list[bytes]
    ) -> tuple[list[bytes], list[tuple]]:
        stored_legs = [_deserialize_leg(leg) for leg in stored]
        new_legs = [LegSummary(*leg) for leg in incoming]
        latest_legs = list(
            {
                leg.leg: leg
                for leg in sorted(stored_legs + new_legs, key=lambda leg: leg[:2])
            }.values()
        )
        previous_rows = summarize(stored_legs) if stored_legs else []
        return list(map(_serialize_leg, latest_legs)), diff_rows(
            sum(leg.n_fixes for leg in latest_legs),
            previous_rows,
            summarize(latest_legs),
        )

    summaries = legs.select(
        "order_id", *(name for name in LegSummary._fields if name in legs.columns)
    )
    return apply_stateful_update(
        summaries,
        partial(map, update_trip),
        change_log_schema(fields),
        "legs array<binary>",
    )


def flag_leg_boundary_moves(legs: list[LegSummary]) -> list[bool]:
    """Flag each leg of a trip that starts in a different location from where the previous leg ended."""
    return [
        False,
        *(
            leg.first_place != previous.last_place
            for previous, leg in zip(legs, legs[1:])
        ),
    ]


def change_log_schema(fields: str) -> str:
    return f"order_id string, revision bigint, change int, {fields}"


def diff_rows(
    revision: int, before: Iterable[tuple], after: Iterable[tuple]
) -> list[tuple]:
    """Return the change log insertions and retractions that turn a trip's `before` rows into its `after` rows."""
    before, after = set(before), set(after)
    return [(revision, 1 if row in after else -1, *row) for row in before ^ after]


def resolve_change_log(change_log: DataFrame, *key_columns: str) -> DataFrame:
    """Return the current rows of a change log. `key_columns` identify a row within a trip."""
    latest = top_k_per_group(
        change_log, ["order_id", *key_columns], [F.desc("revision"), F.desc("change")]
    )
    return latest.where(F.col("change") > 0).drop("revision", "change", "place")


def micros_to_timestamps(df: DataFrame, *columns: str) -> DataFrame:
    """Convert `columns` from epoch microseconds to timestamps."""
    microsecond = F.expr("INTERVAL 1 MICROSECOND")
    return df.withColumns(
        {name: epoch() + microsecond * F.col(name) for name in columns}
    )


def apply_stateful_update(
    df: DataFrame,
    update: Callable,
    output_schema: str,
    state_schema: str,
    by_leg: bool = False,
    n_open_legs: int | None = None,
) -> DataFrame:
    """Maintain list state per `order_id`, or per `order_id` and `leg`. `state_schema` declares the list's array field.

    `update` is called once per state row, for all its trips with new input. It receives each trip's new rows and each
    trip's state list, and returns the updated list and the output rows per trip. Key columns are omitted from these
    rows. State expires only if `n_open_legs` is set.
    """
    output_columns = StructType.fromDDL(output_schema).names
    key_columns = ["leg"] if by_leg else []
    value_columns = df.drop("order_id", *key_columns).columns
    has_timeout = n_open_legs is not None

    def update_bucket(
        key: tuple, batches: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        if state.hasTimedOut:
            state.remove()
            return
        state_by_trip = defaultdict(list)
        input_by_trip = defaultdict(list)
        output_rows = []
        for order_id, item in zip(*state.get) if state.exists else ():
            state_by_trip[order_id].append(item)
        for order_id, *row in iter_python_rows(batch["row"] for batch in batches):
            input_by_trip[order_id].append(row)
        leg_key = list(map(int, key[1:]))
        updates = update(
            list(input_by_trip.values()),
            [state_by_trip[trip] for trip in input_by_trip],
        )
        for order_id, (items, trip_rows) in zip(input_by_trip, updates, strict=True):
            state_by_trip[order_id] = items
            output_rows += [(order_id, *leg_key, *row) for row in trip_rows]
        order_ids = [
            order_id for order_id, items in state_by_trip.items() for _ in items
        ]
        state.update((order_ids, list(chain.from_iterable(state_by_trip.values()))))
        if has_timeout:
            state.setTimeoutTimestamp(
                max(_LEG_EPOCH_MILLIS + int(key[1]), state.getCurrentWatermarkMs()) + 1
            )
        if output_rows:
            yield pd.DataFrame(output_rows, columns=output_columns, dtype=object)

    # Every column is converted to pandas separately for each state row, so pack the fields into a single struct.
    df = df.select(*key_columns, F.struct("order_id", *value_columns).alias("row"))
    if has_timeout:
        # The synthetic event time advances one millisecond per leg, so any year fits in the pandas timestamp range.
        df = df.withColumn(
            "clock", F.timestamp_millis(F.col("leg") + _LEG_EPOCH_MILLIS)
        )
        df = df.withWatermark("clock", f"{n_open_legs + 1} milliseconds")
    timeout = (
        GroupStateTimeout.EventTimeTimeout
        if has_timeout
        else GroupStateTimeout.NoTimeout
    )
    bucket = F.pmod(
        F.xxhash64("row.order_id"), F.lit(LEG_BUCKETS if by_leg else TRIP_BUCKETS)
    )
    grouped = df.withColumn("bucket", bucket).groupBy("bucket", *key_columns)
    return grouped.applyInPandasWithState(
        update_bucket,
        output_schema,
        f"owners array<string>, {state_schema}",
        "append",
        timeout,
    )


def iter_python_rows(batches: Iterable[pd.Series]) -> Iterator[list]:
    """Yield the fields of each struct as native Python values, as required by the state store."""
    for batch in batches:
        for row in batch.tolist():
            yield [
                value.tolist() if isinstance(value, np.ndarray) else value
                for value in row.values()
            ]


def rebatch_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Concatenate a partition's record batches into larger, non-empty batches for pre-aggregation."""
    while buffered := list(islice(filter(len, batches), PREAGGREGATION_BATCHES)):
        yield pa.concat_batches(buffered)


def argsort_by_group_and_time(
    group_ids: np.ndarray, ts: np.ndarray, *tiebreakers: np.ndarray
) -> np.ndarray:
    """Return the indices of a stable sort by the zero-based `group_ids`, then `ts`, then `tiebreakers`.

    A trip's fixes mostly arrive in order, which a single-key sort can exploit but a multi-key sort cannot. Group and
    time are therefore combined into one approximate key, and only the rows that tie on it are sorted by all columns.
    """
    sort_indices = np.argsort(
        group_ids.astype(np.min_scalar_type(group_ids.max())), kind="stable"
    )
    elapsed = (ts - ts.min()).view(np.uint64)
    approx_key = (group_ids * 2.0 ** int(elapsed.max()).bit_length() + elapsed)[
        sort_indices
    ]
    key_order = np.argsort(approx_key, kind="stable")
    sort_indices = sort_indices[key_order]
    is_new_key = run_start_mask(approx_key[key_order])
    is_tied = ~(is_new_key & np.append(is_new_key[1:], True))
    tied_indices = sort_indices[is_tied]
    sort_indices[is_tied] = tied_indices[
        np.lexsort(
            [column[tied_indices] for column in reversed((group_ids, ts, *tiebreakers))]
        )
    ]
    return sort_indices


def _track_fixes_vectorized(
    feed: DataFrame,
    leg: Column | int,
    location_id: Column,
    summarize: Callable,
    output_schema: str,
    n_open_legs: int | None = None,
) -> DataFrame:
    """Vectorized `track_fixes`: `summarize` receives concatenated legs and their bounds, and returns a row per leg."""

    def update_legs(
        incoming: list[list], stored: list[list]
    ) -> Iterator[tuple[list[bytes], list[tuple]]]:
        buffers = [
            buffer
            for old, new in zip(stored, incoming)
            for buffer in (b"".join(old), b"".join(chain(*new)))
        ]
        all_fixes = np.frombuffer(b"".join(buffers), _FIX_DTYPE)
        sizes = np.array(list(map(len, buffers))) // _FIX_DTYPE.itemsize
        buffer_ids = np.arange(len(buffers)).repeat(sizes)
        # Each trip's stored buffer precedes its incoming buffer, so deduplication keeps the stored fix.
        distinct_indices = _argsort_distinct(
            buffer_ids >> 1, *(all_fixes[name] for name in FIX_SORT_COLUMNS)
        )
        fixes = all_fixes.take(distinct_indices)
        buffer_ids = buffer_ids[distinct_indices]
        bounds = (buffer_ids >> 1).searchsorted(np.arange(len(stored) + 1))
        rows = summarize(fixes, (buffer_ids & 1) == 1, bounds)
        fix_bytes = fixes.tobytes()
        for (start, end), stored_bytes, row in zip(
            pairwise((bounds * _FIX_DTYPE.itemsize).tolist()), buffers[::2], rows
        ):
            yield [fix_bytes[start:end]], (
                [row] if end - start > len(stored_bytes) else []
            )

    # Adding 0.0 normalizes -0.0 to 0.0, so equal fixes serialize to the same bytes.
    fixes = filter_valid_fixes(feed).withColumns(
        {axis: F.col(axis) + 0.0 for axis in AXES}
    )
    packed = _pack_fixes(fixes.withColumn("place", location_id.cast("bigint")), leg)
    return apply_stateful_update(
        packed,
        update_legs,
        output_schema,
        "fixes array<binary>",
        by_leg=True,
        n_open_legs=n_open_legs,
    )


def _pack_fixes(fixes: DataFrame, leg: Column | int) -> DataFrame:
    """Deduplicate `fixes` within each partition and pack them into one or a few binary rows per `order_id` and `leg`.

    An integer `leg` means a `time_bucket` of that many seconds. It is computed with one vectorized division, whereas
    Spark would do calendar arithmetic for every fix.
    """
    leg_micros = None if isinstance(leg, Column) else leg * MICROS_PER_SECOND
    if leg_micros == 0:
        raise ValueError("a leg cannot last zero seconds")

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_rows(batches):
            columns = [
                batch[name].to_numpy().view(_FIX_DTYPE[name])
                for name in _FIX_DTYPE.names
            ]
            legs = columns[0] // leg_micros if leg_micros else batch["leg"]
            keys = pa.record_batch({"order_id": batch["order_id"], "leg": legs})
            trip_ids, leg_ids = (
                key.dictionary_encode().indices.to_numpy() for key in keys.columns
            )
            group_ids = (
                pa.array(trip_ids * np.int64(len(batch)) + leg_ids)
                .dictionary_encode()
                .indices.to_numpy()
            )
            distinct_indices = _argsort_distinct(group_ids, *columns[:-1])
            words = np.column_stack(
                [column[distinct_indices].view("<i8") for column in columns]
            )
            starts = np.flatnonzero(run_start_mask(group_ids[distinct_indices]))
            offsets = (np.append(starts, len(words)) * _FIX_DTYPE.itemsize).astype(
                np.int32
            )
            packed = pa.Array.from_buffers(
                pa.binary(),
                len(starts),
                [None, pa.py_buffer(offsets), pa.py_buffer(words)],
            )
            yield keys.take(distinct_indices[starts]).append_column("fixes", packed)

    input_df = fixes if leg_micros else fixes.withColumn("leg", leg)
    return input_df.mapInArrow(
        pack_batches, "order_id string, leg bigint, fixes binary"
    )


def _argsort_distinct(*columns: np.ndarray) -> np.ndarray:
    """Return the indices from `argsort_by_group_and_time`, keeping only the first occurrence of each row."""
    sort_indices = argsort_by_group_and_time(*columns)
    return sort_indices[run_start_mask(*(column[sort_indices] for column in columns))]


def _serialize_leg(leg: LegSummary) -> bytes:
    moves = [struct.pack(_MOVE_FORMAT, *move) for move in zip(*leg[-3:])]
    return struct.pack(_LEG_FORMAT, *leg[:-3]) + b"".join(moves)


def _deserialize_leg(data: bytes) -> LegSummary:
    moves = struct.iter_unpack(_MOVE_FORMAT, data[struct.calcsize(_LEG_FORMAT) :])
    return LegSummary(*struct.unpack_from(_LEG_FORMAT, data), *zip(*moves))
