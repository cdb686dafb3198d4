"""Gap-based sessionization of the live feed."""

import sys
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import chain
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from tripgrid.functions.grid import CELLS_PER_DEGREE, cell_index
from tripgrid.functions.measures import MICROS_PER_SECOND
from tripgrid.operators.packing import run_start_mask
from tripgrid.operators.validation import filter_valid_fixes
from tripgrid.streaming import state
from tripgrid.streaming.job import StreamJob
from tripgrid.streaming.state import diff_rows, rebatch_rows, argsort_by_group_and_time

cloudpickle.register_pickle_by_value(sys.modules[__name__])

_SESSION_SCHEMA = "start_ts bigint, end_ts bigint, n_fixes bigint"
_CHANGE_LOG_SCHEMA = state.change_log_schema(f"{_SESSION_SCHEMA}, n_cells bigint")

# Cell IDs are row-major over the global grid. A partial session stores them as offsets from its lowest ID, because
# small integers transfer much faster between the state store and Python.
_PARTIAL_SESSION_SCHEMA = f"{_SESSION_SCHEMA}, lowest_cell bigint, cells array<bigint>"
_N_ROWS = 180 * CELLS_PER_DEGREE + 1
_N_COLUMNS = 360 * CELLS_PER_DEGREE + 1


class TripSessions(StreamJob):
    """Groups each trip's fixes into sessions in which consecutive fixes are at most `max_gap_seconds` apart.

    Spark's session windows drop data behind the watermark, whereas here an arbitrarily late fix can still merge two
    sessions. Each task first pre-aggregates its fixes into partial sessions, which later fixes can merge but never
    split. A trip's state therefore holds only each session's aggregates and distinct cells, regardless of fix count.
    """

    def __init__(self, spark: SparkSession, folder: str, max_gap_seconds: int = 300):
        super().__init__(spark, folder)
        self.gap = max_gap_seconds

    def steps(self, feed: DataFrame) -> Iterator[DataStreamWriter]:
        max_gap_micros = self.gap * MICROS_PER_SECOND

        def update_sessions(
            incoming: list[list], stored: list[tuple]
        ) -> tuple[list[tuple], list[tuple]]:
            merged = _merge_partial_sessions(chain(stored, incoming), max_gap_micros)
            before, after = (
                [(*session[:3], len(session[-1])) for session in sessions]
                for sessions in (stored, merged)
            )
            return merged, diff_rows(
                sum(n_fixes for _, _, n_fixes, _ in after), before, after
            )

        partial_sessions = _build_partial_sessions(
            filter_valid_fixes(feed), max_gap_micros
        )
        state_schema = f"sessions array<struct<{_PARTIAL_SESSION_SCHEMA}>>"
        yield self.append_to(
            "session_changes",
            state.apply_stateful_update(
                partial_sessions,
                partial(map, update_sessions),
                _CHANGE_LOG_SCHEMA,
                state_schema,
            ),
        )

    def result(self) -> DataFrame:
        sessions = state.resolve_change_log(
            self.read("session_changes", _CHANGE_LOG_SCHEMA), "start_ts"
        )
        return state.micros_to_timestamps(sessions, "start_ts", "end_ts")


def _build_partial_sessions(fixes: DataFrame, max_gap_micros: int) -> DataFrame:
    """Pre-aggregate each partition's fixes into partial sessions per trip, splitting at gaps over `max_gap_micros`."""

    def sessionize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_rows(batches):
            trip_ids = batch["order_id"].dictionary_encode().indices.to_numpy()
            ts = batch["ts"].to_numpy().view(np.int64)
            sort_indices = argsort_by_group_and_time(trip_ids, ts)
            ts = ts[sort_indices]
            cell_ids = batch["cell"].to_numpy()[sort_indices]
            is_session_start = run_start_mask(trip_ids[sort_indices]) | np.append(
                True, np.diff(ts).view(np.uint64) > max_gap_micros
            )
            starts = np.flatnonzero(is_session_start)
            ends = np.flatnonzero(np.roll(is_session_start, -1))
            session_cell_keys = (is_session_start.cumsum() - 1) * (
                _N_ROWS * _N_COLUMNS
            ) + cell_ids
            session_cell_keys = np.sort(
                session_cell_keys[run_start_mask(session_cell_keys)]
            )
            session_ids, cell_ids = np.divmod(
                session_cell_keys[run_start_mask(session_cell_keys)],
                _N_ROWS * _N_COLUMNS,
            )
            bounds = session_ids.searchsorted(np.arange(len(starts) + 1))
            base_cells = cell_ids[bounds[:-1]]
            aggregates = {
                "start_ts": ts[starts],
                "end_ts": ts[ends],
                "n_fixes": ends - starts + 1,
            }
            cell_columns = {
                "lowest_cell": base_cells,
                "cells": pa.ListArray.from_arrays(
                    bounds, cell_ids - base_cells[session_ids]
                ),
            }
            yield pa.record_batch(
                {
                    "order_id": batch["order_id"].take(sort_indices[starts]),
                    **aggregates,
                    **cell_columns,
                }
            )

    grid_row = cell_index("lat").cast("bigint") + _N_ROWS // 2
    grid_column = cell_index("lon") + _N_COLUMNS // 2
    with_cell_ids = fixes.select(
        "order_id", "ts", (grid_row * _N_COLUMNS + grid_column).alias("cell")
    )
    return with_cell_ids.mapInArrow(
        sessionize, f"order_id string, {_PARTIAL_SESSION_SCHEMA}"
    )


def _merge_partial_sessions(
    partial_sessions: Iterable[Sequence], max_gap_micros: int
) -> list[tuple]:
    """Merge a trip's partial sessions that overlap or are at most `max_gap_micros` apart."""
    sessions, max_end_ts = [], -np.inf
    for partial_session in sorted(partial_sessions, key=itemgetter(0)):
        if partial_session[0] - max_end_ts > max_gap_micros:
            sessions.append([])
        sessions[-1].append(partial_session)
        max_end_ts = max(max_end_ts, partial_session[1])
    return [
        tuple(parts[0]) if len(parts) == 1 else _combine_into_session(parts)
        for parts in sessions
    ]


def _combine_into_session(partial_sessions: list[Sequence]) -> tuple:
    starts, ends, counts, base_cells, cell_offsets = zip(*partial_sessions)
    min_cell = min(base_cells)
    cells = {
        base - min_cell + offset
        for base, offsets in zip(base_cells, cell_offsets)
        for offset in offsets
    }
    return min(starts), max(ends), sum(counts), min_cell, sorted(cells)
