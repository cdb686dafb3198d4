"""Convert a trip's fixes to the sequence of cells it visits, without producing a sorted row per fix."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tripgrid.functions.grid import AXES, CELLS_PER_DEGREE
from tripgrid.operators.ordering import OrderedGroups
from tripgrid.operators.packing import (
    GroupBatch,
    map_groups,
    positions_in_runs,
    run_start_mask,
)
from tripgrid.operators.validation import FIX_SORT_COLUMNS

_ENDPOINTS = ("first", "last")


def split_into_segments(fixes: OrderedGroups, max_cells: int) -> DataFrame:
    """Split each whole trip or slice into segments of up to `max_cells` cells, with a 0-based index in `stretch`.

    Each segment has `n_fixes` (including duplicates), its `first_` and `last_` fix, and `lat` and `lon` arrays holding
    its starting cell and each cell it enters. `closes` is true for the last segment of a trip or slice.
    """

    def split_batch(batch: GroupBatch) -> pa.RecordBatch:
        columns, n_rows = batch.columns, len(batch.group)
        cells = {
            axis: (columns[axis] * float(CELLS_PER_DEGREE)).astype(np.int32)
            for axis in AXES
        }
        entry_rows = np.flatnonzero(run_start_mask(batch.group, *cells.values()))
        segment_ids, positions = np.divmod(
            positions_in_runs(batch.group[entry_rows]), max_cells
        )
        offsets = np.append(np.flatnonzero(positions == 0), len(entry_rows))
        first_rows = entry_rows[offsets[:-1]]
        last_rows = np.append(first_rows[1:], n_rows) - 1
        return batch.rows(
            first_rows,
            stretch=segment_ids[offsets[:-1]],
            closes=np.roll(run_start_mask(batch.group[first_rows]), -1),
            n_fixes=(
                np.add.reduceat(columns["copies"], first_rows)
                if "copies" in columns
                else last_rows - first_rows + 1
            ),
            **{
                f"{endpoint}_{name}": columns[name][indices]
                for endpoint, indices in zip(_ENDPOINTS, (first_rows, last_rows))
                for name in FIX_SORT_COLUMNS
            },
            **{
                axis: pa.ListArray.from_arrays(offsets, cells[axis][entry_rows])
                for axis in AXES
            },
        )

    endpoint_fields = ", ".join(
        f"{endpoint}_{name} {dtype}"
        for endpoint in _ENDPOINTS
        for name, dtype in fixes.rows.select(*FIX_SORT_COLUMNS).dtypes
    )
    schema = f"stretch bigint, closes boolean, n_fixes bigint, {endpoint_fields}, lat array<int>, lon array<int>"
    return map_groups(
        fixes, split_batch, schema, ["copies"] if fixes.has_copies else []
    )
