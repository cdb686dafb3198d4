"""Travel features: the number of cell boundaries a path crosses in each segment of an axis.

These counts distinguish paths with the same endpoints and extrema. Aligning two cells costs at least 1 per boundary
between them, and one such alignment accounts for at most two crossings that only one of the paths makes. The DTW cost
on an axis is therefore at least half the L1 distance between the two paths' counts.
"""

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

from tripgrid.functions.grid import AXES

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Each axis is split into segments of _SEGMENT_CELLS cells, which are assigned round-robin to _N_SEGMENTS fields.
_SEGMENT_CELLS, _N_SEGMENTS = 4, 6

TRAVEL_FIELDS = [
    f"travel_{segment}_{axis}" for segment in range(_N_SEGMENTS) for axis in AXES
]


def compute_travel(path: str) -> Column:
    """Return a struct of a path's `TRAVEL_FIELDS`. All are 0 if its cell arrays are null or empty."""
    fields = ", ".join(f"{name} bigint" for name in TRAVEL_FIELDS)
    return F.arrow_udf(_compute_travel_batch, f"struct<{fields}>")(
        *(F.col(path)[axis] for axis in AXES)
    )


def _compute_travel_batch(lat: pa.Array, lon: pa.Array) -> pa.Array:
    counts = [
        _count_crossings(paths, segment)
        for segment in range(_N_SEGMENTS)
        for paths in (lat, lon)
    ]
    return pa.StructArray.from_arrays(counts, TRAVEL_FIELDS)


def _count_crossings(paths: pa.Array, segment: int) -> np.ndarray:
    path_idx = np.repeat(
        np.arange(len(paths)), paths.value_lengths().fill_null(0).to_numpy()
    )
    cycles, remainder = np.divmod(
        paths.flatten().to_numpy().astype(np.int64), _SEGMENT_CELLS * _N_SEGMENTS
    )
    boundaries_below = cycles * _SEGMENT_CELLS + np.clip(
        remainder - segment * _SEGMENT_CELLS, 0, _SEGMENT_CELLS
    )
    crossings = np.abs(np.diff(boundaries_below)) * (np.diff(path_idx) == 0)
    return np.bincount(path_idx[1:], crossings, len(paths)).astype(np.int64)
