"""Arrow UDF for nearest-neighbor search by dynamic time warping (DTW) distance within a bounded block of paths.

Two lower bounds, applied cheapest first, prune most pairs before exact distances are computed for the rest.
"""

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

from tripgrid.functions.warping import Sequences, pair_costs

cloudpickle.register_pickle_by_value(sys.modules[__name__])

_N_INITIAL_CANDIDATES = 4
_PAIRS_PER_BATCH = 2**20
_MIN_PAIRS_FOR_PRUNING = 64


def nearest_in_block(queries: Column, items: Column) -> Column:
    """Return each query's nearest items, if any, with a distance greater than 0 and at most the query's `bound`.

    Both arguments must be non-empty arrays of structs with `id` and non-empty `lat` and `lon`.
    """
    return F.arrow_udf(
        _search_batch, "array<struct<query_id string, item_id string, distance bigint>>"
    )(queries, items)


def _search_batch(query_lists: pa.Array, item_lists: pa.Array) -> pa.Array:
    n_pairs = (
        query_lists.value_lengths().to_numpy().astype(np.int64)
        * item_lists.value_lengths().to_numpy()
    )
    chunk_ids = np.cumsum(n_pairs) // _PAIRS_PER_BATCH
    chunk_masks = (chunk_ids == chunk_id for chunk_id in np.unique(chunk_ids))
    return pa.concat_arrays(
        [
            _search_blocks(query_lists.filter(mask), item_lists.filter(mask))
            for mask in chunk_masks
        ]
    )


def _search_blocks(query_lists: pa.Array, item_lists: pa.Array) -> pa.Array:
    queries = query_lists.flatten()
    items = item_lists.flatten()
    axes = [
        (Sequences.of(queries.field(axis)), Sequences.of(items.field(axis)))
        for axis in ("lat", "lon")
    ]
    upper_bound = queries.field("bound").to_numpy().copy()
    query_ends, item_ends = (
        np.cumsum(lists.value_lengths().to_numpy())
        for lists in (query_lists, item_lists)
    )

    candidates = []
    for rows, columns in zip(
        *(np.split(np.arange(ends[-1]), ends[:-1]) for ends in (query_ends, item_ends))
    ):
        lower_bound = np.zeros((len(rows), len(columns)))
        if lower_bound.size >= _MIN_PAIRS_FOR_PRUNING:
            lower_bound = sum(
                _value_lower_bounds(left.take(rows), right.take(columns))
                for left, right in axes
            )
        order = np.argsort(lower_bound, axis=1)
        lower_bound = np.take_along_axis(lower_bound, order, axis=1)
        row, rank = np.nonzero(lower_bound <= upper_bound[rows, None])
        candidates.append(
            (
                rows[row],
                columns[order[row, rank]],
                lower_bound[row, rank],
                rank < _N_INITIAL_CANDIDATES,
            )
        )
    query_idx, item_idx, lower_bound, is_initial = map(np.concatenate, zip(*candidates))

    def compute_costs(
        axis_seqs: list[tuple[Sequences, Sequences]], pairs: np.ndarray
    ) -> np.ndarray:
        return sum(
            pair_costs(left.take(query_idx[pairs]), right.take(item_idx[pairs]))
            for left, right in axis_seqs
        )

    def evaluate_pairs(pairs: np.ndarray) -> None:
        distance[pairs] = compute_costs(axes, pairs)
        nonzero_pairs = pairs[distance[pairs] > 0]
        np.minimum.at(upper_bound, query_idx[nonzero_pairs], distance[nonzero_pairs])

    distance = np.zeros(len(query_idx), np.int64)
    evaluate_pairs(np.flatnonzero(is_initial))
    # Dropping consecutive duplicates never increases the DTW cost and shrinks the cost matrix to about a quarter.
    remaining = np.flatnonzero(~is_initial & (lower_bound <= upper_bound[query_idx]))
    deduped_axes = [
        (_drop_consecutive_duplicates(left), _drop_consecutive_duplicates(right))
        for left, right in axes
    ]
    evaluate_pairs(
        remaining[
            compute_costs(deduped_axes, remaining) <= upper_bound[query_idx[remaining]]
        ]
    )

    best = np.flatnonzero((distance > 0) & (distance == upper_bound[query_idx]))
    result = (
        queries.field("id").take(query_idx[best]),
        items.field("id").take(item_idx[best]),
        pa.array(distance[best]),
    )
    offsets = np.append(0, np.searchsorted(query_idx[best], query_ends))
    return pa.ListArray.from_arrays(
        offsets, pa.StructArray.from_arrays(result, ["query_id", "item_id", "distance"])
    )


def _value_lower_bounds(left: Sequences, right: Sequences) -> np.ndarray:
    """Compute pairwise DTW lower bounds by aligning endpoints and matching interior cells to their nearest values."""
    cells = [side.padded(slice(None), np.int64) for side in (left, right)]
    values = np.union1d(*cells)
    interior_counts, squared_gaps = [], []
    for side, padded in zip((left, right), cells):
        bins = np.searchsorted(values, padded) + len(values) * np.arange(
            len(side.lengths)
        )
        is_interior = np.arange(1, len(padded))[:, None] < side.lengths - 1
        interior_hist, full_hist = (
            np.bincount(bin_ids, minlength=len(values) * len(side.lengths)).reshape(
                -1, len(values)
            )
            for bin_ids in (bins[1:][is_interior], bins.ravel())
        )
        below = np.maximum.accumulate(np.where(full_hist, values, -np.inf), axis=1)
        above = np.minimum.accumulate(
            np.where(full_hist, values, np.inf)[:, ::-1], axis=1
        )[:, ::-1]
        interior_counts.append(interior_hist.astype(float))
        squared_gaps.append(np.minimum(values - below, above - values) ** 2)
    first_cost, last_cost = (
        (cells[0][end, :, None] - cells[1][end]) ** 2 for end in (0, -1)
    )
    interior_cost = np.maximum(
        interior_counts[0] @ squared_gaps[1].T, squared_gaps[0] @ interior_counts[1].T
    )
    return first_cost + last_cost * (left.lengths[:, None] > 1) + interior_cost


def _drop_consecutive_duplicates(sequences: Sequences) -> Sequences:
    keep_mask = np.append(True, sequences.values[1:] != sequences.values[:-1])
    keep_mask[sequences.starts] = True
    offsets = np.append(np.cumsum(keep_mask)[sequences.starts] - 1, keep_mask.sum())
    return Sequences.of(pa.ListArray.from_arrays(offsets, sequences.values[keep_mask]))
