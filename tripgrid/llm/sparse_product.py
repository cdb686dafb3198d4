"""Multiply two blocks of a sparse incidence matrix and reduce the product to edges between similar rows."""

from collections.abc import Iterator
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tripgrid.llm.arrays import (
    mark_run_starts,
    lookup_sorted,
    parent_indices,
    concat_ranges,
    run_offsets,
    slices_by_weight,
)
from tripgrid.llm.components import union_sets, build_star_edges

TILE_ROWS = 256
_PANEL_COLUMNS = 2048
_PAIRS_AT_ONCE = 2**18

# A column is multiplied as a dense vector if it contributes to more than this fraction of a tile's cells.
_DENSE_SHARE = 1 / 128


class Strip(NamedTuple):
    """Rows sorted by set size, in CSC layout: `columns[i]` has its entries in `rows[bounds[i]:bounds[i + 1]]`."""

    ids: np.ndarray
    sizes: np.ndarray
    columns: np.ndarray
    bounds: np.ndarray
    rows: np.ndarray

    def entries(self, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the row index and the index into `places` of each entry in the columns at `places`."""
        counts = self.bounds[places + 1] - self.bounds[places]
        return self.rows[concat_ranges(self.bounds[places], counts)], parent_indices(
            counts
        )

    def is_too_small_for(self, other: "Strip", threshold: Fraction) -> bool:
        """Return whether this strip's largest set is smaller than `threshold` times the smallest set in `other`."""
        return (
            self.sizes[-1] * threshold.denominator
            < other.sizes[0] * threshold.numerator
        )

    def dense(self, places: np.ndarray) -> np.ndarray:
        panel = np.zeros((len(self.ids), len(places)), np.float32)
        panel[self.entries(places)] = 1
        return panel


def build_spanning_edges(
    left: pa.Table, right: pa.Table, threshold: Fraction
) -> pa.Table:
    """Build star edges that connect all left and right rows with a Jaccard similarity of at least `threshold`.

    Each row has a `doc_id`, the `size` of its set and its shared `columns`.
    """
    nodes = np.union1d(left["doc_id"].to_numpy(), right["doc_id"].to_numpy())
    roots = np.arange(len(nodes))
    for endpoints in _iter_edges_by_tile(left, right, nodes, threshold):
        roots = union_sets(roots, *endpoints)
    return build_star_edges(nodes, roots)


def count_similar_pairs(
    left: pa.Table, right: pa.Table, threshold: Fraction
) -> pa.Table:
    """Count the edges from a left row to a right row with a larger id.

    Each edge is counted at both endpoints, weighted by the other endpoint's `n_copies`.
    """
    ids, n_copies = (
        np.append(left[name].to_numpy(), right[name].to_numpy())
        for name in ("doc_id", "n_copies")
    )
    nodes, first_indices = np.unique(ids, return_index=True)
    n_copies = n_copies[first_indices]
    n_links = np.zeros(len(nodes), np.int64)
    for src, dst in _iter_edges_by_tile(left, right, nodes, threshold):
        smaller, larger = src[src < dst], dst[src < dst]
        np.add.at(n_links, smaller, n_copies[larger])
        np.add.at(n_links, larger, n_copies[smaller])
    return pa.table({"doc_id": nodes, "n_links": n_links})


def _iter_edges_by_tile(
    left: pa.Table, right: pa.Table, nodes: np.ndarray, threshold: Fraction
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each tile's pairs that meet the Jaccard `threshold`, as indices into the sorted ids in `nodes`."""
    right_strips = _split_into_strips(right)
    for left_strip in _split_into_strips(left):
        for right_strip in right_strips:
            if left_strip.is_too_small_for(
                right_strip, threshold
            ) or right_strip.is_too_small_for(left_strip, threshold):
                continue
            min_scaled_overlap = threshold.numerator * (
                left_strip.sizes[:, None] + right_strip.sizes
            )
            left_rows, right_rows = np.nonzero(
                overlaps(left_strip, right_strip)
                * (threshold.numerator + threshold.denominator)
                >= min_scaled_overlap
            )
            yield np.searchsorted(nodes, left_strip.ids)[left_rows], np.searchsorted(
                nodes, right_strip.ids
            )[right_rows]


def overlaps(left: Strip, right: Strip) -> np.ndarray:
    """Count the columns that each left row shares with each right row."""
    counts = np.zeros((len(left.ids), len(right.ids)), np.int64)
    left_idx, right_idx = lookup_sorted(right.columns, left.columns)
    n_pairs = np.diff(left.bounds)[left_idx] * np.diff(right.bounds)[right_idx]
    is_dense = n_pairs > _DENSE_SHARE * counts.size
    dense = np.flatnonzero(is_dense)
    sparse = np.flatnonzero(~is_dense)
    for start in range(0, len(dense), _PANEL_COLUMNS):
        panel = dense[start : start + _PANEL_COLUMNS]
        counts += (
            left.dense(left_idx[panel]) @ right.dense(right_idx[panel]).T
        ).astype(np.int64)
    for chunk in slices_by_weight(n_pairs[sparse], _PAIRS_AT_ONCE):
        left_rows, columns = left.entries(left_idx[sparse[chunk]])
        right_rows, entries = right.entries(right_idx[sparse[chunk]][columns])
        counts += np.bincount(
            left_rows[entries] * len(right.ids) + right_rows, minlength=counts.size
        ).reshape(counts.shape)
    return counts


def _split_into_strips(rows: pa.Table) -> list[Strip]:
    strips = []
    for batch in rows.sort_by("size").combine_chunks().to_batches(TILE_ROWS):
        columns = batch["columns"].flatten().to_numpy()
        order = np.argsort(columns, kind="stable")
        bounds = run_offsets(mark_run_starts(columns[order]))
        row_indices = parent_indices(batch["columns"].value_lengths().to_numpy())[order]
        ids = batch["doc_id"].to_numpy()
        sizes = batch["size"].to_numpy()
        strips.append(
            Strip(ids, sizes, columns[order[bounds[:-1]]], bounds, row_indices)
        )
    return strips
