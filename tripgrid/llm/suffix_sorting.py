"""Deep-shallow suffix sorting (Manzini and Ferragina, 2004) of a single shard, vectorized across all groups."""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from tripgrid.llm.arrays import (
    lengths_to_offsets,
    mark_run_starts,
    parent_indices,
    run_offsets,
)
from tripgrid.llm.texts import sliding_uint64

SHALLOW_DEPTH = 24

_LEADING_ZEROS = np.array([8 - value.bit_length() for value in range(256)])


def sort_suffixes(
    data: np.ndarray, starts: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the suffixes of `data` at `starts` by their first `depth` bytes, breaking ties by start offset.

    Every suffix must be at least `depth` bytes long. Returns the suffix array and a mask of the entries that share
    their first `depth` bytes with the previous entry.
    """
    if not len(starts):
        return starts, np.zeros(0, bool)
    rng = np.random.default_rng(0)
    suffixes, ranks = _multikey_quicksort(data, starts, min(depth, SHALLOW_DEPTH), rng)
    sizes = np.diff(run_offsets(mark_run_starts(ranks)))
    if depth > SHALLOW_DEPTH and sizes.max() > 1:
        is_tied = np.repeat(sizes > 1, sizes)
        tries = _BlindTries(
            data,
            suffixes[is_tied] + SHALLOW_DEPTH,
            sizes[sizes > 1],
            depth - SHALLOW_DEPTH,
        )
        ranks[is_tied] += tries.ranks_in_groups(rng)
    sorted_keys = np.sort(ranks << 32 | suffixes)
    return sorted_keys & (2**32 - 1), ~mark_run_starts(sorted_keys >> 32)


def _multikey_quicksort(
    data: np.ndarray, suffixes: np.ndarray, depth: int, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffixes, with ties on the first `depth` bytes adjacent, and their ranks (number of smaller suffixes).

    After bucketing by the first two bytes, each group is partitioned three ways around a pivot, comparing eight bytes
    at a time. Only the partition equal to the pivot advances to the next eight bytes.
    """
    width = min(depth, 8)
    packed_bytes = sliding_uint64(data, ">u8").astype(np.uint64) & np.uint64(
        2**64 - 2 ** (64 - 8 * width)
    )
    buckets = (packed_bytes[suffixes] >> 48).astype(np.uint16)
    order = np.argsort(buckets, kind="stable")
    suffixes = suffixes[order]
    offsets = run_offsets(mark_run_starts(buckets[order]))
    ranks = offsets[:-1]
    sizes = np.diff(offsets)
    depths = np.zeros(len(offsets) - 1, np.int64)
    done_suffixes, done_ranks = [], []
    while len(sizes):
        groups = parent_indices(sizes)
        keys = packed_bytes[suffixes + np.minimum(depths, depth - width)[groups]]
        pivots = keys[
            lengths_to_offsets(sizes)[:-1]
            + (rng.random(len(sizes)) * sizes).astype(np.int64)
        ][groups]
        partitions = (keys >= pivots).view(np.uint8) + (keys > pivots)
        suffixes = suffixes[np.argsort(partitions, kind="stable")]
        partition_sizes = np.bincount(3 * groups + partitions, minlength=3 * len(sizes))
        n_less = partition_sizes[0::3]
        n_equal = partition_sizes[1::3]
        n_greater = partition_sizes[2::3]
        sizes = np.concatenate([n_less, n_equal, n_greater])
        ranks = np.concatenate([ranks, ranks + n_less, ranks + n_less + n_equal])
        depths = np.concatenate([depths, depths + 8, depths])
        done = (sizes < 2) | (depths >= depth)
        is_ranked = np.repeat(done, sizes)
        finished = np.flatnonzero(done & (sizes > 0))
        active = np.flatnonzero(~done)
        done_suffixes.append(suffixes[is_ranked])
        done_ranks.append(np.repeat(ranks[finished], sizes[finished]))
        suffixes = suffixes[~is_ranked]
        ranks = ranks[active]
        sizes = sizes[active]
        depths = depths[active]
    return np.concatenate(done_suffixes), np.concatenate(done_ranks)


class _BlindTries:
    """One binary trie per group of equal-length strings, where each node stores only its branching bit position.

    Slot g holds the root of group g. Node n is created when string n is inserted, and its children occupy the two
    slots starting at `n_groups + 2 * n`. A slot holds a node index or, for a leaf, the bitwise complement of a string
    index.
    """

    def __init__(
        self, data: np.ndarray, starts: np.ndarray, sizes: np.ndarray, length: int
    ):
        self.data = data
        self.starts = starts
        self.sizes = sizes
        self.length = length
        self.n_groups = len(sizes)
        self.slots = np.concatenate(
            [~lengths_to_offsets(sizes)[:-1], np.zeros(2 * len(starts), np.int64)]
        )
        self.branch_bits = np.zeros(len(starts), np.int64)

    def ranks_in_groups(self, rng: np.random.Generator) -> np.ndarray:
        """Insert all strings and return, for each one, the number of smaller strings in its group."""
        leaf_ids = np.arange(len(self.starts))
        groups = parent_indices(self.sizes)
        pending = np.flatnonzero(~mark_run_starts(groups))
        slots = groups[pending]
        while len(pending):
            leaves = ~self.slots[
                self._descend(pending, slots, np.full(len(pending), 8 * self.length))
            ]
            bits = self._first_difference(pending, leaves)
            is_duplicate = bits < 0
            leaf_ids[pending[is_duplicate]] = leaves[is_duplicate]
            # Only one node can be inserted per slot in each pass. Choosing it at random keeps the number of passes low.
            remaining = rng.permutation(np.flatnonzero(~is_duplicate))
            pending = pending[remaining]
            bits = bits[remaining]
            slots = self._descend(pending, slots[remaining], bits)
            selected = np.unique(slots, return_index=True)[1]
            self._branch(pending[selected], slots[selected], bits[selected])
            pending = np.delete(pending, selected)
            slots = np.delete(slots, selected)
        return self._strings_before(np.bincount(leaf_ids))[leaf_ids]

    def _bit(self, strings: np.ndarray, bits: np.ndarray) -> np.ndarray:
        return self.data[self.starts[strings] + (bits >> 3)] >> (7 - (bits & 7)) & 1

    def _descend(
        self, strings: np.ndarray, slots: np.ndarray, bit_limits: np.ndarray
    ) -> np.ndarray:
        """Walk each string down to a leaf or a node at or past its bit limit, testing only the branching bits."""
        slots, active = slots.copy(), np.arange(len(slots))
        while len(active):
            nodes = self.slots[slots[active]]
            can_descend = (nodes >= 0) & (self.branch_bits[nodes] < bit_limits[active])
            active = active[can_descend]
            nodes = nodes[can_descend]
            slots[active] = (
                self.n_groups
                + 2 * nodes
                + self._bit(strings[active], self.branch_bits[nodes])
            )
        return slots

    def _first_difference(self, strings: np.ndarray, others: np.ndarray) -> np.ndarray:
        """Return the position of the first differing bit for each pair of strings, or -1 if they are equal."""
        windows = sliding_window_view(self.data, self.length)
        bits = []
        for start in range(0, len(strings), 4096):
            left, right = (
                windows[self.starts[ids[start : start + 4096]]]
                for ids in (strings, others)
            )
            rows = np.arange(len(left))
            byte_offsets = (left != right).argmax(axis=1)
            difference = left[rows, byte_offsets] ^ right[rows, byte_offsets]
            bits.append(
                np.where(
                    difference > 0, 8 * byte_offsets + _LEADING_ZEROS[difference], -1
                )
            )
        return np.concatenate(bits)

    def _branch(self, strings: np.ndarray, slots: np.ndarray, bits: np.ndarray) -> None:
        children = self.n_groups + 2 * strings
        sides = self._bit(strings, bits)
        self.slots[children + sides], self.slots[children + 1 - sides] = (
            ~strings,
            self.slots[slots],
        )
        self.slots[slots], self.branch_bits[strings] = strings, bits

    def _strings_before(self, leaf_counts: np.ndarray) -> np.ndarray:
        """Return the number of strings to the left of each leaf in its trie, given the string count per leaf."""
        levels, level = [], np.arange(self.n_groups)
        while len(level):
            internal = level[self.slots[level] >= 0]
            left = self.n_groups + 2 * self.slots[internal]
            levels.append((internal, left))
            level = np.concatenate([left, left + 1])
        leaves = np.flatnonzero(self.slots < 0)
        subtree_sizes, ranks = np.zeros((2, len(self.slots)), np.int32)
        subtree_sizes[leaves] = leaf_counts[~self.slots[leaves]]
        for internal, left in reversed(levels):
            subtree_sizes[internal] = subtree_sizes[left] + subtree_sizes[left + 1]
        for internal, left in levels:
            ranks[left], ranks[left + 1] = (
                ranks[internal],
                ranks[internal] + subtree_sizes[left],
            )
        leaf_ranks = np.zeros(len(self.starts), np.int64)
        leaf_ranks[~self.slots[leaves]] = ranks[leaves]
        return leaf_ranks
