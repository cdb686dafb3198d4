"""A word-level FM-index for one shard, used to compute matching statistics (Ohlebusch, Gog and Kügel, 2010).

Each search step is vectorized across all query texts.
"""

import numpy as np

from tripgrid.llm.arrays import mark_run_starts, parent_indices


class BitVector:
    """A packed bit vector with cumulative popcounts for rank queries."""

    def __init__(self, bits: np.ndarray):
        self.words = np.packbits(
            np.pad(bits, (0, 64 - len(bits) % 64)), bitorder="little"
        ).view("<u8")
        self.ones_through = np.cumsum(np.bitwise_count(self.words), dtype=np.int32)
        self.n_bits, self.n_zeros = len(bits), len(bits) - int(self.ones_through[-1])

    def ones_before(self, positions: np.ndarray) -> np.ndarray:
        word_indices = positions >> 6
        return self.ones_through.take(word_indices) - np.bitwise_count(
            self.words.take(word_indices) >> (positions & 63).view(np.uint64)
        )


class HuffmanWaveletTree:
    """A Huffman-shaped wavelet tree over integers. Frequent values take fewer bits and have faster rank queries.

    The levels are laid out as a wavelet matrix (Claude, Navarro and Ordóñez, 2015).
    """

    def __init__(self, values: np.ndarray):
        self.lengths = _huffman_code_lengths(np.bincount(values))
        self.codes = _wavelet_matrix_codes(self.lengths)
        self.levels = []
        codes = self.codes[values]
        length_counts = np.bincount(
            self.lengths[values], minlength=self.lengths.max() + 1
        )
        for level in range(self.lengths.max()):
            bits = (codes >> level & 1).astype(bool)
            self.levels.append(BitVector(bits))
            codes = _stable_partition(codes, bits)[
                : len(codes) - length_counts[level + 1]
            ]

    def descend(self, values: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Map positions to the leaves of `values`. Two results for a value differ by its count between the positions."""
        order = np.argsort(self.lengths[values], kind="stable")
        values = values[order]
        sorted_positions = positions.take(order, axis=-1)
        leaf_positions = np.empty_like(positions)
        codes = self.codes[values]
        n_finished = np.cumsum(np.bincount(self.lengths[values]))
        for level, (bits, first_active) in enumerate(zip(self.levels, n_finished[:-1])):
            active = sorted_positions[..., first_active:]
            ones = bits.ones_before(active)
            active[...] = np.where(
                codes[first_active:] >> level & 1, bits.n_zeros + ones, active - ones
            )
        leaf_positions[..., order] = sorted_positions
        return leaf_positions


class OrderedWaveletTree:
    """A wavelet matrix over integers, most significant bit first, that supports range minimum queries."""

    def __init__(self, values: np.ndarray):
        self.levels = []
        for shift in reversed(range(int(values.max()).bit_length())):
            bits = (values >> shift & 1).astype(bool)
            self.levels.append(BitVector(bits))
            values = _stable_partition(values, bits)

    def least(self, ranges: np.ndarray) -> np.ndarray:
        """Return the minimum of each non-empty range. `ranges` holds a row of starts and a row of ends."""
        minimums = np.zeros(ranges.shape[1], np.int64)
        for bits in self.levels:
            ones = bits.ones_before(ranges)
            zeros = ranges - ones
            all_ones = zeros[0] == zeros[1]
            minimums = 2 * minimums + all_ones
            ranges = np.where(all_ones, bits.n_zeros + ones, zeros)
        return minimums


def _stable_partition(values: np.ndarray, bits: np.ndarray) -> np.ndarray:
    return np.concatenate([values.compress(~bits), values.compress(bits)])


def _huffman_code_lengths(weights: np.ndarray) -> np.ndarray:
    """Compute Huffman code lengths. Each round pairs up all trees weighing at most the sum of the two lowest weights."""
    tree_ids = np.arange(len(weights))
    lengths = np.zeros(len(weights), np.uint8)
    while len(weights) > 1:
        order = np.argsort(weights)
        weights = weights[order]
        tree_ids = np.argsort(order)[tree_ids]
        n_pairs = np.searchsorted(weights, weights[0] + weights[1], "right") // 2
        is_paired = tree_ids < 2 * n_pairs
        lengths += is_paired
        tree_ids = np.where(is_paired, tree_ids // 2, tree_ids - n_pairs)
        weights = np.concatenate(
            [weights[: 2 * n_pairs].reshape(-1, 2).sum(axis=1), weights[2 * n_pairs :]]
        )
    return lengths


def _wavelet_matrix_codes(lengths: np.ndarray) -> np.ndarray:
    """Assign prefix-free codes, LSB first. Codes ending at a level sort last there, so the next level is a prefix."""
    codes = np.zeros(len(lengths), np.int64)
    nodes = np.zeros(1, np.int64)
    for level in range(lengths.max()):
        children = np.concatenate([nodes, nodes | 1 << level])
        leaf_symbols = np.flatnonzero(lengths == level + 1)
        nodes, codes[leaf_symbols] = np.split(
            children, [len(children) - len(leaf_symbols)]
        )
    return codes


class FMIndex:
    """An index over sequences of word IDs, each tagged with a document rank. No text or suffix array is retained.

    One wavelet tree stores the compressed Burrows-Wheeler transform, and another stores the document of each suffix.
    The longest common prefix (LCP) array lets a search shorten its match by dropping words from the end.
    """

    def __init__(
        self, word_ids: np.ndarray, offsets: np.ndarray, documents: np.ndarray
    ):
        separator = int(word_ids.max()) + 1
        text = np.insert(word_ids, offsets[1:], separator)
        # Sort with a unique separator per text so that no common prefix extends past the end of a text.
        suffix_array, self.common = _build_suffix_array(
            np.insert(word_ids, offsets[1:], separator + np.arange(len(documents)))
        )
        self.transform = HuffmanWaveletTree(text[suffix_array - 1])
        self.documents = OrderedWaveletTree(
            documents.astype(np.int32)[
                parent_indices(np.diff(offsets) + 1)[suffix_array]
            ]
        )
        alphabet = np.arange(separator + 1)
        counts = np.bincount(text)
        self.leaf_to_row = (
            np.cumsum(counts)
            - counts
            - self.transform.descend(alphabet, np.zeros_like(alphabet))
        )
        self.shorter_before = _previous_smaller_indices(self.common)
        self.shorter_after = (
            len(text) - _previous_smaller_indices(self.common[::-1])[::-1]
        )

    def matching_statistics(
        self,
        word_ids: np.ndarray,
        offsets: np.ndarray,
        documents: np.ndarray,
        threshold: int = 1,
    ) -> np.ndarray:
        """Return the length of the longest match starting at each query word that occurs in a lower-ranked document.

        Uses backward search. A text is pruned once no remaining match can reach `threshold`, so shorter lengths may be
        reported as 0.
        """
        statistics = np.zeros(len(word_ids), np.int64)
        full_interval = np.array([[0], [len(self.common) - 1]])
        text_ids = np.arange(len(documents))
        positions = offsets[1:]
        lengths = np.zeros_like(text_ids)
        intervals = full_interval.repeat(len(text_ids), axis=1)
        while True:
            n_remaining = positions - offsets[text_ids]
            active = np.flatnonzero(
                (n_remaining > 0) & (n_remaining + lengths >= threshold)
            )
            if not len(active):
                return statistics
            text_ids = text_ids[active]
            positions = positions[active]
            lengths = lengths[active]
            intervals = intervals.take(active, axis=1)
            next_words = word_ids[positions - 1]
            extended = (
                self.transform.descend(next_words, intervals)
                + self.leaf_to_row[next_words]
            )
            matched = (extended[0] < extended[1]) & (
                self.documents.least(extended) < documents[text_ids]
            )
            # On a mismatch, retry from the parent LCP interval, or skip the word if the match is already empty.
            boundary = np.where(
                self.common[intervals[0]] >= self.common[intervals[1]],
                intervals[0],
                intervals[1],
            )
            parents = np.where(
                self.common[boundary] > 0,
                [self.shorter_before[boundary], self.shorter_after[boundary]],
                full_interval,
            )
            positions = positions - (matched | (lengths == 0))
            lengths = np.where(matched, lengths + 1, self.common[boundary])
            intervals = np.where(matched, extended, parents)
            statistics[positions[matched]] = lengths[matched]


def _build_suffix_array(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array and the zero-padded LCP array of length n + 1. The last symbol must be unique."""
    suffix_array = np.argsort(text)
    rank_levels = [text.astype(np.int32)]
    while True:
        ranks = rank_levels[-1]
        prefix_length = 2 ** (len(rank_levels) - 1)
        keys = ranks[suffix_array].astype(np.int64) << 32 | ranks.take(
            suffix_array + prefix_length, mode="clip"
        )
        order = np.argsort(keys, kind="stable")
        suffix_array = suffix_array[order]
        is_run_start = mark_run_starts(keys[order])
        if is_run_start.all():
            break
        rank_levels.append(np.empty_like(ranks))
        rank_levels[-1][suffix_array] = np.cumsum(is_run_start)
    lcp = np.zeros(len(text) - 1, np.int64)
    for level, ranks in reversed(list(enumerate(rank_levels))):
        lcp += (
            ranks[suffix_array[:-1] + lcp] == ranks[suffix_array[1:] + lcp]
        ) << level
    return suffix_array, np.pad(lcp, 1).astype(np.min_scalar_type(lcp.max(initial=0)))


def _previous_smaller_indices(values: np.ndarray) -> np.ndarray:
    """Return the index of the previous smaller value for each positive value. The first value must be 0."""
    previous = np.arange(-1, len(values) - 1)
    pending = np.flatnonzero(values)
    while len(pending):
        pending = pending[values[previous[pending]] >= values[pending]]
        previous[pending] = previous[previous[pending]]
    return previous.astype(np.int32)
