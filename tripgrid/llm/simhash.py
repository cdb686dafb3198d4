"""SimHash fingerprints (Charikar, 2002) and multi-index Hamming search (Norouzi, Punjani and Fleet, 2012)."""

import numpy as np

from tripgrid.llm.arrays import join_sorted

_N_BLOCKS, _BLOCK_BITS = 4, 16
_PROBE_BATCH_SIZE = 2**19


def simhashes(hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute the bitwise majority of each range of 64-bit `hashes`, using prefix sums shared by all ranges."""
    bit_counts = np.zeros((len(hashes) + 1, 64), np.int32)
    np.cumsum(
        np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64),
        axis=0,
        dtype=np.int32,
        out=bit_counts[1:],
    )
    return np.packbits(
        2 * (bit_counts[ends] - bit_counts[starts]) > (ends - starts)[:, None]
    ).view(np.uint64)


class HammingIndex:
    """Index for finding all fingerprints in a group within Hamming distance `radius` of a query.

    Fingerprints are split into four blocks. By the pigeonhole principle, two fingerprints within the radius differ by
    at most a quarter of it in some block, so probing that neighborhood of each block gives no false negatives.
    """

    def __init__(self, fingerprints: np.ndarray, groups: np.ndarray, radius: int):
        self.fingerprints = fingerprints
        self.radius = radius
        self.flips = np.flatnonzero(
            np.bitwise_count(np.arange(2**_BLOCK_BITS)) <= radius // _N_BLOCKS
        )
        blocks = _split_into_blocks(fingerprints)
        self.occupied = (
            np.bincount(blocks.ravel(), minlength=_N_BLOCKS << _BLOCK_BITS) > 0
        )
        keys = (groups[:, None] << 32 | blocks).ravel()
        order = np.argsort(keys)
        self.keys = keys[order]
        self.members = order // _N_BLOCKS

    def near(
        self, queries: np.ndarray, group: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the query index, fingerprint index and Hamming distance of every pair within the radius."""
        pairs = [np.zeros(0, np.int64)]
        n_probes = _N_BLOCKS * len(self.flips)
        for start in range(0, len(queries), step := _PROBE_BATCH_SIZE // n_probes):
            probes = (
                _split_into_blocks(queries[start : start + step])[:, :, None]
                ^ self.flips
            ).ravel()
            candidate_probes = np.flatnonzero(self.occupied.take(probes))
            hits, key_idx = join_sorted(
                self.keys, group << 32 | probes[candidate_probes]
            )
            query_idx = start + candidate_probes[hits] // n_probes
            member_idx = self.members[key_idx]
            within_radius = (
                np.bitwise_count(queries[query_idx] ^ self.fingerprints[member_idx])
                <= self.radius
            )
            pairs.append(
                np.unique(query_idx[within_radius] << 32 | member_idx[within_radius])
            )
        query_idx, member_idx = np.divmod(np.concatenate(pairs), 2**32)
        return (
            query_idx,
            member_idx,
            np.bitwise_count(queries[query_idx] ^ self.fingerprints[member_idx]),
        )


def _split_into_blocks(fingerprints: np.ndarray) -> np.ndarray:
    """Split each fingerprint into blocks, tagging each block with its index in the high bits."""
    return (
        fingerprints.view(np.uint16).reshape(-1, _N_BLOCKS)
        | np.arange(_N_BLOCKS) << _BLOCK_BITS
    )
