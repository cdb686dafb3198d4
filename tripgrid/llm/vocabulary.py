"""A byte-level BPE vocabulary that encodes pre-tokens to token ids and decodes ids back to bytes."""

import base64
import heapq
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tripgrid.llm.arrays import to_list_array, lengths_to_offsets, lookup_sorted
from tripgrid.llm.texts import ByteSequences

_NO_MERGE = 2**30

# Longer pre-tokens are merged with a heap, since one pass per merge would take quadratic time.
_SHORT_BYTES = 64


class Vocabulary(NamedTuple):
    """BPE lookup tables: token bytes by rank, rank by byte, and sorted rank `pairs` with their `merged` ranks."""

    tokens: pa.Array
    byte_ranks: np.ndarray
    pairs: np.ndarray
    merged: np.ndarray

    @staticmethod
    def read(path: str) -> "Vocabulary":
        """Load a local file with one base64 token and its rank per line. Executors do not need the file."""
        with open(path, "rb") as lines:
            fields = [line.split() for line in lines if line.strip()]
        return Vocabulary.of(
            {base64.b64decode(token): int(rank) for token, rank in fields}
        )

    @staticmethod
    def of(ranks: dict[bytes, int]) -> "Vocabulary":
        if any(bytes([value]) not in ranks for value in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a rank for every single byte"
            )
        by_rank = {rank: token for token, rank in ranks.items()}
        merges = sorted(
            (ranks[token[:split]] << 32 | ranks[token[split:]], rank)
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        )
        tokens = pa.array(
            [by_rank.get(rank) for rank in range(max(by_rank) + 1)], pa.binary()
        )
        byte_ranks = np.array([ranks[bytes([value])] for value in range(256)])
        return Vocabulary(
            tokens, byte_ranks, *np.array(merges, np.int64).reshape(-1, 2).T.copy()
        )

    def encode(self, pre_tokens: pa.ListArray) -> pa.ListArray:
        """Encode each list of pre-tokens to ids. Distinct pre-tokens are merged once, unless already in the vocabulary."""
        dict_encoded = pre_tokens.flatten().cast(pa.binary()).dictionary_encode()
        distinct = dict_encoded.dictionary
        ranks = pc.index_in(distinct, self.tokens).fill_null(-1).to_numpy()
        is_long = pc.binary_length(distinct).to_numpy() > _SHORT_BYTES
        vocab_idx, short_idx, long_idx = map(
            np.flatnonzero, (ranks >= 0, (ranks < 0) & ~is_long, (ranks < 0) & is_long)
        )
        parts = [
            (vocab_idx, to_list_array(np.arange(len(vocab_idx) + 1), ranks[vocab_idx])),
            *self._merge_in_step(short_idx, ByteSequences(distinct.take(short_idx))),
            (
                long_idx,
                pa.array(
                    map(self._merge_by_heap, distinct.take(long_idx).to_pylist()),
                    pa.list_(pa.int32()),
                ),
            ),
        ]
        positions = np.argsort(
            np.concatenate([indices for indices, _ in parts]), kind="stable"
        )
        ids = pa.concat_arrays([id_lists for _, id_lists in parts]).take(
            positions[dict_encoded.indices.to_numpy()]
        )
        return to_list_array(
            ids.offsets.to_numpy()[
                lengths_to_offsets(pre_tokens.value_lengths().to_numpy())
            ],
            ids.values,
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of ids to bytes, or to null if the list is null or contains a null or unknown id."""
        values = ids.flatten().fill_null(-1).to_numpy()
        tokens = self.tokens.take(
            pa.array(values, mask=(values < 0) | (values >= len(self.tokens)))
        )
        joined = pc.binary_join(
            to_list_array(
                lengths_to_offsets(ids.value_lengths().fill_null(0).to_numpy()), tokens
            ),
            b"",
        )
        return pc.if_else(ids.is_valid(), joined, None)

    def _rank_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        ranks = np.full(len(left), _NO_MERGE)
        found, positions = lookup_sorted(self.pairs, left << 32 | right)
        ranks[found] = self.merged[positions]
        return ranks

    def _merge_in_step(
        self, indices: np.ndarray, pre_tokens: ByteSequences
    ) -> list[tuple[np.ndarray, pa.ListArray]]:
        """Apply BPE merges to all pre-tokens in vectorized passes.

        Each pass merges the leftmost lowest-ranked pair in every pre-token and emits those with no merges left.
        """
        ids = self.byte_ranks[pre_tokens.data]
        sizes = np.diff(pre_tokens.bounds)
        finished = []
        ranks = self._rank_of(ids, np.roll(ids, -1))
        while len(indices):
            offsets = lengths_to_offsets(sizes)
            ranks[offsets[1:] - 1] = _NO_MERGE
            best = np.minimum.reduceat(ranks << 32 | np.arange(len(ids)), offsets[:-1])
            done = best >> 32 == _NO_MERGE
            drop_mask = np.repeat(done, sizes)
            finished.append(
                (
                    indices[done],
                    to_list_array(
                        lengths_to_offsets(sizes[done]), ids[drop_mask].astype(np.int32)
                    ),
                )
            )
            merge_pos = best[~done] & (2**32 - 1)
            ids[merge_pos], drop_mask[merge_pos + 1] = ranks[merge_pos], True
            ranks[merge_pos] = self._rank_of(
                ids[merge_pos], ids.take(merge_pos + 2, mode="clip")
            )
            ranks[merge_pos - 1] = self._rank_of(ids[merge_pos - 1], ids[merge_pos])
            ids = ids[~drop_mask]
            ranks = ranks[~drop_mask]
            indices = indices[~done]
            sizes = sizes[~done] - 1
        return finished

    def _merge_by_heap(self, pre_token: bytes) -> list[int]:
        ids = [*self.byte_ranks[list(pre_token)].tolist(), -1]
        heap = []
        rank_cache = {}
        prev_pos = list(range(-1, len(ids) - 1))
        next_pos = list(range(1, len(ids) + 1))

        def push_pair(left: int) -> None:
            pair = ids[left], ids[next_pos[left]]
            if pair not in rank_cache:
                rank_cache[pair] = int(self._rank_of(*np.array(pair)[:, None])[0])
            if rank_cache[pair] < _NO_MERGE:
                heapq.heappush(heap, (rank_cache[pair], left, pair))

        for position in range(len(pre_token)):
            push_pair(position)
        while heap:
            rank, left, pair = heapq.heappop(heap)
            right = next_pos[left]
            if pair == (ids[left], ids[right]):
                ids[left], ids[right] = rank, -1
                next_pos[left], prev_pos[next_pos[right]] = next_pos[right], left
                push_pair(left)
                if prev_pos[left] >= 0:
                    push_pair(prev_pos[left])
        return [rank for rank in ids if rank >= 0]
