"""Bit-sliced index arithmetic (Rinfret, O'Neil and O'Neil, 2001).

A bitmap has one bit per row, packed into 64-bit words. A bit-sliced index (BSI) is one bitmap per bit position, least
significant first.
"""

import numpy as np


def to_bitmap(mask: np.ndarray) -> np.ndarray:
    """Pack the last axis of a boolean mask into 64-bit words."""
    padding = [(0, 0)] * (mask.ndim - 1) + [(0, -mask.shape[-1] % 64)]
    return np.ascontiguousarray(
        np.packbits(np.pad(mask, padding), axis=-1, bitorder="little")
    ).view("<u8")


def bitmap_to_indices(bitmap: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.unpackbits(bitmap.view(np.uint8), bitorder="little"))


def weighted_sum(slices: np.ndarray, weights: np.ndarray) -> list[np.ndarray]:
    """Compute the weighted sum of the attributes in `slices[bit, attribute]` as a BSI, up to an additive constant.

    The constant arises because attributes with negative weights are complemented. Each set bit of a weight adds a
    shifted copy of the attribute's slices. Carry-save adders reduce the bitmaps at each bit position to one.
    """
    n_slices, _, n_words = slices.shape
    slices, magnitudes = np.where(weights[:, None] < 0, ~slices, slices), np.abs(
        weights
    )
    addends = [
        slices[:, magnitudes >> shift & 1 == 1]
        for shift in range(int(magnitudes.max(initial=0)).bit_length())
    ]
    zeros = np.zeros((1, n_words), np.uint64)
    total, carries = [], []
    while carries or len(total) < n_slices + len(addends) - 1:
        shifts = range(
            max(len(total) - n_slices + 1, 0), min(len(total) + 1, len(addends))
        )
        column, carries = (
            np.concatenate(
                [zeros, *carries, *(addends[s][len(total) - s] for s in shifts)]
            ),
            [],
        )
        while len(column) > 1:
            n_adders = max(len(column) // 3, 1)
            a = column[:n_adders]
            b = column[n_adders : 2 * n_adders]
            c = column[2 * n_adders : 3 * n_adders]
            c = c if len(c) else zeros
            a_xor_b = a ^ b
            carries.append(a & b | a_xor_b & c)
            column = np.concatenate([a_xor_b ^ c, column[3 * n_adders :]])
        total.append(column[0])
        carries = [carry for carry in carries if len(carry) > 1 or carry.any()]
    return total


def kth_largest(bsi: list[np.ndarray], candidates: np.ndarray, k: int) -> int:
    """Return the k-th largest value among the `candidates`, scanning from the highest bit, or 0 if fewer than k exist."""
    value = 0
    for bit in reversed(range(len(bsi))):
        ones = candidates & bsi[bit]
        count = int(np.bitwise_count(ones).sum())
        if count >= k:
            candidates, value = ones, value | 1 << bit
        else:
            candidates, k = candidates ^ ones, k - count
    return value


def filter_at_least(
    bsi: list[np.ndarray], candidates: np.ndarray, threshold: int
) -> np.ndarray:
    """Return a bitmap of the `candidates` whose value is at least `threshold`, which must fit the BSI's bit width."""
    greater = np.zeros_like(candidates)
    for bit in reversed(range(len(bsi))):
        if threshold >> bit & 1:
            candidates = candidates & bsi[bit]
        else:
            greater |= candidates & bsi[bit]
    return greater | candidates
