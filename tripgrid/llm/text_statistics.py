"""Language-agnostic document statistics that distinguish prose from low-quality text."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from tripgrid.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    mark_run_starts,
    parent_indices,
    run_offsets,
    sort_segments,
    segment_sums,
)
from tripgrid.llm.texts import (
    WordSequences,
    build_byte_mask,
    hash_ngrams,
    iter_bounded_slices,
)

STATISTIC_NAMES = (
    "log_words",
    "log_word_length",
    "log_line_length",
    "capital_share",
    "digit_share",
    "punctuation_share",
    "symbol_share",
    "non_ascii_share",
    "short_word_share",
    "long_word_share",
    "letterless_word_share",
    "repeated_word_share",
    "top_word_share",
    "repeated_trigram_share",
    "top_trigram_share",
    "repeated_line_share",
    "unfinished_line_share",
)

_CAPITALS = build_byte_mask(range(65, 91))
_SMALL_LETTERS = build_byte_mask(range(97, 123))
_NON_ASCII = build_byte_mask(range(128, 256))
_DIGITS = build_byte_mask(b"0123456789")
_PUNCTUATION = build_byte_mask(b".,;:!?'\"()-")
_LETTERS = _CAPITALS | _SMALL_LETTERS | _NON_ASCII
_SYMBOLS = build_byte_mask(range(33, 128)) & ~(_LETTERS | _DIGITS | _PUNCTUATION)
_BYTE_CLASSES = np.column_stack(
    [_CAPITALS, _DIGITS, _PUNCTUATION, _SYMBOLS, _NON_ASCII]
).astype(float)
_IN_LINE = ~build_byte_mask(b"\r\n")
_SENTENCE_END = build_byte_mask(b".!?\"')")


def text_statistics(text: Column) -> Column:
    """Compute an array of statistics in `STATISTIC_NAMES` order. Ratios are square-rooted; empty text yields zeros."""

    @F.arrow_udf("array<float>")
    def statistics(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for row_slice in iter_bounded_slices(texts):
                values = _compute_statistics(texts[row_slice]).astype(np.float32)
                yield to_list_array(
                    np.arange(len(values) + 1) * len(STATISTIC_NAMES), values.ravel()
                )

    return statistics(text.cast("string"))


def _compute_statistics(texts: pa.Array) -> np.ndarray:
    words = WordSequences(texts)
    lines = WordSequences(texts, _IN_LINE)
    histograms = np.array(
        [
            np.bincount(words.data[a:b], minlength=256)
            for a, b in pairwise(words.byte_bounds)
        ]
    )
    n_bytes, n_words, n_lines = (
        np.diff(offsets) for offsets in (words.byte_bounds, words.bounds, lines.bounds)
    )
    word_lengths = words.ends - words.starts
    hashes = words.hashes()
    has_letter = (
        _LETTERS[words.data[words.starts]]
        | _LETTERS[words.data[(words.starts + words.ends) // 2]]
    )

    def segment_means(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        return segment_sums(values, offsets) / np.maximum(np.diff(offsets), 1)

    sizes = (
        n_words,
        segment_means(word_lengths, words.bounds),
        n_bytes / np.maximum(n_lines, 1),
    )
    ratios = (
        *(histograms @ _BYTE_CLASSES).T / np.maximum(n_bytes, 1),
        segment_means(word_lengths <= 3, words.bounds),
        segment_means(word_lengths >= 20, words.bounds),
        segment_means(~has_letter, words.bounds),
        *_compute_repetition_ratios(hashes.copy(), words.bounds),
        *_compute_repetition_ratios(
            hash_ngrams(hashes, 3)[words.window_starts(3)],
            lengths_to_offsets(words.window_counts(3)),
        ),
        _compute_repetition_ratios(lines.hashes(), lines.bounds)[0],
        segment_means(~_SENTENCE_END[lines.data[lines.ends - 1]], lines.bounds),
    )
    return np.column_stack([*np.log1p(sizes), *np.sqrt(ratios)])


def _compute_repetition_ratios(
    hashes: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return, per text, the fractions of items that duplicate any earlier item and the most frequent item."""
    text_indices = parent_indices(np.diff(offsets))
    totals = np.maximum(np.diff(offsets), 1)
    is_first = mark_run_starts(text_indices, sort_segments(hashes, offsets))
    max_repeats = np.zeros(len(totals), np.int64)
    np.maximum.at(
        max_repeats, text_indices[is_first], np.diff(run_offsets(is_first)) - 1
    )
    return segment_sums(~is_first, offsets) / totals, max_repeats / totals
