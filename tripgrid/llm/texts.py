"""Vectorized byte and word views of text batches that avoid creating a Python object per word."""

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tripgrid.llm.arrays import (
    GOLDEN_RATIO_64,
    lengths_to_offsets,
    mix64,
    concat_ranges,
    slices_by_weight,
)

# Bytes of text processed per NumPy batch. Temporary arrays use tens of times as much memory.
BATCH_BYTES = 2**20

_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


def build_byte_mask(byte_values: Iterable[int]) -> np.ndarray:
    """Build a 256-entry boolean lookup table that is true for `byte_values`."""
    return np.isin(np.arange(256), list(byte_values))


NOT_SPACE = ~build_byte_mask(b" \t\n\v\f\r")
_ALPHANUMERIC = build_byte_mask(
    value for value in range(256) if value > 127 or chr(value).isalnum()
)
_ASCII_BREAK = re.compile(r"[^0-9A-Za-z\x80-\U0010FFFF]|\Z")


def iter_bounded_slices(
    texts: pa.Array, max_bytes: int = BATCH_BYTES
) -> Iterator[slice]:
    """Yield slices of `texts` of at most `max_bytes` each. An oversized text gets its own slice."""
    return slices_by_weight(pc.binary_length(texts).fill_null(0).to_numpy(), max_bytes)


def iter_bounded_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split `batches` into non-empty batches by applying `iter_bounded_slices` to the `text` column."""
    for batch in batches:
        for row_slice in iter_bounded_slices(batch["text"], max_bytes):
            yield batch[row_slice]


def to_binary_array(offsets: np.ndarray, data: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from `offsets` and a flat byte buffer."""
    buffers = [None, pa.array(offsets, pa.int32()).buffers()[1], pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def sliding_uint64(data: np.ndarray, dtype: str) -> np.ndarray:
    """Return the 8-byte window at each position as one integer, zero-padded past the end of `data`."""
    return np.ndarray(
        len(data), dtype, np.concatenate([data, np.zeros(8, np.uint8)]), strides=(1,)
    )


def hash_ngrams(values: np.ndarray, length: int, span_length: int = 1) -> np.ndarray:
    """Hash every n-gram of `length` tokens, given `values` that each represent `span_length` consecutive tokens."""
    while span_length < length:
        step = min(span_length, length - span_length)
        values = mix64(values[:-step] * GOLDEN_RATIO_64 + values[step:])
        span_length += step
    return values


class ByteSequences:
    """Texts as UTF-8 byte tokens, concatenated in `data`. Text i spans tokens `bounds[i]` to `bounds[i + 1]`."""

    TYPICAL_SIZE = 1

    def __init__(self, texts: pa.Array | pa.ChunkedArray):
        texts = texts.combine_chunks() if isinstance(texts, pa.ChunkedArray) else texts
        texts = texts.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = texts.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
        self.data = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
        self.bounds = offsets - offsets[0]

    def window_counts(self, length: int) -> np.ndarray:
        """Return the number of windows of `length` tokens in each text."""
        return np.maximum(np.diff(self.bounds) - (length - 1), 0)

    def window_starts(self, length: int) -> np.ndarray:
        """Return the start positions of all windows of `length` tokens that do not cross a text boundary."""
        return concat_ranges(self.bounds[:-1], self.window_counts(length))

    def text_at(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.bounds, positions, "right") - 1

    def grams(self, length: int, start: int, end: int) -> np.ndarray:
        """Hash every n-gram of `length` tokens between `start` and `end`, ignoring text boundaries."""
        span_length = min(length, 8)
        values = (
            sliding_uint64(self.data[start:end], "<u8")[: end - start - span_length + 1]
            & _LOW_BYTE_MASKS[span_length]
        )
        return hash_ngrams(
            values if length > span_length else mix64(values), length, span_length
        )

    def cut(self, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
        """Extract the text of each `[start, end)` span as an Arrow binary array."""
        lengths = ends - starts
        chunks = (
            self.data[concat_ranges(starts[batch], lengths[batch])]
            for batch in slices_by_weight(lengths, BATCH_BYTES)
        )
        return to_binary_array(
            lengths_to_offsets(lengths), np.concatenate([self.data[:0], *chunks])
        )


class WordSequences(ByteSequences):
    """Texts as word tokens: maximal runs of bytes in `alphabet`, with byte offsets in `starts` and `ends`."""

    TYPICAL_SIZE = 6

    def __init__(
        self, texts: pa.Array | pa.ChunkedArray, alphabet: np.ndarray = NOT_SPACE
    ):
        ByteSequences.__init__(self, texts)
        is_word_byte = alphabet.take(self.data)
        continues_word = np.zeros(len(is_word_byte) + 1, bool)
        continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
        continues_word[self.bounds] = False
        self.starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
        self.ends = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1
        self.byte_bounds, self.bounds = self.bounds, np.searchsorted(
            self.starts, self.bounds
        )

    def hashes(self) -> np.ndarray:
        return hash_byte_spans(self.data, self.starts, self.ends - self.starts)

    def grams(self, length: int, start: int, end: int) -> np.ndarray:
        starts = self.starts[start:end]
        ends = self.ends[start:end]
        return hash_ngrams(
            hash_byte_spans(
                self.data[starts[0] : ends[-1]], starts - starts[0], ends - starts
            ),
            length,
        )

    def cut(self, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
        return ByteSequences.cut(self, self.starts[starts], self.ends[ends - 1])

    def listed(self) -> pa.Array:
        """Return all words as a flat Arrow binary array."""
        return ByteSequences.cut(self, self.starts, self.ends)


def tokenize_words(texts: pa.Array) -> WordSequences:
    """Case-fold `texts` and tokenize them into runs of letters and digits."""
    casefolded = pa.array(
        [(text or "").casefold() for text in texts.to_pylist()], pa.large_string()
    )
    return WordSequences(
        pc.replace_substring_regex(casefolded, r"[^\x00-\x7F\pL\pN\pM]+", " "),
        _ALPHANUMERIC,
    )


def iter_word_chunks(
    texts: pa.Array, chunk_size: int = BATCH_BYTES
) -> Iterator[WordSequences]:
    """Apply `tokenize_words` to a size-bounded batch, chunking a single very long text at word boundaries."""
    if len(texts) != 1:
        yield tokenize_words(texts)
        return
    text, start = texts[0].as_py() or " ", 0
    while start < len(text):
        end = _ASCII_BREAK.search(text, start + chunk_size).end()
        yield tokenize_words(pa.array([text[start:end]]))
        start = end


def hash_byte_spans(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Return a 64-bit hash of each byte span. Spans must be non-empty."""
    n_blocks = (lengths + 7) >> 3
    offsets = concat_ranges(0, n_blocks) << 3
    remaining = np.repeat(lengths, n_blocks) - offsets
    blocks = sliding_uint64(data, "<u8")[
        np.repeat(starts, n_blocks) + offsets
    ] & _LOW_BYTE_MASKS.take(remaining, mode="clip")
    prefix_sums = np.cumsum(mix64(blocks + remaining.view(np.uint64) * GOLDEN_RATIO_64))
    return np.diff(prefix_sums[np.cumsum(n_blocks) - 1], prepend=np.uint64(0))
