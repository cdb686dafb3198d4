"""Remove duplicate byte substrings from a corpus using suffix arrays.

A byte is removed if it is covered by a substring of `min_bytes` UTF-8 bytes that also starts earlier, either in a
document with a smaller `doc_id` or earlier in the same document. Substrings may overlap, never cross document
boundaries, and are matched against the original input.

Rows with the same `doc_id` and `text` count as one document, and each gets an output row. Different texts with the
same id are separate documents in a deterministic but arbitrary order. Rows with a null id are excluded from matching
and left unchanged. A very long text is processed whole by a single task, which needs tens of times the text's size
in memory.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripgrid.llm.arrays import to_list_array, lengths_to_offsets, run_offsets
from tripgrid.llm.repeats import repeat_ranges, with_repeats
from tripgrid.llm.suffix_sorting import sort_suffixes
from tripgrid.llm.texts import ByteSequences, to_binary_array, iter_bounded_slices

MIN_BYTES = 100


def repeated_byte_spans(docs: DataFrame, min_bytes: int = MIN_BYTES) -> DataFrame:
    """Return each row's `doc_id`, `n_bytes`, maximal removed `spans` (`start`, exclusive `end`) and `kept` bytes."""
    annotated = with_repeats(docs, ByteSequences, min_bytes, _search_shard)
    text = F.col("row.text").cast("string")
    n_bytes = F.coalesce(F.octet_length(text), F.lit(0)).cast("long").alias("n_bytes")
    stripped = _strip_repeats(
        text, F.col("repeats"), min_bytes, whole_characters=False
    ).alias("cut")
    return annotated.select("row.doc_id", n_bytes, stripped).select(
        "doc_id", "n_bytes", "cut.*"
    )


def remove_repeated_bytes(docs: DataFrame, min_bytes: int = MIN_BYTES) -> DataFrame:
    """Return `docs` with duplicate spans removed from `text`, preserving nulls and partially covered characters."""
    annotated = with_repeats(docs, ByteSequences, min_bytes, _search_shard)
    text = F.col("row.text").cast("string")
    kept_text = _strip_repeats(
        text, F.col("repeats"), min_bytes, whole_characters=True
    )["kept"].cast("string")
    return annotated.select(
        F.col("row").withField("text", F.when(text.isNotNull(), kept_text)).alias("row")
    ).select("row.*")


def _search_shard(
    excerpts: ByteSequences, _documents: np.ndarray, window: int
) -> np.ndarray:
    """Flag duplicate windows. Identical windows are adjacent in the suffix array, with the earliest first."""
    suffixes, same_as_previous = sort_suffixes(
        excerpts.data, excerpts.window_starts(window), window
    )
    is_duplicate = np.zeros(len(excerpts.data), bool)
    is_duplicate[suffixes[same_as_previous]] = True
    return is_duplicate


def _strip_repeats(
    text: Column, repeats: Column, window: int, whole_characters: bool
) -> Column:
    @F.arrow_udf("spans array<struct<start: long, end: long>>, kept binary")
    def remove_spans(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for texts, repeat_bounds in batches:
            for rows in iter_bounded_slices(texts):
                yield _remove_duplicate_spans(
                    ByteSequences(texts[rows]),
                    repeat_bounds[rows],
                    window,
                    whole_characters,
                )

    return remove_spans(text.cast("binary"), repeats)


def _remove_duplicate_spans(
    texts: ByteSequences, repeats: pa.Array, window: int, whole_characters: bool
) -> pa.StructArray:
    starts, ends = repeat_ranges(texts, repeats)
    ends, rows = ends + window - 1, texts.text_at(starts)
    run_bounds = run_offsets(
        (starts > np.roll(ends, 1)) | (np.diff(rows, prepend=-1) > 0)
    )
    starts, ends, rows = (
        starts[run_bounds[:-1]],
        ends[run_bounds[1:] - 1],
        rows[run_bounds[:-1]],
    )
    if whole_characters:
        is_continuation = np.append(texts.data & 0xC0 == 0x80, False)
        for _ in range(3):
            starts, ends = (
                starts + is_continuation[starts],
                ends - is_continuation[ends],
            )
        starts, ends, rows = (values[starts < ends] for values in (starts, ends, rows))
    segment_bounds = np.concatenate(
        [[0], np.column_stack([starts, ends]).ravel(), [len(texts.data)]]
    )
    keep_mask = np.repeat(
        np.arange(len(segment_bounds) - 1) % 2 == 0, np.diff(segment_bounds)
    )
    span_offsets = np.searchsorted(rows, np.arange(len(texts.bounds)))
    spans = pa.StructArray.from_arrays(
        [starts - texts.bounds[rows], ends - texts.bounds[rows]], ["start", "end"]
    )
    kept_bytes = to_binary_array(
        texts.bounds - lengths_to_offsets(ends - starts)[span_offsets],
        texts.data[keep_mask],
    )
    return pa.StructArray.from_arrays(
        [to_list_array(span_offsets, spans), kept_bytes], ["spans", "kept"]
    )
