"""Remove passages that already occur in an earlier document, using one FM-index per shard.

Words are split on ASCII whitespace and compared exactly. A word is removed if it is covered by `min_words`
consecutive words that also occur in a document with a smaller `doc_id`. Passages are matched against the original
input, and duplicates within a single document are ignored.

Rows with the same `doc_id` and `text` count as one document, and each gets an output row. Different texts with the
same id are separate documents in a deterministic but arbitrary order. Rows with a null id are excluded from matching
and keep all their words.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripgrid.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
    run_offsets,
)
from tripgrid.llm.fm_index import FMIndex
from tripgrid.llm.repeats import repeat_ranges, with_repeats
from tripgrid.llm.texts import WordSequences, iter_bounded_batches

MIN_WORDS = 50

_RESULT_SCHEMA = "doc_id long, n_words long, spans array<struct<start: long, end: long>>, kept binary"


def repeated_passages(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Return each row's `doc_id`, `n_words`, maximal removed word `spans`, and `kept` words joined by spaces.

    A span has the index of its first word as `start` and an exclusive `end`. A very long text is processed whole by a
    single task, which needs tens of times the text's size in memory.
    """

    def remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_bounded_batches(batches):
            yield _remove_duplicate_spans(batch, min_words)

    annotated = with_repeats(docs, WordSequences, min_words, _search_shard)
    columns = F.col("row.doc_id").cast("long").alias("doc_id"), F.col("row.text").cast(
        "string"
    ).alias("text")
    deduplicated = annotated.select(*columns, "repeats").mapInArrow(
        remove_spans, _RESULT_SCHEMA
    )
    return deduplicated.withColumn("kept", F.col("kept").cast("string"))


def _search_shard(
    excerpts: WordSequences, documents: np.ndarray, window: int
) -> np.ndarray:
    word_ids = excerpts.listed().dictionary_encode().indices.to_numpy()
    index = FMIndex(word_ids, excerpts.bounds, documents)
    return (
        index.matching_statistics(word_ids, excerpts.bounds, documents, window)
        >= window
    )


def _filter_cross_document_windows(
    words: WordSequences, repeats: pa.Array, window: int
) -> np.ndarray:
    """Return the starts of duplicate windows, excluding those whose first occurrence is in the same document.

    Excerpts are deduplicated before the shard search, so copies within the same document are still flagged in
    `repeats` and must be filtered out here.
    """
    starts, ends = repeat_ranges(words, repeats)
    is_duplicate = np.zeros(words.bounds[-1], bool)
    is_duplicate[concat_ranges(starts, ends - starts)] = True
    for row in np.unique(words.text_at(starts)):
        doc_start, doc_end = words.bounds[row : row + 2]
        doc_mask = is_duplicate[doc_start : doc_end - window + 1]
        if not doc_mask.all():
            hashes = words.grams(window, doc_start, doc_end)
            first_seen = np.sort(hashes[~doc_mask])
            doc_mask[doc_mask] = (
                first_seen.take(
                    np.searchsorted(first_seen, hashes[doc_mask]), mode="clip"
                )
                != hashes[doc_mask]
            )
    return np.flatnonzero(is_duplicate)


def _remove_duplicate_spans(batch: pa.RecordBatch, window: int) -> pa.RecordBatch:
    words = WordSequences(batch["text"])
    window_starts = _filter_cross_document_windows(words, batch["repeats"], window)
    rows = words.text_at(window_starts)
    run_bounds = run_offsets(
        (np.diff(window_starts, prepend=0) > window) | (np.diff(rows, prepend=-1) > 0)
    )
    starts = window_starts[run_bounds[:-1]]
    ends = window_starts[run_bounds[1:] - 1] + window
    rows = rows[run_bounds[:-1]]
    span_offsets = np.searchsorted(rows, np.arange(len(words.bounds)))
    spans = pa.StructArray.from_arrays(
        [starts - words.bounds[rows], ends - words.bounds[rows]], ["start", "end"]
    )
    kept_indices = np.delete(
        np.arange(words.bounds[-1]), concat_ranges(starts, ends - starts)
    )
    kept_words = to_list_array(
        words.bounds - lengths_to_offsets(ends - starts)[span_offsets],
        words.cut(kept_indices, kept_indices + 1),
    )
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"],
            "n_words": np.diff(words.bounds),
            "spans": to_list_array(span_offsets, spans),
            "kept": pc.binary_join(kept_words, b" "),
        }
    )
