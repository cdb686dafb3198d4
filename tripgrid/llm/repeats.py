"""Find windows that already occurred earlier in a corpus, using one small text index per shard.

Every window has an anchor (minimizer): its n-gram of a given shorter length with the smallest hash. Identical windows
have the same anchor, so sharding by anchor sends all copies of a window to the same index, regardless of corpus size.
Consecutive windows usually share an anchor and are shuffled together as one excerpt.

1. Count anchors and filter out the windows whose anchor is unique. The remaining windows are candidates.
2. Split candidates into excerpts and keep the earliest of identical ones, which deduplicates them before the shuffle.
3. Split any anchor with more distinct excerpts than fit in a shard by using longer anchors, up to the full window.
4. Use each shard's index to find the first occurrence of each window. All other candidates are duplicates.

Hashes are only used for partitioning. Window equality is checked on the text itself.
"""

from collections.abc import Callable, Iterator
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripgrid.llm.arrays import (
    to_list_array,
    mark_run_starts,
    parent_indices,
    concat_ranges,
    run_offsets,
)
from tripgrid.llm.census import assign_shared_key_ids
from tripgrid.llm.settings import SHARD_BYTES
from tripgrid.llm.tables import settle
from tripgrid.llm.texts import ByteSequences, iter_bounded_batches
from tripgrid.operators.spreading import (
    skew_join,
    materialize_lookup_table,
    spread,
    union_all,
)

# Takes a shard's excerpts in corpus order, the document rank of each excerpt and the window length. Returns a
# boolean mask over the symbols that is true where a duplicate window starts.
ShardSearch = Callable[[ByteSequences, np.ndarray, int], np.ndarray]

# Different texts with the same id are separate documents, distinguished and ordered by a hash of the text.
_DOCUMENT_KEY = ["doc_id", "version"]
_RANGE_BOUNDS_SCHEMA = "doc_id long, version long, edges array<long>"
_EXCERPT_SCHEMA = "anchor long, text binary, doc_id long, version long, start long"
_SLAB = 2**15


class AnchorRuns(NamedTuple):
    """Maximal runs of windows with the same anchor. A run is `periodic` if the anchor occurs in it more than once."""

    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    anchor: np.ndarray
    periodic: np.ndarray


def with_repeats(
    docs: DataFrame, sequence_cls: type[ByteSequences], window: int, search: ShardSearch
) -> DataFrame:
    """Return each row of `docs` as the struct `row`, with the `repeats` found in its `text`.

    `sequence_cls` defines how text is split into symbols. `repeats` is an ascending list of alternating starts and
    ends of the position ranges where a duplicate window starts. A range may be empty, and the list is null if there
    are no ranges. Rows with a null `doc_id` are excluded from matching.
    """
    if window < 1:
        raise ValueError(f"a window must have at least one symbol, not {window}")
    text = F.col("text").cast("string")
    key_columns = F.col("doc_id").cast("long"), F.xxhash64(text).alias("version")
    texts = docs.select(*key_columns, text.cast("binary").alias("text")).dropna()
    candidates = settle(_find_candidate_ranges(texts, sequence_cls, window))
    shards = _deduplicate_and_shard_excerpts(
        skew_join(texts, candidates, _DOCUMENT_KEY), sequence_cls, window
    )

    def process_shard(shard: pa.Table) -> pa.Table:
        return _find_first_occurrences(shard, sequence_cls, window, search)

    first_seen = (
        spread(shards, "shard")
        .groupBy("shard")
        .applyInArrow(process_shard, _RANGE_BOUNDS_SCHEMA)
    )
    # First-occurrence ranges are disjoint and lie within candidate ranges, so sorting all bounds gives the difference.
    difference = F.sort_array(F.flatten(F.collect_list("edges"))).alias("repeats")
    repeats = settle(
        candidates.unionByName(first_seen)
        .repartition(*_DOCUMENT_KEY)
        .groupBy(*_DOCUMENT_KEY)
        .agg(difference)
    )
    rows = docs.select(*key_columns, F.struct("*").alias("row"))
    return skew_join(rows, repeats, _DOCUMENT_KEY, "left").select("row", "repeats")


def repeat_ranges(
    symbols: ByteSequences, repeats: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and ends of the non-empty ranges in a `repeats` column, as symbol offsets into the batch."""
    offsets = np.repeat(symbols.bounds[:-1], repeats.value_lengths().fill_null(0))
    starts, ends = (repeats.flatten().to_numpy() + offsets).reshape(-1, 2).T
    return starts[starts < ends], ends[starts < ends]


def find_anchor_runs(
    symbols: ByteSequences, window: int, anchor_length: int
) -> AnchorRuns:
    """Group the windows of all texts into runs that share an anchor. Positions are symbol offsets into the batch."""
    n_windows = symbols.window_counts(window)
    change_points, anchors = _find_anchor_changes(symbols, window, anchor_length)
    starts = np.union1d(change_points, symbols.bounds[:-1][n_windows > 0])
    rows = symbols.text_at(starts)
    limits = symbols.bounds[:-1] + n_windows
    starts, rows = starts[starts < limits[rows]], rows[starts < limits[rows]]
    anchors = anchors[np.searchsorted(change_points, starts, "right") - 1]
    bounds = run_offsets(mark_run_starts(rows, anchors))
    first = bounds[:-1]
    ends = np.minimum(
        np.append(starts, symbols.bounds[-1])[bounds[1:]], limits[rows[first]]
    )
    return AnchorRuns(
        rows[first], starts[first], ends, anchors[first], np.diff(bounds) > 1
    )


def _find_anchor_changes(
    symbols: ByteSequences, window: int, anchor_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the windows whose anchor position differs from the previous window's, and their anchor hashes."""
    n_symbols = int(symbols.bounds[-1])
    grams_per_window = window - anchor_length + 1
    change_points = [np.zeros(0, np.int64)]
    anchors = [np.zeros(0, np.uint64)]
    prev_position = -1
    for start in range(0, n_symbols - window + 1, _SLAB):
        hashes = symbols.grams(
            anchor_length, start, min(start + _SLAB + window - 1, n_symbols)
        )
        rolling_min = hashes << 32 | np.arange(len(hashes), dtype=np.uint64)
        width = 1
        while width < grams_per_window:
            step = min(width, grams_per_window - width)
            rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
            width = width + step
        positions = rolling_min.view(np.int64) & (2**32 - 1)
        changed = np.flatnonzero(np.diff(positions, prepend=prev_position - start) != 0)
        change_points.append(start + changed)
        anchors.append(hashes[positions[changed]])
        prev_position = start + positions[-1]
    return np.concatenate(change_points), np.concatenate(anchors).view(np.int64)


def _anchor_lengths(window: int) -> list[int]:
    return sorted({ceil(window * fraction) for fraction in (0.32, 0.8, 1)})


def _find_candidate_ranges(
    texts: DataFrame, sequence_cls: type[ByteSequences], window: int
) -> DataFrame:
    """Return each document's range bounds (`edges`) for windows whose anchor occurs more than once in the corpus."""
    anchor_length = _anchor_lengths(window)[0]

    def extract_entries(batch: pa.RecordBatch) -> np.ndarray:
        symbols = sequence_cls(batch["text"])
        runs = find_anchor_runs(symbols, window, anchor_length)
        ids, versions = (batch[name].to_numpy()[runs.text] for name in _DOCUMENT_KEY)
        entries = np.stack(
            [
                ids,
                runs.anchor,
                versions,
                runs.start - symbols.bounds[runs.text],
                runs.end - runs.start,
            ]
        )
        return entries.repeat(1 + runs.periodic, axis=1)

    def merge_entries(entries: np.ndarray) -> pa.Table:
        ids, _, versions, starts, lengths = entries
        order = np.lexsort((starts, versions, ids))
        return _merge_ranges_by_document(
            ids[order], versions[order], starts[order], (starts + lengths)[order]
        )

    bytes_per_run = sequence_cls.TYPICAL_SIZE * (window - anchor_length + 2) / 2
    return assign_shared_key_ids(
        texts,
        extract_entries,
        merge_entries,
        _RANGE_BOUNDS_SCHEMA,
        bytes_per_run / 2,
        keep_unshared=False,
    )


def _merge_ranges_by_document(
    ids: np.ndarray, versions: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.Table:
    """Group sorted ranges into one row per document, merging adjacent or identical ranges."""
    is_new_document = mark_run_starts(ids, versions)
    bounds = run_offsets(is_new_document | (starts > np.roll(ends, 1)))
    endpoints = np.column_stack([starts[bounds[:-1]], ends[bounds[1:] - 1]]).ravel()
    endpoint_lists = to_list_array(
        2 * run_offsets(is_new_document[bounds[:-1]]), endpoints
    )
    return pa.table(
        {
            "doc_id": ids[is_new_document],
            "version": versions[is_new_document],
            "edges": endpoint_lists,
        }
    )


def _deduplicate_and_shard_excerpts(
    candidate_texts: DataFrame, sequence_cls: type[ByteSequences], window: int
) -> DataFrame:
    """Deduplicate excerpts, keeping the earliest occurrence, and assign each to a `shard`."""
    shard_bytes = SHARD_BYTES.get(candidate_texts.sparkSession)
    total_bytes = F.sum(F.length("text")).alias("n_bytes")

    def iter_candidate_spans(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in iter_bounded_batches(batches):
            symbols = sequence_cls(batch["text"])
            starts, ends = repeat_ranges(symbols, batch["edges"])
            full_texts = batch.append_column("start", pa.repeat(0, len(batch)))
            yield from iter_bounded_batches(
                [_cut(full_texts, symbols, starts, ends, window, _SLAB)[0]]
            )

    def build_distinct_excerpts(
        df: DataFrame, preprocess: Callable, anchor_length: int
    ) -> DataFrame:
        def iter_excerpts(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            # Longer anchors make the excerpts overlap more, so use smaller batches.
            for batch in iter_bounded_batches(
                preprocess(batches), 2**19 * (window - anchor_length + 2) // window
            ):
                symbols = sequence_cls(batch["text"])
                runs = find_anchor_runs(symbols, window, anchor_length)
                chunks, run_indices = _cut(
                    batch, symbols, runs.start, runs.end, window, window
                )
                yield chunks.add_column(0, "anchor", pa.array(runs.anchor[run_indices]))

        earliest = F.min(F.struct(*_DOCUMENT_KEY, "start")).alias("place")
        deduplicated = (
            df.mapInArrow(iter_excerpts, _EXCERPT_SCHEMA)
            .groupBy("anchor", "text")
            .agg(earliest)
        )
        return settle(deduplicated.select("anchor", "text", "place.*"))

    first_length, *longer_lengths = _anchor_lengths(window)
    levels = [
        build_distinct_excerpts(candidate_texts, iter_candidate_spans, first_length)
    ]
    for length in longer_lengths:
        last_level = levels[-1]
        hot_anchors = materialize_lookup_table(
            last_level.groupBy("anchor")
            .agg(total_bytes)
            .where(F.col("n_bytes") > 2 * shard_bytes)
        )
        if hot_anchors.isEmpty():
            break
        refined = build_distinct_excerpts(
            skew_join(last_level, hot_anchors, "anchor", "left_semi"), iter, length
        )
        levels[-1:] = [
            skew_join(last_level, hot_anchors, "anchor", "left_anti"),
            refined,
        ]
    excerpts = union_all(levels)
    n_shards = ceil((excerpts.agg(total_bytes).first()[0] or 1) / shard_bytes)
    return excerpts.withColumn(
        "shard", F.pmod(F.xxhash64("anchor"), F.lit(n_shards))
    ).drop("anchor")


def _cut(
    batch: pa.RecordBatch,
    symbols: ByteSequences,
    starts: np.ndarray,
    ends: np.ndarray,
    window: int,
    max_windows: int,
) -> tuple[pa.RecordBatch, np.ndarray]:
    """Split window ranges into chunks of up to `max_windows`.

    Return a batch with each chunk's text and position, and the index of the range that each chunk came from.
    """
    n_chunks = -((starts - ends) // max_windows)
    range_indices = parent_indices(n_chunks)
    starts = starts[range_indices] + concat_ranges(0, n_chunks) * max_windows
    ends = np.minimum(starts + max_windows, ends[range_indices])
    rows = symbols.text_at(starts)
    columns = {"text": symbols.cut(starts, ends + window - 1)} | {
        name: batch[name].take(rows) for name in _DOCUMENT_KEY
    }
    columns["start"] = batch["start"].to_numpy()[rows] + starts - symbols.bounds[rows]
    return pa.record_batch(columns), range_indices


def _find_first_occurrences(
    shard: pa.Table, sequence_cls: type[ByteSequences], window: int, search: ShardSearch
) -> pa.Table:
    shard = shard.sort_by([(name, "ascending") for name in (*_DOCUMENT_KEY, "start")])
    ids, versions, offsets = (
        shard[name].to_numpy() for name in (*_DOCUMENT_KEY, "start")
    )
    symbols = sequence_cls(shard["text"])
    is_duplicate = search(
        symbols, np.cumsum(mark_run_starts(ids, versions)) - 1, window
    )
    starts = symbols.window_starts(window)
    rows = parent_indices(symbols.window_counts(window))
    starts, rows = starts[~is_duplicate[starts]], rows[~is_duplicate[starts]]
    starts += (offsets - symbols.bounds[:-1])[rows]
    return _merge_ranges_by_document(ids[rows], versions[rows], starts, starts + 1)
