"""Detect exact and near-duplicate occurrences of benchmark items in documents.

Words are case-folded runs of letters and digits. A window has the same word count as an item, or covers the whole
document if that is shorter. It matches the item if their word-level SimHash fingerprints differ in at most `radius` of
64 bits and the weighted Jaccard similarity of their shingles is at least `threshold`. Shingles are weighted by the byte
length of their words, so runs of short, common words contribute little. Windows that share too little weight with the
union of all items of their size cannot match and are pruned before fingerprinting.

All candidates come from the Hamming index, which finds every fingerprint within the radius. An exact match has
distance 0. Fingerprints are random projections, so a window that barely meets the threshold may fall outside the radius
and be missed. A larger radius improves recall but requires more probes.

The corpus is never shuffled. The benchmark is split by its measured size into bounded partitions that are sent to the
tasks, with one corpus scan per partition. Items with a null id or no words never match, nor do null or empty texts.
Each corpus row is evaluated on its text alone, including duplicates and rows with a null id. A very long text is
searched by a single task, which needs tens of times the text's size in memory.
"""

from collections import Counter
from collections.abc import Iterator
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripgrid.llm.arrays import (
    lengths_to_offsets,
    mark_run_starts,
    join_sorted,
    concat_ranges,
    slices_by_weight,
)
from tripgrid.llm.settings import BENCHMARK_BYTES
from tripgrid.llm.simhash import HammingIndex, simhashes
from tripgrid.llm.tables import settle
from tripgrid.llm.texts import hash_ngrams, tokenize_words, iter_bounded_slices
from tripgrid.operators.spreading import union_all

_MATCH = {
    "item_id": "long",
    "first_word": "long",
    "n_words": "long",
    "distance": "long",
    "similarity": "double",
}
_FILTER_BITS = 22
_WORDS_AT_ONCE = 2**16


class MatchCriteria(NamedTuple):
    shingle_words: int = 3
    threshold: float = 0.6
    radius: int = 19


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, criteria: MatchCriteria = MatchCriteria()
) -> DataFrame:
    """Return one row for each row of `docs` and each distinct benchmark item (`item_id`, `text`) it contains.

    The columns are `doc_id`, `item_id`, and the `first_word`, `n_words`, Hamming `distance` and `similarity` of the
    most similar matching window. Ties are broken by smallest distance, then earliest position.
    """
    match_exprs = _iter_match_expressions(benchmark, criteria)
    return union_all(
        settle(docs.select("doc_id", F.inline(matches))) for matches in match_exprs
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, criteria: MatchCriteria = MatchCriteria()
) -> DataFrame:
    """Return the rows of `docs` that contain no benchmark item."""
    for pass_index, matches in enumerate(_iter_match_expressions(benchmark, criteria)):
        docs = (settle(docs) if pass_index else docs).where(F.size(matches) == 0)
    return docs


def _iter_match_expressions(
    benchmark: DataFrame, criteria: MatchCriteria
) -> Iterator[Column]:
    """Yield one expression per benchmark partition that returns the array of its matches in the `text` column."""
    if (
        not 0 < criteria.threshold <= 1
        or criteria.shingle_words < 1
        or criteria.radius < 0
    ):
        raise ValueError(
            f"{criteria} needs a threshold above 0 and at most 1, a word per shingle and a radius"
        )
    items = benchmark.select(
        F.col("item_id").cast("long"), F.col("text").cast("string")
    ).dropna()
    n_bytes = items.agg(F.sum(F.octet_length("text") + 8)).first()[0] or 1
    n_partitions = ceil(n_bytes / BENCHMARK_BYTES.get(benchmark.sparkSession))
    for partition_id in range(n_partitions):
        partition_items = items.where(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(n_partitions)) == partition_id
        )
        yield _matches(_BenchmarkIndex(partition_items.distinct().toArrow(), criteria))


def _matches(index: "_BenchmarkIndex") -> Column:
    fields = [
        (name, pa.float64() if dtype == "double" else pa.int64())
        for name, dtype in _MATCH.items()
    ]

    @F.arrow_udf(f"array<struct<{', '.join(map(': '.join, _MATCH.items()))}>>")
    def benchmark_matches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for rows in iter_bounded_slices(texts):
                yield pa.array(index.search(texts[rows]), pa.list_(pa.struct(fields)))

    return benchmark_matches(F.col("text").cast("string"))


class _HashedTextBatch:
    """A batch of texts stored as word hashes, for computing fingerprints, weights and shingles over any word span."""

    def __init__(self, texts: pa.Array):
        words = tokenize_words(texts)
        self.bounds = words.bounds
        self.hashes = words.hashes()
        self.bytes_before = lengths_to_offsets(words.ends - words.starts)

    def shingles(
        self, width: int, start: int = 0, end: int | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the hash and weight of each shingle in a span."""
        byte_offsets = self.bytes_before[start : None if end is None else end + 1]
        return (
            hash_ngrams(self.hashes[start:end], width),
            byte_offsets[width:] - byte_offsets[:-width],
        )

    def bag(self, width: int, start: int, end: int) -> Counter:
        """Return the total weight of each distinct shingle in a span."""
        shingle_weights = Counter()
        for shingle, weight in zip(
            *(values.tolist() for values in self.shingles(width, start, end))
        ):
            shingle_weights[shingle] += weight
        return shingle_weights

    def fingerprints(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return the SimHash of each span. `starts` and `ends` must be ascending; words between spans are skipped."""
        results = [np.zeros(0, np.uint64)]
        for rows in slices_by_weight(ends - starts, _WORDS_AT_ONCE):
            first, last = starts[rows], ends[rows]
            n_new = last - np.maximum(first, np.concatenate([[0], last[:-1]]))
            end_offsets = np.cumsum(n_new)
            results.append(
                simhashes(
                    self.hashes[concat_ranges(last - n_new, n_new)],
                    end_offsets - (last - first),
                    end_offsets,
                )
            )
        return np.concatenate(results)


class _BenchmarkIndex:
    """Item fingerprints grouped by word count, with an inverted index from shingles to item word counts."""

    def __init__(self, items: pa.Table, criteria: MatchCriteria):
        self.criteria = criteria
        self.ids = items["item_id"].to_numpy()
        self.items = _HashedTextBatch(items["text"])
        starts = self.items.bounds[:-1]
        sizes = np.diff(self.items.bounds)
        self.neighbours = HammingIndex(
            self.items.fingerprints(starts, starts + sizes), sizes, criteria.radius
        )
        widths = np.minimum(sizes, criteria.shingle_words)
        self.tables = {}
        self.maybe_known = np.zeros(2**_FILTER_BITS, bool)
        for width in np.unique(widths[widths > 0]).tolist():
            counts = np.where(widths == width, sizes - width + 1, 0)
            shingles = self.items.shingles(width)[0][concat_ranges(starts, counts)]
            item_sizes = np.repeat(sizes, counts)
            order = np.lexsort((item_sizes, shingles))
            unique_indices = order[mark_run_starts(shingles[order], item_sizes[order])]
            self.tables[width] = shingles[unique_indices], item_sizes[unique_indices]
            self.maybe_known[shingles >> (64 - _FILTER_BITS)] = True

    def search(self, texts: pa.Array) -> list[list[tuple]]:
        """For each text, return the best match for every item it contains, as tuples of the `_MATCH` fields."""
        batch = _HashedTextBatch(texts)
        best_matches = [{} for _ in texts]
        for width, size, rows, starts, ends in self._promising_windows(batch):
            windows, items, distances = self.neighbours.near(
                batch.fingerprints(starts, ends), size
            )
            for distance, window, item in sorted(
                zip(distances.tolist(), windows.tolist(), items.tolist())
            ):
                row = rows[window]
                start = starts[window]
                end = ends[window]
                best_similarity = (
                    best_matches[row][item][-1] if item in best_matches[row] else 0
                )
                if best_similarity < 1:
                    window_weights = batch.bag(width, start, end)
                    item_weights = self.items.bag(
                        width, *self.items.bounds[item : item + 2]
                    )
                    similarity = (window_weights & item_weights).total() / (
                        window_weights | item_weights
                    ).total()
                    if (
                        similarity >= self.criteria.threshold
                        and similarity > best_similarity
                    ):
                        span = start - batch.bounds[row], end - start
                        best_matches[row][item] = (
                            self.ids[item],
                            *span,
                            distance,
                            similarity,
                        )
        return [list(matches.values()) for matches in best_matches]

    def _promising_windows(
        self, batch: _HashedTextBatch
    ) -> Iterator[tuple[int, int, np.ndarray, np.ndarray, np.ndarray]]:
        """Per shingle width and item size, yield the rows, starts and ends of windows that could meet the threshold."""
        for width, (item_shingles, sizes) in self.tables.items():
            shingles, weights = batch.shingles(width)
            candidates = np.flatnonzero(
                self.maybe_known.take((shingles >> (64 - _FILTER_BITS)).view(np.int64))
            )
            hits, table_indices = join_sorted(item_shingles, shingles[candidates])
            cumulative_weights = lengths_to_offsets(weights)
            for size in np.unique(sizes[table_indices]).tolist():
                positions = candidates[hits[sizes[table_indices] == size]]
                rows = np.searchsorted(batch.bounds, positions, "right") - 1
                in_bounds = positions + width <= batch.bounds[rows + 1]
                positions = positions[in_bounds]
                rows = rows[in_bounds]
                text_starts = batch.bounds[rows]
                text_ends = batch.bounds[rows + 1]
                max_start = np.minimum(
                    positions, np.maximum(text_starts, text_ends - size)
                )
                min_start = np.maximum(text_starts, positions + width - size)
                min_start[1:] = np.maximum(min_start[1:], max_start[:-1] + 1)
                starts = concat_ranges(min_start, max_start + 1 - min_start)
                rows = np.repeat(rows, max_start + 1 - min_start)
                ends = np.minimum(starts + size, batch.bounds[rows + 1])
                shingle_bounds = np.stack([starts, ends - width + 1])
                shared_weight = np.diff(
                    lengths_to_offsets(weights[positions])[
                        np.searchsorted(positions, shingle_bounds)
                    ],
                    axis=0,
                )[0]
                meets_threshold = (
                    shared_weight
                    / np.diff(cumulative_weights[shingle_bounds], axis=0)[0]
                    >= self.criteria.threshold
                )
                yield width, size, rows[meets_threshold], starts[meets_threshold], ends[
                    meets_threshold
                ]
