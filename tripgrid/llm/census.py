"""Identify which of each document's keys, such as shingle hashes, also occur elsewhere in the corpus.

A corpus has roughly one key per word, too many to store as individual Spark rows. Entries are therefore shuffled in
compressed packets: partitioned into blocks by key for counting, then repartitioned by document. The block count scales
with the measured corpus size. Hot keys are detected by sampling; they need no counting and are salted by document.
"""

from collections.abc import Callable, Iterator
from math import ceil

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from tripgrid.llm.arrays import mark_run_starts, lookup_sorted, mix64, run_offsets
from tripgrid.llm.settings import BLOCK_ENTRIES, MAX_FAN_OUT
from tripgrid.llm.texts import iter_bounded_batches

# Row indices into an int64 matrix with one column per entry. Callers may append more rows.
DOC, KEY = 0, 1

# A key id stores the log2 of the key's count in the bits at and above this position.
COUNT_SHIFT = 57

_BLOCK_SHIFT = 28
_HOT_KEY_MARKER = 63 << COUNT_SHIFT
_MAX_HOT_KEYS = 2**20
_HOT_SAMPLE_COUNT = 32
_PACKET_SCHEMA = "block long, n_entries long, packet binary"


def assign_shared_key_ids(
    docs: DataFrame,
    extract_entries: Callable[[pa.RecordBatch], np.ndarray],
    summarize: Callable[[np.ndarray], pa.Table],
    schema: str,
    bytes_per_entry: float,
    keep_unshared: bool,
) -> DataFrame:
    """Assign an id to every key, then `summarize` the entries of complete documents into rows of `schema`.

    `extract_entries` returns the entries for a batch of `docs`, roughly one per `bytes_per_entry` of `text`.
    `summarize` receives them in arbitrary order, with each key replaced by its id. Keys that occur only once get id 0,
    and their entries are dropped unless `keep_unshared` is set. All other keys get distinct positive ids that increase
    with frequency.
    """
    spark = docs.sparkSession
    block_entries = BLOCK_ENTRIES.get(spark)
    fan_out = max(MAX_FAN_OUT.get(spark), 2)
    n_bytes = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_blocks = max(
        ceil(n_bytes / bytes_per_entry / block_entries),
        spark.sparkContext.defaultParallelism,
    )
    hot_keys, hot_key_ids = _find_hot_keys(docs, extract_entries, block_entries)
    key_router = _ShuffleRouter(
        lambda entries: np.where(entries[KEY] < 0, entries[DOC], entries[KEY]),
        n_blocks,
        fan_out,
    )
    doc_router = _ShuffleRouter(lambda entries: entries[DOC], n_blocks, fan_out)

    def pack_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entries in _coalesce_batches(
            map(extract_entries, iter_bounded_batches(batches)), block_entries // 2
        ):
            # Clear the sign bit so that negative values can flag entries that already have an id.
            entries[KEY] &= 2**63 - 1
            is_hot, hot_indices = lookup_sorted(hot_keys, entries[KEY])
            entries[KEY, is_hot] = -hot_key_ids[hot_indices]
            yield from key_router.pack(
                entries, TaskContext.get().partitionId()
            ).to_batches()

    def assign_ids(group_key: tuple[pa.Scalar, ...], packets: pa.Table) -> pa.Table:
        entries = _decode_packets(packets)
        block_id = group_key[0].as_py()
        keys, inverse, counts = np.unique(
            entries[KEY], return_inverse=True, return_counts=True
        )
        key_ids = (
            np.log2(counts).astype(np.int64) << COUNT_SHIFT
            | block_id << _BLOCK_SHIFT
            | np.cumsum(counts > 1)
        )
        entries[KEY] = np.where(keys < 0, -keys, np.where(counts > 1, key_ids, 0))[
            inverse
        ]
        return doc_router.pack(
            entries if keep_unshared else entries.compress(entries[KEY] > 0, axis=1),
            block_id,
        )

    def summarize_block(packets: pa.Table) -> pa.Table:
        return summarize(_decode_packets(packets))

    with_ids = key_router.deliver(
        docs.mapInArrow(pack_entries, _PACKET_SCHEMA)
    ).applyInArrow(assign_ids, _PACKET_SCHEMA)
    return doc_router.deliver(with_ids).applyInArrow(summarize_block, schema)


def _find_hot_keys(
    docs: DataFrame,
    extract_entries: Callable[[pa.RecordBatch], np.ndarray],
    block_entries: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted keys estimated to fill at least an eighth of a block, and their ids.

    Missing a hot key affects only performance, not correctness.
    """

    def extract_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_bounded_batches(batches):
            yield pa.record_batch({"key": extract_entries(batch)[KEY] & (2**63 - 1)})

    sample = docs.sample(
        min(1.0, 8 * _HOT_SAMPLE_COUNT / block_entries), seed=1
    ).mapInArrow(extract_keys, "key long")
    frequent_keys = (
        sample.groupBy("key").count().where(F.col("count") >= _HOT_SAMPLE_COUNT)
    )
    top_keys = (
        frequent_keys.orderBy(F.desc("count"), "key")
        .limit(_MAX_HOT_KEYS)
        .toArrow()["key"]
        .to_numpy()
    )
    order = np.argsort(top_keys)
    return top_keys[order], _HOT_KEY_MARKER | (len(order) - order)


class _ShuffleRouter:
    """Routes entries with the same partition key to the same block using a multi-stage shuffle.

    A task writing directly to millions of blocks would emit single-entry packets. Instead, each task writes to at most
    `fan_out` block ranges, and later stages subdivide those ranges.
    """

    def __init__(
        self, key_func: Callable[[np.ndarray], np.ndarray], n_blocks: int, fan_out: int
    ):
        self.address = key_func
        self.n_blocks = n_blocks
        self.widths = [ceil(n_blocks / fan_out)]
        while self.widths[-1] > 1:
            self.widths.append(ceil(self.widths[-1] / fan_out))

    def pack(self, entries: np.ndarray, source_id: int, stage: int = 0) -> pa.Table:
        """Compress `entries` into one packet per target block.

        The target depends only on the entry and `source_id`, so task retries are deterministic.
        """
        width = self.widths[stage]
        targets = (mix64(self.address(entries)) % self.n_blocks // width).view(np.int64)
        sort_keys = targets - targets.min(initial=self.n_blocks)
        order = np.argsort(
            sort_keys.astype(np.min_scalar_type(sort_keys.max(initial=0))),
            kind="stable",
        )
        targets = targets[order]
        bounds = run_offsets(mark_run_starts(targets))
        # Byte shuffle: group bytes by significance so that the unused ones compress to almost nothing.
        byte_planes = (
            entries.take(order, axis=1)
            .view(np.uint8)
            .reshape(*entries.shape, 8)
            .transpose(0, 2, 1)
        )
        compressor = zstandard.ZstdCompressor(level=1)
        packets = [
            compressor.compress(byte_planes[:, :, start:end].copy())
            for start, end in zip(bounds, bounds[1:])
        ]
        blocks = targets[bounds[:-1]] * width + source_id % width
        return pa.table(
            {
                "block": blocks,
                "n_entries": np.diff(bounds),
                "packet": pa.array(packets, pa.binary()),
            }
        )

    def deliver(self, packets: DataFrame, stage: int = 1) -> GroupedData:
        def repack(
            group_key: tuple[pa.Scalar, ...], block_packets: pa.Table
        ) -> pa.Table:
            return self.pack(
                _decode_packets(block_packets), group_key[0].as_py(), stage
            )

        blocks = packets.groupBy("block")
        return (
            blocks
            if stage == len(self.widths)
            else self.deliver(blocks.applyInArrow(repack, _PACKET_SCHEMA), stage + 1)
        )


def _decode_packets(packets: pa.Table) -> np.ndarray:
    decompressor = zstandard.ZstdDecompressor()
    byte_planes = [
        np.frombuffer(decompressor.decompress(packet), np.uint8).reshape(
            -1, 8, n_entries
        )
        for n_entries, packet in zip(
            packets["n_entries"].to_pylist(), packets["packet"].to_pylist()
        )
    ]
    return np.stack(
        np.concatenate(byte_planes, axis=2).transpose(1, 0, 2), axis=2
    ).view(np.int64)[:, :, 0]


def _coalesce_batches(
    batches: Iterator[np.ndarray], min_entries: int
) -> Iterator[np.ndarray]:
    """Concatenate consecutive entry matrices into batches of at least `min_entries`. The last may be smaller."""
    buffer, n_buffered = [], 0
    for batch in batches:
        buffer.append(batch)
        n_buffered += batch.shape[1]
        if n_buffered >= min_entries:
            yield np.hstack(buffer)
            buffer, n_buffered = [], 0
    if buffer:
        yield np.hstack(buffer)
