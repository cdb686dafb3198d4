"""Compress fixes into packs to reduce shuffle size.

As a separate row, a fix takes about 100 bytes in a sort, mostly for its trip id. A pack stores many fixes under one
copy of their keys, delta-encoded and with zero bytes removed. Spark partitions, shuffles and sorts the packs, and each
task decompresses a bounded number of them at a time. The encoding is lossless: every value round-trips bit for bit.
"""

import sys
from collections.abc import Callable, Iterator, Mapping, Sequence
from itertools import islice
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession

from tripgrid.functions.measures import MICROS_PER_SECOND
from tripgrid.operators.ordering import OrderedGroups
from tripgrid.operators.spreading import skew_join
from tripgrid.settings import SLICE_ROWS

cloudpickle.register_pickle_by_value(sys.modules[__name__])

PACK_ROWS = 256

# Rows per task, as a multiple of the maximum unsliced group size. Spark can still sort this many in memory.
_GROUPS_PER_TASK = 8
_BATCHES_PACKED_AT_ONCE = 25
_PACKS_OPENED_AT_ONCE = 1024
_STEPS_PER_DEGREE = 1e6
_DTYPES = {
    "timestamp_ntz": "datetime64[us]",
    "double": "float64",
    "bigint": "int64",
    "boolean": "bool",
}
_PACK_FIELDS = "n_packed int, is_set binary, set_bytes binary"


class GroupBatch(NamedTuple):
    """A batch of complete groups: one `keys` row per group, plus their sorted rows, each with its `group` index."""

    keys: pa.RecordBatch
    group: np.ndarray
    columns: dict[str, np.ndarray]

    def rows(
        self, row_indices: np.ndarray | slice, **columns: np.ndarray | pa.Array
    ) -> pa.RecordBatch:
        """Build a record batch from the keys of the selected rows, followed by `columns`."""
        return _build_keyed_batch(self.keys.take(self.group[row_indices]), columns)


def can_pack(rows: DataFrame, names: Sequence[str]) -> bool:
    return all(spark_type in _DTYPES for _, spark_type in rows.select(*names).dtypes)


def map_groups(
    ordered: OrderedGroups,
    func: Callable[[GroupBatch], pa.RecordBatch],
    value_schema: str,
    extra_columns: Sequence[str] = (),
    by_range: bool = False,
) -> DataFrame:
    """Co-locate each group or slice and apply `func`, which returns the `part` columns followed by `value_schema`.

    `func` receives the order columns and `extra_columns`, sorted by all of them.
    """
    partition_keys = list(ordered.part)
    n_partitions = estimate_partition_count(
        ordered.rows.sparkSession, ordered.estimated_rows
    )
    packs, dtypes = _pack(
        ordered.rows, partition_keys, [*ordered.order, *extra_columns]
    )

    def apply_to_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, group_ids in _iter_complete_groups(batches, partition_keys):
            columns, row_group_ids = _decompress_packs(batch, dtypes), group_ids.repeat(
                batch["n_packed"].to_numpy()
            )
            order = np.lexsort([*reversed(columns.values()), row_group_ids])
            keys = batch.select(partition_keys).filter(run_start_mask(group_ids))
            yield func(
                GroupBatch(
                    keys,
                    row_group_ids,
                    {name: column[order] for name, column in columns.items()},
                )
            )

    shuffled = (packs.repartitionByRange if by_range else packs.repartition)(
        n_partitions, *partition_keys
    )
    return shuffled.sortWithinPartitions(partition_keys).mapInArrow(
        apply_to_groups, f"{_fields(packs, partition_keys)}, {value_schema}"
    )


def sort_packed(rows: DataFrame, keys: Sequence[str], estimated_rows: int) -> DataFrame:
    """Range-partition and sort `rows` by `keys`, placing the key columns first. Non-key columns must not be null."""
    packs, dtypes = _pack(rows, list(keys), rows.drop(*keys).columns)
    sorted_packs = packs.repartitionByRange(
        estimate_partition_count(rows.sparkSession, estimated_rows), *keys
    ).sortWithinPartitions(*keys)
    return _unpack(sorted_packs, list(keys), dtypes, _fields(rows, [*keys, *dtypes]))


def semi_join_packed(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Semi-join `rows` to a distinct `lookup` on `keys`, placing the keys first. Non-key columns must not be null."""
    packs, dtypes = _pack(rows, list(keys), rows.drop(*keys).columns)
    return _unpack(
        skew_join(packs, lookup, keys, "left_semi"),
        list(keys),
        dtypes,
        _fields(rows, [*keys, *dtypes]),
    )


def estimate_partition_count(spark: SparkSession, n_rows: int) -> int:
    """Estimate the partition count for `n_rows` rows. Spark would use the compressed size and choose too few."""
    n_groups = max(n_rows / SLICE_ROWS.get(spark), 1)
    return ceil(
        max(
            n_groups / _GROUPS_PER_TASK,
            min(n_groups, spark.sparkContext.defaultParallelism),
        )
    )


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the first row and every row that differs from the previous one in any column."""
    return np.append(
        True, np.logical_or.reduce([column[1:] != column[:-1] for column in columns])
    )


def positions_in_runs(values: np.ndarray) -> np.ndarray:
    """Return each value's zero-based position within its run of consecutive equal values."""
    index = np.arange(len(values))
    return index - np.maximum.accumulate(index * run_start_mask(values))


def _pack(
    rows: DataFrame, keys: list[str], names: list[str]
) -> tuple[DataFrame, dict[str, str]]:
    """Pack the `names` columns by `keys` within each partition. Return the packs and those columns' NumPy dtypes."""

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        while buffered := list(islice(filter(len, batches), _BATCHES_PACKED_AT_ONCE)):
            batch = pa.concat_batches(buffered)
            group_ids = _factorize_keys(batch.select(keys))
            order = np.argsort(group_ids, kind="stable")
            starts = np.flatnonzero(
                positions_in_runs(group_ids[order]) % PACK_ROWS == 0
            )
            columns = (
                batch[name].to_numpy(zero_copy_only=False)[order] for name in names
            )
            words = np.column_stack(
                [word for column in columns for word in _encode_column(column)]
            )
            yield _build_keyed_batch(
                batch.select(keys).take(order[starts]), _compress_packs(words, starts)
            )

    packs = rows.select(*keys, *names).mapInArrow(
        pack_batches, f"{_fields(rows, keys)}, {_PACK_FIELDS}"
    )
    return packs, {
        name: _DTYPES[spark_type] for name, spark_type in rows.select(names).dtypes
    }


def _unpack(
    packs: DataFrame, keys: list[str], dtypes: Mapping[str, str], schema: str
) -> DataFrame:
    def unpack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _split_batches(batches):
            pack_indices = np.arange(len(batch)).repeat(batch["n_packed"].to_numpy())
            yield _build_keyed_batch(
                batch.select(keys).take(pack_indices), _decompress_packs(batch, dtypes)
            )

    return packs.mapInArrow(unpack_batches, schema)


def _encode_column(column: np.ndarray) -> Sequence[np.ndarray]:
    """Encode a column as integers. Timestamps and degrees split into a quantized value and a residual, often zero."""
    if column.dtype.kind == "M":
        return np.divmod(column.view(np.int64), MICROS_PER_SECOND)
    if column.dtype.kind == "f":
        with np.errstate(all="ignore"):
            quantized = np.rint(column * _STEPS_PER_DEGREE).astype(np.int64)
        return quantized, column.view(np.int64) - (quantized / _STEPS_PER_DEGREE).view(
            np.int64
        )
    return (column.astype(np.int64),)


def _decode_column(words: Iterator[np.ndarray], dtype: np.dtype) -> np.ndarray:
    if dtype.kind == "M":
        return (next(words) * MICROS_PER_SECOND + next(words)).view(dtype)
    if dtype.kind == "f":
        return ((next(words) / _STEPS_PER_DEGREE).view(np.int64) + next(words)).view(
            dtype
        )
    return next(words).astype(dtype)


def _compress_packs(
    words: np.ndarray, starts: np.ndarray
) -> dict[str, np.ndarray | pa.Array]:
    """Compress `words` into packs beginning at the row indices `starts`, and return the `_PACK_FIELDS` columns."""
    deltas = np.diff(words, axis=0, prepend=0)
    deltas[starts] = words[starts]
    # Zigzag encoding gives small negative deltas as many zero bytes as positive ones.
    raw_bytes = ((deltas << 1) ^ (deltas >> 63)).view(np.uint8).ravel()
    is_set, row_offsets = np.packbits(nonzero := raw_bytes != 0), np.append(
        starts, len(words)
    )
    sizes = np.add.reduceat(
        np.bitwise_count(is_set), starts * words.shape[1], dtype=np.int64
    )
    return {
        "n_packed": np.diff(row_offsets).astype(np.int32),
        "is_set": _to_binary_array(is_set, row_offsets * words.shape[1]),
        "set_bytes": _to_binary_array(
            raw_bytes.compress(nonzero), np.append(0, sizes.cumsum())
        ),
    }


def _decompress_packs(
    packs: pa.RecordBatch, dtypes: Mapping[str, str]
) -> dict[str, np.ndarray]:
    is_set, set_bytes = (
        np.frombuffer(b"".join(packs[name].to_pylist()), np.uint8)
        for name in ("is_set", "set_bytes")
    )
    raw_bytes = np.unpackbits(is_set)
    sizes = packs["n_packed"].to_numpy()
    raw_bytes[np.flatnonzero(raw_bytes.view(bool))] = set_bytes
    zigzag = raw_bytes.view(np.uint64).reshape(sizes.sum(), -1)
    deltas = ((zigzag >> 1) ^ -(zigzag & 1)).view(np.int64)
    starts = sizes.cumsum() - sizes
    deltas[starts[1:]] -= np.add.reduceat(deltas, starts)[:-1]
    words = map(np.cumsum, deltas.T)
    return {
        name: _decode_column(words, np.dtype(dtype)) for name, dtype in dtypes.items()
    }


def _iter_complete_groups(
    batches: Iterator[pa.RecordBatch], keys: list[str]
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield sorted packs in batches aligned to group boundaries, along with each pack's group id."""
    buffered = []
    for batch in _split_batches(batches):
        with_previous_row = pa.concat_batches(
            [*(previous[-1:] for previous in buffered[-1:]), batch]
        )
        group_ids = _factorize_keys(with_previous_row.select(keys))
        if group_ids[-1]:
            end = len(batch) - np.count_nonzero(group_ids == group_ids[-1])
            complete, buffered, batch = (
                pa.concat_batches([*buffered, batch[:end]]),
                [],
                batch[end:],
            )
            yield complete, _factorize_keys(complete.select(keys))
        buffered.append(batch)
    if buffered:
        complete = pa.concat_batches(buffered)
        yield complete, _factorize_keys(complete.select(keys))


def _split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from (
            batch.slice(start, _PACKS_OPENED_AT_ONCE)
            for start in range(0, len(batch), _PACKS_OPENED_AT_ONCE)
        )


def _factorize_keys(keys: pa.RecordBatch) -> np.ndarray:
    """Assign each distinct key a zero-based integer code, in order of first appearance."""

    def factorize(values: pa.Array) -> np.ndarray:
        return (
            values.dictionary_encode(null_encoding="encode")
            .indices.to_numpy()
            .astype(np.int64)
        )

    codes = factorize(keys.column(0))
    for column in keys.columns[1:]:
        codes = factorize(pa.array(codes * len(keys) + factorize(column)))
    return codes


def _to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def _build_keyed_batch(
    keys: pa.RecordBatch, columns: Mapping[str, np.ndarray | pa.Array]
) -> pa.RecordBatch:
    return pa.record_batch({**dict(zip(keys.schema.names, keys.columns)), **columns})


def _fields(rows: DataFrame, names: Sequence[str]) -> str:
    return ", ".join(
        f"`{name}` {spark_type}" for name, spark_type in rows.select(*names).dtypes
    )
