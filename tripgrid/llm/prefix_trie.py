"""Build a trie of shared conversation prefixes to measure the savings from prefix caching or packing.

The trie is built bottom-up by repeated truncation. Starting at the maximum depth, the conversations that end at each
depth are merged with the nodes carried up from below. Each group becomes a node, which is then truncated by one turn
and regrouped. A node's aggregates are therefore available as soon as the node is created.

Shuffling once per depth would cost hundreds of shuffles for a single long conversation. Instead, conversations are
sorted so that every subtree is contiguous, and each task processes bounded-size blocks through all depths. Only the
ancestors of a block's first and last conversation can have members in other blocks. These few nodes stay open and
enter the next pass as conversations with partial aggregates, until the remainder fits in one block. A prefix shared
by any fraction of the corpus is simply an open node in many blocks.

Conversations too long for one row are split by depth into layers, which are processed in parallel. Lower layers are
processed twice: first to compute their contribution to the subtrees above, then again seeded with those aggregates.
"""

from collections.abc import Iterable, Iterator
from hashlib import sha256
from itertools import groupby, islice
from math import ceil
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tripgrid.functions.literals import alias_columns
from tripgrid.llm.arrays import lengths_to_offsets, parent_indices, concat_ranges
from tripgrid.llm.conversations import (
    TURN_DTYPE,
    split_into_layers,
    turn_count,
    number_turns,
)
from tripgrid.llm.settings import BLOCK_TURNS, CHUNK_TURNS
from tripgrid.llm.tables import settle
from tripgrid.llm.texts import ByteSequences
from tripgrid.operators.spreading import (
    distinct_keys,
    skew_join,
    materialize_lookup_table,
    get_shuffle_partitions,
    union_all,
)

# Per-node aggregates. Until a node is finalized, `saved_tokens` and `n_leaves` cover only its finalized children.
_AGGREGATE_COLUMNS = (
    "conv_id",
    "start",
    "n_convs",
    "n_children",
    "n_leaves",
    "saved_tokens",
)
_CONV_ID, _START, _N_CONVS, _N_CHILDREN, _N_LEAVES, _SAVED = range(
    len(_AGGREGATE_COLUMNS)
)
_MIN_AGGREGATE_INDICES = [_CONV_ID, _START]
_NUMERIC_COLUMNS = (*_AGGREGATE_COLUMNS, "depth", "parent_conv_id")

# Open nodes have a `path`. A finalized node has a `key` if a path ends there, and a `parent_key` if its parent is open.
_NODE_SCHEMA = pa.schema(
    dict.fromkeys(_NUMERIC_COLUMNS, pa.int64())
    | dict.fromkeys(("path", "key", "parent_key"), pa.binary())
)

_ID_RANGE_BITS = 14
_DIGEST_BATCH_SIZE = 2**13


class PrefixTrie(NamedTuple):
    """A trie's `nodes`, plus `ends`, which maps each `conv_id` to the `key` of its terminal node.

    A node's members are the conversations that start with its prefix. Its columns are `conv_id` (the minimum member
    id), `depth` (0 for the root, which has no text), `parent_conv_id` (null for the root), `n_convs`, `n_children`,
    `n_leaves` (leaf nodes in its subtree), `saved_tokens` (UTF-8 bytes of text saved by storing each node of its
    subtree once) and `key` (guaranteed to be set only if a conversation ends at the node).
    """

    nodes: DataFrame
    ends: DataFrame

    def with_end_digests(self) -> DataFrame:
        """Return the nodes with `ends_sha256`, the hash of the sorted, comma-joined ids of the members ending there."""
        has_key = F.col("key").isNotNull()
        keyed_nodes = self.nodes.where(has_key).join(
            _hash_terminal_ids(self.ends), "key", "left"
        )
        nodes = keyed_nodes.unionByName(
            self.nodes.where(~has_key), allowMissingColumns=True
        )
        return nodes.drop("key").fillna(sha256().hexdigest(), "ends_sha256")

    def with_last_turns(self, turn_rows: DataFrame) -> DataFrame:
        """Return the nodes with the `role` and `text` of their last turn, given the input to `collect_turns`."""
        return self.nodes.join(number_turns(turn_rows), ["conv_id", "depth"], "left")


def build_prefix_trie(conversations: DataFrame) -> PrefixTrie:
    """Build a trie with one node per distinct prefix of `turns`, an array of `encode_turn` values.

    If the input has a zero-based `piece` column, as produced by `collect_turns`, all pieces with the same id form one
    conversation of arbitrary length. Otherwise each row is a separate member, even if its id is duplicated. Rows with
    a null `conv_id` are ignored, and null `turns` are treated as empty. Empty input yields no nodes, not even a root.
    """
    path = F.coalesce(
        F.unhex(F.array_join(F.transform("turns", lambda turn: F.hex(turn)), "")),
        F.lit(b""),
    )
    piece_columns = ["piece"] if "piece" in conversations.columns else []
    paths = conversations.select(
        F.col("conv_id").cast("long"), *piece_columns, path.alias("path")
    )
    paths = settle(paths.where(F.col("conv_id").isNotNull()))
    is_deep = (F.col("piece") > 0) | (
        turn_count("path") >= CHUNK_TURNS.get(paths.sparkSession)
    )
    if not piece_columns or paths.where(is_deep).isEmpty():
        return PrefixTrie(_build_nodes(paths).drop("start"), _terminal_node_keys(paths))
    return _build_layered_trie(paths, distinct_keys(paths.where(is_deep), "conv_id"))


def _terminal_node_keys(paths: DataFrame) -> DataFrame:
    return paths.select("conv_id", F.unhex(F.sha2("path", 256)).alias("key"))


def _build_layered_trie(pieces: DataFrame, deep_ids: DataFrame) -> PrefixTrie:
    """Build the trie in layers. A lower layer's depth-1 node, its anchor, duplicates a deepest node one layer up."""
    shallow_paths = skew_join(pieces, deep_ids, "conv_id", "left_anti").drop("piece")
    layers = settle(
        split_into_layers(skew_join(pieces, deep_ids, "conv_id", "left_semi"))
    )
    is_lower_layer = F.col("start") > 0
    seeded_layers = settle(
        layers.join(_aggregate_lower_layers(layers), ["conv_id", "start"])
    )
    top_nodes = _build_nodes(
        seeded_layers.where(~is_lower_layer)
        .unionByName(shallow_paths, allowMissingColumns=True)
        .fillna(0)
    )
    lower_nodes = (
        _build_nodes(seeded_layers.where(is_lower_layer))
        .where("depth > 1")
        .withColumn("depth", F.col("start") + F.col("depth") - 1)
    )
    return PrefixTrie(
        top_nodes.union(lower_nodes).drop("start"),
        _terminal_node_keys(shallow_paths).union(
            _terminal_node_keys(layers.where("last"))
        ),
    )


def _aggregate_lower_layers(layers: DataFrame) -> DataFrame:
    """For each row of `layers`, roll up the aggregates of the deeper anchors whose minimum member id is its own."""
    # Only the next anchor determines whether a full row ends in a leaf, so it must not be counted as a leaf here.
    is_full = turn_count("path") > CHUNK_TURNS.get(layers.sparkSession)
    lower_nodes = _build_nodes(
        layers.where("start > 0").withColumn("n_children", is_full.cast("long"))
    )
    layer_window = Window.partitionBy("conv_id").orderBy(F.desc("start"))
    deeper_window = layer_window.rowsBetween(Window.unboundedPreceding, -1)
    n_children = F.lag("n_children").over(layer_window)
    # A childless next anchor is the row's own terminal node, which already counts itself as a leaf.
    n_leaves = F.sum("n_leaves").over(deeper_window) - n_children.eqNullSafe(0).cast(
        "long"
    )
    aggregates = {
        "n_children": n_children,
        "n_leaves": n_leaves,
        "saved_tokens": F.sum("saved_tokens").over(deeper_window),
    }
    anchors = layers.select("conv_id", "start").join(
        lower_nodes.where("depth = 1"), ["conv_id", "start"], "left"
    )
    return anchors.select("conv_id", "start", *alias_columns(aggregates)).fillna(0)


def _build_nodes(paths: DataFrame) -> DataFrame:
    """Build the trie nodes for `paths`. Missing aggregate columns default to 1 for `n_convs` and 0 otherwise."""
    defaults = {
        name: F.lit(int(name == "n_convs")).cast("long")
        for name in _AGGREGATE_COLUMNS
        if name not in paths.columns
    }
    first_pass, *later_passes = _iter_node_passes(paths.withColumns(defaults))
    parents = union_all(later_passes).select(
        F.col("key").alias("parent_key"), F.col("conv_id").alias("finished_as")
    )
    nodes = skew_join(
        union_all([first_pass, *later_passes]),
        materialize_lookup_table(parents.dropna()),
        "parent_key",
        "left",
    )
    parent_id = F.when(
        F.col("depth") > 0, F.coalesce("finished_as", "parent_conv_id")
    ).alias("parent_conv_id")
    return nodes.select("conv_id", "depth", parent_id, *_AGGREGATE_COLUMNS[1:], "key")


def _iter_node_passes(paths: DataFrame) -> Iterator[DataFrame]:
    """Yield the nodes finalized in each pass. The first pass is always distributed, so there are at least two."""
    block_turns = BLOCK_TURNS.get(paths.sparkSession)
    n_cores = paths.sparkSession.sparkContext.defaultParallelism
    n_turns = _count_turns(paths)
    n_tasks = max(ceil(n_turns / block_turns), n_cores, 2)
    while True:
        nodes = settle(
            _run_node_pass(
                paths,
                min(n_tasks, max(get_shuffle_partitions(paths.sparkSession), 2)),
                block_turns,
            )
        )
        yield nodes.where(F.col("path").isNull()).drop("path")
        if n_tasks == 1:
            return
        paths = nodes.where(F.col("path").isNotNull())
        n_turns_before = n_turns
        n_turns = _count_turns(paths)
        # Many conversations ending along one deep path can leave an entire block open, so increase the block size.
        if 2 * n_turns > n_turns_before:
            block_turns *= 4
        n_tasks = ceil(n_turns / block_turns)


def _count_turns(paths: DataFrame) -> int:
    return paths.agg(F.sum(turn_count("path") + 1)).first()[0] or 1


def _run_node_pass(paths: DataFrame, n_tasks: int, block_turns: int) -> DataFrame:
    def build_partition_nodes(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in _iter_blocks(batches, block_turns):
            yield _build_block_nodes(block, is_alone=n_tasks == 1)

    range_partitioned = paths.select("path", *_AGGREGATE_COLUMNS).repartitionByRange(
        n_tasks, "path", "conv_id"
    )
    return range_partitioned.sortWithinPartitions("path").mapInArrow(
        build_partition_nodes, from_arrow_schema(_NODE_SCHEMA)
    )


def _iter_blocks(
    batches: Iterable[pa.RecordBatch], block_turns: int
) -> Iterator[pa.Table]:
    """Yield blocks of consecutive rows starting in the same range of `block_turns` turns, counting the root per row."""

    def iter_block_slices() -> Iterator[tuple[int, pa.RecordBatch]]:
        n_turns = 0
        for batch in batches:
            offsets = n_turns + lengths_to_offsets(
                pc.binary_length(batch["path"]).to_numpy() // TURN_DTYPE.itemsize + 1
            )
            n_turns = offsets[-1]
            for block_id, start, size in zip(
                *np.unique(offsets[:-1] // block_turns, True, return_counts=True)
            ):
                yield block_id, batch.slice(start, size)

    for _, slices in groupby(iter_block_slices(), itemgetter(0)):
        yield pa.Table.from_batches([batch_slice for _, batch_slice in slices])


def _build_block_nodes(block: pa.Table, is_alone: bool) -> pa.RecordBatch:
    """Build nodes bottom-up from sorted paths. Each node is identified by the row index of a path with its prefix."""
    paths = ByteSequences(block["path"])
    turns = paths.data.view(TURN_DTYPE)
    starts = paths.bounds[:-1] // TURN_DTYPE.itemsize
    lengths = np.diff(paths.bounds) // TURN_DTYPE.itemsize
    lcp_lengths = _adjacent_prefix_lengths(turns, starts, lengths)
    open_depth = (
        np.full(len(block), -1)
        if is_alone
        else _boundary_prefix_lengths(lcp_lengths, lengths)
    )
    input_aggs = np.stack([block[name].to_numpy() for name in _AGGREGATE_COLUMNS])
    length_order = np.argsort(lengths, kind="stable")
    rows_by_length = np.split(
        length_order,
        np.searchsorted(lengths[length_order], np.arange(lengths.max()), "right"),
    )

    # Each array in `node_arrays` has one column per node: aggregates, depth, parent id, then the row indices from
    # which its binary fields are derived.
    node_arrays = []
    child_rows = length_order[:0]
    child_aggs = input_aggs[:, :0]
    key_rows = length_order[:0]
    for depth, terminal_rows in reversed(list(enumerate(rows_by_length))):
        rollup_aggs = child_aggs.copy()
        rollup_aggs[_N_CHILDREN] = 1
        order = np.argsort(
            merged_rows := np.concatenate([child_rows, terminal_rows]), kind="stable"
        )
        merged_rows = merged_rows[order]
        merged_aggs = np.hstack([rollup_aggs, input_aggs[:, terminal_rows]])[:, order]
        group_starts = np.flatnonzero(
            (lcp_lengths[merged_rows] < depth) | (np.arange(len(merged_rows)) == 0)
        )
        node_rows = merged_rows[group_starts]
        node_aggs = np.add.reduceat(merged_aggs, group_starts, axis=1)
        node_aggs[_MIN_AGGREGATE_INDICES] = np.minimum.reduceat(
            merged_aggs[_MIN_AGGREGATE_INDICES], group_starts, axis=1
        )
        is_open = open_depth[node_rows] >= depth

        parents = np.searchsorted(node_rows, child_rows, "right") - 1
        parent_key_rows = np.where(is_open[parents], child_rows, -1)
        node_arrays.append(
            _stack_fields(
                child_aggs,
                depth + 1,
                node_aggs[_CONV_ID, parents],
                -1,
                key_rows,
                parent_key_rows,
            )
        )
        node_arrays.append(
            _stack_fields(node_aggs[:, is_open], depth, 0, node_rows[is_open], -1, -1)
        )

        child_rows = node_rows[~is_open]
        child_aggs = node_aggs[:, ~is_open]
        key_rows = np.where(lengths[child_rows] == depth, child_rows, -1)
        child_aggs[_N_LEAVES] += child_aggs[_N_CHILDREN] == 0
        if depth:
            child_aggs[_SAVED] += (child_aggs[_N_CONVS] - 1) * turns["n_bytes"][
                starts[child_rows] + depth - 1
            ]
    *numeric_columns, open_rows, key_rows, parent_key_rows = np.hstack(
        [*node_arrays, _stack_fields(child_aggs, 0, 0, -1, key_rows, -1)]
    )
    depths = numeric_columns[_NUMERIC_COLUMNS.index("depth")]

    def extract_prefixes(
        row_indices: np.ndarray, n_turns: np.ndarray, hashed: bool
    ) -> pa.Array:
        is_valid = row_indices >= 0
        spans = zip(starts[row_indices[is_valid]].tolist(), n_turns[is_valid].tolist())
        values = (turns[start : start + length].tobytes() for start, length in spans)
        values = pa.array(
            [sha256(value).digest() if hashed else value for value in values],
            pa.binary(),
        )
        return values.take(pa.array(np.cumsum(is_valid) - 1, mask=~is_valid))

    binary_columns = (
        extract_prefixes(open_rows, depths, False),
        extract_prefixes(key_rows, depths, True),
        extract_prefixes(parent_key_rows, depths - 1, True),
    )
    return pa.record_batch([*numeric_columns, *binary_columns], schema=_NODE_SCHEMA)


def _stack_fields(aggregates: np.ndarray, *fields: np.ndarray | int) -> np.ndarray:
    return np.vstack(
        [aggregates, *(np.broadcast_to(field, aggregates.shape[1]) for field in fields)]
    )


def _adjacent_prefix_lengths(
    turns: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    lcp_lengths = np.minimum(lengths, np.append(0, lengths[:-1]))
    row_indices = parent_indices(lcp_lengths)
    positions = concat_ranges(0, lcp_lengths)
    is_mismatch = (
        turns[starts[row_indices] + positions]
        != turns[starts[row_indices - 1] + positions]
    )
    np.minimum.at(lcp_lengths, row_indices[is_mismatch], positions[is_mismatch])
    return lcp_lengths


def _boundary_prefix_lengths(
    lcp_lengths: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """For each sorted path, return the length in turns of its longest common prefix with the first or last path."""
    lcp_with_first = np.minimum.accumulate(np.append(lengths[0], lcp_lengths[1:]))
    lcp_with_last = np.minimum.accumulate(
        np.append(lcp_lengths[1:], lengths[-1])[::-1]
    )[::-1]
    return np.maximum(lcp_with_first, lcp_with_last)


def _hash_terminal_ids(ends: DataFrame) -> DataFrame:
    """Compute `ends_sha256` over the conversation ids of each `key`.

    Partial SHA-256 digests cannot be merged. Ids are therefore sorted and concatenated in parallel within bounded
    ranges, and only the resulting strings are streamed through the hash sequentially.
    """

    def hash_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for row in zip(batch["key"].to_pylist(), batch["ids"].to_pylist())
        )
        digests = (
            (key, _joined_sha256(ids for _, ids in id_chunks))
            for key, id_chunks in groupby(rows, itemgetter(0))
        )
        while digest_batch := list(islice(digests, _DIGEST_BATCH_SIZE)):
            yield pa.record_batch(
                list(map(pa.array, zip(*digest_batch))), ["key", "ends_sha256"]
            )

    ids = F.array_join(
        F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ","
    ).cast("binary")
    id_chunks = ends.groupBy(
        "key", F.shiftright("conv_id", _ID_RANGE_BITS).alias("id_range")
    ).agg(ids.alias("ids"))
    sorted_chunks = id_chunks.repartition("key").sortWithinPartitions("key", "id_range")
    return sorted_chunks.mapInArrow(hash_partition, "key binary, ends_sha256 string")


def _joined_sha256(chunks: Iterator[bytes]) -> str:
    hasher = sha256(next(chunks))
    for chunk in chunks:
        hasher.update(b"," + chunk)
    return hasher.hexdigest()
