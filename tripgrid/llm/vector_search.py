"""Exact top-k search by integer inner product over a bit-sliced index.

The index stores the most significant bits of each dimension as bitmaps, in blocks of bounded size. A query sums those
slices with bitmap arithmetic and finds the k-th largest sum, starting from the most significant slice. The truncated
bits add a bounded error, so only candidates within that margin of the k-th sum or above it need exact rescoring. Each
query batch is searched against each index block, and Spark merges the per-block results.

A vector is oversized if a component exceeds 62 bits. Oversized vectors are excluded from the slices and rescored for
every query, and an oversized query rescores every row. These scores use arbitrary-precision integers.
"""

import json
from collections.abc import Iterator
from math import ceil, inf

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripgrid.llm.arrays import parent_indices, concat_ranges
from tripgrid.llm.bit_slices import (
    filter_at_least,
    kth_largest,
    bitmap_to_indices,
    to_bitmap,
    weighted_sum,
)
from tripgrid.llm.settings import BLOCK_QUERIES, BLOCK_VECTORS
from tripgrid.llm.tables import settle
from tripgrid.operators.spreading import spread

_SAFE_MAGNITUDE_LIMIT = 2.0**62
_FLOAT_INTEGRAL_THRESHOLD = 2.0**52
_INT64_INFO = np.iinfo(np.int64)
_HIT_FIELDS = ("query_id", "vec_id", "score", "overflows")


def quantize_vectors(embeddings: DataFrame, scale: int = 1024) -> DataFrame:
    """Quantize each `embedding` to a `vector` of doubles, floor(scale * x) per component, with one row per `vec_id`.

    Rows with a null id, a null vector, or a null or non-finite component are dropped. Duplicate ids are resolved by
    keeping the smallest vector. Raises an error if a component overflows to infinity when scaled.
    """

    def quantize(x: Column) -> Column:
        scaled = x.cast("double") * scale
        overflow_error = F.raise_error(
            F.format_string("vector %s is too large to be scaled", "vec_id")
        )
        magnitude = F.abs(scaled)
        return (
            F.when(magnitude < _FLOAT_INTEGRAL_THRESHOLD, F.floor(scaled))
            .when(magnitude < inf, scaled)
            .otherwise(overflow_error)
        )

    is_valid = F.col("vec_id").isNotNull() & F.forall(
        "embedding", lambda x: F.abs(x.cast("double")) < inf
    )
    by_id = embeddings.where(is_valid).groupBy(
        F.col("vec_id").cast("long").alias("vec_id")
    )
    return by_id.agg(F.min("embedding").alias("vector")).withColumn(
        "vector", F.transform("vector", quantize)
    )


def build_index(vectors: DataFrame, n_slices: int = 7) -> DataFrame:
    """Build a storable index, one row per block, from rows with a unique `vec_id` and an integer-valued `vector`."""

    def index_block(group_key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("vec_id")
        matrix = _to_padded_matrix(rows["vector"])
        is_oversized = _is_oversized(matrix)
        oversized = [
            (row, _to_bigint_array(matrix[row]).tolist())
            for row in np.flatnonzero(is_oversized).tolist()
        ]
        values = np.where(is_oversized[:, None], 0, matrix).astype(np.int64)
        offsets = values - values.min(axis=0)
        n_dropped = max(int(offsets.max(initial=0)).bit_length() - n_slices, 0)
        slices = np.stack(
            [
                to_bitmap(offsets.T >> (n_dropped + bit) & 1 == 1)
                for bit in range(n_slices)
            ]
        )
        downcast = values.astype(
            np.min_scalar_type(-1 - int(np.abs(values).max(initial=0)))
        )
        metadata = {
            "block": group_key[0].as_py(),
            "n_slices": n_slices,
            "n_dropped": n_dropped,
            "width": values.shape[1],
        }
        arrays = {
            "ids": rows["vec_id"].to_numpy(),
            "slices": slices,
            "values": downcast,
        }
        string_fields = {
            "value_type": downcast.dtype.name,
            "oversized": json.dumps(oversized),
        }
        return pa.Table.from_pylist(
            [
                metadata
                | {name: array.tobytes() for name, array in arrays.items()}
                | string_fields
            ]
        )

    n_blocks = ceil(vectors.count() / BLOCK_VECTORS.get(vectors.sparkSession))
    schema = "block long, n_slices long, n_dropped long, width long, ids binary, slices binary, values binary"
    blocks = vectors.select(
        _assign_block_id(n_blocks).alias("block"), "vec_id", "vector"
    ).groupBy("block")
    return settle(
        blocks.applyInArrow(
            index_block, f"{schema}, value_type string, oversized string"
        )
    )


def search_top_k(
    index: DataFrame, queries: DataFrame, k: int = 10, skip_own_id: bool = True
) -> DataFrame:
    """Return the top `k` matches for each query as `query_id`, `rank`, `vec_id` and `score`.

    Each row of `queries` needs a unique `vec_id` and a `vector`. Ranks run from 1 to `k`, or to the number of
    candidates if there are fewer, and ties go to the smaller id. Shorter vectors are zero-padded. If a top-k score
    overflows 64 bits, the error identifies both vectors.
    """
    if k < 1:
        raise ValueError(f"k must be positive, not {k}")

    def search(query_batch: pa.Table, blocks: pa.Table) -> pa.Table:
        results = [
            hits
            for block in blocks.to_pylist()
            for hits in _search_block(block, query_batch, k, skip_own_id)
        ]
        return pa.table(
            list(np.hstack([np.zeros((len(_HIT_FIELDS), 0), np.int64), *results])),
            list(_HIT_FIELDS),
        )

    n_blocks = (index.agg(F.max("block")).first()[0] or 0) + 1
    n_batches = max(ceil(queries.count() / BLOCK_QUERIES.get(queries.sparkSession)), 1)
    replicated_queries = queries.select(
        _explode_block_ids(n_blocks).alias("block"),
        _assign_block_id(n_batches).alias("batch"),
        "vec_id",
        "vector",
    )
    left, right = (
        spread(side, "block", "batch").groupBy("block", "batch")
        for side in (
            replicated_queries,
            index.withColumn("batch", _explode_block_ids(n_batches)),
        )
    )
    hits = left.cogroup(right).applyInArrow(
        search, ", ".join(f"{name} long" for name in _HIT_FIELDS)
    )
    overflow_sign = F.col("overflows") * F.signum("score")
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(
            F.desc("score"), overflow_sign.desc(), "vec_id"
        )
    )
    error_message = F.format_string(
        "the score of vector %s for query %s is beyond 64 bits", "vec_id", "query_id"
    )
    score = (
        F.when(F.col("overflows") == 0, F.col("score"))
        .otherwise(F.raise_error(error_message))
        .alias("score")
    )
    return (
        hits.withColumn("rank", rank)
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", score)
    )


def _assign_block_id(n_blocks: int) -> Column:
    return F.pmod(F.xxhash64("vec_id"), F.lit(max(n_blocks, 1)))


def _explode_block_ids(n_blocks: int) -> Column:
    return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n_blocks - 1)))


def _to_padded_matrix(vectors: pa.ChunkedArray, min_width: int = 0) -> np.ndarray:
    vectors = vectors.combine_chunks()
    lengths = vectors.value_lengths().to_numpy()
    components = vectors.flatten().to_numpy()
    matrix = np.zeros((len(lengths), lengths.max(initial=min_width)), components.dtype)
    matrix[parent_indices(lengths), concat_ranges(0, lengths)] = components
    return matrix


def _is_oversized(vectors: np.ndarray) -> np.ndarray:
    return (np.abs(vectors.astype(float)) >= _SAFE_MAGNITUDE_LIMIT).any(axis=-1)


def _to_bigint_array(vector: np.ndarray) -> np.ndarray:
    return np.array(list(map(int, vector)), object)


def _search_block(
    block: dict, queries: pa.Table, k: int, skip_own_id: bool
) -> Iterator[np.ndarray]:
    """Yield the `_HIT_FIELDS` of each query's top `k` rows in the block. Overflowing scores are clamped to int64."""
    ids = np.frombuffer(block["ids"], np.int64)
    width = block["width"]
    oversized = dict(json.loads(block["oversized"]))
    values = (
        np.frombuffer(block["values"], block["value_type"])
        .reshape(len(ids), width)
        .astype(np.int64)
    )
    slices = np.frombuffer(block["slices"], np.uint64).reshape(
        block["n_slices"], width, ceil(len(ids) / 64)
    )
    max_abs = np.abs(values).max(axis=0).astype(float)
    is_sliced = ~np.isin(np.arange(len(ids)), list(oversized))
    for query_id, query in zip(
        queries["vec_id"].to_pylist(),
        _to_padded_matrix(queries["vector"], width)[:, :width],
    ):
        is_candidate = (ids != query_id) | (not skip_own_id)
        is_oversized_query = _is_oversized(query)
        candidates = to_bitmap(is_candidate & is_sliced)
        if not is_oversized_query:
            query = query.astype(np.int64)
            sums = weighted_sum(slices, query)
            error_bound = sum(np.abs(query).tolist()) if block["n_dropped"] else 0
            candidates = filter_at_least(
                sums, candidates, max(kth_largest(sums, candidates, k) - error_bound, 0)
            )
        rows = bitmap_to_indices(candidates | to_bitmap(is_candidate & ~is_sliced))
        if (
            oversized
            or is_oversized_query
            or max_abs @ np.abs(query) >= _SAFE_MAGNITUDE_LIMIT
        ):
            exact_vectors = [
                oversized.get(row) or values[row].tolist() for row in rows.tolist()
            ]
            scores = np.array(exact_vectors, object).reshape(
                len(rows), width
            ) @ _to_bigint_array(query)
        else:
            scores = values[rows] @ query
        top_k = np.argsort(-scores, kind="stable")[:k]
        clamped = np.maximum(
            np.minimum(scores[top_k], _INT64_INFO.max), _INT64_INFO.min
        )
        yield np.array(
            [
                np.full(len(top_k), query_id),
                ids[rows[top_k]],
                clamped,
                clamped != scores[top_k],
            ],
            np.int64,
        )
