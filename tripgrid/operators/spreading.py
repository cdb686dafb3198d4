"""Partitioning, broadcast and skew-handling utilities that balance work across tasks."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import reduce
from itertools import islice
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from tripgrid.settings import BROADCAST_BYTES, CONCURRENT_JOBS, SHARD_ROWS, SLICE_ROWS
from tripgrid.sources.storage import materialize

# Size of one fixed-width value in a Spark row.
VALUE_BYTES = 8

PREAGGREGATION_BATCHES = 50

_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"
_UNLIMITED = str(2**31 - 1)

Task, Result = TypeVar("Task"), TypeVar("Result")


def is_broadcastable(spark: SparkSession, n_bytes: int) -> bool:
    return n_bytes <= BROADCAST_BYTES.get(spark)


def broadcast_if_small(rows: DataFrame, n_bytes: int) -> DataFrame:
    """Mark `rows` for broadcast if `n_bytes` is within the threshold; otherwise hint a sort-merge join."""
    return (
        F.broadcast(rows)
        if is_broadcastable(rows.sparkSession, n_bytes)
        else rows.hint("merge")
    )


def measure_bytes(rows: DataFrame) -> int:
    """Estimate the size in bytes of a materialized table of numeric, datetime, string, struct and array columns."""

    def estimate_size(value: Column, data_type: DataType) -> Column:
        if isinstance(data_type, StructType):
            field_sizes = (
                estimate_size(value[field.name], field.dataType) for field in data_type
            )
            return sum(field_sizes, F.lit(VALUE_BYTES * (len(data_type) + 1)))
        if isinstance(data_type, ArrayType):
            header_bytes = F.lit(2 * VALUE_BYTES).cast("bigint")
            total = F.aggregate(
                value,
                header_bytes,
                lambda acc, x: acc
                + VALUE_BYTES
                + estimate_size(x, data_type.elementType),
            )
            return F.coalesce(total, F.lit(0))
        return (
            F.coalesce(F.octet_length(value), F.lit(0))
            if isinstance(data_type, StringType | BinaryType)
            else F.lit(0)
        )

    return rows.agg(F.sum(estimate_size(F.struct("*"), rows.schema))).first()[0] or 0


def materialize_lookup_table(rows: DataFrame) -> DataFrame:
    """Materialize a lookup table and broadcast it if it is small enough, so joins avoid shuffling the other side."""
    materialized = materialize(rows)
    return broadcast_if_small(materialized, measure_bytes(materialized))


def distinct_keys(rows: DataFrame, *keys: str) -> DataFrame:
    """Return the distinct values of `keys` as a lookup table (see `materialize_lookup_table`)."""
    return materialize_lookup_table(rows.select(*keys).distinct())


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def spread(rows: DataFrame, *by: Column | str) -> DataFrame:
    """Repartition to the configured number of shuffle partitions.

    The explicit count stops AQE from coalescing partitions that are small in bytes but expensive to process.
    """
    return rows.repartition(get_shuffle_partitions(rows.sparkSession), *by)


def aggregate_within_partitions(
    rows: DataFrame,
    keys: list[str],
    aggregates: list[tuple[str, str]],
    agg_schema: str = "",
) -> DataFrame:
    """Pre-aggregate each partition by `keys` using Arrow `aggregates`, whose output DDL is given in `agg_schema`.

    Spark does no partial aggregation before a stateful operator or a `spread`, so all rows of a hot key would
    otherwise go to one task.
    """
    schema = rows.select(keys).schema.toDDL() + (agg_schema and f", {agg_schema}")

    def aggregate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        while buffered := list(islice(batches, PREAGGREGATION_BATCHES)):
            yield from pa.Table.from_batches(buffered).group_by(
                keys, use_threads=False
            ).aggregate(aggregates).to_batches()

    return rows.mapInArrow(aggregate_batches, schema)


@contextmanager
def narrow_batches(spark: SparkSession) -> Iterator[None]:
    """Limit Arrow batches by row count only for jobs started by this thread, unless the session sets a byte limit.

    Spark enforces a byte limit by measuring the batch after every row, which for a fix costs more than writing it.
    """
    previous_limit = spark.sparkContext.getLocalProperty(_BATCH_BYTES)
    spark.sparkContext.setLocalProperty(_BATCH_BYTES, _UNLIMITED)
    try:
        yield
    finally:
        spark.sparkContext.setLocalProperty(_BATCH_BYTES, previous_limit)


def expand_range(
    rows: DataFrame, output_col: str, first: Column, last: Column
) -> DataFrame:
    """Explode each row into one row per `output_col` value from `first` to `last` inclusive.

    Requires `last` >= `first`. Long ranges are split across tasks.
    """
    block_size = SLICE_ROWS.get(rows.sparkSession)
    blocks = rows.withColumn(
        "_start", F.explode(F.sequence(first, last, F.lit(block_size)))
    )
    block_values = F.sequence(
        "_start", F.least(F.col("_start") + (block_size - 1), last)
    )
    return spread(blocks, *blocks.columns).select(
        *rows.columns, F.explode(block_values).alias(output_col)
    )


def skew_join(
    rows: DataFrame, lookup: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `rows`, which may have skewed keys, to a `lookup` table with a bounded number of rows per key.

    AQE splits a skewed partition only if both sides come directly from a shuffle and no downstream operator depends
    on the join's partitioning. A table that was just grouped by the join key does not qualify. Adding the key's hash
    to the join keys forces a new shuffle on both sides, so the skew join optimization always applies.
    """
    keys = [on] if isinstance(on, str) else list(on)
    key_hash = F.xxhash64(
        *(F.col(key).cast(rows.schema[key].dataType.simpleString()) for key in keys)
    )
    left, right = (side.withColumn("_key_hash", key_hash) for side in (rows, lookup))
    return left.join(right, ["_key_hash", *keys], how).drop("_key_hash")


def shard_large_groups(
    rows: DataFrame, keys: Sequence[str], by: Column
) -> tuple[DataFrame, DataFrame]:
    """Split large groups of `rows` into shards of bounded size for a many-to-many join.

    Returns the rows with their `shard`, and a shard index with one row of `keys`, `shard` and `n_in_group` per shard.
    Joining the other side to the index first and then to the sharded rows distributes a hot key across tasks.
    """
    n_shards = F.ceil(F.col("n_in_group") / SHARD_ROWS.get(rows.sparkSession))
    group_sizes = materialize(rows.groupBy(*keys).agg(F.count("*").alias("n_in_group")))
    shard_index = group_sizes.withColumn(
        "shard", F.explode(F.sequence(F.lit(0), n_shards - 1))
    )
    with_sizes = skew_join(
        rows, materialize_lookup_table(group_sizes.where(n_shards > 1)), keys, "left"
    )
    shard_id = F.coalesce(F.pmod(F.xxhash64(by), n_shards), F.lit(0))
    return with_sizes.withColumn("shard", shard_id).drop("n_in_group"), shard_index


def sharded_join(
    rows: DataFrame, other_rows: DataFrame, keys: Sequence[str], by: Column
) -> DataFrame:
    """Perform a salted many-to-many join, sharding large groups of `other_rows` by the hash of `by`.

    The shard count lookup holds only the large groups, so each side is shuffled once as long as it can be broadcast.
    """
    required_shards = F.ceil(F.count("*") / SHARD_ROWS.get(rows.sparkSession)).alias(
        "_n_shards"
    )
    large_groups = materialize_lookup_table(
        other_rows.groupBy(*keys).agg(required_shards).where(F.col("_n_shards") > 1)
    )
    n_shards = F.coalesce("_n_shards", F.lit(1))
    rows = skew_join(rows, large_groups, keys, "left").withColumn(
        "_shard", F.explode(F.sequence(F.lit(0), n_shards - 1))
    )
    other_rows = skew_join(other_rows, large_groups, keys, "left").withColumn(
        "_shard", F.pmod(F.xxhash64(by), n_shards)
    )
    return skew_join(
        rows.drop("_n_shards"), other_rows.drop("_n_shards"), [*keys, "_shard"]
    ).drop("_shard")


def with_surrogate_key(rows: DataFrame, output_col: str) -> DataFrame:
    """Materialize `rows` with a unique numeric surrogate key to use in place of a long id in shuffles."""
    return materialize(rows.withColumn(output_col, F.monotonically_increasing_id()))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)


def run_concurrently(
    spark: SparkSession, func: Callable[[Task], Result], tasks: Iterable[Task]
) -> list[Result]:
    """Apply `func` to independent `tasks` in a thread pool.

    This uses the cores that a sequence of short Spark jobs, such as a model fit, would leave idle.
    """
    pool = ThreadPoolExecutor(CONCURRENT_JOBS.get(spark))
    try:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), task) for task in tasks
        ]
        return [future.result() for future in futures]
    finally:
        pool.shutdown(cancel_futures=True)
