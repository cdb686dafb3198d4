"""Encode conversations as compact turn codes, in rows of bounded size regardless of conversation length.

Logs that replace missing session ids with a default value are skewed: one conversation holds a large share of all
turns. Such a conversation is sorted in slices and stored in chunks (the `piece` column), and only a few summary values
per chunk are ever gathered in a single task.
"""

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripgrid.functions.measures import floor_div
from tripgrid.llm.settings import CHUNK_TURNS
from tripgrid.llm.tables import settle
from tripgrid.operators.ordering import order_rows
from tripgrid.operators.spreading import (
    expand_range,
    skew_join,
    materialize_lookup_table,
)

# A turn code is 128 bits of the SHA-256 of the role and text, followed by the text's length in bytes.
# A path is a concatenation of turn codes.
TURN_DTYPE = np.dtype([("digest", "V16"), ("n_bytes", ">u4")])

_CONTENT_COLUMNS = ("role", "text")
_TIE_BREAK_COLUMNS = tuple(f"tied_{name}" for name in _CONTENT_COLUMNS)


def encode_turn(role: Column, text: Column) -> Column:
    """Encode a turn as a fixed-size 20-byte code. A null role or text is treated as an empty string."""
    role = _null_to_empty(role)
    text = _null_to_empty(text)
    digest = F.sha2(F.concat_ws(":", F.octet_length(role), role, text), 256)
    return F.unhex(
        F.concat(
            F.substring(digest, 1, 32), F.lpad(F.hex(F.octet_length(text)), 8, "0")
        )
    )


def collect_turns(df: DataFrame) -> DataFrame:
    """Aggregate rows of `conv_id`, `turn`, `role` and `text` into each conversation's ordered, encoded `turns`.

    A typical conversation produces one row with `piece` 0. One longer than `CHUNK_TURNS` spans multiple chunks.

    Turns are ordered by `turn` (nulls first), then role and text. Duplicate rows count as separate turns, and rows with
    a null `conv_id` are dropped. Texts are hashed map-side; only those needed for tie-breaking are shuffled.
    """
    turns, has_long = _add_sort_keys(df)
    encoded = turns.withColumn("code", encode_turn(F.col("role"), F.col("text"))).drop(
        *_CONTENT_COLUMNS
    )

    def collect_codes(
        turns_df: DataFrame, chunk_index: Column, *order_by: str
    ) -> DataFrame:
        codes = F.sort_array(F.collect_list(F.struct(*order_by, "code")))["code"]
        return turns_df.groupBy("conv_id", chunk_index.cast("long").alias("piece")).agg(
            codes.alias("turns")
        )

    short_conversations = collect_codes(
        encoded.where("NOT is_long"), F.lit(0), "turn", *_TIE_BREAK_COLUMNS
    )
    if not has_long:
        return short_conversations
    chunk_index = floor_div(F.col("depth") - 1, CHUNK_TURNS.get(df.sparkSession))
    return short_conversations.union(
        collect_codes(
            _add_depth(settle(encoded.where("is_long"))), chunk_index, "depth"
        )
    )


def number_turns(df: DataFrame) -> DataFrame:
    """Return each turn's `conv_id`, `role`, `text` and `depth`, its 1-based position in `collect_turns` order."""
    turns, _ = _add_sort_keys(df)
    return _add_depth(turns).select("conv_id", "depth", *_CONTENT_COLUMNS)


def turn_count(path_col: str) -> Column:
    return floor_div(F.length(path_col), TURN_DTYPE.itemsize)


def split_into_layers(chunks: DataFrame) -> DataFrame:
    """Re-chunk the `path`s of numbered chunks so that all conversations are split at the same depths.

    Each row has a `conv_id`, a `start` depth that is a multiple of `CHUNK_TURNS`, and a `last` flag. A full row is
    always followed by another row, which is not flagged as last if it is empty. Unless `start` is 0, the `path` begins
    with a prefix hash (`anchor`): a synthetic turn with no text that is equal for rows with identical preceding turns.
    """
    layer_turns = CHUNK_TURNS.get(chunks.sparkSession)
    start = F.col("start")
    offset = F.col("offset")
    size = F.col("size")
    sizes = chunks.select("conv_id", "piece", turn_count("path").alias("size"))
    offsets = sizes.withColumn(
        "offset",
        F.sum(size).over(Window.partitionBy("conv_id").orderBy("piece")) - size,
    )
    starts = F.sequence(
        offset - offset % layer_turns, offset + size, F.lit(layer_turns)
    )
    first = F.greatest(start - offset, F.lit(0))
    end = F.least(start + layer_turns - offset, size)
    segment = F.col("path").substr(
        (first * TURN_DTYPE.itemsize + 1).cast("int"),
        ((end - first) * TURN_DTYPE.itemsize).cast("int"),
    )
    segments = F.sort_array(F.collect_list(F.struct("piece", segment.alias("part"))))[
        "part"
    ]
    layers = settle(
        chunks.join(offsets, ["conv_id", "piece"])
        .withColumn("start", F.explode(starts))
        .groupBy("conv_id", "start")
        .agg(
            F.aggregate(segments, F.lit(b""), lambda acc, x: F.concat(acc, x)).alias(
                "path"
            )
        )
    )

    window = Window.partitionBy("conv_id").orderBy("start")
    hash_cols = ("high", "low")
    hashes = (
        F.xxhash64(F.lit(name), start, F.sha2("path", 256)).alias(name)
        for name in hash_cols
    )
    prefix_hashes = (
        F.bit_xor(name).over(window.rowsBetween(Window.unboundedPreceding, -1))
        for name in hash_cols
    )
    prefix_code = F.unhex(
        F.rpad(
            F.concat(*(F.lpad(F.hex(bits), 16, "0") for bits in prefix_hashes)),
            2 * TURN_DTYPE.itemsize,
            "0",
        )
    )
    is_last = ((size > 0) | (start == 0)) & (F.lead(size, default=0).over(window) == 0)
    layer_metadata = layers.select(
        "conv_id", "start", turn_count("path").alias("size"), *hashes
    )
    layer_metadata = layer_metadata.select(
        "conv_id", "start", prefix_code.alias("anchor"), is_last.alias("last")
    )
    prefixed_path = F.coalesce(F.concat("anchor", "path"), "path").alias("path")
    return layers.join(layer_metadata, ["conv_id", "start"]).select(
        "conv_id", "start", "last", prefixed_path
    )


def _null_to_empty(value: Column) -> Column:
    return F.coalesce(value.cast("string"), F.lit(""))


def _add_sort_keys(df: DataFrame) -> tuple[DataFrame, bool]:
    """Return the turns with `is_long` and `_TIE_BREAK_COLUMNS` added, and whether any conversation is long.

    The tie-break columns are empty strings in conversations without ties.
    """
    content_cols = (
        _null_to_empty(F.col(name)).alias(name) for name in _CONTENT_COLUMNS
    )
    turns = df.select(F.col("conv_id").cast("long"), "turn", *content_cols).where(
        F.col("conv_id").isNotNull()
    )
    has_ties = F.max("count") > 1
    is_long = F.sum("count") > CHUNK_TURNS.get(df.sparkSession)
    counts = turns.groupBy("conv_id", "turn").count().groupBy("conv_id")
    flagged = counts.agg(has_ties.alias("has_ties"), is_long.alias("is_long")).where(
        "has_ties OR is_long"
    )
    flagged = materialize_lookup_table(flagged)
    tie_breaks = dict(
        zip(
            _TIE_BREAK_COLUMNS,
            (
                F.when(F.col("has_ties"), F.col(name)).otherwise("")
                for name in _CONTENT_COLUMNS
            ),
        )
    )
    with_sort_keys = (
        skew_join(turns, flagged, "conv_id", "left")
        .withColumns(tie_breaks)
        .fillna(False, "is_long")
    )
    return with_sort_keys.drop("has_ties"), not flagged.where("is_long").isEmpty()


def _add_depth(turns: DataFrame) -> DataFrame:
    """Add a 1-based `depth` to turns that have sort keys.

    To limit skew, long conversations are sorted in slices and heavily duplicated rows are sorted as a single row.
    """
    default_turn = F.lit(0).cast(turns.schema["turn"].dataType)
    running_total = F.col("through")
    filled = turns.withColumns(
        {
            "has_turn": F.col("turn").isNotNull(),
            "turn": F.coalesce("turn", default_turn),
        }
    )
    ordered = order_rows(filled, ["conv_id"], ["has_turn", "turn", *_TIE_BREAK_COLUMNS])
    with_totals = ordered.with_running_total("through", F.col("copies")).rows
    if ordered.has_copies:
        return expand_range(
            with_totals, "depth", running_total - F.col("copies") + 1, running_total
        )
    return with_totals.withColumnRenamed("through", "depth")
