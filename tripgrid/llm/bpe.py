"""Byte-level BPE encoding over overlapping chunks, and decoding.

Texts are split into overlapping chunks, and each chunk is pre-tokenised independently in any partition. A scan that
starts mid-text may be misaligned at first, but the pattern has no lookbehind, so it agrees with the previous chunk's
scan from their first common boundary onwards. Chunks are merged at that boundary (the `seam` column), and the pieces
between these boundaries are encoded in parallel. A text that fits in one chunk is encoded without a shuffle.
"""

import os
from collections.abc import Iterator
from hashlib import sha256
from itertools import pairwise

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from tripgrid.llm.arrays import slices_by_weight
from tripgrid.llm.tables import select_id_and_text
from tripgrid.llm.texts import BATCH_BYTES, iter_bounded_batches, iter_bounded_slices
from tripgrid.llm.vocabulary import Vocabulary
from tripgrid.operators.spreading import spread

# Pre-tokenisation pattern used by GPT-2 and the vocabularies derived from it.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
MULTILINGUAL_RANKS = "byte_bpe_multi_50k.tiktoken"

# Splitting inside a contraction or whitespace only affects pre-token boundaries within this many characters.
_MARGIN = 4

# Larger batches contain more repeated pre-tokens.
_BATCH_BYTES = 2**22
_PRE_TOKENS = pa.list_(pa.string())
_TEXT = ["doc_id", "version", "copies"]


def load_vocabulary(
    name: str = MULTILINGUAL_RANKS, folder: str | None = None
) -> Vocabulary:
    """Load a BPE rank file from `folder`, which defaults to the TOKENIZER_DIR environment variable."""
    return Vocabulary.read(os.path.join(folder or os.environ["TOKENIZER_DIR"], name))


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    chunk_chars: int = 32_768,
    overlap: int = 128,
) -> DataFrame:
    """Return each row's `doc_id` and the token `ids` of its full text, without special tokens.

    Null or empty texts produce no tokens. Every input row produces an output row, including duplicates and rows with
    a null id. The result does not depend on the chunk size or overlap.
    """
    if not 2 * _MARGIN <= overlap <= chunk_chars:
        raise ValueError(
            f"the overlap must be between {2 * _MARGIN} characters and the size of a chunk"
        )

    @F.arrow_udf("array<int>")
    def encode_chunk(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        pre_tokenise = regex.compile(SPLIT_PATTERN).findall
        for texts in batches:
            for rows in iter_bounded_slices(texts, _BATCH_BYTES):
                pre_tokens = [
                    pa.array([pre_tokenise(text)], _PRE_TOKENS)
                    for text in texts[rows].to_pylist()
                ]
                yield vocabulary.encode(pa.concat_arrays(pre_tokens))

    @F.arrow_udf("array<int>")
    def encode_piece(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for texts, ends in batches:
            for rows in iter_bounded_slices(texts, _BATCH_BYTES):
                pre_tokens = [
                    pa.array(
                        [
                            [
                                text[a:b]
                                for a, b in pairwise(
                                    [0, *offsets.values.to_numpy().tolist()]
                                )
                            ]
                        ],
                        _PRE_TOKENS,
                    )
                    for text, offsets in zip(texts[rows].to_pylist(), ends[rows])
                ]
                yield vocabulary.encode(pa.concat_arrays(pre_tokens))

    texts = select_id_and_text(docs)
    is_short = F.octet_length("text") <= chunk_chars + overlap
    pieces = _merge_chunks(
        _pre_tokenise_chunks(texts.where(~is_short), chunk_chars, overlap),
        chunk_chars,
        overlap,
    )
    encoded = pieces.select(
        *_TEXT,
        F.struct("piece", encode_piece("text", "ends").alias("ids")).alias("piece"),
    )
    ordered_ids = F.flatten(F.sort_array(F.collect_list("piece"))["ids"]).alias("ids")
    merged = (
        encoded.groupBy(*_TEXT)
        .agg(ordered_ids)
        .withColumn("copy", F.explode(F.sequence(F.lit(1), "copies")))
    )
    return (
        texts.where(is_short)
        .select("doc_id", encode_chunk("text").alias("ids"))
        .union(merged.select("doc_id", "ids"))
    )


def decode(ids: Column, vocabulary: Vocabulary) -> Column:
    """Decode token ids to concatenated raw bytes. Returns null if the array is null or has a null or unknown id."""

    @F.arrow_udf("binary")
    def token_bytes(id_lists: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                vocabulary.decode(id_lists.slice(start, 256))
                for start in range(0, len(id_lists) + 1, 256)
            ]
        )

    return token_bytes(ids)


def add_round_trip_digests(
    encoded: DataFrame, vocabulary: Vocabulary, keep_ids: bool = True
) -> DataFrame:
    """Add `n_tokens` and the verification digests `ids_sha256` and `decoded_sha256` to the output of `encode`.

    Ids are hashed as little-endian unsigned 32-bit integers. A single UDF computes all columns so that Spark chains it
    with the encoder in the same Python worker, and the decoded bytes never leave that worker.
    """
    fields = {
        "n_tokens": pa.int64(),
        "ids_sha256": pa.string(),
        "decoded_sha256": pa.string(),
    }
    result_type = pa.struct(
        fields | ({"ids": pa.list_(pa.int32())} if keep_ids else {})
    )

    @F.arrow_udf(from_arrow_type(result_type))
    def compute_digests(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for ids in (
                batch[rows]
                for rows in slices_by_weight(
                    batch.value_lengths().to_numpy(), BATCH_BYTES // 4
                )
            ):
                columns = [
                    ids.value_lengths().cast(pa.int64()),
                    pa.array(
                        sha256(row.values.to_numpy().astype("<u4")).hexdigest()
                        for row in ids
                    ),
                    pa.array(
                        sha256(text).hexdigest()
                        for text in vocabulary.decode(ids).to_pylist()
                    ),
                    ids,
                ]
                yield pa.StructArray.from_arrays(
                    columns[: result_type.num_fields], type=result_type
                )

    return encoded.select("doc_id", compute_digests("ids").alias("tokens")).select(
        "doc_id", "tokens.*"
    )


def _pre_tokenise_chunks(texts: DataFrame, chunk_chars: int, overlap: int) -> DataFrame:
    """Split each distinct row into chunks, with their `start` and pre-token `ends` as offsets into the full text."""

    def split_into_chunks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in iter_bounded_batches(batches):
            rows, starts, chunks = zip(
                *(
                    (row, start, text[start : start + chunk_chars + overlap])
                    for row, text in enumerate(batch["text"].to_pylist())
                    for start in range(0, max(len(text) - overlap, 1), chunk_chars)
                )
            )
            keys = batch.select(_TEXT).take(list(rows))
            yield keys.append_column(
                "start", pa.array(starts, pa.int32())
            ).append_column("text", pa.array(chunks))

    @F.arrow_udf("array<int>")
    def pre_token_ends(starts: pa.Array, chunks: pa.Array) -> pa.Array:
        pre_tokenise = regex.compile(SPLIT_PATTERN).findall
        lengths_by_chunk = (
            np.fromiter(map(len, pre_tokenise(chunk.as_py())), np.int32)
            for chunk in chunks
        )
        ends = [
            start + lengths.cumsum(dtype=np.int32)
            for start, lengths in zip(starts.to_pylist(), lengths_by_chunk)
        ]
        return pa.array(ends, pa.list_(pa.int32()))

    deduplicated = texts.groupBy("doc_id", "text").agg(F.count("*").alias("copies"))
    schema = "doc_id long, version long, copies long, start int, text string"
    chunks = spread(
        deduplicated.withColumn("version", F.xxhash64("text")).mapInArrow(
            split_into_chunks, schema
        ),
        "doc_id",
        "start",
    )
    return chunks.withColumn("ends", pre_token_ends("start", "text"))


def _merge_chunks(chunks: DataFrame, chunk_chars: int, overlap: int) -> DataFrame:
    """Merge overlapping chunks at common pre-token boundaries into numbered pieces with their pre-token `ends`.

    If one pre-token spans an entire overlap, there is no common boundary and the piece extends through the next chunk.
    """
    window = Window.partitionBy(*_TEXT).orderBy("start")
    start = F.col("start")
    next_start = F.col("start") + chunk_chars

    def get_safe_boundaries(overlap_start: Column) -> Column:
        return F.filter(
            "ends",
            lambda end: end.between(
                overlap_start + _MARGIN, overlap_start + overlap - _MARGIN
            ),
        )

    chunks = chunks.withColumns(
        {"head": get_safe_boundaries(start), "tail": get_safe_boundaries(next_start)}
    )
    chunks = chunks.withColumn("next_head", F.lead("head").over(window))
    common_boundary = F.array_min(F.array_intersect("tail", "next_head"))
    fallback_end = F.when(
        F.col("next_head").isNull(), start + F.length("text")
    ).otherwise(next_start + overlap // 2)
    chunks = chunks.withColumns(
        {"seam": common_boundary, "last": F.coalesce(common_boundary, fallback_end)}
    )
    piece_index = F.count("seam").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    chunks = chunks.withColumns(
        {"first": F.lag("last", default=0).over(window), "piece": piece_index}
    )
    first, last = F.col("first"), F.col("last")
    segment = F.struct(
        first,
        F.substr("text", first - start + 1, last - first).alias("text"),
        F.filter("ends", lambda end: (end > first) & (end <= last)).alias("ends"),
    )
    segments = spread(
        chunks.select(*_TEXT, "piece", segment.alias("share")), *_TEXT, "piece"
    )
    pieces = segments.groupBy(*_TEXT, "piece").agg(
        F.sort_array(F.collect_list("share")).alias("shares"),
        F.min("share.first").alias("first"),
    )
    ends = F.transform(F.flatten("shares.ends"), lambda end: end - first)
    return pieces.select(
        *_TEXT,
        "piece",
        F.array_join("shares.text", "").alias("text"),
        ends.alias("ends"),
    )
