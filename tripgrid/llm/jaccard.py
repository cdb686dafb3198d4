"""Group near-duplicate documents by the exact Jaccard similarity of their word shingles.

Pairwise intersection sizes are the product of the document-by-shingle incidence matrix with its transpose. The rows
are partitioned into blocks, and each task multiplies one block by a slice of the rows that probe it. Bounds derived
from the set sizes prune the product:

- A column with a single entry contributes to no intersection. A row with too few other columns cannot match any row.
- Prefix filtering: with columns sorted by ascending frequency, two matching rows share a column in their prefixes.
  The number of columns remaining in a row from that position bounds the size of its match.

Rows first probe the blocks most likely to contain a match. After that, only pairs in different connected components
matter, so the cost of a large near-duplicate group is linear in its size. Tasks emit spanning trees, never all pairs.
"""

from collections.abc import Callable
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripgrid.functions.literals import alias_columns
from tripgrid.llm.arrays import (
    GOLDEN_RATIO_64,
    to_list_array,
    lengths_to_offsets,
    mark_run_starts,
    mix64,
    parent_indices,
    concat_ranges,
    run_offsets,
    sort_segments,
    segment_sums,
)
from tripgrid.llm.census import COUNT_SHIFT, DOC, assign_shared_key_ids
from tripgrid.llm.components import EDGE_SCHEMA, connected_components
from tripgrid.llm.settings import BLOCK_ENTRIES
from tripgrid.llm.sparse_product import (
    TILE_ROWS,
    count_similar_pairs,
    build_spanning_edges,
)
from tripgrid.llm.tables import select_id_and_text, settle
from tripgrid.llm.texts import WordSequences, hash_ngrams
from tripgrid.operators.spreading import (
    skew_join,
    materialize_lookup_table,
    get_shuffle_partitions,
    spread,
)

SHINGLE_WORDS = 5
JACCARD_THRESHOLD = 0.8

_MATRIX_ROW_SCHEMA = "doc_id long, size long, columns array<long>, families array<long>, commonness double"


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    threshold: float = JACCARD_THRESHOLD,
    count_links: bool = False,
) -> DataFrame:
    """Return each row's `doc_id`, `n_shingles` and `component_id`, the minimum `doc_id` in its connected component.

    Text is split on ASCII whitespace, and A-Z is lowercased. Each document is represented by its set of distinct
    shingles, stored as 63-bit hashes; a text shorter than `shingle_words` yields one shingle. Two documents are linked
    if their sets have a Jaccard similarity of at least `threshold`. A document with no words has no links.

    Rows with the same `doc_id` are treated as one document with the union of their sets. Rows with a null id get null
    results. Even a very long text is a single matrix row, using eight bytes per shingle shared with another document.

    `count_links` adds `n_links`, the number of other documents linked to each document. This does not emit pairs
    either, but it has to compare all distinct sets within a group pairwise.
    """
    min_jaccard = Fraction(threshold).limit_denominator(10_000)
    if not 0 < min_jaccard <= 1 or shingle_words < 1:
        raise ValueError(
            "the threshold must be above 0 and at most 1, and a shingle needs a word"
        )
    matrix_rows = settle(
        _build_incidence_matrix(
            select_id_and_text(docs).dropna(), shingle_words, min_jaccard
        )
    )
    duplicate_edges, matrix = _assign_blocks(matrix_rows.where(F.size("columns") > 0))

    def find_edges(probe_rows: pa.Table, block_rows: pa.Table) -> pa.Table:
        return build_spanning_edges(probe_rows, block_rows, min_jaccard)

    initial_components = connected_components(
        _multiply_blocks(
            matrix, _likely_candidate_blocks(matrix), find_edges, EDGE_SCHEMA
        )
    )
    remaining_edges = _multiply_blocks(
        matrix,
        _remaining_candidate_blocks(matrix, initial_components, min_jaccard),
        find_edges,
        EDGE_SCHEMA,
    )
    components = connected_components(
        initial_components.union(remaining_edges).union(duplicate_edges)
    ).toDF("doc_id", "component_id")
    doc_stats = matrix_rows.select("doc_id", "size").join(components, "doc_id", "left")
    default_count = F.when(F.col("doc_id").isNotNull(), 0)
    output_columns = {
        "n_shingles": F.coalesce("size", default_count),
        "component_id": F.coalesce("component_id", "doc_id"),
    }
    if count_links:
        doc_stats = doc_stats.join(
            _count_edges(matrix, duplicate_edges, min_jaccard), "doc_id", "left"
        )
        output_columns["n_links"] = F.coalesce("n_links", default_count)
    return skew_join(
        select_id_and_text(docs).select("doc_id"), doc_stats, "doc_id", "left"
    ).select("doc_id", *alias_columns(output_columns))


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    threshold: float = JACCARD_THRESHOLD,
) -> DataFrame:
    """Keep the rows with the minimum `doc_id` in each near-duplicate group, plus all rows with a null id.

    Rows with a non-null id are also deduplicated on `doc_id` and `text`.
    """
    groups = find_near_duplicate_groups(docs, shingle_words, threshold)
    keyed_docs = docs.select(
        F.col("doc_id").cast("long"),
        F.xxhash64("text").alias("version"),
        F.struct("*").alias("row"),
    )
    duplicates = groups.where(F.col("component_id") < F.col("doc_id"))
    canonical_docs = keyed_docs.where(F.col("doc_id").isNotNull()).join(
        duplicates, "doc_id", "left_anti"
    )
    deduplicated = canonical_docs.dropDuplicates(["doc_id", "version"]).select("row.*")
    return deduplicated.union(docs.where(F.col("doc_id").isNull()))


def _build_incidence_matrix(
    texts: DataFrame, shingle_words: int, min_jaccard: Fraction
) -> DataFrame:
    """Return each document's set `size` and shared `columns`, rarest first and empty if too few for any match.

    `families` holds MinHash values, which similar rows tend to share. The most representative of those rows tends to
    have the highest `commonness`.
    """

    def hash_shingles(batch: pa.RecordBatch) -> np.ndarray:
        words = WordSequences(pc.ascii_lower(batch["text"]))
        # Zero-pad each text so that a short one still yields a full shingle.
        padded = np.insert(
            words.hashes(), np.repeat(words.bounds[1:], shingle_words - 1), 0
        )
        counts = np.maximum(
            words.window_counts(shingle_words), np.diff(words.bounds) > 0
        )
        starts = concat_ranges(
            words.bounds[:-1] + np.arange(len(batch)) * (shingle_words - 1), counts
        )
        hashes = sort_segments(
            hash_ngrams(padded, shingle_words)[starts], lengths_to_offsets(counts)
        )
        row_indices = parent_indices(counts)
        return np.stack(
            [batch["doc_id"].to_numpy()[row_indices], hashes.view(np.int64)]
        ).compress(mark_run_starts(row_indices, hashes), axis=1)

    def build_matrix_rows(entries: np.ndarray) -> pa.Table:
        doc_ids, columns = entries.take(np.argsort(entries[DOC], kind="stable"), axis=1)
        doc_offsets = run_offsets(mark_run_starts(doc_ids))
        columns = sort_segments(columns, doc_offsets)
        is_shared = mark_run_starts(doc_ids, columns) & (columns > 0)
        n_shared = segment_sums(is_shared, doc_offsets)
        sizes = n_shared + segment_sums(columns == 0, doc_offsets)
        can_match = n_shared * min_jaccard.denominator >= sizes * min_jaccard.numerator
        columns = columns[is_shared & np.repeat(can_match, np.diff(doc_offsets))]
        column_offsets = lengths_to_offsets(n_shared * can_match)
        permutations = mix64(columns), mix64(columns.view(np.uint64) ^ GOLDEN_RATIO_64)
        minhashes = np.column_stack(
            [
                np.minimum.reduceat(permutation, column_offsets[:-1][can_match])
                for permutation in permutations
            ]
        )
        return pa.table(
            {
                "doc_id": doc_ids[doc_offsets[:-1]],
                "size": sizes,
                "columns": to_list_array(column_offsets, columns),
                "families": to_list_array(
                    lengths_to_offsets(len(permutations) * can_match),
                    minhashes.ravel().view(np.int64),
                ),
                "commonness": segment_sums(columns >> COUNT_SHIFT, column_offsets)
                / sizes,
            }
        )

    return assign_shared_key_ids(
        texts,
        hash_shingles,
        build_matrix_rows,
        _MATRIX_ROW_SCHEMA,
        WordSequences.TYPICAL_SIZE,
        keep_unshared=True,
    )


def _num_splits(matrix_rows: DataFrame) -> Column:
    """Return an aggregate for the number of splits, each about half a block, that a group of matrix rows needs."""
    return F.ceil(
        2 * F.sum("size") / BLOCK_ENTRIES.get(matrix_rows.sparkSession)
    ).alias("n_parts")


def _assign_blocks(matrix_rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Deduplicate identical shingle sets and assign each remaining row a `block`.

    Returns the edges from each duplicate to the minimum `doc_id` with the same set, and the deduplicated rows. Rows in
    the same MinHash bucket (`family`) are co-located in one block unless the bucket is too large.
    """
    digest = F.when(
        F.size("columns") == F.col("size"), F.xxhash64("columns")
    ).otherwise(F.col("doc_id"))
    signatures = settle(
        matrix_rows.select(
            "doc_id",
            "size",
            F.col("families")[0].alias("family"),
            digest.alias("digest"),
        )
    )
    dedup_keys = ["family", "size", "digest"]
    representatives = settle(
        signatures.groupBy(*dedup_keys).agg(F.min("doc_id").alias("parent"))
    )
    duplicate_edges = (
        skew_join(signatures, representatives, dedup_keys)
        .where(F.col("doc_id") > F.col("parent"))
        .select("doc_id", "parent")
    )
    n_blocks = max(
        representatives.agg(_num_splits(matrix_rows)).first()[0] or 0,
        matrix_rows.sparkSession.sparkContext.defaultParallelism,
    )
    oversized_buckets = materialize_lookup_table(
        representatives.groupBy("family")
        .agg(_num_splits(matrix_rows))
        .where("n_parts > 1")
    )
    salt = F.coalesce(F.pmod(F.xxhash64("parent"), "n_parts"), F.lit(0))
    block_assignments = skew_join(
        representatives, oversized_buckets, "family", "left"
    ).select(
        F.col("parent").alias("doc_id"),
        F.pmod(F.shiftright("family", 1) + salt, F.lit(n_blocks)).alias("block"),
    )
    return settle(duplicate_edges), settle(
        matrix_rows.join(block_assignments, "doc_id")
    )


def _likely_candidate_blocks(matrix: DataFrame) -> DataFrame:
    """Pair each row with the block of the most representative member of each of its MinHash buckets."""
    members = matrix.select(
        "doc_id", "size", "block", "commonness", F.explode("families").alias("family")
    )
    representative_blocks = members.groupBy("family").agg(
        F.max_by("block", F.struct("commonness", "size", "doc_id")).alias("block")
    )
    return (
        skew_join(members.drop("block"), representative_blocks, "family")
        .select("doc_id", "size", "block")
        .distinct()
    )


def _remaining_candidate_blocks(
    matrix: DataFrame, components: DataFrame, min_jaccard: Fraction
) -> DataFrame:
    """Pair each row with every block where the prefix and size filters allow a match in a larger component."""
    members = matrix.select("doc_id").join(
        components.toDF("doc_id", "component"), "doc_id", "left"
    )
    members = members.withColumn("component", F.coalesce("component", "doc_id"))
    ranked = skew_join(members, members.groupBy("component").count(), "component")
    ranked = ranked.select("doc_id", F.struct("count", "component").alias("rank"))
    numerator = min_jaccard.numerator
    denominator = min_jaccard.denominator
    prefix = F.slice(
        "columns",
        1,
        F.expr(
            f"int(size(columns) - (size * {numerator} + {denominator - 1}) div {denominator} + 1)"
        ),
    )
    prefixes = matrix.select(
        "doc_id",
        "size",
        "block",
        F.size("columns").alias("n_shared"),
        prefix.alias("prefix"),
    )
    entries = settle(prefixes.join(ranked, "doc_id")).select(
        "*", F.posexplode("prefix").alias("position", "column")
    )
    max_match_size = F.expr(
        f"bigint(n_shared - position) * {numerator + denominator} div {numerator} - size"
    )
    entries = entries.select(
        "doc_id", "size", "block", "rank", "column", max_match_size.alias("max_partner")
    )

    component = F.col("rank.component")
    cross_component_flags = entries.groupBy("column").agg(
        (F.min(component) < F.max(component)).alias("contested")
    )
    entries = settle(
        skew_join(
            entries, cross_component_flags.where("contested"), "column", "left_semi"
        )
    )
    bound_aggs = (
        F.min("size").alias("least_size"),
        F.max("max_partner").alias("most_room"),
        F.max("rank").alias("top"),
    )
    can_match = F.expr("least_size <= max_partner AND size <= most_room AND rank < top")
    probes = skew_join(
        entries, entries.groupBy("column").agg(*bound_aggs), "column"
    ).where(can_match)
    probes = probes.select("doc_id", "size", "rank", "column", "max_partner")
    candidates = skew_join(
        probes, entries.groupBy("column", "block").agg(*bound_aggs), "column"
    ).where(can_match)
    return candidates.select("doc_id", "size", "block").distinct()


def _count_edges(
    matrix: DataFrame, duplicate_edges: DataFrame, min_jaccard: Fraction
) -> DataFrame:
    """Compute `n_links` for each matrix row and its exact duplicates."""

    def count_pairs(probe_rows: pa.Table, block_rows: pa.Table) -> pa.Table:
        return count_similar_pairs(probe_rows, block_rows, min_jaccard)

    members = duplicate_edges.union(matrix.select("doc_id", "doc_id"))
    group_sizes = members.groupBy(F.col("parent").alias("doc_id")).agg(
        F.count("*").alias("n_copies")
    )
    candidates = _remaining_candidate_blocks(
        matrix, duplicate_edges.limit(0), min_jaccard
    )
    cross_group_counts = _multiply_blocks(
        matrix.join(group_sizes, "doc_id"),
        candidates,
        count_pairs,
        "doc_id long, n_links long",
    )
    counts_by_parent = cross_group_counts.union(
        group_sizes.select("doc_id", F.col("n_copies") - 1)
    ).groupBy(F.col("doc_id").alias("parent"))
    return skew_join(
        members, counts_by_parent.agg(F.sum("n_links").alias("n_links")), "parent"
    ).drop("parent")


def _multiply_blocks(
    matrix: DataFrame,
    candidates: DataFrame,
    multiply_fn: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Cogroup each slice of a block's probe rows with the rows of that block and apply `multiply_fn`.

    Slices are bounded in bytes. Because cost scales with the number of pairs, they are also limited to roughly the
    average number of candidates per task.
    """
    candidates = settle(candidates)
    target_slice_rows = max(
        candidates.count() / get_shuffle_partitions(matrix.sparkSession), TILE_ROWS
    )
    n_parts = F.greatest(
        _num_splits(matrix), F.round(F.count("*") / target_slice_rows).cast("long")
    )
    block_splits = materialize_lookup_table(
        candidates.groupBy("block").agg(n_parts.alias("n_parts"))
    )
    matrix_rows = matrix.drop("families", "commonness")
    salt = F.pmod(F.xxhash64("doc_id", "block"), "n_parts").alias("part")
    probe_rows = skew_join(
        skew_join(candidates, block_splits, "block").select("doc_id", "block", salt),
        matrix_rows.drop("block"),
        "doc_id",
    )
    tiles = block_splits.select(
        "block", F.explode(F.sequence(F.lit(0), F.col("n_parts") - 1)).alias("part")
    )
    columns = ["block", "part", *matrix_rows.drop("block").columns]
    left, right = (
        spread(side.select(columns).toDF(*columns), "block", "part").groupBy(
            "block", "part"
        )
        for side in (probe_rows, skew_join(tiles, matrix_rows, "block"))
    )
    return left.cogroup(right).applyInArrow(multiply_fn, schema)
