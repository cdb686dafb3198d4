"""Find trips that cover mostly the same cells, using MinHash locality-sensitive hashing (LSH)."""

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripgrid.functions.grid import (
    packed_cell_from_coords,
    has_cell_changed,
    pack_cell,
    unpack_cell,
)
from tripgrid.operators.ranks import top_k_per_group
from tripgrid.operators.spreading import (
    distinct_keys,
    skew_join,
    materialize_lookup_table,
    sharded_join,
    spread,
    union_all,
    with_surrogate_key,
)
from tripgrid.operators.trips import (
    MIN_PATH_LENGTH,
    filter_long_trips,
    with_previous_fix,
)
from tripgrid.sources.storage import materialize

# A pair with Jaccard similarity 0.6 shares at least one band with probability 1 - (1 - 0.6^4)^40 = 99.6%.
N_BANDS = 40
HASHES_PER_BAND = 4

# Factor by which the number of candidates per bucket grows in each search round.
_ROUND_GROWTH = 8

# A trip's cells are stored as one set per map square of 256 by 256 cells, which bounds the row size.
_SQUARE_BITS = 8

# Number of 64-bit words in a trip's bitmap. Each cell flips one bit.
_BITMAP_WORDS = 8


def find_overlapping_trips(
    fixes: DataFrame,
    min_overlap: float = 0.6,
    min_length: int = MIN_PATH_LENGTH,
    n_bands: int = N_BANDS,
) -> DataFrame:
    """Match each long trip to a partner whose cell set has Jaccard similarity (`overlap`) >= `min_overlap`.

    LSH may miss a few matches, but the reported overlap is exact. Each trip is first compared with one representative
    of each of its buckets, which resolves busy routes in linear time. Unmatched trips are then compared with the
    other members in rounds of growing size, stopping at the first round with a match. More traffic therefore adds
    work only for unmatched trips. Buckets hold only a trip's surrogate key; its id, bitmap and cells are stored once
    and joined in where needed.
    """
    square = pack_cell(
        *(F.shiftright(index, _SQUARE_BITS) for index in unpack_cell(F.col("cell")))
    )
    cell_sets = materialize(
        with_previous_fix(fixes)
        .rows.where(has_cell_changed())
        .withColumn("cell", packed_cell_from_coords())
        .groupBy("order_id", square.alias("square"))
        .agg(F.count("*").alias("path_length"), F.collect_set("cell").alias("cells"))
    )
    sketches = with_surrogate_key(
        _build_sketches(cell_sets, min_length, n_bands), "trip"
    )
    trip_ids = sketches.select("order_id", "trip")
    cell_offsets = F.transform("cells", _offset_in_square).alias("cells")
    squares = materialize(
        cell_sets.select("order_id", "square", cell_offsets).join(trip_ids, "order_id")
    )
    trip_bitmaps = sketches.select("trip", "n_cells", "bitmap")
    bucket = F.explode("buckets").alias("bucket")
    partner_bitmaps = trip_bitmaps.toDF("partner", "partner_cells", "partner_bitmap")

    uniform_hash = (F.xxhash64("order_id", "bucket") / 2.0**64 + 0.5).alias("lot")
    bucket_members = sketches.where("is_offered").select(
        "order_id", F.col("trip").alias("partner"), bucket
    )
    bucket_members = bucket_members.select("partner", "bucket", uniform_hash)
    representatives = bucket_members.groupBy("bucket").agg(
        F.min_by("partner", "lot").alias("leader"), F.count("*").alias("n")
    )
    representatives = materialize(representatives.where(F.col("n") > 1))
    initial_pairs = skew_join(
        sketches.select("trip", bucket), representatives, "bucket"
    )
    initial_pairs = (
        initial_pairs.repartition("trip")
        .groupBy("trip")
        .agg(F.collect_set("leader").alias("leaders"))
        .join(trip_bitmaps, "trip")
    )
    initial_pairs = skew_join(
        initial_pairs.select(
            *trip_bitmaps.columns, F.explode("leaders").alias("partner")
        ),
        partner_bitmaps,
        "partner",
    )
    matches = [materialize(_select_best_matches(initial_pairs, squares, min_overlap))]

    assigned_round = F.floor(
        F.log(float(_ROUND_GROWTH), F.greatest(F.col("lot") * F.col("n"), F.lit(1.0)))
    ).alias("turn")
    unmatched = sketches.select(*trip_bitmaps.columns, "buckets")
    pending_members = None
    for round_no in count():
        unmatched = materialize(unmatched.join(matches[-1], "trip", "left_anti"))
        queries = unmatched.select(*trip_bitmaps.columns, bucket)
        active_buckets = distinct_keys(queries, "bucket")
        if pending_members is None:
            bucket_sizes = materialize_lookup_table(
                skew_join(
                    representatives.drop("leader"),
                    active_buckets,
                    "bucket",
                    "left_semi",
                )
            )
            pending_members = materialize(
                skew_join(bucket_members, bucket_sizes, "bucket").select(
                    "partner", "bucket", assigned_round
                )
            )
        else:
            pending_members = materialize(
                skew_join(
                    pending_members.where(F.col("turn") >= round_no),
                    active_buckets,
                    "bucket",
                    "left_semi",
                )
            )
        if pending_members.isEmpty():
            return (
                union_all(matches)
                .join(trip_ids, "trip")
                .select("order_id", "partner_order_id", "overlap")
            )
        round_members = skew_join(
            pending_members.where(F.col("turn") == round_no), partner_bitmaps, "partner"
        )
        candidates = sharded_join(queries, round_members, ["bucket"], F.col("partner"))
        matches.append(
            materialize(_select_best_matches(candidates, squares, min_overlap))
        )


def _offset_in_square(cell: Column) -> Column:
    lat_offset, lon_offset = (
        index.bitwiseAND(2**_SQUARE_BITS - 1)
        for index in (F.shiftright(cell, 32), cell)
    )
    return (F.shiftleft(lat_offset, _SQUARE_BITS) + lon_offset - 2**15).cast("smallint")


def _build_sketches(cell_sets: DataFrame, min_length: int, n_bands: int) -> DataFrame:
    """Return one row per long trip: `order_id`, a `bitmap` of its `n_cells` distinct cells, and per-band `buckets`.

    Among trips with identical cell sets, only two are flagged as candidates (`is_offered`), which is enough to give
    each of them a partner.
    """
    bit_index = F.pmod(F.hash("cell"), F.lit(64 * _BITMAP_WORDS))
    bit_mask = F.call_function("shiftleft", F.lit(1).cast("bigint"), bit_index % 64)
    words = (
        F.bit_xor(
            F.when(F.shiftright(bit_index, 6) == word_index, bit_mask).otherwise(0)
        )
        for word_index in range(_BITMAP_WORDS)
    )
    trip_stats = (
        cell_sets.select(
            "order_id", "path_length", F.posexplode("cells").alias("place", "cell")
        )
        .groupBy("order_id")
        .agg(
            F.sum(F.when(F.col("place") == 0, F.col("path_length"))).alias(
                "path_length"
            ),
            F.count("*").alias("n_cells"),
            F.array(*words).alias("bitmap"),
            F.bit_xor(F.xxhash64("cell")).alias("digest"),
        )
    )
    min_hashes = [
        F.min(F.xxhash64("cell", F.col("band") * HASHES_PER_BAND + i))
        for i in range(HASHES_PER_BAND)
    ]
    trip_stats = materialize(filter_long_trips(trip_stats, min_length))
    eligible_partners = top_k_per_group(
        trip_stats, ["n_cells", "digest"], ["order_id"], 2
    ).select("order_id", "place")
    return (
        spread(cell_sets.join(trip_stats, "order_id", "left_semi"), "order_id")
        .withColumn("band", F.explode(F.sequence(F.lit(0), F.lit(n_bands - 1))))
        .withColumn("cell", F.explode("cells"))
        .groupBy("order_id", "band")
        .agg(F.xxhash64(*min_hashes).alias("bucket"))
        .groupBy("order_id")
        .agg(F.collect_list("bucket").alias("buckets"))
        .join(trip_stats.join(eligible_partners, "order_id", "left"), "order_id")
        .select(
            "order_id",
            "n_cells",
            "bitmap",
            "buckets",
            F.col("place").isNotNull().alias("is_offered"),
        )
    )


def _select_best_matches(
    candidates: DataFrame, squares: DataFrame, min_overlap: float
) -> DataFrame:
    """Return each trip's best match.

    The candidate with the highest upper bound is scored first, and candidates that cannot reach its score are pruned.
    """
    sizes = F.col("n_cells"), F.col("partner_cells")
    # Shared cells cancel under XOR, so the bitmaps' Hamming distance is a lower bound on the symmetric difference size.
    min_difference = sum(
        F.bit_count(F.col("bitmap")[i].bitwiseXOR(F.col("partner_bitmap")[i]))
        for i in range(_BITMAP_WORDS)
    )
    min_difference = F.greatest(min_difference, F.abs(sizes[0] - sizes[1]))
    upper_bound = ((sum(sizes) - min_difference) / (sum(sizes) + min_difference)).alias(
        "bound"
    )
    pairs = candidates.where("trip != partner").select(
        "trip", "partner", sum(sizes).alias("n_summed"), upper_bound
    )
    pairs = materialize(pairs.where(F.col("bound") >= min_overlap).distinct())
    top_pairs = materialize(
        _with_jaccard_similarity(
            top_k_per_group(pairs, ["trip"], [F.desc("bound"), "partner"]), squares
        )
    )
    baseline_scores = top_pairs.select("trip", "partner", "overlap").toDF(
        "trip", "tried", "reached"
    )
    remaining_pairs = skew_join(pairs, baseline_scores, "trip").where(
        "partner != tried AND bound >= reached"
    )
    return (
        top_pairs.union(_with_jaccard_similarity(remaining_pairs, squares))
        .where(F.col("overlap") >= min_overlap)
        .groupBy("trip")
        .agg(F.max(F.struct("overlap", "partner_order_id")).alias("best"))
        .select("trip", "best.partner_order_id", "best.overlap")
    )


def _with_jaccard_similarity(pairs: DataFrame, squares: DataFrame) -> DataFrame:
    intersection_size = F.sum(F.size(F.array_intersect("cells", "other_cells")))
    trip_squares = squares.select("trip", "square", "cells")
    partner_squares = squares.select(*trip_squares.columns, "order_id").toDF(
        "partner", "square", "other_cells", "partner_order_id"
    )
    return (
        skew_join(
            skew_join(pairs, trip_squares, "trip"),
            partner_squares,
            ["partner", "square"],
        )
        .groupBy("trip", "partner", "partner_order_id")
        .agg(
            (intersection_size / (F.max("n_summed") - intersection_size)).alias(
                "overlap"
            )
        )
    )
