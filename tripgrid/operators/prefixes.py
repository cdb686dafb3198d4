"""Model-free statistics and baselines for how well a trip's prefix predicts the rest of the trip.

Functions that take `trips` expect the output of `build_trip_prefixes` and use each prefix at its full length.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripgrid.functions.grid import (
    AXES,
    ZONES_PER_DEGREE,
    cell_to_degrees,
    cell_index,
    packed_cell_from_coords,
    cell_text,
    pack_cell,
)
from tripgrid.functions.literals import alias_columns
from tripgrid.functions.measures import haversine_distance
from tripgrid.functions.splits import HOLDOUT, TRAIN, is_in_split, assign_split
from tripgrid.operators.features import labels
from tripgrid.operators.metrics import regression_metrics
from tripgrid.operators.ranks import MEDIAN, exact_quantiles
from tripgrid.operators.spreading import skew_join
from tripgrid.operators.traffic import path_ngrams
from tripgrid.sources.storage import materialize


def format_prefix() -> Column:
    """Format the cells of `prefix` as a string such as `34201:108910,34201:108911`."""
    cells = F.transform(
        "prefix",
        lambda fix: cell_text(
            pack_cell(cell_index(fix["lat"]), cell_index(fix["lon"]))
        ),
    )
    return F.array_join(cells, ",")


def _truncate_prefix(length_col: str) -> Column:
    """Truncate the `format_prefix` string in the `text` column to the number of cells in `length_col`."""
    return F.call_function(
        "substring_index", F.col("text"), F.lit(","), F.col(length_col)
    )


def _explode_prefix_lengths(trips: DataFrame) -> DataFrame:
    """Return one row per trip and prefix length (`front`), with the `lat` and `lon` of the fix entering that cell."""
    exploded = trips.select(
        *trips.drop("prefix").columns, F.posexplode("prefix").alias("_pos", "_fix")
    )
    return exploded.select(
        "*", (F.col("_pos") + 1).alias("front"), "_fix.lat", "_fix.lon"
    ).drop("_pos", "_fix")


def evaluate_last_cell_baseline(trips: DataFrame) -> DataFrame:
    """Compute RMSE and R2 per split, prefix length and axis, predicting the last observed cell as the destination."""
    per_axis = [
        F.struct(
            F.lit(axis).alias("axis"),
            cell_to_degrees(cell_index(axis)).alias("prediction"),
            F.col(f"last_{axis}").alias("label"),
        )
        for axis in AXES
    ]
    scored = _explode_prefix_lengths(trips.withColumn("split", assign_split())).select(
        "*", F.inline(F.array(*per_axis))
    )
    return regression_metrics(scored, ["split", "front", "axis"]).drop("label_variance")


def remaining_distances(trips: DataFrame) -> DataFrame:
    """Compute the exact median and p90 haversine distance to the destination, in metres, per prefix length."""
    materialized = materialize(trips.select("prefix", "last_lat", "last_lon"))
    distances = _explode_prefix_lengths(materialized).select(
        "front", haversine_distance("", "last_").alias("metres")
    )
    summary = exact_quantiles(
        distances,
        ["front"],
        "metres",
        {"median_m": MEDIAN, "p90_m": Fraction(9, 10)},
        F.sum("copies").alias("n_trips"),
        F.sum(F.when(F.col("metres") <= 1000, F.col("copies")).otherwise(0)).alias(
            "n_within_1km"
        ),
    )
    return summary.select("front", "n_trips", "median_m", "p90_m", "n_within_1km")


def prefix_ambiguity(trips: DataFrame) -> DataFrame:
    """Compute the distinct prefix count and the conditional entropy of the destination zone per prefix length."""

    def entropy_term(count: Column) -> Column:
        # Decimal addition is exact, so the result does not depend on the order of summation.
        return (count * F.log2(count)).cast("decimal(26,12)")

    # Group by a 128-bit hash of the prefix so that shuffle size does not grow quadratically with prefix length.
    prefix_hash = F.unhex(F.md5(_truncate_prefix("front")))
    per_destination = (
        trips.select(
            format_prefix().alias("text"),
            packed_cell_from_coords("last_", ZONES_PER_DEGREE).alias("zone"),
            "prefix",
        )
        .select("text", "zone", F.posexplode("prefix"))
        .withColumn("front", F.col("pos") + 1)
        .groupBy("front", prefix_hash.alias("beginning"), "zone")
        .count()
    )
    per_prefix = per_destination.groupBy("front", "beginning").agg(
        F.sum("count").alias("n_trips"),
        F.count("*").alias("n_zones"),
        (entropy_term(F.sum("count")) - F.sum(entropy_term(F.col("count")))).alias(
            "bits"
        ),
    )
    return per_prefix.groupBy("front").agg(
        F.count("*").alias("n_prefixes"),
        F.count_if(F.col("n_trips") == 1).alias("n_lone"),
        F.count_if(F.col("n_zones") > 1).alias("n_ambiguous"),
        (F.sum("bits").cast("double") / F.sum("n_trips")).alias("entropy_bits"),
    )


def find_frequent_prefixes(trips: DataFrame, min_share: float = 0.0015) -> DataFrame:
    """Return the prefixes shared by at least `min_share` of the trips, with their `n_trips`.

    The counts are exact: each task shuffles one row per distinct prefix, which costs no more than a sketch would.
    """
    counts = materialize(
        trips.groupBy(format_prefix().alias("prefix_text")).agg(
            F.count("*").alias("n_trips")
        )
    )
    return counts.where(
        F.col("n_trips") >= min_share * counts.agg(F.sum("n_trips")).scalar()
    )


def predict_by_longest_prefix(trips: DataFrame) -> DataFrame:
    """Predict each holdout trip's destination as the mean over the training trips with the longest matching prefix."""
    derived_columns = {
        "split": assign_split(),
        "text": format_prefix(),
        "n": F.size("prefix"),
    }
    examples = materialize(
        trips.select("order_id", *alias_columns(derived_columns), *labels())
    )
    train = examples.where(is_in_split(TRAIN))
    holdout = examples.where(is_in_split(HOLDOUT))

    def explode_prefixes(df: DataFrame) -> DataFrame:
        lengths = F.when(F.col("n") > 0, F.sequence(F.lit(1), "n"))
        exploded = df.withColumn("matched_cells", F.explode_outer(lengths))
        return exploded.withColumn("beginning", _truncate_prefix("matched_cells"))

    def aggregate_matches(matched_cells: Column) -> Column:
        means = (F.avg(f"label_{axis}").alias(f"pred_{axis}") for axis in AXES)
        return F.struct(
            matched_cells.alias("matched_cells"),
            F.count("*").alias("n_matches"),
            *means,
        ).alias("match")

    prefix_stats = (
        explode_prefixes(train)
        .groupBy("beginning")
        .agg(aggregate_matches(F.max("matched_cells")))
    )
    # The empty prefix matches every trip, so use a scalar subquery for it to avoid a hot join key.
    fallback = train.agg(aggregate_matches(F.lit(0))).scalar()
    return (
        skew_join(explode_prefixes(holdout), prefix_stats, "beginning", "left")
        .groupBy("order_id", "label_lat", "label_lon")
        .agg(F.max("match").alias("longest"))
        .withColumn("match", F.coalesce("longest", fallback))
        .select("order_id", "match.*", "label_lat", "label_lon")
    )


def next_cell_accuracy(fixes: DataFrame, max_context: int = 3) -> DataFrame:
    """Evaluate next-cell prediction on holdout trips for contexts of 1 to `max_context` cells.

    The prediction is the cell that most often follows the context in the training trips.
    """
    lagged_cells = [F.col(f"back_{lag}") for lag in range(max_context + 1)]
    ngrams = path_ngrams(fixes, max_context + 1).withColumn("split", assign_split())
    ngram_counts = ngrams.groupBy(*lagged_cells).agg(
        *(F.count_if(is_in_split(split)).alias(split) for split in (TRAIN, HOLDOUT))
    )
    contexts = [
        F.when(lagged_cells[n].isNotNull(), F.array(*lagged_cells[1 : n + 1]))
        for n in range(1, max_context + 1)
    ]
    per_next_cell = (
        ngram_counts.withColumn("context", F.explode(F.array(*contexts)))
        .where(F.col("context").isNotNull())
        .groupBy("context", lagged_cells[0].alias("follower"))
        .agg(F.sum(TRAIN).alias(TRAIN), F.sum(HOLDOUT).alias(HOLDOUT))
    )
    per_context = per_next_cell.groupBy("context").agg(
        (F.sum(TRAIN) > 0).alias("is_known"),
        F.sum(HOLDOUT).alias("cases"),
        F.max_by(HOLDOUT, F.struct(TRAIN, -F.col("follower"))).alias("hits"),
    )
    default_rows = fixes.sparkSession.range(1, max_context + 1, numPartitions=1).select(
        F.col("id").cast("int").alias("context_cells"), F.lit(False), F.lit(0), F.lit(0)
    )
    return (
        per_context.select(
            F.size("context").alias("context_cells"), "is_known", "cases", "hits"
        )
        .union(default_rows)
        .groupBy("context_cells")
        .agg(
            F.count_if("is_known").alias("n_contexts"),
            F.sum("cases").alias("n_cases"),
            F.sum(F.when(F.col("is_known"), F.col("cases")).otherwise(0)).alias(
                "n_covered"
            ),
            F.sum(F.when(F.col("is_known"), F.col("hits")).otherwise(0)).alias(
                "n_correct"
            ),
        )
    )
