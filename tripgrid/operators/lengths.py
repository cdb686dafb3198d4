"""Trip length statistics. The input has one row per trip with its `path_length`.

Tables with one row per observed length stay small, since n fixes allow at most sqrt(2n) + 1 distinct lengths.
Dense tables with a row for every length up to the maximum can be large, so they are generated in parallel.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripgrid.functions.grid import packed_cell_from_coords
from tripgrid.functions.measures import floor_div
from tripgrid.operators.spreading import VALUE_BYTES, broadcast_if_small, expand_range
from tripgrid.settings import SLICE_ROWS
from tripgrid.sources.storage import materialize

BAND_WIDTH = 30
N_BANDS = 5
N_BINS = 30
PERCENTILES = (5, 25, 50, 75, 95, 99)


def count_trips_by_length(trips: DataFrame) -> DataFrame:
    """Return `n_trips` for each observed `path_length`."""
    return trips.groupBy("path_length").agg(F.count("*").alias("n_trips"))


def max_path_length() -> Column:
    """Return an aggregate expression for the maximum `path_length`, or 0 if there are no trips."""
    return F.coalesce(F.max("path_length"), F.lit(0)).alias("max_length")


def fill_missing_lengths(counts: DataFrame) -> DataFrame:
    """Zero-fill materialized `count_trips_by_length` output to cover every length from 0 to the maximum."""
    max_length, n_counts = counts.agg(max_path_length(), F.count("*")).first()
    spark = counts.sparkSession
    lengths = spark.range(
        max_length + 1, numPartitions=max_length // SLICE_ROWS.get(spark) + 1
    ).toDF("path_length")
    observed_counts = broadcast_if_small(counts, 2 * VALUE_BYTES * n_counts)
    return lengths.join(observed_counts, "path_length", "left").fillna(0, ["n_trips"])


def length_distribution(trips: DataFrame) -> DataFrame:
    """Return `n_trips` for every `path_length` from 0 to the maximum, without gaps."""
    return fill_missing_lengths(materialize(count_trips_by_length(trips)))


def length_bands(
    distribution: DataFrame, width: int = BAND_WIDTH, n_bands: int = N_BANDS
) -> DataFrame:
    """Bucket a length distribution into equal-width bands for charting. The last band has no upper bound."""
    band = F.least(floor_div(F.col("path_length"), width), F.lit(n_bands - 1)).cast(
        "int"
    )
    banded = distribution.withColumns(
        {"band": band, "band_offset": F.col("path_length") - band * width}
    )
    totals = banded.groupBy("band").agg(F.sum("n_trips").alias("band_trips"))
    with_totals = banded.join(
        broadcast_if_small(totals, 2 * VALUE_BYTES * n_bands), "band"
    )
    return with_totals.select(*banded.columns, "band_trips")


def histogram(
    df: DataFrame,
    column: str = "n_trips",
    n_bins: int = N_BINS,
    count_col: str = "n_lengths",
) -> DataFrame:
    """Compute an equal-width histogram of an integer `column` from its min to its max, with counts in `count_col`.

    The last bin includes its upper edge, and empty bins are included. The defaults expect a length distribution and
    show how many lengths are rare and how many are common.
    """
    low, high = (value or 0 for value in df.agg(F.min(column), F.max(column)).first())
    bin_expr = F.least(
        floor_div((F.col(column) - low) * n_bins, max(high - low, 1)) + 1, F.lit(n_bins)
    )
    binned = df.where(F.col(column).isNotNull()).select(
        bin_expr.alias("bin"), F.lit(1).alias(count_col)
    )
    zero_counts = df.sparkSession.range(1, n_bins + 1, numPartitions=1).select(
        "id", F.lit(0)
    )

    def bin_edge(index: Column) -> Column:
        return low + index * (high - low) / n_bins

    bin_index = F.col("bin")
    counts = (
        binned.union(zero_counts).groupBy("bin").agg(F.sum(count_col).alias(count_col))
    )
    return counts.select(
        bin_index.cast("int"),
        bin_edge(bin_index - 1).alias("bin_low"),
        bin_edge(bin_index).alias("bin_high"),
        count_col,
    )


def min_length_tradeoff(trips: DataFrame) -> DataFrame:
    """Count the trips, fixes and destination cells retained at each minimum length from 0 to the longest path."""
    measures = ["n_trips", "n_fixes", "n_destination_cells"]
    # A destination cell is dropped once the minimum length exceeds that of the longest trip ending there.
    is_longest = F.col("path_length") == F.max("path_length").over(
        Window.partitionBy("destination")
    )
    totals_by_length = (
        trips.groupBy(
            packed_cell_from_coords("last_").alias("destination"), "path_length"
        )
        .agg(F.count("*").alias("n_trips"), F.sum("n_fixes").alias("n_fixes"))
        .select(
            "path_length",
            "n_trips",
            "n_fixes",
            is_longest.cast("bigint").alias("n_destination_cells"),
        )
        .union(trips.sparkSession.range(1, numPartitions=1).select(["id"] * 4))
        .unpivot("path_length", measures, "measure", "amount")
        .groupBy("measure", "path_length")
        .agg(F.sum("amount").alias("amount"))
    )
    length_desc_window = Window.partitionBy("measure").orderBy(F.desc("path_length"))
    cumulative_totals = (
        totals_by_length.withColumns(
            {
                "kept": F.sum("amount").over(length_desc_window),
                "next_shorter": F.lead("path_length", 1, -1).over(length_desc_window),
            }
        )
        .groupBy("path_length", "next_shorter")
        .agg(
            *(
                F.max(F.when(F.col("measure") == measure, F.col("kept"))).alias(measure)
                for measure in measures
            )
        )
    )
    totals_by_min_length = expand_range(
        cumulative_totals, "min_length", F.col("next_shorter") + 1, F.col("path_length")
    )
    return totals_by_min_length.select("min_length", *measures)


def length_quantiles(
    trips: DataFrame, percentiles: Sequence[int] = PERCENTILES, accuracy: int = 2000
) -> DataFrame:
    """Compute approximate percentiles of `n_fixes` and `path_length` per end date and overall (period 'all').

    Each estimate is an observed value, with a rank error of at most 1/`accuracy` of the period's trip count.
    """
    period = F.explode(
        F.array(F.col("last_ts").cast("date").cast("string"), F.lit("all"))
    )
    estimates = F.percentile_approx(
        "value", [pct / 100 for pct in percentiles], accuracy
    )
    return (
        trips.select(period.alias("period"), "n_fixes", "path_length")
        .unpivot("period", ["n_fixes", "path_length"], "measure", "value")
        .groupBy("period", "measure")
        .agg(
            F.count("*").alias("n_trips"),
            F.map_from_arrays(F.lit(list(percentiles)), estimates).alias("by_pct"),
        )
        .select(
            "period",
            "measure",
            "n_trips",
            F.explode("by_pct").alias("pct", "approx_value"),
        )
        .select("period", "measure", "pct", "n_trips", "approx_value")
    )
