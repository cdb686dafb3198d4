"""Jobs that write summary tables for charts and reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripgrid.jobs.inputs import read_valid_fixes, read_trip_summaries
from tripgrid.operators.lengths import (
    BAND_WIDTH,
    N_BINS,
    histogram,
    length_bands,
    length_distribution,
)
from tripgrid.operators.sectors import daily_sector_sketches, roll_up_sketches
from tripgrid.operators.trips import summarize_trips
from tripgrid.sources.csv_files import select_valid_fixes, read_deliveries
from tripgrid.sources.storage import materialize, write_table


def profile_deliveries(
    spark: SparkSession, source: str, output: str, n_bins: int = N_BINS
) -> DataFrame:
    """Write `trips_per_length` and the `histogram` of those counts from a folder of CSV deliveries."""
    return _write_length_profile(
        summarize_trips(
            materialize(select_valid_fixes(read_deliveries(spark.read, source)))
        ),
        output,
        n_bins,
    )


def profile_lengths(
    spark: SparkSession, source: str, output: str, n_bins: int = N_BINS
) -> DataFrame:
    """Write `trips_per_length` and the `histogram` of those counts from fixes or stored trips."""
    return _write_length_profile(read_trip_summaries(spark, source), output, n_bins)


def report_length_bands(
    spark: SparkSession, source: str, output: str, band_width: int = BAND_WIDTH
) -> DataFrame:
    """Write `length_bands`: trip counts per path length, split into five series and partitioned by band."""
    distribution = length_distribution(read_trip_summaries(spark, source))
    return write_table(
        length_bands(distribution, band_width), output, "length_bands", ("band",)
    )


def sketch_sectors(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Write daily `sector_sketches` and use them to estimate each sector's trip count per date and for 'all' dates."""
    sketches = write_table(
        daily_sector_sketches(read_valid_fixes(spark, source)),
        output,
        "sector_sketches",
    )
    return roll_up_sketches(sketches, F.col("date").cast("string"), F.lit("all"))


def _write_length_profile(trips: DataFrame, output: str, n_bins: int) -> DataFrame:
    distribution = write_table(length_distribution(trips), output, "trips_per_length")
    return write_table(histogram(distribution, n_bins=n_bins), output, "histogram")
