"""Read landing folders as streams, and split stored tables into batches for replay."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripgrid.sources.tables import FEED_SCHEMA

REPLAY_BATCHES = 3


def read_feed(
    spark: SparkSession,
    landing_dir: str,
    schema: str = FEED_SCHEMA,
    max_files: int | None = None,
) -> DataFrame:
    """Stream the Parquet files that arrive in `landing_dir`, at most `max_files` per micro-batch."""
    options = {} if max_files is None else {"maxFilesPerTrigger": max_files}
    return spark.readStream.schema(schema).options(**options).parquet(landing_dir)


def split_into_arrival_batches(
    df: DataFrame, arrival: Column, n_batches: int = REPLAY_BATCHES
) -> list[DataFrame]:
    """Split `df` into roughly equal batches by the numeric or timestamp column `arrival`. Nulls go in the first."""
    quantiles = [i / n_batches for i in range(1, n_batches)]
    boundaries = (
        df.agg(
            F.percentile_approx(arrival, quantiles, 100).cast("array<string>")
        ).first()[0]
        if quantiles
        else None
    )
    arrival_type = df.select(arrival).schema[0].dataType
    above_boundaries = [
        arrival > F.lit(boundary).cast(arrival_type) for boundary in boundaries or []
    ]
    lower_filters = [F.lit(True), *above_boundaries]
    upper_filters = [
        *(arrival.isNull() | ~is_above for is_above in above_boundaries),
        F.lit(True),
    ]
    return [
        df.where(lower & upper) for lower, upper in zip(lower_filters, upper_filters)
    ]
