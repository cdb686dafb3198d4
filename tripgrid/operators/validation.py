"""GPS fix validation. Each fix is accepted or rejected as a whole, so a trip's `lat` and `lon` stay aligned."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FIX_SORT_COLUMNS = ("ts", "lat", "lon")
FIX_COLUMNS = ("order_id", *FIX_SORT_COLUMNS)
VALID = "valid"
REJECTION_REASONS = ("no_id", "no_time", "no_position", "out_of_range")


def has_valid_coordinates() -> Column:
    """Return whether `lat` and `lon` are in range. NaN and infinite values are out of range."""
    return F.col("lat").between(-90.0, 90.0) & F.col("lon").between(-180.0, 180.0)


def filter_valid_fixes(raw_fixes: DataFrame, key: str = "order_id") -> DataFrame:
    """Return the valid rows as (`key`, ts, lat, lon), using simple comparisons to allow predicate pushdown."""
    return raw_fixes.where(
        F.col(key).isNotNull() & F.col("ts").isNotNull() & has_valid_coordinates()
    ).select(key, *FIX_SORT_COLUMNS)


def with_validation_status(raw_fixes: DataFrame) -> DataFrame:
    """Add a `verdict` column with each row's first rejection reason, or 'valid' if it passes all checks."""
    is_missing_position = (
        F.col("lat").isNull() | F.col("lon").isNull() | F.isnan("lat") | F.isnan("lon")
    )
    return raw_fixes.withColumn(
        "verdict",
        F.when(F.col("order_id").isNull(), "no_id")
        .when(F.col("ts").isNull(), "no_time")
        .when(is_missing_position, "no_position")
        .when(~has_valid_coordinates(), "out_of_range")
        .otherwise(VALID),
    )


def filter_rejected_fixes(raw_fixes: DataFrame) -> DataFrame:
    """Return the rows that `filter_valid_fixes` drops, with their original columns and a `verdict`."""
    return with_validation_status(raw_fixes).where(F.col("verdict") != VALID)


def summarize_validation_by_day(raw_fixes: DataFrame) -> DataFrame:
    """Count rows and distinct orders by received date and `verdict`. Every input row is counted once."""
    return (
        with_validation_status(raw_fixes)
        .groupBy(F.col("received_at").cast("date").alias("received_date"), "verdict")
        .agg(
            F.count("*").alias("n_rows"), F.count_distinct("order_id").alias("n_orders")
        )
    )
