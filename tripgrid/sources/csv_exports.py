"""Read CSV exports from other systems, whose header lists `OrderID`, `TimeStamp`, `lat` and `lon` in any order."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripgrid.functions.measures import from_epoch_seconds
from tripgrid.operators.spreading import skew_join, materialize_lookup_table
from tripgrid.operators.validation import FIX_COLUMNS
from tripgrid.sources.csv_records import (
    QUARANTINED,
    REASONS,
    SALVAGED,
    CsvRecords,
    ParsingRules,
    has_usable_fix,
)

MIXED_TIME = "mixed_time"

_NUMBER_PATTERN = r"\A\s*[+-]?[0-9.]+(?:[eE][+-]?[0-9]+)?\s*\z"
_ISO_TIME_PATTERN = r"\A\s*[0-9]{4}-[0-9]{2}-[0-9]{2}"
_ZONE_OFFSET_PATTERN = r":[0-9.]+ ?(?:Z|UTC|[+-][0-9]{2}(?::?[0-9]{2})?)\s*\z"


def read_export(
    spark: SparkSession,
    location: str,
    require_times: bool = True,
    carriage_returns: bool = False,
) -> tuple[CsvRecords, list[DataFrame]]:
    """Return an export's records and one DataFrame of fixes per time format, in which `ts` is only a sort key.

    A `TimeStamp` is a number, an ISO timestamp, or other text containing a digit, which sorts bytewise. The format may
    vary between trips. Different formats are not comparable, so each trip keeps its most common one, with ties broken
    in the order above, and its other rows are quarantined as `MIXED_TIME`.
    """
    rules = ParsingRules(_detect_time_format, _parse_degrees, True)
    records = CsvRecords.read(
        spark, location, rules, carriage_returns
    ).with_line_breaks_in_quotes()
    n_rows, time_formats = (
        records.rows.where(_is_data_record())
        .agg(F.count("*"), F.collect_set("kind_of_time"))
        .first()
    )
    if require_times and n_rows and not time_formats:
        raise ValueError(
            f"none of the {n_rows} rows in {location} has a usable TimeStamp"
        )
    if len(time_formats) > 1:
        records = _quarantine_mixed_time_formats(records)
    sort_keys = _time_sort_keys(F.col("ts"))
    fixes_by_format = (
        records.fixes.where(F.col("kind_of_time") == fmt).withColumn(
            "ts", sort_keys[fmt]
        )
        for fmt in time_formats
    )
    return records, [
        fixes.select(*FIX_COLUMNS) for fixes in list(fixes_by_format) or [records.fixes]
    ]


def import_report(records: CsvRecords) -> DataFrame:
    """Return one summary row with `n_read` = `n_kept` + `n_dropped` and drop counts by reason, excluding headers."""
    return records.rows.where(_is_data_record()).agg(
        F.count("*").alias("n_read"),
        F.count_if(F.col("verdict") == QUARANTINED).alias("n_dropped"),
        *(
            F.count_if(F.col("reason") == reason).alias(f"n_{reason}")
            for reason in (*REASONS, MIXED_TIME)
        ),
        F.count_if(has_usable_fix()).alias("n_kept"),
        F.count_if(F.col("verdict") == SALVAGED).alias("n_salvaged"),
    )


def read_fix_csv(spark: SparkSession, location: str) -> DataFrame:
    """Read an export's valid fixes with parsed timestamps. Raise if it has rows but no parseable timestamp.

    `TimeStamp` is a year-first datetime or a Unix epoch value. The epoch unit is inferred from its magnitude: seconds
    (below 10^11), milliseconds, microseconds or nanoseconds.
    """
    rules = ParsingRules(
        lambda text: F.when(_parse_timestamp(text).isNotNull(), "real"),
        _parse_degrees,
        True,
    )
    records = CsvRecords.read(spark, location, rules).with_line_breaks_in_quotes()
    n_rows, n_timestamps = (
        records.rows.where(_is_data_record())
        .agg(F.count("*"), F.count("kind_of_time"))
        .first()
    )
    if n_rows and not n_timestamps:
        raise ValueError(
            f"no row in {location} has a TimeStamp that reads as a time; import-export takes any order"
        )
    return records.fixes.withColumn("ts", _parse_timestamp(F.col("ts"))).select(
        *FIX_COLUMNS
    )


def _is_data_record() -> Column:
    return has_usable_fix() | (F.col("verdict") == QUARANTINED)


def _parse_degrees(text: Column) -> Column:
    return text.try_cast("double")


def _parse_number(text: Column, decimal_type: str) -> Column:
    return F.when(text.rlike(_NUMBER_PATTERN), text.try_cast(decimal_type))


def _parse_iso_time(text: Column) -> Column:
    """Parse an ISO timestamp, converting it to UTC if it has a zone offset."""
    utc_timestamp = from_epoch_seconds(text.try_cast("timestamp").cast("decimal(18,6)"))
    timestamp = F.when(text.rlike(_ZONE_OFFSET_PATTERN), utc_timestamp).otherwise(
        text.try_cast("timestamp_ntz")
    )
    return F.when(text.rlike(_ISO_TIME_PATTERN), timestamp)


def _parse_timestamp(text: Column) -> Column:
    epoch = _parse_number(text, "decimal(26,6)")
    units_per_second = F.coalesce(
        *(
            F.when(F.abs(epoch) / 10**11 < scale, scale)
            for scale in (1, 10**3, 10**6, 10**9)
        )
    )
    epoch_timestamp = from_epoch_seconds(
        (epoch / units_per_second).cast("decimal(18,6)")
    )
    return F.coalesce(epoch_timestamp, _parse_iso_time(F.translate(text, "/", "-")))


def _time_sort_keys(text: Column) -> dict[str, Column]:
    """Return the sort key for each time format, which is null if the text does not match that format."""
    sortable_text = F.when(text.rlike("[0-9]"), text)
    return {
        "number": _parse_number(text, "decimal(38,12)"),
        "iso": _parse_iso_time(text),
        "text": sortable_text,
    }


def _detect_time_format(text: Column) -> Column:
    return F.coalesce(
        *(F.when(key.isNotNull(), fmt) for fmt, key in _time_sort_keys(text).items())
    )


def _quarantine_mixed_time_formats(records: CsvRecords) -> CsvRecords:
    time_formats = list(_time_sort_keys(F.col("ts")))
    counts = F.array(
        *(F.count_if(F.col("kind_of_time") == fmt) for fmt in time_formats)
    ).alias("counts")
    dominant_format = F.element_at(
        F.lit(time_formats),
        F.array_position("counts", F.array_max("counts")).cast("int"),
    )
    mixed_trips = (
        records.fixes.groupBy("order_id")
        .agg(counts)
        .where(F.size(F.array_remove("counts", 0)) > 1)
    )
    mixed_trips = materialize_lookup_table(
        mixed_trips.select("order_id", dominant_format.alias("commonest"))
    )
    is_mismatch = has_usable_fix() & (F.col("kind_of_time") != F.col("commonest"))
    quarantine_values = {"verdict": QUARANTINED, "reason": MIXED_TIME}
    updates = {
        name: F.when(is_mismatch, value).otherwise(F.col(name))
        for name, value in quarantine_values.items()
    }
    return replace(
        records,
        rows=skew_join(records.rows, mixed_trips, "order_id", "left").withColumns(
            updates
        ),
    )
