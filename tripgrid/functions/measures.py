"""Distance and duration expressions. None of them depends on the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_M = 6_371_000.0
MICROS_PER_SECOND = 1_000_000


def haversine_distance(start: str, end: str) -> Column:
    """Return the great-circle distance in metres from `<start>lat`, `<start>lon` to `<end>lat`, `<end>lon`."""
    lat_a, lon_a, lat_b, lon_b = (
        F.col(prefix + axis) for prefix in (start, end) for axis in ("lat", "lon")
    )
    lat_term = F.pow(F.sin(F.radians(lat_b - lat_a) / 2), 2)
    lon_term = (
        F.pow(F.sin(F.radians(lon_b - lon_a) / 2), 2)
        * F.cos(F.radians(lat_a))
        * F.cos(F.radians(lat_b))
    )
    half_chord = F.sqrt(lat_term + lon_term)
    return (
        2 * EARTH_RADIUS_M * F.asin(F.when(half_chord > 1, 1.0).otherwise(half_chord))
    )


def interval_seconds(seconds: int) -> Column:
    """Return a day-time interval of the given length, for timestamp arithmetic and comparisons."""
    return F.make_dt_interval(secs=F.lit(seconds))


def seconds_between(start: Column, end: Column) -> Column:
    """Return the fractional seconds from `start` to `end`."""
    return (end - start).cast("decimal(18,6)").cast("double")


def micros_between(start: Column, end: Column) -> Column:
    """Return the microseconds from `start` to `end` as an integer."""
    return F.call_function("div", end - start, F.expr("INTERVAL 1 MICROSECOND"))


def epoch() -> Column:
    """Return the Unix epoch as a `timestamp_ntz`."""
    return F.lit("1970-01-01").cast("timestamp_ntz")


def from_epoch_seconds(seconds: Column) -> Column:
    return epoch() + interval_seconds(1) * seconds


def time_bucket(ts: Column, width_seconds: int) -> Column:
    """Return the index of the fixed-width time bucket containing `ts`, counted from the Unix epoch."""
    return floor_div(micros_between(epoch(), ts), width_seconds * MICROS_PER_SECOND)


def floor_div(dividend: Column, divisor: Column | int) -> Column:
    """Perform exact integer division by a positive divisor, rounding toward negative infinity."""
    return F.call_function(
        "div", dividend - F.pmod(dividend, F.lit(divisor)), F.lit(divisor)
    )
