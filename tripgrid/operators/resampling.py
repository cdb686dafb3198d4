"""Resample trips to a fixed time interval.

Terminals report at different rates, so raw fixes overrepresent high-frequency terminals and rarely share timestamps.

Each pair of consecutive fixes generates the ticks between them. This only requires the previous fix, so sorted fixes
are resampled as they are read, and an oversized trip is processed with one task per slice.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripgrid.functions.literals import alias_columns
from tripgrid.functions.measures import (
    from_epoch_seconds,
    haversine_distance,
    seconds_between,
    time_bucket,
)
from tripgrid.operators.trips import Fixes, with_previous_fix

TICK_SECONDS = 30
MAX_GAP_SECONDS = 300


def resample(
    fixes: Fixes,
    tick_seconds: int = TICK_SECONDS,
    max_gap_seconds: int = MAX_GAP_SECONDS,
) -> DataFrame:
    """Return each trip's `lat`, `lon` and `speed_mps` at every `ts` whose Unix time is a multiple of `tick_seconds`.

    Positions are linearly interpolated between fixes, taking the shorter way around the globe. Ticks inside a gap
    longer than `max_gap_seconds` are omitted. A tick that coincides with one or more fixes uses the first of them;
    its speed is null if that fix starts the trip or follows such a gap.
    """
    if tick_seconds < 1 or max_gap_seconds < 0:
        raise ValueError(
            f"ticks must be positive and gaps not negative: {tick_seconds}, {max_gap_seconds}"
        )
    ts = F.col("ts")
    prev_ts = F.col("prev_ts")
    duration = F.col("duration")
    gap = seconds_between(prev_ts, ts)
    last_slot = time_bucket(ts, tick_seconds)
    can_interpolate = gap <= max_gap_seconds
    is_off_tick = from_epoch_seconds(last_slot * tick_seconds) != ts
    first_slot = F.when(
        can_interpolate, time_bucket(prev_ts, tick_seconds) + 1
    ).otherwise(last_slot + is_off_tick.cast("int"))
    steps = with_previous_fix(fixes).rows.withColumns(
        {
            "duration": F.when(can_interpolate, gap),
            "first": first_slot,
            "last": last_slot,
        }
    )
    ticks = steps.where("first <= last").withColumn(
        "slot", F.explode(F.sequence("first", "last"))
    )

    tick_ts = from_epoch_seconds(F.col("slot") * tick_seconds)
    remaining_fraction = seconds_between(tick_ts, ts) / duration
    lat = F.col("lat") - remaining_fraction * (F.col("lat") - F.col("prev_lat"))
    lon = _wrap_longitude(
        F.col("lon")
        - remaining_fraction * _wrap_longitude(F.col("lon") - F.col("prev_lon"))
    )
    position = {
        "ts": tick_ts,
        "lat": F.coalesce(lat, "lat"),
        "lon": F.coalesce(lon, "lon"),
    }
    return ticks.select(
        "order_id",
        *alias_columns(position),
        (haversine_distance("prev_", "") / duration).alias("speed_mps"),
    )


def _wrap_longitude(degrees: Column) -> Column:
    return F.when(F.abs(degrees) > 180, degrees - 360 * F.signum(degrees)).otherwise(
        degrees
    )
