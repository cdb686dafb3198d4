"""Fix and trip counts per zone over sliding windows."""

from collections.abc import Iterator
from math import ceil

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tripgrid.functions.grid import (
    ZONES_PER_DEGREE,
    packed_cell_from_coords,
    unpack_cell,
)
from tripgrid.functions.measures import (
    MICROS_PER_SECOND,
    floor_div,
    from_epoch_seconds,
    interval_seconds,
    time_bucket,
)
from tripgrid.operators.validation import VALID, with_validation_status
from tripgrid.streaming.job import StreamJob
from tripgrid.streaming.state import LEG_SECONDS, track_fixes

_WINDOW_ZONE_KEYS = ("window_start", "lat_zone", "lon_zone")
_LOAD_SCHEMA = "window_start timestamp_ntz, lat_zone int, lon_zone int, n_fixes bigint, n_trips bigint"
_DELTA_FIELDS = ("start", "zone", "n_fixes", "n_trips")
_SHIFT_SECONDS = 10**11


class ZoneLoad(StreamJob):
    """Counts distinct fixes and trips per zone and window, for a feed ordered by `received_at`.

    Only fixes received within `tolerance_seconds` of their event time are counted; the rest go to the `set_aside`
    table. An on-time fix is at most twice the tolerance older than any fix received before it, so a watermark can bound
    the state without dropping on-time data.

    Streaming aggregations do not support distinct counts, so counting takes two steps. The first keeps each trip's
    recent fixes in state, keyed by the hour in which their windows start, and writes the deltas per window and zone to
    `gains`. The second sums the deltas, and each micro-batch appends the counts it updated. Counts only increase, so
    the maximum is the current value and replaying a batch does not change the result.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        slide_seconds: int = 300,
        window_seconds: int = 600,
        tolerance_seconds: int = 600,
    ):
        if window_seconds % slide_seconds:
            raise ValueError(
                f"a window must last a whole number of slides: {window_seconds} and {slide_seconds}"
            )
        super().__init__(spark, folder)
        self.slide = slide_seconds
        self.length = window_seconds
        self.tolerance = tolerance_seconds

    def steps(self, feed: DataFrame) -> Iterator[DataStreamWriter]:
        is_on_time = F.abs(F.col("received_at") - F.col("ts")) <= interval_seconds(
            self.tolerance
        )
        status = F.when(
            (F.col("verdict") != VALID) | is_on_time, F.col("verdict")
        ).otherwise("untimely")
        with_status = with_validation_status(feed).withColumn("verdict", status)
        yield self.append_to(
            "gains", self._gains(with_status.where(F.col("verdict") == VALID))
        )
        deltas = self.follow(
            "gains", ", ".join(f"{name} bigint" for name in _DELTA_FIELDS)
        )
        counts_writer = self.writer("zone_load", self._counts(deltas)).outputMode(
            "update"
        )
        yield counts_writer.foreachBatch(
            lambda batch_df, _: batch_df.write.parquet(
                f"{self.folder}/zone_load", mode="append"
            )
        )
        yield self.append_to("set_aside", with_status.where(F.col("verdict") != VALID))

    def result(self) -> DataFrame:
        latest_counts = (F.max(name).alias(name) for name in ("n_fixes", "n_trips"))
        return (
            self.read("zone_load", _LOAD_SCHEMA)
            .groupBy(*_WINDOW_ZONE_KEYS)
            .agg(*latest_counts)
        )

    @property
    def _open_seconds(self) -> int:
        """Watermark delay: how long before the latest window a window can start and still receive on-time fixes."""
        return 2 * self.tolerance + self.length + self.slide

    def _gains(self, feed: DataFrame) -> DataFrame:
        """Compute count deltas per trip, window `start` (epoch seconds) and packed `zone`.

        `n_fixes` is the number of new fixes; `n_trips` is 1 if they are the trip's first in that window and zone.
        """
        slide = self.slide
        n_windows = self.length // self.slide
        slides_per_leg = ceil(LEG_SECONDS / self.slide)

        def compute_deltas(leg_fixes: np.ndarray, is_new: np.ndarray) -> tuple:
            time_buckets = leg_fixes["ts"] // (slide * MICROS_PER_SECOND)
            base_bucket = time_buckets[0] - n_windows
            zones = np.unique(leg_fixes["place"])
            keys = (time_buckets - base_bucket - np.arange(n_windows)[:, None]) * len(
                zones
            ) + zones.searchsorted(leg_fixes["place"])
            n_total = np.bincount(keys.ravel())
            n_new = np.bincount(keys[:, is_new].ravel())
            updated_keys = np.flatnonzero(n_new)
            window_starts = (updated_keys // len(zones) + base_bucket) * slide
            is_new_trip = n_new[updated_keys] == n_total[updated_keys]
            deltas = (
                window_starts,
                zones[updated_keys % len(zones)],
                n_new[updated_keys],
                is_new_trip.astype(int),
            )
            return tuple(values.tolist() for values in deltas)

        def get_window_leg(slides_back: int) -> Column:
            return time_bucket(
                F.col("ts") - interval_seconds(slides_back * slide),
                slides_per_leg * slide,
            )

        leg = F.explode(F.sequence(get_window_leg(n_windows - 1), get_window_leg(0)))
        zone = packed_cell_from_coords("", ZONES_PER_DEGREE)
        output_schema = "order_id string, leg bigint, " + ", ".join(
            f"{name} array<bigint>" for name in _DELTA_FIELDS
        )
        legs = track_fixes(
            feed,
            leg,
            zone,
            compute_deltas,
            output_schema,
            ceil(self._open_seconds / (slides_per_leg * slide)),
        )
        # A fix is replicated to every leg where one of its windows starts, so count each window only in its own leg.
        deltas = legs.select("leg", F.inline(F.arrays_zip(*_DELTA_FIELDS)))
        return deltas.where(
            floor_div(F.col("start"), slides_per_leg * slide) == F.col("leg")
        ).drop("leg")

    def _counts(self, deltas: DataFrame) -> DataFrame:
        # The watermark starts at the Unix epoch and would drop earlier rows, so shift event times past it.
        shifted_start = F.timestamp_seconds(F.col("start") + _SHIFT_SECONDS).alias(
            "window_start"
        )
        return (
            deltas.select(
                shifted_start,
                *unpack_cell(F.col("zone"), "{}_zone"),
                "n_fixes",
                "n_trips",
            )
            .withWatermark("window_start", f"{self._open_seconds} seconds")
            .groupBy(*_WINDOW_ZONE_KEYS)
            .agg(F.sum("n_fixes").alias("n_fixes"), F.sum("n_trips").alias("n_trips"))
            .withColumn(
                "window_start",
                from_epoch_seconds(F.unix_seconds("window_start") - _SHIFT_SECONDS),
            )
        )
