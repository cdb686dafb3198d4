"""Streaming ingestion of raw input into clean tables, with invalid records quarantined."""

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tripgrid.functions.measures import time_bucket
from tripgrid.operators.validation import FIX_SORT_COLUMNS, filter_rejected_fixes
from tripgrid.sources.tables import FEED_SCHEMA, FIX_SCHEMA
from tripgrid.streaming.job import StreamJob
from tripgrid.streaming.state import LEG_SECONDS, track_fixes, micros_to_timestamps

_NEW_FIXES_SCHEMA = "order_id string, leg bigint, ts array<bigint>, lat array<double>, lon array<double>"


class FixIngest(StreamJob):
    """Writes each valid fix exactly once, however late its duplicates arrive, and quarantines invalid records."""

    def steps(self, feed: DataFrame) -> Iterator[DataStreamWriter]:
        def select_new_fixes(leg_fixes: np.ndarray, is_new: np.ndarray) -> tuple:
            return tuple(leg_fixes[name][is_new].tolist() for name in FIX_SORT_COLUMNS)

        legs = track_fixes(
            feed,
            time_bucket(F.col("ts"), LEG_SECONDS),
            F.lit(0),
            select_new_fixes,
            _NEW_FIXES_SCHEMA,
        )
        fixes = micros_to_timestamps(
            legs.select("order_id", F.inline(F.arrays_zip(*FIX_SORT_COLUMNS))), "ts"
        )
        yield self.append_to(
            "fixes", fixes.withColumn("date", F.col("ts").cast("date"))
        ).partitionBy("date")
        yield self.append_to("quarantine", filter_rejected_fixes(feed))

    def result(self) -> DataFrame:
        return self.read("fixes", f"{FIX_SCHEMA}, date date").drop("date")

    def quarantine(self) -> DataFrame:
        return self.read("quarantine", f"{FEED_SCHEMA}, verdict string")


class DeliveryIngest(StreamJob):
    """Loads each CSV file from `read_deliveries` exactly once.

    Valid lines become typed fixes; invalid lines are quarantined with their file, raw text and rejection reason. Both
    are partitions of one table, so each file is parsed once and loaded atomically.
    """

    def steps(self, feed: DataFrame) -> Iterator[DataStreamWriter]:
        is_invalid = F.col("reason").isNotNull()
        outcome_columns = {
            "outcome": F.when(is_invalid, "quarantine").otherwise("fixes"),
            "line": F.when(is_invalid, F.col("line")),
        }
        yield self.append_to("lines", feed.withColumns(outcome_columns)).partitionBy(
            "outcome"
        )

    def result(self) -> DataFrame:
        return self._partition("fixes", FIX_SCHEMA)

    def quarantine(self) -> DataFrame:
        return self._partition("quarantine", "file string, line string, reason string")

    def _partition(self, outcome: str, fields: str) -> DataFrame:
        lines = self.read("lines", f"file_id bigint, {fields}, outcome string")
        return lines.where(F.col("outcome") == outcome).drop("outcome")
