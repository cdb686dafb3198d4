"""Tests that sessions are built by merging the runs of fixes that each task pre-aggregates. All rows are synthetic."""

import pytest

from tests.support import assert_rows_equal, create_feed_df, measure_shuffle_bytes
from tests.town import timestamp_at, make_fix
from tripgrid.sources.feeds import read_feed
from tripgrid.streaming.sessions import TripSessions


@pytest.fixture
def job(spark, configure, tmp_path):
    configure({"spark.sql.shuffle.partitions": 2})
    return TripSessions(spark, str(tmp_path))


def deliver(job, rows):
    """Append the rows to the landing directory as one file, run the job, and return the number of bytes shuffled."""
    create_feed_df(job.spark, rows).coalesce(1).write.mode("append").parquet(
        f"{job.folder}/landing"
    )
    return measure_shuffle_bytes(
        job.spark, lambda: job.catch_up(read_feed(job.spark, f"{job.folder}/landing"))
    )


def test_contiguous_run_is_shuffled_as_one_row_regardless_of_duration(job):
    assert (
        deliver(job, [make_fix("a", 300 * n, n % 3, 1) for n in reversed(range(5000))])
        < 1000
    )
    assert_rows_equal(
        job.result(), [("a", timestamp_at(0), timestamp_at(300 * 4999), 5000, 3)]
    )


def test_merged_runs_deduplicate_cells_at_extreme_coordinates(job):
    def make_feed_rows(seconds, *coords):
        return [
            ("a", timestamp_at(seconds), lat, lon, timestamp_at(seconds))
            for lat, lon in coords
        ]

    deliver(
        job,
        make_feed_rows(0, (90.0, 180.0), (0.0009, -0.0009))
        + make_feed_rows(600, (90.0, 180.0), (90.0, -180.0)),
    )
    deliver(
        job, make_feed_rows(300, (-90.0, -180.0), (-0.0009, 0.0009), (89.9995, 180.0))
    )
    assert_rows_equal(job.result(), [("a", timestamp_at(0), timestamp_at(600), 7, 5)])
