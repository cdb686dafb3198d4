"""Jobs that process each trip's fixes in order. Given sorted fixes, they do not shuffle or sort them again."""

from pyspark.sql import DataFrame, SparkSession

from tripgrid.jobs.inputs import read_trip_fixes
from tripgrid.operators import motion
from tripgrid.operators.ordering import OrderedGroups
from tripgrid.operators.resampling import MAX_GAP_SECONDS, TICK_SECONDS, resample
from tripgrid.operators.spreading import run_concurrently
from tripgrid.sources.sorted_fixes import read_sorted_fixes, write_sorted_fixes
from tripgrid.sources.storage import new_work_folder, write_table


def describe_trips(spark: SparkSession, source: str, output: str) -> None:
    """Write the per-trip `motion`, `stops` and `noise` tables, and `zone_speeds`, from a single sort of the fixes.

    Unsorted fixes are first sorted and staged in shared storage, so they are shuffled once instead of four times.
    """
    fixes = read_trip_fixes(spark, source)
    if not isinstance(fixes, OrderedGroups):
        staging_folder = new_work_folder(spark, "sorted")
        write_sorted_fixes(fixes, staging_folder)
        fixes = read_sorted_fixes(spark, staging_folder)
    reports = {
        "motion": motion.motion_summary,
        "stops": motion.stops,
        "noise": motion.noise_audit,
        "zone_speeds": motion.zone_speeds,
    }
    run_concurrently(
        spark, lambda name: write_table(reports[name](fixes), output, name), reports
    )


def resample_trips(
    spark: SparkSession,
    source: str,
    output: str,
    tick_seconds: int = TICK_SECONDS,
    max_gap_seconds: int = MAX_GAP_SECONDS,
) -> DataFrame:
    """Write `fixes`: each trip's position and speed resampled to a shared time grid. Trip jobs can read `output`."""
    return write_table(
        resample(read_trip_fixes(spark, source), tick_seconds, max_gap_seconds),
        output,
        "fixes",
    )
