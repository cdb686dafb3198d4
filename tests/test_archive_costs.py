"""Tests that archiving avoids shuffling the trip ID with every fix."""

from pyspark.sql import functions as F

from tests.support import (
    generate_synthetic_fixes,
    measure_shuffle_bytes,
    collect_tuples,
)
from tripgrid.operators.trips import number_fixes
from tripgrid.sources.archive import read_archive, write_archive


def test_write_archive_shuffles_few_bytes_per_fix(spark, tmp_path):
    assert (
        measure_shuffle_bytes(
            spark,
            lambda: write_archive(
                generate_synthetic_fixes(spark, 500, 200), str(tmp_path)
            ),
        )
        < 30 * 100_000
    )
    assert read_archive(spark, str(tmp_path)).count() == 100_000


def test_fix_numbering_is_contiguous_across_slices_of_long_trip(
    spark, cut_small, tmp_path
):
    order_id = F.when(F.col("order_id") < "c", "unclosed").otherwise(F.col("order_id"))
    fixes_df = generate_synthetic_fixes(spark, 30, 100).withColumn("order_id", order_id)
    archived_df = write_archive(fixes_df, str(tmp_path))
    assert sorted(collect_tuples(archived_df)) == sorted(
        collect_tuples(number_fixes(fixes_df).select(archived_df.columns))
    )
