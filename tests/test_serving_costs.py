"""Tests that preparing examples for model serving does not shuffle one row per fix."""

from tests.support import generate_synthetic_fixes, measure_shuffle_bytes
from tripgrid.functions.layouts import FeatureLayout
from tripgrid.jobs.ingest import merge_fixes
from tripgrid.jobs.inputs import read_trip_examples


def test_merging_and_reading_examples_shuffles_few_bytes_per_fix(spark, tmp_path):
    feed_dir = f"{tmp_path}/feed"
    store_dir = f"{tmp_path}/store"
    examples = []
    generate_synthetic_fixes(spark, 200, 500).write.parquet(feed_dir)

    def merge_and_collect_examples():
        merge_fixes(spark, feed_dir, store_dir)
        examples.extend(
            read_trip_examples(spark, store_dir, FeatureLayout(3)).collect()
        )

    assert measure_shuffle_bytes(spark, merge_and_collect_examples) < 22 * 100_000
    assert len(examples) == 200
