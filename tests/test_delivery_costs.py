"""Tests that the cost of merging a delivery scales with the affected legs, not with the size of the store."""

from tests.support import (
    assert_rows_equal,
    generate_synthetic_fixes,
    measure_shuffle_bytes,
    collect_tuples,
)
from tripgrid.settings import BROADCAST_BYTES
from tripgrid.sources.trip_store import TripStore


def test_unaffected_fixes_are_not_shuffled_when_legs_exceed_broadcast_limit(
    spark, configure, tmp_path
):
    store = TripStore.open(spark, str(tmp_path)).merge(
        generate_synthetic_fixes(spark, 1000, 100)
    )
    configure({BROADCAST_BYTES: 1000, "spark.sql.autoBroadcastJoinThreshold": -1})
    stored_fixes_df = store.fixes_in_legs_of(generate_synthetic_fixes(spark, 20, 1))
    collected_rows = []
    assert (
        measure_shuffle_bytes(
            spark, lambda: collected_rows.extend(stored_fixes_df.collect())
        )
        < 3 * 100_000
    )
    assert len(collected_rows) == 20 * 100


def test_merge_shuffles_packed_fixes_when_legs_exceed_broadcast_limit(
    spark, configure, tmp_path
):
    fixes_df = generate_synthetic_fixes(spark, 300, 400)
    is_late = "ts = TIMESTAMP_NTZ '2024-03-04 00:10:00'"
    rebuilt_store = TripStore.open(spark, f"{tmp_path}/rebuilt").merge(fixes_df)
    store = TripStore.open(spark, f"{tmp_path}/merged").merge(
        fixes_df.where(f"NOT {is_late}")
    )
    configure({BROADCAST_BYTES: 1000, "spark.sql.autoBroadcastJoinThreshold": -1})
    assert (
        measure_shuffle_bytes(spark, lambda: store.merge(fixes_df.where(is_late)))
        < 35 * 120_000
    )
    assert_rows_equal(
        TripStore.open(spark, store.folder).trips(),
        collect_tuples(rebuilt_store.trips()),
    )
