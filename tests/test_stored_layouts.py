"""Test that merged, sorted and archived fixes give the same results as the raw feed at lower cost."""

import pytest
from pyspark.sql import functions as F

from tests import naive
from tests.support import (
    SMALL_LIMITS,
    assert_rows_equal,
    configured,
    create_valid_fixes_df,
    get_physical_plan,
    sum_scan_metric,
    collect_tuples,
)
from tests.town import timestamp_at, make_trip_fixes, make_fix
from tripgrid.cli import main
from tripgrid.functions.grid import Grid
from tripgrid.functions.layouts import FeatureLayout
from tripgrid.jobs.inputs import (
    read_trip_examples,
    read_valid_fixes,
    read_trip_summaries,
)
from tripgrid.jobs.retraining import review_merges
from tripgrid.operators import ordering
from tripgrid.operators.coverage import join_fixes_to_grids
from tripgrid.operators.passages import clip_to_areas, summarize_passages
from tripgrid.operators.trips import number_fixes, path_cells, with_previous_fix
from tripgrid.settings import CHUNK_CELLS
from tripgrid.sources import trip_store
from tripgrid.sources.archive import read_archive, with_z_value, write_archive
from tripgrid.sources.sorted_fixes import read_sorted_fixes, write_sorted_fixes
from tripgrid.sources.storage import read_current_version
from tripgrid.sources.trip_store import FIXES, TripStore


@pytest.fixture
def no_sampling(monkeypatch):
    """Return a callable that disables sampling, so any later attempt to order rows fails."""
    return lambda: monkeypatch.delattr(ordering, "_bounded_sample")


@pytest.fixture(scope="module")
def merged_town(spark, town_rows, tmp_path_factory):
    """Return a store built from the town's fixes in two merges, with most trips interleaved across both."""
    store = TripStore.open(spark, str(tmp_path_factory.mktemp("store")))
    with configured(spark, {**SMALL_LIMITS, CHUNK_CELLS: 20}):
        for batch_idx in range(2):
            store = store.merge(
                create_valid_fixes_df(spark, town_rows["gps_fixes"][batch_idx::2])
            )
    return store


def expected_path_cell_rows(trips):
    return [
        (trip.id, pos, *cell, len(trip.path))
        for trip in trips
        for pos, cell in enumerate(trip.path)
    ]


def test_merged_paths_match_full_rebuild(merged_town, town_trips):
    assert_rows_equal(merged_town.path_cells(), expected_path_cell_rows(town_trips))


@pytest.mark.parametrize(
    ("layout", "places"),
    [(FeatureLayout(23), range(23)), (FeatureLayout(1, 0, 2), (0, -2, -1))],
)
def test_builds_examples_from_merged_paths_without_reading_fixes(
    spark, merged_town, town_trips, no_sampling, layout, places
):
    no_sampling()
    examples_df = read_trip_examples(spark, merged_town.folder, layout)
    expected = []
    for trip in naive.filter_long_trips(town_trips):
        features = ([trip.path[pos][axis] / 1000 for pos in places] for axis in (0, 1))
        expected.append((trip.id, trip.split, len(trip.path), *features, *trip.label))
    assert_rows_equal(examples_df, expected)
    assert not any(FIXES in file for file in examples_df.inputFiles())


def test_review_merges_reports_effect_of_late_fixes_on_each_example(spark, tmp_path):
    store_dir = f"{tmp_path}/store"
    route = [(0, east) for east in range(51)]
    with pytest.raises(FileNotFoundError):
        review_merges(spark, store_dir, str(tmp_path))
    initial_rows = [
        row
        for name in ("left alone", "waits", "swerves", "early", "late", "both")
        for row in make_trip_fixes(name, route)
    ]
    late_rows = [
        make_fix("waits", 1, 0, 0),
        make_fix("swerves", 19, 1, 3),
        make_fix("early", 13, 1, 2),
        make_fix("late", 999, 1, 50),
        initial_rows[0],
    ]
    late_rows += [
        make_fix("both", -1, 1, 0),
        make_fix("both", 999, 1, 50),
        make_fix("grows", 999, 1, 49),
        make_fix("new", 0, 0, 0),
    ]
    TripStore.open(spark, store_dir).merge(
        create_valid_fixes_df(
            spark, initial_rows + make_trip_fixes("grows", route[:-1])
        )
    ).merge(create_valid_fixes_df(spark, late_rows))
    main(["review-merges", store_dir, str(tmp_path)], spark)
    assert_rows_equal(
        read_current_version(spark, str(tmp_path), "revisions").withColumn(
            "label_shift_m", F.floor("label_shift_m")
        ),
        [
            ("waits", 1, 50, 50, 0, None, "unchanged"),
            ("swerves", 1, 50, 51, 0, 3, "unchanged"),
            ("early", 1, 50, 51, 0, 2, "features"),
            ("late", 1, 50, 51, 111, 50, "label"),
            ("both", 2, 50, 52, 111, 0, "features_and_label"),
            ("grows", 1, 49, 50, 111, 49, "new"),
            ("new", 1, None, 0, None, None, "too_short"),
        ],
    )
    full_review_df = review_merges(spark, store_dir, str(tmp_path), since=0)
    assert_rows_equal(
        full_review_df.groupBy("first_changed_pos", "example").count(),
        [(0, "new", 7), (None, "too_short", 1)],
    )


def test_merge_reads_only_affected_date_partitions(spark, tmp_path):
    def create_fixes_df(*days):
        ts = F.col("ts") + F.make_dt_interval(F.col("day"))
        return (
            create_valid_fixes_df(spark, [make_fix("a", 0, 1, 1)])
            .withColumn("day", F.explode(F.lit(list(days))))
            .withColumn("ts", ts)
        )

    far_future = 5_000_000
    store = TripStore.open(spark, str(tmp_path)).merge(
        create_fixes_df(0, 1, far_future)
    )
    stored_df = store.fixes_in_legs_of(create_fixes_df(far_future)).select("order_id")
    assert (
        sum_scan_metric(stored_df, "numFiles")
        == stored_df.count()
        == 1
        < len(store.fixes().inputFiles())
    )


def test_sorted_fixes_need_no_sample_shuffle_or_sort_in_new_session(
    spark, town, town_trips, cut_small, no_sampling, tmp_path
):
    sorted_dir = f"{tmp_path}/sorted fixes"
    main(
        ["sort-fixes", f"{town}/gps_fixes.parquet", sorted_dir, "--n-buckets", "5"],
        spark,
    )
    no_sampling()
    for table in spark.catalog.listTables():
        spark.sql(f"DROP TABLE {table.name}")
    sorted_fixes = read_sorted_fixes(spark, sorted_dir)
    assert sorted_fixes.is_sliced and sorted_fixes.has_copies
    plan = get_physical_plan(with_previous_fix(sorted_fixes).rows)
    assert (
        "Window" in plan
        and "Exchange hashpartitioning" not in plan
        and "Sort [" not in plan
    )
    unclosed_files_df = (
        sorted_fixes.rows.where("order_id = 'unclosed'")
        .groupBy(F.input_file_name())
        .count()
    )
    assert unclosed_files_df.count() == 5

    assert_rows_equal(
        path_cells(sorted_fixes).drop("entered_at"), expected_path_cell_rows(town_trips)
    )
    expected_numbered = [
        (trip.id, pos, *fix, len(trip.fixes))
        for trip in town_trips
        for pos, fix in enumerate(trip.fixes)
    ]
    assert_rows_equal(number_fixes(sorted_fixes), expected_numbered)
    assert_rows_equal(
        read_valid_fixes(spark, sorted_dir),
        [(trip.id, *fix) for trip in town_trips for fix in trip.fixes],
    )
    lengths_df = read_trip_summaries(spark, sorted_dir).select(
        "order_id", "n_fixes", "path_length"
    )
    assert_rows_equal(
        lengths_df, [(trip.id, len(trip.fixes), len(trip.path)) for trip in town_trips]
    )


def test_sorted_write_overwrites_table_and_unskewed_trips_need_no_exchange(
    spark, tmp_path
):
    for name in "ab":
        write_sorted_fixes(
            create_valid_fixes_df(spark, make_trip_fixes(name, [(0, 0), (1, 1)])),
            str(tmp_path),
            2,
        )
    trips_df = read_trip_summaries(spark, str(tmp_path)).select(
        "order_id", "path_length"
    )
    assert collect_tuples(trips_df) == [
        ("b", 1)
    ] and "Exchange" not in get_physical_plan(trips_df)


def test_z_order_value_interleaves_cell_bits(spark):
    points = [(-90.0, -180.0), (90.0, 180.0), (34.2015, 108.9105), (0.0, -0.0015)]
    expected = []
    for point in points:
        lat_bits, lon_bits = (
            f"{int(degrees * 1000) + 180_000:020b}" for degrees in point
        )
        expected.append(
            (*point, int("".join(map("".join, zip(lat_bits, lon_bits))), 2))
        )
    fixes_df = create_valid_fixes_df(
        spark, [("a", timestamp_at(0), *point) for point in points]
    )
    assert_rows_equal(with_z_value(fixes_df.select("lat", "lon")), expected)


def test_passages_match_hand_computed_values(spark, tmp_path):
    rows = make_trip_fixes(
        "a", [(9, 9), (0, 0), (0, 1), (0, 2), (0, 1), (9, 9), (1, 1)], pace=86_400
    )
    write_archive(
        create_valid_fixes_df(spark, make_trip_fixes("replaced", [(0, 0)])),
        str(tmp_path),
    )
    write_archive(create_valid_fixes_df(spark, [*rows, rows[1]]), str(tmp_path))
    areas = {
        1: Grid(34200, 34201, 108910, 108911),
        2: Grid(-34200, -34200, -108912, -108911, -1000),
    }
    passages_df = summarize_passages(
        clip_to_areas(read_archive(spark, str(tmp_path)), areas)
    )
    expected = [
        (1, 0, 1, 3, 1, 2),
        (1, 1, 5, 1, 4, 4),
        (1, 2, 7, 1, 6, 6),
        (2, 0, 3, 3, 2, 4),
    ]
    expected = [
        (*fields, *rows[start][1:4], *rows[end][1:4])
        for *fields, start, end in expected
    ]
    assert_rows_equal(passages_df.drop("order_id"), expected)


def test_small_area_query_skips_most_archive_rows(spark, tmp_path):
    def random_coordinate(axis, origin):
        return (
            origin + F.pmod(F.xxhash64("id", F.lit(axis)), F.lit(25_600)) / 100_000
        ).alias(axis)

    order_id = (F.col("id") % 500).cast("string").alias("order_id")
    ts = F.lit("2024-03-04").cast("timestamp_ntz")
    fixes_df = spark.range(200_000).select(
        order_id,
        ts.alias("ts"),
        random_coordinate("lat", 34.1),
        random_coordinate("lon", 108.8),
    )
    write_archive(fixes_df, str(tmp_path), row_group_bytes=30_000)
    area = Grid(34225, 34234, 108930, 108939)
    matched_df = join_fixes_to_grids(read_archive(spark, str(tmp_path)), {1: area})
    assert (
        0
        < fixes_df.where(area.contains()).count()
        == matched_df.count()
        <= sum_scan_metric(matched_df, "numOutputRows")
        < 20_000
    )


@pytest.mark.parametrize(("n_copies", "n_shuffles"), [(2, 1), (3000, 2)])
def test_writing_new_fixes_shuffles_once_unless_a_fix_is_heavily_duplicated(
    spark, cut_small, monkeypatch, tmp_path, n_copies, n_shuffles
):
    plans, original_write = {}, trip_store.write_table

    def spy_write_table(rows, folder, name, *args, **kwargs):
        plans[name] = get_physical_plan(rows)
        return original_write(rows, folder, name, *args, **kwargs)

    monkeypatch.setattr(trip_store, "write_table", spy_write_table)
    rows = make_trip_fixes("a", [(0, 0), (1, 1), (2, 2)], pace=86_400)
    store = TripStore.open(spark, str(tmp_path)).merge(
        create_valid_fixes_df(spark, rows + rows[:1] * n_copies)
    )
    assert_rows_equal(store.fixes(), [row[:4] for row in rows])
    assert plans[FIXES].count("Exchange") == n_shuffles
