"""Tests that archive searches by route and time range return exactly the matching fixes and skip most other data."""

import random

import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_rows_equal,
    create_valid_fixes_df,
    sum_scan_metric,
    collect_tuples,
)
from tests.town import timestamp_at, interpolate_cells, make_trip_fixes, write_tables
from tripgrid.cli import main
from tripgrid.functions.grid import cell_columns
from tripgrid.operators.corridors import (
    corridor_cells,
    covering_rectangles,
    join_fixes_to_cells,
)
from tripgrid.settings import BROADCAST_BYTES
from tripgrid.sources.archive import read_archive, write_archive
from tripgrid.sources.storage import read_current_version

CELL_SCHEMA = "area int, lat_cell int, lon_cell int"


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    """Write a daily archive of 200,000 fixes spread evenly over 256 x 256 cells and four days, and return its path."""

    def build_coordinate(axis, origin):
        return (
            origin + F.pmod(F.xxhash64("id", F.lit(axis)), F.lit(25_600)) / 100_000
        ).alias(axis)

    ts = F.expr("timestamp_ntz '2024-03-09' + make_dt_interval(0, int(id % 96)) AS ts")
    order_id = (F.col("id") % 500).cast("string").alias("order_id")
    archive_dir = str(tmp_path_factory.mktemp("archive"))
    fixes_df = spark.range(200_000).select(
        order_id, ts, build_coordinate("lat", 34.1), build_coordinate("lon", 108.8)
    )
    write_archive(fixes_df, archive_dir, row_group_bytes=10_000, period_days=1)
    return archive_dir


def test_diagonal_corridor_scans_far_fewer_rows_than_bounding_box(spark, archive):
    route_df = create_valid_fixes_df(
        spark,
        make_trip_fixes("diagonal", interpolate_cells([(-100, -110), (155, 145)])),
    )
    cells_df = corridor_cells(route_df.withColumnRenamed("order_id", "route"), "route")
    fixes_df = read_archive(spark, archive)
    result_df = join_fixes_to_cells(fixes_df, cells_df, "route")
    expected = collect_tuples(
        fixes_df.withColumns(cell_columns())
        .join(cells_df, ["lat_cell", "lon_cell"])
        .select(result_df.columns)
    )
    assert 0 < len(expected) <= sum_scan_metric(result_df, "numOutputRows") < 60_000
    assert_rows_equal(result_df, expected)


def test_single_day_search_prunes_other_days(spark, archive):
    result_df = read_archive(spark, archive, "2024-03-10T02:00", "2024-03-11")
    assert result_df.count() == sum(26 <= i % 96 < 48 for i in range(200_000))
    assert sum_scan_metric(result_df, "numOutputRows") < 55_000
    with pytest.raises(ValueError, match="no time zone"):
        read_archive(spark, archive, since="2024-03-10T02:00+08:00")


@pytest.mark.parametrize("most", [1, 5, 500])
def test_covering_rectangles_respect_limit_and_cover_all_cells(spark, most):
    rng = random.Random(most)
    cells = [(1, rng.randint(-40, 40), rng.randint(-40, 40)) for _ in range(200)] + [
        (2, -(2**31), 2**31 - 1)
    ]
    rectangles = covering_rectangles(spark.createDataFrame(cells, CELL_SCHEMA), most)
    assert 1 <= len(rectangles) <= most
    for _, lat, lon in cells:
        assert any(
            box.lat_min <= lat <= box.lat_max and box.lon_min <= lon <= box.lon_max
            for box in rectangles
        )


def test_non_broadcast_join_handles_duplicate_null_and_empty_cells(spark, configure):
    configure({BROADCAST_BYTES: 1})
    fixes_df = create_valid_fixes_df(
        spark, make_trip_fixes("a", [(0, 0), (0, 1), (0, 0)])
    )
    cells = [
        (1, 34200, 108910),
        (1, 34200, 108910),
        (2, 34200, 108911),
        (None, 34200, 108910),
        (3, None, 108910),
    ]
    assert_rows_equal(
        join_fixes_to_cells(
            fixes_df, spark.createDataFrame(cells, CELL_SCHEMA), "area"
        ).select("area"),
        [(1,), (1,), (2,)],
    )
    assert join_fixes_to_cells(
        fixes_df, spark.createDataFrame([], CELL_SCHEMA), "area"
    ).isEmpty()


def test_clip_corridors_finds_expected_passages_on_route_with_turn(spark, tmp_path):
    trip_fixes = make_trip_fixes(
        "a", [(0, 0), (0, 1), (1, 2), (2, 2), (3, 4), (4, 5), (5, 5)]
    )
    data_dir = write_tables(
        tmp_path,
        gps_fixes=trip_fixes,
        template_fixes=make_trip_fixes(7, interpolate_cells([(0, 0), (0, 5), (5, 5)])),
    )
    main(["archive-fixes", f"{data_dir}/gps_fixes.parquet", data_dir], spark)
    time_range_args = [
        "--since",
        timestamp_at(6).isoformat(),
        "--until",
        timestamp_at(36).isoformat(),
    ]
    main(
        [
            "clip-corridors",
            data_dir,
            data_dir,
            "--routes",
            f"{data_dir}/template_fixes.parquet",
            *time_range_args,
        ],
        spark,
    )
    passages_df = read_current_version(spark, data_dir, "passages").select(
        "template_id", "passage_no", "first_pos", "n_fixes"
    )
    assert_rows_equal(passages_df, [(7, 0, 1, 2), (7, 1, 4, 2)])
