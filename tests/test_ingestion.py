"""Tests for loading CSV files and merging them into stored tables. All lines, even corrupt ones, are synthetic."""

from datetime import datetime

import pytest

from tests.support import assert_rows_equal
from tests.town import CSV_HEADER, csv_line, make_trip_fixes, make_fix, write_tables
from tripgrid.jobs import ingest
from tripgrid.jobs.profiling import profile_lengths
from tripgrid.sources import trip_store
from tripgrid.sources.storage import read_current_version
from tripgrid.sources.tables import read_fixes_at
from tripgrid.streaming.ingest import DeliveryIngest

EPOCH_PLUS_ONE_MINUTE = datetime(1970, 1, 1, 0, 1)
VALID_LINES = {
    "007,60,34.25,-108,unit": "007",
    '"a, b","60","34.25","-108.0","unit, spare"': "a, b",
    '"say ""hi""",60,34.25,-108,': 'say "hi"',
    ' 车 ,0000000060,034.250,-108,5" screen': " 车 ",
    " ,60,34.25,-108,blank id": " ",
    "#1,60,34.25,-108,tab\tand \x1f separator": "#1",
    "back\\slash,60,34.25,-108," + "x" * 50_000: "back\\slash",
    'windows,60,34.25,-108,"line end"\r': "windows",
    "null,60,34.25,-108,a\rb": "null",
}
MALFORMED_LINES = {
    "a,60,34.25,-108": "not_five_fields",
    "a,60,34,25,108,95,unit": "not_five_fields",
    'a,60,34.25,-108,"never closed': "not_five_fields",
    '"a"b,60,34.25,-108,unit': "not_five_fields",
    '"",60,34.25,-108,unit': "no_id",
    ",,,,": "no_id",
    "a,99999999999999999999,34.25,-108,unit": "bad_time",
    "a, 60,34.25,-108,unit": "bad_time",
    "a,60,NaN,-108,unit": "bad_position",
    "a,60,34.25,,unit": "bad_position",
    "a,60,+34.25,1e2,unit": "bad_position",
    "a,60,34.25,-180.00001,unit": "out_of_range",
}


def write_csv(path, lines, header=CSV_HEADER):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes("\n".join([header, *lines]).encode())


def get_file_mtimes(directory):
    return {
        file: file.stat().st_mtime_ns for file in directory.rglob("*") if file.is_file()
    }


def test_loads_each_file_once_and_quarantines_malformed_lines_with_reason(
    spark, tmp_path
):
    job_args = spark, f"{tmp_path}/in", f"{tmp_path}/out"
    write_csv(
        tmp_path / "in" / "file_id=3" / "day.csv",
        [*MALFORMED_LINES, "", "  ", CSV_HEADER, *VALID_LINES],
        "﻿" + CSV_HEADER,
    )
    expected = [
        (3, order_id, EPOCH_PLUS_ONE_MINUTE, 34.25, -108.0)
        for order_id in VALID_LINES.values()
    ]
    assert_rows_equal(ingest.load_deliveries(*job_args), expected)
    assert_rows_equal(ingest.load_deliveries(*job_args), expected)
    write_csv(tmp_path / "in" / "unnumbered.csv", ["new,60,1,2,unit"] * 2)
    assert_rows_equal(
        ingest.load_deliveries(*job_args),
        expected + [(None, "new", EPOCH_PLUS_ONE_MINUTE, 1.0, 2.0)] * 2,
    )
    quarantine_df = DeliveryIngest(spark, f"{tmp_path}/out").quarantine()
    assert_rows_equal(
        quarantine_df.where("file LIKE '%/day.csv'").drop("file"),
        [(3, *item) for item in MALFORMED_LINES.items()],
    )


def test_export_columns_are_resolved_by_name(spark, tmp_path):
    lines = [
        "2,x,007,1,60",
        "4,x,7,3,1970-01-01 00:01:00",
        "6,x,7,5,60.5",
        "2,x,bad,n/a,60",
        "2,x,bad,1,soon",
    ]
    write_csv(tmp_path / "export.csv", lines, header="lon,extra,OrderID,lat,TimeStamp")
    assert_rows_equal(
        read_fixes_at(spark, f"{tmp_path}/export.csv"),
        [
            ("007", EPOCH_PLUS_ONE_MINUTE, 1.0, 2.0),
            ("7", EPOCH_PLUS_ONE_MINUTE, 3.0, 4.0),
            ("7", EPOCH_PLUS_ONE_MINUTE.replace(microsecond=500_000), 5.0, 6.0),
        ],
    )


def test_profiles_directory_with_millisecond_timestamps(spark, tmp_path):
    lines_by_file = {
        "a": ["x,1709510400002,1,1", "y,5,1,1"],
        "b": ["x,1709510400001,2,2", "x,1709510400000,1,1"],
    }
    for name, lines in lines_by_file.items():
        write_csv(
            tmp_path / "in" / f"{name}.csv", lines, header="OrderID,TimeStamp,lat,lon"
        )
    profile_lengths(spark, f"{tmp_path}/in", str(tmp_path))
    assert_rows_equal(
        read_current_version(spark, str(tmp_path), "trips_per_length"),
        [(0, 1), (1, 0), (2, 1)],
    )


@pytest.mark.parametrize("job", [profile_lengths])
def test_export_without_parseable_timestamps_raises(spark, tmp_path, job):
    write_csv(
        tmp_path / "export.csv",
        ["a,,1,1", "a,n/a,1,1"],
        header="OrderID,TimeStamp,lat,lon",
    )
    with pytest.raises(ValueError, match="TimeStamp"):
        job(spark, f"{tmp_path}/export.csv", f"{tmp_path}/out")


def test_validation_routes_every_row_to_fixes_or_quarantine(
    spark, town, town_rows, town_trips, tmp_path
):
    ingest.validate_feed(spark, f"{town}/gps_fixes.parquet", str(tmp_path))
    valid_rows = [(trip.id, *fix) for trip in town_trips for fix in trip.fixes]
    assert_rows_equal(read_current_version(spark, str(tmp_path), "fixes"), valid_rows)
    verdicts = [
        row.verdict
        for row in read_current_version(spark, str(tmp_path), "quarantine").collect()
    ]
    assert len(verdicts) == len(town_rows["gps_fixes"]) - len(valid_rows)
    assert set(verdicts) == {"no_id", "no_time", "no_position", "out_of_range"}


def test_merge_recovers_from_interruption_and_is_idempotent(
    spark, tmp_path, monkeypatch
):
    existing_fixes = make_trip_fixes("old", [(0, 0), (1, 1)]) + make_trip_fixes(
        "same", [(5, 5)]
    )
    store_dir = tmp_path / "store"
    ingest.merge_fixes(
        spark,
        f"{write_tables(tmp_path, gps_fixes=existing_fixes)}/gps_fixes.parquet",
        str(store_dir),
    )
    new_fix = make_fix("new", 0, 9, 9)
    write_csv(
        tmp_path / "in" / "day.csv",
        map(csv_line, [make_fix("old", 3, 7, 7), existing_fixes[2], new_fix, new_fix]),
    )
    job_args = (spark, f"{tmp_path}/in", str(store_dir))
    original_write = trip_store.write_table

    def fail_on_trips_write(df, folder, name, *args, **kwargs):
        if name == trip_store.TRIPS:
            raise InterruptedError
        return original_write(df, folder, name, *args, **kwargs)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(trip_store, "write_table", fail_on_trips_write)
        ingest.merge_deliveries(*job_args)
    expected = [
        ("old", 3, 1, 2, *existing_fixes[1][2:4], "updated"),
        ("same", 1, 0, 0, *existing_fixes[2][2:4], "unchanged"),
        ("new", 1, 1, 0, *new_fix[2:4], "inserted"),
    ]
    assert_rows_equal(ingest.merge_deliveries(*job_args), expected)
    mtimes_before = get_file_mtimes(store_dir)
    assert_rows_equal(
        ingest.merge_deliveries(*job_args),
        [(*row[:2], 0, *row[3:6], "unchanged") for row in expected],
    )
    assert get_file_mtimes(store_dir) == mtimes_before
