"""Tests that archived deliveries are restored losslessly as compressed files."""

from tests.support import assert_rows_equal
from tests.town import CSV_HEADER, csv_line, make_fix
from tripgrid.settings import SLICE_ROWS
from tripgrid.sources.csv_files import (
    select_valid_fixes,
    read_deliveries,
    restore_deliveries,
)
from tripgrid.sources.tables import SCHEMAS


def test_restored_part_files_are_compressed_and_contain_all_lines(
    spark, configure, tmp_path
):
    configure({SLICE_ROWS: 1000})
    # The fixes and the malformed line are synthetic.
    rows = [make_fix(f"trip-{n % 7}", n, n % 50, n % 30) for n in range(2500)]
    malformed_line = 'über,"cut'
    lines = [CSV_HEADER, *map(csv_line, rows), malformed_line]
    archive_rows = [(1, line_no, line) for line_no, line in enumerate(lines, 1)]
    restore_deliveries(
        spark.createDataFrame(archive_rows, SCHEMAS["fix_csv_lines"]), str(tmp_path)
    )
    file_sizes = [file.stat().st_size for file in tmp_path.rglob("part-*")]
    assert len(file_sizes) == 3 and sum(file_sizes) < sum(map(len, lines)) / 2
    validated_df = read_deliveries(spark.read, str(tmp_path))
    assert_rows_equal(select_valid_fixes(validated_df), [row[:4] for row in rows])
    assert_rows_equal(
        validated_df.where("reason IS NOT NULL").select("line"), [(malformed_line,)]
    )
