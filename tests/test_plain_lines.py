"""Tests that well-formed, unquoted lines bypass the CSV parser. All lines are synthetic."""

from pyspark.sql import functions as F

from tests.support import assert_rows_equal, collect_tuples
from tripgrid.sources.csv_files import DELIVERY_SCHEMA, validate_lines


def test_unquoted_lines_bypass_csv_parser_and_match_quoted_lines(spark, monkeypatch):
    lines = [
        "a-1,0,34.2,108.9,phone 1",
        "b_2,9999999999,-90,-180.0,",
        "0.5,0012,90.01,1,x",
        "null,5,-0,0,null",
    ]

    def parse_and_validate(raw_lines):
        return validate_lines(
            spark.createDataFrame([(line,) for line in raw_lines], "line string")
        ).drop("line")

    expected = collect_tuples(
        parse_and_validate('"' + line.replace(",", '","') + '"' for line in lines)
    )
    assert [row[-1] for row in expected] == [None, None, "out_of_range", None]
    monkeypatch.setattr(
        F, "from_csv", lambda *_: F.lit(None).cast(f"struct<{DELIVERY_SCHEMA}>")
    )
    assert_rows_equal(parse_and_validate(lines), expected)
