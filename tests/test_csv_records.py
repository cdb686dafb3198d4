"""Tests that every line of a malformed CSV file is loaded or reported. All lines, even corrupt ones, are synthetic."""

import csv
import gzip
import random
from collections import Counter
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from tests.support import assert_rows_equal
from tests.test_ingestion import EPOCH_PLUS_ONE_MINUTE, write_csv
from tests.town import CSV_HEADER
from tripgrid.cli import main
from tripgrid.jobs.ingest import salvage_csv
from tripgrid.jobs.inputs import read_trip_summaries
from tripgrid.sources import csv_records
from tripgrid.sources.csv_exports import read_export
from tripgrid.sources.csv_files import read_malformed_deliveries
from tripgrid.sources.storage import read_current_version
from tripgrid.sources.tables import read_fixes_at

ACCEPTED_LINES = {
    "a,60,1,2,unit": ("a", "clean"),
    '"a, ""b""","60","1","2","x,y"\r': ('a, "b"', "clean"),
    ' a ,60,1,2,5" screen': (" a ", "clean"),
    "a,60,1,2,": ("a", "clean"),
    'a,60,1,2,"never closed': ("a", "salvaged"),
    'b,60,1,2,"closed"early,and more': ("b", "salvaged"),
    "b,60,1,2": ("b", "salvaged"),
}
QUARANTINED_LINES = {
    '"a,60,1,2,unit': "broken_quote",
    'a,60,1,"2"0,unit': "broken_quote",
    '"a,60,1,2,unit"': "too_few_fields",
    "a,60,1": "too_few_fields",
    " ": "too_few_fields",
    "a,60,1,2,unit,": "too_many_fields",
    'a,60,1,2,unit,"open': "too_many_fields",
    '"",60,1,2,unit': "no_id",
    "a,6e1,1,2,unit": "no_time",
    CSV_HEADER.lower(): "no_time",
    "a,60,+1,2": "no_position",
    'a,60,91,2,"open': "out_of_range",
}


def get_import_counts(spark, output_dir):
    """Return the non-zero counts from the import report."""
    report = (
        read_current_version(spark, str(output_dir), "import_report").first().asDict()
    )
    return {name: count for name, count in report.items() if count}


def test_salvage_classifies_every_physical_line_and_is_idempotent(
    spark, configure, tmp_path
):
    configure({"spark.sql.files.maxPartitionBytes": 100})
    lines = [*QUARANTINED_LINES, *ACCEPTED_LINES, "", CSV_HEADER, *ACCEPTED_LINES]
    output_dir = f"{tmp_path}/out"
    write_csv(tmp_path / "in" / "day 1.csv", lines, "﻿" + CSV_HEADER)
    write_csv(
        tmp_path / "in" / "more" / "other.txt",
        ["x,2,1,60,c", '"x,2,1,60,c'],
        'note,"LON",lat,TimeStamp,OrderID',
    )
    (tmp_path / "in" / "empty.csv").touch()
    salvage_csv(spark, f"{tmp_path}/in", output_dir)
    main(["salvage-csv", f"{tmp_path}/in", output_dir], spark)

    def read_output(table_name):
        return read_current_version(spark, output_dir, table_name).withColumn(
            "file", F.substring_index("file", ".", -1)
        )

    assert_rows_equal(
        read_output("account"),
        [
            *(
                ("csv", "header", 2, 0),
                ("csv", "blank", 1, 0),
                ("csv", "quarantined", len(QUARANTINED_LINES), 0),
            ),
            *(("csv", "clean", 8, 3), ("csv", "salvaged", 6, 2)),
            *(
                ("txt", "header", 1, 0),
                ("txt", "clean", 1, 1),
                ("txt", "quarantined", 1, 0),
            ),
        ],
    )
    quarantined_rows = [
        ("csv", line_number, *item)
        for line_number, item in enumerate(QUARANTINED_LINES.items(), 2)
    ]
    assert_rows_equal(
        read_output("quarantine").drop("order_id", "ts"),
        [*quarantined_rows, ("txt", 3, '"x,2,1,60,c', "broken_quote")],
    )
    order_ids = [*(order_id for order_id, _ in ACCEPTED_LINES.values())] * 2 + ["c"]
    assert_rows_equal(
        read_current_version(spark, output_dir, "fixes"),
        [(order_id, EPOCH_PLUS_ONE_MINUTE, 1.0, 2.0) for order_id in order_ids],
    )
    assert_rows_equal(
        read_trip_summaries(spark, output_dir).select("order_id", "n_fixes"),
        Counter(order_ids).items(),
    )


def test_line_count_mismatch_raises(spark, tmp_path, monkeypatch):
    write_csv(tmp_path / "day.csv", ACCEPTED_LINES)
    records, _ = read_malformed_deliveries(spark, str(tmp_path))
    with pytest.raises(
        ValueError, match="day.csv has 8 lines, but its verdicts add up to 5"
    ):
        replace(records, rows=records.rows.where("verdict <> 'salvaged'")).account()
    write_csv(
        tmp_path / "day.csv",
        [*ACCEPTED_LINES, "a line that came while the file was being read"],
    )
    monkeypatch.setattr(csv_records, "_describe_files", lambda _: records.files)
    with pytest.raises(ValueError, match="had 8 lines, but 9 were judged"):
        read_malformed_deliveries(spark, str(tmp_path))


def test_missing_required_column_raises_with_file_name(spark, tmp_path):
    write_csv(tmp_path / "in" / "good.csv", ACCEPTED_LINES)
    write_csv(tmp_path / "in" / "other.csv", ["a,1"], "OrderID,lat")
    with pytest.raises(ValueError, match="other.csv lacks TimeStamp, lon"):
        salvage_csv(spark, f"{tmp_path}/in", f"{tmp_path}/out")


def test_multiline_records_round_trip_across_input_splits(
    spark, configure, cut_small, tmp_path
):
    configure({"spark.sql.files.maxPartitionBytes": 3000})
    rng = random.Random(1)

    def random_text():
        return "".join(
            rng.choices(["a", "车", " ", ",", '"', "\n", "\r\n"], k=rng.randint(1, 5))
        )

    rows = [(random_text(), str(i), 1.5, -2.5, random_text()) for i in range(600)]
    with open(tmp_path / "export.csv", "w", newline="") as file:
        csv.writer(file).writerows([CSV_HEADER.split(","), *rows])
    records, _ = read_export(spark, str(tmp_path))
    assert_rows_equal(
        records.fixes.select("order_id", "ts", "lat", "lon"), [row[:4] for row in rows]
    )
    assert {row.verdict for row in records.account().collect()} == {"header", "clean"}


def test_files_with_different_dialects_round_trip(spark, tmp_path):
    rng, expected = random.Random(2), []

    def random_text():
        return "".join(
            rng.choices(
                ["é", "è", "1", '"', "\n", *csv_records.DELIMITERS], k=rng.randint(1, 5)
            )
        )

    for file_index, delimiter in enumerate(csv_records.DELIMITERS * 2):
        decimal_sep, encoding = "." if delimiter == "," else ",", (
            "utf-8" if file_index < 4 else "latin-1"
        )
        rows = [
            (
                random_text(),
                f"{second}{decimal_sep}5",
                f"1{decimal_sep}25",
                f"-25{decimal_sep}0E-1",
                random_text(),
            )
            for second in range(60)
        ]
        with gzip.open(
            tmp_path / f"{file_index}.csv.gz", "wt", encoding=encoding, newline=""
        ) as file:
            csv.writer(file, delimiter=delimiter).writerows(
                [CSV_HEADER.split(","), *rows]
            )
        expected += [
            (row[0], f"{second}.5", 1.25, -2.5) for second, row in enumerate(rows)
        ]
    records, _ = read_export(spark, str(tmp_path))
    assert_rows_equal(records.fixes.select("order_id", "ts", "lat", "lon"), expected)
    assert {row.verdict for row in records.account().collect()} == {"header", "clean"}


def test_truncated_multibyte_character_does_not_corrupt_order_id(spark, tmp_path):
    content = "\n".join([CSV_HEADER, "车,60,1,2,unit", "车,60,1,2,车"]).replace(
        ",", "\t"
    )
    (tmp_path / "day.tsv.gz").write_bytes(gzip.compress(content.encode()[:-1]))
    assert_rows_equal(
        read_fixes_at(spark, str(tmp_path)),
        [("车", EPOCH_PLUS_ONE_MINUTE, 1.0, 2.0)] * 2,
    )


def test_unquoted_lines_are_split_without_rewriting_delimiter(
    spark, tmp_path, monkeypatch
):
    original_swap = csv_records._swapped

    def swap_headers_only(text, delimiter):
        return F.when(
            text.contains("plain"), F.raise_error("a line was rewritten")
        ).otherwise(original_swap(text, delimiter))

    monkeypatch.setattr(csv_records, "_swapped", swap_headers_only)
    for file_index, delimiter in enumerate(csv_records.DELIMITERS[1:]):
        line = delimiter.join(["plain, 1,5", "60,5", "1,25", "-2", ""])
        write_csv(
            tmp_path / f"{file_index}.csv", [line], CSV_HEADER.replace(",", delimiter)
        )
    fixes_df = read_export(spark, str(tmp_path))[0].fixes.select(
        "order_id", "ts", "lat", "lon", "verdict"
    )
    assert_rows_equal(fixes_df, [("plain, 1,5", "60.5", 1.25, -2.0, "clean")] * 3)
