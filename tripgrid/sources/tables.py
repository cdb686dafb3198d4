"""Readers for the input tables: Parquet files or folders named `<table>.parquet` in one data folder."""

from pyspark.sql import DataFrame, Row, SparkSession

from tripgrid.functions.grid import Grid
from tripgrid.functions.layouts import FeatureLayout
from tripgrid.operators.validation import filter_valid_fixes
from tripgrid.sources.csv_exports import read_fix_csv
from tripgrid.sources.storage import has_files

FIX_SCHEMA = "order_id string, ts timestamp_ntz, lat double, lon double"
FEED_SCHEMA = f"{FIX_SCHEMA}, received_at timestamp_ntz"
SCHEMAS = {
    "gps_fixes": FEED_SCHEMA,
    "open_fixes": FIX_SCHEMA,
    "template_fixes": "template_id bigint, ts timestamp_ntz, lat double, lon double",
    "fix_csv_lines": "file_id bigint, line_no bigint, raw_line string",
    "grid_specs": "grid_id bigint, cells_per_degree int, lat_min int, lat_max int, lon_min int, lon_max int",
    "feature_specs": "spec_id bigint, front int, middle int, back int",
}

_CSV_EXTENSIONS = (".csv", ".csv.gz", ".tsv", ".tsv.gz")

# Grids and feature layouts are job parameters: each one adds another pass over every trip.
MAX_PARAMETER_ROWS = 10_000


def table_location(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(table_location(data_dir, name))


def read_fixes_at(spark: SparkSession, location: str) -> DataFrame:
    """Read valid fixes from a Parquet table, or from a file or folder of `.csv` or `.tsv` data, optionally gzipped."""
    is_csv = location.lower().endswith(_CSV_EXTENSIONS) or has_files(
        spark, location, "*{" + ",".join(_CSV_EXTENSIONS) + "}"
    )
    return filter_valid_fixes(
        read_fix_csv(spark, location)
        if is_csv
        else spark.read.schema(FIX_SCHEMA).parquet(location)
    )


def read_fixes(
    spark: SparkSession, data_dir: str, name: str = "gps_fixes"
) -> DataFrame:
    """Read valid fixes from the table `name` in `data_dir`."""
    return read_fixes_at(spark, table_location(data_dir, name))


def read_template_fixes(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_valid_fixes(
        read_table(spark, data_dir, "template_fixes"), "template_id"
    )


def read_grids(spark: SparkSession, data_dir: str) -> dict[int, Grid]:
    """Read the candidate grids, keyed by id."""
    return read_grids_at(spark, table_location(data_dir, "grid_specs"))


def read_grids_at(spark: SparkSession, location: str) -> dict[int, Grid]:
    return {
        row.grid_id: Grid(
            row.lat_min, row.lat_max, row.lon_min, row.lon_max, row.cells_per_degree
        )
        for row in _collect_parameter_rows(spark, location, "grid_specs")
    }


def read_layouts(spark: SparkSession, data_dir: str) -> dict[int, FeatureLayout]:
    """Read the feature layouts, keyed by id. Rows with a negative window size are skipped."""
    return {
        row.spec_id: FeatureLayout(row.front, row.middle, row.back)
        for row in _collect_parameter_rows(
            spark, table_location(data_dir, "feature_specs"), "feature_specs"
        )
        if min(row.front, row.middle, row.back) >= 0
    }


def _collect_parameter_rows(spark: SparkSession, location: str, name: str) -> list[Row]:
    rows = (
        spark.read.schema(SCHEMAS[name]).parquet(location).take(MAX_PARAMETER_ROWS + 1)
    )
    if len(rows) > MAX_PARAMETER_ROWS:
        raise ValueError(
            f"{name} has over {MAX_PARAMETER_ROWS} rows; run the job on one part of it at a time"
        )
    return rows
