"""Helpers for building and comparing DataFrames in tests."""

from contextlib import contextmanager, suppress
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tests.town import TABLE_SCHEMAS, create_arrow_table
from tripgrid.operators.validation import filter_valid_fixes
from tripgrid.settings import SHARD_ROWS, SLICE_ROWS, TILE_CELLS
from tripgrid.sources.tables import FEED_SCHEMA

# Low enough that the test dataset's unclosed order and skewed keys trigger slicing, sharding and tiling.
SMALL_LIMITS = {SLICE_ROWS: 400, SHARD_ROWS: 3, TILE_CELLS: 32}


@contextmanager
def configured(spark, options):
    """Temporarily override Spark options or library settings."""
    overrides = {
        getattr(option, "key", option): str(value) for option, value in options.items()
    }
    original_values = {key: spark.conf.get(key, None) for key in overrides}
    for key, value in overrides.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def create_feed_df(spark, rows):
    return spark.createDataFrame(create_arrow_table("gps_fixes", rows), FEED_SCHEMA)


def create_valid_fixes_df(spark, rows):
    return filter_valid_fixes(create_feed_df(spark, rows))


def generate_synthetic_fixes(spark, n_trips, n_fixes):
    """Generate synthetic GPS fixes for trips that move north-east and report every five seconds."""
    trip_index = F.col("id") % n_trips
    step = F.floor(F.col("id") / n_trips)

    def build_coordinate(axis, origin):
        start, jitter = (
            F.pmod(F.xxhash64(key, F.lit(axis)), F.lit(modulus))
            for key, modulus in ((trip_index, 3000), ("id", 20))
        )
        return ((origin + start + 20 * step + jitter) / 100_000).alias(axis)

    ts = F.lit("2024-03-04").cast("timestamp_ntz") + F.make_dt_interval(secs=5 * step)
    coordinates = build_coordinate("lat", 3_420_000), build_coordinate(
        "lon", 10_891_000
    )
    order_id = F.md5(trip_index.cast("string")).alias("order_id")
    return spark.range(n_trips * n_fixes).select(order_id, ts.alias("ts"), *coordinates)


def collect_tuples(df):
    return list(zip(*(column.to_pylist() for column in df.toArrow().columns)))


def assert_rows_equal(df, expected):
    """Assert that the DataFrame has exactly the expected rows, ignoring order and floating-point rounding error."""

    def sort_key(row):
        non_float_values = [value for value in row if not isinstance(value, float)]
        return repr(non_float_values), [
            round(value, 11) for value in row if isinstance(value, float)
        ]

    actual = sorted(collect_tuples(df), key=sort_key)
    expected = sorted(map(tuple, expected), key=sort_key)
    for actual_row, expected_row in zip(actual, expected):
        if actual_row != expected_row:
            assert actual_row == tuple(
                pytest.approx(v, rel=1e-9, abs=1e-9) if isinstance(v, float) else v
                for v in expected_row
            )
    assert len(actual) == len(expected)


def assert_matches_sql(df, query, data_dir, tables=tuple(TABLE_SCHEMAS)):
    """Assert that the schema and rows match the result of a DuckDB query, and return the row count."""
    with duckdb.connect() as connection:
        for table in tables:
            connection.execute(
                f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{data_dir}/{table}.parquet')"
            )
        expected = connection.sql(query).to_arrow_table()
    assert (
        df.schema.simpleString()
        == from_arrow_schema(expected.schema, prefer_timestamp_ntz=True).simpleString()
    )
    assert_rows_equal(df, zip(*(column.to_pylist() for column in expected.columns)))
    return expected.num_rows


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def sum_scan_metric(df, metric_name):
    """Execute the DataFrame and sum a metric over the file scans in its physical plan."""
    df.collect()
    total = 0
    nodes = [df._jdf.queryExecution().executedPlan()]
    while nodes:
        node = nodes.pop()
        node_type = node.getClass().getSimpleName()
        if node_type == "FileSourceScanExec":
            total += node.metrics().apply(metric_name).value()
        elif node_type == "AdaptiveSparkPlanExec":
            nodes.append(node.executedPlan())
        elif node_type.endswith("QueryStageExec"):
            nodes.append(node.plan())
        else:
            nodes += [node.children().apply(i) for i in range(node.children().size())]
    return total


def measure_shuffle_bytes(spark, action):
    """Call `action` and return the total size of the shuffle files it wrote. Requires a local session."""
    local_dirs = (
        spark.sparkContext._jsc.sc()
        .env()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )

    def get_shuffle_file_sizes():
        file_sizes = {}
        for file in (
            file
            for local_dir in local_dirs
            for file in Path(local_dir).rglob("shuffle_*.data")
        ):
            with suppress(FileNotFoundError):
                file_sizes[file] = file.stat().st_size
        return file_sizes

    existing_files = get_shuffle_file_sizes()
    action()
    return sum(
        size
        for file, size in get_shuffle_file_sizes().items()
        if file not in existing_files
    )
