"""Shared storage for intermediate results, and versioned tables for job outputs.

Nothing here deletes or overwrites data. Each write adds a `version=<n>` folder, and readers use the latest committed
version. A failed rerun therefore leaves the previous version intact.
"""

import tempfile
import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

# For tables with one row per fix. Parquet v2 delta-encodes timestamps and positions.
COMPACT_PARQUET_OPTIONS = {"compression": "zstd", "parquet.writer.version": "v2"}


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder set by `spark.checkpoint.dir`. The setting is optional only in local mode."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    if sc.getCheckpointDir() is None:
        if not configured_dir and not sc.master.startswith("local"):
            raise ValueError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="tripgrid-"))
    return configured_dir or sc.getCheckpointDir()


def new_work_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in shared storage."""
    return f"{get_shared_folder(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Checkpoint `rows` to shared storage, truncating their lineage."""
    get_shared_folder(rows.sparkSession)
    # Re-alias the columns to avoid ambiguous references when the result is joined with `rows`.
    return rows.toDF(*rows.columns).checkpoint()


def materialize_as_parquet(fixes: DataFrame) -> DataFrame:
    """Materialize a table with one row per fix as Parquet, which is much smaller than a `materialize` checkpoint."""
    return write_table(
        fixes,
        new_work_folder(fixes.sparkSession, "stash"),
        "fixes",
        options=COMPACT_PARQUET_OPTIONS,
    )


def get_next_version(spark: SparkSession, folder: str, name: str) -> int:
    """Return the next version number of `name` in `folder`, after all existing versions, committed or not."""
    return (
        max(
            (
                _parse_version_number(parts[-1])
                for parts in _glob(spark, folder, f"{name}/version=*")
            ),
            default=-1,
        )
        + 1
    )


def get_current_versions(
    spark: SparkSession, folder: str, name_pattern: str = "*"
) -> dict[str, int]:
    """Return the latest committed version of each table in `folder` that matches `name_pattern`."""
    markers = _glob(spark, folder, f"{name_pattern}/version=*/_SUCCESS")
    return dict(
        sorted((parts[-3], _parse_version_number(parts[-2])) for parts in markers)
    )


def list_committed_versions(spark: SparkSession, folder: str, name: str) -> list[int]:
    """List all committed versions of a table in ascending order."""
    return sorted(
        _parse_version_number(parts[-2])
        for parts in _glob(spark, folder, f"{name}/version=*/_SUCCESS")
    )


def get_committed_table_locations(
    spark: SparkSession, folder: str, name_pattern: str = "*"
) -> dict[str, str]:
    """Map each table name in `folder` that matches `name_pattern` to the location of its current version."""
    versions = get_current_versions(spark, folder, name_pattern)
    return {
        name: version_location(folder, name, version)
        for name, version in versions.items()
    }


def table_exists(spark: SparkSession, folder: str, name: str) -> bool:
    return name in get_current_versions(spark, folder, name)


def has_files(spark: SparkSession, folder: str, pattern: str) -> bool:
    return bool(_matches(spark, folder, pattern))


def write_table(
    rows: DataFrame,
    folder: str,
    name: str,
    partition_by: tuple[str, ...] = (),
    version: int | None = None,
    options: Mapping[str, object] | None = None,
) -> DataFrame:
    """Write `rows` as the next (or given) version of the Parquet table `name` in `folder`, and read them back."""
    version = (
        get_next_version(rows.sparkSession, folder, name)
        if version is None
        else version
    )
    location = version_location(folder, name, version)
    writer = rows.write.options(**options or {}).option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
    )
    writer.parquet(location, partitionBy=list(partition_by))
    quoted_columns = [f"`{column.replace('`', '``')}`" for column in rows.columns]
    return (
        rows.sparkSession.read.schema(rows.schema)
        .parquet(location)
        .select(quoted_columns)
    )


def read_current_version(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the latest committed version of a table."""
    version = get_current_versions(spark, folder, name).get(name)
    if version is None:
        raise FileNotFoundError(f"{folder} holds no finished table {name}")
    return spark.read.parquet(version_location(folder, name, version))


def version_location(folder: str, name: str, version: int) -> str:
    return f"{folder}/{name}/version={version}"


def qualify_location(spark: SparkSession, location: str) -> str:
    """Return the fully qualified URI of `location`. The catalog would resolve a relative path differently."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return (
        path.getFileSystem(spark._jsc.hadoopConfiguration())
        .makeQualified(path)
        .toString()
    )


def _parse_version_number(folder_name: str) -> int:
    return int(folder_name.removeprefix("version="))


def _glob(spark: SparkSession, folder: str, pattern: str) -> list[list[str]]:
    """Return the components of each path that matches `pattern` under `folder`, on any Hadoop file system."""
    return [
        status.getPath().toString().split("/")
        for status in _matches(spark, folder, pattern)
    ]


def _matches(spark: SparkSession, folder: str, pattern: str) -> Sequence:
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{folder}/{pattern}")
    return path.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(path) or []
