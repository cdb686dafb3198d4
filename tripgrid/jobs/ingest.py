"""Jobs that ingest raw fixes into validated tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripgrid.jobs.inputs import read_valid_fixes
from tripgrid.operators.features import labels
from tripgrid.operators.spreading import run_concurrently
from tripgrid.operators.validation import (
    filter_rejected_fixes,
    filter_valid_fixes,
    summarize_validation_by_day,
)
from tripgrid.sources.csv_files import (
    select_valid_fixes,
    read_malformed_deliveries,
    read_deliveries,
)
from tripgrid.sources.storage import materialize_as_parquet, write_table
from tripgrid.sources.tables import FEED_SCHEMA
from tripgrid.sources.trip_store import TripStore
from tripgrid.streaming.ingest import DeliveryIngest


def validate_feed(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Split a stored feed into `fixes` and `quarantine`, and summarize the validation of all rows in `verdicts`."""
    raw = spark.read.schema(FEED_SCHEMA).parquet(source)
    tables = {
        "fixes": filter_valid_fixes(raw),
        "quarantine": filter_rejected_fixes(raw),
        "verdicts": summarize_validation_by_day(raw),
    }
    _, _, validation_summary = run_concurrently(
        spark, lambda name: write_table(tables[name], output, name), tables
    )
    return validation_summary


def load_deliveries(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Incrementally load new CSV deliveries into the `fixes` and `quarantine` tables."""
    job = DeliveryIngest(spark, output)
    job.catch_up(read_deliveries(spark.readStream, source))
    return job.result()


def salvage_csv(
    spark: SparkSession, source: str, output: str, carriage_returns: bool = False
) -> DataFrame:
    """Recover the parsable rows of a malformed CSV file or folder, and write `fixes`, `quarantine` and `account`.

    Lines are parsed independently, so an unbalanced quote affects one line at most. `account` counts each file's lines
    and trips by validation result, and nothing is written unless it reconciles with the file's physical line count.
    A rerun overwrites the tables, and trip jobs can use `output` as their source. If `carriage_returns` is set, a bare
    carriage return also terminates a line.
    """
    records, fixes = read_malformed_deliveries(spark, source, carriage_returns)
    reconciliation = records.account()
    tables = {"fixes": fixes, "quarantine": records.quarantine()}
    run_concurrently(
        spark, lambda name: write_table(tables[name], output, name), tables
    )
    return write_table(reconciliation, output, "account")


def merge_fixes(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Upsert a table of fixes into the stored fixes, paths and trips, creating them on the first run."""
    return _merge_and_report(
        TripStore.open(spark, output), read_valid_fixes(spark, source)
    )


def merge_deliveries(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Upsert CSV deliveries into a trip store: new trips are inserted and late-arriving fixes update existing ones."""
    return _merge_and_report(
        TripStore.open(spark, output),
        materialize_as_parquet(select_valid_fixes(read_deliveries(spark.read, source))),
    )


def _merge_and_report(store: TripStore, fixes: DataFrame) -> DataFrame:
    """Merge `fixes` into the store and report whether each trip was inserted, updated or unchanged."""
    previous_counts = store.trips().select(
        "order_id", F.col("n_fixes").alias("n_before")
    )
    n_added = F.col("n_fixes") - F.coalesce("n_before", F.lit(0))
    outcome = (
        F.when(F.col("n_before").isNull(), "inserted")
        .when(n_added == 0, "unchanged")
        .otherwise("updated")
    )
    return (
        store.merge(fixes)
        .trips()
        .join(previous_counts, "order_id", "left")
        .select(
            "order_id",
            "n_fixes",
            n_added.alias("n_added"),
            "path_length",
            *labels(),
            outcome.alias("outcome")
        )
    )
