"""Read corpus tables from a data directory and materialize intermediate tables in shared storage."""

from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripgrid.sources.storage import materialize
from tripgrid.sources.tables import table_location

_RELEASE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Per session: the number of active `settle` calls, and the original config value to restore after the last one.
_session_conf_overrides: dict[SparkSession, tuple[int, str]] = {}
_session_conf_lock = Lock()


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table: `documents`, `labels`, `benchmark`, `embeddings`, `pages` or `conversations`."""
    return spark.read.parquet(table_location(data_dir, name))


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select `doc_id` and `text`, replacing null texts with empty strings."""
    return docs.select(
        F.col("doc_id").cast("long"),
        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"),
    )


def clean_labels(labels: DataFrame, column: str) -> DataFrame:
    """Return one binary `label` per `doc_id`, dropping null IDs and labels. Conflicting labels resolve to 1."""
    binarized = labels.select(
        F.col("doc_id").cast("long"),
        (F.col(column).cast("int") > 0).cast("int").alias("label"),
    )
    return binarized.dropna().groupBy("doc_id").agg(F.max("label").alias("label"))


def settle(rows: DataFrame) -> DataFrame:
    """Materialize `rows` and clean up its shuffle files immediately instead of waiting for garbage collection."""
    spark = rows.sparkSession
    with _session_conf_lock:
        n_calls, original_value = _session_conf_overrides.get(
            spark, (0, spark.conf.get(_RELEASE_SHUFFLES))
        )
        _session_conf_overrides[spark] = n_calls + 1, original_value
        spark.conf.set(_RELEASE_SHUFFLES, "true")
    try:
        return materialize(rows)
    finally:
        with _session_conf_lock:
            n_calls, original_value = _session_conf_overrides.pop(spark)
            if n_calls > 1:
                _session_conf_overrides[spark] = n_calls - 1, original_value
            else:
                spark.conf.set(_RELEASE_SHUFFLES, original_value)
