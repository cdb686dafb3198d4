"""Spark session setup for the CLI. Library functions work with any session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

_STATE_STORE_PACKAGE = "org.apache.spark.sql.execution.streaming.state"

DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.checkpoint.compress": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Avoid re-sorting bucketed tables that are already sorted.
    "spark.sql.legacy.bucketedTableScan.outputOrdering": "true",
    # Use RocksDB because the streaming jobs accept arbitrarily late fixes, so their state outgrows the heap.
    "spark.sql.streaming.stateStore.providerClass": f"{_STATE_STORE_PACKAGE}.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Iterative jobs use more generated classes than fit in the default 100-entry codegen cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column expression makes plan building several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(options: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session. The master, memory and shuffle partition count come from `options` or spark-submit.

    In local mode, the shuffle partition count defaults to the number of cores.
    """
    spark = (
        SparkSession.builder.appName("tripgrid")
        .config(map={**DEFAULT_SPARK_CONF, **(options or {})})
        .getOrCreate()
    )
    sc = spark.sparkContext
    shuffle_partitions_key = "spark.sql.shuffle.partitions"
    if sc.master.startswith("local") and not sc.getConf().contains(
        shuffle_partitions_key
    ):
        spark.conf.set(shuffle_partitions_key, sc.defaultParallelism)
    return spark
