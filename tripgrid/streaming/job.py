"""Base class for streaming jobs."""

from abc import ABC, abstractmethod
from collections.abc import Iterator
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tripgrid.functions.literals import create_empty_df
from tripgrid.operators.spreading import narrow_batches
from tripgrid.session import DEFAULT_SPARK_CONF
from tripgrid.sources.storage import has_files

_STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_QUERY_START_LOCK = Lock()


class StreamJob(ABC):
    """A streaming job that maintains tables under `folder`. Restarting on the same folder resumes from its checkpoints.

    A job consists of streaming queries, and downstream queries may read the tables of upstream ones. They keep state in
    Spark's state store and write through Spark's file sink, which gives exactly-once semantics no matter when the job
    is stopped.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    @abstractmethod
    def steps(self, feed: DataFrame) -> Iterator[DataStreamWriter]:
        """Yield a writer for each query. Each is started before the next is built, so its table exists by then."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the job's main output table."""

    def start(self, feed: DataFrame, **trigger: str | bool) -> list[StreamingQuery]:
        """Start processing `feed` in the background. `trigger` is passed to `DataStreamWriter.trigger`."""
        return [self._start(step.trigger(**trigger)) for step in self.steps(feed)]

    def catch_up(self, feed: DataFrame) -> None:
        """Run each step on all data that has arrived since the last run, then stop."""
        for step in self.steps(feed):
            query = self._start(step.trigger(availableNow=True))
            try:
                query.awaitTermination()
            finally:
                query.stop()

    def writer(self, name: str, df: DataFrame) -> DataStreamWriter:
        """Create a stream writer that checkpoints to `progress/<name>`."""
        return df.writeStream.option(
            "checkpointLocation", f"{self.folder}/progress/{name}"
        )

    def append_to(self, name: str, df: DataFrame) -> DataStreamWriter:
        return (
            self.writer(name, df)
            .format("parquet")
            .option("path", f"{self.folder}/{name}")
        )

    def follow(self, name: str, schema: str) -> DataFrame:
        """Read an upstream step's table as a stream."""
        return self.spark.readStream.schema(schema).parquet(f"{self.folder}/{name}")

    def read(self, name: str, schema: str) -> DataFrame:
        """Read one of the job's tables, or return an empty DataFrame if the job has not run yet."""
        if not has_files(self.spark, self.folder, name):
            return create_empty_df(self.spark, schema)
        return self.spark.read.schema(schema).parquet(f"{self.folder}/{name}")

    def _start(self, step: DataStreamWriter) -> StreamingQuery:
        """Start the query with a disk-backed state store, unless the session already configures a provider.

        Spark's default provider keeps all state on the heap.
        """
        with _QUERY_START_LOCK, narrow_batches(self.spark):
            if self.spark.conf.get(_STATE_STORE_PROVIDER_KEY, None):
                return step.start()
            self.spark.conf.set(
                _STATE_STORE_PROVIDER_KEY, DEFAULT_SPARK_CONF[_STATE_STORE_PROVIDER_KEY]
            )
            try:
                return step.start()
            finally:
                self.spark.conf.unset(_STATE_STORE_PROVIDER_KEY)
