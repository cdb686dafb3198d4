"""Tuning settings read from the Spark session. They control how work and rows are partitioned, not the results."""

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Setting:
    """A positive integer setting that can be overridden with a Spark configuration key."""

    key: str
    default: int

    def get(self, spark: SparkSession) -> int:
        value = int(spark.conf.get(self.key, str(self.default)))
        if value < 1:
            raise ValueError(f"{self.key} must be positive, not {value}")
        return value


# Maximum rows per trip, or other ordered group, to sort in a single task. Larger groups are split into slices.
SLICE_ROWS = Setting("spark.tripgrid.sliceRows", 131_072)

# Maximum path cells per row. Longer paths are chunked across multiple rows.
CHUNK_CELLS = Setting("spark.tripgrid.pieceCells", 262_144)

# Maximum chunks per path for sequential dynamic time warping. Longer paths trade extra computation for fewer steps.
RELAY_CHUNKS = Setting("spark.tripgrid.relayPieces", 64)

# Maximum rows per join key to join in a single task. Keys with more rows are sharded.
SHARD_ROWS = Setting("spark.tripgrid.shardRows", 256)

# Broadcast threshold in bytes, applied to a table's measured size. Larger tables are shuffled.
BROADCAST_BYTES = Setting("spark.tripgrid.broadcastBytes", 32 * 2**20)

# Side length, in cells, of each map tile that a graph search processes in a single task.
TILE_CELLS = Setting("spark.tripgrid.tileCells", 128)

# Maximum independent jobs, such as model fits or per-prefix-length runs, that one step executes concurrently.
CONCURRENT_JOBS = Setting("spark.tripgrid.concurrentJobs", 8)
