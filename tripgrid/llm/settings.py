"""Tuning settings for the corpus operators. They affect how work is partitioned, not the results."""

from tripgrid.settings import Setting

# Number of shingles or anchors that one task counts or multiplies at a time.
BLOCK_ENTRIES = Setting("spark.tripgrid.llm.blockEntries", 2**20)

# Maximum number of blocks that one task writes to. With more blocks, entries are routed through multiple shuffles.
MAX_FAN_OUT = Setting("spark.tripgrid.llm.fanOut", 1024)

# Bytes of text per suffix array or FM-index.
SHARD_BYTES = Setting("spark.tripgrid.llm.shardBytes", 2**20)

# Number of edges that one task merges into connected components.
EDGES_PER_TASK = Setting("spark.tripgrid.llm.taskLinks", 2**19)

# Maximum number of a host's links stored in one row. High-degree hosts are split across multiple rows.
MAX_HOST_LINKS = Setting("spark.tripgrid.llm.hostLinks", 2**14)

# Number of vectors per block of the bit-sliced index, and number of queries that one task runs against a block.
BLOCK_VECTORS = Setting("spark.tripgrid.llm.blockVectors", 8192)
BLOCK_QUERIES = Setting("spark.tripgrid.llm.blockQueries", 1024)

# Bytes of benchmark text indexed per pass over the corpus.
BENCHMARK_BYTES = Setting("spark.tripgrid.llm.benchmarkBytes", 16 * 2**20)

# Number of conversation turns that one task processes at a time.
BLOCK_TURNS = Setting("spark.tripgrid.llm.blockTurns", 2**18)

# Maximum number of a conversation's turns stored in one row.
CHUNK_TURNS = Setting("spark.tripgrid.llm.pieceTurns", 2**11)
