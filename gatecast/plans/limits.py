"""Size thresholds for broadcasts, collects and per-task workloads. They do not affect results.

Each is a session config, so it can be set with ``spark-submit --conf``.
"""

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class SessionLimit:
    """An integer session config with a default value."""

    setting: str
    default: int

    def of(self, spark: SparkSession) -> int:
        """Return the value configured for this session, or the default if unset."""
        return int(spark.conf.get(self.setting, str(self.default)))


# Maximum size of a broadcast lookup table; larger tables use a salted shuffle join.
BROADCAST_BYTES = SessionLimit("spark.gatecast.broadcastBytes", 64 * 2**20)

# Target input file bytes per task when finding duplicates in a large input.
GROUPED_BYTES = SessionLimit("spark.gatecast.groupedBytes", 8 * 2**20)

# Maximum row count for ranking with a plain window; larger tables are range-partitioned first.
WINDOW_ROWS = SessionLimit("spark.gatecast.windowRows", 1_000_000)

# If a column's cardinality exceeds this, rows are stored sorted by that column before model fitting.
UNSORTED_CATEGORIES = SessionLimit("spark.gatecast.unsortedCategories", 20_000)

# Maximum vector size for a linear fit to aggregate a dense matrix per task; larger vectors use a shuffle.
DENSE_SLOTS = SessionLimit("spark.gatecast.denseSlots", 512)

# Maximum size of a group's aggregates for a single-task fit; larger groups use a distributed fit.
GROUP_FIT_BYTES = SessionLimit("spark.gatecast.groupFitBytes", 256 * 2**20)

# Target input bytes per micro-batch of a file stream. Each batch reads at least one file.
BATCH_BYTES = SessionLimit("spark.gatecast.batchBytes", 64 * 2**30)
