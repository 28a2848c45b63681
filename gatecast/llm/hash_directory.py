"""The directory of an extendible hash table, which maps the leading bits of a key to its bucket."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, lit, shiftrightunsigned

# Cap the directory at 2^MAX_DEPTH slots so that it can always be collected and broadcast.
MAX_DEPTH = 20

# Extra bits of load histogram resolution beyond what uniformly distributed keys would need.
SPARE_DEPTH = 4


@dataclass(frozen=True, eq=False)
class Directory:
    """A hash directory storing each slot's local depth: the number of leading bits shared by its bucket's keys."""

    local_depths: np.ndarray

    @classmethod
    def fit(cls, key_loads: DataFrame, total_load: int, capacity: int) -> "Directory":
        """Build a directory from ``key, load`` rows whose loads sum to at most ``total_load``."""
        depth = min(MAX_DEPTH, (total_load // capacity).bit_length() + SPARE_DEPTH)
        slots, slot_loads = (
            key_loads.groupBy(leading_bits("key", depth)).sum("load").toArrow().columns
        )
        histogram = np.zeros(2**depth, np.int64)
        histogram[slots.to_numpy()] = slot_loads.to_numpy()
        return cls.grow(histogram, capacity)

    @classmethod
    def grow(cls, histogram: np.ndarray, capacity: int) -> "Directory":
        """Starting from one bucket, repeatedly double the directory and split the buckets that exceed ``capacity``.

        A bucket that is not split keeps its local depth, and twice as many slots point to it.
        """
        local_depths = np.zeros(1, np.int32)
        while len(local_depths) < len(histogram):
            over_capacity = (
                histogram.reshape(len(local_depths), -1).sum(axis=1) > capacity
            )
            if not over_capacity.any():
                break
            local_depths = np.repeat(local_depths + over_capacity, 2)
        return cls(local_depths)

    @property
    def depth(self) -> int:
        """The global depth: the number of key bits used to select a slot."""
        return len(self.local_depths).bit_length() - 1

    @property
    def buckets(self) -> np.ndarray:
        """The bucket id of each slot. Buckets are numbered in key range order."""
        is_bucket_start = (
            np.arange(len(self.local_depths)) % 2 ** (self.depth - self.local_depths)
            == 0
        )
        return np.cumsum(is_bucket_start) - 1

    def with_bucket(self, df: DataFrame) -> DataFrame:
        """Add a ``bucket`` column derived from each row's ``key``."""
        slots = broadcast(self.to_table(df.sparkSession).select("slot", "bucket"))
        return (
            df.withColumn("slot", leading_bits("key", self.depth))
            .join(slots, "slot", "left")
            .drop("slot")
        )

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Return the directory as a DataFrame with columns ``slot, local_depth, bucket``."""
        columns = {
            "slot": np.arange(len(self.local_depths)),
            "local_depth": self.local_depths,
            "bucket": self.buckets,
        }
        return spark.createDataFrame(pa.table(columns))

    @classmethod
    def from_table(cls, table: DataFrame) -> "Directory":
        """Load a directory from a DataFrame produced by ``to_table``."""
        return cls(table.toArrow().sort_by("slot")["local_depth"].to_numpy())


def leading_bits(key_column: str, depth: int) -> Column:
    """Return the ``depth`` most significant bits of a 64-bit key as an integer."""
    return shiftrightunsigned(key_column, 64 - depth) if depth else lit(0).cast("long")
