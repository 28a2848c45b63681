"""A deduplicated Parquet table for sources without a primary key."""

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr
from pyspark.sql.types import IntegerType, StructField, StructType

from gatecast.operators.cleaning import get_new_rows
from gatecast.sources.tables import read_or_empty


@dataclass(frozen=True)
class DistinctTable:
    """An append-only table of distinct rows. Supports only one writer at a time.

    ``period`` is a SQL expression that maps a row to a non-null int from a small, fixed range, such
    as its month. It is the partition key, and a merge reads only the affected partitions.
    """

    path: str
    schema: StructType
    period: str

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the stored rows without the partition columns."""
        return self._read_with_period(spark).select(*self.schema.names)

    def merge(self, batch_df: DataFrame) -> None:
        """Insert rows that are not already in the table, using null-safe equality on all columns.

        The merge is idempotent: a rerun or a retry after a crash inserts only the missing rows.
        Each attempt writes to its own directory, so it can never commit partial files left by
        an earlier attempt. ``batch_df`` is read twice.
        """
        incoming_df = batch_df.select(
            *self.schema.names, expr(self.period).alias("period")
        )
        periods = [
            row.period for row in incoming_df.select("period").distinct().collect()
        ]
        existing_df = self._read_with_period(batch_df.sparkSession).where(
            col("period").isin(periods)
        )
        attempt_path = f"{self.path}/merge=m{uuid.uuid4().hex}"
        # Rebalance so that tasks do not each write a file per period. This also splits skewed partitions.
        get_new_rows(incoming_df, known=existing_df).hint(
            "rebalance", "period"
        ).write.partitionBy("period").parquet(attempt_path)

    def _read_with_period(self, spark: SparkSession) -> DataFrame:
        schema = StructType([*self.schema, StructField("period", IntegerType())])
        return read_or_empty(spark, self.path, schema).select(*schema.names)
