"""Helpers for Parquet tables: named inputs in a data directory and tables maintained by jobs."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from gatecast.plans.limits import BATCH_BYTES
from gatecast.plans.staging import path_exists


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` from ``data_dir``. The table may be a single file or a directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` as a file stream, including files that arrive later."""
    # The file source rejects a path to a single file but accepts a glob that matches it.
    pattern = f"{data_dir}/{{{name}.parquet}}"
    return file_stream(spark, read_table(spark, data_dir, name).schema).parquet(pattern)


def file_stream(spark: SparkSession, schema: StructType) -> DataStreamReader:
    """Create a file stream reader with a bounded micro-batch size.

    By default, Spark ignores files over a week older than the newest. This reader includes them.
    """
    return spark.readStream.schema(schema).options(
        maxBytesPerTrigger=BATCH_BYTES.of(spark), maxFileAge="36500d"
    )


def read_or_empty(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the Parquet table at ``path``, or return an empty DataFrame if the path does not exist."""
    if path_exists(spark, path):
        return spark.read.schema(schema).parquet(path)
    return create_local_dataframe(spark, [], schema)


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from in-memory rows, using Arrow to bypass Python workers."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def materialize_in_memory(df: DataFrame) -> DataFrame:
    """Materialize a small, fixed-size DataFrame on the driver so it can be reused without recomputation."""
    return df.sparkSession.createDataFrame(df.toArrow().combine_chunks(), df.schema)
