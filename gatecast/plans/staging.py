"""Staging of intermediate tables on the cluster's shared storage.

Results read by multiple passes are written once as Parquet under ``spark.checkpoint.dir``. This
truncates lineage, tolerates executor loss, and enables column pruning in each pass.
All tables are written to a per-run directory that is deleted when the application exits.
"""

import functools
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_temporary_paths: ContextVar[list | None] = ContextVar("temporary_paths", default=None)


def stage(df: DataFrame, prefix: str) -> DataFrame:
    """Materialize ``df`` as Parquet at a new scratch path and return a DataFrame that reads from it."""
    path = new_scratch_path(df.sparkSession, prefix)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path on shared storage, deleted when the application or ``temporary_tables`` exits."""
    run_dir = _make_run_folder(spark.sparkContext, _get_shared_folder(spark))
    path = f"{run_dir}/{prefix}-{uuid.uuid4().hex}"
    if (cleanup_paths := _temporary_paths.get()) is not None:
        cleanup_paths.append(_resolve_path(spark.sparkContext, path))
    return path


@contextmanager
def temporary_tables() -> Iterator[None]:
    """Delete tables staged within a block or decorated function on exit. Its result must not depend on them."""
    cleanup_paths = []
    token = _temporary_paths.set(cleanup_paths)
    try:
        yield
    finally:
        _temporary_paths.reset(token)
        for file_system, path in cleanup_paths:
            file_system.delete(path, True)


def write_once(spark: SparkSession, path: str, write_fn: Callable[[str], None]) -> str:
    """Populate ``path`` using ``write_fn`` unless it already exists, and return the path.

    Output goes to a temporary directory that is renamed on success, so a crash leaves no partial data at ``path``.
    """
    file_system, final_path = _resolve_path(spark.sparkContext, path)
    if not file_system.exists(final_path):
        temp_path = final_path.suffix(f"-unfinished-{uuid.uuid4().hex}")
        write_fn(temp_path.toString())
        if not file_system.rename(temp_path, final_path):
            raise OSError(f"could not rename {temp_path} to {final_path}")
    return path


def path_exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists. Supports any file system that Spark can read."""
    file_system, resolved = _resolve_path(spark.sparkContext, path)
    return file_system.exists(resolved)


def list_folder(spark: SparkSession, path: str) -> list[str]:
    """Return the names of a directory's entries, or an empty list if it does not exist."""
    file_system, resolved = _resolve_path(spark.sparkContext, path)
    statuses = file_system.listStatus(resolved) if file_system.exists(resolved) else []
    return [status.getPath().getName() for status in statuses]


def path_uri(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of ``path``, as resolved by Spark."""
    return _resolve_path(spark.sparkContext, path)[1].toUri().toASCIIString()


def _get_shared_folder(spark: SparkSession) -> str:
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if context.master.partition("[")[0] == "local":
        return f"file://{tempfile.gettempdir()}"
    raise ValueError(
        f"set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
    )


@functools.cache
def _make_run_folder(context, shared_folder: str) -> str:
    file_system, run_dir = _resolve_path(
        context, f"{shared_folder}/gatecast-{uuid.uuid4().hex}"
    )
    file_system.mkdirs(run_dir)
    file_system.deleteOnExit(run_dir)
    return run_dir.toString()


def _resolve_path(context, path: str):
    hadoop_path = context._jvm.org.apache.hadoop.fs.Path(path)
    file_system = hadoop_path.getFileSystem(context._jsc.hadoopConfiguration())
    return file_system, file_system.makeQualified(hadoop_path)
