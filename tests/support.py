"""Helpers for comparing results."""

import contextlib
import io
import math
import os

import duckdb
import numpy as np
import pyarrow as pa

from gatecast.operators.selection import Selection
from gatecast.operators.vectors import Vectors
from gatecast.sources.tables import create_local_dataframe

TABLES = ("flights", "later_flights", "flight_lines", "flight_archives", "takeoffs")


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in the data directory."""
    connection = duckdb.connect()
    for table in TABLES:
        if os.path.exists(f"{data_dir}/{table}.parquet"):
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'"
            )
    return connection


def collect_sorted_rows(df) -> list[tuple]:
    """Collect a DataFrame's rows as tuples in a deterministic order."""
    return sorted(map(tuple, df.collect()), key=_sort_key)


def assert_same_rows(actual, expected) -> None:
    """Assert that rows match in any order, comparing floats with a tolerance."""
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected, strict=False):
        assert _is_close(actual_row, expected_row), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected)


def assert_matches_sql(df, connection, sql: str) -> None:
    """Assert that a DataFrame has the same column names, types and rows as a DuckDB query."""
    expected = connection.sql(sql)
    spark_types = {
        "VARCHAR": "string",
        "INTEGER": "int",
        "INTEGER[]": "array<int>",
        "DOUBLE[]": "array<double>",
    }
    expected_types = [
        spark_types.get(str(dtype), str(dtype).lower()) for dtype in expected.types
    ]
    assert df.dtypes == list(zip(expected.columns, expected_types, strict=True))
    assert_same_rows(df.collect(), expected.fetchall())


def get_physical_plan(df) -> str:
    """Return the formatted physical plan as a string."""
    with contextlib.redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def make_vectors(spark, matrix, **columns) -> Vectors:
    """Convert the rows of a dense matrix to sparse vectors, with the given extra columns."""
    matrix = np.asarray(matrix, dtype=float)
    table = pa.table(
        {
            **columns,
            "slots": pa.array(
                [np.flatnonzero(row).tolist() for row in matrix], pa.list_(pa.int32())
            ),
            "slot_values": pa.array(
                [row[row != 0] for row in matrix], pa.list_(pa.float64())
            ),
        }
    )
    max_active = int((matrix != 0).sum(axis=1).max(initial=1))
    return Vectors(spark.createDataFrame(table), matrix.shape[1], max_active)


def make_selection(spark, slots_by_selector: dict[str, list[int]]) -> Selection:
    """Build a Selection from a mapping of selector names to selected feature indices."""
    rows = [
        (selector, slot, i)
        for selector, slots in slots_by_selector.items()
        for i, slot in enumerate(slots)
    ]
    sizes = {selector: len(slots) for selector, slots in slots_by_selector.items()}
    return Selection(
        create_local_dataframe(spark, rows, "selector string, slot int, kept_no int"),
        sizes,
    )


def get_weights(model) -> np.ndarray:
    """Return a linear model's weights ordered by feature index, excluding the intercept."""
    return np.array([row.weight for row in sorted(model.table.collect())][1:])


def uses_python_workers(df) -> bool:
    """Return whether a DataFrame's physical plan uses Python workers."""
    return any(
        operator in get_physical_plan(df)
        for operator in ("EvalPython", "InArrow", "InPandas")
    )


def to_dense_matrix(indices, values, n_features: int) -> np.ndarray:
    """Convert sparse vectors to a dense matrix."""
    matrix = np.zeros((len(indices), n_features))
    for row, row_indices, row_values in zip(matrix, indices, values, strict=True):
        row[list(row_indices)] = row_values
    return matrix


def _sort_key(row: tuple) -> tuple:
    def contains_float(value) -> bool:
        return (
            isinstance(value, float)
            or isinstance(value, list)
            and any(map(contains_float, value))
        )

    exact_keys = [repr(value) for value in row if not contains_float(value)]
    return exact_keys, [
        np.round(value, 6).tolist() for value in row if contains_float(value)
    ]


def _is_close(a, b) -> bool:
    if isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)):
        return len(a) == len(b) and all(map(_is_close, a, b))
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-7, abs_tol=1e-8)
    return a == b
