"""Test every job that has a reference SQL query against DuckDB on the same tables."""

import importlib

import pytest

from tests.support import assert_matches_sql, connect_duckdb

AREAS = ("files", "preparation", "profiles", "features", "studies", "service")


def iter_jobs_with_sql():
    for area in AREAS:
        jobs_module = importlib.import_module(f"gatecast.queries.{area}")
        sql_module = importlib.import_module(f"gatecast.queries.{area}_sql")
        for name, job in vars(jobs_module).items():
            if getattr(job, "__module__", None) == jobs_module.__name__ and hasattr(
                sql_module, name.upper()
            ):
                yield pytest.param(job, getattr(sql_module, name.upper()), id=name)


@pytest.mark.parametrize(("job", "sql"), list(iter_jobs_with_sql()))
def test_job_matches_sql(spark, small_data, job, sql):
    assert_matches_sql(job(spark, small_data), connect_duckdb(small_data), sql)
