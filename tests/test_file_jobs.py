"""Test the CSV jobs and the CLI, using Python's csv and bz2 modules as the reference."""

import bz2
import csv
import re

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import IntegerType

from gatecast import cli
from gatecast.flights.schema import RECORD_SCHEMA
from tests.support import assert_same_rows, connect_duckdb


@pytest.fixture(scope="module")
def contents(small_data) -> dict[str, bytes]:
    conn = connect_duckdb(small_data)
    lines_by_file = conn.sql(
        "SELECT file_name, list(line_text ORDER BY line_no) FROM flight_lines GROUP BY 1"
    )
    uncompressed = {
        name: "\n".join(lines).encode() for name, lines in lines_by_file.fetchall()
    }
    return uncompressed | dict(conn.sql("FROM flight_archives").fetchall())


def parse_records(file_name: str, content: bytes, null_marker: str = "NA"):
    """Yield (record, is_malformed) for each data row of a plain or bz2-compressed CSV file."""
    text = (bz2.decompress(content) if file_name.endswith(".bz2") else content).decode()
    for fields in csv.reader(
        [line for line in re.split("\r?\n", text) if line.strip(" ")][1:]
    ):
        record = dict.fromkeys(RECORD_SCHEMA.names)
        is_malformed = len(fields) != len(RECORD_SCHEMA)
        for column, field in zip(RECORD_SCHEMA, fields, strict=False):
            if field in ("", null_marker):
                continue
            if column.dataType != IntegerType():
                record[column.name] = field
            elif re.fullmatch("[+-]?[0-9]+", field) and -(2**31) <= int(field) < 2**31:
                record[column.name] = int(field)
            else:
                is_malformed = True
        yield record, is_malformed


def load_flights_into_duckdb(contents: dict[str, bytes], null_marker: str = "NA"):
    records = [
        record
        for file in contents.items()
        for record, _ in parse_records(*file, null_marker)
    ]
    return duckdb.connect().register(
        "flights", pa.Table.from_pylist(records, to_arrow_schema(RECORD_SCHEMA))
    )


@pytest.fixture
def paths(contents, tmp_path) -> list[str]:
    for name, content in contents.items():
        (tmp_path / name).write_bytes(content)
    return [str(tmp_path / name) for name in contents]


def test_study_command_writes_all_reports(spark, paths, tmp_path):
    cli.main(["study", *paths, "--output", str(tmp_path / "out")])
    row_counts = {
        folder.name: spark.read.parquet(str(folder)).count()
        for folder in (tmp_path / "out").iterdir()
    }
    assert 0 < row_counts.pop("most_extreme_outliers") <= 40
    assert row_counts == {
        "summary_statistics_before_filling": 5,
        "correlations_before_filling": 10,
        "outliers_after_filling": 4,
        "features_before_and_after_selection": 4,
        "chosen_parameters": 10,
        "all_settings_of_the_chosen_models": 75,
        "rows_at_each_stage": 40,
        "test_predictions_beside_their_labels": 10,
        "comparison": 10,
    }


def test_train_then_score(spark, small_data, paths, tmp_path):
    takeoffs_path = f"{small_data}/takeoffs.parquet"
    model_path = str(tmp_path / "model")
    output_path = str(tmp_path / "out")
    cli.main(["train", *paths, "--model", model_path])
    cli.main(["score", takeoffs_path, "--model", model_path, "--output", output_path])
    scored_df = spark.read.parquet(output_path).dropna().select("message_id")
    assert_same_rows(
        scored_df.collect(),
        spark.read.parquet(takeoffs_path).select("message_id").distinct().collect(),
    )


def test_listing_and_running_jobs(spark, small_data, capsys):
    cli.main(["jobs"])
    assert "cleaning_funnel" in capsys.readouterr().out
    cli.main(["run", "cleaning_funnel", small_data])
    assert "positive_schedule" in capsys.readouterr().out
