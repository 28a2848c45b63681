"""The Python examples in the README run as written."""

import re
from pathlib import Path

import pytest

from gatecast.sources.tables import read_table, stream_table
from tests.support import get_weights

README = (Path(__file__).parents[1] / "README.md").read_text()
FLIGHT_EXAMPLE, GENERAL_EXAMPLE = re.findall(r"```python\n(.*?)```", README, re.DOTALL)


def test_flight_example(spark, small_data, tmp_path):
    read_table(spark, small_data, "flights").write.csv(
        str(tmp_path / "csv"), header=True
    )
    namespace = {
        "spark": spark,
        "csv_paths": [str(tmp_path / "csv")],
        "takeoff_stream": stream_table(spark, small_data, "takeoffs"),
        "job_folder": str(tmp_path / "job"),
    }
    exec(FLIGHT_EXAMPLE, namespace)
    assert not namespace["job"].read().isEmpty()


def test_general_example(spark):
    houses_df = spark.range(600).selectExpr(
        "id", "40 + id % 97 / 2 AS area", "string(id % 5) AS town"
    )
    namespace = {
        "houses": houses_df.selectExpr(
            "*", "3 * area + 200 * int(town = '1') + id % 3 AS price"
        )
    }
    exec(GENERAL_EXAMPLE, namespace)
    assert get_weights(namespace["model"])[0] == pytest.approx(3, abs=0.1)
