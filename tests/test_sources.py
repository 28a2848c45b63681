"""Tests for CSV parsing, file decompression, and the deduplicated table."""

import bz2
from pathlib import Path

import pytest
from pyspark.sql.types import StructType
from gatecast.sources.distinct_table import DistinctTable
from gatecast.sources.tables import create_local_dataframe
from tests.support import assert_same_rows

# Synthetic cases, including deliberately corrupt lines: (input line, expected row, is malformed).
CSV_CASES = [
    ("a,1,b", ("a", 1, "b"), False),
    ("a,1,b", ("a", 1, "b"), False),
    ('"x,y","+7"," Ü "', ("x,y", 7, " Ü "), False),
    ('NA,"NA",""', (None, None, None), False),
    (",,", (None, None, None), False),
    ("#na,-014,NA ", ("#na", -14, "NA "), False),
    ("code,n,note", ("code", None, "note"), True),
    ("short", ("short", None, None), True),
    ("long,2,c,surplus", ("long", 2, "c"), True),
    ("wide,3,d" + "," * 30_000, ("wide", 3, "d"), True),
    ('"wi,der",4,"e,f"' + "," * (2**20 + 5), ("wi,der", 4, "e,f"), True),
    ("x" * 30_000 + ",0,z", ("x" * 30_000, 0, "z"), False),
    ("\t", ("\t", None, None), True),
    (" \x01\x1f", (" \x01\x1f", None, None), True),
    *(
        (f"n,{value},e", ("n", None, "e"), True)
        for value in ["12.0", "n/a", '"1,204"', "2147483648", " 5", "٥"]
    ),
]
INPUT_LINES = [
    "",
    "   ",
    "\t",
    *(line for line, _, _ in CSV_CASES[:5]),
    " ",
    *(line for line, _, _ in CSV_CASES[5:]),
]
EXPECTED_ROWS = [row for _, row, _ in CSV_CASES]


@pytest.fixture
def schema(spark):
    return StructType.fromDDL("code string, n int, note string")


@pytest.fixture
def folder(tmp_path):
    (tmp_path / "plain file.csv").write_text("\n".join(INPUT_LINES) + "\n")
    (tmp_path / "packed.csv.bz2").write_bytes(
        bz2.compress("\r\n".join(INPUT_LINES).encode())
    )
    (tmp_path / "header.csv").write_text("code,n,note\n")
    return tmp_path


def test_merge_deduplicates_rows(spark, schema, tmp_path):
    table = DistinctTable(str(tmp_path / "table"), schema, period="coalesce(n % 2, 0)")
    first_batch = [("a", 1, None), ("a", 1, None), (None, None, None), ("a", 2, "")]
    second_batch = [("a", 1, None), ("A", 1, None), (None, None, None), ("a", 2, None)]
    assert table.read(spark).collect() == []
    for batch in ([], first_batch, second_batch, second_batch[:2], first_batch):
        table.merge(create_local_dataframe(spark, batch, schema))
    assert_same_rows(table.read(spark).collect(), {*first_batch, *second_batch})


def test_merge_ignores_uncommitted_files_from_failed_merge(spark, schema, tmp_path):
    table = DistinctTable(str(tmp_path), schema, period="0")
    batch_df = create_local_dataframe(spark, [("a", 1, "x"), ("b", 2, "y")], schema)
    batch_df.where("n = 1").write.parquet(f"{tmp_path}/merge=mcrashed/period=0")
    batch_df.where("n = 2").write.parquet(
        f"{tmp_path}/merge=mcrashed/_temporary/0/task_1/period=0"
    )
    table.merge(batch_df)
    assert_same_rows(table.read(spark).collect(), batch_df.collect())


def test_merge_writes_few_files_regardless_of_shuffle_partitions(
    spark, schema, tmp_path
):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 64)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    batch_df = session.range(5000).selectExpr(
        "string(id) AS code", "int(id) AS n", "'' AS note"
    )
    DistinctTable(str(tmp_path), schema, period="n % 3").merge(batch_df)
    assert len(list(tmp_path.rglob("part-*"))) == 3
