"""Fixtures for the corpus operators."""

import os

import pyarrow.parquet as pq
import pytest

from gatecast.sources.tables import create_local_dataframe
from tests.llm.corpus import CONFLICTING_COLUMNS, EDGE_CASE_DOCUMENTS


@pytest.fixture(scope="session")
def tokenizer_dir():
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="session")
def small_texts(small_data):
    """Return the document texts of the smallest dataset, keyed by document ID."""
    table = pq.read_table(f"{small_data}/documents.parquet")
    return dict(
        zip(table["doc_id"].to_pylist(), table["text"].to_pylist(), strict=True)
    )


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Return the edge-case documents with extra columns whose names collide with the operators' internal ones."""
    docs = create_local_dataframe(
        spark, EDGE_CASE_DOCUMENTS, "doc_id long, text string"
    )
    return docs.selectExpr(
        "*", *(f"'extra' AS `{name}`" for name in CONFLICTING_COLUMNS)
    )


@pytest.fixture
def tiny_batches(spark):
    """Reduce the Arrow batch size so that rows with the same key span multiple batches."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    yield
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
