"""Tests that the example in the gatecast.llm README runs as written."""

import re
from importlib.resources import files

from gatecast.llm.queries import PIECE_VOCABULARY
from gatecast.sources.tables import read_table


def test_readme_example_runs(spark, small_data, tokenizer_dir):
    [example] = re.findall(
        r"```python\n(.*?)```",
        (files("gatecast.llm") / "README.md").read_text(),
        re.DOTALL,
    )
    docs = read_table(spark, small_data, "documents")
    ratings = docs.join(read_table(spark, small_data, "labels"), "doc_id").selectExpr(
        "text", "quality AS label"
    )
    namespace = {
        "docs": docs,
        "ratings": ratings,
        "model_path": f"{tokenizer_dir}/{PIECE_VOCABULARY}",
    }
    exec(example, namespace)
    assert (
        docs.count() / 2
        < namespace["pieces"].select("doc_id").distinct().count()
        < docs.count()
    )
