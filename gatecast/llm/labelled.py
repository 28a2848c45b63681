"""Holdout splitting and sampling of labelled training data for the classifiers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, crc32, xxhash64

FOLDS = 5


def is_held_out(id_column: str = "doc_id") -> Column:
    """Return a predicate selecting the 20% of documents held out to evaluate accuracy."""
    return crc32(col(id_column).cast("string")) % FOLDS == 0


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, label_column: str, max_examples: int
) -> DataFrame:
    """Return ``text, label`` for up to ``max_examples`` labels, sampled by a hash of ``doc_id``.

    Only the sampled labels are broadcast, so the texts are not shuffled. Null labels are skipped.
    """
    valid_labels = labels.select("doc_id", col(label_column).alias("label")).dropna()
    sampled_labels = valid_labels.orderBy(xxhash64("doc_id"), "label").limit(
        max_examples
    )
    return (
        docs.select("doc_id", "text")
        .join(broadcast(sampled_labels), "doc_id")
        .select("text", "label")
    )
