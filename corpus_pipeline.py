"""Pipeline that filters, deduplicates and packs raw documents into training sequences.

Each stage takes the Spark session, the previous stage's output and the data directory, which holds
the labelled training documents for both classifiers. All stages except the last only filter rows,
preserving the input schema and values. An empty input produces an empty result.
"""

from pyspark.sql import DataFrame, SparkSession

from gatecast.llm import queries
from gatecast.llm.exact_dedup import DedupIndex
from gatecast.plans.staging import stage
from gatecast.sources.tables import read_table


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents unlikely to meet the minimum quality grade, including those with null text or no words."""
    return queries.fit_quality_model(spark, sf_dir).select(
        docs, queries.MIN_QUALITY_GRADE
    )


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic. Documents with null or empty text are kept."""
    return queries.fit_toxicity_model(spark, sf_dir).select(docs)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by exact text, keeping one row with the largest ID. Null text is treated as empty."""
    return DedupIndex.build(docs).kept_documents()


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row with the smallest ID per near-duplicate group. Texts with no words form one group."""
    return queries.NEAR_DEDUP_SIMHASH.deduplicate(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all tokens into training sequences. A document with no tokens gets a row with no sequence."""
    return queries.pack_documents(docs)


STAGES = [
    ("quality", keep_good_quality),
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result as Parquet for the next stage."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage_fn in STAGES:
        docs = stage(stage_fn(spark, docs, sf_dir), name)
    return docs
