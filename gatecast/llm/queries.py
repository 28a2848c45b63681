"""Jobs that run the corpus operators on a data directory with production settings.

They read these tables:

- ``documents``: ``doc_id, text`` and any other columns;
- ``labels``: ``doc_id, quality, toxic`` for a subset of the documents;
- ``embeddings``: ``vec_id, embedding``;
- ``conversations``: ``conv_id, turn, role, text``.

Vocabularies come from ``tokenizer_dir``, which defaults to the environment variable ``TOKENIZER_DIR``.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_list,
    concat,
    expr,
    length,
    lit,
    lower,
    lpad,
    sort_array,
    struct,
    transform,
)

from gatecast.llm.byte_bpe import ID_BYTES, ByteBpe
from gatecast.llm.chat import ChatFormatter, extract_loss_texts, parse_new_turns
from gatecast.llm.exact_dedup import DedupIndex
from gatecast.llm.labelled import is_held_out, sample_labelled_docs
from gatecast.llm.packing import pack_sequences, estimate_training_costs
from gatecast.llm.pivot_search import PivotIndex, quantize
from gatecast.llm.quality import QualityModel
from gatecast.llm.simhash import SimHash
from gatecast.llm.token_counts import count_tokens
from gatecast.llm.toxicity import ToxicityModel
from gatecast.sources.tables import read_table

BYTE_VOCABULARY = "byte_bpe_50k.tiktoken"
PIECE_VOCABULARY = "piece_bpe_32k.model"

SEQUENCE_LENGTHS = (512, 1024, 2048, 4096)
CONTEXT_TOKENS = max(SEQUENCE_LENGTHS)

NEAR_DEDUP_SIMHASH = SimHash(shingle_words=3, radius=2, seed=42)

# The lowest quality label that is worth training on.
MIN_QUALITY_GRADE = 1

# Maximum number of labelled documents used to train a classifier.
MAX_EXAMPLES = 10_000


def conversation_digests(
    conversations: DataFrame, formatter: ChatFormatter = ChatFormatter()
) -> DataFrame:
    """Format conversations and hash the content of their windows, to verify that nothing is lost or trained on twice.

    A conversation is hashed in the task that formatted it. Only segmented conversations have their
    text shuffled again, because a SHA-256 digest cannot be computed from partial digests.
    """
    transcript = transform(
        parse_new_turns(),
        lambda turn: concat(turn["role"], lit("\n"), turn["text"], lit("\n")),
    )
    window = struct(
        "first_turn", transcript.alias("turns"), extract_loss_texts().alias("targets")
    ).alias("window")
    windows = formatter.format(conversations).select(
        "conv_id", "segment", window, length("text").alias("chars")
    )
    segments = windows.groupBy("conv_id", "segment").agg(
        sort_array(collect_list("window")).alias("windows"),
        F.sum("chars").alias("chars"),
    )
    turns, targets = (
        f"array_join(flatten(windows.{name}), '')" for name in ("turns", "targets")
    )
    segment_summaries = segments.selectExpr(
        "conv_id",
        "chars",
        "size(windows) AS n_windows",
        "size(flatten(windows.turns)) AS n_turns",
        f"length({targets}) AS loss_chars",
        f"IF(segment IS NULL, sha2({turns}, 256), NULL) AS turns_sha256",
        f"IF(segment IS NULL, sha2({targets}, 256), NULL) AS loss_sha256",
        f"IF(segment IS NULL, NULL, struct(segment, {turns} AS turns, {targets} AS targets)) AS part",
    )

    def aggregate_digest(digest_column: str, text_field: str) -> Column:
        combined_digest = (
            f"sha2(array_join(sort_array(collect_list(part)).{text_field}, ''), 256)"
        )
        return expr(
            f"coalesce(get(collect_list({digest_column}), 0), {combined_digest}) AS {digest_column}"
        )

    return segment_summaries.groupBy("conv_id").agg(
        F.sum("n_turns").alias("n_turns"),
        aggregate_digest("turns_sha256", "turns"),
        F.sum("loss_chars").alias("loss_chars"),
        aggregate_digest("loss_sha256", "targets"),
        F.sum("chars").alias("formatted_chars"),
        F.sum("n_windows").alias("n_windows"),
    )


def chat_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format every conversation as training windows with loss masks."""
    return ChatFormatter().format(read_table(spark, data_dir, "conversations"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its near-duplicate group."""
    components = NEAR_DEDUP_SIMHASH.components(read_table(spark, data_dir, "documents"))
    return components.withColumn(
        "fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0")
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the exact top 10 neighbours by inner product for each embedding whose id is a multiple of 100."""
    vectors = read_table(spark, data_dir, "embeddings").select(
        "vec_id", quantize("embedding", 1024)
    )
    neighbours = PivotIndex.build(vectors).search(
        vectors.where("vec_id % 100 = 0"), k=10
    )
    return neighbours.withColumnRenamed("id", "vec_id")


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents with identical text and mark the one with the largest id as the row to keep."""
    return DedupIndex.build(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    ).groups()


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode every document to byte-level BPE ids, decode them, and hash the ids and the decoded text."""
    bpe = ByteBpe.from_file(
        spark, _resolve_vocabulary_path(BYTE_VOCABULARY, tokenizer_dir)
    )
    return bpe.round_trip(read_table(spark, data_dir, "documents")).selectExpr(
        "doc_id",
        f"length(ids) DIV {ID_BYTES} AS n_tokens",
        "sha2(ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def quality_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grade every document and flag those likely to meet the minimum quality grade."""
    graded = fit_quality_model(spark, data_dir).assess(
        read_table(spark, data_dir, "documents"), MIN_QUALITY_GRADE
    )
    return graded.select("doc_id", is_held_out().alias("held_out"), *graded.columns[1:])


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity and report its most toxic clause."""
    scored = fit_toxicity_model(spark, data_dir).assess(
        read_table(spark, data_dir, "documents")
    )
    return scored.select("doc_id", is_held_out().alias("held_out"), *scored.columns[1:])


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count SentencePiece tokens per document and flag documents that exceed the context length."""
    return _count_document_tokens(
        read_table(spark, data_dir, "documents"), tokenizer_dir
    )


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack the tokens of every document into training sequences of the allowed lengths."""
    return pack_documents(read_table(spark, data_dir, "documents"), tokenizer_dir)


def pack_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Count the tokens of the given documents and pack them into training sequences."""
    return pack_sequences(
        _count_document_tokens(docs, tokenizer_dir),
        estimate_training_costs(SEQUENCE_LENGTHS),
    )


def fit_quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    """Fit a quality model on the labelled documents in ``data_dir``, excluding the held-out set."""
    return QualityModel.fit(_load_training_examples(spark, data_dir, "quality"))


def fit_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Fit a toxicity model on the labelled documents in ``data_dir``, excluding the held-out set."""
    return ToxicityModel.fit(_load_training_examples(spark, data_dir, "toxic"))


def _load_training_examples(
    spark: SparkSession, data_dir: str, label_column: str
) -> DataFrame:
    labels = read_table(spark, data_dir, "labels").where(~is_held_out())
    return sample_labelled_docs(
        read_table(spark, data_dir, "documents"), labels, label_column, MAX_EXAMPLES
    )


def _count_document_tokens(docs: DataFrame, tokenizer_dir: str | None) -> DataFrame:
    return count_tokens(
        docs, _resolve_vocabulary_path(PIECE_VOCABULARY, tokenizer_dir), CONTEXT_TOKENS
    )


def _resolve_vocabulary_path(filename: str, tokenizer_dir: str | None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)
