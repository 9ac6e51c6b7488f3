"""Corpus pipeline from raw documents to token ids: filter, dedupe, decontaminate, redact, encode.

Each stage takes `(spark, docs, sf_dir)`, where `docs` is the previous stage's output and `sf_dir`
contains the `labels` and `benchmark` tables. Every stage except the last preserves the columns of
`docs`, including extra ones. The first stage drops null and empty texts, and the second drops
duplicate rows. All stages accept an empty table.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from fleetwake.llm.decontamination import decontaminate
from fleetwake.llm.jaccard_join import drop_near_duplicates
from fleetwake.llm.piece_model import PieceModel
from fleetwake.llm.quality_rules import filter_by_quality
from fleetwake.llm.queries import PIECE_MODEL_FILE, read_corpus, vocabulary_path
from fleetwake.llm.secret_scan import MASK, SecretLedger, redact_secrets
from fleetwake.llm.sentence_pieces import encode_pieces
from fleetwake.llm.workspace import staging, store
from fleetwake.sources.files import Location


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that fail the base checks or the rules certified for their language."""
    return filter_by_quality(docs, read_corpus(spark, sf_dir, "labels"))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id per connected component at Jaccard similarity >= 0.8 (5-word shingles)."""
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop the documents that leak a benchmark item."""
    return decontaminate(docs, read_corpus(spark, sf_dir, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask secrets and update `n_chars` to match. No documents are dropped."""
    masked_df = redact_secrets(docs, SecretLedger(spark, str(Location.scratch(spark))))
    n_chars = when(col("text").contains(MASK), length("text")).otherwise(col("n_chars"))
    return masked_df.withColumn("n_chars", n_chars)


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document as SentencePiece ids, verified by a round-trip decode."""
    return encode_pieces(
        docs, PieceModel.load(vocabulary_path(PIECE_MODEL_FILE)), verify=True
    )


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("secret_scan", mask_secrets),
    ("sentencepiece", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`. Each reads the previous stage's materialized output."""
    docs = read_corpus(spark, sf_dir)
    with staging(spark) as materialize:
        for _, stage in STAGES[:-1]:
            docs = materialize(stage(spark, docs, sf_dir))
        return store(STAGES[-1][1](spark, docs, sf_dir))
