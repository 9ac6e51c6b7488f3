"""Queries that run the text operators with production settings on a directory of corpus tables.

Each query takes `(spark, sf_dir)`. The directory contains `documents`, `labels`, `benchmark` and
`pages`, each stored as `<name>.parquet`. Output files are written to a scratch directory under
`spark.checkpoint.dir`, and vocabularies are loaded from `TOKENIZER_DIR`.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    length,
    sha2,
    size,
    transform,
)

from fleetwake.llm.columns import array_sum
from fleetwake.llm.decontamination import find_leaks
from fleetwake.llm.jaccard_join import jaccard_components
from fleetwake.llm.piece_model import PieceModel
from fleetwake.llm.quality_ranker import preferences_from_labels, rank_quality
from fleetwake.llm.quality_rules import evaluate_quality
from fleetwake.llm.secret_scan import BASE_RULES, SecretLedger, scan_secrets
from fleetwake.llm.sentence_pieces import encode_pieces
from fleetwake.llm.suffix_dedup import remove_duplicate_substrings
from fleetwake.llm.token_files import read_token_files, write_token_files
from fleetwake.llm.warc import read_index, read_warc, write_warc
from fleetwake.session import configure
from fleetwake.sources.files import Location

BYTE_BPE_FILE = "byte_bpe_50k.json"
PIECE_MODEL_FILE = "piece_bpe_32k.model"
END_OF_DOCUMENT_ID = 2
QUALITY_PASS_MARK = 0.3


def read_corpus(spark: SparkSession, sf_dir: str, name: str = "documents") -> DataFrame:
    return configure(spark).read.parquet(f"{sf_dir}/{name}.parquet")


def vocabulary_path(name: str, folder: str | None = None) -> str:
    if not (folder := folder or os.environ.get("TOKENIZER_DIR")):
        raise RuntimeError(f"Set TOKENIZER_DIR to the folder that holds {name}.")
    return os.path.join(folder, name)


def substring_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove duplicate substrings of at least 400 bytes and return per-document statistics.

    Repeated passages of over 50 words are also counted, even if they are too short to be removed.
    """
    passage_lengths = transform(
        "passages", lambda passage: passage["end"] - passage["start"]
    )
    return remove_duplicate_substrings(
        read_corpus(spark, sf_dir), min_bytes=400, passage_words=51
    ).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
        array_sum(passage_lengths).alias("n_passage_words"),
        size("passages").cast("long").alias("n_passages"),
    )


def sentence_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode each document as SentencePiece ids and report whether they decode back to its text."""
    model = PieceModel.load(vocabulary_path(PIECE_MODEL_FILE))
    return encode_pieces(read_corpus(spark, sf_dir), model, verify=True)


def quality_ranking(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's quality with a ranker trained on the labels, holding out 20% of ids."""
    held_out = crc32(col("doc_id").cast("string")) % 5 == 0
    labels = read_corpus(spark, sf_dir, "labels").filter(~held_out)
    docs = read_corpus(spark, sf_dir)
    preferences = preferences_from_labels(labels)
    return rank_quality(
        docs, preferences, pass_mark=QUALITY_PASS_MARK, labels=labels
    ).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        col("passes").cast("int").alias("predicted"),
        "strength",
    )


def token_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all documents as token shards, then read back each document's location and checksum."""
    path = str(Location.scratch(spark) / "tokens")
    tokenizer_path = vocabulary_path(BYTE_BPE_FILE)
    write_token_files(
        read_corpus(spark, sf_dir), path, tokenizer_path, END_OF_DOCUMENT_ID
    )
    return read_token_files(spark, path, with_ids=False)


def warc_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all pages to WARC with deduplicated payloads, then read back a summary of each page."""
    path = str(Location.scratch(spark) / "archives")
    write_warc(read_corpus(spark, sf_dir, "pages"), path)
    return read_warc(read_index(spark, path), path).select(
        "page_id",
        length("payload").cast("long").alias("payload_bytes"),
        sha2("payload", 256).alias("payload_digest"),
        "record_type",
        "refers_to",
    )


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each contaminated document paired with every benchmark item it leaks."""
    leaks = find_leaks(
        read_corpus(spark, sf_dir), read_corpus(spark, sf_dir, "benchmark")
    )
    return leaks.drop("doc_key")


def secret_findings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the spans of secrets in each document, with counts and a digest for the base rules."""

    def filter_findings(*kinds: str) -> Column:
        return F.filter("findings", lambda finding: finding["kind"].isin(*kinds))

    def format_spans(findings: Column) -> Column:
        spans = transform(
            findings, lambda f: concat_ws(":", f["kind"], f["start"], f["end"])
        )
        return array_join(spans, ",")

    base_kinds = [rule.kind for rule in BASE_RULES]
    ledger = SecretLedger(spark, str(Location.scratch(spark)))
    return scan_secrets(read_corpus(spark, sf_dir), ledger).select(
        "doc_id",
        *(
            size(filter_findings(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_spans(filter_findings(*base_kinds)), 256).alias("base_sha256"),
        format_spans(col("findings")).alias("spans"),
    )


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's signals and whether it passes its language's calibrated rules."""
    return evaluate_quality(
        read_corpus(spark, sf_dir), read_corpus(spark, sf_dir, "labels")
    ).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        array_join("failed_rules", ",").alias("failed_rules"),
    )


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using a Jaccard threshold of 0.9 on three-word shingles."""
    return jaccard_components(
        read_corpus(spark, sf_dir), shingle_words=3, threshold=0.9
    )
