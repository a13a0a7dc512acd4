"""Jobs that run each corpus operator on the ``documents`` table in a directory, returning one row per document."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    arrays_overlap,
    col,
    lit,
    octet_length,
    regexp_extract_all,
    sha2,
    size,
    xxhash64,
)

from ratoon.llm import pii, secret_scan
from ratoon.llm.columns import WORD, text_or_empty, word_count
from ratoon.llm.jaccard import cluster_near_duplicates
from ratoon.llm.mixing import cycled_weights, plan_mix
from ratoon.llm.piece_model import PieceModel
from ratoon.llm.quality import evaluate_documents
from ratoon.llm.repeats import remove_repeated_passages
from ratoon.llm.sentence_pieces import decode_pieces, encode_pieces
from ratoon.llm.spans import format_spans, filter_spans_by_kind
from ratoon.llm.token_counts import count_tokens
from ratoon.sources.tables import ParquetFolder
from ratoon.workspace import materialize

PIECE_MODEL = "piece_bpe_32k.model"
WORD_TOKENIZER = "word_bpe_49k.json"


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(
            f"give the folder that holds {name}, or set TOKENIZER_DIR to it"
        )
    return os.path.join(folder, name)


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the secrets in each document, using a model trained on words from the same corpus."""
    docs = _read_documents(spark, data_dir)
    model = secret_scan.train_randomness_model(
        secret_scan.generate_training_samples(docs)
    )
    return _span_report(secret_scan.find_secrets(docs, model), secret_scan.KNOWN_KINDS)


def pii_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the PII detected in each document."""
    return _span_report(
        pii.find_pii(_read_documents(spark, data_dir)),
        tuple(detector.kind for detector in pii.HIGH_CONFIDENCE_DETECTORS),
    )


def piece_encodings(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode each document to SentencePiece token ids and check that they decode back to the original text."""
    model = PieceModel(tokenizer_file(PIECE_MODEL, tokenizer_dir))
    docs = _read_documents(spark, data_dir).select(
        "doc_id", "text", xxhash64(text_or_empty()).alias("text_hash")
    )
    return decode_pieces(encode_pieces(docs, model), model).select(
        "doc_id",
        "token_ids",
        size("token_ids").cast("long").alias("n_tokens"),
        (xxhash64("text") == col("text_hash")).alias("round_trip"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the words each document contributes to a mix with source weights cycling 1, 2, 3 and at most 3 epochs."""
    sizes = materialize(
        _read_documents(spark, data_dir).select(
            "doc_id", "source", word_count().alias("size")
        ),
        "sizes",
    )
    return plan_mix(sizes, cycled_weights(sizes), size=col("size")).select(
        "document.doc_id",
        "size",
        "source_size",
        "target",
        (col("size") * col("copies")).alias("taken"),
        "copies",
        "document.source",
    )


def token_counts(
    spark: SparkSession,
    data_dir: str,
    tokenizer_dir: str | None = None,
    limit: int = 2048,
) -> DataFrame:
    """Count the bytes and tokens in each document, and flag documents with more than ``limit`` tokens."""
    return count_tokens(
        _read_documents(spark, data_dir), tokenizer_file(WORD_TOKENIZER, tokenizer_dir)
    ).select(
        "doc_id",
        octet_length(text_or_empty()).cast("long").alias("n_bytes"),
        "n_tokens",
        (col("n_tokens") > limit).alias("over_limit"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate passages of 50 or more words, keeping the first occurrence, and report the removals per document."""
    retained_words = array_join(regexp_extract_all("text", lit(WORD), 0), " ")
    return remove_repeated_passages(_read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(retained_words, 256).alias("kept_sha256"),
        "removed",
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's near-duplicate cluster and link count, at Jaccard similarity 0.8 on 5-word shingles."""
    return cluster_near_duplicates(_read_documents(spark, data_dir))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's quality metrics and verdict, using its source as the host.

    ``base_failed`` flags documents that are too short or have too many repeated words.
    """
    base_failed = arrays_overlap("broken_rules", lit(["too_short", "repeated_words"]))
    return evaluate_documents(_read_documents(spark, data_dir)).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        base_failed.alias("base_failed"),
        *("kept", "broken_rules", "host_rate", "host_verdict"),
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return ParquetFolder(spark, data_dir)["documents"]


def _span_report(detections: DataFrame, base_kinds: tuple[str, ...]) -> DataFrame:
    """List all spans in each document, with counts and a digest of the spans of ``base_kinds``.

    These kinds do not depend on a score threshold, so their counts and digest can be compared across runs.
    """

    def count_spans(kind: str) -> Column:
        return size(filter_spans_by_kind("spans", kind)).cast("long").alias(f"n_{kind}")

    digest = sha2(format_spans(filter_spans_by_kind("spans", *base_kinds)), 256)
    return detections.select(
        "doc_id",
        *map(count_spans, base_kinds),
        digest.alias("base_sha256"),
        format_spans("spans").alias("spans"),
        col("spans.score").alias("scores"),
    )
