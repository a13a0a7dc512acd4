"""Build a tokenized training mix from raw documents.

Each stage is materialized as Parquet in shared storage, so losing an executor only recomputes part of one stage.
Every stage except the last preserves its input columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, size

from ratoon.llm.jaccard import drop_near_duplicates
from ratoon.llm.mixing import cycled_weights, mix_sources
from ratoon.llm.piece_model import PieceModel
from ratoon.llm.pii import redact_pii
from ratoon.llm.quality import filter_documents
from ratoon.llm.queries import PIECE_MODEL, tokenizer_file
from ratoon.llm.sentence_pieces import encode_pieces
from ratoon.sources.tables import ParquetFolder
from ratoon.workspace import materialize


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including null and empty text. The source is used as the host."""
    return filter_documents(docs)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, including repeated rows, keeping one row with the smallest id per group."""
    return drop_near_duplicates(docs)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars``. Null text stays null."""
    return redact_pii(docs).withColumn("n_chars", length("text").cast("long"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mix sources with cyclic weights 1, 2, 3 (nulls last). A document appears up to three times with the same id."""
    return mix_sources(docs, cycled_weights(docs))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each row's text with its SentencePiece ``token_ids`` and ``n_tokens``. Null text yields no tokens."""
    encoded = encode_pieces(docs, PieceModel(tokenizer_file(PIECE_MODEL)))
    return encoded.withColumn("n_tokens", size("token_ids").cast("long"))


STAGES = [
    ("quality_rules", keep_good_documents),
    ("near_duplicates", keep_one_of_each),
    ("pii", mask_personal_data),
    ("source_mix", mix_to_weights),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in ``sf_dir``."""
    docs = ParquetFolder(spark, sf_dir)["documents"]
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
