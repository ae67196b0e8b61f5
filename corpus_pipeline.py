"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the data directory.
All stages except the last preserve the input columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32, length

from gristline.llm import jaccard, packing, pii, quality, repeats
from gristline.sources.storage import resolve_output_folder, store
from gristline.sources.tables import load_table

TOKENIZER_FILE = "word_bpe_49k.json"
SEQUENCE_TOKENS = 4096
END_ID = 1


def _refresh_n_chars(docs: DataFrame) -> DataFrame:
    """Recompute ``n_chars`` from ``text`` if the column exists."""
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def drop_poor_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, including those with null or empty text."""
    return quality.filter_by_quality(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near duplicates, keeping one row with the lowest id per group."""
    return jaccard.drop_near_duplicates(docs)


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages of 50 bytes or more that also appear in a document with a lower id."""
    return _refresh_n_chars(repeats.remove_repeats(docs))


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII (addresses, numbers and secrets) with a placeholder for its type."""
    return _refresh_n_chars(pii.redact(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document segment with its token ids, checksum and sequence position."""
    segments = packing.tokenize_and_split(docs, TOKENIZER_FILE, SEQUENCE_TOKENS, END_ID)
    return packing.pack(
        segments.withColumn("ids_crc32", crc32("token_ids")), SEQUENCE_TOKENS
    )


STAGES = [
    ("quality_rules", drop_poor_documents),
    ("near_copies", drop_near_copies),
    ("repeated_passages", remove_repeated_passages),
    ("personal_data", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the packed segments.

    Each stage's output is written as Parquet under the stage name and read back by the next stage.
    """
    output_path = resolve_output_folder(spark, output_dir)
    docs = load_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir), f"{output_path}/{name}")
    return docs
