"""Report jobs, each of which applies one operator to a full table in a data directory.

Large outputs (token ids, spans, deduplicated text) are summarised as counts and digests so that
runs or implementations can be compared. Call the operators directly for the full outputs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    get,
    lit,
    octet_length,
    sha2,
    size,
    transform,
    zeroifnull,
)

from gristline.functions.arrays import count_prefix_matches
from gristline.llm import (
    bpe,
    jaccard,
    licenses,
    neighbours,
    packing,
    pii,
    quality,
    repeats,
)
from gristline.llm.chunks import TOKEN_ID_DTYPE
from gristline.llm.language_model import TrigramModel
from gristline.llm.token_counts import count_tokens
from gristline.plans import job
from gristline.sources.tables import load_table

REPORTED_METRICS = {
    "n_words": quality.n_words,
    "word_chars": quality.word_chars,
    "n_symbols": quality.n_symbols,
    "n_dup_lines": quality.n_dup_lines,
    "n_repeat_words": quality.n_repeat_words,
}


def _load_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "documents").select("doc_id", "text")


def _n_bytes(col_name: str) -> Column:
    return zeroifnull(octet_length(col_name)).cast("long")


@job
def jaccard_links(
    spark: SparkSession, data_dir: str, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Report each document's near-duplicate cluster and its number of similar documents."""
    config = jaccard.SimilarityConfig(shingle_words, threshold)
    return jaccard.find_similarity_clusters(_load_documents(spark, data_dir), config)


@job
def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's PII spans as ``kind:start:end``, with counts per high-confidence kind.

    ``base_sha256`` is the digest of the span list restricted to the four high-confidence kinds.
    """
    kinds = [recognizer.kind for recognizer in pii.HIGH_CONFIDENCE_RECOGNIZERS]

    def count_spans(kind: str) -> Column:
        return count_prefix_matches(col("spans"), lambda span: span.kind == kind).cast(
            "long"
        )

    def format_spans(spans: Column) -> Column:
        parts = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(parts, ",")

    base_spans = F.filter("spans", lambda span: span.kind.isin(kinds))
    return pii.detect_pii(_load_documents(spark, data_dir)).select(
        "doc_id",
        *[count_spans(kind).alias(f"n_{kind}") for kind in kinds],
        sha2(format_spans(base_spans), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


@job
def bpe_round_trip(
    spark: SparkSession, data_dir: str, ranks_file: str = "byte_bpe_multi_50k.tiktoken"
) -> DataFrame:
    """Encode and decode each document, and report digests of the token ids and decoded bytes."""
    return bpe.round_trip(_load_documents(spark, data_dir), ranks_file).select(
        "doc_id",
        (_n_bytes("token_ids") / TOKEN_ID_DTYPE.itemsize)
        .cast("long")
        .alias("n_tokens"),
        sha2("token_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


@job
def token_counts(
    spark: SparkSession,
    data_dir: str,
    tokenizer_file: str = "byte_bpe_50k.json",
    limit: int = 1024,
) -> DataFrame:
    """Report each document's byte and token counts, and whether it exceeds the token limit."""
    return count_tokens(_load_documents(spark, data_dir), tokenizer_file).select(
        "doc_id",
        _n_bytes("text").alias("n_bytes"),
        "n_tokens",
        (col("n_tokens") > limit).alias("over_limit"),
    )


@job
def packed_pieces(
    spark: SparkSession,
    data_dir: str,
    tokenizer_file: str = "word_bpe_49k.json",
    capacity: int = 4096,
    end_id: int = 1,
) -> DataFrame:
    """Pack all documents into sequences, and report each piece's position and token id checksum."""
    pieces = packing.tokenize_and_split(
        _load_documents(spark, data_dir), tokenizer_file, capacity, end_id
    )
    checksummed = pieces.withColumn("ids_crc32", crc32("token_ids")).drop("token_ids")
    return packing.pack(checksummed, capacity)


@job
def repeated_passages(
    spark: SparkSession, data_dir: str, length: int = 50
) -> DataFrame:
    """Report how much of each document duplicates earlier ones, with a digest of the remainder."""
    return repeats.find_repeats(
        _load_documents(spark, data_dir), repeats.WindowConfig(length)
    ).select(
        "doc_id",
        _n_bytes("text").alias("n_bytes"),
        (_n_bytes("text") - _n_bytes("kept_bytes")).alias("n_removed"),
        size("removed_spans").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


@job
def language_model_scores(
    spark: SparkSession,
    data_dir: str,
    n_folds: int = 7,
    held_out_fold: int = 2,
    model_dir: str | None = None,
) -> DataFrame:
    """Score all documents with a trigram model and a unigram baseline trained on all but one fold.

    Folds are assigned by the CRC-32 of the document id. Documents with a null id are always
    included in the training set.
    """
    fold = crc32(col("doc_id").cast("string")) % n_folds
    train_filter = ~fold.eqNullSafe(held_out_fold)
    model, scores = TrigramModel.fit_and_score(
        _load_documents(spark, data_dir), train_filter, model_dir
    )
    return scores.select(
        "doc_id",
        (~col("learned")).alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.n_tokens).cast("long").alias("train_tokens"),
        col("unigram_score").alias("base_score"),
        "score",
        F.pow(10.0, -col("score") / col("n_tokens")).alias("perplexity"),
    )


@job
def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's main quality metrics and whether it passes the quality rules.

    ``base_failed`` flags documents that are too short or too repetitive, regardless of other rules.
    """
    columns = {metric: col(name) for name, metric in REPORTED_METRICS.items()}
    base_failed = quality.TOO_SHORT.rejects(columns.get) | quality.REPETITIVE.rejects(
        columns.get
    )
    return quality.assess_quality(
        _load_documents(spark, data_dir), reported=REPORTED_METRICS
    ).select(
        "doc_id",
        *REPORTED_METRICS,
        base_failed.alias("base_failed"),
        col("rejected_by").isNull().alias("kept"),
    )


@job
def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the licences detected in each document and the span of the best match."""
    best_match = get("licenses", 0)
    return licenses.find_licenses(_load_documents(spark, data_dir)).select(
        "doc_id",
        size("licenses").cast("long").alias("n_licenses"),
        array_join("licenses.license", ",").alias("licenses"),
        *[
            best_match[name].alias(name)
            for name in ("license", "containment", "start", "end")
        ],
    )


@job
def nearest_neighbours(
    spark: SparkSession, data_dir: str, k: int = 20, query_every: int = 20
) -> DataFrame:
    """Find the k nearest neighbours of each embedding whose id is a multiple of ``query_every``."""
    embeddings = load_table(spark, data_dir, "embeddings")
    return neighbours.find_nearest_neighbours(
        embeddings.filter(col("vec_id") % query_every == 0), embeddings, k
    )
