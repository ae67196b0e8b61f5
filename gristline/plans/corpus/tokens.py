"""Tokenization, padding and sequence packing jobs for language model training."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_repeat, arrays_zip, col, inline, lit

from gristline.operators import packing, tokenizing
from gristline.plans import job
from gristline.sources.storage import materialize, resolve_output_folder, store
from gristline.sources.tables import load_table, repartition_small_scan
from gristline.streaming.arrivals import FILES_PER_BATCH, drain, read_folder_stream
from gristline.streaming.packer import StreamPacker

KEY = "doc_id"
BLOCK_SIZE = 128
BATCH_SIZE = 8
N_SHARDS = 4


def _load_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_small_scan(
        load_table(spark, data_dir, "documents").select(KEY, "text"), KEY
    )


@job
def token_vocabulary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Assign token ids by descending corpus frequency and save the mapping as ``vocabulary``."""
    vocabulary = tokenizing.build_token_vocabulary(_load_documents(spark, data_dir))
    return store(vocabulary, f"{resolve_output_folder(spark, output_dir)}/vocabulary")


def _encode_corpus(
    spark: SparkSession,
    data_dir: str,
    output: str,
    tokenizer_file: str | None,
    length: int | None = None,
) -> DataFrame:
    """Encode the corpus with the subword tokenizer, or build and save a word vocabulary to use."""
    documents = _load_documents(spark, data_dir)
    if tokenizer_file:
        return materialize(tokenizing.encode_subwords(documents, KEY, tokenizer_file))
    encoder = tokenizing.WordEncoder(token_vocabulary(spark, data_dir, output))
    return encoder.encode(documents, KEY, length)


@job
def tokenize_pad_shards(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    n_shards: int = N_SHARDS,
    batch_size: int = BATCH_SIZE,
    length: int = BLOCK_SIZE,
    tokenizer_file: str | None = None,
) -> DataFrame:
    """Write one fixed-length, labelled example per document to sorted, round-robin shards.

    Tokens are words, or subwords if a ``tokenizer.json`` file is given.
    """
    output = resolve_output_folder(spark, output_dir)
    encoded = _encode_corpus(spark, data_dir, output, tokenizer_file, length)
    labels = load_table(spark, data_dir, "labels").selectExpr(
        KEY, "int(quality) AS label"
    )
    sharded = packing.shard_round_robin(
        encoded.join(labels, KEY, "left"), KEY, n_shards, batch_size
    )
    examples = packing.pad_sequences(sharded, length).select(
        KEY, "shard", "batch_no", "input_ids", "attention_mask", "label"
    )
    return store(
        examples.sortWithinPartitions("shard", KEY), f"{output}/shards", ["shard"]
    )


@job
def pack_token_batches(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    block_size: int = BLOCK_SIZE,
    batch_size: int = BATCH_SIZE,
    tokenizer_file: str | None = None,
    pad_tail: bool = False,
) -> DataFrame:
    """Concatenate the corpus tokens, pack them into fixed-size blocks and write them in batches.

    Tokens are words, or subwords if a ``tokenizer.json`` file is given. With ``pad_tail``, the
    final partial block is padded instead of dropped.
    """
    output = resolve_output_folder(spark, output_dir)
    if tokenizer_file:
        encoded = _encode_corpus(spark, data_dir, output, tokenizer_file)
        rare_ids = None
    else:
        encoder = tokenizing.WordEncoder(token_vocabulary(spark, data_dir, output))
        encoded, rare_ids = encoder.encode_apart(_load_documents(spark, data_dir), KEY)
    batches = packing.pack_batches(
        encoded, KEY, block_size, batch_size, pad_tail, rare_ids
    )
    # Labels equal the inputs because causal language models shift them internally.
    labels = col("input_ids").alias("labels")
    labelled_batches = batches.withColumnRenamed("first_key", "first_doc_id").select(
        "*", labels
    )
    blocks = store(labelled_batches, f"{output}/batches").select(
        "batch_no", inline(arrays_zip("block_no", "first_doc_id", "input_ids"))
    )
    return blocks.select("block_no", "batch_no", "first_doc_id", "input_ids", labels)


@job
def stream_pack_tokens(
    spark: SparkSession,
    landing_dir: str,
    vocabulary_path: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    n_shards: int = N_SHARDS,
    block_size: int = BLOCK_SIZE,
    unknown_id: int | None = None,
    ended: bool = True,
) -> DataFrame:
    """Pack a stream of documents, arriving in id order, into token blocks per shard.

    Remaining tokens carry over to the next micro-batch. If ``ended`` is true, each shard's
    remainder is returned as a padded final block. Out-of-vocabulary tokens raise an error unless
    ``unknown_id`` is given.
    """
    packed_dir = f"{resolve_output_folder(spark, output_dir)}/packed"
    encoder = tokenizing.WordEncoder(spark.read.parquet(vocabulary_path), unknown_id)
    packer = StreamPacker(packed_dir, encoder, KEY, n_shards, block_size)
    documents = read_folder_stream(
        spark, landing_dir, f"{KEY} bigint, text string", files_per_batch
    )
    drain(documents, f"{packed_dir}/checkpoint", packer.pack)
    return packer.blocks(spark, ended)


@job
def subword_tokenize(
    spark: SparkSession, data_dir: str, tokenizer_file: str, length: int | None = None
) -> DataFrame:
    """Encode full documents as subword ids and attention masks using a ``tokenizer.json`` file.

    If ``length`` is given, each document is split into padded chunks of that many tokens.
    """
    examples = tokenizing.encode_subwords(
        _load_documents(spark, data_dir), KEY, tokenizer_file
    )
    if length:
        return packing.split_into_chunks(examples, length)
    return examples.withColumn("attention_mask", array_repeat(lit(1), col("n_tokens")))
