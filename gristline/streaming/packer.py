"""Streaming sequence packing, with each shard's partial token block carried to the next batch."""

from __future__ import annotations

from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, size, when

from gristline.functions.columns import array_literal
from gristline.operators.cleaning import union_by_name
from gristline.operators.ordering import with_running_totals
from gristline.operators.packing import (
    split_into_segments,
    shard_round_robin,
    assemble_blocks,
    pad_sequences,
)
from gristline.operators.tokenizing import WordEncoder
from gristline.sources.storage import (
    exists,
    materialize,
    read_document,
    store,
    write_document,
)
from gristline.sources.tables import read_or_empty

_BLOCK_SCHEMA = "shard int, block_no bigint, input_ids array<int>"


@dataclass(frozen=True)
class _Progress:
    """Cumulative packing state after a micro-batch."""

    batch_id: int
    n_documents: int
    last_key: int | None
    shard_tokens: list[int]


@dataclass(frozen=True)
class StreamPacker:
    """Shards documents round-robin in key order and incrementally writes full token blocks.

    There are only a few shards, so keyed streaming state would route all of a shard's text through
    a single task. Instead, each micro-batch is packed in parallel using running totals, and each
    shard carries only a token count and one partial block to the next batch.
    """

    folder: str
    encoder: WordEncoder
    key: str = "doc_id"
    n_shards: int = 4
    block_size: int = 128

    def pack(self, documents_df: DataFrame, batch_id: int) -> None:
        """Pack a micro-batch, starting from the previous batch's state so retries are idempotent."""
        spark, key = documents_df.sparkSession, self.key
        prev_state = self._progress(spark, str(batch_id - 1))
        encoded_df = self.encoder.encode(documents_df, key)
        lengths_df = encoded_df.select(key, "n_tokens")
        sharded_df = materialize(
            shard_round_robin(
                lengths_df, key, self.n_shards, first_index=prev_state.n_documents
            )
        )
        new_state = self._advance(prev_state, sharded_df, batch_id)

        n_new_docs = new_state.n_documents - prev_state.n_documents
        sum_columns = {"offset": col("n_tokens")}
        offsets_df = with_running_totals(
            sharded_df, [key], sum_columns, ["shard"], n_new_docs
        )
        base_offset = array_literal(prev_state.shard_tokens, "array<bigint>")[
            col("shard")
        ]
        offsets_df = offsets_df.select(
            key, "shard", (col("offset") + base_offset).alias("offset")
        )
        carryover_df = self._leftover(spark, prev_state).selectExpr(
            "shard", f"block_no * {self.block_size} AS offset", "input_ids"
        )
        sequences_df = union_by_name([encoded_df.join(offsets_df, key), carryover_df])
        blocks_df = assemble_blocks(
            split_into_segments(sequences_df, [key, "shard"], self.block_size),
            key,
            ["shard"],
        )
        fill_status = when(size("input_ids") == self.block_size, "full").otherwise(
            "open"
        )
        blocks_df = blocks_df.drop("first_key").withColumn("fill", fill_status)
        store(
            blocks_df,
            f"{self.folder}/blocks/delivery={batch_id}",
            partition_by=["fill"],
        )
        for name in (str(batch_id), "latest"):
            write_document(
                spark, f"{self.folder}/progress/{name}.json", asdict(new_state)
            )

    def blocks(self, spark: SparkSession, stream_ended: bool) -> DataFrame:
        """Return all full blocks, plus each shard's padded partial block if ``stream_ended``."""
        stored_df = read_or_empty(
            spark, f"{self.folder}/blocks", f"{_BLOCK_SCHEMA}, fill string"
        )
        blocks_df = stored_df.filter("fill = 'full'").drop("fill")
        if stream_ended:
            blocks_df = blocks_df.unionByName(
                self._leftover(spark, self._progress(spark, "latest"))
            )
        return pad_sequences(blocks_df, self.block_size)

    def _progress(self, spark: SparkSession, name: str) -> _Progress:
        path = f"{self.folder}/progress/{name}.json"
        if name == "-1" or (name == "latest" and not exists(spark, path)):
            return _Progress(-1, 0, None, [0] * self.n_shards)
        return _Progress(**read_document(spark, path))

    def _leftover(self, spark: SparkSession, state: _Progress) -> DataFrame:
        path = f"{self.folder}/blocks/delivery={state.batch_id}/fill=open"
        return read_or_empty(spark, path, _BLOCK_SCHEMA)

    def _advance(
        self, prev_state: _Progress, sharded_df: DataFrame, batch_id: int
    ) -> _Progress:
        shard_stats_df = sharded_df.groupBy("shard").agg(
            count("*"), F.sum("n_tokens"), F.min(self.key), F.max(self.key)
        )
        n_documents = prev_state.n_documents
        last_key = prev_state.last_key
        shard_tokens = [*prev_state.shard_tokens]
        for shard, n_new_docs, n_tokens, min_key, max_key in shard_stats_df.collect():
            if prev_state.last_key is not None and min_key <= prev_state.last_key:
                raise ValueError(
                    f"Document {min_key} arrived after document {prev_state.last_key}"
                )
            n_documents += n_new_docs
            shard_tokens[shard] += n_tokens
            last_key = max_key if last_key is None else max(last_key, max_key)
        return _Progress(batch_id, n_documents, last_key, shard_tokens)
