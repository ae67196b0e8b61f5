"""Training and scoring for a smoothed trigram language model stored as Elias-Fano tries.

A single shuffle partitions the trigrams into shards (see ``smoothing``). Each shard is a file
containing a trie of reversed n-grams and their quantised values. Scoring routes each token to its
shard, which the task memory-maps, and sums the lookup results per text. Each shuffled row is a
varint-encoded payload holding all the data from one batch of texts for one shard.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, least, lit, pmod, struct

from gristline.llm.elias_fano import Trie
from gristline.llm.hashing import assign_buckets
from gristline.llm.lexicon import END, Frequencies, Lexicon, split_batches
from gristline.llm.ragged import (
    flat_varints,
    parent_indices,
    run_offsets,
    radix_argsort,
    varint_cells,
)
from gristline.llm.smoothing import LEAST_VALUE, VALUE_STEP, Smoothing, hash_pairs
from gristline.llm.tasks import (
    Batches,
    WorkerLocal,
    make_record_batch,
    group_by_bucket,
    choose_bucket_count,
    releasing_shuffles,
)
from gristline.sources.storage import (
    checkpoint,
    resolve_hadoop_path,
    resolve_output_folder,
    read_document,
    store,
    write_document,
)

TOKENS_PER_SHARD = 600_000
# Scoring runs in this many rounds, each on a subset of the texts, to reduce peak shuffle storage.
SCORING_ROUNDS = 2

# Maximum number of hot pairs to broadcast, at 16 bytes each.
MAX_HOT_PAIRS = 2_000_000

_SAMPLES_PER_SHARD = 100
_SHARDS_PER_FOLDER = 4_096


def _downcast_integers(values: np.ndarray) -> np.ndarray:
    """Downcast non-negative integers to int32 if they all fit, halving memory traffic."""
    return (
        values.astype(np.int32, order="C") if values.max(initial=0) < 2**31 else values
    )


def _extract_trigrams(encoded_ids: pa.Array) -> tuple[list[np.ndarray], np.ndarray]:
    """Return each token with its two preceding tokens, and the length of each text."""
    word, offsets = flat_varints(encoded_ids)
    word = _downcast_integers(word)
    # Every text ends with the end token, which doubles as the start marker for the next text.
    prev1 = np.roll(word, 1)
    prev2 = np.where(prev1 == END, END, np.roll(word, 2))
    return [word, prev1, prev2], np.diff(offsets)


def _count_pairs(encoded: DataFrame, candidates: Broadcast | None = None) -> DataFrame:
    def count_per_batch(batches: Batches) -> Batches:
        for batch in split_batches(batches, "ids"):
            (word, prev1, _), _ = _extract_trigrams(batch["ids"])
            pairs = pa.array(hash_pairs(word, prev1).view(np.int64))
            pairs = (
                pairs.filter(pc.is_in(pairs, candidates.value)) if candidates else pairs
            )
            yield pa.record_batch(pc.value_counts(pairs).flatten(), ["pair", "count"])

    partial_counts = encoded.select("ids").mapInArrow(
        count_per_batch, "pair long, count long"
    )
    return partial_counts.groupBy("pair").agg(F.sum("count").alias("count"))


def _find_hot_pairs(encoded: DataFrame, tokens_per_shard: int) -> DataFrame:
    """Return the exact ``count`` of each ``pair`` estimated from a sample to fill a whole shard.

    Sampling only affects which shard a trigram is assigned to, never the scores.
    """
    fraction = min(1.0, _SAMPLES_PER_SHARD / tokens_per_shard)
    sampled = _count_pairs(encoded.sample(fraction, seed=0))
    hot_pairs = sampled.filter(col("count") >= fraction * tokens_per_shard).orderBy(
        desc("count")
    )
    pairs = hot_pairs.limit(MAX_HOT_PAIRS).toArrow()["pair"].combine_chunks()
    if not len(pairs):
        return sampled.limit(0)
    return _count_pairs(encoded, encoded.sparkSession.sparkContext.broadcast(pairs))


def _pack_by_shard(
    columns: list[np.ndarray], shards: np.ndarray
) -> dict[str, np.ndarray | pa.Array]:
    """Pack integer rows, already sorted by shard, into one varint payload per shard."""
    offsets = run_offsets(shards)
    payloads = varint_cells(np.column_stack(columns).ravel(), len(columns) * offsets)
    return {"bucket": shards[offsets[:-1]], "grams": payloads}


def _unpack_payloads(payloads: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Decode payloads into four integer columns and the row offsets of each payload."""
    values, offsets = flat_varints(payloads["grams"])
    return _downcast_integers(values.reshape(-1, 4).T), offsets // 4


def _merge_trigram_counts(partial_counts: list[np.ndarray]) -> np.ndarray:
    """Sort the trigrams and sum the counts of duplicates."""
    *trigrams, counts = map(np.concatenate, zip(*partial_counts))
    order = radix_argsort(*trigrams)
    trigrams = [ids[order] for ids in trigrams]
    run_starts = run_offsets(*trigrams)[:-1]
    sums = np.add.reduceat(counts[order], run_starts, dtype=np.int64)
    return np.vstack([*(ids[run_starts] for ids in trigrams), sums])


def _qualify_uri(spark: SparkSession, folder: str) -> str:
    file_system, path = resolve_hadoop_path(spark, folder)
    return file_system.makeQualified(path).toUri().toASCIIString()


def _shard_path(folder_uri: str, shard: int) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(
        f"{folder_uri}/{shard // _SHARDS_PER_FOLDER}/{shard}.trie"
    )


def _write_shard(folder_uri: str, shard: int, content: bytes) -> None:
    """Write a shard to a temporary file and move it into place.

    The write is idempotent: all task attempts produce the same content, so any may finish last.
    """
    file_system, path = _shard_path(folder_uri, shard)
    file_system.create_dir(path.rpartition("/")[0])
    with file_system.open_output_stream(
        temp_path := f"{path}.{uuid.uuid4().hex}"
    ) as file:
        file.write(content)
    file_system.move(temp_path, path)


def _open_shard(folder_uri: str, shard: int) -> Trie | None:
    """Memory-map a locally mounted shard, or read a remote one. Return None if it is empty."""
    file_system, path = _shard_path(folder_uri, shard)
    is_local = isinstance(file_system, LocalFileSystem)
    with pa.memory_map(path) if is_local else file_system.open_input_file(path) as file:
        return Trie(np.frombuffer(file.read_buffer(), "<u8")) if file.size() else None


def _write_shards(
    encoded: DataFrame, smoothing: WorkerLocal, folder: str, n_shards: int
) -> int:
    """Build and write the shards, and return their total size in bytes."""
    spark = encoded.sparkSession
    schema = "bucket int, grams binary"
    folder_uri = _qualify_uri(spark, folder)

    def partition_trigrams(batches: Batches) -> Batches:
        for batch in split_batches(batches, "ids"):
            trigrams, _ = _extract_trigrams(batch["ids"])
            hashes = smoothing.get().shard_hashes(trigrams)
            # Sort by shard and group most duplicates for a map-side combine. The remaining
            # duplicates are merged when the shard is built.
            order = radix_argsort(hashes >> 32, trigrams[2] & 2**10 - 1)
            trigrams = [ids[order] for ids in trigrams]
            runs = run_offsets(*trigrams)
            trigram_counts = [
                *(ids[runs[:-1]] for ids in trigrams),
                _downcast_integers(np.diff(runs)),
            ]
            yield make_record_batch(
                _pack_by_shard(
                    trigram_counts, assign_buckets(hashes[order[runs[:-1]]], n_shards)
                )
            )

    def build_shard(payloads: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partial_counts = []
        for batch in split_batches(payloads, "grams"):
            partial_counts.append(_unpack_payloads(batch)[0])
            sizes = [part.shape[1] for part in partial_counts]
            if sum(sizes[1:]) > sizes[0] + TOKENS_PER_SHARD:
                partial_counts = [_merge_trigram_counts(partial_counts)]
        trigram_counts = _merge_trigram_counts(partial_counts)
        content = (
            smoothing.get().encode_shard(trigram_counts).tobytes()
            if trigram_counts.size
            else b""
        )
        _write_shard(folder_uri, batch["bucket"][0].as_py(), content)
        yield make_record_batch({"size": [len(content)]})

    # Write a file for every shard so that a missing shard can't be mistaken for an empty one.
    empty_payloads = spark.range(n_shards).select(col("id").cast("int"), lit(b""))
    payloads = (
        encoded.select("ids")
        .mapInArrow(partition_trigrams, schema)
        .union(empty_payloads)
    )
    shard_sizes = group_by_bucket(payloads, n_shards).applyInArrow(
        build_shard, "size long"
    )
    return shard_sizes.agg(F.sum("size")).first()[0]


def _split_by_shard(batches: Batches) -> Iterator[tuple[int, pa.RecordBatch]]:
    for batch in split_batches(batches, "grams"):
        shards = batch["bucket"].to_numpy()
        for start, end in pairwise(run_offsets(shards)):
            yield int(shards[start]), batch.slice(start, end - start)


def _label_texts(documents: DataFrame, **extra_fields: Column) -> DataFrame:
    label = struct(
        "doc_id", *[value.alias(name) for name, value in extra_fields.items()]
    )
    return documents.select(label.alias("label"), "text")


@dataclass(frozen=True)
class TrigramModel:
    """A trigram language model persisted in a folder on shared storage."""

    lexicon: Lexicon
    shards_folder: str
    n_shards: int

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        folder: str | None = None,
        tokens_per_shard: int = TOKENS_PER_SHARD,
    ) -> TrigramModel:
        """Train on all rows. Without a folder, the model only lasts until the application ends."""
        return cls._fit(documents, lit(True), folder, tokens_per_shard)[0]

    @classmethod
    def fit_and_score(
        cls,
        documents: DataFrame,
        train_filter: Column,
        folder: str | None = None,
        tokens_per_shard: int = TOKENS_PER_SHARD,
    ) -> tuple[TrigramModel, DataFrame]:
        """Train on rows matching ``train_filter`` and ``score`` all rows, encoding them only once.

        The added ``learned`` column flags the training rows. A null filter result counts as false.
        """
        model, encoded = cls._fit(documents, train_filter, folder, tokens_per_shard)
        return model, model._score(encoded)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> TrigramModel:
        """Load a previously fitted model from ``folder``."""
        manifest = read_document(spark, f"{folder}/shards.json")
        return cls(
            Lexicon.load(spark, folder),
            f"{folder}/{manifest['folder']}",
            manifest["count"],
        )

    @property
    def n_tokens(self) -> int:
        """The number of tokens in the training data."""
        return Frequencies(*self.lexicon.summary).n_tokens

    def score(self, documents: DataFrame) -> DataFrame:
        """Return each row's ``doc_id``, ``n_tokens`` and log10 probability as ``score``.

        ``n_known`` counts the tokens seen in training, and ``unigram_score`` ignores context. A
        null or empty text is scored as a single end token. Ids may be duplicated or null. A model
        trained on no rows scores every text as 0.
        """
        with releasing_shuffles(documents.sparkSession):
            encoded = self.lexicon.encode(_label_texts(documents))
        return self._score(encoded)

    @classmethod
    def _fit(
        cls,
        documents: DataFrame,
        train_filter: Column,
        folder: str | None,
        tokens_per_shard: int,
    ) -> tuple[TrigramModel, DataFrame]:
        spark = documents.sparkSession
        is_train = coalesce(train_filter, lit(False))
        folder = resolve_output_folder(spark, folder)
        with releasing_shuffles(spark):
            lexicon = Lexicon.count(documents.filter(is_train), folder)
            encoded = lexicon.encode(_label_texts(documents, learned=is_train))
            n_tokens = Frequencies(*lexicon.summary).n_tokens
            n_shards = choose_bucket_count(spark, n_tokens, tokens_per_shard)
            subfolder = f"shards-{uuid.uuid4().hex}"
            model = cls(lexicon, f"{folder}/{subfolder}", n_shards)
            train_df = encoded.filter("label.learned")
            store(
                _find_hot_pairs(train_df, tokens_per_shard),
                f"{model.shards_folder}/hot_pairs",
            )
            n_bytes = _write_shards(
                train_df, model._smoothing(), model.shards_folder, n_shards
            )
        manifest = {"folder": subfolder, "count": n_shards, "bytes": n_bytes}
        write_document(spark, f"{folder}/shards.json", manifest)
        return model, encoded

    def _smoothing(self) -> WorkerLocal:
        spark = self.lexicon.words.sparkSession
        hot_pairs = spark.read.parquet(f"{self.shards_folder}/hot_pairs").toArrow()
        return WorkerLocal(
            spark, Smoothing, self.lexicon.summary, *map(np.asarray, hot_pairs.columns)
        )

    def _score(self, encoded: DataFrame) -> DataFrame:
        round_id = pmod("row", lit(SCORING_ROUNDS))
        smoothing = self._smoothing()
        with releasing_shuffles(encoded.sparkSession):
            subsets = [encoded.filter(round_id == i) for i in range(SCORING_ROUNDS)]
            totals = [
                checkpoint(self._total_values(subset, smoothing)) for subset in subsets
            ]
        quantised_score = col("total") + round(LEAST_VALUE / VALUE_STEP) * col(
            "n_tokens"
        )
        # Clamp the log probability at 0 so that rounding can't produce a probability above 1.
        score = least(quantised_score * VALUE_STEP, lit(0.0)).alias("score")
        scored = encoded.join(reduce(DataFrame.union, totals), "row")
        return scored.select("label.*", "n_tokens", "n_known", "unigram_score", score)

    def _total_values(self, encoded: DataFrame, smoothing: WorkerLocal) -> DataFrame:
        """Sum quantised values into a ``total`` per ``row``. Integer sums are order-independent."""
        folder_uri = _qualify_uri(encoded.sparkSession, self.shards_folder)
        n_shards = self.n_shards

        def build_requests(batches: Batches) -> Batches:
            for batch in split_batches(batches, "ids"):
                (trigrams, lengths), row_ids = (
                    _extract_trigrams(batch["ids"]),
                    batch["row"].to_numpy(),
                )
                shards = assign_buckets(
                    smoothing.get().shard_hashes(trigrams), n_shards
                )
                order = np.argsort(
                    shards.astype(np.min_scalar_type(n_shards)), stable=True
                )
                row_deltas = np.repeat(
                    _downcast_integers(row_ids - row_ids.min()), lengths
                )
                columns = [column[order] for column in (*trigrams, row_deltas)]
                yield make_record_batch(
                    {
                        **_pack_by_shard(columns, shards[order]),
                        "first_row": int(row_ids.min()),
                    }
                )

        def look_up_values(batches: Batches) -> Batches:
            current_shard, trie = None, None
            for shard, payloads in _split_by_shard(batches):
                if shard != current_shard:
                    current_shard = shard
                    trie = _open_shard(folder_uri, shard)
                (*trigrams, row_deltas), offsets = _unpack_payloads(payloads)
                values = smoothing.get().values(trie, trigrams)
                runs = run_offsets(row_deltas, parent_indices(np.diff(offsets)))
                sums = np.column_stack(
                    [row_deltas[runs[:-1]], np.add.reduceat(values, runs[:-1])]
                )
                packed_sums = varint_cells(
                    sums.ravel(), 2 * np.searchsorted(runs, offsets)
                )
                yield make_record_batch(
                    {"first_row": payloads["first_row"], "sums": packed_sums}
                )

        def sum_by_row(payloads: pa.Table) -> pa.Table:
            row_deltas, sums = flat_varints(payloads["sums"])[0].reshape(-1, 2).T
            unique_deltas, group_ids = np.unique(row_deltas, return_inverse=True)
            totals = np.bincount(group_ids, sums).astype(np.int64)
            return pa.table(
                {
                    "row": unique_deltas + payloads["first_row"][0].as_py(),
                    "total": totals,
                }
            )

        requests = encoded.select("row", "ids").mapInArrow(
            build_requests, "bucket int, grams binary, first_row long"
        )
        # Any task can open any shard, so Spark can split a skewed shard's requests across tasks.
        rebalanced = requests.hint("rebalance", "bucket").sortWithinPartitions("bucket")
        partial_sums = rebalanced.mapInArrow(
            look_up_values, "first_row long, sums binary"
        )
        return partial_sums.groupBy("first_row").applyInArrow(
            sum_by_row, "row long, total long"
        )
