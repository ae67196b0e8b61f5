"""Build a vocabulary with ids in descending frequency order, and encode texts as lists of ids.

A word is a run of characters other than ASCII whitespace, with ``A`` to ``Z`` lowercased, and is
identified by its 64-bit fingerprint. Every text is terminated by one end token.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    inline,
    monotonically_increasing_id,
    struct,
)
from pyspark.sql.types import StructType

from gristline.llm.hashing import FingerprintTable, split_words
from gristline.llm.ragged import (
    flat_varints,
    lengths_to_offsets,
    split_by_budget,
    run_offsets,
    varint_cells,
)
from gristline.llm.tasks import Batches, WorkerLocal, prepare_for_python_tasks
from gristline.operators.joins import skew_aware_join
from gristline.operators.ordering import with_row_index
from gristline.sources.storage import (
    checkpoint,
    materialize,
    read_document,
    scratch_scope,
    store,
    write_document,
)

UNKNOWN, END, FIRST_WORD = 0, 1, 2

# Maximum number of frequent words to broadcast, at eight bytes each. The rest use a join.
COMMON_WORDS = 1_000_000
# Number of bytes of encoded text to decode at a time.
_BYTES_PER_STEP = 2**20
# Per-text operations use smaller chunks that fit in the CPU cache.
_CPU_CACHE_BYTES = 2**18


def split_batches(
    batches: Batches, col_name: str, byte_budget: int = _BYTES_PER_STEP
) -> Batches:
    """Split batches by the byte size of ``col_name`` so each slice is small enough to decode."""
    for batch in batches:
        sizes = pc.binary_length(batch[col_name]).fill_null(0).to_numpy()
        for start, end in split_by_budget(sizes, byte_budget):
            yield batch.slice(start, end - start)


class Frequencies:
    """The frequency of each token id in the training data.

    Ids are ordered by count, so it is enough to store the number of words with each count. A corpus
    of N tokens has fewer than ``sqrt(2 * N)`` distinct counts, regardless of vocabulary size.
    """

    def __init__(self, n_texts: int, counts: list[int], n_words: list[int]) -> None:
        self._counts = np.array([0, n_texts, *counts], np.int64)
        n_ids = np.array([1, 1, *n_words], np.int64)
        self._ends = np.cumsum(n_ids)
        self.n_tokens = int(self._counts @ n_ids)
        self.n_types = int(n_ids[self._counts > 0].sum())
        # Precompute counts for low ids, which cover most tokens. The rest share a few small counts.
        self._n_listed = int(min(self._ends[-1], COMMON_WORDS))
        self._listed = self._search(np.arange(self._n_listed))

    def count(self, ids: np.ndarray) -> np.ndarray:
        """Return the training count of each id."""
        counts = self._listed.take(ids, mode="clip")
        rare_idx = np.flatnonzero(ids >= self._n_listed)
        counts[rare_idx] = self._search(ids[rare_idx])
        return counts

    def chance(self, counts: np.ndarray) -> np.ndarray:
        """Return the add-one smoothed probability for each count. Unknown words share one type."""
        return (counts + 1) / (self.n_tokens + self.n_types + 1)

    def _search(self, ids: np.ndarray) -> np.ndarray:
        return self._counts[np.searchsorted(self._ends, ids, "right")]


def _count_words(batches: Batches) -> Batches:
    for batch in filter(len, batches):
        chunks = split_batches(iter([batch]), "text", _CPU_CACHE_BYTES)
        words = np.concatenate(
            [split_words(chunk["text"]).hashes for chunk in chunks]
        ).view(np.int64)
        words.sort()
        runs = run_offsets(words)
        yield pa.record_batch({"word": words[runs[:-1]], "count": np.diff(runs)})


def _build_lookup_table(common_words: np.ndarray) -> FingerprintTable:
    table = FingerprintTable.with_room(len(common_words))
    table.put(common_words.view(np.uint64), FIRST_WORD + np.arange(len(common_words)))
    return table


@dataclass(frozen=True)
class Lexicon:
    """A vocabulary table mapping ``word`` to ``id``, with the count summary for ``Frequencies``."""

    words: DataFrame
    summary: tuple[int, list[int], list[int]]

    @classmethod
    def count(cls, documents: DataFrame, folder: str) -> Lexicon:
        """Count the words in all documents, assign ids, and save the lexicon under ``folder``."""
        texts = documents.select("text")
        with scratch_scope():
            partial_counts = prepare_for_python_tasks(texts).mapInArrow(
                _count_words, "word long, count long"
            )
            counts = materialize(
                partial_counts.groupBy("word").agg(F.sum("count").alias("count"))
            )
            histogram = sorted(
                counts.groupBy("count").agg(F.count("*")).collect(), reverse=True
            )
            summary = (
                texts.count(),
                [count for count, _ in histogram],
                [n for _, n in histogram],
            )
            ranked = with_row_index(
                counts, [-col("count"), "word"], n_rows=sum(summary[2])
            )
            word_ids = ranked.select("word", (col("position") + FIRST_WORD).alias("id"))
            words = store(word_ids, f"{folder}/words")
        write_document(documents.sparkSession, f"{folder}/counts.json", summary)
        return cls(words, summary)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Lexicon:
        """Load a lexicon that ``count`` saved under ``folder``."""
        summary = tuple(read_document(spark, f"{folder}/counts.json"))
        return cls(spark.read.parquet(f"{folder}/words"), summary)

    def encode(self, texts: DataFrame, n_common: int = COMMON_WORDS) -> DataFrame:
        """Encode each ``text`` as varints in ``ids``, passing through its ``label`` of any type.

        Also adds a unique ``row`` id, ``n_tokens``, ``n_known`` (the number of tokens seen in
        training), and ``unigram_score`` (the sum of the tokens' log10 unigram probabilities).
        """
        frequencies = WorkerLocal(texts.sparkSession, Frequencies, *self.summary)

        def fill_rare_ids_and_score(batches: Batches) -> Batches:
            for batch in split_batches(batches, "ids", _CPU_CACHE_BYTES):
                ids, offsets = flat_varints(batch["ids"])
                matches = batch["found"].flatten()
                n_matches = batch["found"].value_lengths().fill_null(0).to_numpy()
                positions = (
                    np.repeat(offsets[:-1], n_matches) + matches.field("at").to_numpy()
                )
                ids[positions] = matches.field("id").to_numpy()
                counts = frequencies.get().count(ids)
                scores = np.log10(frequencies.get().chance(counts))
                yield pa.record_batch(
                    {
                        "label": batch["label"],
                        "ids": varint_cells(ids, offsets),
                        "n_tokens": np.diff(offsets),
                        "n_known": np.add.reduceat(
                            counts > 0, offsets[:-1], dtype=np.int64
                        ),
                        "unigram_score": np.add.reduceat(scores, offsets[:-1]),
                    }
                )

        # A word that occurs only once is cheaper to join than to broadcast to every worker.
        n_recurring = sum(n for count, n in zip(*self.summary[1:]) if count > 1)
        is_common = col("id") < FIRST_WORD + min(n_common, n_recurring)
        with scratch_scope():
            partially_encoded = materialize(
                _with_common_ids(texts, self.words.filter(is_common))
            )
            rare_words = partially_encoded.select("row", inline("rare"))
            rare_ids = skew_aware_join(
                rare_words, self.words.filter(~is_common), ["word"]
            )
            matches = rare_ids.groupBy("row").agg(
                collect_list(struct("at", "id")).alias("found")
            )
            joined = partially_encoded.join(matches, "row", "left").select(
                "label", "ids", "found"
            )
            fields_ddl = "ids binary, n_tokens long, n_known long, unigram_score double"
            encoded = joined.mapInArrow(
                fill_rare_ids_and_score, _labelled_schema(texts, fields_ddl)
            )
            return checkpoint(encoded.withColumn("row", monotonically_increasing_id()))


def _labelled_schema(texts: DataFrame, fields_ddl: str) -> StructType:
    return StructType(
        [texts.schema.toNullable()["label"], *StructType.fromDDL(fields_ddl)]
    )


def _with_common_ids(texts: DataFrame, common_df: DataFrame) -> DataFrame:
    """Encode common words into ``ids``. Other words stay ``UNKNOWN`` and are listed in ``rare``."""
    sorted_words = common_df.toArrow().sort_by("id")["word"].to_numpy()
    table = WorkerLocal(texts.sparkSession, _build_lookup_table, sorted_words)

    def look_up_ids(batches: Batches) -> Batches:
        for batch in split_batches(batches, "text", _CPU_CACHE_BYTES):
            words = split_words(batch["text"])
            ids = table.get().get(words.hashes)
            rare_idx = np.flatnonzero(ids == UNKNOWN)
            rare_offsets = np.searchsorted(rare_idx, words.offsets)
            positions = (
                rare_idx - np.repeat(words.offsets[:-1], np.diff(rare_offsets))
            ).astype(np.int32)
            rare_fields = [positions, words.hashes[rare_idx].view(np.int64)]
            terminated_ids = np.insert(ids, words.offsets[1:], END)
            yield pa.record_batch(
                {
                    "label": batch["label"],
                    "ids": varint_cells(
                        terminated_ids, lengths_to_offsets(np.diff(words.offsets) + 1)
                    ),
                    "rare": pa.ListArray.from_arrays(
                        rare_offsets,
                        pa.StructArray.from_arrays(rare_fields, ["at", "word"]),
                    ),
                }
            )

    schema = _labelled_schema(
        texts, "ids binary, rare array<struct<at: int, word: long>>"
    )
    partially_encoded = prepare_for_python_tasks(texts).mapInArrow(look_up_ids, schema)
    return partially_encoded.withColumn("row", monotonically_increasing_id())
