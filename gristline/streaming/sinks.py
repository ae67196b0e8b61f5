"""Idempotent Parquet sinks that apply each micro-batch exactly once, even if it is replayed."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, expr, lit, month, pmod, year, zeroifnull
from pyspark.sql.types import StructType

from gristline.operators.joins import skew_aware_join, fits_broadcast
from gristline.sources.storage import (
    exists,
    is_write_complete,
    resolve_hadoop_path,
    materialize,
    store,
)
from gristline.sources.tables import as_schema, create_local_table, read_or_empty

MAX_PARTS = 4_096
IDS_PER_PART = 10_000_000
BATCHES_PER_COMPACTION = 16


def append_batch(
    rows: DataFrame, table: str, batch_id: int, file_format: str = "parquet"
) -> None:
    """Append a micro-batch to a table as its own partition, which a retry overwrites."""
    rows.write.save(f"{table}/delivery={batch_id}", file_format, mode="overwrite")


def overwrite_partitions(
    rows: DataFrame, table: str, partition_by: Sequence[str]
) -> None:
    """Overwrite only the partitions present in ``rows`` (dynamic partition overwrite)."""
    writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(*partition_by).parquet(table)


def sum_by_key(
    keys: Sequence[str], counts: Sequence[str]
) -> Callable[[DataFrame], DataFrame]:
    """Return a merge function that sums the ``counts`` columns per key."""
    return lambda rows: rows.groupBy(*keys).agg(
        *[F.sum(name).alias(name) for name in counts]
    )


def id_range_partition(key: str) -> Column:
    """Return a range partition expression that co-locates sequentially issued integer ids."""
    return expr(f"{key} DIV {IDS_PER_PART}")


def month_partition(time: str) -> Column:
    """Return a monthly partition expression for a date or timestamp column."""
    return year(time) * 12 + month(time)


def _part(locality: Column) -> Column:
    return pmod(zeroifnull(locality), lit(MAX_PARTS)).cast("int")


def _read_affected_partitions(
    table: str, schema: StructType | str, batch_df: DataFrame, partition_expr: Column
) -> DataFrame:
    """Read the partitions affected by a batch, without listing any other partitions."""
    spark = batch_df.sparkSession
    partition_ids = (
        batch_df.agg(collect_set(partition_expr)).collect()[0][0]
        if exists(spark, table)
        else []
    )
    paths = [
        path
        for partition_id in partition_ids
        if exists(spark, path := f"{table}/part={partition_id}")
    ]
    if not paths:
        return create_local_table(spark, [], schema)
    stored_df = spark.read.schema(schema).option("basePath", table).parquet(*paths)
    return stored_df.drop("part")


@dataclass
class KeyedTable:
    """An upsert target with one row per key, stored in ``<folder>/current``.

    ``merge`` reduces the union of existing and new rows to one row per key. ``locality`` is the
    partition expression: it should map keys that change together to the same number, such as a
    month or an id range. Only the partitions affected by a batch are read and rewritten.

    Merged partitions are written to a staging folder and then copied into the table. A retry
    reuses the staged data and repeats only the copy, so no rows are lost or double-counted.
    """

    folder: str
    schema: StructType | str
    merge: Callable[[DataFrame], DataFrame]
    locality: Column
    _last_staged: str | None = field(default=None, init=False)

    @property
    def part(self) -> Column:
        """The expression that computes a row's partition id."""
        return _part(self.locality)

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the current contents of the table."""
        return read_or_empty(spark, f"{self.folder}/current", self.schema)

    def upsert(self, changes_df: DataFrame, batch_id: int) -> DataFrame:
        """Merge a micro-batch's changes and return all rows of the rewritten partitions."""
        spark = changes_df.sparkSession
        current_path = f"{self.folder}/current"
        staging_path = f"{self.folder}/staged/{batch_id}"
        if not is_write_complete(spark, staging_path):
            stored_df = _read_affected_partitions(
                current_path, self.schema, changes_df, self.part
            )
            merged_df = self.merge(
                stored_df.unionByName(changes_df, allowMissingColumns=True)
            )
            output_df = merged_df.to(as_schema(self.schema)).withColumn(
                "part", self.part
            )
            store(output_df.hint("rebalance", "part"), staging_path)
            self._discard_last_staged(spark)
            self._last_staged = staging_path

        staged_df = spark.read.schema(self.schema).parquet(staging_path)
        overwrite_partitions(
            staged_df.withColumn("part", self.part), current_path, ["part"]
        )
        return staged_df

    def _discard_last_staged(self, spark: SparkSession) -> None:
        """Delete this run's staged data for the previous batch, which can no longer be replayed."""
        if self._last_staged:
            fs, hadoop_path = resolve_hadoop_path(spark, self._last_staged)
            fs.delete(hadoop_path, True)


class IdDeduplicator:
    """Deduplicates a stream by integer id, no matter how late or how often duplicates arrive.

    Ids can't be expired by a watermark, so Spark's state store would grow without bound on the
    executors. Seen ids are stored in tables instead. Each batch writes its new ids to one slot of
    a ring buffer. Before the buffer wraps around, the slots are compacted into a table partitioned
    by id range, from which a batch reads only the partitions it needs. This keeps the file count
    from growing with the number of batches.
    """

    def __init__(
        self, folder: str, key: str, n_slots: int = BATCHES_PER_COMPACTION
    ) -> None:
        self._key = key
        self._n_slots = n_slots
        self._ring = f"{folder}/recent"
        schema = f"{key} bigint, delivery bigint"
        self._older = KeyedTable(folder, schema, lambda df: df, id_range_partition(key))

    def first_deliveries(self, rows: DataFrame, batch_id: int) -> DataFrame:
        """Return one row per previously unseen id. Rows that share an id must be identical."""
        spark = rows.sparkSession
        compacted_table = self._older
        slot = batch_id % self._n_slots
        batch_df = materialize(rows.dropDuplicates([self._key]))
        if batch_id and not slot:
            compacted_table.upsert(self._recent(spark, self._n_slots), batch_id)

        stored_df = _read_affected_partitions(
            f"{compacted_table.folder}/current",
            compacted_table.schema,
            batch_df,
            compacted_table.part,
        )
        seen_ids_df = stored_df.unionByName(self._recent(spark, slot)).select(self._key)
        if not fits_broadcast(seen_ids_df):
            # Duplicate ids are rare, so finding them first avoids shuffling the full rows again.
            seen_ids_df = skew_aware_join(
                batch_df.select(self._key), seen_ids_df, [self._key], "left_semi"
            )
            seen_ids_df = materialize(seen_ids_df)
        new_rows_df = skew_aware_join(batch_df, seen_ids_df, [self._key], "left_anti")
        new_ids_df = new_rows_df.select(
            self._key, lit(batch_id).cast("bigint").alias("delivery")
        )
        store(new_ids_df.hint("rebalance"), f"{self._ring}/{slot}")
        return new_rows_df

    def _recent(self, spark: SparkSession, n_slots: int) -> DataFrame:
        slot_paths = [f"{self._ring}/{slot}" for slot in range(n_slots)]
        if not slot_paths:
            return create_local_table(spark, [], self._older.schema)
        return spark.read.schema(self._older.schema).parquet(*slot_paths)
