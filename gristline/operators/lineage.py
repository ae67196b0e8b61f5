"""Artifact lineage from run input and output events, and dataset fingerprints."""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count, lit, md5, xxhash64

from gristline.functions.randomness import content_hash
from gristline.operators.cleaning import union_by_name
from gristline.operators.joins import skew_aware_join, prepare_repeated_join
from gristline.sources.storage import materialize
from gristline.sources.tables import create_local_table, repartition_small_scan

READ_EVENTS = ("INPUT", "DECLARED_INPUT")
WRITE_EVENTS = ("OUTPUT", "DECLARED_OUTPUT")

# Number of search hops combined into one query plan before the result is materialised.
_HOPS_PER_PASS = 4
_MAX_UNMERGED_RESULTS = 8


class LineageGraph:
    """Graph of artifact reads and writes, built from events with ``run_id`` and ``artifact_id``."""

    def __init__(self, events: DataFrame) -> None:
        io_events = events.filter(col("event_type").isin(*READ_EVENTS, *WRITE_EVENTS))
        is_read = col("event_type").isin(*READ_EVENTS).alias("is_read")
        edges = materialize(
            io_events.select("run_id", "artifact_id", is_read).distinct()
        )
        self.reads = edges.filter("is_read").drop("is_read")
        self.writes = edges.filter("NOT is_read").drop("is_read")

    def parents(self) -> DataFrame:
        """Return one row per artifact, producing run and input of that run (``parent_id``)."""
        inputs = self.reads.withColumnRenamed("artifact_id", "parent_id")
        # Each input fans out to every output of its run, so use fewer rows per salt.
        joined = skew_aware_join(
            repartition_small_scan(inputs), self.writes, ["run_id"], rows_per_salt=1_000
        )
        return joined.select("artifact_id", "run_id", "parent_id")

    def descendants(self, origins: DataFrame) -> DataFrame:
        """Return every ``artifact_id`` downstream of each ``origin_id``, with its minimum ``hops``.

        Runs a breadth-first search from all origins at once. Alternating between artifacts and
        runs avoids the cross product of a run's inputs and outputs. Only unvisited pairs are
        expanded in the next pass, so the search also terminates on cyclic graphs.
        """
        join_reads = prepare_repeated_join(self.reads, ["artifact_id"])
        join_writes = prepare_repeated_join(self.writes, ["run_id"])
        keys = ["origin_id", "artifact_id"]
        roots = origins.select(
            "origin_id", col("origin_id").alias("artifact_id")
        ).distinct()
        visited = [materialize(roots.withColumn("hops", lit(0)))]
        hops = 0
        while not (frontier := visited[-1].filter(col("hops") == hops)).isEmpty():
            if len(visited) > _MAX_UNMERGED_RESULTS:
                visited = [materialize(union_by_name(visited))]
            levels = []
            for _ in range(_HOPS_PER_PASS):
                hops += 1
                runs = (
                    join_reads(frontier.select(*keys))
                    .select("origin_id", "run_id")
                    .distinct()
                )
                frontier = join_writes(runs).select(*keys).distinct()
                levels.append(frontier.withColumn("hops", lit(hops)))
            min_hops = (
                union_by_name(levels).groupBy(*keys).agg(F.min("hops").alias("hops"))
            )
            visited.append(
                materialize(min_hops.join(union_by_name(visited), keys, "left_anti"))
            )
        return union_by_name(visited).filter("hops > 0")


def build_stage_events(
    spark: SparkSession,
    stages: Mapping[str, tuple[Sequence[str], Sequence[str]]],
    artifact_types: Mapping[str, str],
    artifact_uris: Mapping[str, str],
) -> DataFrame:
    """Build lineage events from the input and output artifact names of each job stage.

    Artifact IDs are URI hashes, so events from different jobs can be combined into one graph.
    """
    records = [
        (stage, event_type, artifact_types[name], artifact_uris[name])
        for stage, stage_io in stages.items()
        for event_type, names in zip((READ_EVENTS[0], WRITE_EVENTS[0]), stage_io)
        for name in names
    ]
    schema = "run_name string, event_type string, artifact_type string, uri string"
    id_cols = {
        "run_id": xxhash64(lit(uuid.uuid4().hex), "run_name"),
        "artifact_id": xxhash64("uri"),
    }
    return create_local_table(spark, records, schema).withColumns(id_cols).coalesce(1)


def compute_checksums(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute the row count (``n_rows``) and exact sum of row hashes (``hash_sum``) per group.

    The sum is order-independent, duplicates don't cancel out, and group sums add up to the
    checksum of the whole table.
    """
    row_hash = content_hash(0, *columns).cast("decimal(28,0)")
    return df.groupBy(*by).agg(
        count("*").alias("n_rows"), F.sum(row_hash).alias("hash_sum")
    )


def fingerprint(n_rows: Column, hash_sum: Column) -> Column:
    """Return an MD5 digest of the ``compute_checksums`` output."""
    return md5(concat_ws(":", n_rows.cast("string"), hash_sum.cast("string")))
