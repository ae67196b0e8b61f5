"""Incremental file ingestion from a landing folder.

Each stream processes all available files in bounded micro-batches and then stops. Its checkpoint
tracks the files already seen, so the next run resumes where the previous one left off.
"""

from __future__ import annotations

from collections.abc import Callable
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from gristline.sources.delimited import FILE_NAME_KEY, source_file_name_from_path
from gristline.sources.storage import (
    list_data_file_names,
    exists,
    literal_path,
    read_document,
    scratch_scope,
    write_document,
)

FILES_PER_BATCH = 1_000

_LISTING_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


def read_folder_stream(
    spark: SparkSession,
    folder: str,
    schema: StructType | str,
    files_per_batch: int = FILES_PER_BATCH,
    file_format: str = "parquet",
) -> DataFrame:
    """Stream rows from existing and new files in a folder and its subfolders, oldest file first."""
    reader = spark.readStream.format(file_format).schema(schema)
    return reader.options(
        maxFilesPerTrigger=files_per_batch,
        recursiveFileLookup=True,
        # By default, Spark ignores files more than a week older than the newest file.
        maxFileAge="36500d",
    ).load(folder)


def read_binary_file_stream(
    spark: SparkSession, folder: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Stream one row per incoming file. The ``content`` column is only read if selected."""
    return read_folder_stream(
        spark, folder, _LISTING_SCHEMA, files_per_batch, "binaryFile"
    )


def resolve_complete_files(
    paths_df: DataFrame, batch_id: int, manifest_dir: str
) -> list[tuple[str, list[str]]]:
    """Return ``(name, paths)`` for each source file in a micro-batch of paths, sorted by name.

    A large file may arrive as a ``file_name=<name>`` folder of parts. It is returned once, with all
    its parts, by the first micro-batch that contains any of them. The parts are recorded in a
    manifest under ``manifest_dir``. A late-arriving part raises an error, since the file has
    already been processed without it.
    """
    spark = paths_df.sparkSession
    files = []
    parts_by_folder = {}
    for (path,) in paths_df.collect():
        folder, _, name = path.rpartition("/")
        if folder.rpartition("/")[2].startswith(f"{FILE_NAME_KEY}="):
            parts_by_folder.setdefault(folder, set()).add(name)
        else:
            files.append((name, [literal_path(path)]))

    for folder, batch_parts in parts_by_folder.items():
        manifest_path = f"{manifest_dir}/{sha256(folder.encode()).hexdigest()}.json"
        manifest = (
            read_document(spark, manifest_path)
            if exists(spark, manifest_path)
            else {"batch_id": batch_id}
        )
        if manifest["batch_id"] == batch_id:
            parts = sorted(list_data_file_names(spark, folder))
            write_document(
                spark,
                manifest_path,
                {"batch_id": batch_id, "folder": folder, "parts": parts},
            )
            name = source_file_name_from_path(f"{folder}/{parts[0]}")
            files.append((name, [literal_path(f"{folder}/{part}") for part in parts]))
        elif late_parts := sorted(batch_parts - set(manifest["parts"])):
            raise ValueError(
                f"{late_parts} landed after {folder} was read. Deliver the whole file under a new name, "
                f"and add these parts to {manifest_path} to go on"
            )
    return sorted(files)


def drain(
    stream_df: DataFrame,
    checkpoint_dir: str,
    process_batch: Callable[[DataFrame, int], object],
) -> None:
    """Call ``process_batch(batch_df, batch_id)`` for each available micro-batch, then return.

    An unfinished batch is replayed after a restart, so ``process_batch`` must be idempotent.
    """

    def process_with_cleanup(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            process_batch(batch_df, batch_id)

    writer = stream_df.writeStream.foreachBatch(process_with_cleanup)
    query = (
        writer.option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
