"""Shared storage utilities for scratch folders, intermediate tables and small JSON documents."""

from __future__ import annotations

import json
import re
import tempfile
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from typing import Any

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_SCRATCH_SCOPE: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)
_INTERMEDIATE_FOLDERS: ContextVar[list[str] | None] = ContextVar(
    "step_folders", default=None
)


def resolve_hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def list_data_file_names(spark: SparkSession, folder: str) -> list[str]:
    """List the names in a folder, excluding the marker and hidden files that Spark ignores."""
    fs, hadoop_path = resolve_hadoop_path(spark, folder)
    names = [status.getPath().getName() for status in fs.listStatus(hadoop_path)]
    return [name for name in names if not name.startswith(("_", "."))]


def literal_path(path: str) -> str:
    """Escape glob characters in ``path``, since Spark's readers treat every path as a glob."""
    return re.sub(r"[\\{}\[\]*?]", r"\\\g<0>", path)


def is_write_complete(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` has the ``_SUCCESS`` marker of a completed Spark write."""
    return exists(spark, f"{path}/_SUCCESS")


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if sc.master != "local" and not sc.master.startswith("local["):
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="gristline-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create a folder on shared storage, deleted when its scratch scope or the application ends."""
    path = f"{get_shared_folder(spark)}/gristline-{purpose}-{uuid.uuid4().hex}"
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    if scope := _SCRATCH_SCOPE.get():
        scope.callback(fs.cancelDeleteOnExit, hadoop_path)
        scope.callback(fs.delete, hadoop_path, True)
    return path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete the scratch folders created in this context so they don't accumulate."""
    with ExitStack() as scope:
        scope.callback(_SCRATCH_SCOPE.reset, _SCRATCH_SCOPE.set(scope))
        yield


def resolve_output_folder(spark: SparkSession, output_dir: str | None) -> str:
    """Return a job's output folder: ``output_dir`` if given, otherwise a new scratch folder."""
    return (
        output_dir.rstrip("/") if output_dir else create_scratch_folder(spark, "output")
    )


def safe_overwrite_writer(rows: DataFrame, path: str) -> DataFrameWriter:
    """Return an overwrite-mode writer, raising if existing data at ``path`` isn't Spark output."""
    spark = rows.sparkSession
    if exists(spark, path) and not is_write_complete(spark, path):
        for name in list_data_file_names(spark, path):
            if not name.startswith("part-") and "=" not in name:
                raise FileExistsError(
                    f"Won't replace {path}, as Spark didn't write its {name}"
                )
    return rows.write.mode("overwrite").option("partitionOverwriteMode", "static")


def store(rows: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write ``rows`` to ``path`` as Parquet and return a DataFrame that reads it back."""
    safe_overwrite_writer(rows, path).partitionBy(*partition_by).parquet(path)
    return (
        rows.sparkSession.read.schema(rows.schema)
        .parquet(path)
        .to(rows.schema.toNullable())
    )


def read_or_build(
    spark: SparkSession, path: str, build_fn: Callable[[], DataFrame]
) -> DataFrame:
    """Read the table at ``path``, building it first if no previous write completed."""
    return (
        spark.read.parquet(path)
        if is_write_complete(spark, path)
        else store(build_fn(), path)
    )


def write_once(
    spark: SparkSession,
    path: str,
    arguments: dict[str, Any],
    write_fn: Callable[[str], object],
) -> None:
    """Call ``write_fn(path)`` unless a previous run completed the write with the same arguments."""
    arguments_path = f"{path}.arguments.json"
    was_written = exists(spark, path) and exists(spark, arguments_path)
    if not was_written or read_document(spark, arguments_path) != arguments:
        write_document(spark, arguments_path, None)
        write_fn(path)
        write_document(spark, arguments_path, arguments)


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as Parquet on shared storage.

    This truncates the lineage in a way that survives executor loss, and gives downstream steps
    column pruning and accurate size statistics for join planning.
    """
    folder = create_scratch_folder(rows.sparkSession, "step")
    if (created_folders := _INTERMEDIATE_FOLDERS.get()) is not None:
        created_folders.append(folder)
    return store(rows, f"{folder}/rows")


def build_with_cleanup(build_fn: Callable[[], DataFrame]) -> DataFrame:
    """Run ``build_fn``, then delete the tables it materialized that its result doesn't read."""
    created_folders = []
    outer_folders = _INTERMEDIATE_FOLDERS.get()
    token = _INTERMEDIATE_FOLDERS.set(created_folders)
    try:
        result = build_fn()
    finally:
        _INTERMEDIATE_FOLDERS.reset(token)
    input_names = (
        {name for path in result.inputFiles() for name in path.split("/")}
        if created_folders
        else ()
    )
    for folder in created_folders:
        if folder.rpartition("/")[2] not in input_names:
            fs, hadoop_path = resolve_hadoop_path(result.sparkSession, folder)
            fs.delete(hadoop_path, True)
            fs.cancelDeleteOnExit(hadoop_path)
        elif outer_folders is not None:
            outer_folders.append(folder)
    return result


def enable_checkpoints(spark: SparkSession) -> None:
    """Set the checkpoint directory to the shared folder if it isn't already set."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(get_shared_folder(spark))


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows``. Unlike ``materialize``, this preserves partitioning and row order."""
    enable_checkpoints(rows.sparkSession)
    return rows.checkpoint()


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file atomically, so readers never see partial content."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    if fs.getUri().getScheme() == "file":
        # Skip Hadoop's local checksum file, which would make reads fail after a manual edit.
        fs = fs.getRawFileSystem()
    temp_path = hadoop_path.suffix(f".{uuid.uuid4().hex}.draft")
    stream = fs.create(temp_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()
    hadoop = spark._jvm.org.apache.hadoop.fs
    options = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
    options[0] = hadoop.Options.Rename.OVERWRITE
    file_context = hadoop.FileContext.getFileContext(fs.getUri(), fs.getConf())
    file_context.rename(
        fs.makeQualified(temp_path), fs.makeQualified(hadoop_path), options
    )


def write_document(spark: SparkSession, path: str, document: Any) -> None:
    """Write a small JSON document."""
    write_bytes(
        spark, path, json.dumps(document, indent=2, ensure_ascii=False).encode() + b"\n"
    )


def write_report(summary_df: DataFrame, path: str) -> None:
    """Write a single-row aggregate as a JSON document."""
    write_document(summary_df.sparkSession, path, summary_df.first().asDict())


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read the contents of a small file."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def read_first_line(spark: SparkSession, path: str) -> str | None:
    """Return the first line of a plain or compressed text file, or None if the file is empty."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    java = spark._jvm.java
    hadoop = spark._jvm.org.apache.hadoop
    codec = hadoop.io.compress.CompressionCodecFactory(fs.getConf()).getCodec(
        hadoop_path
    )
    stream = fs.open(hadoop_path)
    try:
        stream = codec.createInputStream(stream) if codec else stream
        return java.io.BufferedReader(
            java.io.InputStreamReader(stream, "UTF-8")
        ).readLine()
    finally:
        stream.close()


def read_document(spark: SparkSession, path: str) -> Any:
    """Read a small JSON document."""
    return json.loads(read_bytes(spark, path))
