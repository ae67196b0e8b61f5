"""Readers and writers for CSV and plain text files."""

from __future__ import annotations

import csv
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    from_csv,
    length,
    lit,
    monotonically_increasing_id,
    nullif,
    regexp_count,
    regexp_replace,
    replace,
    substr,
    substring_index,
    trim,
    url_decode,
    when,
)
from pyspark.sql.types import StringType, StructField, StructType

from gristline.functions.columns import normalize_headers
from gristline.operators.joins import skew_aware_join
from gristline.session import parallel_map
from gristline.sources.storage import (
    literal_path,
    materialize,
    read_first_line,
    safe_overwrite_writer,
)
from gristline.sources.tables import as_schema, estimated_bytes

CORRUPT_RECORD_COLUMN = "bad_line"
FILE_NAME_KEY = "file_name"
SEPARATORS = ",;\t|"

# A file with quoted line breaks isn't splittable across tasks, so output files are kept small.
MAX_ROWS_PER_FILE = 2_000_000

_DIALECT = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def _read_options(multi_line: bool = True, **overrides: str) -> dict[str, str]:
    """Build options that read an empty field as null if unquoted, or an empty string if quoted."""
    return {
        **_DIALECT,
        "multiLine": str(multi_line).lower(),
        # Spark nulls every field that equals this token, quoted or not, so no data may equal it.
        "nullValue": uuid.uuid4().hex,
        "positiveInf": "inf",
        "negativeInf": "-inf",
        "recursiveFileLookup": "true",
        **overrides,
    }


def write_csv(
    rows: DataFrame, path: str, partition_by: Sequence[str] = (), sep: str = ","
) -> None:
    """Write CSV files with a header. All values round-trip losslessly through ``read_csv``."""
    writer = safe_overwrite_writer(rows, path).partitionBy(*partition_by)
    writer.options(
        **_DIALECT,
        sep=sep,
        timestampNTZFormat="yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
        timestampFormat="yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
        maxRecordsPerFile=MAX_ROWS_PER_FILE,
    ).csv(path)


def _read_text_files(spark: SparkSession, path: str | list[str]) -> DataFrame:
    return spark.read.text(path, recursiveFileLookup=True)


def _should_split_files(spark: SparkSession, path: str | list[str]) -> bool:
    """Return whether any file exceeds the maximum partition size and none has multiline fields."""
    lines = _read_text_files(spark, path)
    max_partition_bytes = (
        spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    )
    return (
        estimated_bytes(lines) > max_partition_bytes
        and not lines.filter(col("_metadata.file_size") > max_partition_bytes).isEmpty()
        and lines.filter(regexp_count("value", lit('"')) % 2 == 1).isEmpty()
    )


def read_csv(
    spark: SparkSession,
    path: str | list[str],
    schema: StructType | str,
    multi_line: bool | None = None,
    **options: str,
) -> DataFrame:
    """Read CSV files with an explicit schema, failing on malformed records by default.

    A file is only splittable across tasks if no field contains a line break. If ``multi_line`` is
    not set, large files are first scanned for multiline fields. Other options, such as ``sep``,
    ``nullValue`` or ``mode``, are passed to Spark's CSV reader.
    """
    if multi_line is None:
        multi_line = not _should_split_files(spark, path)
    options = _read_options(multi_line, **{"mode": "FAILFAST", **options})
    return spark.read.schema(schema).options(**options).csv(path)


def read_csv_permissive(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    multi_line: bool | None = None,
) -> DataFrame:
    """Read CSV files in permissive mode, keeping the text of malformed records in ``bad_line``."""
    schema = StructType(
        [*as_schema(schema).fields, StructField(CORRUPT_RECORD_COLUMN, StringType())]
    )
    return read_csv(
        spark,
        path,
        schema,
        multi_line,
        mode="PERMISSIVE",
        columnNameOfCorruptRecord=CORRUPT_RECORD_COLUMN,
    )


@dataclass(frozen=True)
class CsvLayout:
    """A CSV file's separator and normalised column names."""

    separator: str
    names: tuple[str, ...]


def group_files_by_layout(
    spark: SparkSession, path: str, renames: Mapping[str, str] | None = None
) -> dict[CsvLayout, list[str]]:
    """Group files under a path by the layout inferred from their headers, skipping empty files."""
    files = sorted(map(unquote, _read_text_files(spark, path).inputFiles()))
    headers = parallel_map(spark, partial(read_first_line, spark), files)
    layouts = {}
    for file, header in zip(files, headers):
        if header is not None:
            line = [header.removeprefix("\ufeff")]
            fields_by_sep = {
                sep: next(csv.reader(line, delimiter=sep)) for sep in SEPARATORS
            }
            separator = max(SEPARATORS, key=lambda sep: len(fields_by_sep[sep]))
            try:
                names = tuple(normalize_headers(fields_by_sep[separator], renames))
            except ValueError as error:
                raise ValueError(f"In {file}: {error}") from None
            layouts.setdefault(CsvLayout(separator, names), []).append(file)
    return layouts


def read_csv_layouts(
    spark: SparkSession,
    layouts: Mapping[CsvLayout, Sequence[str]],
    schema: StructType | str,
    multi_line: bool | None = None,
    file_column: str | None = None,
) -> DataFrame:
    """Read the files from ``group_files_by_layout`` into one DataFrame.

    Missing columns are filled with null, and columns not in the schema are dropped.
    ``file_column`` names an optional extra column containing each row's ``source_file_name``.
    """
    schema_fields = {field.name: field for field in as_schema(schema)}
    source_columns = [source_file_name().alias(file_column)] if file_column else []

    def read_layout(layout: CsvLayout, files: Sequence[str]) -> DataFrame:
        fields = [
            schema_fields.get(name, StructField(name, StringType()))
            for name in layout.names
        ]
        paths = list(map(literal_path, files))
        df = read_csv(
            spark, paths, StructType(fields), multi_line, sep=layout.separator
        )
        columns = [
            (
                col(name)
                if name in layout.names
                else lit(None).cast(field.dataType).alias(name)
            )
            for name, field in schema_fields.items()
        ]
        return df.select(*columns, *source_columns)

    layouts = layouts or {CsvLayout(SEPARATORS[0], tuple(schema_fields)): []}
    return reduce(DataFrame.union, map(read_layout, layouts, layouts.values()))


def read_csv_by_header(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    renames: Mapping[str, str] | None = None,
    multi_line: bool | None = None,
    file_column: str | None = None,
) -> DataFrame:
    """Read CSV files, matching columns by header name. Each file must have every schema column."""
    layouts = group_files_by_layout(spark, path, renames)
    for layout, files in layouts.items():
        if missing := [
            name for name in as_schema(schema).names if name not in layout.names
        ]:
            raise ValueError(f"CSV files such as {files[0]} lack the columns {missing}")
    return read_csv_layouts(spark, layouts, schema, multi_line, file_column)


def line_position_columns() -> list[Column]:
    """Return columns for a line's source file name, part file path and block offset."""
    return [
        source_file_name().alias(FILE_NAME_KEY),
        col("_metadata.file_path").alias("part_path"),
        col("_metadata.file_block_start").alias("block_start"),
    ]


def add_line_numbers(lines: DataFrame, file_column: str = FILE_NAME_KEY) -> DataFrame:
    """Add a 1-based ``line_no`` per file to a text scan that includes ``line_position_columns``.

    Each block of a large file is read by a separate task. The lines are materialized in read
    order, and each block's numbering is then offset by the line count of the preceding blocks.
    """
    indexed_df = materialize(lines.withColumn("line_no", monotonically_increasing_id()))
    block_keys = ["part_path", "block_start"]
    block_sizes = indexed_df.groupBy(col(file_column).alias("file"), *block_keys).agg(
        count("*").alias("size"), F.max("line_no").alias("last")
    )
    window = Window.partitionBy("file").orderBy(length("part_path"), *block_keys)
    offsets = block_sizes.select(
        *block_keys, (F.sum("size").over(window) - col("last")).alias("_shift")
    )
    joined_df = skew_aware_join(indexed_df, materialize(offsets), block_keys)
    return joined_df.withColumn("line_no", col("line_no") + col("_shift")).drop(
        "_shift"
    )


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the text files under a path as rows of ``file_name``, ``line_no`` and ``line``."""
    lines = _read_text_files(spark, path).select(
        col("value").alias("line"), *line_position_columns()
    )
    return add_line_numbers(lines).select(FILE_NAME_KEY, "line_no", "line")


def read_space_delimited(
    spark: SparkSession, path: str, schema: StructType | str, null_token: str = "?"
) -> DataFrame:
    """Read headerless text delimited by one or more spaces, ignoring comments after a tab."""
    fields = regexp_replace(trim(substring_index("value", "\t", 1)), " +", " ")
    lines = (
        spark.read.text(path).select(fields.alias("fields")).filter(col("fields") != "")
    )
    options = {"sep": " ", "nullValue": null_token, "mode": "FAILFAST"}
    record = from_csv("fields", as_schema(schema).toDDL(), options)
    return lines.select(record.alias("record")).select("record.*")


def write_lines(rows: DataFrame, line: Column, path: str) -> None:
    """Write one line of text per row, as part files under ``path``."""
    safe_overwrite_writer(rows.select(line), path).text(path)


def _percent_decode(text: Column) -> Column:
    """Decode a percent-encoded path. Unlike form decoding, this preserves plus signs."""
    return url_decode(replace(text, lit("+"), lit("%2B")))


def _path_part(index_from_end: int) -> Column:
    path_suffix = substring_index("_metadata.file_path", "/", -index_from_end)
    return _percent_decode(substring_index(path_suffix, "/", 1))


def _partition_value(key: str) -> Column:
    folder = _path_part(2)
    return when(
        folder.startswith(f"{key}="), _percent_decode(substr(folder, lit(len(key) + 2)))
    )


def source_folder_name(key: str) -> Column:
    """Return a row's source folder name, or the partition value of a ``<key>=<name>`` folder."""
    name = coalesce(_partition_value(key), _path_part(2))
    return nullif(name, lit("__HIVE_DEFAULT_PARTITION__"))


def source_file_name() -> Column:
    """Return the name of the file that a row was read from.

    A large file may be delivered as part files in a ``file_name=<name>`` folder, as produced by
    Spark's partitioned writer. The partition value is then used as the name for all parts.
    """
    return coalesce(_partition_value(FILE_NAME_KEY), _path_part(1))


def source_file_name_from_path(path: str) -> str:
    """Return the value of ``source_file_name`` for rows read from this path."""
    *_, folder, name = path.split("/")
    is_part_file = folder.startswith(f"{FILE_NAME_KEY}=")
    return unquote(folder.partition("=")[2]) if is_part_file else name
