"""Parse uploaded JSON files into records using a table's declared layout and schema.

Input files are rows of ``upload_id``, ``file_name`` and ``content``. Spark's JSON reader coerces
mistyped values and ignores trailing text after a record, so typed layouts are instead parsed as
variants and each field's JSON type is validated.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass
from enum import StrEnum

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    from_json,
    get,
    lit,
    posexplode,
    posexplode_outer,
    regexp_replace,
    split,
    struct,
    to_json,
    try_parse_json,
    when,
    zeroifnull,
)
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from gristline.functions.variants import strict_cast
from gristline.sources.storage import read_document
from gristline.sources.tables import repartition_small_scan

UPLOAD_SCHEMA = "upload_id bigint, file_name string, content string"
RECORD_KEY = ("upload_id", "record_no")

# Marks the end of a record and values to preserve verbatim. Must not occur in the data.
_SENTINEL = "~9f3c1e6a~"
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_STRING_BODY_PATTERN = r'(?:[^"\\]++|\\.)*+'
_NUMBER_PATTERN = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?"
# Matches the next number or string that isn't a field name. Groups: preceding text, number, string.
_NEXT_SCALAR_PATTERN = rf'\G((?:[^"0-9-]++|"{_STRING_BODY_PATTERN}"\s*+:)*+)(?:({_NUMBER_PATTERN})|"({_STRING_BODY_PATTERN})")'


class Layout(StrEnum):
    """How records are structured in a source file and stored in the target table."""

    JSON_LINES = "json_lines"
    OUTER_ARRAY = "outer_array"
    RAW_STRING = "raw_string"
    OBJECT_STRING = "object_string"
    ALL_STRING = "all_string"
    FLATTENED = "flattened"


@dataclass(frozen=True)
class TableDeclaration:
    """A target table's name, file layout and record schema as DDL."""

    name: str
    layout: Layout
    schema: str

    def selects(self, file_name: Column) -> Column:
        """Check whether a file name starts with the table name, not followed by a digit."""
        pattern = "[_-]".join(map(re.escape, self.name.split("_")))
        return file_name.rlike(rf"\A{pattern}(?![0-9])")


def read_declarations(spark: SparkSession, path: str) -> list[TableDeclaration]:
    """Read declarations from a JSON array of objects with ``name``, ``layout`` and ``schema``."""
    return [
        TableDeclaration(entry["name"], Layout(entry["layout"]), entry["schema"])
        for entry in read_document(spark, path)
    ]


def parse_records(
    files: DataFrame, table: TableDeclaration, unique: bool = False
) -> DataFrame:
    """Parse files into one row per record, with the table's columns in the ``record`` struct.

    ``record_no`` is the 1-based line or array element number, or 0 if an entire array file is
    rejected. A rejected record has its raw text in ``rejected_text`` and a null ``record``.

    Duplicate files are deduplicated; set ``unique`` to skip that shuffle if there are none. Files
    are split into records before shuffling and parsing, so a very large file is spread across all
    tasks. For duplicate keys in an object the last value is kept; this setting is session-wide.
    """
    files.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    schema = StructType.fromDDL(table.schema)
    raw_records = (
        _explode_array_elements(files)
        if table.layout is Layout.OUTER_ARRAY
        else _explode_lines(files)
    )
    records = repartition_small_scan(
        raw_records if unique else raw_records.distinct(), *RECORD_KEY
    )
    if table.layout is Layout.RAW_STRING:
        return _classify_records(
            records, lit(True), struct(col("text").alias(schema.names[0]))
        )
    if table.layout is Layout.ALL_STRING:
        return _parse_string_records(records, schema)
    if table.layout is Layout.FLATTENED:
        return _parse_flattened_records(records, schema)
    return _parse_typed_records(_with_single_json_value(records), schema)


def select_accepted(records: DataFrame) -> DataFrame:
    """Return the accepted records as table rows."""
    return records.filter("rejected_text IS NULL").select(*RECORD_KEY, "record.*")


def select_rejected(records: DataFrame) -> DataFrame:
    """Return the raw text of the rejected records and files."""
    return records.filter("rejected_text IS NOT NULL").select(
        *RECORD_KEY, "rejected_text"
    )


def _explode_lines(files: DataFrame) -> DataFrame:
    lines = files.select(
        "upload_id", posexplode(split("content", "\r?\n")).alias("at", "text")
    )
    return lines.filter(col("text").rlike(r"\P{IsWhite_Space}")).select(
        "upload_id", (col("at") + 1).cast("bigint").alias("record_no"), "text"
    )


def _wrap_with_sentinel(text_column: str) -> Column:
    """Wrap text in an array that parses as ``[value, sentinel]`` only if it is one JSON value."""
    return concat(lit("["), text_column, lit(f',"{_SENTINEL}"]'))


def _is_single_json_value(text_column: str, open_bracket: str) -> Column:
    """Check whether the text is exactly one JSON value starting with ``open_bracket``."""
    parts = from_json(
        _wrap_with_sentinel(text_column), "array<string>", _STRICT_JSON_OPTIONS
    )
    return col(text_column).rlike(rf"\A[ \t\r\n]*\{open_bracket}") & (
        get(parts, 1) == _SENTINEL
    )


def _add_sentinels(text_column: str) -> Column:
    """Add sentinels to all JSON number and string values so that Spark's parser preserves them.

    Otherwise numbers would be reformatted, and a string containing JSON would be indistinguishable
    from nested JSON.
    """
    return regexp_replace(
        text_column, _NEXT_SCALAR_PATTERN, f'$1"{_SENTINEL}$2{_SENTINEL}$3"'
    )


def _strip_sentinels(text: Column) -> Column:
    return regexp_replace(
        text, f'"{_SENTINEL}({_NUMBER_PATTERN}){_SENTINEL}"|{_SENTINEL}', "$1"
    )


def _with_single_json_value(records: DataFrame) -> DataFrame:
    parts = try_parse_json(_wrap_with_sentinel("text")).try_cast("array<variant>")
    is_single_value = (get("_parts", 1).try_cast("string") == _SENTINEL) & (
        col("record_no") > 0
    )
    value = when(is_single_value, get("_parts", 0))
    return records.withColumn("_parts", parts).withColumn("json", value)


def _explode_array_elements(files: DataFrame) -> DataFrame:
    """Extract each array element's text with a streaming parser, which has no file size limit."""
    elements = from_json(
        _add_sentinels("content"), "array<string>", _STRICT_JSON_OPTIONS
    )
    arrays = files.withColumn(
        "elements", when(_is_single_json_value("content", "["), elements)
    )
    exploded_df = arrays.select(
        "upload_id",
        when(col("elements").isNull(), col("content")).alias("bad_file"),
        coalesce("elements", array(lit(None))).alias("elements"),
    ).select("upload_id", "bad_file", posexplode("elements").alias("at", "element"))

    text = _strip_sentinels(col("element"))
    is_string = col("element").startswith(2 * _SENTINEL)
    element_json = when(is_string, to_json(text.cast("variant"))).otherwise(text)
    record_no = when(col("bad_file").isNull(), col("at") + 1).otherwise(0)
    return exploded_df.select(
        "upload_id",
        record_no.cast("bigint").alias("record_no"),
        coalesce("bad_file", element_json, lit("null")).alias("text"),
    )


def _classify_records(
    records: DataFrame, is_accepted: Column, record: Column
) -> DataFrame:
    flagged_df = records.withColumn("_accepted", coalesce(is_accepted, lit(False)))
    return flagged_df.select(
        *RECORD_KEY,
        when(col("_accepted"), record).alias("record"),
        when(~col("_accepted"), col("text")).alias("rejected_text"),
    )


def _parse_typed_records(records: DataFrame, schema: StructType) -> DataFrame:
    typed_df = records.withColumn("_typed", strict_cast(col("json"), schema))
    return _classify_records(typed_df, col("_typed").isNotNull(), col("_typed"))


def _with_string_fields(lines: DataFrame, schema: StructType) -> DataFrame:
    """Add ``_is_object`` and ``_fields``, whose numbers and strings still contain sentinels."""
    return lines.withColumn(
        "_is_object", _is_single_json_value("text", "{")
    ).withColumn(
        "_fields",
        when(
            col("_is_object"),
            from_json(_add_sentinels("text"), schema, _STRICT_JSON_OPTIONS),
        ),
    )


def _string_columns(
    fields: Column, names: Sequence[str], prefix: str = ""
) -> list[Column]:
    return [_strip_sentinels(fields[name]).alias(prefix + name) for name in names]


def _string_schema(names: Sequence[str]) -> StructType:
    return StructType([StructField(name, StringType()) for name in names])


def _parse_string_records(lines: DataFrame, schema: StructType) -> DataFrame:
    parsed_df = _with_string_fields(lines, _string_schema(schema.names))
    return _classify_records(
        parsed_df,
        col("_is_object"),
        struct(*_string_columns(col("_fields"), schema.names)),
    )


def _parse_flattened_records(lines: DataFrame, schema: StructType) -> DataFrame:
    """Explode the single array of structs into rows of strings, numbered by ``element_no``."""
    array_fields = [field for field in schema if isinstance(field.dataType, ArrayType)]
    if len(array_fields) != 1 or not isinstance(
        array_fields[0].dataType.elementType, StructType
    ):
        raise ValueError(
            "A flattened table needs exactly one list of records in its schema"
        )
    array_name = array_fields[0].name
    nested_names = array_fields[0].dataType.elementType.names
    non_array_names = [name for name in schema.names if name != array_name]

    parsed_df = _with_string_fields(
        lines, _string_schema(non_array_names).add(array_name, ArrayType(StringType()))
    )
    exploded_df = parsed_df.select(
        "*", posexplode_outer(col("_fields")[array_name]).alias("_at", "_element")
    ).withColumn(
        "_children",
        from_json("_element", _string_schema(nested_names), _STRICT_JSON_OPTIONS),
    )
    record = struct(
        zeroifnull(col("_at") + 1).alias("element_no"),
        *_string_columns(col("_fields"), non_array_names),
        *_string_columns(col("_children"), nested_names, f"{array_name}_"),
    )
    return _classify_records(exploded_df, col("_is_object"), record)
