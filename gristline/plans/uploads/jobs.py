"""JSON ingestion jobs. Files are routed to tables by name, and each upload is loaded only once."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, array_contains, col, to_json
from pyspark.sql.types import ArrayType, StructField, StructType

from gristline.operators.cleaning import union_by_name, tagged_union
from gristline.operators.joins import anti_join
from gristline.plans import job
from gristline.session import parallel_map, run_concurrently
from gristline.sources.json_records import (
    RECORD_KEY,
    UPLOAD_SCHEMA,
    Layout,
    TableDeclaration,
    select_accepted,
    parse_records,
    read_declarations,
    select_rejected,
)
from gristline.sources.storage import materialize, resolve_output_folder
from gristline.sources.tables import load_table, create_local_table, read_or_empty
from gristline.sources.warehouse import Warehouse
from gristline.streaming.arrivals import FILES_PER_BATCH, drain, read_folder_stream
from gristline.streaming.sinks import IdDeduplicator, append_batch

PERSON_SCHEMA = """id bigint, first_name string, last_name string, dob date,
    addresses array<struct<
        status: string, address: string, city: string, state: string,
        zip: bigint, numberOfYears: bigint>>"""

# Target tables used when a job is not given a declaration file.
DEFAULT_TABLES = (
    TableDeclaration("table_1", Layout.JSON_LINES, PERSON_SCHEMA),
    TableDeclaration("table_2", Layout.OUTER_ARRAY, PERSON_SCHEMA),
    TableDeclaration("table_3", Layout.RAW_STRING, "src string"),
    TableDeclaration("table_4", Layout.OBJECT_STRING, PERSON_SCHEMA),
    TableDeclaration("table_5", Layout.ALL_STRING, PERSON_SCHEMA),
    TableDeclaration("table_6", Layout.FLATTENED, PERSON_SCHEMA),
)


def _get_table_declarations(
    spark: SparkSession, declaration: str | None, layouts: Collection[Layout]
) -> list[TableDeclaration]:
    tables = read_declarations(spark, declaration) if declaration else DEFAULT_TABLES
    matching_tables = [table for table in tables if table.layout in layouts]
    if not matching_tables:
        raise ValueError(
            f"No table is declared with a layout among {', '.join(layouts)}"
        )
    return matching_tables


def load_new_files(
    uploads: DataFrame, table: TableDeclaration, warehouse: Warehouse
) -> DataFrame:
    """Append matching files to the table and rejects to ``<table>_rejected``; return the table.

    The load is idempotent: both tables skip uploads that they already contain.
    """
    records = materialize(
        parse_records(uploads.filter(table.selects(col("file_name"))), table)
    )

    def append_new_uploads(table_name: str, df: DataFrame) -> DataFrame:
        existing_df = warehouse.table(table_name, df.schema)
        if existing_df.inputFiles():
            df = anti_join(df, existing_df, ["upload_id"])
        return warehouse.append(table_name, df)

    return run_concurrently(
        uploads.sparkSession,
        lambda: append_new_uploads(table.name, select_accepted(records)),
        lambda: append_new_uploads(f"{table.name}_rejected", select_rejected(records)),
    )[0]


@job
def json_ingest_on_arrival(
    spark: SparkSession,
    landing_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    declaration: str | None = None,
) -> DataFrame:
    """Append each newly arrived JSON Lines file to its table, quarantining invalid records."""
    output_path = resolve_output_folder(spark, output_dir)
    tables = _get_table_declarations(spark, declaration, [Layout.JSON_LINES])
    file_name = col("file_name")
    deduplicator = IdDeduplicator(f"{output_path}/uploads_seen", "upload_id")

    def ingest_batch(batch_df: DataFrame, batch_id: int) -> None:
        uploads = deduplicator.first_deliveries(batch_df, batch_id)
        for table in tables:
            table_uploads = uploads.filter(table.selects(file_name))
            records = materialize(parse_records(table_uploads, table, unique=True))
            append_batch(
                select_accepted(records), f"{output_path}/{table.name}", batch_id
            )
            append_batch(
                select_rejected(records),
                f"{output_path}/{table.name}_rejected",
                batch_id,
            )

    stream = read_folder_stream(spark, landing_dir, UPLOAD_SCHEMA, files_per_batch)
    matching_uploads = stream.filter(
        array_contains(array(*[t.selects(file_name) for t in tables]), True)
    )
    drain(matching_uploads, f"{output_path}/uploads_checkpoint", ingest_batch)

    def read_target_table(table: TableDeclaration) -> DataFrame:
        schema = select_accepted(
            parse_records(create_local_table(spark, [], UPLOAD_SCHEMA), table)
        ).schema
        return read_or_empty(spark, f"{output_path}/{table.name}", schema)

    return union_by_name(list(map(read_target_table, tables))).withColumnRenamed(
        "record_no", "line_no"
    )


def _cast_to_string(field: StructField) -> Column:
    is_nested = isinstance(field.dataType, (ArrayType, StructType))
    value = (
        to_json(field.name, {"ignoreNullFields": "false"})
        if is_nested
        else col(field.name)
    )
    return value.cast("string").alias(field.name)


@job
def json_layouts_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    declaration: str | None = None,
) -> DataFrame:
    """Load outer-array, raw, object-string and all-string files; return the fields as strings."""
    warehouse = Warehouse(
        spark, f"{resolve_output_folder(spark, output_dir)}/warehouse"
    )
    uploads = load_table(spark, data_dir, "upload_files")
    layouts = [
        Layout.RAW_STRING,
        Layout.OUTER_ARRAY,
        Layout.OBJECT_STRING,
        Layout.ALL_STRING,
    ]
    tables = sorted(
        _get_table_declarations(spark, declaration, layouts),
        key=lambda t: layouts.index(t.layout),
    )

    def load_as_strings(table: TableDeclaration) -> tuple[str, DataFrame]:
        loaded_df = load_new_files(uploads, table, warehouse)
        fields = [field for field in loaded_df.schema if field.name not in RECORD_KEY]
        return table.name, loaded_df.select(*RECORD_KEY, *map(_cast_to_string, fields))

    records = tagged_union(
        dict(parallel_map(spark, load_as_strings, tables)), "target_table"
    )
    return records.select(*RECORD_KEY, *records.drop(*RECORD_KEY).columns)


@job
def json_flatten_addresses(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    declaration: str | None = None,
) -> DataFrame:
    """Flatten nested person records into one row per address, with fields stored as strings."""
    warehouse = Warehouse(
        spark, f"{resolve_output_folder(spark, output_dir)}/warehouse"
    )
    uploads = load_table(spark, data_dir, "upload_files")
    tables = _get_table_declarations(spark, declaration, [Layout.FLATTENED])
    flattened_df = union_by_name(
        [load_new_files(uploads, table, warehouse) for table in tables]
    )
    return flattened_df.withColumnsRenamed(
        {"record_no": "line_no", "element_no": "address_no"}
    )
