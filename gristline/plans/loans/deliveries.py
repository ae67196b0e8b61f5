"""Merge loan CSV files with source-specific layouts into a single table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from gristline.operators.joins import skew_aware_join
from gristline.plans import job
from gristline.plans.loans.applications import LOAN_SCHEMA
from gristline.sources.delimited import (
    group_files_by_layout,
    read_csv_layouts,
    source_file_name_from_path,
)
from gristline.sources.storage import resolve_output_folder, store
from gristline.sources.tables import as_schema, create_local_table

_FILES_SCHEMA = (
    "file_name string, file_no int, separator string, "
    "absent_columns array<string>, undeclared_columns array<string>"
)


@job
def loan_files_merge(
    spark: SparkSession,
    csv_dir: str,
    output_dir: str | None = None,
    schema: str = LOAN_SCHEMA,
) -> DataFrame:
    """Merge CSV files with varying delimiters, header spelling and column order into a typed table.

    Missing columns are filled with null, and columns not in ``schema`` are dropped. ``file_no``
    is a 1-based index in file name order. The data is written to ``merged``, and each file's row
    count and schema differences are written to ``files``.
    """
    output = resolve_output_folder(spark, output_dir)
    expected_columns = as_schema(schema).names
    layouts = group_files_by_layout(spark, csv_dir)
    layout_by_file = {
        source_file_name_from_path(path): layout
        for layout, paths in layouts.items()
        for path in paths
    }
    file_metadata = [
        (
            file_name,
            file_no,
            layout_by_file[file_name].separator,
            [
                column
                for column in expected_columns
                if column not in layout_by_file[file_name].names
            ],
            [
                column
                for column in layout_by_file[file_name].names
                if column not in expected_columns
            ],
        )
        for file_no, file_name in enumerate(sorted(layout_by_file), start=1)
    ]
    files_df = create_local_table(spark, file_metadata, _FILES_SCHEMA)

    raw_df = read_csv_layouts(spark, layouts, schema, file_column="file_name")
    indexed_df = skew_aware_join(
        raw_df, files_df.select("file_name", "file_no"), ["file_name"]
    )
    columns = [expected_columns[0], "file_name", "file_no", *expected_columns[1:]]
    merged = store(indexed_df.select(*columns), f"{output}/merged")
    row_counts = merged.groupBy("file_name").agg(count("*").alias("n_rows"))
    store(
        files_df.join(row_counts, "file_name", "left").fillna({"n_rows": 0}),
        f"{output}/files",
    )
    return merged
