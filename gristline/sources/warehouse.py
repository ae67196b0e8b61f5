"""Parquet warehouse tables, registered in the session catalog so SQL can query them by name."""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from gristline.sources.storage import resolve_hadoop_path


class Warehouse:
    """A catalog database whose tables are stored under one folder.

    The default ``database`` name is derived from the folder path, so folders never share tables.
    """

    def __init__(
        self, spark: SparkSession, folder: str, database: str | None = None
    ) -> None:
        # Qualify the path, as the catalog resolves relative paths against its own directory.
        fs, hadoop_path = resolve_hadoop_path(spark, folder)
        folder = fs.makeQualified(hadoop_path).toString()
        self.spark = spark
        self.folder = folder
        self.database = (
            database or f"gristline_{hashlib.sha256(folder.encode()).hexdigest()[:12]}"
        )
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS `{self.database}` LOCATION {_quote_sql_string(folder)}"
        )

    def full_name(self, name: str) -> str:
        """Return the quoted, database-qualified table name."""
        return f"`{self.database}`.`{name}`"

    def table(
        self, name: str, schema: StructType, partition_by: str | None = None
    ) -> DataFrame:
        """Return the table, creating it over any existing files if it isn't in the catalog."""
        path = f"{self.folder}/{name}"
        fs, hadoop_path = resolve_hadoop_path(self.spark, path)
        fs.mkdirs(hadoop_path)
        partition_clause = f"PARTITIONED BY (`{partition_by}`)" if partition_by else ""
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.full_name(name)} ({schema.toNullable().toDDL()}) "
            "USING parquet OPTIONS (partitionOverwriteMode 'static') "
            f"{partition_clause} LOCATION {_quote_sql_string(path)}"
        )
        return self.spark.table(self.full_name(name))

    def replace(
        self, name: str, rows: DataFrame, partition_by: str | None = None
    ) -> DataFrame:
        """Create or overwrite the table and return it. Retries never duplicate rows."""
        return self._insert(name, rows, partition_by, overwrite=True)

    def append(self, name: str, rows: DataFrame) -> DataFrame:
        """Append ``rows`` to the table, creating it if needed, and return the table."""
        return self._insert(name, rows, None, overwrite=False)

    def replace_daily(
        self,
        name: str,
        rows: DataFrame,
        time_col: str,
        date_col: str,
        cluster_by: Sequence[str] = (),
    ) -> DataFrame:
        """Overwrite a table partitioned by ``date_col``, which is set to the date of ``time_col``.

        Each file is sorted by ``cluster_by`` to enable data skipping with Parquet statistics.
        The rebalance hint lets Spark split a skewed date partition across multiple tasks.
        """
        dated_df = rows.withColumn(date_col, col(time_col).cast("date"))
        clustered_df = dated_df.hint("rebalance", date_col).sortWithinPartitions(
            date_col, *cluster_by
        )
        return self.replace(name, clustered_df, partition_by=date_col)

    def _insert(
        self, name: str, rows: DataFrame, partition_by: str | None, overwrite: bool
    ) -> DataFrame:
        columns = self.table(name, rows.schema, partition_by).columns
        rows.select(*columns).write.insertInto(
            self.full_name(name), overwrite=overwrite
        )
        return self.spark.table(self.full_name(name))


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
