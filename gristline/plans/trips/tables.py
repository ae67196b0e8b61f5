"""Jobs that load, store and version the trip table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_distinct, expr, lit, when

from gristline.functions.times import from_epoch_seconds
from gristline.operators.cleaning import deduplicate_with_counts, tagged_union
from gristline.operators.lineage import compute_checksums, fingerprint
from gristline.plans import job
from gristline.session import run_concurrently
from gristline.sources.delimited import (
    CORRUPT_RECORD_COLUMN,
    read_csv_permissive,
    write_csv,
)
from gristline.sources.storage import (
    is_write_complete,
    resolve_output_folder,
    store,
    write_document,
)
from gristline.sources.tables import load_table, repartition_small_scan
from gristline.sources.warehouse import Warehouse

TRIP_SCHEMA = (
    "trip_id string, start_station_name string, end_station_name string, "
    "start_time timestamp_ntz, end_time timestamp_ntz, "
    "start_station_latitude double, start_station_longitude double, "
    "end_station_latitude double, end_station_longitude double"
)


@job
def trips_csv_table_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stage the trips as CSV files and load them into a table, overwriting it on each run.

    Files staged by a previous run are reused. Lines that don't match the declared schema are
    skipped and counted in ``load_report.json``.
    """
    output_path = resolve_output_folder(spark, output_dir)
    staging_path = f"{output_path}/staged_trips"
    if not is_write_complete(spark, staging_path):
        write_csv(
            repartition_small_scan(load_table(spark, data_dir, "bike_trips")),
            staging_path,
        )

    raw_trips = read_csv_permissive(spark, staging_path, TRIP_SCHEMA)
    trips = raw_trips.filter(col(CORRUPT_RECORD_COLUMN).isNull()).drop(
        CORRUPT_RECORD_COLUMN
    )
    table = Warehouse(spark, f"{output_path}/warehouse").replace("trips", trips)
    n_lines, n_loaded = run_concurrently(spark, raw_trips.count, table.count)
    report = {"n_lines": n_lines, "n_skipped": n_lines - n_loaded}
    write_document(spark, f"{output_path}/load_report.json", report)
    return table


@job
def trips_daily_clustered_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Copy the trips into daily partitions clustered by start station, and summarise each day."""
    warehouse = Warehouse(
        spark, f"{resolve_output_folder(spark, output_dir)}/warehouse"
    )
    trips = load_table(spark, data_dir, "bike_trips")
    table = warehouse.replace_daily(
        "daily_trips",
        trips,
        "start_time",
        "ride_date",
        cluster_by=["start_station_name"],
    )
    return table.groupBy("ride_date").agg(
        count("*").alias("n_rows"),
        count("trip_id").alias("total_rides"),
        count_distinct("start_station_name").alias("n_stations"),
        F.min("start_time").alias("first_start"),
        F.max("start_time").alias("last_start"),
    )


@job
def trips_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove exact duplicates from the trips and count the occurrences of each row."""
    return deduplicate_with_counts(load_table(spark, data_dir, "bike_trips"))


@job
def trips_tagged_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union bike and taxi trips by column name, with a flag for the source."""
    bike_trips = load_table(spark, data_dir, "bike_trips").select(
        "trip_id",
        "start_time",
        "start_station_name",
        col("start_station_latitude").alias("start_latitude"),
        col("start_station_longitude").alias("start_longitude"),
    )
    taxi_trips = load_table(spark, data_dir, "taxi_trips").select(
        "example_id",
        from_epoch_seconds(col("trip_start_timestamp")).alias("start_time"),
        col("pickup_latitude").alias("start_latitude"),
        col("pickup_longitude").alias("start_longitude"),
        "fare",
    )
    all_trips = tagged_union({0: bike_trips, 1: taxi_trips}, "is_taxi")
    return all_trips.select(
        "is_taxi", "trip_id", "example_id", *bike_trips.columns[1:], "fare"
    )


def compare_versions(
    old_df: DataFrame, new_df: DataFrame, output_dir: str | None = None
) -> DataFrame:
    """Write each version's manifest of daily and overall fingerprints, and compare them by day."""
    versions = tagged_union({"old": old_df, "new": new_df}, "version")
    dated_df = versions.withColumn("ride_date", col("start_time").cast("date"))
    daily_checksums = compute_checksums(
        dated_df, versions.columns[1:], ["version", "ride_date"]
    )
    totals = daily_checksums.groupBy("version").agg(
        *[F.sum(c).alias(c) for c in ("n_rows", "hash_sum")]
    )
    entries = tagged_union({"day": daily_checksums, "all": totals}, "scope")
    manifests = store(
        entries.withColumn("fingerprint", fingerprint(col("n_rows"), col("hash_sum"))),
        f"{resolve_output_folder(old_df.sparkSession, output_dir)}/manifests",
        partition_by=["version"],
    )

    def get_version_value(version: str, column_name: str) -> Column:
        return F.max(when(col("version") == version, col(column_name)))

    comparison = (
        manifests.filter("scope = 'day'")
        .groupBy("ride_date")
        .agg(
            coalesce(get_version_value("new", "n_rows"), lit(0)).alias("n_rows"),
            get_version_value("old", "fingerprint").alias("old_fingerprint"),
            get_version_value("new", "fingerprint").alias("new_fingerprint"),
        )
    )
    return comparison.withColumn(
        "changed", expr("NOT old_fingerprint <=> new_fingerprint")
    )


@job
def dataset_fingerprint(
    spark: SparkSession, old_path: str, new_path: str, output_dir: str | None = None
) -> DataFrame:
    """Fingerprint two Parquet versions of the trips by content, and report which days changed."""
    return compare_versions(
        spark.read.parquet(old_path), spark.read.parquet(new_path), output_dir
    )
