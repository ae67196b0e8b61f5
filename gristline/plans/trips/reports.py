"""Ride and station reports. A ride is a row with a non-null trip ID; names are matched exactly."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    bool_or,
    broadcast,
    col,
    count,
    desc,
    lit,
    month,
    when,
    zeroifnull,
)

from gristline.functions.geometry import DISTANCE_FUNCTION, register_distance_function
from gristline.operators.ordering import get_top_k
from gristline.operators.profiles import approximate_profile
from gristline.plans import job
from gristline.plans.trips.tables import TRIP_SCHEMA
from gristline.sources.storage import resolve_output_folder
from gristline.sources.tables import load_table
from gristline.streaming.arrivals import FILES_PER_BATCH, drain, read_folder_stream
from gristline.streaming.sinks import KeyedTable, sum_by_key

STATION = "start_station_name"


def _timestamp_literal(text: str) -> Column:
    return lit(text).cast("timestamp_ntz")


def count_rides(trips: DataFrame, *extra_keys: Column) -> DataFrame:
    """Compute ``total_rides`` by start station and any extra grouping keys."""
    return trips.groupBy(STATION, *extra_keys).agg(
        count("trip_id").alias("total_rides")
    )


@job
def station_monthly_rides(
    spark: SparkSession,
    data_dir: str,
    start: str = "2023-10-01",
    end: str = "2024-10-01",
) -> DataFrame:
    """Count rides per start station and month of the year, from ``start`` to ``end`` inclusive."""
    trips = load_table(spark, data_dir, "bike_trips")
    in_period = trips.filter(
        col("start_time").between(_timestamp_literal(start), _timestamp_literal(end))
    )
    return count_rides(in_period, month("start_time").alias("ride_month"))


@job
def station_year_compare(
    spark: SparkSession, data_dir: str, first_year: int = 2023, second_year: int = 2024
) -> DataFrame:
    """Compare ride counts between two years for start stations that appear in both."""
    # Use timestamp ranges for Parquet predicate pushdown; ``year(start_time)`` isn't pushed down.
    start_time = col("start_time")
    year_filters = {
        year: (start_time >= _timestamp_literal(f"{year}-01-01"))
        & (start_time < _timestamp_literal(f"{year + 1}-01-01"))
        for year in (first_year, second_year)
    }
    in_first_year, in_second_year = year_filters.values()
    ride_counts = [
        count(when(in_year, col("trip_id"))).alias(f"rides_{year}")
        for year, in_year in year_filters.items()
    ]
    return (
        load_table(spark, data_dir, "bike_trips")
        .filter(col(STATION).isNotNull() & (in_first_year | in_second_year))
        .groupBy(STATION)
        .agg(
            *ride_counts,
            (bool_or(in_first_year) & bool_or(in_second_year)).alias("in_both"),
        )
        .filter("in_both")
        .drop("in_both")
    )


@job
def longest_trips(spark: SparkSession, data_dir: str, n_trips: int = 10) -> DataFrame:
    """Return the longest trips by great-circle distance, using a registered SQL function."""
    register_distance_function(spark)
    columns = ["trip_id", STATION, "end_station_name"]
    trips = load_table(spark, data_dir, "bike_trips").selectExpr(
        *columns,
        f"""{DISTANCE_FUNCTION}(start_station_latitude, start_station_longitude,
                                end_station_latitude, end_station_longitude) AS distance_km""",
    )
    sort_keys = [
        F.round("distance_km", 6).desc_nulls_last(),
        *map(asc_nulls_last, columns),
    ]
    top_trips = get_top_k(trips, sort_keys, n_trips).filter("distance_km IS NOT NULL")
    return top_trips.select("place", *columns, "distance_km")


@job
def station_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all start stations by ride count. Ties share a rank and leave a gap after it."""
    stations = count_rides(load_table(spark, data_dir, "bike_trips"))
    # The unpartitioned window stays small: distinct totals sum to at most n rides, so there are
    # no more than sqrt(2n) + 1 of them.
    window = Window.orderBy(desc("total_rides")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    ranks = (
        stations.groupBy("total_rides")
        .count()
        .select(
            "total_rides",
            (zeroifnull(F.sum("count").over(window)) + 1).alias("ride_rank"),
        )
    )
    return stations.join(broadcast(ranks), "total_rides").select(
        *stations.columns, "ride_rank"
    )


@job
def station_summary_refresh(
    spark: SparkSession,
    landing_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Incrementally update the stored ride counts per station from new Parquet trip files."""
    output = resolve_output_folder(spark, output_dir)
    summary = KeyedTable(
        f"{output}/station_summary",
        f"{STATION} string, total_rides bigint",
        merge=sum_by_key([STATION], ["total_rides"]),
        # Each micro-batch updates most stations, so partitioning would not reduce I/O.
        locality=lit(0),
    )
    trips = read_folder_stream(spark, landing_dir, TRIP_SCHEMA, files_per_batch)
    drain(
        trips.select(STATION, "trip_id"),
        f"{output}/station_summary/checkpoint",
        lambda batch, batch_id: summary.upsert(count_rides(batch), batch_id),
    )
    return summary.read(spark)


@job
def feature_profile_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the trips in a single pass, with approximate distinct counts and quartiles."""
    return approximate_profile(load_table(spark, data_dir, "bike_trips"))
