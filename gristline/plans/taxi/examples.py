"""Schema, loader and column helpers for the taxi table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from gristline.functions.times import from_epoch_seconds
from gristline.sources.tables import load_table

FEATURE_TYPES = {
    "pickup_community_area": "bigint",
    "fare": "double",
    "trip_start_month": "bigint",
    "trip_start_hour": "bigint",
    "trip_start_day": "bigint",
    "trip_start_timestamp": "bigint",
    "pickup_latitude": "double",
    "pickup_longitude": "double",
    "dropoff_latitude": "double",
    "dropoff_longitude": "double",
    "trip_miles": "double",
    "pickup_census_tract": "string",
    "dropoff_census_tract": "string",
    "payment_type": "string",
    "company": "string",
    "trip_seconds": "bigint",
    "dropoff_community_area": "bigint",
    "tips": "double",
}
FEATURES = list(FEATURE_TYPES)
TEXT_FEATURES = [name for name, dtype in FEATURE_TYPES.items() if dtype == "string"]
NUMERIC_FEATURES = [name for name in FEATURES if name not in TEXT_FEATURES]
EXAMPLE_SCHEMA = ", ".join(["example_id bigint", *map(" ".join, FEATURE_TYPES.items())])

TRAIN, EVAL, SERVING = "train", "eval", "serving"


def load_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all taxi examples, each tagged with its source ``dataset``."""
    return load_table(spark, data_dir, "taxi_trips")


def in_dataset(*names: str) -> Column:
    """Return a predicate matching examples in any of the given datasets."""
    return col("dataset").isin(*names)


def trip_date() -> Column:
    """Return the trip start date in UTC."""
    return from_epoch_seconds(col("trip_start_timestamp")).cast("date")
