"""Great-circle distance and polar coordinate conversion."""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import cos, radians, sin

EARTH_RADIUS_KM = 6371
DISTANCE_FUNCTION = "great_circle_km"

_HAVERSINE = """least(1D, greatest(0D,
    pow(sin(radians(lat2 - lat1) / 2), 2)
    + cos(radians(lat1)) * cos(radians(lat2)) * pow(sin(radians(lon2 - lon1) / 2), 2)))"""


def register_distance_function(
    spark: SparkSession, name: str = DISTANCE_FUNCTION
) -> None:
    """Create or replace the SQL function ``name(lat1, lon1, lat2, lon2)``.

    It takes two points in degrees and returns their haversine distance in kilometres, or null
    unless all four coordinates are finite. Spark inlines it into the queries that call it.
    """
    spark.sql(f"""
        CREATE OR REPLACE TEMPORARY FUNCTION
            {name}(lat1 DOUBLE, lon1 DOUBLE, lat2 DOUBLE, lon2 DOUBLE)
        RETURNS DOUBLE
        RETURN CASE WHEN abs(lat1) + abs(lon1) + abs(lat2) + abs(lon2) < double('Infinity')
            THEN {EARTH_RADIUS_KM} * 2 * atan2(sqrt({_HAVERSINE}), sqrt(1 - {_HAVERSINE})) END
    """)


def polar_to_xy(magnitude: Column, degrees: Column) -> tuple[Column, Column]:
    """Convert a magnitude and direction to x and y, avoiding the discontinuity at 360 degrees."""
    angle = radians(degrees)
    return magnitude * cos(angle), magnitude * sin(angle)
