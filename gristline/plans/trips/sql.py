"""Reference SQL queries for the trip jobs."""

TRIPS_CSV_TABLE_LOAD = "SELECT * FROM bike_trips"

TRIPS_DAILY_CLUSTERED_TABLE = """
SELECT start_time::DATE AS ride_date, count(*) AS n_rows, count(trip_id) AS total_rides,
       count(DISTINCT start_station_name) AS n_stations,
       min(start_time) AS first_start, max(start_time) AS last_start
FROM bike_trips GROUP BY ALL
"""

TRIPS_DISTINCT = "SELECT *, count(*) AS n_copies FROM bike_trips GROUP BY ALL"

TRIPS_TAGGED_UNION = """
SELECT 0 AS is_taxi, trip_id, NULL::BIGINT AS example_id, start_time, start_station_name,
       start_station_latitude AS start_latitude, start_station_longitude AS start_longitude,
       NULL::DOUBLE AS fare
FROM bike_trips
UNION ALL
SELECT 1, NULL, example_id,
       CASE WHEN trip_start_timestamp BETWEEN -62135596800 AND 253402300799
            THEN make_timestamp(trip_start_timestamp * 1000000) END,
       NULL, pickup_latitude, pickup_longitude, fare
FROM taxi_trips
"""

STATION_MONTHLY_RIDES = """
SELECT start_station_name, month(start_time)::INT AS ride_month, count(trip_id) AS total_rides
FROM bike_trips
WHERE start_time BETWEEN TIMESTAMP '2023-10-01' AND TIMESTAMP '2024-10-01'
GROUP BY ALL
"""

STATION_YEAR_COMPARE = """
WITH yearly AS (
    SELECT start_station_name, year(start_time) AS year, count(trip_id) AS rides
    FROM bike_trips GROUP BY ALL
)
SELECT start_station_name, a.rides AS rides_2023, b.rides AS rides_2024
FROM yearly a JOIN yearly b USING (start_station_name)
WHERE a.year = 2023 AND b.year = 2024
"""

LONGEST_TRIPS = """
WITH points AS (
    SELECT trip_id, start_station_name, end_station_name,
           radians(start_station_latitude) AS lat1, radians(start_station_longitude) AS lon1,
           radians(end_station_latitude) AS lat2, radians(end_station_longitude) AS lon2
    FROM bike_trips
), measured AS (
    SELECT trip_id, start_station_name, end_station_name,
           2 * 6371 * asin(sqrt(least(1, greatest(0,
               sin((lat2 - lat1) / 2) ** 2 + cos(lat1) * cos(lat2) * sin((lon2 - lon1) / 2) ** 2
           )))) AS distance_km
    FROM points WHERE isfinite(lat1) AND isfinite(lon1) AND isfinite(lat2) AND isfinite(lon2)
)
SELECT row_number() OVER (
           ORDER BY round(distance_km, 6) DESC, trip_id, start_station_name, end_station_name
       )::INT AS place, *
FROM measured QUALIFY place <= 10
"""

STATION_RANK = """
SELECT start_station_name, count(trip_id) AS total_rides,
       rank() OVER (ORDER BY count(trip_id) DESC) AS ride_rank
FROM bike_trips GROUP BY start_station_name
"""
