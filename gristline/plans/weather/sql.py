"""Reference SQL queries for the weather jobs."""

from gristline.plans.weather.forecasting import CLIMATE_FEATURES, FEATURES
from gristline.plans.weather.readings import MEASURES

_VALUES = f"""
raw_values AS (
    SELECT reading_id, unnest({MEASURES}) AS feature, unnest([{", ".join(MEASURES)}]) AS raw
    FROM weather_readings
), measured AS (
    SELECT reading_id, feature,
           CASE WHEN feature IN ('wv_ms', 'max_wv_ms') AND raw = -9999 THEN 0
                WHEN isfinite(raw) THEN raw END AS x
    FROM raw_values
)"""

FEATURE_HISTOGRAMS = f"""
WITH {_VALUES}, extremes AS (
    SELECT feature, min(x) AS lo, max(x) AS hi FROM measured WHERE x IS NOT NULL GROUP BY ALL
), counts AS (
    SELECT feature, if(lo = hi, 0, least(9, floor(10 * (x - lo) / (hi - lo))))::INT AS bin,
           count(*) AS n
    FROM measured JOIN extremes USING (feature) WHERE x IS NOT NULL GROUP BY ALL
)
SELECT feature, bin, lo + bin * (hi - lo) / 10 AS lower_edge,
       lo + (bin + 1) * (hi - lo) / 10 AS upper_edge, coalesce(n, 0) AS n_rows
FROM (SELECT *, unnest(range(10))::INT AS bin FROM extremes) LEFT JOIN counts USING (feature, bin)
"""

CORRELATION_MATRIX = f"""
WITH {_VALUES}
SELECT a.feature AS feature_a, b.feature AS feature_b, count(a.x + b.x) AS n_pairs,
       if(isfinite(corr(a.x, b.x)), corr(a.x, b.x), NULL) AS correlation
FROM measured a JOIN measured b USING (reading_id) GROUP BY 1, 2
"""

SELECT_BY_CORRELATION = f"""
WITH matrix AS ({CORRELATION_MATRIX}), candidates AS (
    SELECT feature_a AS feature, list_position({MEASURES}, feature_a) AS place,
           correlation AS target_correlation, coalesce(abs(correlation) > 0.2, false) AS is_relevant
    FROM matrix WHERE feature_b = 't_degc' AND feature_a != 't_degc'
), twins AS (
    SELECT later.feature, arg_min(earlier.feature, earlier.place) AS redundant_with
    FROM matrix
    JOIN candidates later ON later.feature = feature_a
    JOIN candidates earlier ON earlier.feature = feature_b
    WHERE later.is_relevant AND earlier.is_relevant AND earlier.place < later.place
      AND abs(correlation) > 0.95
    GROUP BY 1
)
SELECT feature, target_correlation, is_relevant, redundant_with,
       is_relevant AND redundant_with IS NULL AS selected
FROM candidates LEFT JOIN twins USING (feature)
"""

_SCALED = ", ".join(f"""CASE WHEN min({name}) FILTER (split = 'train') OVER ()
                  < max({name}) FILTER (split = 'train') OVER ()
        THEN ({name} - min({name}) FILTER (split = 'train') OVER ())
             / (max({name}) FILTER (split = 'train') OVER ()
                - min({name}) FILTER (split = 'train') OVER ())
        ELSE 1 / (1 + exp(-{name})) END AS {name}""" for name in FEATURES)

SCALED_FEATURES = rf"""
WITH timed AS (
    SELECT reading_id, station_id, try_strptime(date_time, '%d.%m.%Y %H:%M:%S') AS ts,
           {", ".join(f"if(isfinite({name}), {name}, NULL) AS {name}" for name in CLIMATE_FEATURES)},
           CASE WHEN wv_ms = -9999 THEN 0 WHEN isfinite(wv_ms) THEN wv_ms END AS speed,
           if(isfinite(wd_deg), radians(wd_deg), NULL) AS angle
    FROM weather_readings
    WHERE regexp_full_match(date_time, '\d\d\.\d\d\.\d{{4}} \d\d:\d\d:\d\d') AND ts IS NOT NULL
), boundary AS (
    SELECT ts FROM timed QUALIFY row_number() OVER (ORDER BY ts) = (5 * count(*) OVER () + 6) // 7
), unscaled AS (
    SELECT *, if(ts <= (SELECT ts FROM boundary), 'train', 'test') AS split,
           speed * cos(angle) AS wx, speed * sin(angle) AS wy,
           sin(2 * pi() * epoch(ts) / 86400) AS day_sin,
           cos(2 * pi() * epoch(ts) / 86400) AS day_cos,
           sin(2 * pi() * epoch(ts) / 31556952) AS year_sin,
           cos(2 * pi() * epoch(ts) / 31556952) AS year_cos
    FROM timed
)
SELECT reading_id, station_id, ts, split, {_SCALED} FROM unscaled
"""

WEATHER_FORECAST_WINDOWS = f"""
WITH numbered AS (
    SELECT station_id, split, ts, t_degc,
           row_number() OVER (PARTITION BY station_id, split ORDER BY ts, reading_id) - 1 AS i
    FROM ({SCALED_FEATURES})
), members AS (
    SELECT *, i - 6 * j AS window_no FROM (SELECT *, unnest(range(132)) AS j FROM numbered)
)
SELECT station_id, split, window_no, min(ts) AS start_ts,
       list(t_degc ORDER BY j)[1:120] AS history,
       max(ts) AS target_ts, max(t_degc) FILTER (j = 131) AS target
FROM members GROUP BY 1, 2, 3 HAVING count(*) = 132
"""
