"""Reference SQL queries for the sensor jobs."""

from gristline.plans.sensors.jobs import AXES

SENSOR_LINE_INGEST = r"""
WITH split_lines AS (
    SELECT line_id, string_split(replace(replace(line, ',;', ''), ';', ''), ',') AS f
    FROM sensor_lines
), judged AS (
    SELECT line_id, f, CASE
        WHEN len(f) != 6 OR f[6] = '' THEN 'bad_shape'
        WHEN f[2] != ''
         AND list_bool_and([regexp_full_match(v, '[+-]?\d+') AND try_cast(v AS BIGINT) IS NOT NULL
                            FOR v IN [f[1], f[3]]])
         AND list_bool_and([regexp_full_match(v, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                            AND coalesce(isfinite(try_cast(v AS DOUBLE)), false) FOR v IN f[4:6]])
        THEN 'ok' ELSE 'bad_value' END AS status
    FROM split_lines
)
SELECT line_id, status, g[1]::BIGINT AS user_id, g[2] AS activity, g[3]::BIGINT AS uptime_ns,
       g[4]::DOUBLE AS x_acc, g[5]::DOUBLE AS y_acc, g[6]::DOUBLE AS z_acc
FROM (SELECT *, CASE WHEN status = 'ok' THEN f END AS g FROM judged)
"""

_MIN_MAX_COLUMNS = ", ".join(
    f"min({axis}) AS lo_{axis}, max({axis}) AS hi_{axis}" for axis in AXES
)
_SCALED_COLUMNS = ", ".join(
    f"""CASE WHEN lo_{axis} < hi_{axis} THEN ({axis} - lo_{axis}) / (hi_{axis} - lo_{axis})
             ELSE 1 / (1 + exp(-{axis})) END AS {axis}"""
    for axis in AXES
)

SENSOR_FEATURE_PREP = f"""
WITH readings AS (
    SELECT *, if((user_id % 36 + 36) % 36 BETWEEN 1 AND 30, 'train', 'test') AS split
    FROM ({SENSOR_LINE_INGEST}) WHERE status = 'ok'
), activities AS (
    SELECT activity, row_number() OVER (ORDER BY count(*) DESC, activity DESC) - 1 AS id
    FROM readings WHERE split = 'train' GROUP BY activity
)
SELECT line_id, user_id, split, coalesce(id, -1)::INT AS activity_id, {_SCALED_COLUMNS}
FROM readings LEFT JOIN activities USING (activity),
     (SELECT {_MIN_MAX_COLUMNS} FROM readings WHERE split = 'train')
"""

SENSOR_ACTIVITY_WINDOWS = f"""
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY line_id) - 1 AS i
    FROM ({SENSOR_FEATURE_PREP})
), members AS (
    SELECT *, unnest([i // 40 - 1, i // 40]) AS window_no FROM numbered
), commonest AS (
    SELECT user_id, window_no, activity_id FROM members GROUP BY 1, 2, 3
    QUALIFY row_number() OVER (
        PARTITION BY user_id, window_no ORDER BY count(*) DESC, activity_id) = 1
), full_windows AS (
    SELECT user_id, window_no, split, min(line_id) AS first_line_id,
           {", ".join(f"list({axis} ORDER BY i) AS {axis}" for axis in AXES)}
    FROM members GROUP BY 1, 2, 3 HAVING count(*) = 80
)
SELECT * FROM full_windows JOIN commonest USING (user_id, window_no)
"""

SENSOR_ACTIVITY_COUNTS = f"""
SELECT activity, count(*) AS n_readings, count(DISTINCT user_id) AS n_users
FROM ({SENSOR_LINE_INGEST}) WHERE status = 'ok' GROUP BY 1
"""
