"""Reference SQL for the log jobs."""

_NUMBER = r"[+-]?\d+(?:\.\d*)?(?:[eE][+-]?\d+)?"
_DRIFT_EVENT_PATTERN = r"(?s)Data drift detected in batch (\d{1,18}) - sample_index: (\d{1,18}), drift_type: (.+)"

LOG_TRAINING_METRICS = rf"""
WITH markers(metric, marker) AS (
    VALUES ('f1_score', 'F1 Score: '), ('fpr', 'False Positive Rate: '),
           ('fnr', 'False Negative Rate: ')
), rests AS (
    SELECT DISTINCT line_id, log_type, metric,
           substr(line, strpos(line, marker) + length(marker)) AS rest
    FROM log_lines JOIN markers ON contains(line, marker)
), lists AS (
    SELECT *, regexp_extract_all(
        regexp_extract(rest, '^\[ *{_NUMBER}(?: +{_NUMBER})* *\]'), '{_NUMBER}') AS numbers
    FROM rests
)
SELECT line_id, metric, -1 AS class_index, log_type,
       regexp_extract(rest, '^{_NUMBER}')::DOUBLE AS value
FROM rests WHERE regexp_matches(rest, '^{_NUMBER}')
UNION ALL
SELECT line_id, metric, unnest(range(len(numbers)))::INT, log_type, unnest(numbers)::DOUBLE
FROM lists
"""

LOG_DRIFT_EVENTS = f"""
SELECT DISTINCT line_id, file_name,
       regexp_extract(line, '{_DRIFT_EVENT_PATTERN}', 1)::BIGINT AS batch_count,
       regexp_extract(line, '{_DRIFT_EVENT_PATTERN}', 2)::BIGINT AS sample_index,
       regexp_extract(line, '{_DRIFT_EVENT_PATTERN}', 3) AS drift_type
FROM log_lines WHERE log_type = 'drift' AND regexp_matches(line, '{_DRIFT_EVENT_PATTERN}')
"""
