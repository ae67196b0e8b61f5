"""Reference SQL queries for the taxi jobs."""

from gristline.plans.taxi.examples import FEATURE_TYPES, NUMERIC_FEATURES, TEXT_FEATURES

_INTEGER = r"[+-]?\d+"
_DECIMAL = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"

# Unpivot to one row per example and feature, with non-missing values in x (numeric) or v (text).
CELLS = f"""
raw_cells AS (
    SELECT *, unnest({NUMERIC_FEATURES}) AS feature, false AS is_text,
           unnest([{", ".join(NUMERIC_FEATURES)}]) AS raw_x, NULL AS raw_v
    FROM taxi_trips
    UNION ALL
    SELECT *, unnest({TEXT_FEATURES}), true, NULL, unnest([{", ".join(TEXT_FEATURES)}])
    FROM taxi_trips
), cells AS (
    SELECT *, if(isfinite(raw_x), raw_x, NULL) AS x, if(raw_v IN ('', '?'), NULL, raw_v) AS v,
           x IS NOT NULL OR v IS NOT NULL AS is_present,
           CASE WHEN trip_start_timestamp BETWEEN -62135596800 AND 253402300799
                THEN make_timestamp(trip_start_timestamp * 1000000)::DATE END AS span_date
    FROM raw_cells
)"""

_STATISTICS = """
count(*) FILTER (is_present) AS n_present, avg((NOT is_present)::INT) AS missing_share,
avg(x) AS mean, stddev_pop(x) AS std, min(x) AS min_value, max(x) AS max_value,
avg((x = 0)::INT) AS zero_share,
if(bool_or(is_text), count(DISTINCT v), NULL) AS n_distinct, avg(length(v)) AS mean_length"""

FEATURE_PROFILE = (
    f"WITH {CELLS} SELECT dataset, feature, {_STATISTICS} FROM cells GROUP BY 1, 2"
)

SLICED_PROFILE = f"""
WITH {CELLS}, train AS (SELECT * FROM cells WHERE dataset = 'train')
SELECT 'all' AS slice_kind, NULL::VARCHAR AS payment_type, NULL::BIGINT AS trip_start_day, feature,
       {_STATISTICS}
FROM train GROUP BY feature
UNION ALL
SELECT 'payment', payment_type, NULL, feature, {_STATISTICS}
FROM train WHERE payment_type NOT IN ('', '?') GROUP BY payment_type, feature
UNION ALL
SELECT 'payment_day', payment_type, trip_start_day, feature, {_STATISTICS}
FROM train WHERE payment_type NOT IN ('', '?') AND trip_start_day IN (1, 7)
GROUP BY payment_type, trip_start_day, feature
"""

COMPARE_PROFILES = f"""
WITH profiled AS ({FEATURE_PROFILE}), listed AS (
    SELECT dataset, feature,
           unnest(['missing_share', 'mean', 'std', 'min', 'max', 'zero_share']) AS statistic,
           unnest([missing_share, mean, std, min_value, max_value, zero_share]) AS x
    FROM profiled WHERE n_distinct IS NULL
    UNION ALL
    SELECT dataset, feature, unnest(['missing_share', 'n_distinct', 'mean_length']),
           unnest([missing_share, n_distinct, mean_length])
    FROM profiled WHERE n_distinct IS NOT NULL
)
SELECT feature, statistic, coalesce(max(x) FILTER (dataset = 'train'), max(if_none)) AS train_value,
       coalesce(max(x) FILTER (dataset = 'eval'), max(if_none)) AS eval_value,
       eval_value - train_value AS difference
FROM (SELECT *, if(statistic = 'n_distinct', 0, NULL) AS if_none FROM listed) GROUP BY 1, 2
"""

VALUE_COUNTS = f"""
WITH {CELLS}
SELECT feature, raw_v AS value, count(*) AS n,
       count(*) / sum(count(*)) OVER (PARTITION BY feature) AS share,
       row_number() OVER (PARTITION BY feature ORDER BY count(*) DESC, raw_v) = 1 AS is_top
FROM cells WHERE raw_v IS NOT NULL GROUP BY feature, raw_v
"""

BOX_STATS = f"""
WITH {CELLS}, chosen AS (
    SELECT (fare >= 10)::INT AS high_fare, feature, x FROM cells
    WHERE isfinite(fare) AND is_present AND feature IN ('trip_miles', 'trip_seconds', 'tips')
), boxes AS (
    SELECT high_fare, feature, count(*) AS n_present, quantile_cont(x, 0.25) AS q1,
           quantile_cont(x, 0.5) AS median, quantile_cont(x, 0.75) AS q3
    FROM chosen GROUP BY 1, 2
), fenced AS (
    SELECT *, x BETWEEN q1 - 1.5 * (q3 - q1) - 1e-9 AND q3 + 1.5 * (q3 - q1) + 1e-9 AS inside
    FROM chosen JOIN boxes USING (high_fare, feature)
)
SELECT high_fare, feature, n_present, q1, median, q3, min(x) FILTER (inside) AS whisker_low,
       max(x) FILTER (inside) AS whisker_high, count(*) FILTER (NOT inside) AS n_outliers
FROM fenced GROUP BY ALL
"""

_INTEGER_FEATURES = [name for name, dtype in FEATURE_TYPES.items() if dtype == "bigint"]

INFER_CONTRACT = f"""
WITH {CELLS}
SELECT feature,
       CASE WHEN feature IN {_INTEGER_FEATURES} OR bool_and(regexp_full_match(v, '{_INTEGER}'))
            THEN 'INT'
            WHEN NOT bool_or(is_text) OR bool_and(regexp_full_match(v, '{_DECIMAL}')) THEN 'FLOAT'
            ELSE 'BYTES' END AS value_type,
       CASE WHEN bool_and(is_present) THEN 'required'
            WHEN bool_or(is_present) THEN 'optional' ELSE 'absent' END AS presence,
       bool_or(is_present)::INT AS max_values,
       CASE WHEN value_type = 'BYTES' AND count(DISTINCT v) BETWEEN 1 AND 100
            THEN list_sort(list(DISTINCT v) FILTER (is_present)) END AS allowed_values
FROM cells WHERE dataset = 'train' GROUP BY feature
"""

VALIDATE_AGAINST_TRAIN = f"""
WITH {CELLS}, counted AS (
    SELECT dataset, feature, presence, count(*) AS n_rows,
           count(*) FILTER (is_present) AS n_present,
           count(*) FILTER (value_type = 'INT' AND NOT regexp_full_match(v, '{_INTEGER}')
                         OR value_type = 'FLOAT' AND NOT regexp_full_match(v, '{_DECIMAL}'))
                         AS n_typed,
           count(*) FILTER (NOT list_contains(allowed_values, v)) AS n_unexpected
    FROM cells JOIN ({INFER_CONTRACT}) USING (feature) GROUP BY 1, 2, 3
), kinds AS (
    SELECT dataset, feature, n_rows,
           unnest(['missing_column', 'low_presence', 'new_column', 'wrong_type',
                   'unexpected_value'])
               AS kind,
           unnest([if(presence = 'required' AND n_present = 0, n_rows, 0),
                   if(presence = 'required' AND n_present > 0, n_rows - n_present, 0),
                   if(presence = 'absent', n_present, 0), n_typed, n_unexpected]) AS n_bad
    FROM counted
)
SELECT dataset, feature, kind, n_bad, n_bad / n_rows AS fraction FROM kinds WHERE n_bad > 0
"""

VALIDATE_CURATED = f"""
WITH {CELLS}, allowed AS (
    SELECT if(feature = 'dropoff_census_tract', 'pickup_census_tract', feature) AS feature, v,
           true AS is_known
    FROM cells WHERE dataset = 'train' AND feature != 'pickup_census_tract' AND v IS NOT NULL
    UNION SELECT 'payment_type', 'Prepaid', true
), ranges(feature, lo, hi) AS (
    VALUES ('trip_start_hour', 0, 23), ('trip_start_day', 1, 7), ('trip_start_month', 1, 12)
), checks AS (
    SELECT dataset, feature, 'domain' AS check_kind, count(v) AS n_checked,
           count(v) - count(is_known) AS n_bad
    FROM cells LEFT JOIN allowed USING (feature, v)
    WHERE feature IN ('payment_type', 'company', 'pickup_census_tract') GROUP BY 1, 2
    UNION ALL
    SELECT dataset, feature, 'range', count(x), count(*) FILTER (x NOT BETWEEN lo AND hi)
    FROM cells JOIN ranges USING (feature) GROUP BY 1, 2
    UNION ALL
    SELECT dataset, feature, 'presence', count(*), count(*) - count(x)
    FROM cells WHERE feature = 'tips' AND dataset != 'serving' GROUP BY 1, 2
)
SELECT *, n_bad = 0
          OR feature IN ('company', 'pickup_census_tract') AND 10 * n_bad <= n_checked AS passed
FROM checks
"""

DRIFT_AND_SERVING_SKEW = f"""
WITH {CELLS}, comparisons(comparison, other, one_in) AS (
    VALUES ('drift', 'eval', 1000), ('skew', 'serving', 100)
), counts AS (
    SELECT comparison, feature, v, count(*) FILTER (dataset = 'train') AS a,
           count(*) FILTER (dataset = other) AS b
    FROM cells JOIN comparisons ON dataset IN ('train', other) WHERE v IS NOT NULL GROUP BY 1, 2, 3
), gaps AS (
    SELECT *, abs(a * sum(b) OVER sides - b * sum(a) OVER sides) AS gap,
           sum(a) OVER sides * sum(b) OVER sides AS scale
    FROM counts WINDOW sides AS (PARTITION BY comparison, feature)
), widest AS (
    SELECT * FROM gaps WHERE scale > 0
    QUALIFY row_number() OVER (PARTITION BY comparison, feature ORDER BY gap DESC, v) = 1
)
SELECT comparison, feature, gap / scale AS distance, v AS top_value,
       coalesce(gap * one_in > scale, false) AS is_anomaly
FROM (SELECT *, unnest({TEXT_FEATURES}) AS feature FROM comparisons)
LEFT JOIN widest USING (comparison, feature)
"""

DAILY_DRIFT = f"""
WITH {CELLS}, counts AS (
    SELECT feature, span_date, v, count(*) AS n,
           dense_rank() OVER (PARTITION BY feature ORDER BY span_date) AS day_no
    FROM cells WHERE v IS NOT NULL AND span_date IS NOT NULL GROUP BY 1, 2, 3
), spans AS (
    SELECT feature, day_no, span_date, sum(n) AS n_present,
           lag(span_date) OVER along AS previous_date, lag(sum(n)) OVER along AS n_before
    FROM counts GROUP BY 1, 2, 3 WINDOW along AS (PARTITION BY feature ORDER BY span_date)
), paired AS (
    SELECT feature, day_no, coalesce(n, 0) AS a, coalesce(earlier, 0) AS b
    FROM counts
    FULL JOIN (SELECT feature, day_no + 1 AS day_no, v, n AS earlier FROM counts)
    USING (feature, day_no, v)
)
SELECT feature, span_date, previous_date, n_present::BIGINT AS n_present,
       max(abs(a / n_present - b / n_before)) AS distance,
       bool_or(100 * abs(a * n_before - b * n_present) > 3 * n_present * n_before) AS is_drift
FROM paired JOIN spans USING (feature, day_no) WHERE day_no > 1 GROUP BY 1, 2, 3, 4
"""


def _impute_sql(name: str, statistic: str) -> str:
    return f"""coalesce(if(isfinite({name}::DOUBLE), {name}, NULL),
        (SELECT {statistic}(x) FROM train WHERE feature = '{name}')) AS {name}"""


def _one_hot_sql(name: str) -> str:
    categories = f"coalesce({name}_values, [])"
    return f"[(known IS NOT DISTINCT FROM {name})::INT FOR known IN {categories}] AS {name}_hot"


IMPUTE_ONE_HOT = f"""
WITH {CELLS}, train AS (SELECT * FROM cells WHERE dataset = 'train' AND is_present), categories AS (
    SELECT list_sort(list(DISTINCT v) FILTER (feature = 'payment_type')) AS payment_type_values,
           list_sort(list(DISTINCT v) FILTER (feature = 'company')) AS company_values
    FROM train
)
SELECT example_id, {_impute_sql("trip_miles", "median")}, {_impute_sql("trip_seconds", "median")},
       {_impute_sql("fare", "avg")}, {_one_hot_sql("payment_type")}, {_one_hot_sql("company")}, trip_start_hour
FROM taxi_trips, categories
"""

TOP_COMPANIES = """
SELECT row_number() OVER (ORDER BY round(sum(fare), 2) DESC, company)::INT AS place, company,
       count(*) AS n_trips, round(sum(fare), 2) AS total_fare
FROM taxi_trips WHERE company NOT IN ('', '?') AND isfinite(fare)
GROUP BY company QUALIFY place <= 10
"""
