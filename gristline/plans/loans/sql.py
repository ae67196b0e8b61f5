"""Reference SQL for the loan jobs whose results do not depend on a seed or a fitted model."""

from gristline.plans.loans.applications import CATEGORIES, NUMBERS


def _fill_missing_sql(column: str) -> str:
    return f"if({column} IS NULL OR isnan({column}), 1, {column})"


LOAN_REPAIR_EXPORT = f"""
SELECT loan_id, if({_fill_missing_sql("person_age")} > 0, {_fill_missing_sql("person_age")}, NULL) AS person_age,
       person_income,
       coalesce(nullif(person_home_ownership, ''), 'Unknown') AS person_home_ownership,
       {_fill_missing_sql("person_emp_length")} AS person_emp_length,
       {_fill_missing_sql("loan_int_rate")} AS loan_int_rate
FROM loan_applications WHERE {_fill_missing_sql("person_income")} >= 5000
"""

LOANS_SORTED_EXPORT = """
SELECT loan_id, row_number() OVER (ORDER BY amount DESC NULLS LAST, loan_id) AS place,
       amount AS loan_amnt
FROM (SELECT loan_id, if(isfinite(loan_amnt), loan_amnt, NULL) AS amount FROM loan_applications)
"""

ORDERED_SPLIT = """
WITH numbered AS (
    SELECT *, row_number() OVER (ORDER BY loan_id) AS i, count(*) OVER () AS n
    FROM loan_applications
)
SELECT loan_id,
       CASE WHEN i <= 7 * n // 10 THEN 'train'
            WHEN i <= 7 * n // 10 + (n - 7 * n // 10) // 2 THEN 'eval' ELSE 'serving' END AS split,
       if(split = 'serving', NULL, loan_status) AS loan_status
FROM numbered
"""

LOAN_CLASS_MEANS = f"""
SELECT loan_status, count(*) AS n_rows,
       {", ".join(f"avg({name}) FILTER (isfinite({name})) AS mean_{name}" for name in NUMBERS)}
FROM loan_applications GROUP BY 1
"""

LOAN_SUMMARY = f"""
WITH numbers AS (
    SELECT feature, if(isfinite(raw), raw, NULL) AS x
    FROM (SELECT unnest({NUMBERS}) AS feature, unnest([{", ".join(NUMBERS)}]) AS raw
          FROM loan_applications)
), categories AS (
    SELECT *, count(*) OVER (PARTITION BY feature, v) AS n
    FROM (SELECT unnest({CATEGORIES}) AS feature, unnest([{", ".join(CATEGORIES)}]) AS v
          FROM loan_applications)
)
SELECT feature, count(*) - count(x) AS n_missing, count(x) AS n_present, avg(x) AS mean,
       stddev_samp(x) AS std, min(x) AS min_value, quantile_cont(x, 0.25) AS q25,
       quantile_cont(x, 0.5) AS q50, quantile_cont(x, 0.75) AS q75, max(x) AS max_value
FROM numbers GROUP BY 1
UNION ALL BY NAME
SELECT feature, count(*) - count(v) AS n_missing, count(v) AS n_present,
       nullif(count(DISTINCT v), 0) AS n_distinct,
       first(v ORDER BY n DESC, v) FILTER (v IS NOT NULL) AS top_value,
       max(n) FILTER (v IS NOT NULL) AS top_count
FROM categories GROUP BY 1
"""
