"""Reference SQL for the scoring jobs."""

from gristline.plans.loans.applications import GRADES
from gristline.plans.scoring.requests import SERVED_FEATURES

_REQUESTS = r"""
requests AS (
    SELECT DISTINCT ON (request_id) *,
           [CASE WHEN regexp_full_match(v, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                  AND isfinite(try_cast(v AS DOUBLE)) THEN try_cast(v AS DOUBLE) END
            FOR v IN features] AS served
    FROM scoring_log
), judged AS (
    SELECT model_version, score, loan_status FROM requests JOIN loan_applications USING (loan_id)
    WHERE isfinite(score) AND score BETWEEN 0 AND 1 AND loan_status IN (0, 1)
)"""


def _valid_logits_sql(logits: str) -> str:
    return f"len({logits}) = 7 AND len([v FOR v IN {logits} IF isfinite(v)]) = 7"


CONFUSION_RATES = f"""
WITH {_REQUESTS}, graded AS (
    SELECT model_version, loan_grade AS actual, unnest({GRADES}) AS grade,
           {GRADES}[list_position(student_logits, list_max(student_logits))] AS predicted
    FROM requests JOIN loan_applications USING (loan_id)
    WHERE {_valid_logits_sql("student_logits")} AND loan_grade IN {GRADES}
)
SELECT model_version, grade,
       [{", ".join(f"count(*) FILTER (actual = grade AND predicted = '{g}')" for g in GRADES)}]
           AS predicted_counts,
       count(*) FILTER (actual = grade AND predicted = grade) AS tp,
       count(*) FILTER (actual != grade AND predicted = grade) AS fp,
       count(*) FILTER (actual = grade AND predicted != grade) AS fn,
       count(*) FILTER (actual != grade AND predicted != grade) AS tn,
       fp / greatest(fp + tn, 1) AS fpr, fn / greatest(fn + tp, 1) AS fnr
FROM graded GROUP BY 1, 2
"""

CLASSIFICATION_REPORT = f"""
WITH {_REQUESTS}, counted AS (
    SELECT model_version, class,
           count(*) FILTER (loan_status = class AND predicted = class) AS tp,
           count(*) FILTER (predicted = class) AS n_predicted,
           count(*) FILTER (loan_status = class) AS support,
           avg((predicted = loan_status)::INT) AS accuracy
    FROM (SELECT *, (score > 0.5)::INT AS predicted, unnest([0, 1]) AS class FROM judged)
    GROUP BY 1, 2
), classes AS (
    SELECT model_version, if(class = 1, 'Default', 'Non-Default') AS entry,
           tp / greatest(n_predicted, 1) AS "precision", tp / greatest(support, 1) AS recall,
           2 * tp / greatest(n_predicted + support, 1) AS f1, support, accuracy
    FROM counted
)
SELECT * FROM classes
UNION ALL
SELECT model_version, 'macro avg', avg("precision"), avg(recall), avg(f1), sum(support)::BIGINT,
       max(accuracy)
FROM classes GROUP BY 1
UNION ALL
SELECT model_version, 'weighted avg', weighted_avg("precision", support),
       weighted_avg(recall, support), weighted_avg(f1, support), sum(support)::BIGINT, max(accuracy)
FROM classes GROUP BY 1
"""

ROC_CURVE = f"""
WITH {_REQUESTS}
SELECT DISTINCT model_version, score AS threshold,
       count(*) FILTER (loan_status = 1) OVER down AS tp,
       count(*) FILTER (loan_status = 0) OVER down AS fp,
       tp / nullif(sum(loan_status) OVER whole, 0) AS tpr,
       fp / nullif(sum(1 - loan_status) OVER whole, 0) AS fpr
FROM judged
WINDOW whole AS (PARTITION BY model_version),
       down AS (PARTITION BY model_version ORDER BY score DESC)
"""

AUC_LOG_LOSS = f"""
WITH {_REQUESTS}, ranked AS (
    SELECT *, rank() OVER (PARTITION BY model_version ORDER BY score)
              + (count(*) OVER (PARTITION BY model_version, score) - 1) / 2 AS mean_rank
    FROM judged
)
SELECT model_version, count(*) AS n, count(*) FILTER (loan_status = 1) AS n_default,
       (sum(mean_rank * loan_status) - n_default * (n_default + 1) / 2)
           / nullif(n_default * (n - n_default), 0) AS auc,
       avg(-ln(greatest(if(loan_status = 1, score, 1 - score), 1e-15))) AS log_loss
FROM ranked GROUP BY 1
"""

REGRESSION_METRICS = f"""
WITH {_REQUESTS}
SELECT model_version, count(*) AS n, avg((quoted_rate - loan_int_rate) ** 2) AS mse,
       sqrt(mse) AS rmse, avg(abs(quoted_rate - loan_int_rate)) AS mae,
       1 - mse / nullif(var_pop(loan_int_rate), 0) AS r2
FROM requests JOIN loan_applications USING (loan_id)
WHERE isfinite(quoted_rate) AND isfinite(loan_int_rate) GROUP BY 1
"""

SOFT_LABELS = f"""
WITH {_REQUESTS}, weights AS (
    SELECT request_id, unnest(range(7)) AS class,
           exp((unnest(teacher_logits)::DOUBLE - list_max(teacher_logits)::DOUBLE) / 5) AS teacher,
           exp((unnest(student_logits)::DOUBLE - list_max(student_logits)::DOUBLE) / 5) AS student
    FROM requests WHERE {_valid_logits_sql("teacher_logits")} AND {_valid_logits_sql("student_logits")}
), shares AS (
    SELECT *, teacher / sum(teacher) OVER own AS p, student / sum(student) OVER own AS q
    FROM weights WINDOW own AS (PARTITION BY request_id)
)
SELECT request_id, list(p ORDER BY class) AS soft_targets,
       sum(greatest(p, 1e-7) * ln(greatest(p, 1e-7) / greatest(q, 1e-7))) AS divergence
FROM shares GROUP BY 1
"""

FEATURE_SKEW = f"""
WITH {_REQUESTS}, pairs AS (
    SELECT model_version, unnest({SERVED_FEATURES}) AS feature, unnest(served) AS sent,
           unnest([{", ".join(SERVED_FEATURES)}]) AS kept
    FROM requests JOIN loan_applications USING (loan_id) WHERE len(features) = 4
)
SELECT model_version, feature, count(*) AS n_compared,
       count(*) FILTER (sent IS DISTINCT FROM if(isfinite(kept), kept, NULL)) AS n_different,
       n_different / n_compared AS skew_share
FROM pairs GROUP BY 1, 2
"""

REQUEST_BATCH_SCORE = f"""
WITH {_REQUESTS}, scored AS (
    SELECT request_id,
           CASE WHEN features IS NULL THEN 'missing' WHEN len(features) != 4 THEN 'wrong_length'
                WHEN list_count(served) < 4 THEN 'not_numeric' ELSE 'ok' END AS status,
           CASE WHEN status = 'ok' THEN
               -1.38 - 0.02 * (served[1] - 30.7) / 9.2 - 0.03 * (served[2] - 56171) / 72655
               - 0.18 * (served[3] - 8298) / 6163 + 1.01 * (served[4] - 0.186) / 0.159 END AS z
    FROM requests
)
SELECT request_id, status, 1 / (1 + exp(-z)) AS p_default, (z > 0)::INT AS prediction,
       greatest(p_default, 1 - p_default) AS confidence
FROM scored
"""
