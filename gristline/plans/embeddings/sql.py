"""Reference SQL queries for the embedding jobs that don't depend on a random seed."""

SELECT_K_BEST = """
WITH elements AS (
    SELECT label, unnest(range(len(embedding)))::INT AS feature_index,
           unnest(embedding)::DOUBLE AS x
    FROM embeddings WHERE label IS NOT NULL
), centred AS (
    SELECT *, avg(x) OVER (PARTITION BY feature_index) AS overall,
           avg(x) OVER (PARTITION BY feature_index, label) AS own
    FROM elements WHERE isfinite(x)
), scored AS (
    SELECT feature_index,
           sum((own - overall) ** 2) / nullif(count(DISTINCT label) - 1, 0)
               / (nullif(sum((x - own) ** 2), 0) / (count(*) - count(DISTINCT label))) AS f_score
    FROM centred GROUP BY 1
)
SELECT *, row_number() OVER (ORDER BY f_score DESC NULLS LAST, feature_index)::INT AS place,
       place <= 20 AND f_score IS NOT NULL AS selected
FROM scored
"""
