"""Reference SQL queries for the corpus jobs."""

from gristline.plans.comments.sql import NON_SPACE_RUN, TERM

# One row per token, with its 0-based document index, position in the document and token id.
ENCODED = f"""
tokenised AS (
    SELECT doc_id, row_number() OVER (ORDER BY doc_id) - 1 AS doc_no,
           regexp_extract_all(text, '{NON_SPACE_RUN}') AS tokens
    FROM documents
), placed AS (
    SELECT doc_id, doc_no, unnest(tokens) AS token, unnest(range(len(tokens))) AS i FROM tokenised
), vocabulary AS (
    SELECT token, row_number() OVER (ORDER BY count(*) DESC, token DESC)::INT AS id
    FROM placed GROUP BY token
), encoded AS (
    SELECT doc_id, doc_no, i, id FROM placed JOIN vocabulary USING (token)
)"""

TOKEN_VOCABULARY = f"WITH {ENCODED} SELECT token, id AS token_id FROM vocabulary"

TOKENIZE_PAD_SHARDS = f"""
WITH {ENCODED}, starts AS (
    SELECT doc_id, list(id ORDER BY i) AS ids FROM encoded WHERE i < 128 GROUP BY doc_id
)
SELECT doc_id, (doc_no % 4)::INT AS shard, doc_no // 32 AS batch_no,
       list_resize(coalesce(ids, []), 128, 0) AS input_ids,
       [(v > 0)::INT FOR v IN input_ids] AS attention_mask, quality::INT AS label
FROM tokenised LEFT JOIN starts USING (doc_id) LEFT JOIN labels USING (doc_id)
"""

PACK_TOKEN_BATCHES = f"""
WITH {ENCODED}, stream AS (
    SELECT doc_id, id, row_number() OVER (ORDER BY doc_id, i) - 1 AS place FROM encoded
)
SELECT place // 128 AS block_no, min(place) // 1024 AS batch_no, min(doc_id) AS first_doc_id,
       list(id ORDER BY place) AS input_ids, input_ids AS labels
FROM stream GROUP BY 1 HAVING count(*) = 128
"""

TFIDF = f"""
WITH counts AS (
    SELECT doc_id, term, count(*) AS tf
    FROM (SELECT doc_id, unnest(regexp_extract_all(lower(text), '{TERM}')) AS term FROM documents)
    GROUP BY ALL
), vocabulary AS (
    SELECT term, count(*) AS df FROM counts GROUP BY term ORDER BY sum(tf) DESC, term LIMIT 5000
), weighted AS (
    SELECT *, tf * (ln((1 + (SELECT count(*) FROM documents)) / (1 + df)) + 1) AS raw
    FROM counts JOIN vocabulary USING (term)
)
SELECT doc_id, term, tf, df, raw / sqrt(sum(raw * raw) OVER (PARTITION BY doc_id)) AS weight
FROM weighted
"""
