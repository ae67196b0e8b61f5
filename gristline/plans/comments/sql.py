"""Reference SQL for the comment jobs whose results don't depend on a seed or a fitted model."""

RULE_NAMES = [
    "keyword_my",
    "keyword_subscribe",
    "keyword_http",
    "keyword_please",
    "keyword_song",
    "regex_check_out",
    "short_comment",
    "has_person",
    "polarity",
    "subjectivity",
]
NON_SPACE_RUN = r"[^\t-\r\x{85}\p{Z}]+"
TERM = r"[\p{L}\p{Nd}_]{2,}"

COMMENT_ANNOTATIONS = r"""
WITH tokens AS (
    SELECT comment_id, lower(unnest(regexp_extract_all(text, '\p{L}+'))) AS word FROM video_comments
)
SELECT comment_id, count(word)::INT AS n_tokens,
       count(*) FILTER (pos = 'NOUN')::INT AS n_nouns,
       count(*) FILTER (pos = 'VERB')::INT AS n_verbs,
       count(*) FILTER (pos = 'ADJ')::INT AS n_adjectives,
       count(*) FILTER (pos = 'PERSON')::INT AS n_persons,
       coalesce(avg(polarity) FILTER (isfinite(polarity)), 0) AS polarity,
       coalesce(avg(subjectivity) FILTER (isfinite(subjectivity)), 0) AS subjectivity
FROM video_comments LEFT JOIN tokens USING (comment_id) LEFT JOIN word_lexicon USING (word)
GROUP BY 1
"""

_ANNOTATED = f"""
annotated AS (
    SELECT *, lower(coalesce(text, '')) AS lowered,
           len(regexp_extract_all(lowered, '{NON_SPACE_RUN}')) < 5 AS is_short
    FROM video_comments JOIN ({COMMENT_ANNOTATIONS}) USING (comment_id)
)"""

COMMENT_RULE_VOTES = f"""
WITH {_ANNOTATED}
SELECT comment_id, [
    if(contains(lowered, 'my'), 1, -1),
    if(contains(lowered, 'subscribe'), 1, -1),
    if(contains(lowered, 'http'), 1, -1),
    if(regexp_matches(lowered, 'please|plz'), 1, -1),
    if(contains(lowered, 'song'), 0, -1),
    if(regexp_matches(lowered, 'check.*out'), 1, -1),
    if(is_short, 0, -1),
    if(n_tokens < 20 AND n_persons > 0, 0, -1),
    if(polarity > 0.9, 0, -1),
    if(subjectivity >= 0.5, 0, -1)
] AS votes
FROM annotated
"""

COMMENT_SLICES = rf"""
WITH {_ANNOTATED}
SELECT comment_id, is_short AS short_comment,
       regexp_matches(lowered, 'please|plz') AS keyword_please,
       regexp_matches(lowered, 'check.*out') AS regex_check_out,
       coalesce(regexp_matches(text, '[\pL\p{{Nd}}_]\.ly'), false) AS short_link,
       polarity > 0.9 AS high_polarity
FROM annotated
"""

_SINGLE_VOTES = f"""
single_votes AS (
    SELECT comment_id, label, votes, unnest(range(10))::INT AS rule_index, unnest(votes) AS vote
    FROM ({COMMENT_RULE_VOTES}) JOIN video_comments USING (comment_id)
)"""

RULE_SUMMARY = f"""
WITH {_SINGLE_VOTES}
SELECT {RULE_NAMES}[rule_index + 1] AS rule_name, rule_index, nullif(max(vote), -1) AS polarity,
       avg((vote != -1)::INT) AS coverage,
       avg((vote != -1 AND len([v FOR v IN votes IF v != -1]) > 1)::INT) AS overlap,
       avg((vote != -1 AND list_contains(votes, 1 - vote))::INT) AS conflict,
       count(*) FILTER (vote != -1 AND label = vote) AS n_correct,
       count(*) FILTER (vote != -1 AND label = 1 - vote) AS n_incorrect,
       n_correct / nullif(n_correct + n_incorrect, 0) AS accuracy
FROM single_votes GROUP BY rule_index
"""

VOTE_BUCKETS = f"""
WITH {_SINGLE_VOTES}
SELECT a.rule_index AS rule_a, b.rule_index AS rule_b, a.vote AS vote_a, b.vote AS vote_b,
       count(*) AS n_comments, min(comment_id) AS first_comment_id
FROM single_votes a JOIN single_votes b USING (comment_id)
WHERE a.rule_index < b.rule_index GROUP BY ALL
"""

MAJORITY_VOTE = f"""
SELECT comment_id, len([v FOR v IN votes IF v = 1])::INT AS n_spam,
       len([v FOR v IN votes IF v = 0])::INT AS n_ham,
       CASE WHEN n_spam > n_ham THEN 1 WHEN n_ham > n_spam THEN 0 ELSE -1 END AS majority_label
FROM ({COMMENT_RULE_VOTES})
"""

NGRAM_COUNTS = f"""
WITH tokenised AS (
    SELECT comment_id, dense_rank() OVER (ORDER BY file_name) % 5 != 0 AS is_train,
           regexp_extract_all(lower(text), '{TERM}') AS tokens
    FROM video_comments
), placed AS (
    SELECT comment_id, is_train, unnest(tokens) AS token, unnest(range(len(tokens))) AS i
    FROM tokenised
), ahead AS (
    SELECT *, list(token) OVER (
        PARTITION BY comment_id ORDER BY i ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS run
    FROM placed
), grams AS (
    SELECT comment_id, is_train, array_to_string(run[1:size], ' ') AS ngram
    FROM (SELECT *, unnest(range(1, len(run) + 1)) AS size FROM ahead)
), vocabulary AS (
    SELECT ngram, row_number() OVER (ORDER BY ngram) - 1 AS term_id
    FROM grams WHERE is_train GROUP BY ngram
)
SELECT comment_id, ngram, term_id, count(*) AS n
FROM grams JOIN vocabulary USING (ngram) GROUP BY ALL
"""

HASHED_SEQUENCES = r"""
WITH worded AS (
    SELECT comment_id,
           regexp_extract_all(lower(coalesce(text, '')), '(?:[^ \t\n[:punct:]]|'')+') AS words
    FROM video_comments
)
SELECT comment_id, len(words)::INT AS n_words,
       list_resize([
           (((('0x' || md5(w)[1:16])::UBIGINT % 29999)::HUGEINT * 18446744073709551616
             + ('0x' || md5(w)[17:32])::UBIGINT) % 29999 + 1)::INT
           FOR w IN words[1:30]], 30, 0) AS token_ids
FROM worded
"""
