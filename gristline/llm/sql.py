"""Reference DuckDB queries for the corpus jobs expressible in plain SQL. They assume unique ids."""

_WORDS = r"regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')"
_LOWER_WORDS = f"""
    list_transform({_WORDS}, lambda word:
        translate(word, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'))"""

JACCARD_LINKS = f"""
    WITH RECURSIVE shingles AS (
        SELECT DISTINCT doc_id,
               unnest(list_zip(words, words[2:], words[3:], words[4:],
                               words[5:] || [NULL])[:greatest(len(words) - 4, 1)])::TEXT AS shingle
        FROM (SELECT doc_id, {_LOWER_WORDS} AS words FROM documents)),
    sized AS (SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles),
    links AS MATERIALIZED (
        SELECT a.doc_id, b.doc_id AS other
        FROM sized a JOIN sized b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id
        GROUP BY a.doc_id, b.doc_id, a.size, b.size
        HAVING 5 * count(*) >= 4 * (a.size + b.size - count(*))),
    reached(doc_id, other) AS (
        SELECT doc_id, doc_id FROM documents
        UNION
        SELECT reached.doc_id, links.other FROM reached JOIN links ON links.doc_id = reached.other)
    SELECT doc_id, min(other) AS class_id,
           (SELECT count(*) FROM links WHERE links.doc_id = reached.doc_id) AS n_links
    FROM reached GROUP BY doc_id"""

QUALITY_VERDICTS = rf"""
    WITH split AS (
        SELECT doc_id, coalesce(text, '') AS text, {_WORDS} AS words,
               list_filter(string_split(coalesce(text, ''), chr(10)),
                           lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
        FROM documents),
    windows AS (
        SELECT doc_id, unnest(range(1, len(words) - 1)) AS place,
               unnest(list_zip(words[:-3], words[2:-2], words[3:])) AS triple
        FROM split),
    repeated AS (
        SELECT doc_id, count(DISTINCT place + step) AS n_repeat_words
        FROM (FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, triple) > 1),
             range(3) steps(step)
        GROUP BY doc_id),
    measured AS (
        SELECT split.*, len(words) AS n_words,
               length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
               len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
               len(lines) - len(list_distinct(lines)) AS n_dup_lines,
               coalesce(n_repeat_words, 0) AS n_repeat_words
        FROM split LEFT JOIN repeated USING (doc_id))
    SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
           n_words < 50 OR 2 * n_repeat_words > n_words AS base_failed,
           NOT base_failed
           AND word_chars BETWEEN 3 * n_words AND 10 * n_words
           AND 10 * n_symbols <= n_words
           AND 5 * len(list_filter(words, lambda word: NOT regexp_matches(word, '\pL'))) <= n_words
           AND 2 * n_dup_lines <= len(lines)
           AND 2 * len(regexp_extract_all(text, '\p{{Lu}}')) <= word_chars
           AND 10 * len(list_filter(lines, lambda line:
                   regexp_matches(line, '^[\x20\x09-\x0D]*[-*•‣◦]'))) <= 9 * len(lines)
           AND 10 * len(list_filter(lines, lambda line:
                   regexp_matches(line, '(\.\.\.|…)[\x20\x09-\x0D]*$'))) <= 3 * len(lines)
           AND NOT regexp_matches(text, '[Ll]orem [Ii]psum') AS kept
    FROM measured"""

UNIGRAM_SCORES = f"""
    WITH tokens AS (SELECT doc_id, unnest(list_append({_LOWER_WORDS}, '')) AS token FROM documents),
    counts AS (SELECT token, count(*) AS c FROM tokens GROUP BY token),
    totals AS (SELECT sum(c) + count(*) + 1 AS total FROM counts)
    SELECT doc_id, count(*) AS n_tokens, sum(log10((c + 1) / total)) AS unigram_score
    FROM tokens JOIN counts USING (token), totals GROUP BY doc_id"""

NEAREST_NEIGHBOURS = """
    WITH usable AS MATERIALIZED (
        SELECT vec_id, embedding::DOUBLE[] AS vector FROM embeddings
        WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
          AND len(list_filter(embedding, lambda x: x <> 0)) > 0),
    scored AS (
        SELECT q.vec_id AS query_id, c.vec_id, list_dot_product(q.vector, c.vector) AS score
        FROM usable q JOIN usable c ON len(q.vector) = len(c.vector) AND q.vec_id <> c.vec_id
        WHERE q.vec_id % 20 = 0)
    SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id) AS rank,
           vec_id, score
    FROM scored QUALIFY rank <= 20"""
