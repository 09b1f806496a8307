"""Brute-force DuckDB reference queries for jobs with exact results, run over views named after the corpus tables."""

EXACT_DUPLICATE_GROUPS = r"""
WITH normalised AS (
    SELECT doc_id, length(coalesce(text, '')) AS code_points,
           regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS content
    FROM documents
), grouped AS (
    SELECT doc_id, content, count(*) OVER (PARTITION BY content) AS group_size,
           first_value(doc_id) OVER (PARTITION BY content ORDER BY code_points DESC, doc_id) AS keep_id
    FROM normalised
)
SELECT doc_id, keep_id, group_size, doc_id = keep_id AS kept, sha256(content) AS text_sha256
FROM grouped
"""

REPEATED_PASSAGE_REPORT = r"""
WITH texts AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents
), words AS (
    SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place, len(words) AS n_words FROM texts
), windows AS (
    SELECT *, string_agg(word, ' ') OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING
    ) AS passage
    FROM words
), judged AS (
    SELECT doc_id, word, place, place + 35 <= n_words AND count(*) OVER (PARTITION BY passage) > 1 AS recurs
    FROM windows
), covered AS (
    SELECT doc_id, word, place,
           bool_or(recurs) OVER (PARTITION BY doc_id ORDER BY place ROWS 34 PRECEDING) AS removed
    FROM judged
)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM documents LEFT JOIN covered USING (doc_id)
GROUP BY doc_id
"""

_LOWER_CASE_WORDS = r"""regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
)"""

NEAR_DUPLICATE_GROUPS = f"""
WITH RECURSIVE texts AS (
    SELECT doc_id, {_LOWER_CASE_WORDS} AS words FROM documents
), words AS (
    SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place, len(words) AS n_words FROM texts
), shingles AS (
    SELECT DISTINCT doc_id, string_agg(word, ' ') OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING
    ) AS shingle
    FROM words
    QUALIFY place = 0 OR place + 5 <= n_words
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), shared AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS common
    FROM shingles a JOIN shingles b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id
    GROUP BY ALL
), links AS (
    SELECT one, other
    FROM shared JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * common >= 75 * (a.n_shingles + b.n_shingles - common)
), reachable(doc_id, other) AS (
    SELECT doc_id, doc_id FROM sizes
    UNION
    SELECT doc_id, links.other FROM reachable JOIN links ON links.one = reachable.other
)
SELECT doc_id, n_shingles, min(other) AS component_id, doc_id = min(other) AS kept
FROM sizes JOIN reachable USING (doc_id)
GROUP BY doc_id, n_shingles
"""

# Covers only the language model score columns that do not depend on sampling.
UNIGRAM_SCORES = f"""
WITH tokens AS (
    SELECT doc_id, held_out, unnest(list_append({_LOWER_CASE_WORDS}, '')) AS token
    FROM documents JOIN folds USING (doc_id)
), counts AS (
    SELECT token, count(*) AS occurrences FROM tokens WHERE NOT held_out GROUP BY token
), totals AS (
    SELECT coalesce(sum(occurrences), 0)::BIGINT AS train_tokens, count(*) AS vocabulary FROM counts
)
SELECT doc_id, held_out, count(*) AS n_tokens, count(occurrences) AS n_known, train_tokens,
       sum(log10((coalesce(occurrences, 0) + 1) / (train_tokens + vocabulary + 1))) AS base_score
FROM tokens LEFT JOIN counts USING (token), totals
GROUP BY doc_id, held_out, train_tokens
"""
