"""Reference queries in DuckDB SQL, used by tests to verify the corpus jobs."""

from string import ascii_lowercase, ascii_uppercase

EXACT_DUPLICATE_GROUPS_SQL = r"""
WITH texts AS (
    SELECT doc_id, length(coalesce(text, '')) AS chars,
           regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS content
    FROM documents
)
SELECT doc_id,
       first_value(doc_id) OVER (PARTITION BY content ORDER BY chars DESC, doc_id) AS keep_id,
       count(*) OVER (PARTITION BY content) AS group_size,
       doc_id = keep_id AS kept,
       sha256(content) AS text_sha256
FROM texts
"""

_LOWERCASE_TEXT_SQL = f"""
SELECT doc_id, translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}') AS text
FROM documents
"""

# The exact-match columns of the license report.
EXACT_NOTICE_POSITIONS_SQL = rf"""
WITH texts AS (
    SELECT doc_id, regexp_extract_all(text, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM ({_LOWERCASE_TEXT_SQL})
), following AS (
    SELECT doc_id, place, string_agg(word || ' ', '') OVER (
               PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 3 FOLLOWING
           ) AS next_words
    FROM (SELECT doc_id, unnest(range(len(words))) AS place, unnest(words) AS word FROM texts)
), places AS (
    SELECT doc_id, place, label
    FROM following
    JOIN (
        VALUES ('under the mit license ', 'mit'),
               ('apache license version 2 ', 'apache-2'),
               ('cc by nc ', 'cc-by-nc')
    ) AS notices(phrase, label) ON starts_with(next_words, phrase)
)
SELECT doc_id, len(words) AS n_words, count(place) AS n_base,
       min(place) AS first_word, max(place) AS last_word,
       coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM texts
LEFT JOIN places USING (doc_id)
GROUP BY doc_id, len(words)
"""

# The count-based fluency score columns. $held_out lists the ids excluded from training.
UNIGRAM_SCORES_SQL = rf"""
WITH tokens AS (
    SELECT doc_id, unnest(regexp_extract_all(text, '[^\x20\x09-\x0D]+') || ['']) AS token
    FROM ({_LOWERCASE_TEXT_SQL})
), counts AS (
    SELECT token, count(*) AS seen
    FROM tokens
    WHERE doc_id NOT IN (SELECT unnest($held_out::BIGINT[]))
    GROUP BY token
)
SELECT doc_id, count(*) AS n_tokens, count(seen) AS n_known,
       (SELECT coalesce(sum(seen), 0)::BIGINT FROM counts) AS train_tokens,
       sum(log10((coalesce(seen, 0) + 1) / (SELECT coalesce(sum(seen + 1), 0) + 1 FROM counts)))
           AS base_score
FROM tokens
LEFT JOIN counts USING (token)
GROUP BY doc_id
"""
