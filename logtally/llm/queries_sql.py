"""DuckDB equivalents of the reports that can be expressed in SQL."""

DEDUPLICATED_LINES_SQL = r"""
WITH split AS (
    SELECT row_number() OVER () AS row_no, doc_id,
        string_split(coalesce(text, ''), chr(10)) AS lines
    FROM documents
), numbered AS (
    SELECT row_no, doc_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no
    FROM split
), keyed AS (
    SELECT *, translate(
        regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS line_key
    FROM numbered
), shared AS (
    SELECT line_key, max(doc_id) AS keeper FROM keyed WHERE length(line_key) >= 40
    GROUP BY line_key HAVING count(DISTINCT [doc_id]) >= 5
), judged AS (
    SELECT keyed.*, keeper IS NOT NULL AND doc_id IS DISTINCT FROM keeper AS dropped
    FROM keyed LEFT JOIN shared USING (line_key)
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
    sha256(coalesce(string_agg(line, chr(10) ORDER BY line_no) FILTER (NOT dropped), ''))
        AS kept_sha256
FROM judged GROUP BY row_no, doc_id
"""

# Covers only the `license_labels` columns that relate to licence names.
LICENSE_NAMES_SQL = r"""
WITH worded AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM documents
), numbered AS (
    SELECT row_no, unnest(words) AS word, generate_subscripts(words, 1) - 1 AS place FROM worded
), ahead AS (
    SELECT row_no, place, string_agg(word, ' ') OVER (
        PARTITION BY row_no ORDER BY place ROWS BETWEEN CURRENT ROW AND 3 FOLLOWING) AS phrase
    FROM numbered
), named AS (
    SELECT row_no, place, CASE
        WHEN phrase = 'gnu general public license' THEN 'gpl'
        WHEN starts_with(phrase || ' ', 'apache license ') THEN 'apache'
        WHEN starts_with(phrase || ' ', 'cc by ') THEN 'cc-by'
        WHEN starts_with(phrase || ' ', 'mit license ') THEN 'mit' END AS label
    FROM ahead
)
SELECT doc_id, len(words) AS n_words, count(label) AS n_base, min(place) AS first_word,
    max(place) AS last_word,
    coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM worded LEFT JOIN (FROM named WHERE label IS NOT NULL) USING (row_no)
GROUP BY row_no, doc_id, len(words)
"""
