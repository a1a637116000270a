"""DuckDB SQL equivalents of the plans in `texts`."""

from logtally.plans.shared_sql import (
    FILE_LINES,
    FILE_WORDS,
    split_lines_sql,
    split_words_sql,
)

FILE_LINES_SQL = (
    f"WITH {FILE_LINES} SELECT file_path, line_no, line_text FROM file_lines"
)

LINE_WORDS_SQL = f"""
SELECT line_id, generate_subscripts(words, 1)::INTEGER AS word_no, unnest(words) AS word
FROM (SELECT line_id, {split_words_sql("line_text")} AS words FROM socket_lines)
"""

TOP_WORDS_SQL = f"""
WITH {FILE_WORDS}
SELECT (row_number() OVER (ORDER BY n DESC, word))::INTEGER AS place, word, n,
    n / sum(n) OVER () AS share
FROM (SELECT word, count(*) AS n FROM file_words GROUP BY word)
QUALIFY place <= 100
"""

COLUMN_WORD_COUNT_SQL = f"""
WITH lines AS (SELECT lang, unnest({split_lines_sql("text")}) AS line FROM documents),
words AS (
    SELECT lang, unnest({split_words_sql("line")}) AS word, true AS by_line FROM lines
    UNION ALL
    SELECT lang, unnest({split_words_sql("text")}), false FROM documents
)
SELECT lang, word, count(*) FILTER (by_line) AS line_n, count(*) FILTER (NOT by_line) AS message_n
FROM words GROUP BY lang, word
"""

# DuckDB lowercases one character at a time, so two Unicode special casing rules are applied
# explicitly: a dotted capital I keeps its dot, and a word-final sigma takes its final form.
FOLDED_WORD_COUNT_SQL = r"""
WITH spellings AS (
    SELECT file_path, unnest(regexp_extract_all(file_text, '[\p{L}\p{M}\p{Nd}]+')) AS spelling
    FROM text_files
)
SELECT
    lower(regexp_replace(
        replace(spelling, 'İ', 'i' || chr(775)),
        '([\p{Lu}\p{Ll}\p{Lt}]\p{Mn}*)Σ(\p{Mn}*(?:$|[^\p{Lu}\p{Ll}\p{Lt}\p{Mn}]))', '\1ς\2', 'g'
    )) AS word,
    count(*) AS n, count(DISTINCT spelling) AS spellings, count(DISTINCT file_path) AS file_count
FROM spellings GROUP BY word
"""

_PAIRS = r"""
fields AS (
    SELECT *, regexp_extract(line_text, '(?s)\A\((.*),(-?[0-9]{1,10})\)\z', ['word', 'n']) AS pair
    FROM saved_pairs
),
pairs AS (
    SELECT run_id, file_name, line_no, CASE WHEN pair.n <> '' THEN pair.word END AS word,
        try_cast(pair.n AS BIGINT) AS n, pair.n <> '' AS well_formed
    FROM fields
)"""

PARSE_SAVED_PAIRS_SQL = f"WITH {_PAIRS} SELECT * FROM pairs"

MERGE_SAVED_COUNTS_SQL = f"""
WITH {_PAIRS},
sums AS (
    SELECT word, sum(CASE WHEN n < 0 THEN n + 4294967296 ELSE n END)::BIGINT AS n,
        count(DISTINCT run_id) AS runs
    FROM pairs WHERE well_formed GROUP BY word
)
SELECT *, '(' || word || ',' || n || ')' AS pair_text FROM sums
"""
