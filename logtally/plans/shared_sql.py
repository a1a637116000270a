"""Shared CTEs and expressions for the DuckDB reference queries.

The reference SQL favours readability over performance: it uses plain window functions and range
joins where the Spark code uses bucketing, salting and masking. The tests check that both
implementations return the same results.
"""

_LINE_SPLIT_TEMPLATE = r"regexp_split_to_array({0}, '\r\n|\r|\n')"


def split_words_sql(text: str) -> str:
    """Return a SQL expression that splits `text` into a list of words."""
    return f"""CASE WHEN {text} = '' THEN [''] WHEN rtrim({text}, ' ') <> ''
        THEN string_split(rtrim({text}, ' '), ' ') ELSE []::VARCHAR[] END"""


def split_non_empty_words_sql(text: str) -> str:
    """Return a SQL expression that splits `text` on spaces and drops empty tokens."""
    return f"list_filter(string_split({text}, ' '), lambda piece: piece <> '')"


def split_lines_sql(text: str) -> str:
    """Return a SQL expression that splits `text` into a list of lines."""
    lines = _LINE_SPLIT_TEMPLATE.format(text)
    return f"CASE WHEN {lines}[-1] = '' THEN array_pop_back({lines}) ELSE {lines} END"


def batch_start_sql(timestamp: str, seconds: int) -> str:
    """Return a SQL expression that floors `timestamp` to the start of its epoch-aligned interval."""
    return (
        f"time_bucket(INTERVAL {seconds} SECOND, {timestamp}, TIMESTAMP '1970-01-01')"
    )


def batch_counts(seconds: int) -> str:
    """Return the CTEs `counts` (word counts per batch) and `batches` (non-empty batches).

    Requires `LOG_WORDS` earlier in the WITH clause.
    """
    batch_start = batch_start_sql("appended_at", seconds)
    return f"""
counts AS (SELECT {batch_start} AS batch_start, word, count(*) AS n FROM log_words GROUP BY ALL),
batches AS (SELECT DISTINCT {batch_start} AS batch_start FROM log_messages)"""


MESSAGES = "messages AS (SELECT DISTINCT * FROM log_messages)"

LOG_WORDS = f"""{MESSAGES},
log_words AS (
    SELECT * EXCLUDE (msg_value), unnest({split_words_sql("msg_value")}) AS word FROM messages
)"""

PARTITION_BOUNDS = """
bounds AS (
    SELECT topic, partition_no, min(msg_offset) AS first_offset, max(msg_offset) + 1 AS end_offset
    FROM log_messages GROUP BY ALL
)"""

START_OFFSETS = f"""{PARTITION_BOUNDS},
starts AS (
    SELECT bounds.*, CASE WHEN regexp_full_match(node_data, '[0-9]{{1,18}}')
        THEN node_data::BIGINT ELSE 0 END AS start_offset
    FROM bounds LEFT JOIN offset_nodes ON node_path = '/offsets/' || topic || '/' || partition_no
)"""

STORED_START_OFFSETS = """
stored_starts AS (
    SELECT regexp_extract(node_path, '(?s)^/offsets/(.*)/[^/]+$', 1) AS topic,
        try_cast(string_split(node_path, '/')[-1] AS INTEGER) AS partition_no,
        CASE WHEN regexp_full_match(node_data, '[0-9]{1,18}') THEN node_data::BIGINT END AS stored
    FROM offset_nodes WHERE node_path = '/offsets/' || topic || '/' || partition_no
)"""

UNREAD_WORDS = f"""{MESSAGES}, {START_OFFSETS},
unread AS (
    SELECT * FROM messages JOIN starts USING (topic, partition_no) WHERE msg_offset >= start_offset
),
unread_words AS (
    SELECT * EXCLUDE (msg_value), unnest({split_words_sql("msg_value")}) AS word FROM unread
)"""

FILE_LINES = f"""
file_texts AS (
    SELECT file_path, modified_at,
        CASE WHEN starts_with(file_text, chr(65279)) THEN file_text[2:] ELSE file_text END AS text
    FROM text_files
),
file_lines AS (
    SELECT file_path, modified_at, generate_subscripts(lines, 1) AS line_no,
        unnest(lines) AS line_text
    FROM (SELECT file_path, modified_at, {split_lines_sql("text")} AS lines FROM file_texts)
)"""

FILE_WORDS = f"""{FILE_LINES},
file_words AS (
    SELECT file_path, modified_at, unnest({split_words_sql("line_text")}) AS word FROM file_lines
)"""

SOCKET_WORDS = f"""
socket_words AS (SELECT received_at, unnest({split_words_sql("line_text")}) AS word FROM socket_lines)"""

SUBSCRIPTIONS = """
subscriptions AS (
    SELECT group_name, topic, count(*) AS mentions
    FROM (SELECT group_name, unnest(string_split(topic_list, ',')) AS topic FROM consumer_groups)
    WHERE topic <> '' GROUP BY ALL
)"""

COMMITS = """
commits AS (
    SELECT DISTINCT commit_id, group_name, committed_at, split_part(record_text, ',', 1) AS topic,
        try_cast(split_part(record_text, ',', 2) AS INTEGER) AS partition_no,
        try_cast(split_part(record_text, ',', 3) AS BIGINT) AS next_offset
    FROM offset_commits WHERE regexp_full_match(record_text, '[^,/]+,[0-9]{1,9},[0-9]{1,18}')
),
latest AS (
    SELECT * FROM commits
    QUALIFY commit_id = max(commit_id) OVER (PARTITION BY group_name, topic, partition_no)
)"""
