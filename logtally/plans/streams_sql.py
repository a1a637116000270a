"""DuckDB SQL equivalents of the plans in `streams`."""

from logtally.plans.shared_sql import (
    COMMITS,
    FILE_WORDS,
    LOG_WORDS,
    MESSAGES,
    SOCKET_WORDS,
    SUBSCRIPTIONS,
    UNREAD_WORDS,
    batch_start_sql,
    split_words_sql,
)

SOCKET_WORD_COUNT_SQL = f"""
WITH {SOCKET_WORDS}
SELECT {batch_start_sql("received_at", 1)} AS batch_start, word, count(*) AS n
FROM socket_words GROUP BY ALL
"""

RUNNING_LINE_WORD_COUNT_SQL = f"""
WITH {SOCKET_WORDS} SELECT word, count(*) AS total FROM socket_words GROUP BY word
"""

SUBSCRIBED_WORD_COUNT_SQL = f"""
WITH {LOG_WORDS}, {SUBSCRIPTIONS}
SELECT group_name, {batch_start_sql("appended_at", 60)} AS batch_start, word, count(*) AS n
FROM log_words JOIN subscriptions USING (topic) GROUP BY ALL
"""

DIRECT_WORD_COUNT_SQL = f"""
WITH {UNREAD_WORDS}
SELECT {batch_start_sql("appended_at", 5)} AS batch_start, word, count(*) AS n
FROM unread_words GROUP BY ALL
"""

RUNNING_WORD_COUNT_SQL = f"""
WITH {UNREAD_WORDS} SELECT word, count(*) AS total FROM unread_words GROUP BY word
"""

EVENT_TIME_WORD_COUNT_SQL = f"""
WITH {LOG_WORDS}
SELECT {batch_start_sql("created_at", 60)} AS window_start, word, count(*) AS n
FROM log_words WHERE abs(epoch_us(created_at) - epoch_us(appended_at)) <= 120000000 GROUP BY ALL
"""

EXPIRING_WORD_COUNT_SQL = f"""
WITH {LOG_WORDS},
sightings AS (
    SELECT word, appended_at, count(*) AS n,
        appended_at > lag(appended_at) OVER (PARTITION BY word ORDER BY appended_at)
            + INTERVAL 5 MINUTE AS breaks
    FROM log_words GROUP BY word, appended_at
)
SELECT word, min(appended_at) AS first_seen, max(appended_at) AS last_seen, sum(n)::BIGINT AS total
FROM (
    SELECT *, count(*) FILTER (breaks) OVER (PARTITION BY word ORDER BY appended_at) AS spell
    FROM sightings
)
GROUP BY word, spell
"""

RESEND_FREE_WORD_COUNT_SQL = f"""
WITH {MESSAGES},
marked AS (
    SELECT msg_value, created_at IS NOT NULL AND row_number() OVER (
        PARTITION BY topic, partition_no, msg_key, msg_value, created_at ORDER BY msg_offset
    ) > 1 AS surplus
    FROM messages
)
SELECT word, count(*) FILTER (NOT surplus) AS total, count(*) FILTER (surplus) AS resent
FROM (SELECT unnest({split_words_sql("msg_value")}) AS word, surplus FROM marked) GROUP BY word
"""

LATEST_VALUE_WORD_COUNT_SQL = f"""
WITH {LOG_WORDS},
newest AS (
    SELECT topic, partition_no, max(msg_offset) AS msg_offset
    FROM messages WHERE msg_key IS NOT NULL GROUP BY topic, partition_no, msg_key
)
SELECT topic, word, count(*) AS n
FROM newest JOIN log_words USING (topic, partition_no, msg_offset) GROUP BY ALL
"""

BACKFILL_THEN_STREAM_WORD_COUNT_SQL = f"""
WITH {FILE_WORDS}, {SOCKET_WORDS}, {LOG_WORDS}
SELECT word, count(*) FILTER (origin = 'file') AS file_n,
    count(*) FILTER (origin = 'socket') AS socket_n, count(*) FILTER (origin = 'log') AS log_n,
    count(*) AS total
FROM (
    SELECT word, 'file' AS origin FROM file_words
    UNION ALL SELECT word, 'socket' FROM socket_words
    UNION ALL SELECT word, 'log' FROM log_words
)
GROUP BY word
"""

LATEST_GROUP_OFFSETS_SQL = f"""
WITH {COMMITS}
SELECT group_name, topic, partition_no, latest.next_offset, latest.commit_id, latest.committed_at,
    max(commits.next_offset) AS highest_offset
FROM latest JOIN commits USING (group_name, topic, partition_no) GROUP BY ALL
"""
