"""DuckDB SQL equivalents of the queries in `batches`."""

from logtally.plans.shared_sql import (
    LOG_WORDS,
    MESSAGES,
    STORED_START_OFFSETS,
    batch_counts,
    batch_start_sql,
)

BATCH_RECORD_COUNTS_SQL = f"""
WITH {MESSAGES}
SELECT *,
    coalesce(date_diff('second', lag(batch_start) OVER w, batch_start) // 5 - 1, 0) AS empty_before
FROM (
    SELECT {batch_start_sql("appended_at", 5)} AS batch_start, count(*) AS messages,
        count(*) - count(msg_value) AS null_values,
        count(DISTINCT (topic, partition_no)) AS active_partitions
    FROM messages GROUP BY batch_start
)
WINDOW w AS (ORDER BY batch_start)
"""

BATCH_OFFSET_RANGES_SQL = f"""
WITH {MESSAGES}
SELECT {batch_start_sql("appended_at", 5)} AS batch_start, topic, partition_no,
    min(msg_offset) AS from_offset, max(msg_offset) + 1 AS until_offset, count(*) AS messages,
    topic || ',' || partition_no || ',' || until_offset AS record_text
FROM messages GROUP BY batch_start, topic, partition_no
"""

PLANNED_BATCH_RANGES_SQL = f"""
WITH {STORED_START_OFFSETS},
ends AS (
    SELECT topic, partition_no, {batch_start_sql("appended_at", 5)} AS batch, max(msg_offset) + 1 AS reach
    FROM log_messages GROUP BY ALL
),
gaps AS (
    SELECT batch, lead(batch) OVER (ORDER BY batch) - INTERVAL 5 SECOND AS last_silent
    FROM (SELECT DISTINCT batch FROM ends)
),
batches AS (
    SELECT unnest(generate_series(
        batch, if(last_silent <= batch + INTERVAL 1 HOUR, last_silent, batch), INTERVAL 5 SECOND
    )) AS batch
    FROM gaps
),
asked AS (
    SELECT topic, partition_no, coalesce(stored, 0) AS start_offset,
        unnest((SELECT list(batch) FROM batches)) AS batch_start
    FROM (FROM topic_partitions UNION SELECT topic, partition_no FROM ends)
    FULL JOIN stored_starts USING (topic, partition_no)
)
SELECT batch_start, topic, partition_no,
    greatest(start_offset, max(reach) FILTER (batch < batch_start)) AS from_offset,
    greatest(start_offset, max(reach) FILTER (batch <= batch_start)) AS until_offset
FROM asked LEFT JOIN ends USING (topic, partition_no)
GROUP BY batch_start, topic, partition_no, start_offset
"""

BATCH_TOP_WORDS_SQL = f"""
WITH {LOG_WORDS}, {batch_counts(5)}
SELECT batch_start,
    (row_number() OVER (PARTITION BY batch_start ORDER BY n DESC, word))::INTEGER AS place, word, n
FROM counts QUALIFY place <= 100
"""

_CHANGES = """
changes AS (
    SELECT batch_start, word, n AS added, (sum(n) OVER w)::BIGINT AS total,
        lead(batch_start, 1, TIMESTAMP 'infinity') OVER w AS next_change
    FROM counts WINDOW w AS (PARTITION BY word ORDER BY batch_start)
),
snapshots AS (
    SELECT b.batch_start, word, total
    FROM batches b JOIN changes c ON b.batch_start >= c.batch_start AND b.batch_start < next_change
)"""

RUNNING_COUNT_CHANGES_SQL = f"""
WITH {LOG_WORDS}, {batch_counts(5)}, {_CHANGES} SELECT batch_start, word, added, total FROM changes
"""

RUNNING_COUNT_SNAPSHOTS_SQL = f"""
WITH {LOG_WORDS}, {batch_counts(60)}, {_CHANGES} SELECT * FROM snapshots
"""

RUNNING_TOP_WORDS_SQL = f"""
WITH {LOG_WORDS}, {batch_counts(5)}, {_CHANGES}
SELECT batch_start,
    (row_number() OVER (PARTITION BY batch_start ORDER BY total DESC, word))::INTEGER AS place,
    word, total
FROM snapshots QUALIFY place <= 10
"""

SLIDING_WORD_COUNT_SQL = f"""
WITH {LOG_WORDS}, {batch_counts(60)}
SELECT window_start, window_start + INTERVAL 5 MINUTE AS window_end, word, sum(n)::BIGINT AS n
FROM (SELECT batch_start - to_minutes(unnest(range(5))) AS window_start, word, n FROM counts)
GROUP BY window_start, word
"""

TRENDING_WORDS_SQL = f"""
WITH {LOG_WORDS}, {batch_counts(60)}
SELECT c.batch_start, c.word, c.n, coalesce(sum(p.n), 0)::BIGINT AS earlier_n
FROM counts c LEFT JOIN counts p ON p.word = c.word AND p.batch_start < c.batch_start
    AND p.batch_start >= c.batch_start - INTERVAL 5 MINUTE
WHERE c.word <> '' AND c.n >= 5
    AND c.batch_start >= (SELECT min(batch_start) FROM batches) + INTERVAL 5 MINUTE
GROUP BY c.batch_start, c.word, c.n HAVING c.n > earlier_n
"""
