"""DuckDB reference SQL for the queries in `log`."""

from logtally.plans.shared_sql import (
    PARTITION_BOUNDS,
    MESSAGES,
    START_OFFSETS,
    SUBSCRIPTIONS,
    UNREAD_WORDS,
    batch_start_sql,
)

RESUME_MESSAGES_SQL = f"""
WITH {UNREAD_WORDS} SELECT topic, partition_no, msg_offset, msg_key, msg_value FROM unread
"""

LOG_OFFSET_GAPS_SQL = f"""
WITH {MESSAGES},
neighbours AS (
    SELECT topic, partition_no,
        lag(msg_offset) OVER (PARTITION BY topic, partition_no ORDER BY msg_offset) + 1
            AS from_offset,
        msg_offset AS until_offset
    FROM messages
)
SELECT *, until_offset - from_offset AS missing FROM neighbours WHERE from_offset < until_offset
"""

OFFSETS_FOR_TIMES_SQL = f"""
WITH {PARTITION_BOUNDS},
minutes AS (
    SELECT topic, partition_no, {batch_start_sql("appended_at", 60)} AS minute, min(msg_offset) AS lowest
    FROM log_messages GROUP BY ALL
),
asked AS (SELECT *, unnest((SELECT list(DISTINCT minute) FROM minutes)) AS seek_time FROM bounds)
SELECT seek_time, a.topic, a.partition_no, coalesce(min(lowest), end_offset) AS start_offset,
    min(lowest) IS NULL AS at_end
FROM asked a LEFT JOIN minutes m
    ON m.topic = a.topic AND m.partition_no = a.partition_no AND minute >= seek_time
GROUP BY seek_time, a.topic, a.partition_no, end_offset
"""

PARTITION_SKEW_SQL = f"""
WITH {MESSAGES},
sizes AS (
    SELECT topic, count(*) AS messages, coalesce(sum(strlen(msg_value)), 0)::BIGINT AS value_bytes
    FROM messages GROUP BY topic
),
widths AS (
    SELECT topic, count(*) AS partition_count
    FROM (SELECT topic, partition_no FROM messages UNION SELECT * FROM topic_partitions)
    GROUP BY topic
),
busiest AS (
    SELECT topic, partition_no, count(*) AS n FROM messages GROUP BY topic, partition_no
    QUALIFY row_number() OVER (PARTITION BY topic ORDER BY n DESC, partition_no) = 1
),
senders AS (
    SELECT topic, msg_key, count(*) AS sent FROM messages WHERE msg_key IS NOT NULL
    GROUP BY topic, msg_key
    QUALIFY row_number() OVER (PARTITION BY topic ORDER BY sent DESC, msg_key) = 1
)
SELECT topic, partition_count, messages, value_bytes, partition_no AS busiest_partition,
    n * partition_count / messages AS skew, msg_key AS top_key,
    coalesce(sent, 0) AS top_key_messages
FROM sizes JOIN widths USING (topic) JOIN busiest USING (topic) LEFT JOIN senders USING (topic)
"""

BACKLOG_BATCH_PLAN_SQL = f"""
WITH {MESSAGES}, {START_OFFSETS},
spans AS (SELECT *, greatest(start_offset, first_offset) AS start FROM starts),
plan AS (SELECT *, unnest(range(start, end_offset, 15000)) AS from_offset FROM spans)
SELECT (from_offset - start) // 15000 AS batch_no, p.topic, p.partition_no, from_offset,
    least(from_offset + 15000, end_offset) AS until_offset, count(msg_offset) AS messages
FROM plan p LEFT JOIN messages m ON m.topic = p.topic AND m.partition_no = p.partition_no
    AND msg_offset >= from_offset AND msg_offset < from_offset + 15000
GROUP BY ALL
"""

RATE_CAPPED_BATCH_SIZES_SQL = f"""
WITH RECURSIVE {MESSAGES}, {SUBSCRIPTIONS},
paces AS (
    SELECT group_name, CASE WHEN batch_seconds >= 1 THEN batch_seconds ELSE 5 END::BIGINT AS length,
        CASE WHEN max_rate >= 1 THEN max_rate * length END AS cap
    FROM consumer_groups
),
arrivals AS MATERIALIZED (
    SELECT *, lead(batch) OVER (PARTITION BY group_name, topic, partition_no ORDER BY batch) AS next
    FROM (
        SELECT group_name, topic, partition_no, cap,
            floor(epoch(date_trunc('second', appended_at)) / length)::BIGINT AS batch,
            count(*) AS arrived
        FROM messages JOIN subscriptions USING (topic) JOIN paces USING (group_name) GROUP BY ALL
    )
),
steps AS (
    SELECT group_name, topic, partition_no, cap, batch, arrived, arrived AS queued, next
    FROM arrivals QUALIFY batch = min(batch) OVER (PARTITION BY group_name, topic, partition_no)
    UNION ALL
    SELECT group_name, topic, partition_no, s.cap, batch, coalesce(a.arrived, 0),
        waiting + coalesce(a.arrived, 0), CASE WHEN a.arrived IS NULL THEN s.next ELSE a.next END
    FROM (
        SELECT group_name, topic, partition_no, cap, next, queued - least(cap, queued) AS waiting,
            CASE WHEN queued > cap THEN batch + 1 ELSE next END AS batch
        FROM steps WHERE queued > cap OR next IS NOT NULL
    ) s LEFT JOIN arrivals a USING (group_name, topic, partition_no, batch)
)
SELECT group_name, topic, partition_no, make_timestamp(batch * length * 1000000) AS batch_start,
    arrived, least(steps.cap, queued) AS taken, queued - taken AS waiting
FROM steps JOIN paces USING (group_name)
"""
