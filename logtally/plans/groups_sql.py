"""DuckDB reference SQL for the queries in `groups`."""

from logtally.plans.shared_sql import (
    PARTITION_BOUNDS,
    COMMITS,
    LOG_WORDS,
    MESSAGES,
    STORED_START_OFFSETS,
    SUBSCRIPTIONS,
    batch_start_sql,
)

GROUP_SUBSCRIPTIONS_SQL = f"""
WITH {SUBSCRIPTIONS}
SELECT group_name, topic, mentions, count(partition_no) AS partition_count,
    count(partition_no) > 0 AS listed
FROM subscriptions LEFT JOIN topic_partitions USING (topic) GROUP BY group_name, topic, mentions
"""

GROUP_START_OFFSETS_SQL = f"""
WITH {SUBSCRIPTIONS}, {COMMITS}, {PARTITION_BOUNDS},
readers AS (
    SELECT group_name, topic, partition_no, next_offset,
        coalesce(first_offset, 0) AS low, coalesce(end_offset, 0) AS high,
        CASE WHEN next_offset BETWEEN low AND high THEN 'committed'
            WHEN lower(reset_policy) = 'smallest' THEN 'earliest' ELSE 'latest' END AS origin
    FROM subscriptions JOIN consumer_groups USING (group_name)
    JOIN (SELECT DISTINCT * FROM topic_partitions) USING (topic)
    LEFT JOIN bounds USING (topic, partition_no)
    LEFT JOIN latest USING (group_name, topic, partition_no)
)
SELECT group_name, topic, partition_no,
    CASE origin WHEN 'committed' THEN next_offset WHEN 'earliest' THEN low ELSE high END
        AS start_offset,
    origin
FROM readers
"""

SPLIT_OFFSET_STORE_SQL = f"""
WITH {SUBSCRIPTIONS}, {COMMITS}, {STORED_START_OFFSETS},
known AS (
    FROM topic_partitions
    UNION SELECT topic, partition_no FROM latest
    UNION SELECT topic, partition_no FROM stored_starts
),
readers AS (
    SELECT group_name, topic, partition_no, next_offset AS own, stored AS shared
    FROM subscriptions JOIN known USING (topic)
    FULL JOIN latest USING (group_name, topic, partition_no)
    LEFT JOIN stored_starts USING (topic, partition_no)
)
SELECT group_name, topic, partition_no, coalesce(own, shared, 0) AS next_offset,
    CASE WHEN own IS NOT NULL THEN 'commit' WHEN shared IS NOT NULL THEN 'shared' ELSE 'new' END
        AS origin,
    coalesce(shared, 0) - coalesce(own, shared, 0) AS shift
FROM readers
"""

CONSUMER_LAG_SQL = f"""
WITH {COMMITS}, {MESSAGES}
SELECT group_name, topic, partition_no, next_offset, max(msg_offset) + 1 AS end_offset,
    end_offset - next_offset AS offset_lag,
    count(*) FILTER (msg_offset >= next_offset) AS unread,
    min(appended_at) FILTER (msg_offset >= next_offset) AS oldest_unread_at
FROM latest LEFT JOIN messages USING (topic, partition_no)
GROUP BY group_name, topic, partition_no, next_offset
"""

UNREAD_PARTITIONS_SQL = f"""
WITH {SUBSCRIPTIONS}, {MESSAGES},
sizes AS (
    SELECT topic, partition_no, count(*) AS messages, min(appended_at) AS oldest_at
    FROM messages GROUP BY ALL
)
SELECT group_name, topic, partition_no, messages, oldest_at,
    EXISTS (FROM batch_ranges r WHERE r.group_name = s.group_name AND r.topic = s.topic)
        AS topic_started
FROM subscriptions s JOIN sizes USING (topic)
ANTI JOIN batch_ranges USING (group_name, topic, partition_no)
"""

LINKED_CONSUMER_GROUPS_SQL = f"""
WITH RECURSIVE {SUBSCRIPTIONS},
reach AS (
    SELECT group_name, group_name AS reached FROM consumer_groups
    UNION
    SELECT reach.group_name, b.group_name
    FROM reach JOIN subscriptions a ON a.group_name = reached JOIN subscriptions b USING (topic)
),
members AS (SELECT group_name, min(reached) AS set_name FROM reach GROUP BY group_name),
sizes AS (
    SELECT set_name, count(DISTINCT group_name) AS group_count, count(DISTINCT topic) AS topic_count
    FROM members LEFT JOIN subscriptions USING (group_name) GROUP BY set_name
)
SELECT group_name, set_name, group_count, topic_count FROM members JOIN sizes USING (set_name)
"""

GROUP_RESUME_WORD_COUNT_SQL = f"""
WITH {SUBSCRIPTIONS}, {COMMITS}, {LOG_WORDS}
SELECT group_name, word, count(*) AS n
FROM subscriptions JOIN log_words USING (topic)
LEFT JOIN latest USING (group_name, topic, partition_no)
WHERE msg_offset >= coalesce(next_offset, 0) GROUP BY ALL
"""

CONSUMED_LOG_TRIM_SQL = f"""
WITH {SUBSCRIPTIONS}, {COMMITS}, {MESSAGES}, {PARTITION_BOUNDS},
slowest AS (
    SELECT topic, partition_no, min(coalesce(next_offset, 0)) AS keep_from
    FROM bounds LEFT JOIN subscriptions USING (topic)
    LEFT JOIN latest USING (group_name, topic, partition_no) GROUP BY ALL
)
SELECT topic, partition_no, keep_from, count(*) FILTER (msg_offset < keep_from) AS dropped,
    count(*) FILTER (msg_offset >= keep_from) AS kept
FROM slowest JOIN messages USING (topic, partition_no) GROUP BY ALL
"""

GROUP_CONSUMER_LEDGER_SQL = f"""
WITH RECURSIVE {SUBSCRIPTIONS}, {COMMITS}, {MESSAGES}, {PARTITION_BOUNDS},
span AS (SELECT {batch_start_sql("min(appended_at)", 5)} AS origin FROM log_messages),
arrivals AS MATERIALIZED (
    SELECT topic, partition_no, max(msg_offset) + 1 AS reach,
        date_diff('second', (FROM span), {batch_start_sql("appended_at", 5)}) // 5 AS batch_no
    FROM log_messages GROUP BY ALL
),
ranges AS (
    SELECT group_name, -1::BIGINT AS batch_no, topic, partition_no, end_offset,
        NULL::BIGINT AS reach, NULL::BIGINT AS from_offset,
        greatest(coalesce(next_offset, 0), first_offset) AS until_offset
    FROM subscriptions
    JOIN (FROM topic_partitions UNION SELECT topic, partition_no FROM bounds) USING (topic)
    LEFT JOIN bounds USING (topic, partition_no)
    LEFT JOIN latest USING (group_name, topic, partition_no)
    UNION ALL
    SELECT group_name, r.batch_no + 1, r.topic, r.partition_no, end_offset,
        greatest(r.reach, a.reach), until_offset,
        least(greatest(r.reach, a.reach, until_offset), until_offset + 15000)
    FROM ranges r LEFT JOIN arrivals a
        ON a.topic = r.topic AND a.partition_no = r.partition_no AND a.batch_no = r.batch_no + 1
    QUALIFY r.batch_no < (SELECT max(batch_no) FROM arrivals)
        OR bool_or(until_offset < end_offset) OVER (PARTITION BY group_name)
),
sizes AS (
    SELECT group_name, batch_no, topic, partition_no, count(*) AS messages
    FROM ranges JOIN messages USING (topic, partition_no)
    WHERE from_offset < until_offset AND msg_offset >= from_offset AND msg_offset < until_offset
    GROUP BY ALL
)
SELECT group_name, batch_no, (FROM span) + to_seconds(5 * (batch_no + 1)) AS batch_time, topic,
    partition_no, from_offset, until_offset, coalesce(messages, 0) AS messages
FROM ranges LEFT JOIN sizes USING (group_name, batch_no, topic, partition_no) WHERE batch_no >= 0
"""
