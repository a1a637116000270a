"""DuckDB reference SQL for the queries in `ledger`."""

from logtally.plans.shared_sql import COMMITS, LOG_WORDS, MESSAGES

_RANGES = "ranges AS (SELECT DISTINCT * FROM batch_ranges)"

_OFFSET_IN_RANGE = """m.topic = r.topic AND m.partition_no = r.partition_no
    AND m.msg_offset >= r.from_offset AND m.msg_offset < r.until_offset"""

_MERGED_RANGES = f"""{_RANGES},
marked AS (
    SELECT *, from_offset > max(until_offset) OVER (
        PARTITION BY group_name, topic, partition_no ORDER BY from_offset, batch_no
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS breaks
    FROM ranges WHERE finished AND from_offset < until_offset
),
stretches AS (
    SELECT group_name, topic, partition_no, min(from_offset) AS from_offset,
        max(until_offset) AS until_offset, count(*) AS range_count, max(batch_no) AS last_batch_no
    FROM (
        SELECT *, count(*) FILTER (breaks) OVER (
            PARTITION BY group_name, topic, partition_no ORDER BY from_offset
        ) AS stretch
        FROM marked
    )
    GROUP BY group_name, topic, partition_no, stretch
)"""

_SPANS = """
spans AS (
    SELECT group_name, topic, partition_no, min(from_offset) AS from_offset,
        max(until_offset) AS until_offset, arg_max(until_offset, batch_no) AS last_offset
    FROM batch_ranges GROUP BY ALL
)"""

_COVERED = f"""{_RANGES},
covered AS (
    SELECT group_name, m.topic, m.partition_no, msg_offset, count(*) AS reads,
        epoch_us(min(batch_time)) - epoch_us(min(appended_at)) AS delay
    FROM ranges r JOIN messages m ON {_OFFSET_IN_RANGE} WHERE finished GROUP BY ALL
)"""

_EXPECTED_MESSAGES = f"""{_COVERED}, {_SPANS},
due AS (
    SELECT group_name, topic, partition_no, msg_offset, coalesce(reads, 0) AS reads
    FROM (SELECT r.*, msg_offset FROM spans r LEFT JOIN messages m ON {_OFFSET_IN_RANGE})
    LEFT JOIN covered USING (group_name, topic, partition_no, msg_offset)
)"""

RANGE_CONTINUITY_AUDIT_SQL = f"""
WITH {_RANGES},
paired AS (
    SELECT *, lag(until_offset) OVER w AS previous_until,
        lag(finished IS NOT TRUE, 1, false) OVER w AS after_failure
    FROM ranges WINDOW w AS (PARTITION BY group_name, topic, partition_no ORDER BY batch_no)
)
SELECT group_name, topic, partition_no, batch_no,
    CASE WHEN from_offset > until_offset THEN 'inverted'
        WHEN from_offset > previous_until THEN 'gap'
        WHEN from_offset < previous_until THEN 'overlap' END AS fault,
    from_offset, previous_until,
    abs(from_offset - CASE WHEN fault = 'inverted' THEN until_offset ELSE previous_until END)
        AS width,
    after_failure
FROM paired WHERE fault IS NOT NULL
"""

CONSUMER_OUTAGES_SQL = """
WITH pauses AS (
    SELECT group_name, lag(batch_time) OVER (PARTITION BY group_name ORDER BY batch_time)
        AS stopped_at, batch_time AS resumed_at
    FROM (SELECT DISTINCT group_name, batch_time FROM batch_ranges)
)
SELECT pauses.*,
    (epoch_us(resumed_at) - epoch_us(stopped_at))
        // (CASE WHEN batch_seconds >= 1 THEN batch_seconds ELSE 5 END::BIGINT * 1000000) - 1
        AS missed_batches
FROM pauses LEFT JOIN consumer_groups USING (group_name) WHERE missed_batches >= 1
"""

LEDGER_COMPACTION_SQL = f"WITH {_MERGED_RANGES} SELECT * FROM stretches"

LEDGER_RECOVERY_OFFSETS_SQL = f"""
WITH {_MERGED_RANGES}, {_SPANS}
SELECT group_name, topic, partition_no, last_offset,
    coalesce(stretches.until_offset, from_offset) AS safe_offset
FROM spans LEFT JOIN stretches USING (group_name, topic, partition_no, from_offset)
"""

COMMIT_MISMATCHES_SQL = f"""
WITH {COMMITS},
ends AS (
    SELECT r.group_name, r.topic, r.partition_no, min(from_offset) AS from_offset, until_offset,
        max(batch_no) AS last_batch_no, min(commit_id) AS commit_id,
        count(*) FILTER (finished) > 0 AS done
    FROM batch_ranges r LEFT JOIN commits c ON c.group_name = r.group_name AND c.topic = r.topic
        AND c.partition_no = r.partition_no AND next_offset = until_offset
    WHERE r.from_offset < until_offset GROUP BY ALL
)
SELECT * EXCLUDE (done),
    CASE WHEN done AND commit_id IS NULL THEN 'uncommitted'
        WHEN NOT done AND commit_id IS NOT NULL THEN 'unfinished' END AS fault
FROM ends WHERE fault IS NOT NULL
"""

DELIVERY_AUDIT_SQL = f"""
WITH {MESSAGES}, {_EXPECTED_MESSAGES}
SELECT group_name, topic, partition_no, count(msg_offset) AS due,
    count(msg_offset) FILTER (reads = 0) AS lost, count(*) FILTER (reads = 1) AS read_once,
    count(*) FILTER (reads > 1) AS read_again
FROM due GROUP BY ALL
"""

DELIVERY_WORD_DRIFT_SQL = f"""
WITH {LOG_WORDS}, {_EXPECTED_MESSAGES}
SELECT group_name, word, count(*) FILTER (reads = 0) AS missed,
    sum(greatest(reads - 1, 0))::BIGINT AS extra, missed - extra AS correction
FROM due JOIN log_words USING (topic, partition_no, msg_offset)
WHERE reads <> 1 GROUP BY group_name, word
"""

REPLAY_FAILED_BATCHES_SQL = f"""
WITH {LOG_WORDS}, {_RANGES}
SELECT group_name, batch_no, word, count(*) AS n
FROM ranges r JOIN log_words m ON {_OFFSET_IN_RANGE} WHERE finished IS NOT TRUE GROUP BY ALL
"""

MESSAGE_READ_DELAY_SQL = f"""
WITH {MESSAGES}, {_COVERED}
SELECT group_name, messages, delays[(messages + 1) // 2] AS median_us,
    delays[(99 * messages + 99) // 100] AS p99_us, delays[messages] AS max_us
FROM (
    SELECT group_name, count(*) AS messages, list(delay ORDER BY delay) AS delays
    FROM covered GROUP BY group_name
)
"""

CONSUMER_LAG_HISTORY_SQL = f"""
WITH {_RANGES},
lags AS (
    SELECT group_name, batch_no, batch_time,
        greatest(max(msg_offset) + 1 - until_offset, 0) AS behind
    FROM ranges r LEFT JOIN log_messages m
        ON m.topic = r.topic AND m.partition_no = r.partition_no AND appended_at < batch_time
    GROUP BY group_name, batch_no, batch_time, r.topic, r.partition_no, until_offset
)
SELECT group_name, batch_no, max(batch_time) AS batch_time, count(*) AS partition_count,
    count(*) FILTER (behind > 0) AS lagging, sum(behind)::BIGINT AS total_lag,
    max(behind) AS max_lag
FROM lags GROUP BY group_name, batch_no
"""

RUNNING_COUNT_RECOVERY_SQL = f"""
WITH {LOG_WORDS},
lowest AS (
    SELECT group_name, topic, partition_no, min(from_offset) AS low FROM batch_ranges GROUP BY ALL
),
candidates AS (
    FROM lowest UNION SELECT group_name, topic, partition_no, until_offset FROM batch_ranges
),
readers AS (
    SELECT group_name, topic, partition_no, l.low, min(c.low) AS safe
    FROM lowest l JOIN candidates c USING (group_name, topic, partition_no)
    WHERE c.low >= l.low AND NOT EXISTS (
        FROM batch_ranges r
        WHERE r.group_name = l.group_name AND r.topic = l.topic AND r.partition_no = l.partition_no
            AND finished AND from_offset <= c.low AND c.low < until_offset
    )
    GROUP BY ALL
)
SELECT group_name, word, count(*) FILTER (msg_offset < safe) AS restored,
    count(*) FILTER (msg_offset >= safe) AS added, count(*) AS total
FROM readers JOIN log_words USING (topic, partition_no) WHERE msg_offset >= low GROUP BY ALL
"""
