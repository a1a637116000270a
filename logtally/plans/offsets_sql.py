"""DuckDB reference SQL for the queries in `offsets`."""

from logtally.plans.shared_sql import PARTITION_BOUNDS, COMMITS, MESSAGES

_STORED_OFFSETS = """
children AS (
    SELECT *, split_part(node_path, '/', 3) AS topic, split_part(node_path, '/', 4) AS child
    FROM offset_nodes WHERE regexp_full_match(node_path, '/offsets/[^/]+/[^/]+')
),
stored AS (
    SELECT node_path, topic,
        CASE WHEN regexp_full_match(child, '0|[1-9][0-9]{0,8}') THEN child::INTEGER END
            AS partition_no,
        CASE WHEN regexp_full_match(node_data, '[0-9]{1,18}') THEN node_data::BIGINT END
            AS next_offset,
        partition_no IS NOT NULL AND next_offset IS NOT NULL AS usable
    FROM children
)"""

STORED_OFFSETS_SQL = f"WITH {_STORED_OFFSETS} SELECT * FROM stored"

OFFSET_TREE_AUDIT_SQL = """
WITH placed AS (
    SELECT node_path,
        CASE WHEN node_path = '/offsets' THEN 'root'
            WHEN regexp_full_match(node_path, '/offsets/[^/]+') THEN 'topic'
            WHEN regexp_full_match(node_path, '/offsets/[^/]+/(0|[1-9][0-9]{0,8})') THEN 'partition'
            ELSE 'stray' END AS kind,
        nullif(array_to_string(array_pop_back(string_split(node_path, '/')), '/'), '')
            AS parent_path
    FROM offset_nodes
)
SELECT *, (SELECT count(*) FROM placed c WHERE c.parent_path = p.node_path) AS children,
    coalesce(parent_path NOT IN (SELECT node_path FROM offset_nodes), false) AS orphaned
FROM placed p
"""

BOOTSTRAP_OFFSETS_SQL = """
SELECT topic, partition_no,
    CASE WHEN regexp_full_match(node_data, '[0-9]{1,18}') THEN node_data::BIGINT ELSE 0 END
        AS start_offset,
    CASE WHEN regexp_full_match(node_data, '[0-9]{1,18}') THEN 'stored'
        WHEN node_path IS NULL THEN 'new' ELSE 'unreadable' END AS origin
FROM (SELECT topic, partition_no FROM log_messages UNION SELECT * FROM topic_partitions)
LEFT JOIN offset_nodes ON node_path = '/offsets/' || topic || '/' || partition_no
"""

STORED_OFFSET_CHECK_SQL = f"""
WITH {_STORED_OFFSETS}, {PARTITION_BOUNDS}
SELECT topic, partition_no, next_offset,
    CASE WHEN first_offset IS NULL THEN CASE WHEN listed THEN 'empty' ELSE 'unknown' END
        WHEN next_offset < first_offset THEN 'before_start'
        WHEN next_offset > end_offset THEN 'past_end' ELSE 'ok' END AS status,
    CASE status WHEN 'unknown' THEN NULL WHEN 'before_start' THEN first_offset
        WHEN 'past_end' THEN end_offset ELSE next_offset END AS corrected_offset
FROM stored
LEFT JOIN bounds USING (topic, partition_no)
LEFT JOIN (SELECT DISTINCT *, true AS listed FROM topic_partitions) USING (topic, partition_no)
WHERE usable
"""

PRUNE_OFFSET_STORE_SQL = """
WITH topics AS (SELECT topic AS name FROM topic_partitions UNION SELECT topic FROM log_messages)
SELECT *,
    topic IS NOT NULL AND topic NOT IN (SELECT split_part(name, '/', 1) FROM topics) AS deleted
FROM (
    SELECT *, CASE WHEN starts_with(node_path, '/offsets/')
        THEN nullif(split_part(node_path, '/', 3), '') END AS topic
    FROM offset_nodes
)
"""

PARSE_OFFSET_RECORDS_SQL = """
WITH checked AS (
    SELECT DISTINCT commit_id, group_name, string_split(record_text, ',') AS f,
        CASE WHEN f IS NULL OR len(f) <> 3 THEN 'fields'
            WHEN f[1] = '' OR contains(f[1], '/') THEN 'topic'
            WHEN NOT regexp_full_match(f[2], '[0-9]{1,9}') THEN 'partition'
            WHEN NOT regexp_full_match(f[3], '[0-9]{1,18}') THEN 'offset' END AS problem
    FROM offset_commits
)
SELECT commit_id, group_name, CASE WHEN problem IS NULL THEN f[1] END AS topic,
    CASE WHEN problem IS NULL THEN f[2]::INTEGER END AS partition_no,
    CASE WHEN problem IS NULL THEN f[3]::BIGINT END AS next_offset, problem
FROM checked
"""

OFFSET_STORE_UPSERT_SQL = f"""
WITH {COMMITS},
written AS (
    SELECT '/offsets/' || topic || '/' || partition_no AS node_path,
        arg_max(next_offset, commit_id)::VARCHAR AS new_data, count(*) AS writes
    FROM commits GROUP BY ALL
),
paths AS (
    SELECT node_path FROM offset_nodes UNION SELECT node_path FROM written
    UNION SELECT unnest(['/offsets', '/offsets/' || topic]) FROM commits
)
SELECT node_path,
    CASE WHEN writes > 0 THEN new_data WHEN existed THEN old.node_data ELSE '0' END AS node_data,
    coalesce(writes, 0) AS writes,
    CASE WHEN existed IS NULL THEN 'created' WHEN writes > 0 THEN 'updated' ELSE 'kept' END
        AS outcome
FROM paths LEFT JOIN written USING (node_path)
LEFT JOIN (SELECT *, true AS existed FROM offset_nodes) old USING (node_path)
"""

SHARED_OFFSET_CONFLICTS_SQL = f"""
WITH {COMMITS},
jumps AS (
    SELECT *, CASE WHEN lag(group_name) OVER w <> group_name
        THEN next_offset - lag(next_offset) OVER w END AS jump
    FROM commits WINDOW w AS (PARTITION BY topic, partition_no ORDER BY commit_id)
)
SELECT topic, partition_no, count(DISTINCT group_name) AS group_count, count(*) AS commits,
    count(jump) AS takeovers, greatest(max(jump), 0) AS max_skip,
    greatest(-min(jump), 0) AS max_rewind, arg_max(group_name, commit_id) AS last_group
FROM jumps GROUP BY topic, partition_no HAVING group_count > 1
"""

OFFSET_REWINDS_SQL = f"""
WITH {COMMITS}, {MESSAGES},
rewinds AS (
    SELECT commit_id, group_name, topic, partition_no,
        lag(next_offset) OVER (PARTITION BY group_name, topic, partition_no ORDER BY commit_id)
            AS previous_offset,
        next_offset
    FROM commits QUALIFY next_offset < previous_offset
)
SELECT r.*, count(msg_offset) AS reopened
FROM rewinds r LEFT JOIN messages m ON m.topic = r.topic AND m.partition_no = r.partition_no
    AND msg_offset >= next_offset AND msg_offset < previous_offset
GROUP BY ALL
"""
