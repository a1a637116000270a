"""DuckDB SQL equivalents of the plans in `words`."""

from logtally.plans.shared_sql import (
    LOG_WORDS,
    MESSAGES,
    batch_counts,
    split_non_empty_words_sql,
)

WORD_STATE_MERGE_SQL = f"""
WITH {LOG_WORDS},
old AS (
    SELECT word, CASE WHEN total < 0 THEN total + 4294967296 ELSE total END AS old_total
    FROM word_state
)
SELECT word, old_total, coalesce(n, 0) AS added, coalesce(old_total, 0) + added AS total
FROM old FULL JOIN (SELECT word, count(*) AS n FROM log_words GROUP BY word) USING (word)
"""

STATE_GROWTH_SQL = f"""
WITH {LOG_WORDS}, {batch_counts(5)},
changed AS (SELECT batch_start, count(*) AS changed FROM counts GROUP BY ALL),
added AS (
    SELECT batch_start, count(*) AS words, sum(strlen(word)) AS bytes
    FROM (SELECT word, min(batch_start) AS batch_start FROM counts GROUP BY word) GROUP BY ALL
)
SELECT batch_start, coalesce(changed.changed, 0) AS changed_words, coalesce(words, 0) AS new_words,
    coalesce(sum(words) OVER w, 0)::BIGINT AS state_words,
    coalesce(sum(bytes) OVER w, 0)::BIGINT AS state_bytes
FROM batches LEFT JOIN changed USING (batch_start) LEFT JOIN added USING (batch_start)
WINDOW w AS (ORDER BY batch_start)
"""

WORD_PROFILE_SQL = f"""
WITH {LOG_WORDS},
main_topics AS (
    SELECT word, topic AS top_topic FROM log_words GROUP BY word, topic
    QUALIFY row_number() OVER (PARTITION BY word ORDER BY count(*) DESC, topic) = 1
)
SELECT word, count(*) AS n, count(DISTINCT (topic, partition_no, msg_offset)) AS messages,
    count(DISTINCT topic) AS topic_count, min(appended_at) AS first_seen,
    max(appended_at) AS last_seen, top_topic
FROM log_words JOIN main_topics USING (word) GROUP BY word, top_topic
"""

TOPIC_KEY_WORDS_SQL = f"""
WITH {LOG_WORDS},
scored AS (
    SELECT *, (sum(n) OVER (PARTITION BY word))::BIGINT AS total, n::DOUBLE * n / total AS score
    FROM (SELECT topic, word, count(*) AS n FROM log_words WHERE word <> '' GROUP BY ALL)
)
SELECT topic, (row_number() OVER (PARTITION BY topic ORDER BY score DESC, word))::INTEGER AS place,
    word, n, total, score
FROM scored QUALIFY place <= 10
"""

_BIGRAMS = f"""{MESSAGES},
texts AS (SELECT {split_non_empty_words_sql("msg_value")} AS words FROM messages),
pairs AS MATERIALIZED (
    SELECT first_word, second_word, count(*) AS n,
        count(*) / sum(count(*)) OVER (PARTITION BY first_word) AS follow_share
    FROM (SELECT unnest(words) AS first_word, unnest(words[2:]) AS second_word FROM texts)
    WHERE second_word IS NOT NULL GROUP BY first_word, second_word
)"""

WORD_PAIR_COUNTS_SQL = f"WITH {_BIGRAMS} SELECT * FROM pairs"

_PAGERANK_ITERATION = """
scores_{next} AS MATERIALIZED (
    SELECT word, v, 0.15 / v + 0.85 * (coalesce(received, 0) + (
        SELECT coalesce(sum(score), 0) FROM scores_{last} ANTI JOIN pairs ON first_word = word
    ) / v) AS score
    FROM scores_0 LEFT JOIN (
        SELECT second_word AS word, sum(score * follow_share) AS received
        FROM pairs JOIN scores_{last} s ON first_word = s.word GROUP BY second_word
    ) USING (word)
)"""

WORD_RANK_SQL = f"""
WITH {_BIGRAMS},
scores_0 AS MATERIALIZED (
    SELECT word, (count(*) OVER ())::DOUBLE AS v, 1 / v AS score
    FROM (SELECT DISTINCT unnest(words) AS word FROM texts)
),
{",".join(_PAGERANK_ITERATION.format(last=step, next=step + 1) for step in range(10))}
SELECT word, score FROM scores_10
"""
