"""Check query results against hand-computed rows for a small synthetic set of messages and offsets."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from logtally.plans.catalog import all_queries
from tests.support import at, to_multiset, write_data_dir, message

LAST_MICROSECOND = 4.999999
ACCENTED_CHAR = "\N{LATIN SMALL LETTER E WITH ACUTE}"


def group(name, topics, policy=None, seconds=None, rate=None):
    return name, topics, policy, seconds, rate


def commit(commit_no, group_name, record):
    return commit_no, group_name, at(0), record


def make_batch_range(
    group_name, batch_no, second, from_offset, until_offset, finished, topic="news"
):
    return (
        group_name,
        batch_no,
        at(second),
        topic,
        0,
        from_offset,
        until_offset,
        finished,
    )


# The batch at 10 s is empty. Partitions news/1 and shop/0 are missing from topic_partitions,
# news/2 appears only there, and idle/0 has only a stored offset. Every table that allows
# duplicate rows contains one, as does topic_partitions.
DEFAULT_TABLES = {
    "log_messages": [
        message(2, "a b", 0, key="k"),
        *[message(3, "a a", LAST_MICROSECOND, key="k")] * 2,
        message(6, None, 5),
        message(7, f"b  {ACCENTED_CHAR}", 15, key=""),
        message(0, "b a", 15, partition=1, key=""),
        message(0, "b", 0, topic="shop"),
    ],
    "topic_partitions": [("news", 0), ("news", 0), ("news", 2)],
    "offset_nodes": [
        ("/offsets", "0"),
        ("/offsets/news", "0"),
        ("/offsets/news/0", "3"),
        ("/offsets/news/lock", None),
        ("/offsets/idle/0", "9"),
    ],
    "consumer_groups": [
        group("g", "news,news, shop,", "Smallest", 5, 0),
        group("h", "news,shop"),
        group("late", "idle"),
        group("none", None),
    ],
    "offset_commits": [
        commit(1, "g", "news,0,7"),
        commit(2, "h", "news,0,2"),
        *[commit(3, "g", "news,0,3")] * 2,
        commit(4, "h", "news,1,1"),
        commit(5, "h", "news,0"),
        commit(6, "h", "news,0,9"),
    ],
    "batch_ranges": [
        *[make_batch_range("g", 0, 5, 2, 4, True)] * 2,
        make_batch_range("g", 1, 10, 3, 7, True),
        make_batch_range("g", 2, 25, 7, 8, None),
        make_batch_range("g", 3, 30, 9, 9, True),
        make_batch_range("g", 4, 35, 9, 8, False),
        make_batch_range("h", 0, 5, 0, 0, True, "shop"),
        make_batch_range("h", 1, 15, 0, 1, True, "shop"),
    ],
}

# Per-query input tables that override DEFAULT_TABLES.
TABLE_OVERRIDES = {
    "backlog_batch_plan": {
        "log_messages": [*map(message, [2, 3, 15_002, 15_003, 45_003])]
    },
    "column_word_count": {
        "documents": [
            (doc_id, text, lang, None, None)
            for doc_id, (text, lang) in enumerate(
                [("a\nb a", "en"), ("a", "EN"), ("", None), (None, "en")]
            )
        ]
    },
    "commit_mismatches": {
        "offset_commits": [commit(1, "g", "news,0,7"), commit(2, "g", "news,0,8")]
    },
    "folded_word_count": {
        "text_files": [
            ("one", at(0), "Row row,ROW 2"),
            ("two", at(0), f"row\t{ACCENTED_CHAR} e\N{COMBINING ACUTE ACCENT}"),
            ("none", at(0), None),
        ]
    },
    "group_consumer_ledger": {
        "log_messages": [message(5, "a"), message(6, None, 5), message(30_010, "b", 5)],
        "offset_commits": [commit(1, "h", "news,0,30010"), commit(2, "h", "news,7,1")],
    },
    "group_subscriptions": {"topic_partitions": [("news", 0), ("news", 2)]},
    "message_read_delay": {
        "log_messages": [
            message(offset, "", second) for offset, second in enumerate([6, 0, 3, 1])
        ],
        "batch_ranges": [
            make_batch_range("g", 0, 5, 0, 3, True),
            make_batch_range("g", 1, 10, 0, 4, True),
            make_batch_range("g", 2, 2, 3, 4, False),
        ],
    },
    "offsets_for_times": {
        "log_messages": [
            message(5),
            message(4, "", 60),
            message(0, "", 59.999999, partition=1),
        ]
    },
    "rate_capped_batch_sizes": {
        "log_messages": [*map(message, [0, 1, 2, 3, 4, 4]), message(5, "", 2)],
        "consumer_groups": [
            group("capped", "news", None, 2, 1),
            group("free", "news", None, 0, 0),
        ],
    },
    "sliding_word_count": {
        "log_messages": [message(0, "a"), message(1, "a", 299.999999)]
    },
    "trending_words": {
        "log_messages": [
            message(0, "a " * 5),
            message(1, "a b  " * 5 + "c " * 4, 300),
            message(2, "a b " * 5 + "a", 360),
        ]
    },
}

EXPECTED = {
    "backlog_batch_plan": [
        (0, "news", 0, 3, 15_003, 2),
        (1, "news", 0, 15_003, 30_003, 1),
        (2, "news", 0, 30_003, 45_003, 0),
        (3, "news", 0, 45_003, 45_004, 1),
    ],
    "batch_record_counts": [
        (at(0), 3, 0, 2, 0),
        (at(5), 1, 1, 1, 0),
        (at(15), 2, 0, 2, 1),
    ],
    "batch_top_words": [
        *[(at(0), 1, "a", 3), (at(0), 2, "b", 2)],
        *[
            (at(15), 1, "b", 2),
            (at(15), 2, "", 1),
            (at(15), 3, "a", 1),
            (at(15), 4, ACCENTED_CHAR, 1),
        ],
    ],
    "column_word_count": [
        *[("en", "a", 2, 1), ("en", "a\nb", 0, 1), ("en", "b", 1, 0)],
        *[("EN", "a", 1, 1), (None, "", 0, 1)],
    ],
    "commit_mismatches": [
        ("g", "news", 0, 2, 4, 0, None, "uncommitted"),
        ("g", "news", 0, 7, 8, 2, 2, "unfinished"),
        ("h", "shop", 0, 0, 1, 1, None, "uncommitted"),
    ],
    "consumer_lag": [
        ("g", "news", 0, 3, 8, 5, 3, at(LAST_MICROSECOND)),
        ("h", "news", 0, 9, 8, -1, 0, None),
        ("h", "news", 1, 1, 1, 0, 0, None),
    ],
    "consumer_lag_history": [
        *(
            ("g", batch_no, at(second), 1, 0, 0, 0)
            for batch_no, second in enumerate([5, 10, 25, 30, 35])
        ),
        ("h", 0, at(5), 1, 1, 1, 1),
        ("h", 1, at(15), 1, 0, 0, 0),
    ],
    "consumer_outages": [("g", at(10), at(25), 2), ("h", at(5), at(15), 1)],
    "delivery_audit": [("g", "news", 0, 4, 1, 2, 1), ("h", "shop", 0, 1, 0, 1, 0)],
    "delivery_word_drift": [
        ("g", "a", 0, 2, -2),
        *(("g", w, 1, 0, 1) for w in ("b", "", ACCENTED_CHAR)),
    ],
    "folded_word_count": [
        ("row", 4, 3, 2),
        *(
            (word, 1, 1, 1)
            for word in ("2", ACCENTED_CHAR, "e\N{COMBINING ACUTE ACCENT}")
        ),
    ],
    "group_consumer_ledger": [
        ("g", 0, at(5), "news", 0, 5, 6, 1),
        ("g", 1, at(10), "news", 0, 6, 15_006, 1),
        ("g", 2, at(15), "news", 0, 15_006, 30_006, 0),
        ("g", 3, at(20), "news", 0, 30_006, 30_011, 1),
        *(
            ("g", batch_no, at(5 + 5 * batch_no), "news", 2, 0, 0, 0)
            for batch_no in range(4)
        ),
        ("h", 0, at(5), "news", 0, 30_010, 30_010, 0),
        ("h", 1, at(10), "news", 0, 30_010, 30_011, 1),
        *(
            ("h", batch_no, at(5 + 5 * batch_no), "news", 2, 0, 0, 0)
            for batch_no in range(2)
        ),
    ],
    "group_start_offsets": [
        *[("g", "news", 0, 3, "committed"), ("g", "news", 2, 0, "earliest")],
        *[("h", "news", 0, 8, "latest"), ("h", "news", 2, 0, "latest")],
    ],
    "group_subscriptions": [
        *[
            ("g", "news", 2, 2, True),
            ("g", " shop", 1, 0, False),
            ("late", "idle", 1, 0, False),
        ],
        *[("h", "news", 1, 2, True), ("h", "shop", 1, 0, False)],
    ],
    "ledger_compaction": [("g", "news", 0, 2, 7, 2, 1), ("h", "shop", 0, 0, 1, 1, 1)],
    "log_offset_gaps": [("news", 0, 4, 6, 2)],
    "message_read_delay": [("g", 4, 2_000_000, 9_000_000, 9_000_000)],
    "offset_rewinds": [(3, "g", "news", 0, 7, 3, 2)],
    "offset_tree_audit": [
        ("/offsets", "root", None, 1, False),
        ("/offsets/news", "topic", "/offsets", 2, False),
        ("/offsets/news/0", "partition", "/offsets/news", 0, False),
        ("/offsets/news/lock", "stray", "/offsets/news", 0, False),
        ("/offsets/idle/0", "partition", "/offsets/idle", 0, True),
    ],
    "offsets_for_times": [
        *[(at(0), "news", 0, 4, False), (at(60), "news", 0, 4, False)],
        *[(at(0), "news", 1, 0, False), (at(60), "news", 1, 1, True)],
    ],
    "partition_skew": [
        ("news", 3, 5, 14, 0, 2.4, "", 2),
        ("shop", 1, 1, 1, 0, 1.0, None, 0),
    ],
    "planned_batch_ranges": [
        (at(5 * batch_no), *partition, boundaries[batch_no], boundaries[batch_no + 1])
        for partition, boundaries in {
            ("news", 0): [3, 4, 7, 7, 8],
            ("news", 1): [0, 0, 0, 0, 1],
            ("news", 2): [0, 0, 0, 0, 0],
            ("idle", 0): [9, 9, 9, 9, 9],
            ("shop", 0): [0, 1, 1, 1, 1],
        }.items()
        for batch_no in range(4)
    ],
    "range_continuity_audit": [
        ("g", "news", 0, 1, "overlap", 3, 4, 1, False),
        ("g", "news", 0, 3, "gap", 9, 8, 1, True),
        ("g", "news", 0, 4, "inverted", 9, 9, 1, False),
    ],
    "rate_capped_batch_sizes": [
        ("capped", "news", 0, at(0), 5, 2, 3),
        ("capped", "news", 0, at(2), 1, 2, 2),
        ("capped", "news", 0, at(4), 0, 2, 0),
        ("free", "news", 0, at(0), 6, 6, 0),
    ],
    "running_count_changes": [
        *[(at(0), "a", 3, 3), (at(0), "b", 2, 2)],
        *[
            (at(15), "", 1, 1),
            (at(15), "a", 1, 4),
            (at(15), "b", 2, 4),
            (at(15), ACCENTED_CHAR, 1, 1),
        ],
    ],
    "running_count_recovery": [
        *[
            ("g", "a", 3, 0, 3),
            ("g", "b", 1, 1, 2),
            ("g", "", 0, 1, 1),
            ("g", ACCENTED_CHAR, 0, 1, 1),
        ],
        ("h", "b", 1, 0, 1),
    ],
    "running_top_words": [
        *[
            (at(0), 1, "a", 3),
            (at(0), 2, "b", 2),
            (at(5), 1, "a", 3),
            (at(5), 2, "b", 2),
        ],
        *[
            (at(15), 1, "a", 4),
            (at(15), 2, "b", 4),
            (at(15), 3, "", 1),
            (at(15), 4, ACCENTED_CHAR, 1),
        ],
    ],
    "shared_offset_conflicts": [("news", 0, 2, 4, 3, 6, 5, "h")],
    "sliding_word_count": [
        (at(start), at(start + 300), "a", 2 if start == 0 else 1)
        for start in range(-240, 300, 60)
    ],
    "split_offset_store": [
        *[("g", "news", 0, 3, "commit", 0), ("g", "news", 1, 0, "new", 0)],
        *[("h", "news", 0, 9, "commit", -6), ("h", "news", 1, 1, "commit", -1)],
        *[("g", "news", 2, 0, "new", 0), ("h", "news", 2, 0, "new", 0)],
        ("late", "idle", 0, 9, "shared", 0),
    ],
    "state_growth": [(at(0), 2, 2, 2, 2), (at(5), 0, 0, 2, 2), (at(15), 4, 2, 4, 4)],
    "stored_offset_check": [("news", 0, 3, "ok", 3), ("idle", 0, 9, "unknown", None)],
    "topic_key_words": [
        *[("news", 1, "a", 4, 4, 4.0), ("news", 2, "b", 3, 4, 2.25)],
        *[("news", 3, ACCENTED_CHAR, 1, 1, 1.0), ("shop", 1, "b", 1, 4, 0.25)],
    ],
    "trending_words": [(at(300), "b", 5, 0), (at(360), "a", 6, 5)],
    "unread_partitions": [
        ("g", "news", 1, 1, at(15), True),
        *[("h", "news", 0, 4, at(0), False), ("h", "news", 1, 1, at(15), False)],
    ],
    "word_pair_counts": [
        (*pair, 1, 0.5) for pair in ("aa", "ab", "ba", f"b{ACCENTED_CHAR}")
    ],
    "word_profile": [
        *[("a", 4, 3, 1, at(0), at(15), "news"), ("b", 4, 4, 2, at(0), at(15), "news")],
        *((word, 1, 1, 1, at(15), at(15), "news") for word in ("", ACCENTED_CHAR)),
    ],
}


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    """Yield a future per selected query. They run concurrently, as one leaves most cores idle."""

    def run_query(name, base_dir):
        data_dir = write_data_dir(
            base_dir, **(DEFAULT_TABLES | TABLE_OVERRIDES.get(name, {}))
        )
        return all_queries()[name](spark, data_dir).collect()

    selected_tests = [
        test for test in request.session.items if test.function is test_worked_example
    ]
    query_names = [test.callspec.params["name"] for test in selected_tests]
    with ThreadPoolExecutor(max_workers=6) as pool:
        yield {
            name: pool.submit(run_query, name, tmp_path_factory.mktemp(name))
            for name in query_names
        }


@pytest.mark.parametrize("name", EXPECTED)
def test_worked_example(results, name):
    assert to_multiset(results[name].result()) == to_multiset(EXPECTED[name])
