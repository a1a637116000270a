"""Expected output schema of every catalog query. An asterisk marks the unique key columns."""

SIGNATURES = {
    "approx_append_delay_quantiles": "*topic string, *pct int, messages bigint, delay_us bigint",
    "approx_distinct_words": "*topic string, occurrences bigint, distinct_words bigint",
    "approx_heavy_words": "*word string, estimate bigint, occurrences bigint",
    "approx_word_frequencies": "*word string, estimate bigint",
    "backfill_then_stream_word_count": (
        "*word string, file_n bigint, socket_n bigint, log_n bigint, total bigint"
    ),
    "backlog_batch_plan": (
        "*batch_no bigint, *topic string, *partition_no int, from_offset bigint, "
        "until_offset bigint, messages bigint"
    ),
    "batch_offset_ranges": (
        "*batch_start timestamp_ntz, *topic string, *partition_no int, from_offset bigint, "
        "until_offset bigint, messages bigint, record_text string"
    ),
    "batch_record_counts": (
        "*batch_start timestamp_ntz, messages bigint, null_values bigint, "
        "active_partitions bigint, empty_before bigint"
    ),
    "batch_top_words": "*batch_start timestamp_ntz, *place int, word string, n bigint",
    "bootstrap_offsets": "*topic string, *partition_no int, start_offset bigint, origin string",
    "column_word_count": "*lang string, *word string, line_n bigint, message_n bigint",
    "commit_mismatches": (
        "*group_name string, *topic string, *partition_no int, from_offset bigint, "
        "*until_offset bigint, last_batch_no bigint, commit_id bigint, fault string"
    ),
    "consumed_log_trim": (
        "*topic string, *partition_no int, keep_from bigint, dropped bigint, kept bigint"
    ),
    "consumer_lag": (
        "*group_name string, *topic string, *partition_no int, next_offset bigint, "
        "end_offset bigint, offset_lag bigint, unread bigint, oldest_unread_at timestamp_ntz"
    ),
    "consumer_lag_history": (
        "*group_name string, *batch_no bigint, batch_time timestamp_ntz, partition_count bigint, "
        "lagging bigint, total_lag bigint, max_lag bigint"
    ),
    "consumer_outages": (
        "*group_name string, *stopped_at timestamp_ntz, resumed_at timestamp_ntz, "
        "missed_batches bigint"
    ),
    "decode_wire_records": (
        "*topic string, *partition_no int, *msg_offset bigint, msg_key string, msg_value string, "
        "well_formed boolean"
    ),
    "delivery_audit": (
        "*group_name string, *topic string, *partition_no int, due bigint, lost bigint, "
        "read_once bigint, read_again bigint"
    ),
    "delivery_word_drift": (
        "*group_name string, *word string, missed bigint, extra bigint, correction bigint"
    ),
    "direct_word_count": "*batch_start timestamp_ntz, *word string, n bigint",
    "event_time_word_count": "*window_start timestamp_ntz, *word string, n bigint",
    "expiring_word_count": (
        "*word string, *first_seen timestamp_ntz, last_seen timestamp_ntz, total bigint"
    ),
    "file_lines": "*file_path string, *line_no bigint, line_text string",
    "file_themes": "*file_path string, *theme int, share double, key_words string",
    "folded_word_count": "*word string, n bigint, spellings bigint, file_count bigint",
    "group_consumer_ledger": (
        "*group_name string, *batch_no bigint, batch_time timestamp_ntz, *topic string, "
        "*partition_no int, from_offset bigint, until_offset bigint, messages bigint"
    ),
    "group_resume_word_count": "*group_name string, *word string, n bigint",
    "group_start_offsets": (
        "*group_name string, *topic string, *partition_no int, start_offset bigint, origin string"
    ),
    "group_subscriptions": (
        "*group_name string, *topic string, mentions bigint, partition_count bigint, "
        "listed boolean"
    ),
    "latest_group_offsets": (
        "*group_name string, *topic string, *partition_no int, next_offset bigint, "
        "commit_id bigint, committed_at timestamp_ntz, highest_offset bigint"
    ),
    "latest_value_word_count": "*topic string, *word string, n bigint",
    "ledger_compaction": (
        "*group_name string, *topic string, *partition_no int, *from_offset bigint, "
        "until_offset bigint, range_count bigint, last_batch_no bigint"
    ),
    "ledger_recovery_offsets": (
        "*group_name string, *topic string, *partition_no int, last_offset bigint, "
        "safe_offset bigint"
    ),
    "line_words": "*line_id bigint, *word_no int, word string",
    "linked_consumer_groups": (
        "*group_name string, set_name string, group_count bigint, topic_count bigint"
    ),
    "log_offset_gaps": (
        "*topic string, *partition_no int, *from_offset bigint, until_offset bigint, "
        "missing bigint"
    ),
    "merge_saved_counts": "*word string, n bigint, runs bigint, pair_text string",
    "message_read_delay": (
        "*group_name string, messages bigint, median_us bigint, p99_us bigint, max_us bigint"
    ),
    "offset_rewinds": (
        "*commit_id bigint, group_name string, topic string, partition_no int, "
        "previous_offset bigint, next_offset bigint, reopened bigint"
    ),
    "offset_store_upsert": "*node_path string, node_data string, writes bigint, outcome string",
    "offset_tree_audit": (
        "*node_path string, kind string, parent_path string, children bigint, orphaned boolean"
    ),
    "offsets_for_times": (
        "*seek_time timestamp_ntz, *topic string, *partition_no int, start_offset bigint, "
        "at_end boolean"
    ),
    "parse_offset_records": (
        "*commit_id bigint, group_name string, topic string, partition_no int, "
        "next_offset bigint, problem string"
    ),
    "parse_saved_pairs": (
        "*run_id bigint, *file_name string, *line_no bigint, word string, n bigint, "
        "well_formed boolean"
    ),
    "partition_skew": (
        "*topic string, partition_count bigint, messages bigint, value_bytes bigint, "
        "busiest_partition int, skew double, top_key string, top_key_messages bigint"
    ),
    "planned_batch_ranges": (
        "*batch_start timestamp_ntz, *topic string, *partition_no int, from_offset bigint, "
        "until_offset bigint"
    ),
    "prune_offset_store": "*node_path string, node_data string, topic string, deleted boolean",
    "range_continuity_audit": (
        "*group_name string, *topic string, *partition_no int, *batch_no bigint, fault string, "
        "from_offset bigint, previous_until bigint, width bigint, after_failure boolean"
    ),
    "rate_capped_batch_sizes": (
        "*group_name string, *topic string, *partition_no int, *batch_start timestamp_ntz, "
        "arrived bigint, taken bigint, waiting bigint"
    ),
    "replay_failed_batches": "*group_name string, *batch_no bigint, *word string, n bigint",
    "resend_free_word_count": "*word string, total bigint, resent bigint",
    "resume_messages": (
        "*topic string, *partition_no int, *msg_offset bigint, msg_key string, msg_value string"
    ),
    "running_count_changes": "*batch_start timestamp_ntz, *word string, added bigint, total bigint",
    "running_count_recovery": (
        "*group_name string, *word string, restored bigint, added bigint, total bigint"
    ),
    "running_count_snapshots": "*batch_start timestamp_ntz, *word string, total bigint",
    "running_line_word_count": "*word string, total bigint",
    "running_top_words": "*batch_start timestamp_ntz, *place int, word string, total bigint",
    "running_word_count": "*word string, total bigint",
    "sharded_word_totals": "*word string, total bigint, shard int",
    "shared_offset_conflicts": (
        "*topic string, *partition_no int, group_count bigint, commits bigint, takeovers bigint, "
        "max_skip bigint, max_rewind bigint, last_group string"
    ),
    "sliding_word_count": (
        "*window_start timestamp_ntz, window_end timestamp_ntz, *word string, n bigint"
    ),
    "socket_word_count": "*batch_start timestamp_ntz, *word string, n bigint",
    "split_offset_store": (
        "*group_name string, *topic string, *partition_no int, next_offset bigint, origin string, "
        "shift bigint"
    ),
    "state_growth": (
        "*batch_start timestamp_ntz, changed_words bigint, new_words bigint, state_words bigint, "
        "state_bytes bigint"
    ),
    "stored_offset_check": (
        "*topic string, *partition_no int, next_offset bigint, status string, "
        "corrected_offset bigint"
    ),
    "stored_offsets": (
        "*node_path string, topic string, partition_no int, next_offset bigint, usable boolean"
    ),
    "subscribed_word_count": (
        "*group_name string, *batch_start timestamp_ntz, *word string, n bigint"
    ),
    "top_words": "*place int, word string, n bigint, share double",
    "topic_family_classifier": (
        "*topic string, *partition_no int, *msg_offset bigint, family string, predicted string"
    ),
    "topic_key_words": (
        "*topic string, *place int, word string, n bigint, total bigint, score double"
    ),
    "topic_volume_forecast": (
        "*topic string, *minute_start timestamp_ntz, actual bigint, forecast double"
    ),
    "trending_words": "*batch_start timestamp_ntz, *word string, n bigint, earlier_n bigint",
    "unread_partitions": (
        "*group_name string, *topic string, *partition_no int, messages bigint, "
        "oldest_at timestamp_ntz, topic_started boolean"
    ),
    "wall_clock_word_count": (
        "*batch_no bigint, batch_time timestamp_ntz, arrived bigint, *word string, n bigint"
    ),
    "wire_word_count": "*batch_start timestamp_ntz, *word string, n bigint",
    "word_pair_counts": "*first_word string, *second_word string, n bigint, follow_share double",
    "word_profile": (
        "*word string, n bigint, messages bigint, topic_count bigint, first_seen timestamp_ntz, "
        "last_seen timestamp_ntz, top_topic string"
    ),
    "word_rank": "*word string, score double",
    "word_state_merge": "*word string, old_total bigint, added bigint, total bigint",
}
