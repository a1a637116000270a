"""Composite key columns used throughout the library."""

PARTITION_KEY = ["topic", "partition_no"]
MESSAGE_KEY = [*PARTITION_KEY, "msg_offset"]
# Identifies one consumer group on one topic partition.
CONSUMER_KEY = ["group_name", *PARTITION_KEY]
