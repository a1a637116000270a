"""Default job settings. Each job accepts overrides as arguments."""

# Batch intervals, in seconds.
LINE_BATCH_SECONDS = 1
LOG_BATCH_SECONDS = 5
SUBSCRIPTION_BATCH_SECONDS = 60

# Rate limit for reading a live log, in messages per second per partition.
MAX_RATE = 3000

# Consumer group used when a job does not specify one.
DEFAULT_GROUP = "default"

# Rows shown after each batch.
SHORT_PREVIEW_ROWS = 10
LONG_PREVIEW_ROWS = 100
