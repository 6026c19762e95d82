"""Column definitions and schemas for records and their ingestion metadata."""

RECORD_COLUMNS = ("id", "timestamp", "value", "category")
CONTENT_COLUMNS = ("timestamp", "value", "category")

# Deduplication key: rows that match on these columns are redeliveries of the same line.
LINE_KEY_COLUMNS = ("batch_id", "line_no")
ARRIVAL_ORDER = ("ingested_at", "batch_id", "line_no")

# Minimum and maximum valid values, inclusive.
VALUE_RANGE = (0.0, 100.0)

RECORD_TYPE_FAMILIES = {
    "id": "integer",
    "timestamp": "timestamp",
    "value": "float",
    "category": "text",
}

RAW_RECORD_SCHEMA = (
    "id bigint, timestamp timestamp_ntz, value double, category string, feed_id bigint, "
    "batch_id bigint, line_no int, ingested_at timestamp_ntz, note string"
)
MANIFEST_SCHEMA = "batch_id bigint, feed_id bigint, sent_at timestamp_ntz, declared_rows bigint, rejected boolean"
