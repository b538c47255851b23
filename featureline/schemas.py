"""Schemas and constants shared by every job.

All times inside payloads and feature tables are epoch milliseconds (UTC).
"""

from pyspark.sql import types as T

# Version of the event contract this library speaks.
CONTRACT_VERSION = 1

# Length of the tumbling feature window, in milliseconds.
WINDOW_MS = 30_000
DAY_MS = 86_400_000

# Epoch milliseconds of 0001-01-01T00:00:00Z and 9999-12-31T23:59:59.999Z:
# the range of event times the contract accepts.
MIN_EVENT_MS = -62_135_596_800_000
MAX_EVENT_MS = 253_402_300_799_999

# Prefix of feature hashes in the online key-value store.
ONLINE_KEY_PREFIX = "features:"

# Field names of a feature hash in the online store, as the serving layer expects them.
ONLINE_FIELD_AMOUNT = "totalAmount"
ONLINE_FIELD_EVENT_TYPE = "eventType"
ONLINE_FIELD_TIMESTAMP = "timestamp"

RAW_RECORD = T.StructType([
    T.StructField("key", T.StringType()),
    T.StructField("value", T.StringType()),
    T.StructField("topic", T.StringType()),
    T.StructField("kafka_partition", T.IntegerType()),
    T.StructField("kafka_offset", T.LongType()),
    T.StructField("broker_ts", T.TimestampType()),
])

FEATURE_RECORD = T.StructType([
    T.StructField("entity_id", T.StringType(), False),
    T.StructField("total_amount", T.DoubleType(), False),
    T.StructField("event_type", T.IntegerType(), False),
    T.StructField("feature_timestamp", T.LongType(), False),
])

FEATURE_HISTORY = T.StructType(
    [T.StructField(f.name, f.dataType) for f in FEATURE_RECORD.fields]
    + [T.StructField("date", T.DateType())]
)

# Each entity's place in the history's bitmaps, and these by date in pieces.
ENTITY_NUMBER = T.StructType([
    T.StructField("entity_id", T.StringType()),
    T.StructField("number", T.LongType()),
])

ENTITY_BITMAP = T.StructType([
    T.StructField("piece", T.LongType()),
    T.StructField("records", T.LongType()),
    T.StructField("bits", T.BinaryType()),
    T.StructField("date", T.DateType()),
    T.StructField("attempt", T.StringType()),
])

OUTCOMES = T.StructType([
    T.StructField("label_id", T.LongType()),
    T.StructField("entity_id", T.StringType()),
    T.StructField("label_ts", T.LongType()),
    T.StructField("label", T.IntegerType()),
])

ONLINE_SNAPSHOT = T.StructType([
    T.StructField("key", T.StringType()),
    T.StructField("fields", T.MapType(T.StringType(), T.StringType())),
])

LOOKUP_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("entity_ids", T.ArrayType(T.StringType())),
    T.StructField("pipelined", T.BooleanType()),
])

LATENCY_SAMPLES = T.StructType([
    T.StructField("sample_id", T.LongType()),
    T.StructField("run_id", T.LongType()),
    T.StructField("mode", T.StringType()),
    T.StructField("warmup", T.BooleanType()),
    T.StructField("latency_ns", T.LongType()),
])

HISTORY_CHANGES = T.StructType([
    T.StructField("change_id", T.LongType()),
    T.StructField("committed_at", T.TimestampType()),
    T.StructField("kind", T.StringType()),
    T.StructField("entity_id", T.StringType()),
    T.StructField("feature_timestamp", T.LongType()),
])

TABLE_SCHEMAS = {
    "raw_events": RAW_RECORD,
    "feature_history": FEATURE_HISTORY,
    "outcomes": OUTCOMES,
    "online_snapshot": ONLINE_SNAPSHOT,
    "lookup_requests": LOOKUP_REQUESTS,
    "latency_samples": LATENCY_SAMPLES,
    "history_changes": HISTORY_CHANGES,
}
