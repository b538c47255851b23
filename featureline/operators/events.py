"""From raw broker records to validated, typed events.

Record identity is ``(topic, kafka_partition, kafka_offset)``: rows sharing it
are the same broker record read twice (a replay after a restart) and are
identical, so one copy is kept. Producer retries carry new offsets and are
separate records.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featureline.functions import contract as C
from featureline.schemas import CONTRACT_VERSION

RECORD_ID = ["topic", "kafka_partition", "kafka_offset"]


def distinct_records(raw: DataFrame) -> DataFrame:
    """One row per broker record. Copies of a record are identical in every
    column, so a plain distinct keeps one; it hashes whole rows (evenly spread)
    and collapses copies inside each task before the shuffle."""
    return raw.distinct()


def distinct_by_record(rows: DataFrame, cols) -> DataFrame:
    """``cols`` of each distinct broker record.

    ``rows`` may hold replayed copies; the columns are computed per row (for
    example by :func:`checked`) before deduplicating, so the shuffle carries
    only the record id and ``cols`` instead of whole payloads. Copies agree on
    every column, so the result equals computing ``cols`` after deduplication.
    """
    return rows.select(*RECORD_ID, *cols).distinct().select(*cols)


def replay_dedup(raw: DataFrame) -> DataFrame:
    """One row per broker record with how many copies were read."""
    return (raw.groupBy(*RECORD_ID)
            .agg(F.any_value("key").alias("key"),
                 F.any_value("value").alias("value"),
                 F.any_value("broker_ts").alias("broker_ts"),
                 F.count(F.lit(1)).alias("copies"))
            .select("topic", "kafka_partition", "kafka_offset", "key", "value", "broker_ts", "copies"))


def checked(records: DataFrame) -> DataFrame:
    """Records with their contract ``reason`` (null when valid) and the decoded
    typed fields."""
    return C.outcome(records, [C.reason(F.col("value")).alias("reason"), *C.decoded_fields()],
                     keep=records.columns)


def checked_with_renamed_amount(records: DataFrame, renamed: str) -> DataFrame:
    """As :func:`checked`, with the field ``renamed`` taken for a missing amount.
    ``recovered`` marks records that are valid only thanks to it."""
    reason = C.reason(F.col("value"))
    return C.outcome(records, [reason.alias("reason"), *C.decoded_fields(), (reason.isNull() & C.amount_missing()).alias("recovered")],
                     keep=records.columns, renamed_amount=renamed)


def validate(records: DataFrame) -> DataFrame:
    """Record id and the first failing contract rule (null when valid)."""
    return C.outcome(records, [C.reason(F.col("value")).alias("reason")],
                     keep=RECORD_ID)


def version_gate(records: DataFrame) -> DataFrame:
    """Record id, the schema version and the version gate's outcome."""
    return C.outcome(records, [F.col("_t_" + C.FIELD_VERSION).alias("schema_version"),
                               C.gate_reason(F.col("value")).alias("gate_reason")],
                     keep=RECORD_ID)


def decode(records: DataFrame) -> DataFrame:
    """Record id and the typed event fields (null where absent or mistyped)."""
    return C.outcome(records, C.decoded_fields(), keep=RECORD_ID)


EVENT_COLS = ["entity_id", "amount", "event_type", "timestamp"]


def valid_events(checked_records: DataFrame, keep=("broker_ts",)) -> DataFrame:
    """Accepted records as typed events (from the output of :func:`checked`)."""
    return checked_records.where(F.col("reason").isNull()).select(*EVENT_COLS, *keep)


def quarantine(checked_records: DataFrame) -> DataFrame:
    """Rejected records with the contract version, the reason and the raw payload."""
    return (checked_records.where(F.col("reason").isNotNull())
            .select("kafka_partition", "kafka_offset",
                    F.lit(CONTRACT_VERSION).cast("int").alias("contract_version"),
                    "reason", F.col("value").alias("payload"), "broker_ts"))


def reject_counts(checked_records: DataFrame) -> DataFrame:
    """Rejections per reason, plus a total row whose reason is null (0 when nothing is rejected)."""
    counts = checked_records.where(F.col("reason").isNotNull()).groupBy("reason").agg(F.count(F.lit(1)).alias("rejected"))
    total = checked_records.agg(F.lit(None).cast("string").alias("reason"), F.count("reason").alias("rejected"))
    return counts.unionByName(total)


def publish(events: DataFrame) -> DataFrame:
    """Typed events as keyed JSON records stamped with the contract version."""
    payload = F.struct(
        F.lit(CONTRACT_VERSION).alias(C.FIELD_VERSION),
        F.col("entity_id").alias(C.FIELD_ENTITY),
        F.col("amount").alias(C.FIELD_AMOUNT),
        F.col("event_type").alias(C.FIELD_EVENT_TYPE),
        F.col("timestamp").alias(C.FIELD_TIMESTAMP),
    )
    return events.select(F.col("entity_id").alias("key"), F.to_json(payload).alias("value"))
