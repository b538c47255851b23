"""Jobs over raw broker records: contract checks, quarantine and payload reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from featureline.operators import events as E
from featureline.operators import reports as R
from featureline.plans import common
from featureline.schemas import CONTRACT_VERSION
from featureline.session import configure, new_work_dir
from featureline.sources.tables import read_or_empty


def _per_record(spark, tables_dir, op, cols) -> DataFrame:
    configure(spark)
    rows = op(common.raw_records(spark, tables_dir).select(*E.RECORD_ID, "value"))
    return E.distinct_by_record(rows, cols)


def contract_validate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct record with the first contract rule it breaks, or null."""
    return _per_record(spark, tables_dir, E.validate, ["kafka_partition", "kafka_offset", "reason"])


def contract_version_gate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct record's schema version and the version gate's decision."""
    return _per_record(spark, tables_dir, E.version_gate,
                       ["kafka_partition", "kafka_offset", "schema_version", "gate_reason"])


def event_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct record's payload as typed fields (null where absent or mistyped)."""
    return _per_record(spark, tables_dir, E.decode,
                       ["kafka_partition", "kafka_offset", "schema_version", "entity_id", "amount",
                        "event_type", "timestamp"])


# The columns of a stored split. A side without records has no folder.
SPLIT = T.StructType([
    T.StructField("reason", T.StringType()), T.StructField("entity_id", T.StringType()), T.StructField("amount", T.DoubleType()),
    T.StructField("event_type", T.IntegerType()), T.StructField("timestamp", T.LongType()), T.StructField("broker_ts", T.TimestampType()),
    T.StructField("payload", T.StringType()), T.StructField("kafka_partition", T.IntegerType()), T.StructField("kafka_offset", T.LongType())])


def split_and_store(spark: SparkSession, tables_dir: str, out_dir: str | None = None):
    """Splits the distinct records into valid typed events and the quarantine
    in one pass: each row is checked once, deduplicated with only rejects
    carrying their payload, and written once as a table partitioned by
    outcome. Returns the paths of the valid-events and quarantine tables."""
    out_dir = out_dir or new_work_dir(spark, "contract-split")
    rows = common.checked_rows(spark, tables_dir)
    rejected = F.col("reason").isNotNull()
    split = rows.select(*E.RECORD_ID, "reason", *E.EVENT_COLS, "broker_ts",
                        F.when(rejected, F.col("value")).alias("payload"),
                        F.when(rejected, "quarantine").otherwise("events").alias("outcome"))
    cols = ["reason", *E.EVENT_COLS, "broker_ts", "payload", "outcome", "kafka_partition", "kafka_offset"]
    (E.distinct_by_record(split, cols)
     .write.mode("overwrite").partitionBy("outcome").parquet(f"{out_dir}/split"))
    return f"{out_dir}/split/outcome=events", f"{out_dir}/split/outcome=quarantine"


def read_valid_events(spark: SparkSession, path: str) -> DataFrame:
    """The valid-events side of a stored split."""
    return read_or_empty(spark, path, SPLIT).select(*E.EVENT_COLS, "broker_ts", "kafka_partition", "kafka_offset")


def read_quarantine(spark: SparkSession, path: str) -> DataFrame:
    """The quarantine side of a stored split, with the contract version."""
    return (read_or_empty(spark, path, SPLIT)
            .select("kafka_partition", "kafka_offset",
                    F.lit(CONTRACT_VERSION).cast("int").alias("contract_version"),
                    "reason", "payload", "broker_ts"))


def contract_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Splits records into the valid-events table and the quarantine; returns
    the quarantine as stored."""
    _, quarantine_path = split_and_store(spark, tables_dir)
    return read_quarantine(spark, quarantine_path)


def reject_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejections per reason, plus the total under a null reason."""
    return E.reject_counts(common.checked_records(spark, tables_dir, ["reason"]))


def event_publish(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid events re-encoded as keyed, version-stamped JSON records."""
    return E.publish(common.valid_events(spark, tables_dir, keep=()))


def replay_dedup(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Writes one copy of each broker record with its copy count; returns it read back."""
    out = out_dir or new_work_dir(spark, "replay-dedup")
    E.replay_dedup(common.raw_records(spark, tables_dir)).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def payload_field_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top-level payload fields with how often each is present, null, text or a number: catches renamed or retyped fields upstream."""
    configure(spark)
    return R.payload_fields(common.raw_records(spark, tables_dir))


def reject_rate_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC hour of arrival: records, contract rejections and their rate."""
    return R.reject_rate_by_hour(common.checked_records(spark, tables_dir, ["reason", "broker_ts"]))


def duplicate_payload_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payload texts delivered as two or more broker records (producer retries), which window features count twice."""
    configure(spark)
    return R.duplicate_payloads(common.raw_records(spark, tables_dir))


# Reference SQL (DuckDB dialect, input tables as views by name) for the jobs
# above that need no JSON handling.
REPLAY_DEDUP_SQL = """
SELECT topic, kafka_partition, kafka_offset, any_value(key) AS key, any_value(value) AS value,
       any_value(broker_ts) AS broker_ts, count(*) AS copies
FROM raw_events GROUP BY topic, kafka_partition, kafka_offset
"""
