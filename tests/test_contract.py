"""Contract validation, the version gate and decoding."""

import pandas as pd
import pytest
from pyspark.sql import functions as F

from featureline.operators import events as E
from featureline.plans import ingest
from featureline.schemas import RAW_RECORD
from featureline.session import configure
from tests import contract_model as M
from tests.conftest import data_dir

# Hand-made payloads covering each rule; none comes from a real producer.
CASES = [
    ('{"schemaVersion":1,"entityId":"u","amount":2.5,"eventType":1,"timestamp":100}', None),
    ('{"schemaVersion":1,"entityId":"u","amt":2.5,"eventType":1,"timestamp":100}', "missing/non-numeric amount"),
    ('{"schemaVersion":1,"entityId":"","amount":-3,"eventType":99,"timestamp":100.9,"extra":[1]}', None),
    ('{"entityId":"u","amount":2.5,"eventType":1,"timestamp":100}', "missing/invalid schemaVersion"),
    ('{"schemaVersion":"1","entityId":"u","amount":2.5,"eventType":1,"timestamp":100}', "missing/invalid schemaVersion"),
    ('{"schemaVersion":1.0,"entityId":"u","amount":2.5,"eventType":1,"timestamp":100}', "missing/invalid schemaVersion"),
    ('{"schemaVersion":2,"entityId":7}', "unknown schemaVersion 2 (this job speaks v1)"),
    ('{"schemaVersion":1,"entityId":7,"amount":"x"}', "missing/non-string entityId"),
    ('{"schemaVersion":1,"entityId":"u","amount":"2.5","eventType":1,"timestamp":100}', "missing/non-numeric amount"),
    ('{"schemaVersion":1,"entityId":"u","amount":null,"eventType":1,"timestamp":100}', "missing/non-numeric amount"),
    ('{"schemaVersion":1,"entityId":"u","amount":2.5,"eventType":"1","timestamp":100}', "missing/non-int eventType"),
    ('{"schemaVersion":1,"entityId":"u","amount":2.5,"eventType":2147483648,"timestamp":100}', "missing/non-int eventType"),
    ('{"schemaVersion":1,"entityId":"u","amount":2.5,"eventType":1,"timestamp":"2024-01-01"}', "missing/non-numeric timestamp"),
    ('{"schemaVersion":1,"EntityId":"u","amount":2.5,"eventType":1,"timestamp":100}', "missing/non-string entityId"),
    ('{"schemaVersion":1,"entityId":"u","amount":"x","amount":4,"eventType":1,"timestamp":100}', None),
    ("[1]", "missing/invalid schemaVersion"),
    ("", "missing/invalid schemaVersion"),
    ('{"schemaVersion":1,', "malformed json"),
    (None, "malformed json"),
    ('{"schemaVersion":1,"entityId":"u","amount":2.5,"eventType":1,"timestamp":100} xyz', "malformed json"),
    ('{"schemaVersion":1,"entityId":"u","amount":2.5,"eventType":1,"timestamp":100}}', "malformed json"),
    ('{"schemaVersion":1,"entityId":"u","amount":2.5,"eventType":1,"timestamp":100}{"a":1}', "malformed json"),
    ('1,"b":2', "malformed json"),
    ("1,2", "malformed json"),
    ('{"schemaVersion":1,"entityId":"u","amount":2.5,"eventType":1,"timestamp":1e30}', "timestamp out of range"),
    ('{"schemaVersion":1,"entityId":"u","amount":2.5,"eventType":1,"timestamp":-62135596800001}', "timestamp out of range"),
    ('{"schemaVersion":1,"entityId":"u","amount":2.5,"eventType":1,"timestamp":-62135596800000}', None),
    ('{"schemaVersion":true,"entityId":"u","amount":2.5,"eventType":1,"timestamp":100}', "missing/invalid schemaVersion"),
    ('{"schemaVersion":1e0,"entityId":"u","amount":2.5,"eventType":1,"timestamp":100}', "missing/invalid schemaVersion"),
    ('  {"schemaVersion" : 1 , "timestamp":5, "eventType":3, "amount":1E2, "entityId":"usér-1 "}  ', None),
    ("null", "missing/invalid schemaVersion"),
    ('"text"', "missing/invalid schemaVersion"),
    ('{"schemaVersion":-7,"entityId":"u"}', "unknown schemaVersion -7 (this job speaks v1)"),
]


def records(spark, values):
    rows = [(None, v, "events", 0, i, None) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, RAW_RECORD)


def test_reasons_of_hand_made_payloads(spark):
    configure(spark)
    got = {r.kafka_offset: r.reason for r in E.validate(records(spark, [c[0] for c in CASES])).collect()}
    for i, (value, expected) in enumerate(CASES):
        assert got[i] == expected, value
        assert M.reason(value) == expected, value


def test_decoding_of_hand_made_payloads(spark):
    configure(spark)
    got = {r.kafka_offset: tuple(r)[3:] for r in E.decode(records(spark, [c[0] for c in CASES])).collect()}
    assert got[2] == (1, "", -3.0, 99, 100)
    assert got[14] == (1, "u", 4.0, 1, 100)
    assert got[16] == (None,) * 5
    for i, (value, _) in enumerate(CASES):
        assert got[i] == M.decode(value), value


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_validate_and_decode_match_python_model(spark, dataset):
    raw = pd.read_parquet(f"{data_dir(dataset)}/raw_events.parquet")
    distinct = raw.drop_duplicates(["topic", "kafka_partition", "kafka_offset"])
    expected = {(r.kafka_partition, r.kafka_offset): (M.reason(r.value), M.decode(r.value))
                for r in distinct.itertuples()}
    v = ingest.contract_validate(spark, data_dir(dataset)).collect()
    d = ingest.event_decode(spark, data_dir(dataset)).collect()
    assert len(v) == len(expected) == len(d)
    for r in v:
        assert r.reason == expected[(r.kafka_partition, r.kafka_offset)][0], r
    for r in d:
        exp = expected[(r.kafka_partition, r.kafka_offset)][1]
        got = (r.schema_version, r.entity_id, r.amount, r.event_type, r.timestamp)
        assert got == exp, (r, exp)


def test_version_gate(spark):
    configure(spark)
    rows = {r.kafka_offset: (r.schema_version, r.gate_reason)
            for r in E.version_gate(records(spark, [c[0] for c in CASES])).collect()}
    assert rows[0] == (1, None)
    assert rows[4] == (None, "missing/invalid schemaVersion")
    assert rows[6] == (2, "unknown schemaVersion 2 (this job speaks v1)")
    assert rows[7] == (1, None)  # the gate looks at the version only
    assert rows[16] == (None, "missing/invalid schemaVersion")
    assert rows[17] == (None, "malformed json")


def test_split_law_and_reject_counts(spark):
    d = data_dir("odd")
    events, quarantine = ingest.split_and_store(spark, d)
    valid = ingest.read_valid_events(spark, events)
    q = ingest.read_quarantine(spark, quarantine)
    distinct = ingest.contract_validate(spark, d)
    assert valid.count() + q.count() == distinct.count()
    assert valid.join(q, ["kafka_partition", "kafka_offset"]).count() == 0
    counts = {r.reason: r.rejected for r in ingest.reject_counts(spark, d).collect()}
    by_reason = {r.reason: r["count"] for r in distinct.where(F.col("reason").isNotNull())
                 .groupBy("reason").count().collect()}
    assert counts.pop(None) == sum(by_reason.values())
    assert counts == by_reason


def test_publish_round_trips(spark):
    d = data_dir("odd")
    pub = ingest.event_publish(spark, d)
    configure(spark)
    back = E.checked(pub.select(F.lit(None).cast("string").alias("key"), "value", F.lit("events").alias("topic"),
                                F.lit(0).alias("kafka_partition"),
                                F.monotonically_increasing_id().alias("kafka_offset"),
                                F.lit(None).cast("timestamp").alias("broker_ts")))
    assert back.where(F.col("reason").isNotNull()).count() == 0
    from featureline.plans import common
    src = sorted(tuple(r) for r in common.valid_events(spark, d, keep=()).collect())
    got = sorted(tuple(r) for r in back.select(*E.EVENT_COLS).collect())
    assert got == src


@pytest.mark.parametrize("keep, rejected", [("reason IS NULL", 0), ("reason IS NOT NULL", None)])
def test_input_with_no_rejects_or_only_rejects(spark, tmp_path, keep, rejected):
    configure(spark)
    checked = E.checked(spark.read.schema(RAW_RECORD).parquet(f"{data_dir('odd')}/raw_events.parquet")).where(keep)
    checked.select(*RAW_RECORD.fieldNames()).write.parquet(f"{tmp_path}/raw_events.parquet")
    counts = {r.reason: r.rejected for r in ingest.reject_counts(spark, str(tmp_path)).collect()}
    split = ingest.contract_split(spark, str(tmp_path)).count()
    events = ingest.read_valid_events(spark, ingest.split_and_store(spark, str(tmp_path))[0]).count()
    assert counts[None] == split == (split if rejected is None else rejected)
    assert (events > 0) == (rejected == 0)
