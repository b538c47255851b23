"""Streaming jobs agree with batch computations over the same records, and
restarts and retried batches leave their outputs unchanged."""

import datetime as dt
import shutil

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from featureline.functions.timeutil import epoch_ms
from featureline.operators import asof as A
from featureline.operators import windows as W
from featureline.plans import common, ingest
from featureline.session import new_work_dir
from featureline.streaming import jobs, offsets, stores
from tests.conftest import assert_same_rows, data_dir

D = "odd"


def batch_arrival_windows(spark):
    ev = common.valid_events(spark, data_dir(D)).withColumn("arrival_ms", epoch_ms(F.col("broker_ts")))
    return W.window_features(ev, 30_000, time_col="arrival_ms").select(
        "entity_id", "window_start", "total_amount", "event_type", "feature_timestamp")


def test_arrival_windows_match_batch_and_survive_restart(spark):
    work = new_work_dir(spark, "t-stream")
    got = jobs.stream_processing_windows(spark, data_dir(D), work_dir=work)
    expected = batch_arrival_windows(spark).collect()
    assert_same_rows(got.collect(), expected)
    again = jobs.stream_processing_windows(spark, data_dir(D), work_dir=work)
    assert again.count() == len(expected)


def test_fan_out_stores(spark):
    work = new_work_dir(spark, "t-fanout")
    hist = jobs.feature_stream_job(spark, data_dir(D), work_dir=work)
    expected = batch_arrival_windows(spark)
    assert_same_rows(hist.drop("date").collect(), expected.collect())
    online = jobs.stream_fan_out(spark, data_dir(D), work_dir=work)
    last = A.latest_per_entity(expected, value_cols=("total_amount", "event_type", "feature_timestamp"),
                               time_col="window_start", keep=())
    assert_same_rows(online.collect(), last.select("entity_id", "window_start", "total_amount", "event_type",
                                                   "feature_timestamp").collect())


RECORDS = "entity_id string, broker_ts timestamp, amount double, event_type int, timestamp bigint, reason string"


def arrived(spark, *rows):
    """Made-up checked records: entity, arrival in seconds, amount, event type and event time."""
    return spark.createDataFrame([(e, dt.datetime.fromtimestamp(at, dt.timezone.utc), a, k, ts, None) for e, at, a, k, ts in rows], RECORDS)


def test_read_offsets_are_kept_as_few_ranges(spark):
    ids = lambda *offsets_: spark.createDataFrame([("events", 0, o) for o in offsets_], "topic string, kafka_partition int, kafka_offset long")
    block = offsets.BLOCK
    first = offsets.ranges_of(ids(*range(5), 7, 8, block - 1, block, block + 1))
    ranges = lambda df: sorted((r.low, r.high) for r in df.collect())
    assert ranges(first) == [(0, 4), (7, 8), (block - 1, block + 1)]
    again = offsets.unread(ids(4, 5, 6, 7, block, 3 * block), first)
    assert sorted(r.kafka_offset for r in again.collect()) == [5, 6, 3 * block]
    assert ranges(offsets.joined(first.unionByName(offsets.ranges_of(ids(5, 6))))) == [(0, 8), (block - 1, block + 1)]


def test_quarantine_reject_counts_and_metrics(spark):
    d = data_dir(D)
    work = new_work_dir(spark, "t-quarantine")
    q = jobs.stream_quarantine(spark, d, work_dir=work)
    _, qpath = ingest.split_and_store(spark, d)
    assert_same_rows(q.collect(), ingest.read_quarantine(spark, qpath).collect())
    assert jobs.stream_quarantine(spark, d, work_dir=work).count() == q.count()
    assert_same_rows(jobs.stream_reject_counts(spark, d).collect(), ingest.reject_counts(spark, d).collect())
    m = jobs.stream_ingest_metrics(spark, d)
    checked = common.checked_records(spark, d, ["reason", "entity_id", "broker_ts"]).withColumn(
        "minute_start", F.timestamp_micros(F.unix_micros("broker_ts")
                                           - F.pmod(F.unix_micros("broker_ts"), F.lit(60_000_000))))
    exp = checked.groupBy("minute_start").agg(
        F.count(F.lit(1)).alias("records"), F.count("reason").alias("rejected"),
        F.count(F.when(F.col("reason").isNull(), 1)).alias("valid"),
        F.count_distinct(F.when(F.col("reason").isNull(), F.col("entity_id"))).alias("entities"))
    assert_same_rows(m.collect(), exp.collect())


def test_late_events_and_sources(spark):
    d = data_dir(D)
    late = jobs.stream_late_events(spark, d)
    ev = common.valid_events(spark, d).withColumn("ws", epoch_ms(F.col("broker_ts")) -
                                                  F.pmod(epoch_ms(F.col("broker_ts")), F.lit(30_000)))
    lt = F.col("timestamp") < F.col("ws")
    exp = ev.groupBy("ws").agg(F.count(F.lit(1)), F.count(F.when(lt, 1)),
                               F.max(F.when(lt, F.col("ws") - F.col("timestamp"))))
    assert_same_rows(late.collect(), exp.collect())
    src = jobs.event_stream_source(spark, d)
    assert src.count() == common.distinct_records(spark, d).count()
    look = jobs.lookup_stream(spark, d)
    from featureline.plans import serving
    assert_same_rows(look.collect(), serving.lookup_batch(spark, d).collect())
    ew = jobs.stream_event_windows(spark, d)
    assert ew.where(F.col("entity_id").isNull()).count() == 1


STREAMS = [jobs.event_stream_source, jobs.stream_processing_windows, jobs.feature_stream_job, jobs.stream_fan_out, jobs.stream_quarantine,
           jobs.stream_reject_counts, jobs.stream_reject_totals, jobs.stream_late_events, jobs.stream_ingest_metrics]


@pytest.fixture(scope="module")
def topic(spark, tmp_path_factory):
    """Made-up records as three files, one per broker partition, each covering two hours."""
    raw = pd.read_parquet(f"{data_dir(D)}/raw_events.parquet").drop_duplicates(["kafka_partition", "kafka_offset"])[:360]
    raw["kafka_partition"] = np.arange(360, dtype="int32") % 3
    raw["kafka_offset"] = np.arange(360)
    raw["broker_ts"] = pd.to_datetime(1_709_251_200_000 + np.arange(360) * 20_000, unit="ms", utc=True).astype("datetime64[us, UTC]")
    return [raw[raw.kafka_partition == k] for k in range(3)]


@pytest.mark.parametrize("job", STREAMS, ids=lambda j: j.__name__)
def test_order_of_reading_and_restarts_lose_nothing(spark, tmp_path, topic, job):
    whole, parts, work = tmp_path / "whole", tmp_path / "parts", f"file:{tmp_path}/work"
    for folder in (whole, parts):
        (folder / "raw_events.parquet").mkdir(parents=True)
    pd.concat(topic).to_parquet(whole / "raw_events.parquet/all.parquet", index=False)
    for k, part in enumerate(topic[:2]):
        part.to_parquet(parts / f"raw_events.parquet/{k}.parquet", index=False)
    job(spark, str(parts), work, 1).count()
    # After the run has ended, older records arrive, with some that were read before.
    pd.concat([topic[2], topic[0][:30]]).to_parquet(parts / "raw_events.parquet/2.parquet", index=False)
    found = job(spark, str(parts), work, 1)
    assert_same_rows(found.collect(), job(spark, str(whole)).collect())
    if job is jobs.event_stream_source:
        assert found.count() == 360


FIXTURE_FILES = [[("a", 1.0, 3, 1000), ("a", 2.0, 1, 29999), ("a", 4.0, 2, 30000), ("b", 0.5, 1, 5000)],
                 [("a", 8.0, 1, 95000)], [("a", 16.0, 2, 96000)], [("a", 32.0, 1, 2000)]]


def write_fixture_files(spark, name, files):
    """Made-up events as raw records, one Parquet file per micro-batch; file i
    arrives in the i-th 30-second arrival window."""
    import json
    import os

    import pandas as pd

    from featureline.schemas import RAW_RECORD

    work = new_work_dir(spark, name).removeprefix("file:")
    folder = f"{work}/tables/raw_events.parquet"
    os.makedirs(folder)
    offset = 0
    base = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)
    for i, events in enumerate(files):
        rows = []
        for e, amount, et, ts in events:
            value = json.dumps({"schemaVersion": 1, "entityId": e, "amount": amount, "eventType": et,
                                "timestamp": ts})
            rows.append((e, value, "events", 0, offset, base + dt.timedelta(seconds=30 * i + 1)))
            offset += 1
        frame = pd.DataFrame(rows, columns=RAW_RECORD.fieldNames()).astype(
            {"kafka_partition": "int32", "kafka_offset": "int64", "broker_ts": "datetime64[us, UTC]"})
        frame.to_parquet(f"{folder}/part-{i}.parquet", index=False)
    return f"{work}/tables", int(base.timestamp() * 1000)


def test_rejections_of_each_micro_batch(spark):
    tables, _ = write_fixture_files(spark, "t-reject-batches", [[("a", 1.0, 1, 1), (None, 1.0, 1, 1)], [("b", 1.0, 1, 1)], [(None, 1.0, 1, 2), (None, 2.0, 1, 3), ("c", 1.0, 1, 4)]])
    assert sorted(map(tuple, jobs.stream_reject_batches(spark, tables).collect())) == [(1, 1, 1), (2, 2, 3)]


def test_event_time_windows_drop_late_events(spark):
    tables, _ = write_fixture_files(spark, "t-event-time", FIXTURE_FILES)
    got = jobs.stream_event_windows(spark, tables, delay="0 seconds", max_files=1)
    windows = got.where("entity_id IS NOT NULL").select(
        "entity_id", "window_start", "total_amount", "event_type", "feature_timestamp").collect()
    assert_same_rows(windows, [("a", 0, 3.0, 3, 29999), ("a", 30000, 4.0, 2, 30000), ("b", 0, 0.5, 1, 5000)])
    assert got.where("entity_id IS NULL").first().dropped_late == 1


def test_an_open_event_time_window_closes_in_a_later_run(spark):
    tables, _ = write_fixture_files(spark, "t-event-time", FIXTURE_FILES)
    work = new_work_dir(spark, "t-event-run")
    jobs.stream_event_windows(spark, tables, work, delay="0 seconds", max_files=1)
    more, _ = write_fixture_files(spark, "t-event-more", [[], [], [], [], [("a", 1.0, 1, 500_000)]])
    shutil.copy(f"{more}/raw_events.parquet/part-4.parquet", f"{tables}/raw_events.parquet/part-9.parquet")
    got = jobs.stream_event_windows(spark, tables, work, delay="0 seconds", max_files=1).where("window_start = 90000").collect()
    assert [(r.entity_id, r.total_amount) for r in got] == [("a", 24.0)]


def test_arrival_windows_and_last_write_online(spark):
    tables, base = write_fixture_files(spark, "t-arrival", FIXTURE_FILES)
    work = new_work_dir(spark, "t-arrival-run")
    hist = jobs.feature_stream_job(spark, tables, work_dir=work)
    got = hist.select("entity_id", (F.col("window_start") - base).alias("w"), "total_amount", "event_type",
                      "feature_timestamp").collect()
    assert_same_rows(got, [("a", 0, 7.0, 3, 30000), ("b", 0, 0.5, 1, 5000), ("a", 30000, 8.0, 1, 95000),
                           ("a", 60000, 16.0, 2, 96000), ("a", 90000, 32.0, 1, 2000)])
    online = {r.entity_id: (r.total_amount, r.event_type, r.timestamp)
              for r in stores.online_state(spark, f"{work}/out/store").collect()}
    assert online == {"a": (32.0, 1, 2000), "b": (0.5, 1, 5000)}
