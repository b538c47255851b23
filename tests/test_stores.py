"""The offline history store, online snapshots and the online store operators."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from featureline.plans import features
from featureline.session import new_work_dir
from featureline.sources import history as H
from featureline.streaming.stores import streamed_history
from tests.conftest import assert_same_rows, data_dir

REC = "entity_id string, total_amount double, event_type int, feature_timestamp bigint"


def test_utc_dates_in_a_non_utc_session(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        root = new_work_dir(spark, "t-history")
        recs = spark.createDataFrame([("a", 1.0, 1, 1704153599999), ("a", 2.0, 2, 1704153600000),
                                      ("b", 3.0, 3, -1)], REC)
        H.write(recs, root)
        got = {r.feature_timestamp: r.date for r in H.read(spark, root).collect()}
        assert got == {1704153599999: dt.date(2024, 1, 1), 1704153600000: dt.date(2024, 1, 2),
                       -1: dt.date(1969, 12, 31)}
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_retry_adds_nothing_and_nulls_are_refused(spark):
    root = new_work_dir(spark, "t-history")
    recs = spark.createDataFrame([("a", 1.0, 1, 10), ("a", 1.0, 1, 10), ("b", 2.0, 2, 99_999_999)], REC)
    H.write(recs, root, commit_id="batch-1")
    H.write(recs, root, commit_id="batch-1")
    assert H.read(spark, root).count() == 3
    H.write(recs, root, commit_id="batch-2")
    assert H.read(spark, root).count() == 6
    bad = spark.createDataFrame([("a", None, 1, 10)], REC)
    try:
        H.write(bad, root, commit_id="batch-3")
        raise AssertionError("a null feature value was written")
    except Exception as e:
        assert "required" in str(e)


def test_scan_until_prunes_later_partitions(spark):
    root = new_work_dir(spark, "t-history")
    H.write(spark.createDataFrame([("a", 1.0, 1, 1710000000000), ("a", 2.0, 1, 1711000000000)], REC), root)
    df = H.read(spark, root, until="2024-03-15")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(date" in plan and "2024-03-15" in plan
    assert df.count() == 1
    table_plan = features.history_scan_until(spark, data_dir("sf0.01"))._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(date), LessThanOrEqual(date,2024-03-15)]" in table_plan


def test_compaction_and_late_merge_laws(spark):
    d = data_dir("odd")
    before = features.history_scan(spark, d)
    compacted = features.history_compaction(spark, d)
    assert compacted.count() == compacted.distinct().count() == features.history_write(spark, d).distinct().count()
    merged = features.history_late_merge(spark, d)
    windows = features.window_features(spark, d)
    # every new window is present once, and no stored row of a replaced window survives
    keyed = merged.withColumn("ws", F.col("feature_timestamp") - F.pmod("feature_timestamp", F.lit(30000)))
    per_window = keyed.join(windows.select("entity_id", F.col("window_start").alias("ws")), ["entity_id", "ws"])
    assert per_window.groupBy("entity_id", "ws").count().where("count > 1").count() == 0
    assert per_window.count() == windows.count()
    kept = before.withColumn("ws", F.col("feature_timestamp") - F.pmod("feature_timestamp", F.lit(30000))) \
        .join(windows.select("entity_id", F.col("window_start").alias("ws")), ["entity_id", "ws"], "left_anti")
    assert merged.count() == kept.count() + windows.count()


def test_rewrites_keep_streamed_windows(spark):
    root = new_work_dir(spark, "t-streamed")
    windows = lambda *rows: spark.createDataFrame(rows, REC + ", window_start bigint")
    H.write(windows(("a", 1.0, 1, 10, 0), ("a", 1.0, 1, 10, 30_000), ("b", 5.0, 1, 10, 0)), root, "batch-1", extra=("window_start",))
    before = streamed_history(spark, root).collect()
    H.write(windows(("a", 1.0, 1, 10, 0)), root, "batch-1-again", extra=("window_start",))
    H.compact(spark, root)
    assert_same_rows(streamed_history(spark, root).collect(), before)
    H.merge_windows(spark, root, spark.createDataFrame([("c", 2.0, 1, 20)], REC), 30_000)
    assert_same_rows(streamed_history(spark, root).where("entity_id != 'c'").collect(), before)


def test_backfill_rerun_leaves_same_rows(spark):
    d = data_dir("odd")
    store = new_work_dir(spark, "t-backfill")
    first = sorted(tuple(r) for r in features.history_backfill(spark, d, store=store).collect())
    second = sorted(tuple(r) for r in features.history_backfill(spark, d, store=store).collect())
    assert first == second
    assert H.read(spark, store).count() == len(first)
    windows = features.window_features(spark, d)
    assert len(first) == windows.count()
    quarantine = spark.read.parquet(f"{store}/_runs").where("outcome = 'quarantine'")
    assert quarantine.count() == features.common.checked_records(spark, d, ["reason"]).where(
        "reason IS NOT NULL").count()
