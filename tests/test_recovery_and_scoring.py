"""Recovered events, incremental store refreshes, and models against served features."""

import json

import numpy as np
import pytest
from pyspark.sql import functions as F

from featureline.operators import events as E
from featureline.operators.skew import distribution_distance
from featureline.plans import common, features, models, recovery, serving, training
from featureline.schemas import  RAW_RECORD
from featureline.session import new_work_dir
from featureline.sources import history as H
from tests.conftest import assert_same_rows, data_dir


def test_only_events_with_a_renamed_amount_are_recovered(spark):
    # Payloads made up for the test.
    whole = {"schemaVersion": 1, "entityId": "a", "eventType": 1, "timestamp": 1000}
    payloads = [whole | {"amount": 5}, whole | {"amt": 2.5}, whole | {"amount": None, "amt": 1}, whole | {"amount": "7", "amt": 1},
                whole | {"AMT": 1}, whole | {"amt": "1"}, whole | {"amt": 1, "eventType": 2.5}, whole | {"amt": 3, "timestamp": 40_000}]
    raw = spark.createDataFrame([("a", json.dumps(p), "events", 0, k, None) for k, p in enumerate(payloads)], RAW_RECORD)
    records = E.checked_with_renamed_amount(raw, "amt").persist()
    assert {r.kafka_offset for r in records.where("recovered").collect()} == {1, 2, 7}
    assert {r.kafka_offset for r in records.where("reason IS NOT NULL").collect()} == {3, 4, 5, 6}
    assert_same_rows(recovery.corrected_windows(records).collect(),
                     [("a", 0, 2, 5.0, 8.5, 1, 1000), ("a", 30_000, 1, None, 3.0, 1, 40_000)])


def test_recovery_corrects_the_history_once(spark):
    d = data_dir("odd")
    store, out = features.load_history(spark, d), new_work_dir(spark, "t-recovery")
    first = recovery.quarantine_recovery(spark, d, store, out).collect()
    stored = H.read(spark, store).collect()
    assert_same_rows(recovery.quarantine_recovery(spark, d, store, out).collect(), first)
    assert_same_rows(H.read(spark, store).collect(), stored)
    old = {(r.entity_id, r.window_start): r.total_amount for r in features.window_features(spark, d).collect()}
    assert first and all(r.old_total_amount == pytest.approx(old.get((r.entity_id, r.window_start))) for r in first)
    rejected = common.checked_records(spark, d, ["reason"]).where("reason IS NOT NULL").count()
    assert spark.read.parquet(f"{out}/quarantine").count() == rejected - sum(r.recovered for r in first)


def test_distance_of_distributions(spark):
    rng = np.random.default_rng(4)
    a, b = rng.normal(0, 3, 300).round(2), rng.normal(1, 1000, 200).round(2)
    table = lambda v: spark.createDataFrame([(float(x), 1) for x in v], "total_amount double, event_type int")
    both = np.concatenate([a, b])
    expected = max(abs((a <= x).mean() - (b <= x).mean()) for x in both)
    got = {r.feature: r for r in distribution_distance(table(a), table(b), ["total_amount", "event_type"]).collect()}
    row = got["total_amount"]
    assert (row.training_rows, row.served_rows) == (300, 200) and row.distance == pytest.approx(expected)
    assert (row.training_mean, row.served_mean) == pytest.approx((a.mean(), b.mean())) and got["event_type"].distance == 0
    alone = distribution_distance(table(a), table(b).limit(0), ["total_amount"]).first()
    assert (alone.served_rows, alone.served_mean, alone.distance) == (0, None, None)
    assert distribution_distance(table([1, 2]), table([3, 1e30]), ["total_amount"]).first().distance == 1


def test_scores_of_served_features_tell_held_out_labels_apart(spark):
    d = data_dir("sf0.1")
    scored = models.online_scoring(spark, d).orderBy("total_amount").toPandas()
    assert len(scored) == serving.online_decode(spark, d).count() and scored.score.between(0, 1).all()
    rows = training.asof_join(spark, d).where((F.col("label_id") % 5 == 0) & F.col("feature_timestamp").isNotNull()).toPandas()
    amounts = scored.total_amount.to_numpy()
    right = np.clip(np.searchsorted(amounts, rows.total_amount), 1, len(amounts) - 1)
    nearest = np.where(rows.total_amount - amounts[right - 1] <= amounts[right] - rows.total_amount, right - 1, right)
    ranks = scored.score.to_numpy()[nearest].argsort().argsort() + 1
    ones = rows.label == 1
    auc = (ranks[ones].sum() - ones.sum() * (ones.sum() + 1) / 2) / (ones.sum() * (~ones).sum())
    assert len(rows) >= 500 and auc >= 0.75
