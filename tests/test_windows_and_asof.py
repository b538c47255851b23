"""Window reduction, latest-per-entity, midpoint labels and as-of joins."""

import random

import pandas as pd
from pyspark.sql import functions as F
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from featureline.operators import asof as A
from featureline.operators import windows as W
from featureline.plans import common, features, training
from tests.conftest import assert_same_rows, data_dir

EVENTS = "entity_id string, amount double, event_type int, timestamp bigint"


def test_thirty_second_windows(spark):
    ev = spark.createDataFrame([("a", 1.0, 3, 1000), ("a", 2.0, 1, 29999), ("a", 4.0, 2, 30000),
                                ("b", 0.5, 1, 5000), ("a", 8.0, 1, 95000), ("a", 16.0, 2, 96000),
                                ("a", 32.0, 1, 2000), ("c", 1.0, 1, -1)], EVENTS)
    got = W.feature_records(W.window_features(ev, 30_000)).collect()
    assert_same_rows(got, [("a", 35.0, 3, 29999), ("a", 4.0, 2, 30000), ("a", 24.0, 2, 96000),
                           ("b", 0.5, 1, 5000), ("c", 1.0, 1, -1)])
    starts = {r.entity_id: r.window_start for r in W.window_features(ev.where("entity_id = 'c'"), 30_000).collect()}
    assert starts["c"] == -30_000


def test_window_features_match_model_on_valid_events(spark):
    for name, size in [("window_features", 30_000), ("window_features_daily", 86_400_000)]:
        ev = common.valid_events(spark, data_dir("odd"), keep=()).toPandas()
        ev["ws"] = (ev["timestamp"] // size) * size
        exp = ev.groupby(["entity_id", "ws"]).agg(t=("amount", "sum"), e=("event_type", "max"),
                                                   f=("timestamp", "max")).reset_index()
        got = getattr(features, name)(spark, data_dir("odd")).collect()
        assert_same_rows(got, list(exp.itertuples(index=False, name=None)))
        for r in got:
            assert r.window_start <= r.feature_timestamp < r.window_start + size


def test_latest_per_entity_and_midpoint(spark):
    h = spark.createDataFrame([("a", 1.0, 1, 100), ("a", 3.0, 1, 200), ("a", 2.0, 5, 200), ("b", 9.0, 2, -2),
                               ("b", 9.0, 2, -1)], "entity_id string, total_amount double, event_type int, "
                                                   "feature_timestamp bigint")
    got = A.latest_per_entity(h, keep=()).collect()
    assert_same_rows(got, [("a", 3.0, 1, 200), ("b", 9.0, 2, -1)])
    mids = {r.entity_id: r.label_ts for r in A.midpoint_labels(h).collect()}
    assert mids == {"a": 150, "b": -2}


FEATS = "entity_id string, feature_timestamp bigint, total_amount double"
LABELS = "entity_id string, label_ts bigint, label int"


def test_point_in_time_demo(spark):
    f = spark.createDataFrame([("user-1", 100, 10.0), ("user-1", 200, 99.0)], FEATS)
    l = spark.createDataFrame([("user-1", 150, 0), ("user-1", 250, 1)], LABELS).withColumn(
        "label_id", F.monotonically_increasing_id())
    rows = training.leakage_audit_rows(l, f.withColumn("event_type", F.lit(1))).collect()
    got = sorted((r.label_ts, r.asof_value, r.naive_value, r.leaked) for r in rows)
    assert got == [(150, 10.0, 99.0, True), (250, 99.0, 99.0, False)]


def test_asof_edge_cases(spark):
    f = spark.createDataFrame([("a", 100, 1.0), ("a", 200, 3.0), ("a", 200, 2.0), ("a", 300, None),
                               ("b", 50, 9.0), (None, 10, 7.0)], FEATS)
    l = spark.createDataFrame([("a", 99, 1), ("a", 100, 1), ("a", 100, 1), ("a", 250, 1), ("a", 300, 1),
                               ("b", 999999, 1), ("c", 100, 1), (None, 100, 1), ("a", None, 1)], LABELS)
    got = A.asof_join(l, f, value_cols=["total_amount"], bucket_ms=1000).collect()
    assert_same_rows(got, [("a", 99, 1, None, None), ("a", 100, 1, 1.0, 100), ("a", 100, 1, 1.0, 100),
                           ("a", 250, 1, 3.0, 200), ("a", 300, 1, None, 300), ("b", 999999, 1, 9.0, 50),
                           ("c", 100, 1, None, None), (None, 100, 1, None, None), ("a", None, 1, None, None)])


def brute_force_asof(labels, feats):
    out = []
    for e, t in labels:
        cands = [(ft, v) for fe, ft, v in feats if e is not None and t is not None and fe == e and ft <= t]
        out.append((e, t, *(max(cands)[::-1] if cands else (None, None))))
    return out


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.sampled_from(["a", "b", "c", None]), st.integers(-5_000, 20_000),
                          st.integers(0, 5).map(float)), max_size=40),
       st.lists(st.tuples(st.sampled_from(["a", "b", "d", None]), st.one_of(st.none(), st.integers(-6_000, 22_000))),
                max_size=30),
       st.sampled_from([1_000, 3_600_000]), st.sampled_from([1, 2, 1_000_000]))
def test_asof_matches_brute_force(spark, feats, labels, bucket, max_group):
    f = spark.createDataFrame(feats, FEATS)
    l = spark.createDataFrame([(e, t, 1) for e, t in labels], LABELS)
    got = A.asof_join(l, f, value_cols=["total_amount"], bucket_ms=bucket, max_group_labels=max_group).select(
        "entity_id", "label_ts", "total_amount", "feature_timestamp").collect()
    assert_same_rows(got, brute_force_asof(labels, feats))


def test_asof_agrees_with_pandas_merge_asof_on_tie_free_data(spark):
    rnd = random.Random(7)
    feats = [(rnd.choice("xyz"), t, float(rnd.randint(0, 99))) for t in rnd.sample(range(0, 10_000_000), 300)]
    labels = [(rnd.choice("xyzw"), rnd.randint(-100, 10_000_100)) for _ in range(200)]
    got = A.asof_join(spark.createDataFrame([(e, t, 1) for e, t in labels], LABELS),
                      spark.createDataFrame(feats, FEATS), value_cols=["total_amount"]).select(
        "entity_id", "label_ts", "total_amount").collect()
    lp = pd.DataFrame(labels, columns=["entity_id", "label_ts"]).sort_values("label_ts")
    fp = pd.DataFrame(feats, columns=["entity_id", "feature_timestamp", "total_amount"]).sort_values("feature_timestamp")
    exp = pd.merge_asof(lp, fp, left_on="label_ts", right_on="feature_timestamp", by="entity_id")
    exp = [(r.entity_id, r.label_ts, None if pd.isna(r.total_amount) else r.total_amount) for r in exp.itertuples()]
    assert_same_rows(got, exp)


def test_available_time_join_law(spark):
    rows = training.asof_join_available_time(spark, data_dir("odd")).collect()
    for r in rows:
        if r.available_at is not None:
            assert r.available_at <= r.label_ts
            assert r.available_at == r.feature_timestamp // 30_000 * 30_000 + 30_000


def test_results_survive_repartitioning(spark):
    from featureline.operators.percentiles import nearest_rank

    ev = common.valid_events(spark, data_dir("odd"), keep=())
    h = common.history(spark, data_dir("odd")).select("entity_id", "feature_timestamp", "total_amount", "event_type")
    labels = common.outcomes(spark, data_dir("odd"))
    outs = []
    for n in (1, 13):
        outs.append((W.window_features(ev.repartition(n)).collect(),
                     A.asof_join(labels.repartition(n), h.repartition(n)).collect(),
                     nearest_rank(h.repartition(n), ["event_type"], "feature_timestamp", ps=(50, 99)).collect()))
    for a, b in zip(*outs):
        assert_same_rows(a, b)
