"""Nearest-rank percentiles, approximate statistics and activity reports."""

import math
import random

import pandas as pd
import pytest

from featureline.operators import latency as L
from featureline.operators.percentiles import nearest_rank
from featureline.plans import activity, common, ingest, loadtest
from tests import contract_model as M
from tests.conftest import data_dir


def nearest(values, p):
    s = sorted(values)
    return s[math.ceil(p / 100 * len(s)) - 1]


def test_load_test_fixture(spark):
    rows = [("before", x) for x in (2_000_000, 4_000_000, 6_000_000, 20_000_000)] + \
           [("after", x) for x in (1_000_000, 2_000_000, 4_000_000)]
    df = spark.createDataFrame([(1, m, False, x) for m, x in rows], "run_id bigint, mode string, warmup boolean, "
                                                                   "latency_ns bigint")
    got = {r.mode: (r.p50_ms, r.p99_ms, r.max_ms) for r in L.mode_percentiles(df, by=("mode",)).collect()}
    assert got == {"before": (4.0, 20.0, 20.0), "after": (2.0, 4.0, 4.0)}


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_nearest_rank_matches_sorting(spark, seed):
    rnd = random.Random(seed)
    rows = []
    for g in ["hot", "cold", None]:
        n = {"hot": 3000, "cold": 7, None: 50}[g]
        for _ in range(n):
            rows.append((g, rnd.choice([rnd.randint(-10**12, 10**12), rnd.randint(-50, 50),
                                        rnd.randint(0, 2**40), 2**62 + rnd.randint(0, 99)])))
    rows.append(("cold", None))
    df = spark.createDataFrame(rows, "g string, v bigint")
    got = {r.g: (r.n, r.p1, r.p50, r.p99, r.p100, r.max) for r in nearest_rank(df, ["g"], "v", ps=(1, 50, 99, 100)).collect()}
    for g in ["hot", "cold", None]:
        vals = [v for k, v in rows if k == g and v is not None]
        assert got[g] == (len(vals), nearest(vals, 1), nearest(vals, 50), nearest(vals, 99), nearest(vals, 100),
                          max(vals))


def test_arrival_lag_percentiles_match_model(spark):
    d = data_dir("odd")
    ev = common.valid_events(spark, d).toPandas()
    arrival_ms = (ev["broker_ts"] - pd.Timestamp(0)) // pd.Timedelta(milliseconds=1)
    ev["lag"] = arrival_ms - ev["timestamp"]
    got = {r.event_type: (r.events, r.p50_ms, r.p99_ms, r.max_ms)
           for r in activity.arrival_lag_percentiles(spark, d).collect()}
    for et, grp in ev.groupby("event_type"):
        v = list(grp["lag"])
        assert got[et] == (len(v), nearest(v, 50), nearest(v, 99), max(v))


def test_approximate_statistics_within_bounds(spark):
    d = data_dir("sf0.01")
    exact = {r.event_type: r for r in activity.arrival_lag_percentiles(spark, d).collect()}
    ev = common.valid_events(spark, d)
    from featureline.operators.reports import arrival_lag
    lags = {et: sorted(g["lag_ms"]) for et, g in arrival_lag(ev).toPandas().groupby("event_type")}
    for r in activity.approx_arrival_lag_quantiles(spark, d).collect():
        vals, n = lags[r.event_type], r.events
        assert n == exact[r.event_type].events
        for p, v in [(50, r.p50_ms), (90, r.p90_ms), (99, r.p99_ms)]:
            target = math.ceil(p / 100 * n)
            lo = sum(1 for x in vals if x < v) + 1
            hi = sum(1 for x in vals if x <= v)
            assert lo - n * 0.01 <= target <= hi + n * 0.01
        assert r.p50_ms <= r.p90_ms <= r.p99_ms
    daily = {r.day: r for r in activity.daily_event_volume(spark, d).collect()}
    for r in activity.approx_distinct_entities_daily(spark, d).collect():
        assert r.events == daily[r.day].events
        assert abs(r.est_entities - daily[r.day].entities) <= 0.05 * daily[r.day].entities
    counts = ev.groupBy("entity_id").count().toPandas()
    n = counts["count"].sum()
    top = {r.entity_id: r.est_events for r in activity.approx_top_entities(spark, d).collect()}
    for e, c in zip(counts["entity_id"], counts["count"]):
        if c >= 0.01 * n:
            assert e in top and abs(top[e] - c) <= 0.005 * n
        if c < 0.005 * n:
            assert e not in top


def test_top_entities_ranks_with_ties(spark):
    ev = spark.createDataFrame([(e, 1.0, 1, 1) for e, k in [("a", 5), ("b", 5), ("c", 3), ("d", 1), ("e", 1)]
                                for _ in range(k)], "entity_id string, amount double, event_type int, timestamp bigint")
    from featureline.operators.reports import top_entities
    got = {r.entity_id: (r.events, r.rank) for r in top_entities(ev, n=3).collect()}
    assert got == {"a": (5, 1), "b": (5, 1), "c": (3, 3)}
    got = {r.entity_id: r.rank for r in top_entities(ev, n=4).collect()}
    assert got == {"a": 1, "b": 1, "c": 3, "d": 4, "e": 4}


def test_activity_reports_match_model(spark):
    d = data_dir("odd")
    ev = common.valid_events(spark, d).toPandas()
    prof = {r.entity_id: r for r in activity.entity_activity_profile(spark, d).collect()}
    for e, g in ev.groupby("entity_id"):
        r = prof[e]
        assert (r.events, r.type1_events, r.type2_events, r.type3_events) == \
            (len(g), (g.event_type == 1).sum(), (g.event_type == 2).sum(), (g.event_type == 3).sum())
        assert r.other_type_events == (~g.event_type.isin([1, 2, 3])).sum()
        assert math.isclose(r.total_amount, g.amount.sum(), abs_tol=1e-6)
        assert (r.first_ts, r.last_ts) == (g.timestamp.min(), g.timestamp.max())
    raw = pd.read_parquet(f"{d}/raw_events.parquet").drop_duplicates(["topic", "kafka_partition", "kafka_offset"])
    raw = raw[raw.value.notna()]
    dup = raw.groupby("value").size()
    got = {r.value: (r.records, r.valid) for r in ingest.duplicate_payload_report(spark, d).collect()}
    assert got == {v: (c, M.reason(v) is None) for v, c in dup[dup >= 2].items()}


def test_payload_field_profile_matches_model(spark):
    d = data_dir("odd")
    raw = pd.read_parquet(f"{d}/raw_events.parquet").drop_duplicates(["topic", "kafka_partition", "kafka_offset"])
    exp = {}
    for v in raw.value:
        try:
            obj = M.parse(v)
        except ValueError:
            continue
        if not isinstance(obj, dict):
            continue
        for k, x in obj.items():
            c = exp.setdefault(k, [0, 0, 0, 0])
            c[0] += 1
            c[1] += x is None
            c[2] += isinstance(x, str)
            c[3] += M._is_number(x)
    got = {r.field_name: [r.records, r.null_values, r.string_values, r.number_values]
           for r in ingest.payload_field_profile(spark, d).collect()}
    assert got == exp


def test_speedups(spark):
    d = data_dir("sf0.01")
    per = {(r.run_id, r.mode): r for r in loadtest.nearest_rank_percentiles(spark, d).collect()}
    for r in loadtest.percentile_speedup(spark, d).collect():
        assert math.isclose(r.p50_speedup, per[(r.run_id, "naive")].p50_ms / per[(r.run_id, "pipelined")].p50_ms)
    rep = loadtest.load_test_report(spark, d).collect()
    assert len({(r.p50_speedup, r.p99_speedup) for r in rep}) == 1
