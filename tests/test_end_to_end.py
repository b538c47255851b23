"""End-to-end jobs against plain-Python computations over the same records."""

import datetime as dt
import math

import pandas as pd

from featureline.plans import activity, features, ingest, training
from tests import contract_model as M
from tests.conftest import assert_same_rows, data_dir

D = "odd"


def distinct_raw():
    raw = pd.read_parquet(f"{data_dir(D)}/raw_events.parquet")
    return raw.drop_duplicates(["topic", "kafka_partition", "kafka_offset"])


def utc_day(ms):
    return (dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=int(ms))).date()


def test_events_to_training_set_matches_daily_history(spark):
    got = training.events_to_training_set(spark, data_dir(D)).collect()
    daily = features.window_features_daily(spark, data_dir(D)).select(
        "entity_id", "total_amount", "event_type", "feature_timestamp")
    expected = training.build_training_set(daily).collect()
    assert_same_rows(got, expected)
    for r in got:
        assert r.feature_timestamp is not None and r.feature_timestamp <= r.label_ts


def test_daily_event_volume_matches_model(spark):
    rows = []
    for r in distinct_raw().itertuples():
        if M.reason(r.value) is None:
            _, e, a, _, ts = M.decode(r.value)
            rows.append((utc_day(ts), e, a, r.broker_ts.date() > utc_day(ts)))
    df = pd.DataFrame(rows, columns=["day", "e", "a", "late"])
    exp = {d: (len(g), g.e.nunique(), g.a.sum(), int(g.late.sum())) for d, g in df.groupby("day")}
    got = {r.day: (r.events, r.entities, r.total_amount, r.late_events)
           for r in activity.daily_event_volume(spark, data_dir(D)).collect()}
    assert got.keys() == exp.keys()
    for d, (n, ents, amt, late) in exp.items():
        assert got[d][0] == n and got[d][1] == ents and got[d][3] == late
        assert math.isclose(got[d][2], amt, rel_tol=1e-9, abs_tol=1e-6)


def test_reject_rate_by_hour_matches_model(spark):
    raw = distinct_raw()
    raw["hour"] = raw.broker_ts.dt.tz_convert(None).dt.floor("h") if raw.broker_ts.dt.tz is not None \
        else raw.broker_ts.dt.floor("h")
    raw["rej"] = [M.reason(v) is not None for v in raw.value]
    exp = {h.to_pydatetime(): (len(g), int(g.rej.sum())) for h, g in raw.groupby("hour")}
    got = {r.hour_start: (r.records, r.rejected, r.reject_rate)
           for r in ingest.reject_rate_by_hour(spark, data_dir(D)).collect()}
    assert {k: v[:2] for k, v in got.items()} == exp
    for n, rej, rate in got.values():
        assert math.isclose(rate, rej / n)
