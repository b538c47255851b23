"""Trailing features, the incremental training refresh and erasure, against plain computations."""

import math
from collections import defaultdict

import pandas as pd
import pytest
from pyspark.sql import functions as F

from featureline.plans import common, training, upkeep
from tests import contract_model as M
from tests.conftest import data_dir


@pytest.mark.parametrize("dataset", ["odd", "sf0.001"])
def test_trailing_features(spark, dataset):
    raw = pd.read_parquet(f"{data_dir(dataset)}/raw_events.parquet").drop_duplicates(["topic", "kafka_partition", "kafka_offset"])
    events = defaultdict(list)
    for value in raw.value:
        if M.reason(value) is None:
            _, entity, amount, _, ts = M.decode(value)
            events[entity].append((ts, amount))
    got = upkeep.training_set_trailing(spark, data_dir(dataset)).collect()
    assert len(got) == common.outcomes(spark, data_dir(dataset)).count() and any(r.events_1h for r in got)
    for r in got:
        for name, hours in upkeep.TRAILING_SPANS.items():
            own = [a for ts, a in events[r.entity_id] if r.label_ts - hours * 3_600_000 < ts <= r.label_ts] \
                if r.entity_id is not None and r.label_ts is not None else []
            assert r[f"events_{name}"] == len(own)
            assert r[f"amount_{name}"] is None if not own else math.isclose(r[f"amount_{name}"], math.fsum(own), rel_tol=1e-9, abs_tol=1e-9)
