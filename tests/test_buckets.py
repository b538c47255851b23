"""Tables in buckets: what reads them doesn't shuffle them, and finds the same rows."""

import pytest
from pyspark.sql import functions as F

from featureline.operators import asof as A
from featureline.plans import common, features, training
from tests.conftest import assert_same_rows, data_dir

D = "odd"


@pytest.fixture
def large_tables(spark):
    """Small tables would be sent to every task; large ones aren't."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_entity_jobs_do_not_shuffle_the_history(spark, large_tables):
    history, labels = features.bucketed_history(spark, data_dir(D), buckets=8), common.outcomes(spark, data_dir(D))
    plain = common.history(spark, data_dir(D))
    for job in (A.latest_per_entity, A.midpoint_labels):
        assert "Exchange" in plan(job(plain)) and "Exchange" not in plan(job(history))
        assert_same_rows(job(history).collect(), job(plain).collect())
    newest = A.latest_value_join(labels, history)
    assert plan(newest).count("Exchange") == 1  # The labels move to the buckets.
    assert_same_rows(newest.collect(), A.latest_value_join(labels, plain).collect())
    as_of = A.asof_join(labels, history.drop("date")).select(*training.OUTCOME_TRAINING_COLS)
    assert_same_rows(as_of.collect(), training.asof_join(spark, data_dir(D)).collect())
