"""Plan shapes of the batch jobs, and the outcome model's held-out quality."""

import pytest
from pyspark.sql import functions as F

from featureline.plans import activity, features, ingest, loadtest, models, serving, training
from tests.conftest import data_dir

PLANNED = {
    "window_features": features.window_features, "asof_join": training.asof_join,
    "training_set": training.build_training_set, "leakage_audit": training.leakage_audit,
    "latest_value_join": training.latest_value_join, "lookup_batch": serving.lookup_batch,
    "lookup_batch_nested": serving.lookup_batch_nested, "online_offline_consistency": serving.online_offline_consistency,
    "contract_validate": ingest.contract_validate, "reject_counts": ingest.reject_counts,
    "payload_field_profile": ingest.payload_field_profile, "top_entities": activity.top_entities,
    "approx_top_entities": activity.approx_top_entities, "daily_event_volume": activity.daily_event_volume,
    "arrival_lag_percentiles": activity.arrival_lag_percentiles,
    "nearest_rank_percentiles": loadtest.nearest_rank_percentiles, "load_test_report": loadtest.load_test_report,
    "label_staleness_percentiles": training.label_staleness_percentiles,
}


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(PLANNED))
def test_no_python_udf_or_pair_joins(spark, name):
    fn = PLANNED[name]
    df = fn(features.history_scan(spark, data_dir("sf0.001")).withColumn("date", F.current_date())) \
        if name == "training_set" else fn(spark, data_dir("sf0.001"))
    df.collect()
    plan = _plan(df)
    for bad in ["BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "CartesianProduct",
                "BroadcastNestedLoopJoin"]:
        assert bad not in plan, f"{name} plans {bad}"


def test_scans_read_only_needed_columns(spark):
    plan = _plan(training.asof_join(spark, data_dir("sf0.001")))
    assert "ReadSchema: struct<entity_id:string,total_amount:double,event_type:int,feature_timestamp:bigint>" in plan
    plan = _plan(features.window_features(spark, data_dir("sf0.001")))
    assert "ReadSchema: struct<value:string,topic:string,kafka_partition:int,kafka_offset:bigint>" in plan


def test_payload_fields_are_dealt_out_before_they_are_kept_apart(spark):
    plan = _plan(ingest.payload_field_profile(spark, data_dir("sf0.001")))
    parsing = plan[plan.index("Exchange hashpartitioning(topic"):]
    assert "Generate explode" in parsing and "HashAggregate" not in parsing


def test_contract_parses_each_payload_once(spark):
    # Once for its fields, and once more to see that no other text follows the value.
    plan = _plan(features.window_features(spark, data_dir("sf0.001")))
    assert plan.count("parseJson") == 2


def test_label_model_beats_chance_on_held_out_labels(spark):
    d = data_dir("sf0.1")
    scored = models.label_model(spark, d)
    from featureline.ml import models as M
    labels = training.asof_join(spark, d).select("label_id", F.col("label").cast("double").alias("label"))
    test = scored.join(labels, "label_id")
    assert test.count() >= 500
    assert scored.where((F.col("score") < 0) | (F.col("score") > 1)).count() == 0
    assert M.auc(test) >= 0.75
    assert scored.where(F.pmod("label_id", F.lit(5)) != 0).count() == 0


def test_a_model_of_leaked_values_overstates_itself(spark):
    # The newest value equals the label; the as-of value says nothing.
    schema = "label_id long, label double, total_amount double, event_type double"
    naive = spark.createDataFrame([(k, float(k % 2), float(k % 2), 1.0) for k in range(60)], schema)
    asof = spark.createDataFrame([(k, float(k % 2), 3.0, 1.0) for k in range(50)], schema)
    rows = {(r.trained_on, r.evaluated_on): r for r in models.model_gap(asof, naive).collect()}
    assert {k: r.test_auc for k, r in rows.items()} == {("asof", "asof"): 0.5, ("naive_latest", "naive_latest"): 1.0, ("naive_latest", "asof"): 0.5}
    assert all((r.train_rows, r.test_rows, r.overstatement) == (40, 10, 0.5) for r in rows.values())
