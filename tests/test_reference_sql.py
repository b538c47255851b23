"""Each job with reference SQL returns the same rows as DuckDB running that SQL
over the same tables: the sf0.01 tables and the small tables with nulls,
repeated rows and repeated keys."""

import duckdb
import pytest

from featureline.plans import features, ingest, loadtest, serving, training
from featureline.plans.reference_sql import REFERENCE_SQL
from tests.conftest import assert_same_rows, data_dir

JOBS = {
    "history_scan": features.history_scan,
    "history_scan_until": features.history_scan_until,
    "history_summary": features.history_summary,
    "active_entities": features.active_entities,
    "partition_row_counts": features.partition_row_counts,
    "history_write": features.history_write,
    "history_compaction": features.history_compaction,
    "midpoint_labels": features.midpoint_labels,
    "latest_per_entity": features.latest_per_entity,
    "history_quality_report": features.history_quality_report,
    "replay_dedup": ingest.replay_dedup,
    "asof_join": training.asof_join,
    "latest_value_join": training.latest_value_join,
    "training_set": training.training_set,
    "training_set_from_outcomes": training.training_set_from_outcomes,
    "training_write": training.training_write,
    "leakage_audit": training.leakage_audit,
    "leakage_summary": training.leakage_summary,
    "time_order": training.time_order,
    "asof_join_available_time": training.asof_join_available_time,
    "label_staleness_percentiles": training.label_staleness_percentiles,
    "asof_lookup_one": training.asof_lookup_one,
    "label_coverage_daily": training.label_coverage_daily,
    "online_decode": serving.online_decode,
    "online_upsert": serving.online_upsert,
    "lookup_one": serving.lookup_one,
    "lookup_batch": serving.lookup_batch,
    "lookup_batch_nested": serving.lookup_batch_nested,
    "lookup_hit_rate": serving.lookup_hit_rate,
    "online_offline_consistency": serving.online_offline_consistency,
    "nearest_rank_percentiles": loadtest.nearest_rank_percentiles,
    "percentile_speedup": loadtest.percentile_speedup,
    "load_test_report": loadtest.load_test_report,
}
TABLES = ["raw_events", "feature_history", "outcomes", "online_snapshot", "lookup_requests", "latency_samples"]


def duck(tables_dir):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(JOBS))
def test_matches_reference_sql(spark, name, dataset):
    tables_dir = data_dir(dataset)
    got = JOBS[name](spark, tables_dir)
    con = duck(tables_dir)
    res = con.execute(REFERENCE_SQL[name])
    expected = res.fetchall()
    assert [c[0] for c in res.description] == got.columns
    assert_same_rows(got.collect(), expected, ordered=(name == "time_order"))
