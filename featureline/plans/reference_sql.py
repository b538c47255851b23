"""Reference SQL per job, in DuckDB's dialect with each input table registered
as a view under its name. Jobs whose result depends on JSON payloads have no
entry: DuckDB keeps the first of repeated JSON keys where the event contract
takes the last, so those jobs are tested against a Python model instead."""

from featureline.plans import features, ingest, loadtest, serving, training

REFERENCE_SQL = {
    "history_scan": features.HISTORY_SCAN_SQL,
    "history_scan_until": features.HISTORY_SCAN_UNTIL_SQL,
    "history_summary": features.HISTORY_SUMMARY_SQL,
    "active_entities": features.ACTIVE_ENTITIES_SQL,
    "partition_row_counts": features.PARTITION_ROW_COUNTS_SQL,
    "history_write": features.HISTORY_WRITE_SQL,
    "history_compaction": features.HISTORY_COMPACTION_SQL,
    "midpoint_labels": features.MIDPOINT_LABELS_SQL,
    "latest_per_entity": features.LATEST_PER_ENTITY_SQL,
    "history_quality_report": features.HISTORY_QUALITY_REPORT_SQL,
    "replay_dedup": ingest.REPLAY_DEDUP_SQL,
    "asof_join": training.ASOF_JOIN_SQL,
    "latest_value_join": training.LATEST_VALUE_JOIN_SQL,
    "training_set": training.TRAINING_SET_SQL,
    "training_set_from_outcomes": training.ASOF_JOIN_SQL,
    "training_write": training.ASOF_JOIN_SQL,
    "leakage_audit": training.LEAKAGE_AUDIT_SQL,
    "leakage_summary": training.LEAKAGE_SUMMARY_SQL,
    "time_order": training.TIME_ORDER_SQL,
    "asof_join_available_time": training.ASOF_JOIN_AVAILABLE_TIME_SQL,
    "label_staleness_percentiles": training.LABEL_STALENESS_PERCENTILES_SQL,
    "asof_lookup_one": training.ASOF_LOOKUP_ONE_SQL,
    "label_coverage_daily": training.LABEL_COVERAGE_DAILY_SQL,
    "online_decode": serving.ONLINE_DECODE_SQL,
    "online_upsert": serving.ONLINE_UPSERT_SQL,
    "lookup_one": serving.LOOKUP_ONE_SQL,
    "lookup_batch": serving.LOOKUP_BATCH_SQL,
    "lookup_batch_nested": serving.LOOKUP_BATCH_NESTED_SQL,
    "lookup_hit_rate": serving.LOOKUP_HIT_RATE_SQL,
    "online_offline_consistency": serving.ONLINE_OFFLINE_CONSISTENCY_SQL,
    "nearest_rank_percentiles": loadtest.NEAREST_RANK_PERCENTILES_SQL,
    "percentile_speedup": loadtest.PERCENTILE_SPEEDUP_SQL,
    "load_test_report": loadtest.LOAD_TEST_REPORT_SQL,
}
