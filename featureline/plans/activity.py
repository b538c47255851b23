"""Jobs reporting on entity activity and event arrival."""

from pyspark.sql import DataFrame, SparkSession

from featureline.operators import reports as R
from featureline.plans import common


def entity_activity_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per entity: valid events, counts by event type, amount total, first and last event time."""
    return R.entity_activity(common.valid_events(spark, tables_dir, keep=()))


def top_entities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten busiest entities by valid events (ties at the cut kept), with their share: exposes hot keys."""
    return R.top_entities(common.valid_events(spark, tables_dir, keep=()), n=10)


def approx_top_entities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Entities holding at least 1% of valid events, from one pass of a bounded-memory sketch."""
    return R.approx_top_entities(common.valid_events(spark, tables_dir, keep=()))


def daily_event_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC day of event time: valid events, exact distinct entities, amount, and events that arrived on a later day."""
    return R.daily_volume(common.valid_events(spark, tables_dir))


def approx_distinct_entities_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC day of event time: valid events and an estimate of distinct entities (HyperLogLog, about 1% error)."""
    return R.approx_daily_entities(common.valid_events(spark, tables_dir, keep=()))


def arrival_lag_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact nearest-rank p50/p99/max of arrival lag (broker time minus event time) per event type."""
    return R.arrival_lag_percentiles(common.valid_events(spark, tables_dir))


def approx_arrival_lag_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate p50/p90/p99 arrival lag per event type from mergeable quantile sketches."""
    return R.approx_arrival_lag(common.valid_events(spark, tables_dir))
