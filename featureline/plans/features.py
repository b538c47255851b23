"""Jobs that build and maintain the offline feature history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featureline.operators import asof as A
from featureline.operators import windows as W
from featureline.plans import common
from featureline.schemas import DAY_MS, WINDOW_MS
from featureline.session import new_work_dir
from featureline.sources import entity_bitmaps
from featureline.sources import history as H
from featureline.sources.buckets import read_buckets, write_buckets
from featureline.sources.commits import Store

HISTORY_COLS = ["entity_id", "total_amount", "event_type", "feature_timestamp", "date"]


def window_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """30-second event-time windows per entity over valid events."""
    return W.window_features(common.valid_events(spark, tables_dir, keep=()), WINDOW_MS) \
        .select("entity_id", "window_start", "total_amount", "event_type", "feature_timestamp")


def window_features_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-day UTC windows per entity over valid events."""
    return W.window_features(common.valid_events(spark, tables_dir, keep=()), DAY_MS) \
        .select("entity_id", "window_start", "total_amount", "event_type", "feature_timestamp")


def feature_record_project(spark: SparkSession, tables_dir: str) -> DataFrame:
    """30-second window results in the history's four-column record shape."""
    return H.as_feature_records(W.feature_records(window_features(spark, tables_dir)))


def history_backfill(spark: SparkSession, tables_dir: str, store: str | None = None,
                     run_id: str | None = None) -> DataFrame:
    """Raw records to the offline store in one batch run.

    Validates every distinct record, writes rejects to the quarantine, reduces
    valid events to 30-second windows and appends them to the history under a
    commit id derived from the input, so a rerun or retry replaces its own
    partitions instead of adding rows. Returns the records this run stored.
    """
    from featureline.plans import ingest

    store = store or new_work_dir(spark, "history")
    run_id = run_id or "backfill-" + common.stable_id(tables_dir)
    # The split is written once per run id, so a rerun rewrites its own files.
    events, _ = ingest.split_and_store(spark, tables_dir, f"{store}/_runs/{run_id}")
    windows = W.window_features(ingest.read_valid_events(spark, events), WINDOW_MS)
    H.write(W.feature_records(windows), store, commit_id=run_id)
    return H.read(spark, store, with_commit=True).where(F.col("commit") == run_id).select(*HISTORY_COLS)


def load_history(spark: SparkSession, tables_dir: str, store: str | None = None) -> str:
    """Copies the feature_history table into a store folder; returns the folder."""
    store = store or new_work_dir(spark, "history")
    H.write(common.history(spark, tables_dir), store, commit_id="load-" + common.stable_id(tables_dir))
    return store


def history_write(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Appends every feature_history row as an incoming batch; returns the store."""
    store = load_history(spark, tables_dir)
    return H.read(spark, store)


def history_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All feature records with the four feature columns."""
    return common.history(spark, tables_dir).select(
        "entity_id", "feature_timestamp", "total_amount", "event_type")


HISTORY_SCAN_UNTIL = "2024-03-15"


def history_scan_until(spark: SparkSession, tables_dir: str, until: str = HISTORY_SCAN_UNTIL) -> DataFrame:
    """Feature records dated on or before ``until``; later dates are pruned at the scan."""
    return common.history(spark, tables_dir) \
        .where(F.col("date") <= F.lit(until).cast("date")) \
        .select("entity_id", "feature_timestamp", "total_amount", "event_type", "date")


def history_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and exact distinct entities of the offline history."""
    return common.history(spark, tables_dir).agg(
        F.count(F.lit(1)).alias("records"), F.count_distinct("entity_id").alias("entities"))


def active_entities(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """For each date of the history, its exact distinct entities, and those of the last 7
    and 28 days up to it. They come from stored bitmaps, so a later run on the same
    ``store`` reads only the rows of dates that have changed."""
    return entity_bitmaps.active(Store(spark, store or load_history(spark, tables_dir)), {"day": 1, "week": 7, "four_weeks": 28})


def partition_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feature records stored per UTC date partition."""
    return common.history(spark, tables_dir).groupBy("date").agg(F.count(F.lit(1)).alias("records"))


def history_compaction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loads the history into a store, rewrites the dates holding exact
    duplicates without them, and returns the compacted store."""
    store = load_history(spark, tables_dir)
    H.compact(spark, store)
    return H.read(spark, store)


def history_late_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upserts 30-second windows recomputed from raw events into the history,
    replacing stored rows of the same entity and window; returns the store."""
    store = load_history(spark, tables_dir)
    windows = W.feature_records(W.window_features(common.valid_events(spark, tables_dir, keep=()), WINDOW_MS))
    H.merge_windows(spark, store, windows, WINDOW_MS)
    return H.read(spark, store)


HISTORY_BUCKETS = 512


def bucketed_history(spark: SparkSession, tables_dir: str, path: str | None = None, buckets: int = HISTORY_BUCKETS) -> DataFrame:
    """Writes the feature history in sorted buckets by entity, and returns it. What groups or
    joins it by entity, such as the newest row of each or its label, reads the
    buckets where they lie, so a history that serves many jobs is shuffled once."""
    path = path or new_work_dir(spark, "history-buckets")
    history = common.history(spark, tables_dir)
    write_buckets(history, path, ["entity_id"], buckets)
    columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in history.schema.fields)
    return read_buckets(spark, path, columns, ["entity_id"], buckets)


def history_quality(history: DataFrame) -> DataFrame:
    """Per date partition: rows, extra copies of exact duplicate rows (left by
    restarts), (entity, time) keys stored with more than one value, and
    distinct entities. Every step is a combinable aggregate."""
    exact = history.groupBy("date", "entity_id", "feature_timestamp", "total_amount", "event_type") \
        .agg(F.count(F.lit(1)).alias("_copies"))
    per_key = exact.groupBy("date", "entity_id", "feature_timestamp").agg(
        F.sum("_copies").alias("_rows"), F.count(F.lit(1)).alias("_values"))
    return per_key.groupBy("date").agg(
        F.sum("_rows").cast("bigint").alias("records"),
        (F.sum("_rows") - F.sum("_values")).cast("bigint").alias("duplicate_rows"),
        F.count(F.when(F.col("_values") > 1, 1)).alias("conflicting_keys"),
        F.count_distinct("entity_id").alias("entities"))


def history_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Data-quality report of the offline history per date partition: how many
    rows are exact restart duplicates (what compaction removes) and how many
    entity-time keys carry conflicting values."""
    return history_quality(common.history(spark, tables_dir))


def midpoint_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One placeholder label per entity at the floored midpoint of its first and last feature time."""
    return A.midpoint_labels(common.history(spark, tables_dir))


def latest_per_entity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each entity's newest history row (ties: greatest amount, then event type)."""
    return A.latest_per_entity(common.history(spark, tables_dir)).select(*HISTORY_COLS)


# Reference SQL (DuckDB dialect, input tables as views by name) stating what
# the jobs above return, used to test them.
UTC_DATE_SQL = "(DATE '1970-01-01' + CAST(floor(feature_timestamp / 86400000) AS INTEGER))"

HISTORY_SCAN_SQL = "SELECT entity_id, feature_timestamp, total_amount, event_type FROM feature_history"

HISTORY_SCAN_UNTIL_SQL = """
SELECT entity_id, feature_timestamp, total_amount, event_type, date
FROM feature_history WHERE date <= DATE '2024-03-15'
"""

HISTORY_SUMMARY_SQL = """
SELECT count(*) AS records, count(DISTINCT entity_id) AS entities FROM feature_history
"""

ACTIVE_ENTITIES_SQL = f"""
WITH seen AS (SELECT DISTINCT {UTC_DATE_SQL} AS date, entity_id FROM feature_history)
SELECT d.date, count(DISTINCT entity_id) FILTER (WHERE s.date = d.date) AS day,
       count(DISTINCT entity_id) FILTER (WHERE s.date > d.date - 7) AS week, count(DISTINCT entity_id) AS four_weeks
FROM (SELECT DISTINCT date FROM seen) d JOIN seen s ON s.date > d.date - 28 AND s.date <= d.date
GROUP BY d.date
"""

PARTITION_ROW_COUNTS_SQL = "SELECT date, count(*) AS records FROM feature_history GROUP BY date"

HISTORY_WRITE_SQL = f"""
SELECT entity_id, total_amount, event_type, feature_timestamp, {UTC_DATE_SQL} AS date FROM feature_history
"""

HISTORY_COMPACTION_SQL = """
SELECT DISTINCT entity_id, total_amount, event_type, feature_timestamp, date FROM feature_history
"""

MIDPOINT_LABELS_SQL = """
SELECT entity_id, CAST(floor((min(feature_timestamp) + max(feature_timestamp)) / 2) AS BIGINT) AS label_ts,
       1 AS label
FROM feature_history GROUP BY entity_id
"""

LATEST_PER_ENTITY_SQL = """
SELECT entity_id, total_amount, event_type, feature_timestamp, date FROM (
  SELECT *, row_number() OVER (PARTITION BY entity_id
                               ORDER BY feature_timestamp DESC, total_amount DESC, event_type DESC) AS rn
  FROM feature_history) WHERE rn = 1
"""

HISTORY_QUALITY_REPORT_SQL = """
WITH exact AS (
  SELECT date, entity_id, feature_timestamp, total_amount, event_type, count(*) AS copies
  FROM feature_history GROUP BY ALL),
per_key AS (
  SELECT date, entity_id, feature_timestamp, sum(copies) AS rows_, count(*) AS values_
  FROM exact GROUP BY date, entity_id, feature_timestamp)
SELECT date, CAST(sum(rows_) AS BIGINT) AS records, CAST(sum(rows_) - sum(values_) AS BIGINT) AS duplicate_rows,
       count(*) FILTER (WHERE values_ > 1) AS conflicting_keys, count(DISTINCT entity_id) AS entities
FROM per_key GROUP BY date
"""
