"""Jobs around the online store: export, refresh, upsert and lookups."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featureline.operators import asof as A
from featureline.operators import online as O
from featureline.operators import windows as W
from featureline.operators.skew import distribution_distance
from featureline.plans import common, training
from featureline.schemas import ONLINE_SNAPSHOT, WINDOW_MS
from featureline.session import new_work_dir
from featureline.sources import snapshots as S
from featureline.sources.buckets import read_buckets, write_buckets
from featureline.sources.tables import read_table


def online_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The online store export decoded into one typed row per entity."""
    return O.decode(read_table(spark, tables_dir, "online_snapshot"))


def online_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The online store export as typed rows, zeros for missing fields."""
    return online_store(spark, tables_dir)


def online_encode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each entity's newest 30-second window from raw events, in the store's
    key-value export form."""
    windows = W.window_features(common.valid_events(spark, tables_dir, keep=()), WINDOW_MS)
    latest = A.latest_per_entity(windows, keep=())
    return O.encode(latest, time_col="feature_timestamp")


def online_refresh(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Rebuilds the store from the history's newest row per entity and writes it
    as a new numbered snapshot; returns the newest complete snapshot."""
    root = root or new_work_dir(spark, "online")
    latest = A.latest_per_entity(common.history(spark, tables_dir), keep=())
    S.write_snapshot(spark, O.encode(latest, time_col="feature_timestamp"), root)
    return S.read_snapshot(spark, root, ONLINE_SNAPSHOT)


SNAPSHOT_TIME_MS = 1_711_843_200_000  # 2024-03-31 00:00:00 UTC


def online_refresh_incremental(spark: SparkSession, tables_dir: str, since_ms: int = SNAPSHOT_TIME_MS,
                               root: str | None = None) -> DataFrame:
    """Rebuilds the rows of entities whose history changed at or after ``since_ms``,
    the time of the store's last snapshot; returns the whole store.

    Only these rows are written, under ``root``; readers lay them over the snapshot
    once they are complete. An entity whose history is gone loses its row."""
    root = root or new_work_dir(spark, "online-changes")
    log = read_table(spark, tables_dir, "history_changes")
    changed = log.where(F.col("committed_at") >= F.timestamp_millis(F.lit(since_ms))).select("entity_id").distinct()
    S.write_snapshot(spark, O.refreshed_rows(changed, common.history(spark, tables_dir)), root)
    return O.overlay(read_table(spark, tables_dir, "online_snapshot"), S.read_snapshot(spark, root, ONLINE_SNAPSHOT))


def training_serving_skew(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far the features served to lookup requests differ from those of the matched
    training rows: per feature both means and the greatest distance between the shares
    of rows up to any value."""
    trained = training.asof_join(spark, tables_dir).where(F.col("feature_timestamp").isNotNull())
    return distribution_distance(trained, lookup_batch(spark, tables_dir), ["total_amount", "event_type"])


UPSERT_BATCH_DATE = "2024-03-30"


def online_upsert(spark: SparkSession, tables_dir: str, batch_date: str = UPSERT_BATCH_DATE,
                  root: str | None = None) -> DataFrame:
    """Applies one batch of window results (the history rows of ``batch_date``,
    newest per entity) to the store and writes the new state as a snapshot."""
    root = root or new_work_dir(spark, "online-state")
    h = common.history(spark, tables_dir).where(F.col("date") == F.lit(batch_date).cast("date"))
    batch = A.latest_per_entity(h, keep=()).withColumnRenamed("feature_timestamp", "timestamp")
    state = O.upsert(online_store(spark, tables_dir), batch)
    S.write_snapshot(spark, state, root)
    return S.read_snapshot(spark, root, state.schema)


LOOKUP_ENTITY = "user-0"


LOOKUP_BUCKETS = 64


def keyed_online_store(spark: SparkSession, tables_dir: str, path: str | None = None, buckets: int = LOOKUP_BUCKETS) -> DataFrame:
    """Writes the online store export in files by a hash of the key, and returns it.
    ``operators.online.lookup_one`` then reads the one file that may hold an id."""
    path = path or new_work_dir(spark, "online-keyed")
    write_buckets(read_table(spark, tables_dir, "online_snapshot"), path, ["key"], buckets)
    return read_buckets(spark, path, "key string, fields map<string, string>", ["key"], buckets)


def lookup_one(spark: SparkSession, tables_dir: str, entity_id: str = LOOKUP_ENTITY) -> DataFrame:
    """Current features of one entity, or a row of zeros when the store does not know it."""
    return O.lookup_one(spark, read_table(spark, tables_dir, "online_snapshot"), entity_id)


def lookup_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bulk enrichment of lookup requests: one row per requested id in order, zeros for unknown ids."""
    return O.lookup_batch(read_table(spark, tables_dir, "lookup_requests"), online_store(spark, tables_dir))


def lookup_batch_nested(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each lookup request answered with one ordered list of feature records."""
    return O.lookup_batch_nested(read_table(spark, tables_dir, "lookup_requests"), online_store(spark, tables_dir))


def lookup_hit_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per fetch strategy: requests, requested ids and how many the store knew."""
    return O.hit_rate(read_table(spark, tables_dir, "lookup_requests"), online_store(spark, tables_dir))


def online_offline_consistency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each entity classified by comparing its online row with its newest history row."""
    return O.consistency(online_store(spark, tables_dir),
                         A.latest_per_entity(common.history(spark, tables_dir), keep=()))


# Reference SQL (DuckDB dialect, input tables as views by name) stating what
# the jobs above return, used to test them.
ONLINE_DECODE_SQL = """
SELECT substr(key, 10) AS entity_id,
       CAST(coalesce(fields['totalAmount'], '0') AS DOUBLE) AS total_amount,
       CAST(coalesce(fields['eventType'], '0') AS INTEGER) AS event_type,
       CAST(coalesce(fields['timestamp'], '0') AS BIGINT) AS timestamp
FROM online_snapshot WHERE starts_with(key, 'features:')
"""

ONLINE_UPSERT_SQL = f"""
WITH cur AS ({ONLINE_DECODE_SQL}),
batch AS (
  SELECT entity_id, total_amount, event_type, feature_timestamp AS timestamp FROM (
    SELECT *, row_number() OVER (PARTITION BY entity_id
                                 ORDER BY feature_timestamp DESC, total_amount DESC, event_type DESC) AS rn
    FROM feature_history WHERE date = DATE '2024-03-30') WHERE rn = 1)
SELECT entity_id, total_amount, event_type, timestamp, true AS updated FROM batch
UNION ALL
SELECT entity_id, total_amount, event_type, timestamp, false AS updated FROM cur
WHERE entity_id NOT IN (SELECT entity_id FROM batch)
"""

LOOKUP_ONE_SQL = f"""
WITH cur AS ({ONLINE_DECODE_SQL})
SELECT 'user-0' AS entity_id, coalesce(max(total_amount), 0.0) AS total_amount,
       coalesce(max(event_type), 0) AS event_type, coalesce(max(timestamp), 0) AS timestamp,
       count(*) > 0 AS found
FROM cur WHERE entity_id = 'user-0'
"""

EXPLODED_REQUESTS_SQL = """
req AS (
  SELECT request_id, pipelined, CAST(generate_subscripts(entity_ids, 1) - 1 AS INTEGER) AS pos,
         unnest(entity_ids) AS entity_id
  FROM lookup_requests)
"""

LOOKUP_BATCH_SQL = f"""
WITH cur AS ({ONLINE_DECODE_SQL}), {EXPLODED_REQUESTS_SQL}
SELECT r.request_id, r.pos, r.entity_id, coalesce(c.total_amount, 0.0) AS total_amount,
       coalesce(c.event_type, 0) AS event_type, coalesce(c.timestamp, 0) AS timestamp,
       c.entity_id IS NOT NULL AS found
FROM req r LEFT JOIN cur c ON r.entity_id = c.entity_id
"""

LOOKUP_BATCH_NESTED_SQL = f"""
WITH rows AS ({LOOKUP_BATCH_SQL})
SELECT q.request_id,
       coalesce(list({{'entity_id': r.entity_id, 'total_amount': r.total_amount, 'event_type': r.event_type,
                      'timestamp': r.timestamp}} ORDER BY r.pos) FILTER (WHERE r.pos IS NOT NULL), []) AS features
FROM lookup_requests q LEFT JOIN rows r ON q.request_id = r.request_id
GROUP BY q.request_id
"""

LOOKUP_HIT_RATE_SQL = f"""
WITH cur AS ({ONLINE_DECODE_SQL}), {EXPLODED_REQUESTS_SQL},
ids AS (SELECT r.pipelined, count(*) AS ids, count(c.entity_id) AS found
        FROM req r LEFT JOIN cur c ON r.entity_id = c.entity_id GROUP BY r.pipelined),
reqs AS (SELECT pipelined, count(*) AS requests FROM lookup_requests GROUP BY pipelined)
SELECT q.pipelined, q.requests, coalesce(i.ids, 0) AS ids, coalesce(i.found, 0) AS found,
       CASE WHEN coalesce(i.ids, 0) > 0 THEN i.found / i.ids END AS hit_rate
FROM reqs q LEFT JOIN ids i ON q.pipelined = i.pipelined
"""

ONLINE_OFFLINE_CONSISTENCY_SQL = f"""
WITH cur AS ({ONLINE_DECODE_SQL}),
latest AS (
  SELECT entity_id, total_amount, feature_timestamp FROM (
    SELECT *, row_number() OVER (PARTITION BY entity_id
                                 ORDER BY feature_timestamp DESC, total_amount DESC, event_type DESC) AS rn
    FROM feature_history) WHERE rn = 1)
SELECT coalesce(c.entity_id, l.entity_id) AS entity_id, c.timestamp AS online_timestamp,
       l.feature_timestamp AS offline_timestamp,
       CASE WHEN l.entity_id IS NULL THEN 'online_only'
            WHEN c.entity_id IS NULL THEN 'offline_only'
            WHEN c.timestamp < l.feature_timestamp THEN 'online_behind'
            WHEN c.timestamp > l.feature_timestamp THEN 'online_ahead'
            WHEN c.total_amount = l.total_amount THEN 'match'
            ELSE 'value_differs' END AS status
FROM cur c FULL OUTER JOIN latest l ON c.entity_id = l.entity_id
"""
