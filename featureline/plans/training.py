"""Point-in-time training data and leakage checks."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featureline.functions.timeutil import floor_to
from featureline.operators import asof as A
from featureline.operators import windows as W
from featureline.operators.percentiles import nearest_rank
from featureline.plans import common
from featureline.schemas import DAY_MS, WINDOW_MS
from featureline.session import new_work_dir

TRAINING_COLS = ["entity_id", "label_ts", "label", "total_amount", "event_type", "feature_timestamp"]
OUTCOME_TRAINING_COLS = ["label_id"] + TRAINING_COLS


def _features(history: DataFrame) -> DataFrame:
    return history.select("entity_id", "feature_timestamp", "total_amount", "event_type")


def asof_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every outcome label with its entity's newest feature row at or before the label time."""
    return A.asof_join(common.outcomes(spark, tables_dir), _features(common.history(spark, tables_dir))) \
        .select(*OUTCOME_TRAINING_COLS)


def latest_value_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every outcome label with its entity's newest feature row, whatever the label time."""
    return A.latest_value_join(common.outcomes(spark, tables_dir), common.history(spark, tables_dir)) \
        .select(*OUTCOME_TRAINING_COLS)


def build_training_set(history: DataFrame) -> DataFrame:
    """Midpoint labels per entity joined as of their time to the history."""
    feats = _features(history)
    return A.asof_join(A.midpoint_labels(feats), feats).select(*TRAINING_COLS)


def write_training(df: DataFrame, path: str) -> None:
    """Replaces the training table at ``path`` in one overwrite."""
    df.write.mode("overwrite").option("compression", "snappy").parquet(path)


def training_set(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """The flagship job: all history partitions, midpoint labels, as-of
    features, written as a six-column Parquet table and read back."""
    out = out or new_work_dir(spark, "training-set")
    write_training(build_training_set(common.history(spark, tables_dir)), out)
    return spark.read.parquet(out)


def training_set_from_outcomes(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Outcome labels with as-of features, written as Parquet and read back."""
    out = out or new_work_dir(spark, "training-outcomes")
    write_training(asof_join(spark, tables_dir), out)
    return spark.read.parquet(out)


def training_write(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Writes the outcome training set over whatever the folder held; a second
    run leaves one copy of each row."""
    out = out or new_work_dir(spark, "training-write")
    write_training(asof_join(spark, tables_dir), out)
    return spark.read.parquet(out)


def leakage_audit_rows(labels: DataFrame, history: DataFrame) -> DataFrame:
    """Per label: as-of value, newest value, whether the newest would leak, whether a later row exists, and the as-of row's time."""
    asof = A.asof_join(labels.select("label_id", "entity_id", "label_ts"), _features(history))
    latest = A.latest_per_entity(history, keep=()).select(
        "entity_id", F.col("total_amount").alias("naive_value"), F.col("feature_timestamp").alias("_latest_ts"))
    j = asof.join(latest, "entity_id", "left")
    a, n = F.col("total_amount"), F.col("naive_value")
    clean = a.isNotNull() & n.isNotNull() & ~F.isnan(a) & ~F.isnan(n) & (a == n)
    return j.select("label_id", "entity_id", "label_ts", a.alias("asof_value"), "naive_value",
                    (~F.coalesce(clean, F.lit(False))).alias("leaked"),
                    F.coalesce(F.col("_latest_ts") > F.col("label_ts"), F.lit(False)).alias("future_row"), "feature_timestamp")


def leakage_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per label: the as-of value, the naive latest value, and whether the
    latest value would leak the future."""
    return leakage_audit_rows(common.outcomes(spark, tables_dir), common.history(spark, tables_dir)).drop("feature_timestamp")


def leakage_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts over the leakage audit: labels, matched, leaked, leaked among matched, facing a future row."""
    a = leakage_audit(spark, tables_dir)
    return a.agg(F.count(F.lit(1)).alias("labels"),
                 F.count("asof_value").alias("matched"),
                 F.count(F.when(F.col("leaked"), 1)).alias("leaked"),
                 F.count(F.when(F.col("leaked") & F.col("asof_value").isNotNull(), 1)).alias("leaked_matched"),
                 F.count(F.when(F.col("future_row"), 1)).alias("future_rows")) \
        .withColumn("leak_rate", F.col("leaked") / F.col("labels"))


def time_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """As-of training rows in label-time order (a global range-partitioned sort)."""
    return asof_join(spark, tables_dir).orderBy(
        F.col("label_ts").asc_nulls_first(), F.col("entity_id").asc_nulls_first(), F.col("label_id").asc())


def asof_join_available_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """As-of join on when a feature row became available: the end of its
    30-second window."""
    feats = _features(common.history(spark, tables_dir)) \
        .withColumn("available_at", floor_to(F.col("feature_timestamp"), WINDOW_MS) + WINDOW_MS)
    return A.asof_join(common.outcomes(spark, tables_dir), feats, match_time="available_at") \
        .select(*OUTCOME_TRAINING_COLS, "available_at")


def label_staleness_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nearest-rank percentiles of feature age at label time, per label value and overall."""
    st = asof_join(spark, tables_dir).where(F.col("feature_timestamp").isNotNull()) \
        .withColumn("staleness_ms", F.col("label_ts") - F.col("feature_timestamp"))
    per_label = nearest_rank(st, ["label"], "staleness_ms", ps=(50, 99))
    overall = nearest_rank(st, [], "staleness_ms", ps=(50, 99)).withColumn("label", F.lit(None).cast("int"))
    cols = ["label", F.col("n").alias("matched"), F.col("p50").alias("p50_ms"),
            F.col("p99").alias("p99_ms"), F.col("max").alias("max_ms")]
    return per_label.where(F.col("label").isNotNull()).select(*cols).unionByName(overall.select(*cols))


def label_coverage_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training-data health per UTC day of label time: labels, labels with an
    as-of feature row, labels the naive latest value would leak, and the exact
    median age (nearest rank) of the as-of features. Labels without a time
    have no day and are left out."""
    from featureline.functions.timeutil import utc_date

    # Stored, because both the counts and the median read the joined labels.
    folder = new_work_dir(spark, "label-coverage")
    (leakage_audit_rows(common.outcomes(spark, tables_dir), common.history(spark, tables_dir)).where(F.col("label_ts").isNotNull())
     .select(utc_date(F.col("label_ts")).alias("day"), "asof_value", "leaked", (F.col("label_ts") - F.col("feature_timestamp")).alias("age_ms"))
     .write.parquet(folder))
    audit = spark.read.parquet(folder)
    counts = audit.groupBy("day").agg(F.count(F.lit(1)).alias("labels"),
                                      F.count("asof_value").alias("matched"),
                                      F.count(F.when(F.col("leaked"), 1)).alias("leaked"))
    median = nearest_rank(audit, ["day"], "age_ms", ps=(50,)).select("day", F.col("p50").alias("p50_age_ms"))
    return counts.join(median, "day", "left").select("day", "labels", "matched", "leaked", "p50_age_ms")


ASOF_LOOKUP_ENTITY = "user-0"
ASOF_LOOKUP_TIME = 1710504000000


def asof_lookup_one(spark: SparkSession, tables_dir: str, entity_id: str = ASOF_LOOKUP_ENTITY,
                    as_of: int = ASOF_LOOKUP_TIME) -> DataFrame:
    """One entity's features as they stood at ``as_of``; nulls when none existed."""
    h = common.history(spark, tables_dir)
    last_day = dt.datetime.fromtimestamp(as_of / 1000, dt.timezone.utc).date()
    best = h.where((F.col("entity_id") == entity_id) & (F.col("feature_timestamp") <= as_of) & (F.col("date") <= F.lit(last_day))) \
        .agg(F.max(F.struct("feature_timestamp", "total_amount", "event_type")).alias("_m"))
    return best.select(F.lit(entity_id).alias("entity_id"), F.lit(as_of).cast("bigint").alias("as_of"),
                       F.col("_m.total_amount").alias("total_amount"), F.col("_m.event_type").alias("event_type"),
                       F.col("_m.feature_timestamp").alias("feature_timestamp"))


def events_to_training_set(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Raw records end to end: validate and quarantine, one-day windows,
    midpoint labels and as-of features, written as Parquet and read back."""
    from featureline.plans import ingest

    out = out or new_work_dir(spark, "events-training")
    events, _ = ingest.split_and_store(spark, tables_dir, out)
    daily = W.feature_records(W.window_features(ingest.read_valid_events(spark, events), DAY_MS))
    write_training(build_training_set(daily), f"{out}/training")
    return spark.read.parquet(f"{out}/training")


# Reference SQL (DuckDB dialect, input tables as views by name) stating what
# the jobs above return, used to test them. BEST_PER_TIME keeps, per entity and
# feature time, the row that wins ties; an ASOF join then picks the newest time.
BEST_PER_TIME_SQL = """
best AS (
  SELECT entity_id, feature_timestamp, total_amount, event_type FROM (
    SELECT *, row_number() OVER (PARTITION BY entity_id, feature_timestamp
                                 ORDER BY total_amount DESC, event_type DESC) AS rn
    FROM feature_history) WHERE rn = 1)
"""

ASOF_JOIN_SQL = f"""
WITH {BEST_PER_TIME_SQL}
SELECT o.label_id, o.entity_id, o.label_ts, o.label, b.total_amount, b.event_type, b.feature_timestamp
FROM outcomes o ASOF LEFT JOIN best b
  ON o.entity_id = b.entity_id AND o.label_ts >= b.feature_timestamp
"""

LATEST_SQL = """
latest AS (
  SELECT entity_id, total_amount, event_type, feature_timestamp FROM (
    SELECT *, row_number() OVER (PARTITION BY entity_id
                                 ORDER BY feature_timestamp DESC, total_amount DESC, event_type DESC) AS rn
    FROM feature_history) WHERE rn = 1)
"""

LATEST_VALUE_JOIN_SQL = f"""
WITH {LATEST_SQL}
SELECT o.label_id, o.entity_id, o.label_ts, o.label, l.total_amount, l.event_type, l.feature_timestamp
FROM outcomes o LEFT JOIN latest l ON o.entity_id = l.entity_id
"""

TRAINING_SET_SQL = f"""
WITH {BEST_PER_TIME_SQL},
spine AS (
  SELECT entity_id, CAST(floor((min(feature_timestamp) + max(feature_timestamp)) / 2) AS BIGINT) AS label_ts,
         1 AS label
  FROM feature_history GROUP BY entity_id)
SELECT s.entity_id, s.label_ts, s.label, b.total_amount, b.event_type, b.feature_timestamp
FROM spine s ASOF LEFT JOIN best b ON s.entity_id = b.entity_id AND s.label_ts >= b.feature_timestamp
"""

LEAKAGE_AUDIT_SQL = f"""
WITH {BEST_PER_TIME_SQL}, {LATEST_SQL},
matched AS ({ASOF_JOIN_SQL.replace("WITH " + BEST_PER_TIME_SQL, "")})
SELECT a.label_id, a.entity_id, a.label_ts, a.total_amount AS asof_value, l.total_amount AS naive_value,
       NOT coalesce(a.total_amount IS NOT NULL AND l.total_amount IS NOT NULL AND NOT isnan(a.total_amount)
                    AND NOT isnan(l.total_amount) AND a.total_amount = l.total_amount, false) AS leaked,
       coalesce(l.feature_timestamp > a.label_ts, false) AS future_row
FROM matched a LEFT JOIN latest l ON a.entity_id = l.entity_id
"""

LEAKAGE_SUMMARY_SQL = f"""
WITH audit AS ({LEAKAGE_AUDIT_SQL})
SELECT count(*) AS labels, count(asof_value) AS matched, count(*) FILTER (WHERE leaked) AS leaked,
       count(*) FILTER (WHERE leaked AND asof_value IS NOT NULL) AS leaked_matched,
       count(*) FILTER (WHERE future_row) AS future_rows,
       (count(*) FILTER (WHERE leaked)) / count(*) AS leak_rate
FROM audit
"""

TIME_ORDER_SQL = ASOF_JOIN_SQL + "\nORDER BY o.label_ts ASC NULLS FIRST, o.entity_id ASC NULLS FIRST, o.label_id ASC"

ASOF_JOIN_AVAILABLE_TIME_SQL = """
WITH avail AS (
  SELECT *, feature_timestamp - ((feature_timestamp % 30000) + 30000) % 30000 + 30000 AS available_at
  FROM feature_history),
best AS (
  SELECT entity_id, available_at, feature_timestamp, total_amount, event_type FROM (
    SELECT *, row_number() OVER (PARTITION BY entity_id, available_at
                                 ORDER BY feature_timestamp DESC, total_amount DESC, event_type DESC) AS rn
    FROM avail) WHERE rn = 1)
SELECT o.label_id, o.entity_id, o.label_ts, o.label, b.total_amount, b.event_type, b.feature_timestamp,
       b.available_at
FROM outcomes o ASOF LEFT JOIN best b ON o.entity_id = b.entity_id AND o.label_ts >= b.available_at
"""

LABEL_STALENESS_PERCENTILES_SQL = f"""
WITH matched AS ({ASOF_JOIN_SQL}),
s AS (SELECT label, label_ts - feature_timestamp AS st FROM matched WHERE feature_timestamp IS NOT NULL),
g AS (SELECT label, st FROM s UNION ALL SELECT NULL AS label, st FROM s),
r AS (SELECT label, st, row_number() OVER (PARTITION BY label ORDER BY st) AS rn,
             count(*) OVER (PARTITION BY label) AS n FROM g)
SELECT label, max(n) AS matched,
       max(st) FILTER (WHERE rn = (n * 50 + 99) // 100) AS p50_ms,
       max(st) FILTER (WHERE rn = (n * 99 + 99) // 100) AS p99_ms,
       max(st) AS max_ms
FROM r GROUP BY label
"""

ASOF_LOOKUP_ONE_SQL = """
SELECT 'user-0' AS entity_id, CAST(1710504000000 AS BIGINT) AS as_of,
       arg_max(total_amount, (feature_timestamp, total_amount, event_type)) AS total_amount,
       arg_max(event_type, (feature_timestamp, total_amount, event_type)) AS event_type,
       max(feature_timestamp) AS feature_timestamp
FROM feature_history WHERE entity_id = 'user-0' AND feature_timestamp <= 1710504000000
"""

LABEL_COVERAGE_DAILY_SQL = f"""
WITH audit AS ({LEAKAGE_AUDIT_SQL}),
matched AS ({ASOF_JOIN_SQL}),
ages AS (
  SELECT DATE '1970-01-01' + CAST(floor(label_ts / 86400000) AS INTEGER) AS day,
         label_ts - feature_timestamp AS age,
         row_number() OVER (PARTITION BY floor(label_ts / 86400000) ORDER BY label_ts - feature_timestamp) AS rn,
         count(*) OVER (PARTITION BY floor(label_ts / 86400000)) AS n
  FROM matched WHERE feature_timestamp IS NOT NULL),
med AS (SELECT day, max(age) FILTER (WHERE rn = (n * 50 + 99) // 100) AS p50_age_ms FROM ages GROUP BY day),
counts AS (
  SELECT DATE '1970-01-01' + CAST(floor(label_ts / 86400000) AS INTEGER) AS day, count(*) AS labels,
         count(asof_value) AS matched, count(*) FILTER (WHERE leaked) AS leaked
  FROM audit WHERE label_ts IS NOT NULL GROUP BY 1)
SELECT c.day, c.labels, c.matched, c.leaked, m.p50_age_ms FROM counts c LEFT JOIN med m ON c.day = m.day
"""
