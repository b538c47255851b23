"""Reports over validated events and raw records: activity profiles, hot keys,
daily volumes, payload shapes and arrival lag."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from featureline.functions import contract as C
from featureline.functions.timeutil import epoch_ms, floor_to, utc_date
from featureline.operators.percentiles import approx_quantiles, nearest_rank
from featureline.session import shared_dir


def entity_activity(events: DataFrame) -> DataFrame:
    """Per entity: events, events per type 1-3 and others, amount total, first
    and last event time."""
    et = F.col("event_type")
    return events.groupBy("entity_id").agg(
        F.count(F.lit(1)).alias("events"),
        F.count(F.when(et == 1, 1)).alias("type1_events"),
        F.count(F.when(et == 2, 1)).alias("type2_events"),
        F.count(F.when(et == 3, 1)).alias("type3_events"),
        F.count(F.when(~et.isin(1, 2, 3), 1)).alias("other_type_events"),
        F.sum("amount").alias("total_amount"),
        F.min("timestamp").alias("first_ts"),
        F.max("timestamp").alias("last_ts"))


def top_entities(events: DataFrame, n: int = 10) -> DataFrame:
    """Entities whose rank by event count is at most ``n`` (ties included).

    The count threshold comes from a bounded top-n (each task keeps n rows);
    ranks are then computed over the at most n distinct counts above it, so no
    step sorts all entities in one task."""
    counts = events.groupBy("entity_id").agg(F.count(F.lit(1)).alias("events"),
                                              F.sum("amount").alias("total_amount"))
    # The counts feed the main query and two scalar subqueries; checkpointing
    # them (one row per entity, in the shared checkpoint folder) computes them
    # once instead of three times from the raw records.
    shared_dir(events.sparkSession)
    counts = counts.checkpoint(eager=True)
    threshold = counts.orderBy(F.col("events").desc()).limit(n).agg(F.min("events")).scalar()
    total = counts.agg(F.sum("events")).scalar()
    cand = counts.where(F.col("events") >= threshold)
    # At most n distinct counts reach the threshold; rank = 1 + entities above.
    levels = cand.groupBy("events").agg(F.count(F.lit(1)).alias("_m"))
    above = Window.orderBy(F.col("events").desc()).rowsBetween(Window.unboundedPreceding, -1)
    levels = levels.withColumn("rank", (F.lit(1) + F.coalesce(F.sum("_m").over(above), F.lit(0))).cast("int"))
    return (cand.join(F.broadcast(levels.select("events", "rank")), "events")
            .select("entity_id", "events", "total_amount", "rank",
                    (F.col("events") / total).alias("share")))


def approx_top_entities(events: DataFrame, min_share: float = 0.01, max_items: int = 16384) -> DataFrame:
    """Heavy hitters from one pass of a bounded-size frequent-items sketch.

    Counts are estimated within ``N * 3.5 / max_items`` or better; entities
    whose estimate reaches three quarters of ``min_share`` are reported, which
    includes every entity at ``min_share`` and none below half of it.
    """
    k = int(1 / min_share) * 2
    agg = events.agg(F.count(F.lit(1)).alias("_n"),
                     F.expr(f"approx_top_k(entity_id, {k}, {max_items})").alias("_top"))
    return (agg.select("_n", F.explode("_top").alias("_t"))
            .select(F.col("_t.item").alias("entity_id"), F.col("_t.count").cast("bigint").alias("est_events"), "_n")
            .where(F.col("est_events") >= F.col("_n") * (0.75 * min_share))
            .drop("_n"))


def daily_volume(events: DataFrame) -> DataFrame:
    """Per UTC day of event time: events, exact distinct entities, amount, and
    events that arrived on a later day."""
    return (events.withColumn("day", utc_date(F.col("timestamp")))
            .groupBy("day").agg(
                F.count(F.lit(1)).alias("events"),
                F.count_distinct("entity_id").alias("entities"),
                F.sum("amount").alias("total_amount"),
                F.count(F.when(utc_date(epoch_ms(F.col("broker_ts"))) > F.col("day"), 1)).alias("late_events")))


def approx_daily_entities(events: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per UTC day of event time: events and estimated distinct entities."""
    return (events.withColumn("day", utc_date(F.col("timestamp")))
            .groupBy("day").agg(F.count(F.lit(1)).alias("events"),
                                F.approx_count_distinct("entity_id", rsd).alias("est_entities")))


def duplicate_payloads(raw: DataFrame) -> DataFrame:
    """Payload texts carried by two or more distinct broker records.

    ``raw`` may hold replayed copies of a record. Most payloads are unique, so
    grouping every payload by its text would move all payload text through a
    shuffle. Distinct records are first counted by a 64-bit hash of their text
    (a shuffle of ids and hashes only); only records whose hash repeats are then
    deduplicated and grouped by the exact text, which also separates collisions.
    """
    from featureline.operators.events import RECORD_ID

    rows = raw.where(F.col("value").isNotNull()).withColumn("_h", F.xxhash64("value"))
    repeated = (rows.select(*RECORD_ID, "_h").distinct()
                .groupBy("_h").count().where(F.col("count") >= 2).select("_h"))
    candidates = rows.join(repeated, "_h", "left_semi").select(*RECORD_ID, "value", "broker_ts").distinct()
    dup = (candidates.groupBy("value").agg(F.count(F.lit(1)).alias("records"),
                                           F.min("broker_ts").alias("first_broker_ts"),
                                           F.max("broker_ts").alias("last_broker_ts"))
           .where(F.col("records") >= 2))
    return C.outcome(dup, [C.reason(F.col("value")).isNull().alias("valid")],
                     keep=["value", "records", "first_broker_ts", "last_broker_ts"])


# A task that parses payloads gives its fields to this many others. They take far more room than compressed payloads.
PARTS_OF_FIELDS = 16


def payload_fields(raw: DataFrame) -> DataFrame:
    """Top-level field names of object payloads, with how often each holds a
    null, a string or a number (the last occurrence of a repeated key).

    ``raw`` may hold replayed copies; fields are extracted per row and the
    small (record, field, type) rows are deduplicated, not whole payloads.
    Few of them repeat, so they are first dealt to tasks whose number grows with
    ``raw``: a task that kept those of a whole split apart would need gigabytes.
    """
    from featureline.operators.events import RECORD_ID

    v = C.parse(F.col("value"))
    # Non-objects give a null map, which explode skips.
    fields = raw.select(*RECORD_ID, F.explode(F.try_variant_get(v, "$", "map<string,variant>"))
                        .alias("field_name", "_x"))
    parts = PARTS_OF_FIELDS * raw.rdd.getNumPartitions()
    kinds = (fields.select(*RECORD_ID, "field_name", F.schema_of_variant(F.col("_x")).alias("_k"))
             .repartition(parts, *RECORD_ID, "field_name").distinct())
    k = F.col("_k")
    return kinds.groupBy("field_name").agg(
        F.count(F.lit(1)).alias("records"),
        F.count(F.when(k == "VOID", 1)).alias("null_values"),
        F.count(F.when(k == "STRING", 1)).alias("string_values"),
        F.count(F.when(C.is_numeric_kind(k), 1)).alias("number_values"))


def hour_start(ts: F.Column) -> F.Column:
    """Start of the UTC hour of a timestamp, whatever the session time zone."""
    return F.timestamp_micros(floor_to(F.unix_micros(ts), 3_600_000_000))


def minute_start(ts: F.Column) -> F.Column:
    """Start of the UTC minute of a timestamp, whatever the session time zone."""
    return F.timestamp_micros(floor_to(F.unix_micros(ts), 60_000_000))


def reject_rate_by_hour(checked_records: DataFrame) -> DataFrame:
    """Per UTC hour of arrival: records, rejections and reject rate."""
    return (checked_records.withColumn("hour_start", hour_start(F.col("broker_ts")))
            .groupBy("hour_start")
            .agg(F.count(F.lit(1)).alias("records"),
                 F.count("reason").alias("rejected"))
            .withColumn("reject_rate", F.col("rejected") / F.col("records")))


def arrival_lag(events: DataFrame) -> DataFrame:
    """Milliseconds from event time to arrival at the broker."""
    return events.withColumn("lag_ms", epoch_ms(F.col("broker_ts")) - F.col("timestamp"))


def arrival_lag_percentiles(events: DataFrame) -> DataFrame:
    """Exact nearest-rank arrival-lag percentiles per event type."""
    r = nearest_rank(arrival_lag(events), ["event_type"], "lag_ms", ps=(50, 99))
    return r.select("event_type", F.col("n").alias("events"), F.col("p50").alias("p50_ms"),
                    F.col("p99").alias("p99_ms"), F.col("max").alias("max_ms"))


def approx_arrival_lag(events: DataFrame) -> DataFrame:
    """Approximate arrival-lag quantiles per event type."""
    r = approx_quantiles(arrival_lag(events), ["event_type"], "lag_ms", ps=(50, 90, 99))
    return r.select("event_type", F.col("n").alias("events"), F.col("p50").alias("p50_ms"),
                    F.col("p90").alias("p90_ms"), F.col("p99").alias("p99_ms"))
