"""Point-in-time joins of labels to the feature history.

``asof_join`` gives each label its entity's newest feature row at or before the
label time. A single window over all of an entity's rows would put a busy
entity in one task, so the join works on (entity, time bucket) groups instead:

1. Per (entity, bucket) the newest feature row is kept: a map-side combinable
   ``max`` of a struct.
2. For each (entity, bucket) holding labels, the newest row from any *earlier*
   bucket is found by a window over those per-bucket summaries only, which hold
   at most one row per entity and bucket.
3. Labels, the features of their bucket and that carried-in row are windowed
   together per (entity, bucket); the running maximum at each label is its match.
   Features of buckets without labels never enter this step, and a bucket with
   very many labels is split into slots that each get a copy of its features.

Ties at one feature time go to the greatest ``total_amount``, then the greatest
``event_type``, because the struct orders by (time, amount, type).
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from featureline.functions.timeutil import floor_to

HOUR_MS = 3_600_000
# Labels of one (entity, bucket) beyond this many are split across tasks.
MAX_GROUP_LABELS = 1_000_000
FEATURE_VALUE_COLS = ["total_amount", "event_type"]


def _best(time_col: str, value_cols) -> F.Column:
    return F.struct(F.col(time_col).alias("t"), *[F.col(c) for c in value_cols])


def latest_per_entity(history: DataFrame, value_cols=("total_amount", "event_type"),
                      time_col: str = "feature_timestamp", keep=("date",)) -> DataFrame:
    """Each entity's newest row by ``time_col``; ties go to the greatest values
    in ``value_cols`` order. A combinable aggregate, so no entity is gathered."""
    best = F.max(F.struct(F.col(time_col).alias("t"), *[F.col(c) for c in value_cols],
                          *[F.col(c) for c in keep])).alias("_b")
    out = history.where(F.col("entity_id").isNotNull() & F.col(time_col).isNotNull()) \
        .groupBy("entity_id").agg(best)
    return out.select("entity_id", *[F.col("_b." + c).alias(c) for c in value_cols],
                      F.col("_b.t").alias(time_col), *[F.col("_b." + c).alias(c) for c in keep])


def midpoint_labels(history: DataFrame, time_col: str = "feature_timestamp") -> DataFrame:
    """One label per entity at ``floor((first + last) / 2)``, label 1.

    The sum is halved with an arithmetic shift, which rounds toward negative
    infinity (times -2 and -1 give -2)."""
    return (history.where(F.col("entity_id").isNotNull())
            .groupBy("entity_id")
            .agg(F.shiftright(F.min(time_col) + F.max(time_col), 1).alias("label_ts"))
            .select("entity_id", "label_ts", F.lit(1).cast("int").alias("label")))


def asof_join(labels: DataFrame, features: DataFrame, *,
              label_time: str = "label_ts", feature_time: str = "feature_timestamp",
              value_cols=("total_amount", "event_type"), match_time: str | None = None,
              bucket_ms: int = HOUR_MS, max_group_labels: int = MAX_GROUP_LABELS) -> DataFrame:
    """Backward as-of left join on ``entity_id``.

    Every label row is kept. Feature rows with a null key or time are ignored;
    labels with a null key or time get nulls. ``match_time`` (default
    ``feature_time``) is the time that must be ``<= label_time``; it may differ
    from ``feature_time`` (for example the time a row became available), while
    the newest row is still chosen by ``feature_time``. The output has the label
    columns followed by ``value_cols``, ``feature_time`` and, when different,
    ``match_time``.

    An (entity, bucket) group with more than ``max_group_labels`` labels is
    split into that many slots by a hash of the label row; the bucket's
    features and carried-in row are copied into each slot, so every label
    still sees all of them.
    """
    value_cols = list(value_cols)
    match_time = match_time or feature_time
    for c in value_cols + [feature_time, match_time]:
        if c in labels.columns:
            raise ValueError(f"column {c!r} is on both sides of the as-of join")
    label_cols = labels.columns
    extra = [match_time] if match_time != feature_time else []

    # The struct orders candidates: newest feature time first, then values.
    fstruct = F.struct(F.col(feature_time).alias("t"), *[F.col(c) for c in value_cols],
                       *[F.col(c) for c in extra])
    feats = (features
             .where(F.col("entity_id").isNotNull() & F.col(match_time).isNotNull()
                    & F.col(feature_time).isNotNull())
             .select("entity_id", F.col(match_time).alias("_m"), fstruct.alias("_f"))
             .withColumn("_b", floor_to(F.col("_m"), bucket_ms)))
    fstruct_type = feats.schema["_f"].dataType

    keyed = F.col("entity_id").isNotNull() & F.col(label_time).isNotNull()
    lab = labels.where(keyed).withColumn("_b", floor_to(F.col(label_time), bucket_ms))
    unkeyed = labels.where(~keyed)

    # 1. Newest feature per (entity, bucket), by feature time.
    summary = feats.groupBy("entity_id", "_b").agg(F.max("_f").alias("_f"))
    # Buckets holding labels, with how many slots their labels are split into.
    slots = (lab.groupBy("entity_id", "_b").agg(F.count(F.lit(1)).alias("_n"))
             .select("entity_id", "_b", F.ceil(F.col("_n") / F.lit(max_group_labels)).cast("int").alias("_s")))
    # 2. Carry-in: newest feature of any earlier bucket, for buckets with labels.
    w1 = Window.partitionBy("entity_id").orderBy("_b", "_side") \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    carry = (summary.select("entity_id", "_b", "_f", F.lit(None).cast("int").alias("_s"), F.lit(1).alias("_side"))
             .unionByName(slots.select("entity_id", "_b", F.lit(None).cast(fstruct_type).alias("_f"), "_s",
                                       F.lit(0).alias("_side")))
             .withColumn("_carry", F.max("_f").over(w1))
             .where((F.col("_side") == 0) & F.col("_carry").isNotNull())
             .select("entity_id", "_b", "_s", F.col("_carry").alias("_f")))
    # 3. Labels with the features of their bucket and the carried-in row, per
    #    (entity, bucket, slot). Only buckets with labels take part. The
    #    carry-in sorts first (null match time); features sort before labels at
    #    equal times, making the bound inclusive.
    lab_struct = F.struct(*[F.col(c) for c in label_cols])
    lab_rows = (lab.join(slots, ["entity_id", "_b"])
                .select(lab_struct.alias("_l"), "entity_id", "_b",
                        F.pmod(F.xxhash64(*[F.col(c) for c in label_cols]), F.col("_s")).cast("int").alias("_slot"),
                        F.col(label_time).alias("_m"), F.lit(None).cast(fstruct_type).alias("_f"),
                        F.lit(2).alias("_side")))
    no_label = F.lit(None).cast(lab_rows.schema["_l"].dataType).alias("_l")
    every_slot = F.explode(F.sequence(F.lit(0), F.col("_s") - 1)).alias("_slot")
    feat_rows = feats.join(slots, ["entity_id", "_b"]).select(
        no_label, "entity_id", "_b", every_slot, "_m", "_f", F.lit(1).alias("_side"))
    carry_rows = carry.select(no_label, "entity_id", "_b", every_slot,
                              F.lit(None).cast("bigint").alias("_m"), "_f", F.lit(0).alias("_side"))
    w2 = Window.partitionBy("entity_id", "_b", "_slot").orderBy(F.col("_m").asc_nulls_first(), "_side") \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    matched = (lab_rows.unionByName(feat_rows).unionByName(carry_rows)
               .withColumn("_match", F.max("_f").over(w2))
               .where(F.col("_side") == 2))
    out_cols = [F.col("_l." + c).alias(c) for c in label_cols] \
        + [F.col("_match." + c).alias(c) for c in value_cols] \
        + [F.col("_match.t").alias(feature_time)] \
        + [F.col("_match." + c).alias(c) for c in extra]
    result = matched.select(*out_cols)
    nulls = [F.lit(None).cast(features.schema[c].dataType).alias(c) for c in value_cols + [feature_time] + extra]
    return result.unionByName(unkeyed.select(*label_cols, *nulls))


def latest_value_join(labels: DataFrame, history: DataFrame,
                      value_cols=("total_amount", "event_type"),
                      time_col: str = "feature_timestamp") -> DataFrame:
    """Each label with its entity's newest row regardless of the label time.

    The right side has one row per entity; the join is a plain left equi-join,
    so adaptive execution can broadcast it when its measured size is small or
    split a busy entity's labels across tasks when it is not.
    """
    latest = latest_per_entity(history, value_cols, time_col, keep=())
    return labels.join(latest, on="entity_id", how="left") \
        .select(*labels.columns, *value_cols, time_col)
