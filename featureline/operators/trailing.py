"""How much happened before a moment: counts and sums over spans that end at each label.

A span of some hours is made of three pieces: the end of its first hour, whole hours, and
the beginning of the label's hour. Whole hours are summed once per entity, so a busy entity
brings one row for each hour it was active in. Only hours in which a span begins or
ends are looked at event by event, with events of one millisecond added up before. Every sum adds
the span's own amounts; none is the difference of two larger ones, which would lose digits.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from featureline.functions.timeutil import floor_div

HOUR_MS = 3_600_000


def _hour(time: str):
    return floor_div(F.col(time), HOUR_MS)


def trailing_features(labels: DataFrame, events: DataFrame, spans: dict[str, int]) -> DataFrame:
    """Every row of ``labels`` (``entity_id``, ``label_ts``) with ``events_<name>`` and
    ``amount_<name>`` for each of ``spans`` (whole hours by name): the number of events
    (``entity_id``, ``timestamp``, ``amount``) after ``label_ts`` minus the span and up to
    ``label_ts``, and their sum, null without events. Labels without an entity or a time have none."""
    keys = labels.where("entity_id IS NOT NULL AND label_ts IS NOT NULL").select("entity_id", "label_ts").distinct()
    moments = events.groupBy("entity_id", "timestamp").agg(F.count("*").alias("n"), F.sum("amount").alias("amount"))

    # One point where each span begins, and one where all of them end.
    points = keys.select("entity_id", "label_ts", F.explode(F.array(F.lit(0), *map(F.lit, spans.values()))).alias("hours"))
    points = points.withColumn("timestamp", F.col("label_ts") - F.col("hours") * HOUR_MS).withColumn("hour", _hour("timestamp"))
    near = moments.withColumn("hour", _hour("timestamp")).join(points.select("entity_id", "hour").distinct(), ["entity_id", "hour"], "left_semi")
    rows = near.unionByName(points, allowMissingColumns=True)
    by_hour = Window.partitionBy("entity_id", "hour")
    until = by_hour.orderBy("timestamp").rangeBetween(Window.unboundedPreceding, 0)
    after = by_hour.orderBy(F.desc("timestamp")).rangeBetween(Window.unboundedPreceding, -1)
    ends = F.col("hours") == 0
    edges = rows.select("*", *[F.when(ends, F.sum(c).over(until)).otherwise(F.sum(c).over(after)).alias(f"edge_{c}") for c in ("n", "amount")]
                        ).where("hours IS NOT NULL")

    # Whole hours between the first and the last one, from one row per entity and hour.
    hours = moments.groupBy("entity_id", _hour("timestamp").alias("hour")).agg(F.sum("n").alias("n"), F.sum("amount").alias("amount"))
    asked = keys.select("entity_id", _hour("label_ts").alias("hour")).distinct().withColumn("asked", F.lit(True))
    order = Window.partitionBy("entity_id").orderBy("hour")
    whole = hours.unionByName(asked, allowMissingColumns=True)
    for name, length in spans.items():
        for c in ("n", "amount"):
            total = F.sum(c).over(order.rangeBetween(1 - length, -1)) if length > 1 else F.lit(None)
            whole = whole.withColumn(f"whole_{c}_{name}", total)
    whole = whole.where("asked").drop("n", "amount", "asked")

    pieces = edges.groupBy("entity_id", "label_ts").agg(*[
        F.max(F.when(F.col("hours") == length, F.col(f"edge_{c}"))).alias(f"edge_{c}_{length}")
        for length in [0, *spans.values()] for c in ("n", "amount")])
    found = pieces.withColumn("hour", _hour("label_ts")).join(whole, ["entity_id", "hour"])
    out = []
    for name, length in spans.items():
        n, amount = ([f"edge_{c}_{length}", f"whole_{c}_{name}", f"edge_{c}_0"] for c in ("n", "amount"))
        out.append(sum(F.coalesce(F.col(c), F.lit(0)) for c in n).cast("long").alias(f"events_{name}"))
        some = F.coalesce(*map(F.col, amount)).isNotNull()
        out.append(F.when(some, sum(F.coalesce(F.col(c), F.lit(0.0)) for c in amount)).alias(f"amount_{name}"))
    found = found.select("entity_id", "label_ts", *out)
    counts = {f"events_{name}": 0 for name in spans}
    return labels.join(found, ["entity_id", "label_ts"], "left").fillna(counts).select(*labels.columns, *found.columns[2:])
