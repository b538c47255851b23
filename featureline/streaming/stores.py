"""Arrival windows in the offline history and the online state, changed together.

A window often spans several micro-batches. Its newest result then takes the place of
the one before, so every reader of the history finds each window once. Which folders can
hold earlier results is known from the bounds of their windows: with batches in order of
arrival, those of the last batch or two.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featureline.schemas import WINDOW_MS
from featureline.sources import history as H
from featureline.sources.commits import Commit, Folder, Store
from featureline.streaming.kept_tables import by_level, window_start

ONLINE = "online"
WINDOW_KEY = ["entity_id", "window_start"]
_ONLINE_SCHEMA = "entity_id string, window_start long, total_amount double, event_type int, timestamp long, batch long"


def merged_windows(rows: DataFrame) -> DataFrame:
    """One row per entity and window, from partial results."""
    return rows.groupBy(*WINDOW_KEY).agg(F.sum("total_amount").alias("total_amount"), F.max("event_type").alias("event_type"),
                                         F.max("feature_timestamp").alias("feature_timestamp"))


def arrival_windows(records: DataFrame) -> DataFrame:
    """Per entity and 30-second arrival window of checked distinct records: amount
    sum, greatest event type, newest event time."""
    return merged_windows(records.where("reason IS NULL").select(
        "entity_id", window_start(WINDOW_MS).alias("window_start"), F.col("amount").alias("total_amount"), "event_type",
        F.col("timestamp").alias("feature_timestamp")))


def newest_windows(rows: DataFrame) -> DataFrame:
    """Each entity's last window, by its newest result."""
    order, values = ["window_start", "batch"], ["total_amount", "event_type", "timestamp"]
    return (rows.groupBy("entity_id").agg(F.max(F.struct(*order, *values)).alias("r"))
            .select("entity_id", *[f"r.{c}" for c in ("window_start", *values, "batch")]))


def fan_out(store: Store, now: Commit, records: DataFrame) -> tuple[dict, dict]:
    """The changes that new records make to both stores: folders to add and to remove,
    by table. They become visible with the commit that takes them."""
    changed = arrival_windows(records).persist()
    try:
        first, last = changed.agg(F.min("window_start"), F.max("window_start")).first()
        if first is None:
            return {}, {}
        near = [f for f in now.tables.get(H.TABLE, []) if f.covers(first, last)]
        stored = H.read_folders(store, near).where(F.col("window_start").between(first, last))
        held = stored.join(changed.select(*WINDOW_KEY), WINDOW_KEY, "left_semi")
        # A few folders, whatever the size of the history.
        touched = {f"{H.TABLE}/date={r.date.isoformat()}/attempt={r.attempt}"
                   for r in held.select("date", "attempt").distinct().collect()} if near else set()
        old = [f for f in near if f.path in touched]

        results = changed if not old else merged_windows(changed.unionByName(held.select(changed.columns)))
        added = H.write_folders(store, results.withColumn("commit", F.lit(f"batch-{now.number + 1}")), low=first, high=last)
        online = newest_windows(H.read_folders(store, added).withColumnRenamed("feature_timestamp", "timestamp")
                                .withColumn("batch", F.lit(now.number + 1).cast("long")))
        changes = {ONLINE: [store.write(online, ONLINE)], H.TABLE: list(added)}
        if old:  # What else these folders hold moves to one that later batches leave alone.
            others = H.read_folders(store, old).join(changed.select(*WINDOW_KEY), WINDOW_KEY, "left_anti")
            changes[H.TABLE] += H.write_folders(store, others, **H.bounds(old))
        return changes, {H.TABLE: old}
    finally:
        changed.unpersist()


def gather(store: Store) -> None:
    """Gathers small folders of both stores into larger ones."""
    now = store.newest()
    for level, folders in by_level(now.tables.get(ONLINE, [])):
        rows = newest_windows(_online_rows(store, folders))
        store.commit({ONLINE: [store.write(rows, ONLINE, level=level + 1)]}, {ONLINE: folders})
    dates: dict[str, list[Folder]] = {}
    for f in now.tables.get(H.TABLE, []):
        dates.setdefault(f.path.split("/")[1], []).append(f)
    for of_date in dates.values():
        for level, folders in by_level(of_date):
            larger = H.write_folders(store, H.read_folders(store, folders), level=level + 1, **H.bounds(folders))
            store.commit({H.TABLE: larger}, {H.TABLE: folders})


def _online_rows(store: Store, folders: list[Folder]) -> DataFrame:
    return store.read(folders, store.spark.createDataFrame([], _ONLINE_SCHEMA).schema)


def online_state(spark: SparkSession, root: str) -> DataFrame:
    """The online state of a pipeline's store: each entity's last arrival window."""
    store = Store(spark, root)
    return newest_windows(_online_rows(store, store.newest().tables.get(ONLINE, []))).drop("batch")


def streamed_history(spark: SparkSession, root: str) -> DataFrame:
    """The windows in the history of a pipeline's store."""
    return H.read(spark, root, extra=("window_start",)).where("window_start IS NOT NULL").select(
        *WINDOW_KEY, "total_amount", "event_type", "feature_timestamp", "date")
