"""Tables that a stream keeps up to date, at the cost of what each micro-batch brings.

A micro-batch writes only what its own new records add: partial sums, counts and maxima.
Readers merge these rows. Now and then small folders are gathered into a larger one, and
those again, so each row is rewritten a few times at most. All tables of a micro-batch and
the offsets that it read are one commit of the store: a batch that is stopped
halfway leaves nothing behind, and one that is tried again after its commit does nothing.
"""

import datetime as dt
import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from featureline.functions.timeutil import epoch_ms
from featureline.operators import events as E
from featureline.schemas import RAW_RECORD
from featureline.session import configure
from featureline.sources.commits import Commit, Folder, Store
from featureline.sources.tables import read_or_empty
from featureline.streaming import offsets

# This many folders of one size are gathered into one of the next.
GATHERED = 16

OFFSETS = "offsets"

# What a table is derived from: checked distinct records, the number of the commit that brings them, and
# their step within it (0 unless files are read in steps).
RECORD = T.StructType(RAW_RECORD.fields + [
    T.StructField("reason", T.StringType()), T.StructField("entity_id", T.StringType()), T.StructField("amount", T.DoubleType()),
    T.StructField("event_type", T.IntegerType()), T.StructField("timestamp", T.LongType()), T.StructField("batch", T.LongType()),
    T.StructField("step", T.LongType())])


@dataclass(frozen=True)
class KeptTable:
    """``partial`` derives rows from new records, and ``merge`` makes one of rows that belong together."""
    name: str
    partial: Callable[[DataFrame], DataFrame]
    merge: Callable[[DataFrame], DataFrame] = lambda rows: rows

    def schema(self, spark: SparkSession) -> T.StructType:
        return self.partial(spark.createDataFrame([], RECORD)).schema

    def read(self, store: Store) -> DataFrame:
        return self.merge(store.read(store.newest().tables.get(self.name, []), self.schema(store.spark)))

    def gather(self, store: Store) -> None:
        for level, folders in by_level(store.newest().tables.get(self.name, [])):
            rows = self.merge(store.read(folders, self.schema(store.spark)))
            store.commit({self.name: [store.write(rows, self.name, level=level + 1)]}, {self.name: folders})


def by_level(folders: list[Folder]) -> list[tuple[int, list[Folder]]]:
    """The levels that have enough folders to be gathered."""
    levels: dict[int, list[Folder]] = {}
    for f in folders:
        levels.setdefault(f.level, []).append(f)
    return [(level, found) for level, found in levels.items() if len(found) >= GATHERED]


def window_start(size_ms: int):
    """Start of the arrival window, in epoch milliseconds."""
    at = epoch_ms(F.col("broker_ts"))
    return at - F.pmod(at, F.lit(size_ms))


def query_key(spark: SparkSession, checkpoint: str) -> str:
    """The name of the query that keeps its progress in ``checkpoint``, made at its
    first start and stored beside it."""
    path, schema = f"{checkpoint.rstrip('/')}-key", T.StructType([T.StructField("key", T.StringType())])
    found = read_or_empty(spark, path, schema).agg(F.min("key")).first()[0]
    if not found:
        found = f"{dt.datetime.now(dt.timezone.utc):%Y%m%d%H%M%S%f}{uuid.uuid4().hex[:6]}"
        spark.createDataFrame([(found,)], schema).coalesce(1).write.mode("overwrite").parquet(path)
    return found


def in_steps(batch: DataFrame, files: int) -> DataFrame:
    """Numbers the steps in which the batch's files (column ``file``) would be read, oldest
    first and so many ``files`` at a time."""
    place = F.row_number().over(Window.orderBy("file")) - 1
    steps = batch.select("file").distinct().select("file", F.floor(place / files).alias("step"))
    return batch.join(F.broadcast(steps), "file").drop("file")


def new_records(store: Store, now: Commit, batch: DataFrame, whole: bool, step_files: int | None = None) -> DataFrame:
    """The batch's checked records that weren't read before, each once, in the first step
    that has it. Unless they are wanted ``whole``, only rejected ones keep their payload,
    which saves moving it."""
    rows = E.checked(in_steps(batch, step_files) if step_files else batch.withColumn("step", F.lit(0).cast("long")))
    if not whole:
        rows = rows.withColumn("value", F.when(F.col("reason").isNotNull(), F.col("value")))
    read = store.read(now.tables.get(OFFSETS, []), store.spark.createDataFrame([], offsets.RANGES).schema)
    if step_files:
        others = [c for c in rows.columns if c not in (*E.RECORD_ID, "step")]
        rows = rows.groupBy(*E.RECORD_ID).agg(F.min(F.struct("step", *others)).alias("r")).select(*E.RECORD_ID, "r.*")
    else:
        rows = rows.dropDuplicates(E.RECORD_ID)
    return (offsets.unread(rows, read)
            .withColumn("batch", F.lit(now.number + 1).cast("long")).select(RECORD.fieldNames()))


def start(records: DataFrame, root: str, checkpoint: str, tables: list[KeptTable], trigger: dict, whole: bool = False,
          also=None, afterwards=None, step_files: int | None = None):
    """Starts a query that keeps ``tables`` in the store ``root``. ``also(store, now, new_records)``
    may return further folders to add and to remove with each commit, by table, and
    ``afterwards(store)`` is called behind it. A stream of files may tell its records apart by
    steps of ``step_files`` files, without a micro-batch, and its fixed cost, for each."""
    spark = configure(records.sparkSession)
    if step_files:
        records = records.withColumn("file", F.struct("_metadata.file_modification_time", "_metadata.file_path"))
    store, key = Store(spark, root), query_key(spark, checkpoint)

    def add(batch: DataFrame, batch_id: int) -> None:
        now = store.newest()
        if now.done.get(key, -1) >= batch_id:
            return
        fresh = new_records(store, now, batch, whole, step_files).persist()
        try:
            added, removed = also(store, now, fresh) if also else ({}, {})
            for table in tables:
                added[table.name] = [store.write(table.partial(fresh), table.name)]
            before = now.tables.get(OFFSETS, [])
            ranges = offsets.ranges_of(fresh)
            if before:
                ranges = offsets.joined(ranges.unionByName(store.read(before, ranges.schema)))
            added[OFFSETS], removed[OFFSETS] = [store.write(ranges.coalesce(1), OFFSETS)], before
            store.commit(added, removed, {key: batch_id})
        finally:
            fresh.unpersist()
        for table in tables:
            table.gather(store)
        if afterwards:
            afterwards(store)

    return records.writeStream.foreachBatch(add).option("checkpointLocation", checkpoint).trigger(**trigger).start()
