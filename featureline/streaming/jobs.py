"""The streaming feature pipeline and its monitors.

Each query reads broker records with a fixed schema and keeps its results in tables
(``streaming.kept_tables``). Arrival time (``broker_ts``) is the clock. No record is dropped
as late, whatever the order of reading, and a restart goes on after the last finished
micro-batch. Only ``stream_event_windows`` uses a watermark, as its purpose asks.
"""

import threading

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQueryListener

from featureline.functions.timeutil import epoch_ms
from featureline.operators import events as E
from featureline.operators import online as O
from featureline.schemas import WINDOW_MS
from featureline.session import configure, new_work_dir
from featureline.sources.commits import Store
from featureline.sources.tables import read_table, stream_table
from featureline.streaming import stores
from featureline.streaming.kept_tables import KeptTable, start, window_start

WINDOW = "30 seconds"


def _merged(rows: DataFrame, keys: list[str], **how) -> DataFrame:
    """Adds up or takes the greatest of the columns of rows with equal keys."""
    return rows.groupBy(*keys).agg(*[f(c).alias(c) for c, f in how.items()])


WINDOWS = KeptTable("windows", stores.arrival_windows, stores.merged_windows)


QUARANTINE = KeptTable("quarantine", E.quarantine)


def _rejects(records: DataFrame) -> DataFrame:
    return (records.where("reason IS NOT NULL").groupBy("batch", "step", window_start(WINDOW_MS).alias("window_start"), "reason")
            .agg(F.count("*").alias("rejected")))


REJECTS = KeptTable("rejects", _rejects)


def _lateness(records: DataFrame) -> DataFrame:
    start = window_start(WINDOW_MS)
    late = F.col("timestamp") < start
    return (records.where("reason IS NULL").groupBy(start.alias("window_start"))
            .agg(F.count("*").alias("events"), F.count(F.when(late, 1)).alias("late_events"),
                 F.max(F.when(late, start - F.col("timestamp"))).alias("max_lateness_ms")))


LATE_EVENTS = KeptTable("late_events", _lateness, lambda rows: _merged(
    rows, ["window_start"], events=F.sum, late_events=F.sum, max_lateness_ms=F.max))


def _minutes(records: DataFrame) -> DataFrame:
    """By entity, so that no minute gathers its entities in one place."""
    valid = F.col("reason").isNull()
    return (records.groupBy(window_start(60_000).alias("minute"), valid.alias("valid"), F.when(valid, F.col("entity_id")).alias("entity"))
            .agg(F.count("*").alias("n")))


MINUTES = KeptTable("minutes", _minutes, lambda rows: _merged(rows, ["minute", "valid", "entity"], n=F.sum))

RECORDS = KeptTable("records", lambda records: records.select("kafka_partition", "kafka_offset", "key", "value", "broker_ts"))


def _drained(spark: SparkSession, tables_dir: str, name: str, work_dir: str | None, max_files: int | None, table: KeptTable,
             step_files: int | None = None) -> DataFrame:
    """Reads what the topic holds now, and returns the table that is derived from all records read so far."""
    work = work_dir or new_work_dir(spark, name)
    root = f"{work}/out/{name}"
    start(stream_table(spark, tables_dir, "raw_events", max_files), root, f"{work}/checkpoints/{name}", [table],
          {"availableNow": True}, whole=table is RECORDS, step_files=step_files).awaitTermination()
    return table.read(Store(spark, root))


def stream_processing_windows(spark: SparkSession, tables_dir: str, work_dir: str | None = None,
                              max_files: int | None = None) -> DataFrame:
    """30-second arrival-time windows per entity, from the records read as a stream."""
    return _drained(spark, tables_dir, "arrival-windows", work_dir, max_files, WINDOWS)


def start_feature_pipeline(records: DataFrame, root: str, work_dir: str, trigger: dict | None = None):
    """Starts the feature pipeline on a stream of raw broker records (for example
    ``sources.tables.kafka_record_stream``) and returns the running query.

    It keeps three tables in the store ``root``: window results in the history (read it
    with :func:`stores.streamed_history`, or as any history), the online state
    (:func:`stores.online_state`) and rejected payloads (:func:`quarantine`). Each
    micro-batch changes all of them in one commit.

    ``trigger`` is passed to ``DataStreamWriter.trigger`` (default: a micro-batch
    every 30 seconds). Progress is kept under ``work_dir`` and in the store, so a
    restart with the same folders neither repeats nor loses a window.
    """
    return start(records, root, f"{work_dir}/checkpoints/pipeline", [QUARANTINE], trigger or {"processingTime": WINDOW},
                 also=stores.fan_out, afterwards=stores.gather)


def quarantine(spark: SparkSession, root: str) -> DataFrame:
    """The rejected records of a pipeline's store, with their payload."""
    return QUARANTINE.read(Store(spark, root))


def _run_pipeline(spark: SparkSession, tables_dir: str, work_dir: str | None, max_files: int | None) -> str:
    work = work_dir or new_work_dir(spark, "feature-stream")
    root = f"{work}/out/store"
    start_feature_pipeline(stream_table(spark, tables_dir, "raw_events", max_files), root, work, {"availableNow": True}).awaitTermination()
    return root


def feature_stream_job(spark: SparkSession, tables_dir: str, work_dir: str | None = None,
                       max_files: int | None = None) -> DataFrame:
    """The main streaming job: raw records to validated events, 30-second arrival
    windows per entity, appended to the history (date-partitioned) and upserted
    online, with rejects written to the quarantine. Returns the history's windows."""
    return stores.streamed_history(spark, _run_pipeline(spark, tables_dir, work_dir, max_files))


def stream_fan_out(spark: SparkSession, tables_dir: str, work_dir: str | None = None, max_files: int | None = None) -> DataFrame:
    """Final online state after the stream: per entity, its last arrival window."""
    return stores.online_state(spark, _run_pipeline(spark, tables_dir, work_dir, max_files))


def stream_quarantine(spark: SparkSession, tables_dir: str, work_dir: str | None = None, max_files: int | None = None) -> DataFrame:
    """Rejected payloads, kept in the quarantine table by a stream."""
    return _drained(spark, tables_dir, "quarantine", work_dir, max_files, QUARANTINE)


def stream_reject_counts(spark: SparkSession, tables_dir: str, work_dir: str | None = None, max_files: int | None = None) -> DataFrame:
    """Rejection counts by reason, plus the total under a null reason (0 when nothing
    is rejected), from a lasting table of the rejections of every micro-batch."""
    rejects = _drained(spark, tables_dir, "rejects", work_dir, max_files, REJECTS)
    total = rejects.agg(F.lit(None).cast("string").alias("reason"), F.coalesce(F.sum("rejected"), F.lit(0)).alias("rejected"))
    return rejects.groupBy("reason").agg(F.sum("rejected").alias("rejected")).unionByName(total)


def stream_reject_batches(spark: SparkSession, tables_dir: str, work_dir: str | None = None, max_files: int | None = 1) -> DataFrame:
    """Per batch of ``max_files`` files with rejections, in the order of reading: how many, and how
    many so far. One micro-batch reads all files that have come, and tells their batches apart."""
    rejects = _drained(spark, tables_dir, "rejects", work_dir, None, REJECTS, step_files=max_files)
    # One row for each batch of files.
    return rejects.groupBy("batch", "step").agg(F.sum("rejected").alias("rejected")).selectExpr(
        "row_number() OVER (ORDER BY batch, step) AS batch", "rejected", "sum(rejected) OVER (ORDER BY batch, step) AS rejected_total")


def stream_reject_totals(spark: SparkSession, tables_dir: str, work_dir: str | None = None, max_files: int | None = None) -> DataFrame:
    """Per 30-second arrival window with rejections: how many, and how many so far.
    Running totals are summed per hour first, so no task orders more than an hour's
    windows, or the hours themselves."""
    rejects = _drained(spark, tables_dir, "rejects", work_dir, max_files, REJECTS)
    windows = rejects.groupBy("window_start").agg(F.sum("rejected").alias("rejected")).withColumn(
        "hour", F.expr("window_start - pmod(window_start, 3600000)"))
    before = windows.groupBy("hour").agg(F.sum("rejected").alias("n")).selectExpr(
        "hour", "coalesce(sum(n) OVER (ORDER BY hour ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS earlier")
    return windows.join(before, "hour").selectExpr(
        "window_start", "rejected", "earlier + sum(rejected) OVER (PARTITION BY hour ORDER BY window_start) AS rejected_total")


def stream_late_events(spark: SparkSession, tables_dir: str, work_dir: str | None = None, max_files: int | None = None) -> DataFrame:
    """Per 30-second arrival window: valid events, those whose event time is
    before the window, and the worst lateness."""
    return _drained(spark, tables_dir, "late-events", work_dir, max_files, LATE_EVENTS)


def stream_ingest_metrics(spark: SparkSession, tables_dir: str, work_dir: str | None = None, max_files: int | None = None) -> DataFrame:
    """Per minute of arrival: records, rejects, valid events and exact distinct entities."""
    entities, valid = _drained(spark, tables_dir, "ingest-metrics", work_dir, max_files, MINUTES), F.col("valid")
    return (entities.groupBy("minute")
            .agg(F.sum("n").alias("records"), F.sum(F.when(valid, 0).otherwise(F.col("n"))).alias("rejected"),
                 F.sum(F.when(valid, F.col("n")).otherwise(0)).alias("valid"), F.count(F.when(valid, 1)).alias("entities"))
            .select(F.timestamp_millis("minute").alias("minute_start"), "records", "rejected", "valid", "entities"))


def event_stream_source(spark: SparkSession, tables_dir: str, work_dir: str | None = None, max_files: int | None = None) -> DataFrame:
    """The topic read from its earliest record as a stream with a fixed schema,
    one row per broker record, in a table with checkpointed progress."""
    return _drained(spark, tables_dir, "event-source", work_dir, max_files, RECORDS)


class DroppedRows(StreamingQueryListener):
    """Adds up the rows that a query's watermark drops, from the report of each micro-batch."""

    def __init__(self):
        self.of_run: dict[str, int] = {}
        self.ended: dict[str, threading.Event] = {}

    def onQueryStarted(self, event) -> None:
        self.ended.setdefault(str(event.runId), threading.Event())

    def onQueryProgress(self, event) -> None:
        run = str(event.progress.runId)
        self.of_run[run] = self.of_run.get(run, 0) + sum(s.numRowsDroppedByWatermark or 0 for s in event.progress.stateOperators)

    def onQueryTerminated(self, event) -> None:
        self.ended.setdefault(str(event.runId), threading.Event()).set()

    def total(self, query) -> int:
        """The sum over a run, after its last report has come in."""
        query.awaitTermination()
        self.ended.setdefault(str(query.runId), threading.Event()).wait(60)
        return self.of_run.get(str(query.runId), 0)


def stream_event_windows(spark: SparkSession, tables_dir: str, work_dir: str | None = None,
                         delay: str = "10 minutes", max_files: int | None = None) -> DataFrame:
    """30-second event-time windows with a watermark: events later than ``delay``
    behind the newest event time are dropped. Returns the windows closed so far (those
    within the delay stay open for the next run), plus one row with the number of rows
    this run dropped as late (``entity_id`` null)."""
    configure(spark)
    work = work_dir or new_work_dir(spark, "event-windows")
    out = f"{work}/out/windows"
    # Copies of a record share its event time, so the watermark bounds the ids kept, too.
    valid = (E.checked(stream_table(spark, tables_dir, "raw_events", max_files)).where("reason IS NULL")
             .withColumn("event_time", F.timestamp_millis("timestamp")))
    windows = (valid.withWatermark("event_time", delay).dropDuplicatesWithinWatermark(E.RECORD_ID)
               .groupBy("entity_id", F.window("event_time", WINDOW))
               .agg(F.sum("amount").alias("total_amount"), F.max("event_type").alias("event_type"), F.max("timestamp").alias("feature_timestamp"))
               .select("entity_id", epoch_ms(F.col("window.start")).alias("window_start"), "total_amount", "event_type", "feature_timestamp"))
    listener = DroppedRows()
    spark.streams.addListener(listener)
    try:
        dropped = listener.total(windows.writeStream.format("parquet").option("path", out)
                                 .option("checkpointLocation", f"{work}/checkpoints/windows")
                                 .outputMode("append").trigger(availableNow=True).start())
    finally:
        spark.streams.removeListener(listener)
    report = spark.createDataFrame([(None, None, None, None, None, dropped)],
                                   "entity_id string, window_start bigint, total_amount double, "
                                   "event_type int, feature_timestamp bigint, dropped_late bigint")
    return spark.read.schema(windows.schema).parquet(out).withColumn("dropped_late", F.lit(None).cast("bigint")).unionByName(report)


def lookup_stream(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Batch lookup requests read as a stream and answered against the online
    store table (a stream-static join); answers go to an output table and the
    checkpoint keeps a restart from answering a request twice."""
    work = work_dir or new_work_dir(spark, "lookup-stream")
    out, ckpt = f"{work}/answers", f"{work}/checkpoint"
    online = O.decode(read_table(spark, tables_dir, "online_snapshot"))
    requests = stream_table(spark, tables_dir, "lookup_requests")
    answers = O.lookup_batch(requests, online)
    q = (answers.writeStream.format("parquet").option("path", out).option("checkpointLocation", ckpt)
         .outputMode("append").trigger(availableNow=True).start())
    q.awaitTermination()
    return spark.read.schema(answers.schema).parquet(out)
