"""Recovers events that were rejected because a producer renamed a field."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featureline.operators import events as E
from featureline.operators import windows as W
from featureline.plans import common, features
from featureline.schemas import WINDOW_MS
from featureline.session import configure, new_work_dir
from featureline.sources import history as H

RENAMED_AMOUNT = "amt"


def corrected_windows(records: DataFrame) -> DataFrame:
    """The 30-second windows that recovered events belong to, with their amount before
    (null for a window without valid events) and their values with these events.
    ``records`` are distinct, as checked with the renamed amount."""
    recovered = F.col("recovered")
    windows = W.window_features(records.where("reason IS NULL"), WINDOW_MS, extra_aggs=[
        F.count_if(recovered).alias("recovered"), F.sum(F.when(~recovered, F.col("amount"))).alias("old_total_amount")])
    return windows.where("recovered > 0").select(
        "entity_id", "window_start", "recovered", "old_total_amount", "total_amount", "event_type", "feature_timestamp")


def quarantine_recovery(spark: SparkSession, tables_dir: str, store: str | None = None, out_dir: str | None = None) -> DataFrame:
    """Counts rejected events whose amount came as ``amt``, and corrects their windows.

    The corrected windows replace those in the history ``store`` (by default a copy
    of the feature history), and ``out_dir`` gets them (``windows``) and the records
    that stay rejected (``quarantine``). All is computed from the raw records, so a
    rerun counts no event twice. Returns the corrected windows.
    """
    out = out_dir or new_work_dir(spark, "recovery")
    configure(spark)
    rows = E.checked_with_renamed_amount(common.raw_records(spark, tables_dir), RENAMED_AMOUNT)
    # Only rejected records carry their payload through the shuffle.
    cols = ["reason", *E.EVENT_COLS, "recovered", "broker_ts", "payload", "kafka_partition", "kafka_offset"]
    split = rows.withColumn("payload", F.when(F.col("reason").isNotNull(), F.col("value")))
    E.distinct_by_record(split, cols).write.mode("overwrite").parquet(f"{out}/records")
    records = spark.read.parquet(f"{out}/records")
    (E.quarantine(records.withColumnRenamed("payload", "value"))
     .write.mode("overwrite").parquet(f"{out}/quarantine"))
    corrected_windows(records).write.mode("overwrite").parquet(f"{out}/windows")
    windows = spark.read.parquet(f"{out}/windows")
    H.merge_windows(spark, store or features.load_history(spark, tables_dir), W.feature_records(windows), WINDOW_MS)
    return windows
