"""Tumbling-window feature reduction.

Per entity and window: the sum of amounts, the greatest event type and the
newest event time. All three are algebraic, so Spark combines partial results
in each task before the shuffle and a busy entity never gathers its raw events
in one place.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featureline.functions.timeutil import floor_to
from featureline.schemas import WINDOW_MS


def window_features(events: DataFrame, size_ms: int = WINDOW_MS, time_col: str = "timestamp",
                    extra_aggs=()) -> DataFrame:
    """One row per ``entity_id`` and window with events.

    ``time_col`` chooses the clock that places an event in a window: the
    event's own ``timestamp`` (event time) or an arrival time in epoch ms.
    """
    return (events
            .withColumn("window_start", floor_to(F.col(time_col), size_ms))
            .groupBy("entity_id", "window_start")
            .agg(F.sum("amount").alias("total_amount"),
                 F.max("event_type").alias("event_type"),
                 F.max("timestamp").alias("feature_timestamp"),
                 *extra_aggs))


def feature_records(windows: DataFrame) -> DataFrame:
    """Window results in the history's record shape: four columns, no bounds."""
    return windows.select("entity_id", "total_amount", "event_type", "feature_timestamp")
