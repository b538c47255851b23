"""Bounded random samples of labelled documents."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from featureline.llm.storage import if_small


def sample_per_group(rows: DataFrame, group: str, size: int) -> DataFrame:
    """At most ``size`` rows (with ``doc_id``) of each value of ``group``, the same
    ones each time: those with the least hash of their id. A hash bound, set by the
    group's count, leaves about twice as many rows before they are put in order, so
    no task receives a whole group."""
    counts = rows.groupBy(group).agg(F.count("*").alias("group_rows"))
    turn = Window.partitionBy(group).orderBy("place", "doc_id")
    return (rows.join(if_small(counts, counts.count()), group).withColumn("place", F.xxhash64("doc_id").bitwiseAND(2**40 - 1))
            .where(F.col("place") < 2.0**40 * (2 * size + 50) / F.col("group_rows"))
            .withColumn("turn", F.row_number().over(turn)).where(F.col("turn") <= size)
            .drop("turn", "place", "group_rows"))
