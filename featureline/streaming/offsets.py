"""Which broker records have been read, as ranges of offsets.

Broker partitions are read in parallel and replays repeat old stretches, so records
arrive in any order and any number of times. Offsets of a partition follow each other, so
what has been read is a few ranges for each partition however long the topic is.
Offsets that never come (such as those of transaction marks) leave gaps between ranges.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from featureline.operators.events import RECORD_ID

PARTITION = ["topic", "kafka_partition"]
RANGES = "topic string, kafka_partition int, low long, high long"

# Partitions are cut into blocks of this many offsets, so that no task orders a whole partition.
BLOCK = 65_536


def joined(ranges: DataFrame) -> DataFrame:
    """The ranges, with those that overlap or touch made one."""
    order = Window.partitionBy(*PARTITION).orderBy("low", "high")
    before = F.max("high").over(order.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.when(before.isNull() | (F.col("low") > before + 1), 1).otherwise(0)
    return (ranges.withColumn("begins", begins).withColumn("run", F.sum("begins").over(order.rowsBetween(Window.unboundedPreceding, 0)))
            .groupBy(*PARTITION, "run").agg(F.min("low").alias("low"), F.max("high").alias("high")).drop("run"))


def ranges_of(records: DataFrame) -> DataFrame:
    """The offsets of distinct records as ranges."""
    block = F.expr(f"kafka_offset DIV {BLOCK}").alias("block")
    order = Window.partitionBy(*PARTITION, "block").orderBy("kafka_offset")
    return joined(records.select(*RECORD_ID, block).withColumn("run", F.col("kafka_offset") - F.row_number().over(order))
                  .groupBy(*PARTITION, "block", "run").agg(F.min("kafka_offset").alias("low"), F.max("kafka_offset").alias("high"))
                  .drop("block", "run"))


def unread(records: DataFrame, read: DataFrame) -> DataFrame:
    """The records whose offset lies in none of the ranges ``read``."""
    span = records.groupBy(*PARTITION).agg(F.min("kafka_offset").alias("first"), F.max("kafka_offset").alias("last"))
    # Only the parts of ranges that the records can meet, by block, so that the join has equal keys.
    near = (read.join(span, PARTITION).where("high >= first AND low <= last")
            .select(F.col("topic").alias("t"), F.col("kafka_partition").alias("p"), "low", "high",
                    F.explode(F.expr(f"sequence(greatest(low, first) DIV {BLOCK}, least(high, last) DIV {BLOCK})")).alias("block")))
    known = (F.col("topic") == F.col("t")) & (F.col("kafka_partition") == F.col("p")) & F.expr(f"kafka_offset DIV {BLOCK} = block") \
        & F.col("kafka_offset").between(F.col("low"), F.col("high"))
    return records.join(near, known, "left_anti")
