"""Batch and streaming readers for the input tables.

A *tables folder* holds one Parquet dataset per table, named ``<table>.parquet``.
Tables are read with fixed schemas, never inferred, so a producer-side change
fails loudly instead of flowing through.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from featureline.schemas import TABLE_SCHEMAS


def table_path(tables_dir: str, name: str) -> str:
    """Path of a table's dataset in a tables folder."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A table of a tables folder, with its fixed schema when it has one."""
    reader = spark.read
    if name in TABLE_SCHEMAS:
        reader = reader.schema(TABLE_SCHEMAS[name])
    # A stream needs a pattern to read a table that is one file; this one has a single match.
    return reader.parquet(table_path(tables_dir, name).removesuffix("t") + "[t]")


def read_or_empty(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """A table that may not have been written yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except Exception as e:
        if "PATH_NOT_FOUND" not in str(e):
            raise
        return spark.createDataFrame([], schema)


def stream_table(spark: SparkSession, tables_dir: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """A table folder read as an unbounded stream of files, oldest first.

    Works whether ``<table>.parquet`` is one file or a folder of files.
    """
    reader = (spark.readStream.schema(TABLE_SCHEMAS[name])
              .option("basePath", tables_dir.rstrip("/"))
              .option("latestFirst", "false"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    # A stream needs a pattern to read a table that is one file; this one has a single match.
    return reader.parquet(table_path(tables_dir, name).removesuffix("t") + "[t]")


def kafka_record_stream(spark: SparkSession, bootstrap_servers: str, topic: str = "events") -> DataFrame:
    """The events topic read from its earliest offset, in the raw record shape.

    Needs the Kafka connector on the classpath. Offsets are tracked by the
    query's checkpoint, so a restart resumes after the last committed batch.
    """
    from pyspark.sql import functions as F

    return (spark.readStream.format("kafka")
            .option("kafka.bootstrap.servers", bootstrap_servers)
            .option("subscribe", topic)
            .option("startingOffsets", "earliest")
            .option("failOnDataLoss", "true")
            .load()
            .select(F.col("key").cast("string").alias("key"),
                    F.col("value").cast("string").alias("value"),
                    "topic",
                    F.col("partition").alias("kafka_partition"),
                    F.col("offset").alias("kafka_offset"),
                    F.col("timestamp").alias("broker_ts")))


def publish_to_kafka(records: DataFrame, bootstrap_servers: str, topic: str = "events") -> None:
    """Writes keyed records (``key``, ``value`` text columns, as produced by the
    event publishing operator) to a Kafka topic. Needs the Kafka connector on
    the classpath; the record key decides the topic partition."""
    (records.selectExpr("CAST(key AS STRING) AS key", "CAST(value AS STRING) AS value")
     .write.format("kafka")
     .option("kafka.bootstrap.servers", bootstrap_servers)
     .option("topic", topic)
     .save())
