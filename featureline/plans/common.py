"""Inputs shared by the jobs."""

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featureline.operators import events as E
from featureline.session import configure
from featureline.sources.tables import read_table


def spread_for_cpu_work(df: DataFrame) -> DataFrame:
    """``df``, spread over all cores when its scan plans fewer tasks than that.

    Contract checks are CPU-heavy and run in the scan's tasks. A large input
    has many splits and needs nothing; a small file (one Parquet row group is
    one task) would otherwise be parsed by a single core, so it is spread
    round-robin first."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if df.rdd.getNumPartitions() < cores else df


def raw_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw broker records, spread over all cores if the scan is small."""
    return spread_for_cpu_work(read_table(spark, tables_dir, "raw_events"))


def distinct_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per broker record (replayed copies removed)."""
    return E.distinct_records(raw_records(spark, tables_dir))


def checked_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw row (copies included) with its contract reason and decoded
    fields. Checking is per row, so it runs before any shuffle."""
    configure(spark)
    return E.checked(raw_records(spark, tables_dir))


def checked_records(spark: SparkSession, tables_dir: str, cols=None) -> DataFrame:
    """Distinct broker records with their contract reason and decoded fields
    (or only ``cols`` of them)."""
    rows = checked_rows(spark, tables_dir)
    cols = cols or [c for c in rows.columns if c not in E.RECORD_ID] + ["kafka_partition", "kafka_offset"]
    return E.distinct_by_record(rows, list(dict.fromkeys(cols)))


def valid_events(spark: SparkSession, tables_dir: str, keep=("broker_ts",)) -> DataFrame:
    """Typed events of the distinct records the contract accepts."""
    rows = checked_rows(spark, tables_dir).where(F.col("reason").isNull())
    return E.distinct_by_record(rows, E.EVENT_COLS + list(keep))


def history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The offline feature history table."""
    return read_table(spark, tables_dir, "feature_history")


def outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The outcome labels table."""
    return read_table(spark, tables_dir, "outcomes")


def stable_id(*parts: str) -> str:
    """A deterministic id for a run over the same inputs, so reruns replace
    their own output instead of adding to it."""
    return hashlib.sha1("\x00".join(parts).encode()).hexdigest()[:16]
