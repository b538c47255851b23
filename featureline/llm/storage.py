"""Intermediate tables in the shared folder, and joins that keep big texts in place."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

import featureline
from featureline.session import new_work_dir
from featureline.sources.tables import read_table

# Id lists up to this many rows (16 bytes each) are sent to every executor;
# longer ones are joined by a shuffle.
BROADCAST_ROWS = 2_000_000


def stored(df: DataFrame, folder: str) -> DataFrame:
    """Writes ``df`` to a folder in the shared storage and reads it back, so that
    later steps start from files that survive the loss of an executor."""
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def work_folder(spark: SparkSession, name: str) -> str:
    return new_work_dir(spark, name)


def if_small(df: DataFrame, rows: int) -> DataFrame:
    """Marks a narrow table of a counted number of rows for broadcasting when it
    is small; a larger one is left to a shuffled join."""
    return F.broadcast(df) if rows <= BROADCAST_ROWS else df


def corpus_table(spark: SparkSession, tables_dir: str, name: str = "documents") -> DataFrame:
    """A table for operators that run Python in their tasks. Workers on this
    machine are told where the package lies; on other machines it is installed."""
    place = os.path.dirname(os.path.dirname(os.path.abspath(featureline.__file__)))
    known = spark.sparkContext.environment.get("PYTHONPATH", "")
    if place not in known.split(os.pathsep):
        spark.sparkContext.environment["PYTHONPATH"] = os.pathsep.join(filter(None, [place, known]))
    return read_table(spark, tables_dir, name)
