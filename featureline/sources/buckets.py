"""Tables dealt into buckets by a key, so that joins and groupings by that key
read them where they lie instead of shuffling them again.

Don't group a union of such tables: Spark 4.1 takes it for bucketed, but doesn't read
it so. Read their files as plain Parquet instead."""

import uuid

from pyspark.sql import DataFrame, SparkSession


def read_buckets(spark: SparkSession, path: str, schema: str, keys: list[str], buckets: int) -> DataFrame:
    """A table that :func:`write_buckets` wrote. Spark takes buckets from its catalog
    only, so the files are registered under a passing name."""
    name, by = f"featureline_{uuid.uuid4().hex}", ", ".join(f"`{k}`" for k in keys)
    spark.sql(f"CREATE TABLE {name} ({schema}) USING parquet CLUSTERED BY ({by}) SORTED BY ({by}) "
              f"INTO {buckets} BUCKETS LOCATION '{path}'")
    try:
        return spark.table(name)
    finally:
        spark.sql(f"DROP TABLE {name}")  # Only the name: the files lie outside the warehouse.


def write_buckets(df: DataFrame, path: str, keys: list[str], buckets: int) -> None:
    """Writes ``df`` to ``path``, one sorted file for each bucket that has rows."""
    spark, name = df.sparkSession, f"featureline_{uuid.uuid4().hex}"
    (df.repartition(buckets, *keys).write.format("parquet").bucketBy(buckets, *keys).sortBy(*keys)
     .option("path", path).saveAsTable(name))
    spark.sql(f"DROP TABLE {name}")
