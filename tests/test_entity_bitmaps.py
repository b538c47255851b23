"""Distinct entities from stored bitmaps."""

import datetime as dt

from pyspark.sql import functions as F
from featureline.schemas import DAY_MS, ENTITY_NUMBER
from featureline.sources import entity_bitmaps as B

REC = "entity_id string, total_amount double, event_type int, feature_timestamp bigint"


def counts(store):
    return tuple(B.summary(store).first())


def records(spark, *rows):
    return spark.createDataFrame([(e, 1.0, 1, day * DAY_MS) for e, day in rows], REC)


def test_numbers_are_unique_and_dense(spark):
    known = spark.createDataFrame([], ENTITY_NUMBER)
    for upto in (3000, 70_000):
        entities = spark.range(upto).select(F.col("id").cast("string").alias("entity_id"))
        known = spark.createDataFrame(known.union(B._numbered(known, entities)).toArrow())
        n, distinct, least, most = known.agg(F.count("*"), F.count_distinct("number"), F.min("number"), F.max("number")).first()
        assert n == distinct == upto and least >= 1 and most <= 2 * upto + 10 * B.GROUPS
