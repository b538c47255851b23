"""How far the distributions of columns differ between two tables."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from featureline.operators.percentiles import value_bucket

# Doubles are put into buckets by this many parts of one, within the range of a long.
PARTS, LIMIT = 1024, 9e18


def distribution_distance(training: DataFrame, served: DataFrame, features: list[str]) -> DataFrame:
    """Per feature the rows and means of both tables, and ``distance``: the greatest
    difference, over all values x, between their shares of rows with a value <= x
    (the Kolmogorov-Smirnov statistic). It is null if a table is empty.

    Rows are first counted per value, then added up over buckets of values and within
    each bucket, so no task gets all values of a feature.
    """
    def values(rows, is_training):
        each = F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("v")) for f in features])
        return rows.select(F.inline(each), F.lit(is_training).alias("t")).where("v IS NOT NULL")

    part = F.greatest(F.least(F.col("v") * PARTS, F.lit(LIMIT)), F.lit(-LIMIT))
    counts = (values(training, True).unionByName(values(served, False)).groupBy("feature", "v")
              .agg(F.count_if("t").alias("t"), F.count_if(~F.col("t")).alias("s"))
              .withColumn("bucket", value_bucket(F.floor(part).cast("bigint"))))
    whole = Window.partitionBy("feature")
    earlier = whole.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    buckets = (counts.groupBy("feature", "bucket").agg(F.sum("t").alias("t"), F.sum("s").alias("s"))
               .select("feature", "bucket", *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(c + "_before") for c in "ts"],
                       *[F.sum(c).over(whole).alias(c + "_all") for c in "ts"]))
    inside = Window.partitionBy("feature", "bucket").orderBy("v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    share = lambda c: F.try_divide(F.col(c + "_before") + F.sum(c).over(inside), F.col(c + "_all"))
    mean = lambda c: F.try_divide(F.sum(F.col("v") * F.col(c)), F.sum(c))
    found = (counts.join(buckets, ["feature", "bucket"]).withColumn("distance", F.abs(share("t") - share("s")))
             .groupBy("feature").agg(F.sum("t").alias("training_rows"), F.sum("s").alias("served_rows"), mean("t").alias("training_mean"),
                                     mean("s").alias("served_mean"), F.max("distance").alias("distance")))
    names = training.sparkSession.createDataFrame([(f,) for f in features], "feature string")
    none = F.lit(0).cast("bigint")
    return names.join(found, "feature", "left").select(
        "feature", F.coalesce("training_rows", none).alias("training_rows"), F.coalesce("served_rows", none).alias("served_rows"),
        "training_mean", "served_mean", "distance")
