"""Exact nearest-rank percentiles and their approximate counterparts.

The nearest-rank p-th percentile of n values is the value at position
``ceil(p / 100 * n)`` of the ascending order, counting from 1, with no
interpolation.

``percentile_disc`` would build one in-memory map of every distinct value of a
group inside a single task, which fails when one group holds a large share of
the data. ``nearest_rank`` instead ranks in three combinable steps:

1. count each distinct (group, value) pair;
2. count values per (group, value bucket), where a bucket holds the values that
   share their sign and leading ``SIGNIFICANT_BITS`` bits, and accumulate those
   bucket counts in value order to find the bucket that holds each target rank;
3. accumulate the distinct-value counts of only those buckets to find the value.

A bucket spans at most ``2**(bits - SIGNIFICANT_BITS)`` consecutive integers, so
each step's per-group state is bounded by the value range, not by the row count.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SIGNIFICANT_BITS = 12


def value_bucket(v: Column) -> Column:
    """A non-decreasing function of the integer ``v`` naming its bucket."""
    a = F.abs(v)
    shift = F.greatest(F.lit(0), F.length(F.bin(a)) - SIGNIFICANT_BITS)
    low = F.call_function("shiftleft", F.call_function("shiftright", a, shift), shift)
    return F.when(v >= 0, low).otherwise(-low)


def null_safe_on(left_alias: str, right_alias: str, cols) -> Column:
    """Equality of ``cols`` between two aliased inputs, with null equal to null."""
    conds = [F.col(f"{left_alias}.{c}").eqNullSafe(F.col(f"{right_alias}.{c}")) for c in cols]
    return reduce(lambda x, y: x & y, conds)


def nearest_rank(df: DataFrame, by, value: str, ps=(50, 99)) -> DataFrame:
    """Exact nearest-rank percentiles of the integer column ``value`` per group.

    Returns the ``by`` columns, ``n`` (count of non-null values), ``max`` and one
    column ``p<p>`` per requested percentile. Groups without values are absent.
    """
    by = list(by)
    vals = df.where(F.col(value).isNotNull()).select(*by, F.col(value).cast("bigint").alias("_v"))
    # 1. Distinct values with their multiplicity.
    vc = vals.groupBy(*by, "_v").agg(F.count(F.lit(1)).alias("_c")) \
        .withColumn("_bk", value_bucket(F.col("_v")))
    # 2. Bucket counts, accumulated in value order within each group.
    bc = vc.groupBy(*by, "_bk").agg(F.sum("_c").alias("_bc"), F.max("_v").alias("_bmax"))
    grp = Window.partitionBy(*by) if by else Window.partitionBy(F.lit(0))
    running = grp.orderBy("_bk").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    bc = (bc.withColumn("_cum", F.sum("_bc").over(running))
            .withColumn("_n", F.sum("_bc").over(grp))
            .withColumn("_max", F.max("_bmax").over(grp)))
    # Target rank per percentile: ceil(p * n / 100) in integer arithmetic.
    targets = F.array(*[F.struct(F.lit(p).alias("p"),
                                 F.floor((F.col("_n") * p + 99) / 100).cast("bigint").alias("k"))
                        for p in ps])
    tgt = (bc.select(*by, "_bk", "_bc", "_cum", "_n", "_max", F.explode(targets).alias("_t"))
             .select(*by, "_bk", (F.col("_cum") - F.col("_bc")).alias("_before"), "_cum", "_n", "_max",
                     F.col("_t.p").alias("_p"), F.col("_t.k").alias("_k"))
             .where((F.col("_before") < F.col("_k")) & (F.col("_k") <= F.col("_cum"))))
    # 3. Inside each target bucket, accumulate distinct-value counts in order.
    cand = vc.alias("a").join(tgt.alias("b"), null_safe_on("a", "b", by + ["_bk"]), "inner") \
        .select(*[F.col("a." + c).alias(c) for c in by], F.col("a._bk").alias("_bk"), "a._v", "a._c",
                "b._before", "b._n", "b._max", "b._p", "b._k")
    inner = Window.partitionBy(*by, "_bk", "_p").orderBy("_v") \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    hits = (cand.withColumn("_rank", F.col("_before") + F.sum("_c").over(inner))
                .where(F.col("_rank") >= F.col("_k"))
                .groupBy(*by, "_p").agg(F.min("_v").alias("_val"), F.first("_n").alias("n"),
                                         F.first("_max").alias("max")))
    return (hits.groupBy(*by)
                .agg(F.first("n").alias("n"), F.first("max").alias("max"),
                     *[F.max(F.when(F.col("_p") == p, F.col("_val"))).alias(f"p{p}") for p in ps]))


def approx_quantiles(df: DataFrame, by, value: str, ps=(50, 90, 99), accuracy: int = 10_000) -> DataFrame:
    """Approximate percentiles per group from mergeable sketches.

    With the default accuracy the rank of each returned value is within
    ``n / accuracy`` of the exact one. Returns ``by``, ``n`` and ``p<p>``.
    """
    by = list(by)
    q = F.percentile_approx(F.col(value), [p / 100 for p in ps], accuracy)
    out = df.where(F.col(value).isNotNull()).groupBy(*by) \
        .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return out.select(*by, "n", *[F.col("_q")[i].alias(f"p{p}") for i, p in enumerate(ps)])
