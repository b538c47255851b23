"""Load-test statistics of client-side lookup latencies.

Latencies are nanoseconds; reports are milliseconds. Warm-up calls are left out.
The two fetch strategies are compared as 'naive' (before) over 'pipelined'
(after).
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from featureline.operators.percentiles import approx_quantiles, nearest_rank

NS_PER_MS = 1_000_000
BEFORE_MODE = "naive"
AFTER_MODE = "pipelined"


def measured(samples: DataFrame) -> DataFrame:
    """Samples that are not warm-up calls."""
    return samples.where(~F.col("warmup"))


def _ms(c: str) -> F.Column:
    return (F.col(c) / F.lit(NS_PER_MS)).cast("double")


def mode_percentiles(samples: DataFrame, by=("run_id", "mode")) -> DataFrame:
    """Exact nearest-rank p50, p99 and max per group, in milliseconds."""
    r = nearest_rank(measured(samples), list(by), "latency_ns", ps=(50, 99))
    return r.select(*by, F.col("n").alias("calls"), _ms("p50").alias("p50_ms"),
                    _ms("p99").alias("p99_ms"), _ms("max").alias("max_ms"))


def speedup(per_mode: DataFrame, by=("run_id",)) -> DataFrame:
    """Ratio of before to after p50 and p99 per group; null without both modes."""
    by = list(by)
    g = per_mode.groupBy(*by) if by else per_mode.groupBy()
    r = g.agg(*[F.max(F.when(F.col("mode") == m, F.col(f"{p}_ms"))).alias(f"_{p}_{m}")
                for m in (BEFORE_MODE, AFTER_MODE) for p in ("p50", "p99")])
    return r.select(*by,
                    F.try_divide(F.col(f"_p50_{BEFORE_MODE}"), F.col(f"_p50_{AFTER_MODE}")).alias("p50_speedup"),
                    F.try_divide(F.col(f"_p99_{BEFORE_MODE}"), F.col(f"_p99_{AFTER_MODE}")).alias("p99_speedup"))


def report(samples: DataFrame) -> DataFrame:
    """Pooled over runs: per-mode percentiles with the overall speedup on every
    row. The speedup is a window over the per-mode rows, one row per mode."""
    per_mode = mode_percentiles(samples, by=("mode",))
    every = Window.partitionBy()

    def of(mode: str, col: str) -> F.Column:
        return F.max(F.when(F.col("mode") == mode, F.col(col))).over(every)

    return per_mode.select(
        "mode", "calls", "p50_ms", "p99_ms", "max_ms",
        F.try_divide(of(BEFORE_MODE, "p50_ms"), of(AFTER_MODE, "p50_ms")).alias("p50_speedup"),
        F.try_divide(of(BEFORE_MODE, "p99_ms"), of(AFTER_MODE, "p99_ms")).alias("p99_speedup"))


def approx_mode_percentiles(samples: DataFrame) -> DataFrame:
    """Approximate p50/p90/p99 latency per fetch mode (ms)."""
    r = approx_quantiles(measured(samples), ["mode"], "latency_ns", ps=(50, 90, 99))
    return r.select("mode", F.col("n").alias("calls"), _ms("p50").alias("p50_ms"),
                    _ms("p90").alias("p90_ms"), _ms("p99").alias("p99_ms"))
