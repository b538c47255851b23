"""Jobs over load-test latency samples."""

from pyspark.sql import DataFrame, SparkSession

from featureline.operators import latency as L
from featureline.sources.tables import read_table


def _samples(spark, tables_dir):
    return read_table(spark, tables_dir, "latency_samples")


def nearest_rank_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact nearest-rank p50/p99/max call latency (ms) per load-test run and fetch mode, warm-up calls excluded."""
    return L.mode_percentiles(_samples(spark, tables_dir), by=("run_id", "mode"))


def percentile_speedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run: naive over pipelined latency at p50 and p99."""
    return L.speedup(L.mode_percentiles(_samples(spark, tables_dir), by=("run_id", "mode")), by=("run_id",))


def load_test_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pooled over runs: per-mode percentiles and the pipelined speedup on every row."""
    return L.report(_samples(spark, tables_dir))


def approx_latency_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate p50/p90/p99 latency per fetch mode, for sample sets too large to rank exactly."""
    return L.approx_mode_percentiles(_samples(spark, tables_dir))


# Reference SQL (DuckDB dialect, input tables as views by name) stating what
# the jobs above return, used to test them: nearest rank by explicit ranking.
RANKED_SQL = """
r AS (SELECT {by}, latency_ns, row_number() OVER (PARTITION BY {by} ORDER BY latency_ns) AS rn,
             count(*) OVER (PARTITION BY {by}) AS n
      FROM latency_samples WHERE NOT warmup)
"""

NEAREST_RANK_PERCENTILES_SQL = f"""
WITH {RANKED_SQL.format(by="run_id, mode")}
SELECT run_id, mode, max(n) AS calls,
       max(latency_ns) FILTER (WHERE rn = (n * 50 + 99) // 100) / 1e6 AS p50_ms,
       max(latency_ns) FILTER (WHERE rn = (n * 99 + 99) // 100) / 1e6 AS p99_ms,
       max(latency_ns) / 1e6 AS max_ms
FROM r GROUP BY run_id, mode
"""

PERCENTILE_SPEEDUP_SQL = f"""
WITH p AS ({NEAREST_RANK_PERCENTILES_SQL})
SELECT run_id,
       max(p50_ms) FILTER (WHERE mode = 'naive') / max(p50_ms) FILTER (WHERE mode = 'pipelined') AS p50_speedup,
       max(p99_ms) FILTER (WHERE mode = 'naive') / max(p99_ms) FILTER (WHERE mode = 'pipelined') AS p99_speedup
FROM p GROUP BY run_id
"""

LOAD_TEST_REPORT_SQL = f"""
WITH {RANKED_SQL.format(by="mode")},
p AS (SELECT mode, max(n) AS calls,
             max(latency_ns) FILTER (WHERE rn = (n * 50 + 99) // 100) / 1e6 AS p50_ms,
             max(latency_ns) FILTER (WHERE rn = (n * 99 + 99) // 100) / 1e6 AS p99_ms,
             max(latency_ns) / 1e6 AS max_ms
      FROM r GROUP BY mode)
SELECT mode, calls, p50_ms, p99_ms, max_ms,
       (SELECT max(p50_ms) FILTER (WHERE mode = 'naive') / max(p50_ms) FILTER (WHERE mode = 'pipelined') FROM p)
         AS p50_speedup,
       (SELECT max(p99_ms) FILTER (WHERE mode = 'naive') / max(p99_ms) FILTER (WHERE mode = 'pipelined') FROM p)
         AS p99_speedup
FROM p
"""
